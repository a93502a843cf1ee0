"""Image operators: decode, 8-bit conversion, channel order, footer trimming, crops, stats.

Geometry that depends only on shapes (crop boxes, footer heights) is computed with native
expressions; pixels are touched only inside Arrow-batched UDFs (``functions.pixels``), one
image at a time. Pipelines use ``patch_stage``, which runs decode -> 8 bit -> channels
first -> trim -> crop in a single Python call per image so pixels cross the JVM/Python
boundary once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labprep.functions import pixels as px
from labprep.functions.arrays import let
from labprep.functions.large_rows import large_row_udf
from labprep.operators.transforms import float_lists

IMAGE_STRUCT = T.StructType([
    T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()), T.StructField("bits", T.IntegerType()),
    T.StructField("data", T.BinaryType()), T.StructField("reason", T.StringType()),
])
SHAPE_STRUCT = T.StructType([f for f in IMAGE_STRUCT.fields if f.name != "data"])
BOX_STRUCT = T.StructType([T.StructField(n, T.IntegerType()) for n in ("top", "left", "height", "width")])
PATCH_STRUCT = T.StructType([
    T.StructField("patch_index", T.IntegerType()), T.StructField("top", T.IntegerType()),
    T.StructField("left", T.IntegerType()), T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()), T.StructField("pixels", T.BinaryType()),
])
PATCHES_STRUCT = T.StructType([
    T.StructField("reason", T.StringType()), T.StructField("channels", T.IntegerType()),
    T.StructField("max_value", T.IntegerType()), T.StructField("patches", T.ArrayType(PATCH_STRUCT)),
])
STATS_STRUCT = T.StructType([
    T.StructField("reason", T.StringType()), T.StructField("max_value", T.IntegerType()),
    T.StructField("channel_stats", T.ArrayType(T.StructType([
        T.StructField("channel", T.IntegerType()), T.StructField("mean", T.DoubleType()),
        T.StructField("std", T.DoubleType())]))),
])


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    return {T.IntegerType: pa.int32(), T.LongType: pa.int64(), T.StringType: pa.string(),
            T.BinaryType: pa.binary(), T.DoubleType: pa.float64(), T.FloatType: pa.float32(),
            T.BooleanType: pa.bool_()}[type(dt)]


def pixel_udf(return_type: T.DataType):
    """An Arrow UDF over image bytes, which takes one image at a time.

    The function is deterministic, but it is registered as non-deterministic so the optimizer
    keeps its result in its own projection instead of inlining it (and the expressions that
    feed it) into later expressions; that keeps each image step a separate, once-per-row call.
    """
    def wrap(f):
        return large_row_udf(return_type)(f).asNondeterministic()
    return wrap


def _rows(*arrays: pa.Array):
    return zip(*[a.to_pylist() for a in arrays])


# ---- decoding ---------------------------------------------------------------------------


def _decode(blob):
    try:
        img = px.decode_tiff(blob)
    except px.DecodeError as exc:
        return {"height": None, "width": None, "channels": None, "bits": None, "data": None, "reason": str(exc)}
    return {"height": img.height, "width": img.width, "channels": img.channels, "bits": img.bits,
            "data": px.samples_bytes(img.pixels), "reason": None}


@pixel_udf(IMAGE_STRUCT)
def decode_image(content: pa.Array) -> pa.Array:
    """``struct(height, width, channels, bits, data, reason)``; data is HWC, reason NULL when decoded."""
    return pa.array([_decode(b) for (b,) in _rows(content)], type=_arrow_type(IMAGE_STRUCT))


def _shape(blob):
    try:
        img = px.decode_tiff(blob)
    except px.DecodeError as exc:
        return {"height": None, "width": None, "channels": None, "bits": None, "reason": str(exc)}
    return {"height": img.height, "width": img.width, "channels": img.channels, "bits": img.bits, "reason": None}


@pixel_udf(SHAPE_STRUCT)
def image_shape(content: pa.Array) -> pa.Array:
    """Like ``decode_image`` without returning the samples (for inventories and validation)."""
    return pa.array([_shape(b) for (b,) in _rows(content)], type=_arrow_type(SHAPE_STRUCT))


def undecodable(files: DataFrame) -> DataFrame:
    """Files that are no complete uncompressed TIFF, with the reason."""
    shapes = files.select("path", image_shape(F.col("content")).alias("s")).where(F.col("s.reason").isNotNull())
    return shapes.select("path", F.concat(F.lit("bad_image: "), F.col("s.reason")).alias("reason"))


def crop_rejection(shape: Column, footer: Column, crop_type: str, size: int) -> Column:
    """Why ``patch_stage`` cuts nothing from an image of this shape, or NULL."""
    def reason(s: Column) -> Column:
        body = s["height"] - footer
        found = F.when(s["reason"].isNotNull(), F.concat(F.lit("bad_image: "), s["reason"])).when(footer.isNull(), "unknown instrument") \
            .when(body <= 0, "not taller than its footer")
        if crop_type == "whole":
            return found
        too_small = body < size if crop_type == "tiles" else (body < size) | (s["width"] < size)
        return found.when(too_small, "smaller than a crop")

    return let(shape, reason)


def decode_images(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(images, rejects)``: decodable files as ``path, height, width, channels, bits, data``."""
    staged = files.select("path", decode_image(F.col("content")).alias("img"))
    images = staged.where(F.col("img.reason").isNull()).select(
        "path", "img.height", "img.width", "img.channels", "img.bits", "img.data")
    rejects = staged.where(F.col("img.reason").isNotNull()).select(
        "path", F.concat(F.lit("bad_image: "), F.col("img.reason")).alias("reason"))
    return images, rejects


# ---- single-step operators ----------------------------------------------------------------


@pixel_udf(T.BinaryType())
def to_8bit_bytes(data: pa.Array, bits: pa.Array) -> pa.Array:
    """Samples as 8-bit: 16-bit samples become ``floor(v / 256)``."""
    out = [None if d is None else px.to_8bit(np.frombuffer(d, dtype="<u2" if b == 16 else np.uint8)).tobytes()
           for d, b in _rows(data, bits)]
    return pa.array(out, type=pa.binary())


@pixel_udf(T.BinaryType())
def channels_first_bytes(data: pa.Array, height: pa.Array, width: pa.Array, channels: pa.Array) -> pa.Array:
    """8-bit HWC samples as CHW; gray becomes three planes."""
    out = [None if d is None else px.to_channels_first(px.from_bytes(d, (h, w, c))).tobytes()
           for d, h, w, c in _rows(data, height, width, channels)]
    return pa.array(out, type=pa.binary())


# ---- fused stages for the dataset jobs ------------------------------------------------------


def _patches(blob, footer, crop_type, n, count, seed, key):
    try:
        img = px.decode_tiff(blob)
        if footer is None:
            raise px.DecodeError("unknown instrument: no footer height")
        chw = px.to_channels_first(px.to_8bit(img.pixels))
        if chw.shape[1] <= footer:
            raise px.DecodeError(f"not taller than its footer ({chw.shape[1]} <= {footer})")
        body = px.trim_rows(chw, footer)
        h, w = body.shape[1], body.shape[2]
        if crop_type == "grid" and (h < n or w < n):
            raise px.DecodeError(f"too small: {h}x{w} for crop {n}")
        if crop_type in ("grid", "tiles"):
            boxes = px.grid_boxes(h, w, n)
        elif crop_type == "random":
            boxes = px.random_boxes(h, w, n, count, seed, key)
        else:
            boxes = [(0, 0, h, w)]
    except px.DecodeError as exc:
        return {"reason": str(exc), "channels": None, "max_value": None, "patches": None}
    patches = [{"patch_index": i, "top": b[0], "left": b[1], "height": b[2], "width": b[3],
                "pixels": np.ascontiguousarray(px.crop(body, b)).tobytes()} for i, b in enumerate(boxes)]
    return {"reason": None, "channels": int(body.shape[0]), "max_value": int(body.max()) if body.size else 0,
            "patches": patches}


@pixel_udf(PATCHES_STRUCT)
def patch_stage(content: pa.Array, footer: pa.Array, crop_type: pa.Array, size: pa.Array,
                count: pa.Array, seed: pa.Array, key: pa.Array) -> pa.Array:
    """Decode, 8 bit, channels first, trim the footer and crop, in one pass per image.

    ``crop_type`` is ``grid``, ``random``, ``whole``, or ``tiles``: a grid that also takes images narrower than a tile.
    Returns ``struct(reason, channels, max_value, patches)``; ``max_value`` is the maximum
    of the trimmed image (for the dark-image flag).
    """
    out = [_patches(*row) for row in _rows(content, footer, crop_type, size, count, seed, key)]
    return pa.array(out, type=_arrow_type(PATCHES_STRUCT))


def _stats(blob, footer):
    try:
        img = px.decode_tiff(blob)
    except px.DecodeError as exc:
        return {"reason": str(exc), "max_value": None, "channel_stats": None}
    chw = px.to_channels_first(px.to_8bit(img.pixels))
    body = px.trim_rows(chw, footer) if footer is not None else None
    scaled = chw.reshape(chw.shape[0], -1).astype(np.float64) / 255.0
    count = scaled.shape[1]
    stats = [{"channel": c, "mean": float(scaled[c].mean()),
              "std": float(scaled[c].std(ddof=1)) if count > 1 else None} for c in range(chw.shape[0])]
    max_value = int(body.max()) if body is not None and body.size else None
    return {"reason": None, "max_value": max_value, "channel_stats": stats}


@pixel_udf(STATS_STRUCT)
def image_stats(content: pa.Array, footer: pa.Array) -> pa.Array:
    """Per image: maximum of the trimmed 8-bit body (NULL without footer) and per-channel
    mean and sample deviation of pixels / 255 (untrimmed, gray as three channels)."""
    return pa.array([_stats(b, f) for b, f in _rows(content, footer)], type=_arrow_type(STATS_STRUCT))


@pixel_udf(T.BinaryType())
def png_bytes(pixels: pa.Array, channels: pa.Array, height: pa.Array, width: pa.Array) -> pa.Array:
    """PNG file bytes of CHW 8-bit patches."""
    out = [None if d is None else px.encode_png(px.from_bytes(d, (c, h, w)))
           for d, c, h, w in _rows(pixels, channels, height, width)]
    return pa.array(out, type=pa.binary())


RGB_STRUCT = T.StructType([T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
                           T.StructField("rgb", T.BinaryType())])


def _rgb(blob):
    hwc = px.to_rgb(px.decode_png(blob))
    return {"height": int(hwc.shape[0]), "width": int(hwc.shape[1]), "rgb": np.ascontiguousarray(hwc).tobytes()}


@pixel_udf(RGB_STRUCT)
def png_to_rgb(content: pa.Array) -> pa.Array:
    """Decode PNG bytes and force RGB: ``struct(height, width, rgb)`` with HWC bytes."""
    return pa.array([None if b is None else _rgb(b) for (b,) in _rows(content)], type=_arrow_type(RGB_STRUCT))


@pixel_udf(T.ArrayType(T.FloatType()))
def bytes_as_floats(data: pa.Array) -> pa.Array:
    """8-bit samples as float values, without rescaling."""
    return float_lists([np.frombuffer(d.as_buffer(), np.uint8).astype(np.float32) for d in data.drop_null()], data.is_valid())
