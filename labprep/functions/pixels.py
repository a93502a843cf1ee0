"""Per-image pixel helpers, run inside Arrow-batched UDFs on the executors.

Spark has no pixel types, so decoded images travel as bytes plus their shape. These small
NumPy functions do the per-image work (TIFF decoding, bit-depth conversion, channel order,
footer trimming, cropping, PNG encoding); Spark distributes the images across tasks.

Only what the instrument data needs is decoded: uncompressed baseline TIFF (one or more
strips, chunky samples, 8 or 16 bits, 1, 3 or 4 channels, either byte order).
"""

from __future__ import annotations

import hashlib
import struct
import zlib
from dataclasses import dataclass

import numpy as np

from labprep.functions.strips import unpack

_TYPE_SIZES = {1: 1, 2: 1, 3: 2, 4: 4, 6: 1, 7: 1, 8: 2, 9: 4, 16: 8}


class DecodeError(ValueError):
    """A file that is not a complete image this decoder supports; the message is the reason."""


@dataclass
class Image:
    """Decoded samples in row-major HWC order (``uint8`` or ``uint16``)."""
    pixels: np.ndarray  # (H, W, C)

    @property
    def height(self) -> int:
        return int(self.pixels.shape[0])

    @property
    def width(self) -> int:
        return int(self.pixels.shape[1])

    @property
    def channels(self) -> int:
        return int(self.pixels.shape[2])

    @property
    def bits(self) -> int:
        return 16 if self.pixels.dtype == np.uint16 else 8


def _ifd_entries(blob: bytes, order: str) -> dict[int, list[int]]:
    if len(blob) < 8:
        raise DecodeError("truncated")
    (ifd,) = struct.unpack_from(order + "I", blob, 4)
    if ifd + 2 > len(blob):
        raise DecodeError("truncated")
    (n,) = struct.unpack_from(order + "H", blob, ifd)
    if ifd + 2 + 12 * n > len(blob):
        raise DecodeError("truncated")
    tags: dict[int, list[int]] = {}
    for i in range(n):
        at = ifd + 2 + 12 * i
        tag, kind, count = struct.unpack_from(order + "HHI", blob, at)
        size = _TYPE_SIZES.get(kind)
        if size is None or kind not in (3, 4) or tag in tags:
            continue
        total = size * count
        where = at + 8 if total <= 4 else struct.unpack_from(order + "I", blob, at + 8)[0]
        if where + total > len(blob):
            raise DecodeError("truncated")
        code = "H" if kind == 3 else "I"
        tags[tag] = list(struct.unpack_from(order + code * count, blob, where))
    return tags


def _unpacked(strips: list[bytes], compression: int, strip_bytes: int, need: int) -> list[bytes]:
    """The samples of compressed strips, which all but the last hold ``strip_bytes`` of."""
    out = []
    for i, strip in enumerate(strips):
        expected = min(strip_bytes, need - i * strip_bytes)
        try:
            part = unpack(strip, compression)
        except ValueError as error:
            raise DecodeError(str(error)) from None
        if len(part) < expected:
            raise DecodeError("truncated")
        out.append(part[:expected])
    return out


def decode_tiff(blob: bytes | None, compressed: bool = False) -> Image:
    """Decode a TIFF, with ``compressed`` also one packed by LZW, PackBits or Deflate.

    Anything else raises ``DecodeError`` with a reason.
    """
    if not blob:
        raise DecodeError("empty")
    magic = bytes(blob[:4])
    if magic == b"II*\x00":
        order = "<"
    elif magic == b"MM\x00*":
        order = ">"
    else:
        raise DecodeError("not a TIFF")
    tags = _ifd_entries(blob, order)
    try:
        width, height = tags[256][0], tags[257][0]
        offsets, counts = tags[273], tags[279]
    except KeyError as exc:
        raise DecodeError(f"missing tag {exc.args[0]}") from None
    channels = tags.get(277, [1])[0]
    bits = tags.get(258, [1])
    compression = tags.get(259, [1])[0]
    if compression != 1 and not compressed:
        raise DecodeError("unsupported: compressed")
    if compression != 1 and tags.get(317, [1])[0] != 1:
        raise DecodeError("unsupported: predictor")
    if tags.get(284, [1])[0] != 1:
        raise DecodeError("unsupported: planar samples")
    if channels not in (1, 3, 4) or len(set(bits)) != 1 or bits[0] not in (8, 16):
        raise DecodeError(f"unsupported: {channels} channels of {bits} bits")
    if tags.get(339, [1])[0] != 1:
        raise DecodeError("unsupported: sample format")
    depth = bits[0] // 8
    need = width * height * channels * depth
    parts = []
    for off, cnt in zip(offsets, counts):
        if off + cnt > len(blob):
            raise DecodeError("truncated")
        parts.append(blob[off:off + cnt])
    if compression != 1:
        parts = _unpacked(parts, compression, tags.get(278, [height])[0] * width * channels * depth, need)
    data = b"".join(parts)
    if len(data) < need or width == 0 or height == 0:
        raise DecodeError("truncated")
    dtype = np.dtype(np.uint8) if depth == 1 else np.dtype(order + "u2")
    pixels = np.frombuffer(data[:need], dtype=dtype).reshape(height, width, channels)
    return Image(pixels.astype(np.uint16) if depth == 2 else pixels)


def samples_bytes(pixels: np.ndarray) -> bytes:
    """Samples as bytes; 16-bit samples little-endian."""
    return pixels.astype("<u2").tobytes() if pixels.dtype == np.uint16 else pixels.astype(np.uint8).tobytes()


def from_bytes(data: bytes, shape: tuple[int, ...], bits: int = 8) -> np.ndarray:
    dtype = np.dtype("<u2") if bits == 16 else np.dtype(np.uint8)
    return np.frombuffer(data, dtype=dtype).reshape(shape)


def to_8bit(pixels: np.ndarray) -> np.ndarray:
    """16-bit samples -> ``floor(v / 256)``; 8-bit samples unchanged."""
    if pixels.dtype == np.uint8:
        return pixels
    return (pixels.astype(np.uint16) >> 8).astype(np.uint8)


def to_channels_first(hwc: np.ndarray) -> np.ndarray:
    """HWC -> CHW; one channel becomes three identical planes, RGBA keeps four."""
    chw = np.transpose(hwc, (2, 0, 1))
    if chw.shape[0] == 1:
        chw = np.repeat(chw, 3, axis=0)
    return np.ascontiguousarray(chw)


def trim_rows(chw: np.ndarray, rows: int) -> np.ndarray:
    """Drop ``rows`` bottom rows of every channel; nothing is left of an image with fewer rows."""
    return chw[:, : max(0, chw.shape[1] - rows), :]


def grid_boxes(height: int, width: int, n: int) -> list[tuple[int, int, int, int]]:
    """``(top, left, h, w)`` tiles: H div N rows centred vertically, ceil(W / N) columns from 0,
    the last possibly narrower; numbered row by row."""
    rows = height // n
    if rows == 0:
        return []
    top0 = (height % n) // 2
    cols = -(-width // n)
    return [(top0 + r * n, c * n, n, min(n, width - c * n)) for r in range(rows) for c in range(cols)]


def random_offset(seed: int, key: str, index: int, axis: str, span: int) -> int:
    """Seeded offset in ``0..span-1``: the first 8 hex digits of md5(seed:key:index:axis) mod span.

    The same value is computed by ``operators.images.random_offset_col`` in the JVM.
    """
    digest = hashlib.md5(f"{seed}:{key}:{index}:{axis}".encode()).hexdigest()
    return int(digest[:8], 16) % span


def random_boxes(height: int, width: int, n: int, count: int, seed: int, key: str) -> list[tuple[int, int, int, int]]:
    """``count`` independent ``n x n`` crops; raises ``DecodeError`` when the image is too small."""
    if height < n or width < n:
        raise DecodeError(f"too small: {height}x{width} for crop {n}")
    return [(random_offset(seed, key, i, "top", height - n + 1), random_offset(seed, key, i, "left", width - n + 1), n, n)
            for i in range(count)]


def crop(chw: np.ndarray, box: tuple[int, int, int, int]) -> np.ndarray:
    top, left, h, w = box
    return chw[:, top:top + h, left:left + w]


def _png_chunk(kind: bytes, data: bytes) -> bytes:
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)


def encode_png(chw: np.ndarray) -> bytes:
    """8-bit RGB (3 channels) or RGBA (4 channels) PNG of a channels-first image."""
    channels, height, width = chw.shape
    color = {1: 0, 3: 2, 4: 6}[channels]
    hwc = np.ascontiguousarray(np.transpose(chw, (1, 2, 0))).astype(np.uint8)
    raw = np.zeros((height, 1 + width * channels), dtype=np.uint8)
    raw[:, 1:] = hwc.reshape(height, width * channels)
    header = struct.pack(">IIBBBBB", width, height, 8, color, 0, 0, 0)
    return (b"\x89PNG\r\n\x1a\n" + _png_chunk(b"IHDR", header)
            + _png_chunk(b"IDAT", zlib.compress(raw.tobytes(), 6)) + _png_chunk(b"IEND", b""))


def _paeth(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    p = a.astype(np.int16) + b - c
    pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
    return np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c)).astype(np.uint8)


def decode_png(blob: bytes) -> np.ndarray:
    """HWC ``uint8`` samples of an 8-bit, non-interlaced gray, RGB, gray+alpha or RGBA PNG."""
    if blob[:8] != b"\x89PNG\r\n\x1a\n":
        raise DecodeError("not a PNG")
    at, idat, header = 8, [], None
    while at + 8 <= len(blob):
        (size,) = struct.unpack_from(">I", blob, at)
        kind = blob[at + 4: at + 8]
        data = blob[at + 8: at + 8 + size]
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", data)
        elif kind == b"IDAT":
            idat.append(data)
        elif kind == b"IEND":
            break
        at += 12 + size
    if header is None:
        raise DecodeError("no PNG header")
    width, height, depth, color, _, _, interlace = header
    channels = {0: 1, 2: 3, 4: 2, 6: 4}.get(color)
    if depth != 8 or channels is None or interlace:
        raise DecodeError("unsupported PNG")
    stride = width * channels
    raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8).reshape(height, 1 + stride)
    out = np.zeros((height, stride), dtype=np.uint8)
    prev = np.zeros(stride, dtype=np.uint8)
    for r in range(height):
        kind, line = raw[r, 0], raw[r, 1:].copy()
        if kind == 1:
            for i in range(channels, stride):
                line[i] = (int(line[i]) + int(line[i - channels])) & 0xFF
        elif kind == 2:
            line = (line.astype(np.uint16) + prev).astype(np.uint8)
        elif kind == 3:
            for i in range(stride):
                left = int(line[i - channels]) if i >= channels else 0
                line[i] = (int(line[i]) + ((left + int(prev[i])) >> 1)) & 0xFF
        elif kind == 4:
            for i in range(stride):
                a = int(line[i - channels]) if i >= channels else 0
                c = int(prev[i - channels]) if i >= channels else 0
                line[i] = (int(line[i]) + int(_paeth(np.array(a), np.array(prev[i]), np.array(c)))) & 0xFF
        out[r] = line
        prev = line
    return out.reshape(height, width, channels)


def to_rgb(hwc: np.ndarray) -> np.ndarray:
    """Force three channels: gray is repeated, alpha dropped."""
    channels = hwc.shape[2]
    if channels == 1 or channels == 2:
        return np.repeat(hwc[:, :, :1], 3, axis=2)
    return hwc[:, :, :3]
