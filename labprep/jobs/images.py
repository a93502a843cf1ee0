"""Image jobs: decoding, pixel steps, crops, image statistics and the patch datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labprep.functions import instrument as ins
from labprep.functions.names import name_is_parseable, with_name_fields
from labprep.functions.tiff import with_header_fields
from labprep.jobs.catalog import DEFAULT_SEED, catalog, subset_specs
from labprep.operators import images as im
from labprep.plans.archive import match_archive
from labprep.plans import patches as pt
from labprep.plans import splits as spl
from labprep.presets import DARK_THRESHOLD, DEFAULT_PATCH_SIZE
from labprep.session import run_dir, write_report
from labprep.sources.files import read_table


def micrographs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "micrographs")


def with_instrument(files: DataFrame, default_footer: int | None = None) -> DataFrame:
    """Add ``detector`` (instrument family or token; NULL for unparseable names) and
    ``footer_rows`` from the file's own name and header, without any join."""
    staged = with_name_fields(with_header_fields(files.select("path", "length", "content")))
    detector = F.when(name_is_parseable("path"), ins.resolved_detector())
    footer = ins.footer_rows(F.col("detector"))
    if default_footer is not None:
        footer = F.coalesce(footer, F.lit(int(default_footer)))
    return (staged.withColumn("detector", detector).withColumn("footer_rows", footer)
            .select("path", "length", "content", "detector", "footer_rows"))


def decode_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels of every decodable image; the reject report comes from a pass that returns no pixels."""
    files = micrographs(spark, data_dir)
    write_report(im.undecodable(files), "decode_images", "rejects")
    return im.decode_images(files)[0]


def _eight_bit(spark, data_dir) -> DataFrame:
    images, _ = im.decode_images(micrographs(spark, data_dir))
    return images.select("path", "height", "width", "channels",
                         im.to_8bit_bytes(F.col("data"), F.col("bits")).alias("data"))


def to_8bit(spark: SparkSession, data_dir: str) -> DataFrame:
    return _eight_bit(spark, data_dir)


def _chw(df: DataFrame) -> DataFrame:
    return df.select("path", F.when(F.col("channels") == 1, F.lit(3)).otherwise(F.col("channels")).alias("channels"),
                     "height", "width",
                     im.channels_first_bytes(F.col("data"), F.col("height"), F.col("width"),
                                             F.col("channels")).alias("data"))


def to_channels_first(spark: SparkSession, data_dir: str) -> DataFrame:
    return _chw(_eight_bit(spark, data_dir))


def _cut(spark, data_dir, job: str, crop_type: str, size: int = DEFAULT_PATCH_SIZE, count: int = 10, seed: int = DEFAULT_SEED,
         default_footer: int | None = None) -> DataFrame:
    """Patches of every trimmed image, cut in one pixel stage; images that give none go to the job's rejects."""
    files = with_instrument(micrographs(spark, data_dir), default_footer)
    reason = im.crop_rejection(im.image_shape(F.col("content")), F.col("footer_rows"), crop_type, size)
    write_report(files.select("path", reason.alias("reason")).where(F.col("reason").isNotNull()), job, "rejects")
    out = im.patch_stage(F.col("content"), F.col("footer_rows"), F.lit(crop_type), F.lit(int(size)), F.lit(int(count)),
                         F.lit(int(seed)), F.col("path"))
    return files.select("path", out.alias("out")).select("path", "out.channels", F.inline("out.patches")).withColumnRenamed("pixels", "data")


def trim_footer(spark: SparkSession, data_dir: str, default_footer: int | None = None) -> DataFrame:
    return _cut(spark, data_dir, "trim_footer", "whole", default_footer=default_footer).select("path", "channels", "height", "width", "data")


def crop_random(spark: SparkSession, data_dir: str, size: int = DEFAULT_PATCH_SIZE, seed: int = DEFAULT_SEED,
                count: int = 10) -> DataFrame:
    """Ten seeded random square crops per trimmed image; images smaller than the crop are rejected."""
    return _cut(spark, data_dir, "crop_random", "random", size, count, seed).select(
        "path", F.col("patch_index").alias("crop_index"), "top", "left", "data")


def crop_grid(spark: SparkSession, data_dir: str, size: int = DEFAULT_PATCH_SIZE) -> DataFrame:
    return _cut(spark, data_dir, "crop_grid", "tiles", size).select("path", "patch_index", "top", "left", "height", "width", "data")


def crop_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cut(spark, data_dir, "crop_whole", "whole").select("path", "patch_index", "height", "width", "data")


def flag_dark_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodable images with a known footer: maximum of the trimmed 8-bit body and the dark flag.

    The footer is passed to the pixel stage as is (NULL for unknown instruments) and rows are
    filtered on the stage's output only, so the header fields are computed once per file.
    """
    files = with_instrument(micrographs(spark, data_dir))
    stats = files.select("path", im.image_stats(F.col("content"), F.col("footer_rows")).alias("s"))
    return (stats.where(F.col("s.reason").isNull() & F.col("s.max_value").isNotNull())
            .select("path", F.col("s.max_value").alias("max_value"),
                    (F.col("s.max_value") < DARK_THRESHOLD).alias("is_dark")))


def match_image_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every readable archive picture, the micrograph that it was saved anew from, if any."""
    matches, rejects = match_archive(read_table(spark, data_dir, "archive_images"), read_table(spark, data_dir, "micrographs"))
    write_report(rejects, "match_image_archive", "rejects")
    return matches


def channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of per-image channel means and mean of per-image sample deviations (pixels / 255)."""
    files = micrographs(spark, data_dir)
    stats = files.select(im.image_stats(F.col("content"), F.lit(None).cast("int")).alias("s"))
    per = stats.where(F.col("s.reason").isNull()).select(F.explode("s.channel_stats").alias("c"))
    return (per.groupBy(F.col("c.channel").alias("channel"))
            .agg(F.avg("c.mean").alias("mean"), F.avg("c.std").alias("std"),
                 F.count(F.lit(1)).alias("n_images")))


def image_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    files = with_instrument(micrographs(spark, data_dir))
    shapes = files.select("detector", "length", im.image_shape(F.col("content")).alias("s"))
    return (shapes.where(F.col("s.reason").isNull())
            .groupBy("detector", F.col("s.bits").alias("bits"), F.col("s.channels").alias("channels"),
                     F.col("s.height").alias("height"), F.col("s.width").alias("width"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("total_bytes")))


# ---- patch datasets ---------------------------------------------------------------------------


def labeled_splits(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Rows of the splits job with the catalog's detector (for the footer height)."""
    cat = catalog(spark, data_dir)
    result = spl.build_splits(spark, cat, subset_specs(spark, data_dir), seed=seed, on_invalid="skip")
    return result.splits.join(cat.select("hash", "detector"), "hash")


def write_patch_store(spark: SparkSession, data_dir: str, crop_type: str = "grid", size: int = DEFAULT_PATCH_SIZE,
                      seed: int = DEFAULT_SEED, default_footer: int | None = None) -> str:
    """Build and store the patch table, partitioned by split, and return its folder.

    Beside it lie ``rejects`` (images without patches, with the reason), ``summary`` (count, type and shape of
    each split's samples) and ``positions``.
    """
    result = pt.cut_patches(labeled_splits(spark, data_dir, seed), micrographs(spark, data_dir),
                            crop_type, size, seed=seed, default_footer=default_footer)
    root = run_dir(spark, "patches")
    return pt.write_patch_dataset(result.rows, root, seed)


def patch_store_rejects(spark: SparkSession, table: str) -> DataFrame:
    """Images that a stored patch table lacks, with the reason."""
    return spark.read.parquet(f"{pt.dataset_root(table)}/rejects")


def build_patch_store(spark: SparkSession, data_dir: str) -> DataFrame:
    root = write_patch_store(spark, data_dir)
    return pt.usable(spark.read.parquet(root)).select(*pt.PATCH_COLUMNS)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pt.dataset_summary(spark.read.parquet(write_patch_store(spark, data_dir)))


def read_patch_samples(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    root = write_patch_store(spark, data_dir)
    return pt.read_patch_table(spark, root, split).select("hash", "patch_index", "label", "pixels")


def write_image_folder(spark: SparkSession, data_dir: str, crop_type: str = "grid", size: int = DEFAULT_PATCH_SIZE,
                       seed: int = DEFAULT_SEED) -> str:
    result = pt.cut_patches(labeled_splits(spark, data_dir, seed), micrographs(spark, data_dir),
                            crop_type, size, seed=seed)
    root = run_dir(spark, "image-folder")
    pt.write_image_folder(result.patches, root)
    return root


def build_image_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    root = write_image_folder(spark, data_dir)
    return (spark.read.schema("filename string, label bigint, labelstr string, original_filename string, "
                              "split string").option("header", True).csv(f"{root}/index")
            .select("split", "filename", "label", "labelstr", "original_filename"))


def read_image_folder_samples(spark: SparkSession, data_dir: str, split: str = "train") -> DataFrame:
    return pt.read_image_folder(spark, write_image_folder(spark, data_dir), split)
