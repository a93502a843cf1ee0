"""Cross-source reports: unusable inputs, output file names and the class vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labprep.functions.names import name_is_parseable
from labprep.jobs import catalog as jc
from labprep.jobs import pairs as jp
from labprep.jobs.images import labeled_splits, with_instrument
from labprep.operators import images as im
from labprep.operators.joins import join_wanted
from labprep.operators.labels import encode_labels
from labprep.plans import splits as spl
from labprep.presets import DEFAULT_PATCH_SIZE
from labprep.sources import manifests as mf
from labprep.sources.files import read_table
from labprep.sources.scans import not_hidden, read_scans


def quarantine_bad_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed source file that no job can use, with the first reason that applies."""
    images = read_table(spark, data_dir, "micrographs").where(not_hidden("path"))
    short = images.where(~name_is_parseable("path")).select(
        F.lit("micrographs").alias("table"), "path", F.lit("short_name").alias("reason"))
    shapes = images.where(name_is_parseable("path")).select("path", im.image_shape(F.col("content")).alias("s"))
    bad_images = shapes.where(F.col("s.reason").isNotNull()).select(
        F.lit("micrographs").alias("table"), "path", F.lit("bad_image").alias("reason"))
    scans = read_scans(read_table(spark, data_dir, "diffraction_files").where(not_hidden("path")))
    bad_scans = scans.where(F.col("reason").isNotNull()).select(
        F.lit("diffraction_files").alias("table"), "path", "reason")
    _, bad_json = mf.scan_manifests(read_table(spark, data_dir, "manifest_files"))
    return short.unionByName(bad_images).unionByName(bad_scans).unionByName(bad_json)


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train pool's class vocabulary with per-class rows, the class count and the route count."""
    specs = jc.subset_specs(spark, data_dir)
    pool = encode_labels(spl.train_pool(jc.catalog(spark, data_dir), specs))
    classes = pool.groupBy("label", "label_str").agg(F.count(F.lit(1)).alias("n_rows"))
    n_classes = classes.agg(F.count(F.lit(1))).scalar()
    n_routes = jp.pairs(spark, data_dir).agg(F.count_distinct("route")).scalar()
    return classes.select("label", "label_str", "n_rows", n_classes.cast("long").alias("n_classes"),
                          n_routes.cast("long").alias("n_routes"))


def patch_names(spark: SparkSession, data_dir: str, size: int = DEFAULT_PATCH_SIZE,
                seed: int = jc.DEFAULT_SEED) -> DataFrame:
    """Names of the grid patches the image-folder build writes, from image geometry alone.

    Reads each image's shape (no pixels leave the decoder) and counts its tiles:
    ``(H - footer) div N`` rows times ``ceil(W / N)`` columns.
    """
    labeled = labeled_splits(spark, data_dir, seed)
    wanted = labeled.select("file_name", "hash", "label_str").distinct()
    files = with_instrument(read_table(spark, data_dir, "micrographs"))
    shaped = (join_wanted(files, wanted.withColumnRenamed("file_name", "path"), "path")
              .withColumnRenamed("path", "file_name")
              .select("file_name", "hash", "label_str", "footer_rows",
                      im.image_shape(F.col("content")).alias("s")))
    body = F.col("s.height") - F.col("footer_rows")
    tiles = (F.floor(body / size) * F.ceil(F.col("s.width") / size)).cast("int")
    ok = F.col("s.reason").isNull() & F.col("footer_rows").isNotNull() & (body >= size) & (F.col("s.width") >= size)
    counted = shaped.where(ok).select("file_name", "hash", "label_str", tiles.alias("n"))
    return counted.select(
        F.lit("patch").alias("kind"), F.col("file_name").alias("source_path"),
        F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("i"), "hash", "label_str"
    ).select("kind", "source_path",
             F.format_string("%s-%s-%d.png", F.substring("hash", 1, 16), F.col("label_str"), F.col("i")).alias("name"))


def paired_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the stored signals and paired crops of a paired build."""
    index = jp.write_paired_dataset(spark, data_dir).index
    signals = index.select(F.lit("signal").alias("kind"), F.col("xrd_file").alias("source_path"),
                           F.format_string("xrd/%s-%s.npy", F.col("scan_hash16"), F.col("route")).alias("name"))
    images = read_table(spark, data_dir, "micrographs").select(
        F.col("path").alias("sem_file"), F.substring(F.sha2(F.col("content"), 256), 1, 16).alias("image_hash16"))
    wanted = index.select("sem_file", "route", "crop_index").distinct()
    crops = (wanted.join(images, "sem_file")
             .select(F.lit("paired_crop").alias("kind"), F.col("sem_file").alias("source_path"),
                     F.format_string("sem/%s-%s-%d.png", F.col("image_hash16"), F.col("route"),
                                     F.col("crop_index")).alias("name")))
    return signals.unionByName(crops)


def artifact_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every output file name of the image-folder and paired builds, one row per (kind, name)."""
    both = patch_names(spark, data_dir).unionByName(paired_names(spark, data_dir))
    return both.groupBy("kind", "name").agg(F.min("source_path").alias("source_path")) \
        .select("kind", "source_path", "name")


# ---- reference SQL (DuckDB, over the input tables registered as views) ----------------------

DISTINCT_CLASSES_SQL = jc._SUBSETS_CTE + """
SELECT d.label, d.label_str, count(*) AS n_rows,
       (SELECT count(*) FROM dictionary) AS n_classes,
       (""" + jp._RECORDS_CTE + """ SELECT count(DISTINCT route) FROM pairs) AS n_routes
FROM members m JOIN dictionary d ON d.label_str = m.label_str
WHERE m.subset = 'train'
GROUP BY d.label, d.label_str
"""
