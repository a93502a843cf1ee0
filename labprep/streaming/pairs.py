"""Streaming paired dataset: manifests, scans and micrographs in any order -> pairs as soon as they are complete.

One query reads all three streams. A file is judged when it arrives; a pair waits until both files it names
have come, however long that takes, and is decided in the batch that brings the last of the three. Every batch
writes under its own id and a replayed batch replaces what it wrote, so a restart loses and repeats nothing.

Stored below ``root``, each table in folders ``batch_id=N``:

* ``pairs/``     every pair of every valid manifest
* ``scans/``     per scan file: its content hash and either the processed signal or a reason
* ``images/``    per micrograph: its content hash and either its bytes, from which crops are cut once a pair
  needs them, or a reason
* ``index/``     complete pairs; ``rejects/`` pairs of an unusable file, with the reason
* ``signals/``   one row per scan hash and route, ``crops/`` one row per image hash: ten crops for its pairs
* ``quarantine/`` manifests that are not valid
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labprep.operators.dedup import first_by_key
from labprep.operators.images import image_shape, patch_stage
from labprep.operators.joins import join_wanted, maybe_broadcast
from labprep.plans.pairs import PAIR_ID
from labprep.plans.signals import signal_rows
from labprep.presets import PAIRED_CROP_SIZE, PAIRED_CROPS, PAIRED_FOOTER_ROWS, PAIRS_ROOT
from labprep.session import materialize
from labprep.sources.manifests import explode_pairs, scan_manifests, scan_path
from labprep.streaming.store import read_batches, write_batch

PAIR_SCHEMA = ("manifest_path string, record_index int, sem_index int, route string, finalmat string, xrd_file string, "
               "sem_file string, scan_path string")
SCAN_SCHEMA = "path string, hash16 string, reason string, intensity array<float>"
IMAGE_SCHEMA = "path string, hash16 string, reason string, content binary"
INDEX_SCHEMA = PAIR_SCHEMA + ", scan_hash16 string, image_hash16 string"
INDEX_COLUMNS = [*PAIR_ID, "route", "scan_hash16", "image_hash16"]


def arrivals(manifests: DataFrame, scans: DataFrame, images: DataFrame) -> DataFrame:
    """The three streams of listing rows as one."""
    def tagged(files: DataFrame, kind: str) -> DataFrame:
        return files.select(F.lit(kind).alias("kind"), "path", "length", "modificationTime", "content")

    return tagged(manifests, "manifest").unionByName(tagged(scans, "scan")).unionByName(tagged(images, "image"))


def judged_images(images: DataFrame) -> DataFrame:
    """Hash and either the bytes or a reason; an image must hold a crop above its data bar."""
    shape = image_shape(F.col("content"))
    small = (F.col("s.height") < PAIRED_CROP_SIZE + PAIRED_FOOTER_ROWS) | (F.col("s.width") < PAIRED_CROP_SIZE)
    staged = images.select("path", "hash16", "content", shape.alias("s"))
    reason = F.coalesce(F.concat(F.lit("bad_image: "), "s.reason"), F.when(small, "bad_image: too small"))
    return staged.withColumn("reason", reason).select("path", "hash16", "reason", F.when(F.col("reason").isNull(), F.col("content")).alias("content"))


def _until(spark: SparkSession, root: str, name: str, schema: str, batch_id: int) -> DataFrame:
    """The rows of all batches up to ``batch_id``."""
    return read_batches(spark, f"{root}/{name}", schema).where(F.col("batch_id") <= batch_id)


def _earlier(spark: SparkSession, root: str, name: str, schema: str, batch_id: int) -> DataFrame:
    rows = read_batches(spark, f"{root}/{name}", schema)
    return spark.createDataFrame([], schema + ", batch_id int") if rows is None else rows.where(F.col("batch_id") < batch_id)


def wanted_rows(spark: SparkSession, root: str, name: str, schema: str, wanted: DataFrame, key: list[str]) -> DataFrame:
    """The stored row of each file in ``wanted``, which has ``path``, ``hash16``, ``batch_id`` and a unique ``key``.

    Signals and images are large, so only the batches that hold a wanted file are read, and only wanted rows are moved.
    """
    wanted = materialize(wanted)
    batches = [r.batch_id for r in wanted.select("batch_id").distinct().collect()]
    stored = read_batches(spark, f"{root}/{name}", schema).where(F.col("batch_id").isin(batches)).drop("reason")
    # A batch may bring a file twice.
    return join_wanted(stored, wanted, ["path", "hash16", "batch_id"]).dropDuplicates(key)


def process_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int, seed: int = 0, folder: str = PAIRS_ROOT) -> None:
    """Judge one batch of arrived files and decide every pair that it completes."""
    files = batch.withColumn("hash16", F.substring(F.sha2("content", 256), 1, 16)).persist()
    try:
        records, invalid = scan_manifests(files.where("kind = 'manifest'"), folder)
        write_batch(explode_pairs(records).withColumn("scan_path", scan_path("xrd_file", folder)), f"{root}/pairs", batch_id)
        write_batch(invalid, f"{root}/quarantine", batch_id)
        scans, images = files.where("kind = 'scan'"), files.where("kind = 'image'")
        write_batch(join_wanted(signal_rows(scans), scans.select("path", "hash16"), "path").select("path", "hash16", "reason", "intensity"),
                    f"{root}/scans", batch_id)
        write_batch(judged_images(images), f"{root}/images", batch_id)
    finally:
        files.unpersist()

    # A pair can only become complete if it is new itself or names a file that is.
    pairs = _until(spark, root, "pairs", PAIR_SCHEMA, batch_id)
    all_scans, all_images = (first_by_key(_until(spark, root, n, s, batch_id).select("path", "hash16", "reason", "batch_id"), "path", "batch_id")
                             for n, s in (("scans", SCAN_SCHEMA), ("images", IMAGE_SCHEMA)))

    def named(files: DataFrame, path: str, kind: str) -> DataFrame:
        return maybe_broadcast(materialize(files.select(F.col("path").alias(path), F.col("hash16").alias(f"{kind}_hash16"),
                                                        F.col("reason").alias(f"{kind}_reason"), F.col("batch_id").alias(f"{kind}_batch"))))

    complete = pairs.join(named(all_scans, "scan_path", "scan"), "scan_path").join(named(all_images, "sem_file", "image"), "sem_file")
    decided = materialize(complete.where(F.greatest("batch_id", "scan_batch", "image_batch") == batch_id)
                          .withColumn("reason", F.coalesce(F.concat(F.lit("bad_scan: "), "scan_reason"), "image_reason")))
    write_batch(decided.where("reason IS NOT NULL").select(*PAIR_ID, "xrd_file", "sem_file", "reason"), f"{root}/rejects", batch_id)
    complete = decided.where("reason IS NULL")
    write_batch(complete.select([c.split()[0] for c in INDEX_SCHEMA.split(", ")]), f"{root}/index", batch_id)

    paired = _earlier(spark, root, "index", INDEX_SCHEMA, batch_id)
    # A missing route is a route of its own; the text keeps it apart from every written one.
    route = F.to_json(F.struct("route")).alias("route_key")
    scans = complete.select(F.col("scan_path").alias("path"), F.col("scan_hash16").alias("hash16"), F.col("scan_batch").alias("batch_id"), "route", route)
    known = paired.select(F.col("scan_hash16").alias("hash16"), route).distinct()
    wanted = first_by_key(scans, ["hash16", "route_key"], "path").join(known, ["hash16", "route_key"], "left_anti")
    signals = wanted_rows(spark, root, "scans", SCAN_SCHEMA, wanted, ["hash16", "route_key"])
    write_batch(signals.select("hash16", "route", "intensity"), f"{root}/signals", batch_id)
    images = complete.select(F.col("sem_file").alias("path"), F.col("image_hash16").alias("hash16"), F.col("image_batch").alias("batch_id"))
    known = paired.select(F.col("image_hash16").alias("hash16")).distinct()
    needed = first_by_key(images, "hash16", "path").join(known, "hash16", "left_anti")
    contents = wanted_rows(spark, root, "images", IMAGE_SCHEMA, needed, ["hash16"])
    crops = patch_stage(F.col("content"), F.lit(PAIRED_FOOTER_ROWS), F.lit("random"), F.lit(PAIRED_CROP_SIZE), F.lit(PAIRED_CROPS),
                        F.lit(int(seed)), F.sha2("content", 256))
    write_batch(contents.select("hash16", crops.alias("out")).select("hash16", "out.channels", F.col("out.patches").alias("crops")),
                f"{root}/crops", batch_id)


def start_paired_stream(spark: SparkSession, files: DataFrame, root: str, checkpoint: str, available_now: bool = True, seed: int = 0):
    """Start the query over the combined stream of ``arrivals``."""
    writer = files.writeStream.foreachBatch(lambda batch, i: process_batch(spark, batch, root, i, seed)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every complete pair as of the last committed batch."""
    return read_batches(spark, f"{root}/index", INDEX_SCHEMA).select(INDEX_COLUMNS)


def waiting_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs that still wait, and for which files; one that names no scan or image waits for good."""
    pairs = read_batches(spark, f"{root}/pairs", PAIR_SCHEMA)
    for name, schema, path in (("scan", SCAN_SCHEMA, "scan_path"), ("image", IMAGE_SCHEMA, "sem_file")):
        known = read_batches(spark, f"{root}/{name}s", schema).select(F.col("path").alias(path), F.lit(False).alias(f"no_{name}")).distinct()
        pairs = pairs.join(maybe_broadcast(known), path, "left")
    waits = [F.coalesce(f"no_{name}", F.lit(True)).alias(f"no_{name}") for name in ("scan", "image")]
    return pairs.select(*PAIR_ID, "xrd_file", "sem_file", *waits).where(F.col("no_scan") | F.col("no_image"))
