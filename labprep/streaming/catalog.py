"""Streaming catalog: micrograph files as they arrive -> the current deduplicated catalog.

Every micro-batch is turned into clean catalog rows (name fields, header rules, cleaning,
hash) and appended under its batch id. The catalog is the upsert of all batches by hash: per
hash the row with the smallest file name, so a smaller path that arrives late replaces the
earlier one and the result equals the batch catalog over all files, whatever the arrival
order or batch sizes. Cleaning is per row, so cleaning before or after the merge is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labprep.operators.dedup import first_by_key
from labprep.plans import catalog as cat
from labprep.session import path_exists
from labprep.sources.files import LISTING_SCHEMA
from labprep.streaming.store import read_merged, write_batch

CATALOG_SCHEMA = ("material string, magnification string, resolution string, hfw double, "
                  "starting_material string, calcination_temp string, calcination_time string, "
                  "aging_time string, aging_temp string, aging_humidity string, aging_oxygen string, "
                  "impurity string, impurity_concentration string, detector string, coating string, "
                  "replicate string, particle string, image string, date string, detector_mode string, "
                  "file_name string, hash string")


def clean_rows(files: DataFrame) -> DataFrame:
    """Clean catalog rows of a set of files, one per distinct hash within the set."""
    unique = first_by_key(cat.raw_catalog_rows(files), "hash", "file_name")
    return cat.clean_fields(cat.with_header_rules(unique)).select(*cat.CATALOG_COLUMNS)


def read_listing_stream(spark: SparkSession, location: str, files_per_batch: int | None = None,
                        source: str = "listing", glob: str | None = None) -> DataFrame:
    """A stream of listing rows (``path, modificationTime, length, content``).

    ``source="listing"`` reads Parquet listing files landing in ``location``;
    ``source="files"`` reads the instrument files themselves as they land, with Spark's
    binary-file source (optionally only names matching ``glob``).
    """
    if source not in ("listing", "files"):
        raise ValueError(f"source must be 'listing' or 'files', not {source!r}")
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    if source == "listing":
        return reader.schema(LISTING_SCHEMA).parquet(location)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    binary_schema = "path string, modificationTime timestamp, length bigint, content binary"
    return (reader.format("binaryFile").schema(binary_schema).load(location)
            .select(*[f.name for f in LISTING_SCHEMA.fields]))


def current_catalog(spark: SparkSession, root: str) -> DataFrame | None:
    """The catalog as of the last committed batch (upsert of all batches by hash)."""
    merged = read_merged(spark, f"{root}/catalog", "hash", "file_name", CATALOG_SCHEMA)
    return None if merged is None else merged.select(*cat.CATALOG_COLUMNS)


def start_catalog_ingest(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Start the ingest query: each batch's clean rows and short-name rejects under ``root``."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(clean_rows(batch), f"{root}/catalog", batch_id)
        write_batch(cat.short_name_rejects(batch), f"{root}/rejects", batch_id)

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merge_catalog(spark: SparkSession, existing: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert ``update`` into ``existing`` by hash: per hash the smaller file name wins.

    Nothing is deleted; merging the same update twice changes nothing.
    """
    return cat.merge_catalogs(existing, update)


def write_catalog_version(catalog: DataFrame, root: str, version: int) -> str:
    """Store a merged catalog as a new numbered version; returns its folder."""
    path = f"{root.rstrip('/')}/version={int(version)}"
    catalog.write.mode("overwrite").parquet(path)
    return path


def latest_version(spark: SparkSession, root: str) -> int | None:
    """Highest committed version number under ``root``."""
    if not path_exists(spark, root):
        return None
    versions = spark.read.parquet(root).select("version").distinct().agg(F.max("version")).first()[0]
    return None if versions is None else int(versions)
