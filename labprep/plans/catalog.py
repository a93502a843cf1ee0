"""Catalog job: micrograph files -> one clean 22-column row per distinct file content.

The job reads each file once. In that single scan it hashes the bytes (SHA-256), parses the
name into 19 fields and lifts five instrument-header fields from the TIFF header, all with
native expressions. File content is then dropped, so the deduplication shuffle moves only
narrow metadata rows. Cleaning runs after deduplication, on one row per content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labprep.functions import instrument as ins
from labprep.functions import typed
from labprep.functions.names import (canonical_material, canonical_starting_material,
                                     name_is_parseable, normalize_particle, normalize_replicate,
                                     strip_units, with_name_fields)
from labprep.functions.tiff import HEADER_FIELDS, ini_value, with_header_fields, with_header_text
from labprep.operators.dedup import first_by_key
from labprep.presets import NAME_FIELDS
from labprep.sources.files import listed

CATALOG_COLUMNS = NAME_FIELDS + ["detector_mode", "file_name", "hash"]


@dataclass
class CatalogResult:
    """The catalog and the files that could not enter it, with a reason."""
    catalog: DataFrame
    rejects: DataFrame


def parsed_names(files: DataFrame) -> DataFrame:
    """``path`` and the 19 raw name fields of every file with a parseable name, hidden and empty ones too."""
    accepted = files.where(name_is_parseable("path")).select("path")
    return with_name_fields(accepted).select("path", *NAME_FIELDS)


def short_name_rejects(files: DataFrame) -> DataFrame:
    """Listed files whose names have fewer than 13 tokens. Reads only paths and lengths."""
    return (files.where(listed(files) & ~name_is_parseable("path"))
            .select(F.lit("micrographs").alias("table"), "path", F.lit("short_name").alias("reason")))


def raw_catalog_rows(files: DataFrame) -> DataFrame:
    """One row per accepted file: raw name fields, header fields, ``file_name`` and ``hash``."""
    accepted = files.where(listed(files) & name_is_parseable("path")).select("path", "content")
    staged = with_name_fields(with_header_fields(accepted))
    return staged.select(*NAME_FIELDS, *HEADER_FIELDS, F.col("path").alias("file_name"),
                         F.sha2(F.col("content"), 256).alias("hash"))


def with_header_rules(rows: DataFrame) -> DataFrame:
    """Resolve detector mode, instrument (Detector) and field width from header and name."""
    resolved = ins.instrument_resolved()
    return (rows
            .withColumn("detector_mode", ins.detector_mode())
            .withColumn("hfw", ins.field_width("hfw", "hfw_m", resolved))
            .withColumn("detector", ins.resolved_detector()))


def clean_fields(rows: DataFrame) -> DataFrame:
    """Canonical materials, unit-free numbers and normalised replicate and particle tokens."""
    return (rows
            .withColumn("material", canonical_material("material"))
            .withColumn("starting_material", canonical_starting_material("starting_material"))
            .withColumn("magnification", strip_units("magnification"))
            .withColumn("calcination_temp", strip_units("calcination_temp"))
            .withColumn("aging_temp", strip_units("aging_temp"))
            .withColumn("particle", normalize_particle("particle"))
            .withColumn("replicate", normalize_replicate("replicate")))


def build_catalog(files: DataFrame) -> CatalogResult:
    """Files -> the deduplicated catalog (smallest path per content, chosen before any filter)."""
    rows = raw_catalog_rows(files)
    unique = first_by_key(rows, "hash", "file_name")
    catalog = clean_fields(with_header_rules(unique)).select(*CATALOG_COLUMNS)
    return CatalogResult(catalog=catalog, rejects=short_name_rejects(files))


def build_typed_catalog(files: DataFrame) -> DataFrame:
    """One row per catalog row with comparable values: hours, pixels, percent, a capture date and the image token.

    The capture date is the header's, else the name's. Some names have their image and date tokens swapped:
    then only the image token is a date, and the date token names the image.
    """
    accepted = files.where(listed(files) & name_is_parseable("path")).select("path", "content")
    header_date = typed.slashed_date(ini_value(F.col("header_text"), "User", "Date"))
    rows = with_name_fields(with_header_text(accepted)).select(
        *NAME_FIELDS, F.col("path").alias("file_name"), F.sha2("content", 256).alias("hash"), header_date.alias("header_date"))
    image, date = typed.without_dot(F.col("image")), typed.without_dot(F.col("date"))
    swapped = typed.compact_date(image).isNotNull() & typed.compact_date(date).isNull()
    return first_by_key(rows, "hash", "file_name").select(
        "hash", "file_name", typed.hours(F.col("calcination_time")).alias("calcination_hours"),
        typed.hours(F.col("aging_time")).alias("aging_hours"), typed.pixel_size(F.col("resolution"), 1).alias("width_px"),
        typed.pixel_size(F.col("resolution"), 2).alias("height_px"), typed.percent_humidity(F.col("aging_humidity")).alias("humidity_percent"),
        F.coalesce("header_date", typed.compact_date(date), typed.compact_date(image)).alias("capture_date"),
        F.when(swapped, date).otherwise(image).alias("image"))


def write_catalog(catalog: DataFrame, path: str) -> None:
    """Write the catalog as CSV with a header line (one part file per task)."""
    catalog.write.mode("overwrite").option("header", True).csv(path)


def catalog_value_counts(catalog: DataFrame) -> DataFrame:
    """Per (field, value): the number of catalog rows carrying that value.

    One stacked projection and one aggregate; ``hfw`` is shown as its shortest decimal text.
    """
    fields = NAME_FIELDS + ["detector_mode"]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"),
                 (F.col(f).cast("string") if f != "hfw" else _shortest_decimal(F.col(f))).alias("value"))
        for f in fields]))
    return (catalog.select(stacked.alias("fv"))
            .groupBy(F.col("fv.field").alias("field"), F.col("fv.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("n")))


def _shortest_decimal(c):
    """Shortest decimal text of a double (``3.06``, ``5.0``), matching Python's ``repr``."""
    return c.cast("string")


def merge_catalogs(existing: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert by content hash: per hash the row with the smaller ``file_name``; nothing deleted.

    Idempotent and order-independent, so merging the same update twice changes nothing.
    """
    both = existing.unionByName(update.select(*existing.columns))
    return first_by_key(both, "hash", "file_name").select(*existing.columns)
