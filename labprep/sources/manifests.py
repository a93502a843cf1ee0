"""Pairing manifests: JSON arrays of ``{route, finalmat, xrd_file, sem_files}`` records.

Manifests arrive as file listings. Each file is parsed inside its own row with ``from_json``
against an explicit schema, so no file is read twice and a malformed file can be set aside
whole (quarantined) instead of failing the job or yielding half its records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labprep.presets import PAIRS_ROOT
from labprep.sources.files import base_name

RECORD_SCHEMA = T.StructType([
    T.StructField("route", T.StringType()),
    T.StructField("finalmat", T.StringType()),
    T.StructField("xrd_file", T.StringType()),
    T.StructField("sem_files", T.ArrayType(T.StringType())),
])
MANIFEST_SCHEMA = T.ArrayType(RECORD_SCHEMA)

RECORD_COLUMNS = ["manifest_path", "record_index", "route", "finalmat", "xrd_file", "sem_files"]


def in_folder(path: Column | str, folder: str, suffix: str) -> Column:
    """Entries directly inside ``folder`` (no subfolders) with a case-sensitive ``suffix``,
    listed the way a binary-file reader lists them (base name not starting with ``_`` or ``.``)."""
    p = F.col(path) if isinstance(path, str) else path
    root = folder.rstrip("/") + "/"
    rest = F.substring(p, len(root) + 1, F.length(p))
    name = base_name(p)
    return (p.startswith(root) & ~rest.contains("/") & p.endswith(suffix)
            & ~name.startswith("_") & ~name.startswith("."))


def with_records(files: DataFrame) -> DataFrame:
    """Add ``records`` (the parsed array) and ``valid``.

    A file is valid when it is UTF-8 text holding exactly one JSON array that parses against
    the record schema; white space around the array does not matter. Cut-off files, other
    encodings, other JSON values and several arrays in one file are invalid.
    """
    text = F.btrim(F.try_validate_utf8(F.col("content").cast("string")), F.lit(" \t\r\n"))
    # Parsed inside an outer array: from_json alone would ignore what follows the first array.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(MANIFEST_SCHEMA), {"mode": "PERMISSIVE"})
    shaped = text.startswith("[") & text.endswith("]")
    staged = files.select("path", parsed.alias("__arrays"), shaped.alias("__shaped"))
    records = F.when(F.col("__shaped") & (F.size("__arrays") == 1), F.get("__arrays", F.lit(0)))
    return staged.select("path", records.alias("records")).withColumn("valid", F.col("records").isNotNull())


def scan_manifests(files: DataFrame, folder: str = PAIRS_ROOT) -> tuple[DataFrame, DataFrame]:
    """``(records, rejects)`` from every ``*.json`` manifest directly in ``folder``.

    ``records`` has one row per record in file and array order (``record_index`` from 0);
    repeats stay. ``rejects`` lists invalid files with reason ``bad_json``.
    """
    manifests = with_records(files.where(in_folder("path", folder, ".json")).select("path", "content"))
    records = (manifests.where("valid")
               .select(F.col("path").alias("manifest_path"), F.posexplode("records").alias("record_index", "r"))
               .select("manifest_path", F.col("record_index").cast("int").alias("record_index"),
                       "r.route", "r.finalmat", "r.xrd_file", "r.sem_files"))
    rejects = manifests.where(~F.col("valid")).select(
        F.lit("manifest_files").alias("table"), "path", F.lit("bad_json").alias("reason"))
    return records, rejects


def explode_pairs(records: DataFrame) -> DataFrame:
    """One row per (record, image file) with ``sem_index``; NULL or empty lists give no row."""
    return (records.select("manifest_path", "record_index", "route", "finalmat", "xrd_file",
                           F.posexplode("sem_files").alias("sem_index", "sem_file"))
            .select("manifest_path", "record_index", F.col("sem_index").cast("int").alias("sem_index"),
                    "route", "finalmat", "xrd_file", "sem_file"))


def scan_path(xrd_file: Column | str = "xrd_file", folder: str = PAIRS_ROOT) -> Column:
    """Full path of a manifest's scan file (manifests name scans relative to the pairs folder)."""
    c = F.col(xrd_file) if isinstance(xrd_file, str) else xrd_file
    return F.concat(F.lit(folder.rstrip("/") + "/"), c)
