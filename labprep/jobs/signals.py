"""Diffraction-scan jobs: readers, each preprocessing step, the full job and a scan profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labprep.operators import signals as S
from labprep.plans import signals as plan
from labprep.session import materialize, run_dir, write_report
from labprep.sources import scans as sc
from labprep.sources.files import read_table


def diffraction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "diffraction_files")


def _scans(spark, data_dir) -> DataFrame:
    return sc.read_scans(diffraction_files(spark, data_dir))


def _ok(spark, data_dir) -> DataFrame:
    return _scans(spark, data_dir).where(F.col("reason").isNull())


def _points(files: DataFrame, job: str) -> DataFrame:
    """Points of every usable file; the others go to the job's ``rejects`` report with a reason."""
    scans = materialize(sc.read_scans(files))
    write_report(scans.where(F.col("reason").isNotNull()).select("path", "reason", "detail"), job, "rejects")
    return sc.explode_points(scans.where(F.col("reason").isNull()))


def _archives(spark, data_dir) -> DataFrame:
    return diffraction_files(spark, data_dir).where(sc.reader("path") == "archive")


def scan_xml_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points of the XML member of every archive, read with an XPath expression."""
    xml = _archives(spark, data_dir).select("path", sc.archive_member_text(F.col("content")).alias("xml"))
    return sc.explode_points(xml.where(F.col("xml").isNotNull())
                             .select("path", sc.xml_points("xml").alias("points")))


def scan_archive_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(_archives(spark, data_dir), "scan_archive_points")


def scan_text_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(diffraction_files(spark, data_dir).where(sc.reader("path") == "text"), "scan_text_points")


def scan_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(diffraction_files(spark, data_dir), "scan_signals")


def subtract_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _ok(spark, data_dir).select("path", S.subtract_baseline("points").alias("points"))
    return sc.explode_points(base)


def clip_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    clipped = _ok(spark, data_dir).select("path", S.clip_signal(S.subtract_baseline("points")).alias("points"))
    return sc.explode_points(clipped)


def _grid(spark, data_dir) -> DataFrame:
    clipped = S.clip_signal(S.subtract_baseline("points"))
    return _ok(spark, data_dir).select("path", S.resample_linear(clipped).alias("grid"))


def resample_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    return _grid(spark, data_dir).where(F.col("grid").isNotNull()).select("path", F.inline("grid"))


def normalize_area(spark: SparkSession, data_dir: str) -> DataFrame:
    norm = _grid(spark, data_dir).select("path", S.normalize_area("grid").alias("grid"))
    return norm.where(F.col("grid").isNotNull()).select("path", F.inline("grid")).drop("x")


def pack_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.preprocess_signals(diffraction_files(spark, data_dir)).signals


def write_signals(spark: SparkSession, data_dir: str) -> str:
    """Process every scan once and store the signals and the rejects; return where the signals lie."""
    rows = materialize(plan.signal_rows(diffraction_files(spark, data_dir)))
    out = run_dir(spark, "signals")
    rows.where(F.col("reason").isNull()).select("path", "intensity").write.mode("overwrite").parquet(f"{out}/signals")
    rows.where(F.col("reason").isNotNull()).select("path", "reason").write.mode("overwrite").parquet(f"{out}/rejects")
    return f"{out}/signals"


def preprocess_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored unit-area signals of every usable scan."""
    return spark.read.parquet(write_signals(spark, data_dir))


def read_signal_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored signals read back, each scaled to a largest value of 1."""
    return plan.read_signals(spark, write_signals(spark, data_dir), lambda signal: signal / signal.max())


def scan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan.scan_profile(_scans(spark, data_dir))


# ---- reference SQL (DuckDB, over the input tables registered as views) ----------------------

_NUMBER_RE = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"

# Points of every .txt / .csv scan: UTF-8 or Latin-1 text, trimmed non-blank lines, the
# dialect from the first line, data from the dialect's first data line.
SCAN_TEXT_POINTS_SQL = """
WITH texts AS (
    SELECT path, content FROM diffraction_files
    WHERE (ends_with(path, '.txt') OR ends_with(path, '.csv')) AND octet_length(content) > 0),
utf AS (SELECT path, content, try(decode(content)) AS u FROM texts),
spaced AS (
    SELECT path, regexp_replace(hex(content), '(..)', ' \\1 ', 'g') AS sp FROM utf WHERE u IS NULL),
latin AS (
    SELECT path, decode(unhex(replace(
               regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(sp,
                   ' ([89AB][0-9A-F]) ', ' C2\\1 ', 'g'),
                   ' C([0-9A-F]) ', ' C38\\1 ', 'g'), ' D([0-9A-F]) ', ' C39\\1 ', 'g'),
                   ' E([0-9A-F]) ', ' C3A\\1 ', 'g'), ' F([0-9A-F]) ', ' C3B\\1 ', 'g'),
               ' ', ''))) AS txt
    FROM spaced),
decoded AS (SELECT path, u AS txt FROM utf WHERE u IS NOT NULL UNION ALL SELECT path, txt FROM latin),
lines AS (
    SELECT path, list_filter(list_transform(regexp_split_to_array(txt, '\\r\\n|\\n|\\r'),
                 lambda l: regexp_replace(l, '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g')),
                 lambda l: l <> '') AS ls
    FROM decoded),
dialected AS (
    SELECT path, ls,
           CASE WHEN contains(ls[1], ';RAW4.00') THEN 'raw4'
                WHEN contains(ls[1], '[Measurement conditions]') THEN 'conditions'
                WHEN contains(ls[1], '[°2Th.]') THEN 'tabbed'
                WHEN contains(ls[1], 'Angle') OR contains(ls[1], 'Commander Sample ID') THEN 'two_column'
                WHEN contains(ls[1], 'PDF#') THEN 'card' END AS dialect,
           regexp_split_to_array(coalesce(ls[17], ''), '[ \\t\\n\\r\\f\\v]+') AS card_header
    FROM lines),
started AS (
    SELECT path, ls, dialect,
           CASE dialect WHEN 'raw4' THEN nullif(coalesce(list_position(ls, '[Data]'), 0), 0) + 2
                        WHEN 'conditions' THEN nullif(coalesce(list_position(ls, '[Scan points]'), 0), 0) + 2
                        WHEN 'card' THEN 18 ELSE 2 END AS start,
           CASE WHEN dialect = 'card' THEN list_position(card_header, '2-Theta') ELSE 1 END AS xi,
           CASE WHEN dialect = 'card' THEN list_position(card_header, 'I(f)') ELSE 2 END AS yi
    FROM dialected WHERE dialect IS NOT NULL),
usable AS (SELECT * FROM started WHERE start IS NOT NULL AND xi > 0 AND yi > 0),
points AS (
    SELECT path, CAST(j - start AS INTEGER) AS pos,
           CASE WHEN dialect IN ('raw4', 'conditions') THEN string_split(ls[j], ',')
                WHEN dialect = 'tabbed' THEN string_split(ls[j], chr(9))
                ELSE regexp_split_to_array(ls[j], '[ \\t\\n\\r\\f\\v]+') END AS f, xi, yi
    FROM usable, LATERAL (SELECT unnest(generate_series(start, len(ls))) AS j)
    WHERE start <= len(ls)),
trimmed AS (
    SELECT path, pos,
           regexp_replace(f[xi], '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS xs,
           regexp_replace(f[yi], '^[ \\t\\n\\r\\f\\v]+|[ \\t\\n\\r\\f\\v]+$', '', 'g') AS ys
    FROM points)
SELECT path, pos,
       CASE WHEN regexp_full_match(xs, '""" + _NUMBER_RE + """') THEN CAST(xs AS DOUBLE) END AS x,
       CASE WHEN regexp_full_match(ys, '""" + _NUMBER_RE + """') THEN CAST(ys AS DOUBLE) END AS y
FROM trimmed
"""
