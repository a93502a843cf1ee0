"""Catalog, filter, label and split jobs over the micrograph listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labprep.functions import instrument as ins
from labprep.functions.names import (canonical_material as canon_material,
                                     canonical_starting_material as canon_starting,
                                     name_is_parseable, with_name_fields, normalize_particle as norm_particle,
                                     normalize_replicate as norm_replicate, strip_units as strip)
from labprep.functions.tiff import HEADER_FIELDS, with_header_fields
from labprep.operators import dedup, filters, ordering
from labprep.operators.labels import class_dictionary, encode_labels as encode
from labprep.plans import catalog as cat
from labprep.plans import splits as spl
from labprep.session import materialize, run_dir, write_report
from labprep.sources.files import list_source_files as listing, read_table

DEFAULT_SEED = 0


def micrographs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "micrographs")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deduplicated, cleaned catalog of all micrographs, computed once and checkpointed
    (later steps filter it several times; file contents are hashed only here)."""
    return materialize(cat.build_catalog(micrographs(spark, data_dir)).catalog)


def subset_specs(spark: SparkSession, data_dir: str):
    return filters.load_subset_specs(read_table(spark, data_dir, "subset_filters"))


def _header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    files = micrographs(spark, data_dir)
    accepted = files.where(name_is_parseable("path")).select("path", "content")
    return with_name_fields(with_header_fields(accepted)).drop("content")


def list_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing(micrographs(spark, data_dir))


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 of every micrograph and diffraction file."""
    both = (micrographs(spark, data_dir).select("path", "content")
            .unionByName(read_table(spark, data_dir, "diffraction_files").select("path", "content")))
    h = F.sha2(F.col("content"), 256)
    return both.select("path", h.alias("hash"), F.substring(h, 1, 16).alias("hash16"))


def scan_instrument_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_header_fields(micrographs(spark, data_dir).select("path", "content")).select(
        "path", *HEADER_FIELDS)


def parse_name_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name fields of every file; names that are too short go to the job's rejects."""
    files = micrographs(spark, data_dir)
    write_report(files.where(~name_is_parseable("path")).select("path", F.lit("short_name").alias("reason")), "parse_name_fields", "rejects")
    return cat.parsed_names(files)


def resolve_detector_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _header_rows(spark, data_dir).select("path", ins.detector_mode().alias("detector_mode"))


def resolve_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    det = ins.resolved_detector()
    return _header_rows(spark, data_dir).select("path", det.alias("detector"),
                                                ins.footer_rows(det).alias("footer_rows"))


def resolve_field_width(spark: SparkSession, data_dir: str) -> DataFrame:
    return _header_rows(spark, data_dir).select("path", ins.field_width().alias("hfw"))


def _token_job(spark, data_dir, token, fn, out):
    """The name fields of every file; names that are too short go to the job's rejects."""
    files = micrographs(spark, data_dir)
    write_report(files.where(~name_is_parseable("path")).select("path", F.lit("short_name").alias("reason")), "parse_name_fields", "rejects")
    return cat.parsed_names(files).select(
        "path", F.col(token).alias("raw"), fn(token).alias(out))


def normalize_particle(spark: SparkSession, data_dir: str) -> DataFrame:
    return _token_job(spark, data_dir, "particle", norm_particle, "particle")


def normalize_replicate(spark: SparkSession, data_dir: str) -> DataFrame:
    return _token_job(spark, data_dir, "replicate", norm_replicate, "replicate")


def canonical_material(spark: SparkSession, data_dir: str) -> DataFrame:
    return _token_job(spark, data_dir, "material", canon_material, "material")


def canonical_starting_material(spark: SparkSession, data_dir: str) -> DataFrame:
    return _token_job(spark, data_dir, "starting_material", canon_starting, "starting_material")


def strip_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-free values of the four measurement tokens, one row per (path, field)."""
    names = cat.parsed_names(micrographs(spark, data_dir))
    fields = ["magnification", "hfw", "calcination_temp", "aging_temp"]
    stacked = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("raw")) for f in fields]))
    return (names.select("path", stacked.alias("t"))
            .select("path", "t.field", "t.raw", strip("t.raw").alias("value")))


def dedup_by_content(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cat.raw_catalog_rows(micrographs(spark, data_dir)).select("hash", "file_name")
    return dedup.dedup_by_content(rows)


def duplicate_file_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return (dedup.duplicate_file_groups(micrographs(spark, data_dir), "micrographs")
            .unionByName(dedup.duplicate_file_groups(read_table(spark, data_dir, "diffraction_files"),
                                                     "diffraction_files")))


def build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog, store it (Parquet) and export it as CSV with a header; return it."""
    result = cat.build_catalog(micrographs(spark, data_dir))
    out = run_dir(spark, "catalog")
    result.catalog.write.mode("overwrite").parquet(f"{out}/catalog")
    result.rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    stored = spark.read.parquet(f"{out}/catalog")
    cat.write_catalog(stored, f"{out}/catalog_csv")
    return stored


def catalog_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cat.catalog_value_counts(catalog(spark, data_dir))


def filter_range(spark: SparkSession, data_dir: str, column: str = "hfw", lo=3.0, hi=13.0) -> DataFrame:
    return filters.filter_range(catalog(spark, data_dir), column, lo, hi).select("hash", "file_name", "hfw")


def filter_values(spark: SparkSession, data_dir: str, column: str = "material",
                  values=("UO2", "U3O8", "alphaUO3", "UO4")) -> DataFrame:
    return filters.filter_values(catalog(spark, data_dir), column, list(values)).select(
        "hash", "file_name", "material")


def filter_spec(spark: SparkSession, data_dir: str, subsets=None) -> DataFrame:
    """Rows of each valid subset's filter (all subsets unless named)."""
    specs = subset_specs(spark, data_dir)
    chosen = [s for n, s in sorted(specs.items()) if (subsets is None or n in subsets) and s.error() is None]
    return filters.tag_subsets(catalog(spark, data_dir), chosen).select("subset", "hash", "file_name")


def named_subsets(spark: SparkSession, data_dir: str) -> DataFrame:
    specs = subset_specs(spark, data_dir)
    errors = spl.validate_specs(specs, on_invalid="skip")
    cat_df = catalog(spark, data_dir)
    dictionary = class_dictionary(spl.train_pool(cat_df, specs)) if spl.TRAIN in specs else None
    rows, rejects = spl.named_subsets(cat_df, specs, dictionary, skip={s for s, _ in errors})
    write_report(spl.error_rows(spark, errors), "named_subsets", "invalid_subsets")
    write_report(rejects, "named_subsets", "rejects")
    return rows.select("subset", "subset_type", "hash", "label", "label_str")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    specs = subset_specs(spark, data_dir)
    return encode(spl.train_pool(catalog(spark, data_dir), specs)).select("hash", "label", "label_str")


def split_train_val(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    specs = subset_specs(spark, data_dir)
    pool = spl.train_pool(catalog(spark, data_dir), specs)
    return ordering.split_train_val(pool, "hash", specs[spl.TRAIN].val_fraction or 0.0, seed).select(
        "hash", "split")


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return ordering.shuffle_rows(catalog(spark, data_dir).select("hash"), "hash", seed)


def build_splits(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Labeled train/val rows and extra subsets; invalid subsets are skipped with an error record."""
    result = spl.build_splits(spark, catalog(spark, data_dir), subset_specs(spark, data_dir),
                              seed=seed, on_invalid="skip")
    write_report(result.rejects, "build_splits", "rejects")
    write_report(result.spec_errors, "build_splits", "invalid_subsets")
    return result.splits


def build_typed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's times in hours, image size, humidity and capture date as comparable values."""
    return cat.build_typed_catalog(micrographs(spark, data_dir))


def subset_train_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images and classes that each extra subset shares with the train pool; invalid subsets are reported."""
    specs = subset_specs(spark, data_dir)
    errors = spl.validate_specs(specs, on_invalid="skip")
    write_report(spl.error_rows(spark, errors), "subset_train_overlap", "invalid_subsets")
    return spl.subset_train_overlap(catalog(spark, data_dir), specs, {name for name, _ in errors})


def class_counts_by_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """After deduplication and filtering: train and val images per class."""
    return spl.class_counts_by_split(build_splits(spark, data_dir, seed))


# ---- reference SQL (DuckDB, over the input tables registered as views) ----------------------

# The 13+ repaired name tokens of micrographs: of all, and of those that a file reader lists.
_EVERY_FILE_CTE = """
WITH based AS (SELECT path, length, content, regexp_extract(path, '[^/]*$') AS base FROM micrographs),
chosen AS (SELECT * FROM based),
"""
_LISTED_FILES_CTE = """
WITH based AS (SELECT path, length, content, regexp_extract(path, '[^/]*$') AS base FROM micrographs),
chosen AS (SELECT * FROM based WHERE length > 0 AND NOT starts_with(base, '_') AND NOT starts_with(base, '.')),
"""
_TOKENS_CTE = """
raw AS (SELECT path, content, string_split(left(base, greatest(length(base) - 4, 0)), '_') AS t0 FROM chosen),
step1 AS (
    SELECT path, content,
           CASE WHEN t0[13] IN ('NA', '8wtpct') THEN t0
                ELSE list_concat(t0[1:12], ['NA'], t0[13:]) END AS t1
    FROM raw WHERE len(t0) >= 13),
tokens AS (
    SELECT path, content,
           CASE WHEN lower(t1[1]) IN ('am', 'alpha') THEN list_concat([lower(t1[1]) || t1[2]], t1[3:])
                ELSE t1 END AS t
    FROM step1)
"""
_NAME_TOKENS_CTE = _LISTED_FILES_CTE + _TOKENS_CTE
_EVERY_NAME_CTE = _EVERY_FILE_CTE + _TOKENS_CTE

PARSE_NAME_FIELDS_SQL = _EVERY_NAME_CTE + """
SELECT path,
       coalesce(t[1], 'NA') AS material, coalesce(t[2], 'NA') AS magnification,
       coalesce(t[3], 'NA') AS resolution, coalesce(t[4], 'NA') AS hfw,
       coalesce(t[5], 'NA') AS starting_material, coalesce(t[6], 'NA') AS calcination_temp,
       coalesce(t[7], 'NA') AS calcination_time, coalesce(t[8], 'NA') AS aging_time,
       coalesce(t[9], 'NA') AS aging_temp, coalesce(t[10], 'NA') AS aging_humidity,
       coalesce(t[11], 'NA') AS aging_oxygen, coalesce(t[12], 'NA') AS impurity,
       coalesce(t[13], 'NA') AS impurity_concentration, coalesce(t[14], 'NA') AS detector,
       coalesce(t[15], 'NA') AS coating, coalesce(t[16], 'NA') AS replicate,
       coalesce(t[17], 'NA') AS particle, coalesce(t[18], 'NA') AS image,
       coalesce(t[19], 'NA') AS date
FROM tokens
"""

STRIP_UNITS_SQL = _EVERY_NAME_CTE + """,
fields AS (
    SELECT path, 'magnification' AS field, coalesce(t[2], 'NA') AS raw FROM tokens
    UNION ALL SELECT path, 'hfw', coalesce(t[4], 'NA') FROM tokens
    UNION ALL SELECT path, 'calcination_temp', coalesce(t[6], 'NA') FROM tokens
    UNION ALL SELECT path, 'aging_temp', coalesce(t[9], 'NA') FROM tokens)
SELECT path, field, raw,
       CASE WHEN raw = 'NA' THEN 'NA'
            ELSE array_to_string(regexp_extract_all(raw, '[0-9]+[.]?[0-9]*|[.][0-9]+'), '.') END AS value
FROM fields
"""

CANONICAL_MATERIAL_SQL = _EVERY_NAME_CTE + """,
aliases(alias, canonical) AS (VALUES
    ('UO2', 'UO2'), ('UO2-Indirect', 'UO2'), ('UO2-indirect', 'UO2'), ('UO2-Direct', 'UO2'),
    ('UO2-direct', 'UO2'), ('UO2-Reduction', 'UO2'), ('UO2-steam', 'UO2'),
    ('alphaUO3', 'alphaUO3'), ('Alpha-UO3', 'alphaUO3'), ('AlphaUO3', 'alphaUO3'), ('a-UO3', 'alphaUO3'),
    ('A-UO3', 'alphaUO3'), ('aUO3', 'alphaUO3'), ('Contaminant-A-UO3', 'alphaUO3'), ('UO3', 'alphaUO3'),
    ('AmUO3', 'amorphousUO3'), ('amUO3', 'amorphousUO3'), ('Am-UO3', 'amorphousUO3'), ('AUO3', 'amorphousUO3'),
    ('UO4-2H2O', 'UO4'), ('UO4', 'UO4'),
    ('U3O8', 'U3O8'), ('238U3O8', 'U3O8'), ('Alpha-U3O8', 'U3O8'), ('233U3O8', 'U3O8'),
    ('Beta-UO3', 'betaUO3'), ('Na6U7O24', 'SDU'))
SELECT path, t[1] AS raw, coalesce(canonical, t[1]) AS material
FROM tokens LEFT JOIN aliases ON t[1] = alias
"""

CANONICAL_STARTING_MATERIAL_SQL = _EVERY_NAME_CTE + """,
aliases(alias, canonical) AS (VALUES
    ('SDU', 'SDU'), ('dSDU', 'SDU'), ('eSDU', 'SDU'), ('nSDU', 'SDU'),
    ('dMDU', 'MDU'), ('eMDU', 'MDU'), ('nMDU', 'MDU'),
    ('UO4-2H2O', 'UO4'), ('UO4', 'UO4'),
    ('UO4-washed', 'washedUO4'), ('washedUO4', 'washedUO4'), ('WashedUO4', 'washedUO4'),
    ('unwashedUO42H2O', 'unwashedUO4'), ('UO4-unwashed', 'unwashedUO4'),
    ('UnwashedUO4-2H2O', 'unwashedUO4'), ('UnwashedUO4-2H2O-direct', 'unwashedUO4'))
SELECT path, coalesce(t[5], 'NA') AS raw, coalesce(canonical, t[5], 'NA') AS starting_material
FROM tokens LEFT JOIN aliases ON coalesce(t[5], 'NA') = alias
"""

NORMALIZE_PARTICLE_SQL = _EVERY_NAME_CTE + """,
rest AS (SELECT path, coalesce(t[17], 'NA') AS raw,
                replace(replace(lower(coalesce(t[17], 'NA')), 'particle', ''), 'part', '') AS r FROM tokens)
SELECT path, raw,
       'part' || CASE WHEN regexp_full_match(r, '[0-9]+') AND TRY_CAST(r AS INTEGER) <= 26
                      THEN chr(96 + CAST(r AS INTEGER)) ELSE r END AS particle
FROM rest
"""

NORMALIZE_REPLICATE_SQL = _EVERY_NAME_CTE + """,
low AS (SELECT path, coalesce(t[16], 'NA') AS raw,
               replace(lower(coalesce(t[16], 'NA')), 'replicate', 'rep') AS r FROM tokens)
SELECT path, raw, CASE WHEN contains(r, 'rep') THEN r ELSE 'rep' || r END AS replicate FROM low
"""

DEDUP_BY_CONTENT_SQL = _NAME_TOKENS_CTE + """
SELECT sha256(content) AS hash, min(path) AS file_name, count(*) AS copies
FROM tokens GROUP BY sha256(content)
"""

CONTENT_HASH_SQL = """
SELECT path, sha256(content) AS hash, left(sha256(content), 16) AS hash16 FROM micrographs
UNION ALL
SELECT path, sha256(content) AS hash, left(sha256(content), 16) AS hash16 FROM diffraction_files
"""

LIST_SOURCE_FILES_SQL = """
WITH named AS (SELECT path, regexp_extract(path, '[^/]*$') AS base_name, length, modificationTime
               FROM micrographs)
SELECT path, base_name,
       CASE WHEN contains(base_name, '.') THEN regexp_extract(base_name, '[^.]*$') ELSE '' END AS suffix,
       length, modificationTime
FROM named
WHERE NOT starts_with(base_name, '_') AND NOT starts_with(base_name, '.') AND length > 0
"""

DUPLICATE_FILE_GROUPS_SQL = """
WITH hashed AS (
    SELECT 'micrographs' AS "table", path, sha256(content) AS hash FROM micrographs
    UNION ALL SELECT 'diffraction_files', path, sha256(content) FROM diffraction_files)
SELECT "table", hash, count(*) AS n, min(path) AS kept, list_sort(list(path)) AS paths
FROM hashed GROUP BY "table", hash HAVING count(*) >= 2
"""

# Five instrument-header fields per micrograph: the TIFF tag 34682 entry is found in the
# hex-encoded first IFD, its bytes decoded as Latin-1, and the INI text read line by line.
_HEADER_CTES = """,
h AS (SELECT path, hex(content) AS hx, octet_length(content) AS size FROM micrographs),
ifd AS (
    SELECT path, hx, size,
           CASE WHEN size >= 8 AND substr(hx, 1, 8) = '49492A00'
                THEN ('0x' || substr(hx, 15, 2) || substr(hx, 13, 2) || substr(hx, 11, 2) || substr(hx, 9, 2))::BIGINT
           END AS ifd
    FROM h),
cnt AS (
    SELECT *, CASE WHEN size >= ifd + 2
                   THEN ('0x' || substr(hx, 2 * ifd + 3, 2) || substr(hx, 2 * ifd + 1, 2))::BIGINT END AS n
    FROM ifd),
blk AS (
    SELECT *, CASE WHEN n > 0 AND size >= ifd + 2 + n * 12
                   THEN substr(hx, 2 * (ifd + 2) + 1, CAST(24 * n AS BIGINT)) END AS block
    FROM cnt),
ent AS (
    SELECT *, regexp_extract(block, '^((?:[0-9A-F]{24})*?)(7A87[0-9A-F]{20})', 1) AS before,
              regexp_extract(block, '^((?:[0-9A-F]{24})*?)(7A87[0-9A-F]{20})', 2) AS e
    FROM blk),
fld AS (
    SELECT path, hx, size, ifd, before, e,
           ('0x' || substr(e, 7, 2) || substr(e, 5, 2))::BIGINT AS kind,
           ('0x' || substr(e, 15, 2) || substr(e, 13, 2) || substr(e, 11, 2) || substr(e, 9, 2))::BIGINT AS cnt,
           ('0x' || substr(e, 23, 2) || substr(e, 21, 2) || substr(e, 19, 2) || substr(e, 17, 2))::BIGINT AS val
    FROM ent WHERE length(e) = 24),
loc AS (
    SELECT path, hx, size, kind, cnt,
           CASE WHEN cnt <= 4 THEN ifd + 2 + length(before) // 2 + 8 ELSE val END AS tag_at
    FROM fld),
tagbytes AS (
    SELECT path, substr(hx, 2 * tag_at + 1, CAST(2 * cnt AS BIGINT)) AS thex
    FROM loc WHERE kind = 2 AND cnt > 0 AND tag_at + cnt <= size),
latin AS (
    SELECT path,
           decode(unhex(array_to_string(list_transform(range(0, length(thex) // 2), lambda i:
               CASE WHEN substr(thex, 2 * i + 1, 2) < '80' THEN substr(thex, 2 * i + 1, 2)
                    WHEN substr(thex, 2 * i + 1, 2) < 'C0' THEN 'C2' || substr(thex, 2 * i + 1, 2)
                    ELSE 'C3' || printf('%02X', ('0x' || substr(thex, 2 * i + 1, 2))::INTEGER - 64) END), ''))) AS t
    FROM tagbytes),
texts AS (SELECT path, regexp_replace(t, '\\x00+$', '') AS txt FROM latin),
lines AS (
    SELECT path, i, regexp_replace(line, '^[ \\t\\x0B\\f\\r]+|[ \\t\\x0B\\f\\r]+$', '', 'g') AS l
    FROM texts, unnest(string_split(txt, chr(10))) WITH ORDINALITY AS u(line, i)),
marked AS (
    SELECT path, i, l,
           CASE WHEN starts_with(l, '[') AND ends_with(l, ']')
                THEN regexp_replace(substr(l, 2, length(l) - 2), '^[ \\t\\x0B\\f\\r]+|[ \\t\\x0B\\f\\r]+$', '', 'g') END AS header
    FROM lines),
sectioned AS (
    SELECT path, i, l, header,
           coalesce(last_value(header IGNORE NULLS) OVER (PARTITION BY path ORDER BY i
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '') AS section
    FROM marked),
entries AS (
    SELECT path, i, section,
           regexp_replace(split_part(l, '=', 1), '^[ \\t\\x0B\\f\\r]+|[ \\t\\x0B\\f\\r]+$', '', 'g') AS k,
           regexp_replace(substr(l, strpos(l, '=') + 1), '^[ \\t\\x0B\\f\\r]+|[ \\t\\x0B\\f\\r]+$', '', 'g') AS v
    FROM sectioned WHERE header IS NULL AND strpos(l, '=') > 0),
firsts AS (SELECT path, section, k, arg_min(v, i) AS v FROM entries GROUP BY path, section, k),
named AS (
    SELECT m.path, t.path IS NOT NULL AS has_header,
           (SELECT v FROM firsts f WHERE f.path = m.path AND f.section = 'Detectors' AND f.k = 'Name') AS detector_name,
           (SELECT v FROM firsts f WHERE f.path = m.path AND f.section = 'System' AND f.k = 'SystemType') AS system_type,
           (SELECT v FROM firsts f WHERE f.path = m.path AND f.section = 'System' AND f.k = 'Dnumber') AS dnumber,
           TRY_CAST((SELECT v FROM firsts f WHERE f.path = m.path AND f.section = 'EBeam' AND f.k = 'HFW') AS DOUBLE) AS hfw_m
    FROM micrographs m LEFT JOIN texts t ON t.path = m.path),
headers AS (
    SELECT path, has_header, detector_name,
           (SELECT v FROM firsts f WHERE f.path = named.path AND f.section = named.detector_name AND f.k = 'Signal') AS signal,
           system_type, dnumber, hfw_m
    FROM named)
"""

# Header rules over name tokens: gate, imaging mode, instrument family and field width.
_RULES_CTE = """,
joined AS (
    SELECT tokens.path, tokens.content, tokens.t, headers.detector_name, headers.signal, headers.dnumber,
           headers.hfw_m, coalesce(headers.system_type, 'unknown') AS sys, coalesce(tokens.t[14], 'NA') AS token,
           headers.detector_name IS NOT NULL AND headers.signal IS NOT NULL AS gate
    FROM tokens JOIN headers ON headers.path = tokens.path),
ruled AS (
    SELECT *,
           CASE WHEN NOT gate THEN 'NA'
                WHEN signal IN ('BSE', 'SE') THEN signal
                WHEN token IN ('BSE', 'SE') THEN token
                WHEN signal = 'CN' THEN 'SE'
                WHEN contains(sys, 'Teneo') OR contains(token, 'Teneo') THEN
                     CASE WHEN detector_name = 'T1' OR contains(token, 'T1') THEN 'BSE'
                          WHEN detector_name = 'T2' OR contains(token, 'T2') THEN 'SE' ELSE 'NA' END
                ELSE 'NA' END AS detector_mode,
           CASE WHEN contains(sys, 'Teneo') OR contains(token, 'Teneo') THEN 'Teneo'
                WHEN contains(sys, 'Helios') OR contains(token, 'Helios') THEN 'Helios'
                WHEN contains(sys, 'Quattro') OR contains(token, 'Quattro') THEN 'Quattro'
                WHEN contains(sys, 'Quanta') OR contains(token, 'Quanta') THEN 'Quanta'
                WHEN contains(sys, 'Nova') OR contains(token, 'Nova') THEN 'Nova'
                WHEN dnumber = 'D8217' THEN 'Nova'
                WHEN dnumber IS NOT NULL THEN 'NA' END AS family
    FROM joined),
resolved AS (
    SELECT *,
           CASE WHEN gate AND family IS NOT NULL THEN family ELSE token END AS detector,
           CASE WHEN gate AND family IS NOT NULL AND hfw_m IS NOT NULL THEN round_even(hfw_m * 1e6, 2)
                ELSE TRY_CAST(CASE WHEN coalesce(t[4], 'NA') = 'NA' THEN 'NA'
                                   ELSE array_to_string(regexp_extract_all(t[4], '[0-9]+[.]?[0-9]*|[.][0-9]+'), '.')
                              END AS DOUBLE) END AS hfw
    FROM ruled)
"""

SCAN_INSTRUMENT_HEADERS_SQL = "WITH " + _HEADER_CTES.lstrip(",\n") + """
SELECT path, has_header, detector_name, signal, system_type, dnumber, hfw_m FROM headers
"""

RESOLVE_DETECTOR_MODE_SQL = _EVERY_NAME_CTE + _HEADER_CTES + _RULES_CTE + """
SELECT path, detector_mode FROM resolved
"""

RESOLVE_INSTRUMENT_SQL = _EVERY_NAME_CTE + _HEADER_CTES + _RULES_CTE + """
SELECT path, detector,
       CAST(CASE detector WHEN 'Helios' THEN 79 WHEN 'Teneo' THEN 46 WHEN 'Nova' THEN 60 END AS INTEGER) AS footer_rows
FROM resolved
"""

RESOLVE_FIELD_WIDTH_SQL = _EVERY_NAME_CTE + _HEADER_CTES + _RULES_CTE + """
SELECT path, hfw FROM resolved
"""

# The deduplicated, cleaned catalog: per content hash the row with the smallest path.
_CATALOG_CTE = _NAME_TOKENS_CTE + _HEADER_CTES + _RULES_CTE + """,
hashed AS (SELECT *, sha256(content) AS hash FROM resolved),
picked AS (SELECT hash, min(path) AS path FROM hashed GROUP BY hash),
material_aliases(alias, canonical) AS (VALUES
    ('UO2', 'UO2'), ('UO2-Indirect', 'UO2'), ('UO2-indirect', 'UO2'), ('UO2-Direct', 'UO2'),
    ('UO2-direct', 'UO2'), ('UO2-Reduction', 'UO2'), ('UO2-steam', 'UO2'),
    ('alphaUO3', 'alphaUO3'), ('Alpha-UO3', 'alphaUO3'), ('AlphaUO3', 'alphaUO3'), ('a-UO3', 'alphaUO3'),
    ('A-UO3', 'alphaUO3'), ('aUO3', 'alphaUO3'), ('Contaminant-A-UO3', 'alphaUO3'), ('UO3', 'alphaUO3'),
    ('AmUO3', 'amorphousUO3'), ('amUO3', 'amorphousUO3'), ('Am-UO3', 'amorphousUO3'), ('AUO3', 'amorphousUO3'),
    ('UO4-2H2O', 'UO4'), ('UO4', 'UO4'),
    ('U3O8', 'U3O8'), ('238U3O8', 'U3O8'), ('Alpha-U3O8', 'U3O8'), ('233U3O8', 'U3O8'),
    ('Beta-UO3', 'betaUO3'), ('Na6U7O24', 'SDU')),
starting_aliases(alias, canonical) AS (VALUES
    ('SDU', 'SDU'), ('dSDU', 'SDU'), ('eSDU', 'SDU'), ('nSDU', 'SDU'),
    ('dMDU', 'MDU'), ('eMDU', 'MDU'), ('nMDU', 'MDU'),
    ('UO4-2H2O', 'UO4'), ('UO4', 'UO4'),
    ('UO4-washed', 'washedUO4'), ('washedUO4', 'washedUO4'), ('WashedUO4', 'washedUO4'),
    ('unwashedUO42H2O', 'unwashedUO4'), ('UO4-unwashed', 'unwashedUO4'),
    ('UnwashedUO4-2H2O', 'unwashedUO4'), ('UnwashedUO4-2H2O-direct', 'unwashedUO4')),
fields AS (
    SELECT h.hash, h.path, h.hfw, h.detector, h.detector_mode,
           coalesce(t[1], 'NA') AS f1, coalesce(t[2], 'NA') AS f2, coalesce(t[3], 'NA') AS f3,
           coalesce(t[5], 'NA') AS f5, coalesce(t[6], 'NA') AS f6, coalesce(t[7], 'NA') AS f7,
           coalesce(t[8], 'NA') AS f8, coalesce(t[9], 'NA') AS f9, coalesce(t[10], 'NA') AS f10,
           coalesce(t[11], 'NA') AS f11, coalesce(t[12], 'NA') AS f12, coalesce(t[13], 'NA') AS f13,
           coalesce(t[15], 'NA') AS f15, coalesce(t[16], 'NA') AS f16, coalesce(t[17], 'NA') AS f17,
           coalesce(t[18], 'NA') AS f18, coalesce(t[19], 'NA') AS f19
    FROM hashed h JOIN picked p ON p.hash = h.hash AND p.path = h.path),
catalog AS (
    SELECT coalesce(ma.canonical, f1) AS material,
           CASE WHEN f2 = 'NA' THEN 'NA' ELSE array_to_string(regexp_extract_all(f2, '[0-9]+[.]?[0-9]*|[.][0-9]+'), '.') END AS magnification,
           f3 AS resolution, hfw, coalesce(sa.canonical, f5) AS starting_material,
           CASE WHEN f6 = 'NA' THEN 'NA' ELSE array_to_string(regexp_extract_all(f6, '[0-9]+[.]?[0-9]*|[.][0-9]+'), '.') END AS calcination_temp,
           f7 AS calcination_time, f8 AS aging_time,
           CASE WHEN f9 = 'NA' THEN 'NA' ELSE array_to_string(regexp_extract_all(f9, '[0-9]+[.]?[0-9]*|[.][0-9]+'), '.') END AS aging_temp,
           f10 AS aging_humidity, f11 AS aging_oxygen, f12 AS impurity, f13 AS impurity_concentration,
           detector, f15 AS coating,
           CASE WHEN contains(replace(lower(f16), 'replicate', 'rep'), 'rep') THEN replace(lower(f16), 'replicate', 'rep')
                ELSE 'rep' || replace(lower(f16), 'replicate', 'rep') END AS replicate,
           'part' || CASE WHEN regexp_full_match(replace(replace(lower(f17), 'particle', ''), 'part', ''), '[0-9]+')
                               AND TRY_CAST(replace(replace(lower(f17), 'particle', ''), 'part', '') AS INTEGER) <= 26
                          THEN chr(96 + CAST(replace(replace(lower(f17), 'particle', ''), 'part', '') AS INTEGER))
                          ELSE replace(replace(lower(f17), 'particle', ''), 'part', '') END AS particle,
           f18 AS image, f19 AS date, detector_mode, path AS file_name, hash
    FROM fields LEFT JOIN material_aliases ma ON ma.alias = f1 LEFT JOIN starting_aliases sa ON sa.alias = f5)
"""

BUILD_CATALOG_SQL = _CATALOG_CTE + """
SELECT * FROM catalog
"""

FILTER_RANGE_SQL = _CATALOG_CTE + """
SELECT hash, file_name, hfw FROM catalog WHERE hfw BETWEEN 3.0 AND 13.0
"""

FILTER_VALUES_SQL = _CATALOG_CTE + """
SELECT hash, file_name, material FROM catalog WHERE material IN ('UO2', 'U3O8', 'alphaUO3', 'UO4')
"""

CATALOG_VALUE_COUNTS_SQL = _CATALOG_CTE + """,
stacked AS (
    SELECT 'material' AS field, material AS value FROM catalog
    UNION ALL SELECT 'magnification', magnification FROM catalog
    UNION ALL SELECT 'resolution', resolution FROM catalog
    UNION ALL SELECT 'hfw', CAST(hfw AS VARCHAR) FROM catalog
    UNION ALL SELECT 'starting_material', starting_material FROM catalog
    UNION ALL SELECT 'calcination_temp', calcination_temp FROM catalog
    UNION ALL SELECT 'calcination_time', calcination_time FROM catalog
    UNION ALL SELECT 'aging_time', aging_time FROM catalog
    UNION ALL SELECT 'aging_temp', aging_temp FROM catalog
    UNION ALL SELECT 'aging_humidity', aging_humidity FROM catalog
    UNION ALL SELECT 'aging_oxygen', aging_oxygen FROM catalog
    UNION ALL SELECT 'impurity', impurity FROM catalog
    UNION ALL SELECT 'impurity_concentration', impurity_concentration FROM catalog
    UNION ALL SELECT 'detector', detector FROM catalog
    UNION ALL SELECT 'coating', coating FROM catalog
    UNION ALL SELECT 'replicate', replicate FROM catalog
    UNION ALL SELECT 'particle', particle FROM catalog
    UNION ALL SELECT 'image', image FROM catalog
    UNION ALL SELECT 'date', date FROM catalog
    UNION ALL SELECT 'detector_mode', detector_mode FROM catalog)
SELECT field, value, count(*) AS n FROM stacked GROUP BY field, value
"""

# Subset membership: every condition row of subset_filters tested against the catalog column
# it names; ranges compare as numbers when both bounds are numbers, else as text; a subset
# with an invalid range (lower bound not below the upper) is left out.
_SUBSETS_CTE = _CATALOG_CTE + """,
long AS (
    SELECT hash, file_name, 'Material' AS cn, material AS v FROM catalog
    UNION ALL SELECT hash, file_name, 'Magnification', magnification FROM catalog
    UNION ALL SELECT hash, file_name, 'Resolution', resolution FROM catalog
    UNION ALL SELECT hash, file_name, 'HFW', CAST(hfw AS VARCHAR) FROM catalog
    UNION ALL SELECT hash, file_name, 'StartingMaterial', starting_material FROM catalog
    UNION ALL SELECT hash, file_name, 'CalcinationTemp', calcination_temp FROM catalog
    UNION ALL SELECT hash, file_name, 'CalcinationTime', calcination_time FROM catalog
    UNION ALL SELECT hash, file_name, 'AgingTime', aging_time FROM catalog
    UNION ALL SELECT hash, file_name, 'AgingTemp', aging_temp FROM catalog
    UNION ALL SELECT hash, file_name, 'AgingHumidity', aging_humidity FROM catalog
    UNION ALL SELECT hash, file_name, 'AgingOxygen', aging_oxygen FROM catalog
    UNION ALL SELECT hash, file_name, 'Impurity', impurity FROM catalog
    UNION ALL SELECT hash, file_name, 'ImpurityConcentration', impurity_concentration FROM catalog
    UNION ALL SELECT hash, file_name, 'Detector', detector FROM catalog
    UNION ALL SELECT hash, file_name, 'Coating', coating FROM catalog
    UNION ALL SELECT hash, file_name, 'Replicate', replicate FROM catalog
    UNION ALL SELECT hash, file_name, 'Particle', particle FROM catalog
    UNION ALL SELECT hash, file_name, 'Image', image FROM catalog
    UNION ALL SELECT hash, file_name, 'Date', date FROM catalog
    UNION ALL SELECT hash, file_name, 'DetectorMode', detector_mode FROM catalog
    UNION ALL SELECT hash, file_name, 'FileName', file_name FROM catalog
    UNION ALL SELECT hash, file_name, 'Hash', hash FROM catalog),
conds AS (
    SELECT subset, column_name, range_lo, range_hi, allowed,
           regexp_full_match(range_lo, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')
             AND regexp_full_match(range_hi, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') AS numeric_range,
           list_filter(allowed, lambda x: NOT regexp_full_match(x, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')) AS texts,
           list_transform(list_filter(allowed, lambda x: regexp_full_match(x, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')),
                          lambda x: CAST(trim(x) AS DOUBLE)) AS numbers
    FROM subset_filters WHERE column_name IS NOT NULL),
invalid AS (
    SELECT DISTINCT subset FROM conds
    WHERE (range_lo IS NOT NULL OR range_hi IS NOT NULL)
      AND NOT coalesce(CASE WHEN numeric_range THEN CAST(trim(range_lo) AS DOUBLE) < CAST(trim(range_hi) AS DOUBLE)
                            ELSE range_lo < range_hi END, FALSE)),
subsets AS (
    SELECT subset, min(subset_type) AS subset_type FROM subset_filters
    WHERE subset NOT IN (SELECT subset FROM invalid) GROUP BY subset),
failed AS (
    SELECT DISTINCT c.subset, l.hash
    FROM conds c JOIN long l ON l.cn = c.column_name
    WHERE NOT coalesce(
        CASE WHEN c.range_lo IS NOT NULL OR c.range_hi IS NOT NULL THEN
                  CASE WHEN c.numeric_range
                       THEN TRY_CAST(l.v AS DOUBLE) BETWEEN CAST(trim(c.range_lo) AS DOUBLE) AND CAST(trim(c.range_hi) AS DOUBLE)
                       ELSE l.v BETWEEN c.range_lo AND c.range_hi END
             WHEN c.allowed IS NOT NULL THEN
                  list_contains(c.texts, l.v) OR coalesce(list_contains(c.numbers, TRY_CAST(l.v AS DOUBLE)), FALSE)
             ELSE TRUE END, FALSE)),
members AS (
    SELECT s.subset, s.subset_type, c.hash, c.file_name, c.starting_material || c.material AS label_str
    FROM subsets s CROSS JOIN catalog c
    WHERE NOT EXISTS (SELECT 1 FROM failed f WHERE f.subset = s.subset AND f.hash = c.hash)),
dictionary AS (
    SELECT label_str, CAST(dense_rank() OVER (ORDER BY label_str) - 1 AS BIGINT) AS label
    FROM (SELECT DISTINCT label_str FROM members WHERE subset = 'train'))
"""

FILTER_SPEC_SQL = _SUBSETS_CTE + """
SELECT subset, hash, file_name FROM members
"""

NAMED_SUBSETS_SQL = _SUBSETS_CTE + """
SELECT subset, subset_type, hash, CAST(-1 AS BIGINT) AS label, 'ood' AS label_str
FROM members WHERE subset <> 'train' AND subset_type <> 'trainval'
UNION ALL
SELECT m.subset, m.subset_type, m.hash, d.label, m.label_str
FROM members m JOIN dictionary d ON d.label_str = m.label_str
WHERE m.subset <> 'train' AND m.subset_type = 'trainval'
"""

ENCODE_LABELS_SQL = _SUBSETS_CTE + """
SELECT m.hash, d.label, m.label_str FROM members m JOIN dictionary d ON d.label_str = m.label_str
WHERE m.subset = 'train'
"""
