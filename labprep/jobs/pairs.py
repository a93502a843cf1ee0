"""Paired-dataset jobs: manifests, pairs, fixed labels, folds, signal bookkeeping and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labprep.jobs.catalog import DEFAULT_SEED
from labprep.operators.dedup import first_by_key
from labprep.operators.ordering import assign_folds as folds_of
from labprep.plans import pairs as pp
from labprep.plans import scan_classifier as sc
from labprep.plans.label_audit import audit_labels
from labprep.plans.patterns import find_mislabelled, labelled_signals
from labprep.presets import PAIRED_FOLDS, SIGNAL_FILE_BYTES
from labprep.session import materialize, run_dir, write_report
from labprep.sources import manifests as mf
from labprep.sources.files import read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.scan_manifests(read_table(spark, data_dir, "manifest_files"))[0]


def pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return mf.explode_pairs(records(spark, data_dir))


def scan_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of the valid manifests; invalid ones are quarantined whole."""
    found, invalid = mf.scan_manifests(read_table(spark, data_dir, "manifest_files"))
    write_report(invalid, "scan_manifests", "quarantine")
    return found.select(*mf.RECORD_COLUMNS)


def explode_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairs(spark, data_dir)


def lookup_fixed_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class codes of every pair; pairs with an unknown route or material go to the job's rejects."""
    labeled, rejects = pp.with_fixed_labels(pairs(spark, data_dir))
    write_report(rejects, "lookup_fixed_label", "rejects")
    return labeled.select(*pp.PAIR_ID, "route_label", "finalmat_label")


def assign_folds(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return folds_of(pairs(spark, data_dir), pp.PAIR_ID, PAIRED_FOLDS, seed).select(*pp.PAIR_ID, "pos", "fold")


def skip_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pairs(spark, data_dir)
    hashes = pp.scan_hashes(p, read_table(spark, data_dir, "diffraction_files"))
    existing = pp.existing_signal_keys(read_table(spark, data_dir, "signal_outputs"))
    return pp.pending_signals(p, hashes, existing).select("hash16", "route")


def resume_paired_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signals a rerun must still process: candidates without a complete stored output."""
    p = pairs(spark, data_dir)
    hashes = pp.scan_hashes(p, read_table(spark, data_dir, "diffraction_files"))
    existing = pp.existing_signal_keys(read_table(spark, data_dir, "signal_outputs"), SIGNAL_FILE_BYTES)
    return pp.pending_signals(p, hashes, existing).select("hash16", "route", "xrd_file")


def dangling_pair_references(spark: SparkSession, data_dir: str) -> DataFrame:
    return pp.dangling_pair_references(records(spark, data_dir), read_table(spark, data_dir, "diffraction_files"),
                                       read_table(spark, data_dir, "micrographs"))


def _folded(spark, data_dir, seed=DEFAULT_SEED) -> DataFrame:
    return folds_of(pairs(spark, data_dir), pp.PAIR_ID, PAIRED_FOLDS, seed)


def fold_leakage_report(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return pp.fold_leakage_report(_folded(spark, data_dir, seed))


def route_fold_balance(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    labeled, _ = pp.with_fixed_labels(_folded(spark, data_dir, seed))
    return pp.route_fold_balance(labeled)


def build_cross_validation_sets(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test, train and left-out pairs for each held-out fold, without a file on both sides."""
    return pp.cross_validation_sets(materialize(_folded(spark, data_dir, seed)), read_table(spark, data_dir, "diffraction_files"),
                                    read_table(spark, data_dir, "micrographs"))


def find_mislabelled_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans whose signal is more like that of another final material than the one their record states."""
    return find_mislabelled(materialize(labelled_signals(records(spark, data_dir), read_table(spark, data_dir, "diffraction_files"))))


def audit_pair_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose label is in doubt: manifests, route and the image's name contradict each other."""
    return audit_labels(materialize(pairs(spark, data_dir)), read_table(spark, data_dir, "diffraction_files"),
                        read_table(spark, data_dir, "micrographs"))


def evaluate_scan_classifier(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Final materials predicted from signals, each fold by a classifier that has not seen it.

    Stores right and wrong predictions per material as a report, and a classifier trained on all scans.
    """
    files = read_table(spark, data_dir, "diffraction_files")
    shapes = sc.scan_features(labelled_signals(records(spark, data_dir), files), files, seed)
    predictions = sc.cross_validate(shapes)
    write_report(sc.prediction_report(predictions), "evaluate_scan_classifier", "quality")
    if model := sc.fit_materials(shapes):
        model.save(f"{run_dir(spark, 'scan-classifier')}/model")
    return predictions


def write_paired_dataset(spark: SparkSession, data_dir: str, root: str | None = None,
                         seed: int = DEFAULT_SEED) -> pp.PairedBuild:
    """Build the paired dataset under ``root`` (a new run folder when not given)."""
    root = root or run_dir(spark, "paired")
    found, invalid = mf.scan_manifests(read_table(spark, data_dir, "manifest_files"))
    write_report(invalid, "build_paired_dataset", "quarantine")
    return pp.build_paired_dataset(spark, found, read_table(spark, data_dir, "diffraction_files"),
                                   read_table(spark, data_dir, "micrographs"), root, seed=seed)


def build_paired_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_paired_dataset(spark, data_dir).index.select(*pp.INDEX_COLUMNS)


def distinct_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    index = write_paired_dataset(spark, data_dir).index
    return first_by_key(index.select("xrd_file", "row_index", "route", "finalmat", "fold"),
                        "xrd_file", "row_index")


def read_paired_samples(spark: SparkSession, data_dir: str, mode: str = "paired",
                        folds: list[int] | None = None) -> DataFrame:
    root = write_paired_dataset(spark, data_dir).root
    return pp.read_paired(spark, root, mode, folds)


# ---- reference SQL (DuckDB, over the input tables registered as views) ----------------------

# Records of every valid JSON-array manifest directly in /data/pairs/, with their position.
_RECORDS_CTE = """
WITH named AS (
    SELECT path, content, regexp_extract(path, '[^/]*$') AS base FROM manifest_files
    WHERE starts_with(path, '/data/pairs/') AND NOT contains(substr(path, 13), '/')
      AND ends_with(path, '.json')),
texts AS (
    SELECT path, trim(try(decode(content)), ' ' || chr(9) || chr(10) || chr(13)) AS txt FROM named
    WHERE NOT starts_with(base, '_') AND NOT starts_with(base, '.')),
valid AS (
    SELECT path, from_json(txt, '[{"route": "VARCHAR", "finalmat": "VARCHAR", "xrd_file": "VARCHAR",
                                   "sem_files": ["VARCHAR"]}]') AS recs
    FROM texts WHERE starts_with(txt, '[') AND ends_with(txt, ']') AND json_valid(txt)),
records AS (
    SELECT path AS manifest_path, CAST(i - 1 AS INTEGER) AS record_index, recs[i].route AS route,
           recs[i].finalmat AS finalmat, recs[i].xrd_file AS xrd_file, recs[i].sem_files AS sem_files
    FROM valid, LATERAL (SELECT unnest(generate_series(1, len(recs))) AS i)),
pairs AS (
    SELECT manifest_path, record_index, CAST(j - 1 AS INTEGER) AS sem_index, route, finalmat, xrd_file,
           sem_files[j] AS sem_file
    FROM records, LATERAL (SELECT unnest(generate_series(1, len(sem_files))) AS j)
    WHERE len(sem_files) > 0)
"""

SCAN_MANIFESTS_SQL = _RECORDS_CTE + """
SELECT manifest_path, record_index, route, finalmat, xrd_file, sem_files FROM records
"""

EXPLODE_PAIRS_SQL = _RECORDS_CTE + """
SELECT manifest_path, record_index, sem_index, route, finalmat, xrd_file, sem_file FROM pairs
"""

LOOKUP_FIXED_LABEL_SQL = _RECORDS_CTE + """,
coded AS (
    SELECT manifest_path, record_index, sem_index,
           CAST(list_position(['U3O8AUC', 'U3O8MDU', 'U3O8SDU', 'U3O8UO4', 'UO2AUCd', 'UO2AUCi', 'UO2MDU',
                               'UO2SDU', 'UO2UO4', 'UO3AUC', 'UO3MDU', 'UO3SDU', 'UO3UO4'], route) - 1
                AS BIGINT) AS route_label,
           CAST(list_position(['U3O8', 'UO2', 'UO3'], finalmat) - 1 AS BIGINT) AS finalmat_label
    FROM pairs)
SELECT * FROM coded WHERE route_label >= 0 AND finalmat_label >= 0
"""

DANGLING_PAIR_REFERENCES_SQL = _RECORDS_CTE + """,
rows AS (
    SELECT manifest_path, record_index, sem_file, xrd_file FROM pairs
    UNION ALL
    SELECT manifest_path, record_index, NULL, xrd_file FROM records
    WHERE sem_files IS NULL OR len(sem_files) = 0),
flagged AS (
    SELECT manifest_path, record_index, sem_file, xrd_file,
           ('/data/pairs/' || xrd_file) IS NULL
             OR ('/data/pairs/' || xrd_file) NOT IN (SELECT path FROM diffraction_files) AS missing_scan,
           sem_file IS NOT NULL AND sem_file NOT IN (SELECT path FROM micrographs) AS missing_image
    FROM rows)
SELECT * FROM flagged WHERE missing_scan OR missing_image
"""

# Distinct (hash16, route) of pairs whose scan exists, with the smallest scan name.
_CANDIDATES_CTE = _RECORDS_CTE + """,
scans AS (SELECT path, left(sha256(content), 16) AS hash16 FROM diffraction_files),
candidates AS (
    SELECT hash16, route, min(xrd_file) AS xrd_file
    FROM (SELECT DISTINCT xrd_file, route FROM pairs) p JOIN scans ON scans.path = '/data/pairs/' || p.xrd_file
    GROUP BY hash16, route),
outputs AS (
    SELECT regexp_extract(regexp_extract(path, '[^/]*$'), '^([0-9a-f]{16})-(.*)\\.npy$', 1) AS hash16,
           regexp_extract(regexp_extract(path, '[^/]*$'), '^([0-9a-f]{16})-(.*)\\.npy$', 2) AS route, length
    FROM signal_outputs)
"""

SKIP_PROCESSED_SQL = _CANDIDATES_CTE + """
SELECT hash16, route FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM outputs o WHERE o.hash16 = c.hash16 AND o.route = c.route AND o.hash16 <> '')
"""

RESUME_PAIRED_BUILD_SQL = _CANDIDATES_CTE + """
SELECT hash16, route, xrd_file FROM candidates c
WHERE NOT EXISTS (SELECT 1 FROM outputs o WHERE o.hash16 = c.hash16 AND o.route = c.route
                  AND o.hash16 <> '' AND o.length >= 16512)
"""
