"""Paired build: folds, index size, readers in every mode, and an idempotent rerun."""

from __future__ import annotations

import math
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from labprep.jobs import pairs as jp
from labprep.plans import pairs as pp
from labprep.session import run_dir


@pytest.fixture(scope="module")
def build(spark, sf001):
    root = run_dir(spark, "paired-test")
    first = jp.write_paired_dataset(spark, sf001, root)
    return root, first


def test_index_has_ten_rows_per_usable_pair(spark, sf001, build):
    root, first = build
    n_pairs = jp.pairs(spark, sf001).count()
    n_rejected = first.rejects.count()
    assert first.index.count() == 10 * (n_pairs - n_rejected)
    per_pair = first.index.groupBy("xrd_file", "sem_file", "fold", "route").agg(F.count_distinct("crop_index"))
    assert {r[4] for r in per_pair.collect()} <= {10}


def test_fold_sizes_follow_the_pair_count(spark, sf001):
    folded = jp.assign_folds(spark, sf001)
    n = folded.count()
    size = math.ceil(n / 5)
    counts = {r.fold: r["count"] for r in folded.groupBy("fold").count().collect()}
    assert sum(counts.values()) == n
    assert all(c <= size for c in counts.values())


def test_reader_modes(spark, build):
    root, first = build
    paired = pp.read_paired(spark, root, "paired")
    assert paired.count() == first.index.count()
    assert paired.where(F.col("intensity").isNull() | F.col("pixels").isNull()).count() == 0
    sem = pp.read_paired(spark, root, "sem", folds=[1, 2])
    assert sem.where(F.col("intensity").isNotNull()).count() == 0
    assert set(r.fold for r in sem.select("fold").distinct().collect()) <= {1, 2}
    xrd = pp.read_paired(spark, root, "xrd")
    assert xrd.count() == first.index.select("xrd_file").distinct().count()
    assert {len(r.intensity) for r in xrd.collect()} == {4096}
    with pytest.raises(ValueError):
        pp.read_paired(spark, root, "both")


def test_rerun_processes_no_stored_signal_again(spark, sf001, build):
    root, _ = build
    before = spark.read.parquet(f"{root}/signals").count()
    jp.write_paired_dataset(spark, sf001, root)
    assert spark.read.parquet(f"{root}/signals").count() == before


def _build(spark, records, scans, root=None):
    """A paired build over made-up manifest records and scans, with one image of zeros."""
    image = np.zeros((330, 260), np.uint8)
    entries = [(256, 4, 260), (257, 4, 330), (258, 3, 8), (259, 3, 1), (262, 3, 1), (273, 4, 8), (277, 3, 1), (278, 4, 330),
               (279, 4, image.size)]
    tiff = struct.pack("<2sHI", b"II", 42, 8 + image.size) + image.tobytes() + struct.pack("<H", len(entries)) + b"".join(
        struct.pack("<HHII", tag, kind, 1, value) for tag, kind, value in entries) + bytes(4)
    listing = "path string, length bigint, modificationTime timestamp, content binary"
    images = spark.createDataFrame([("/i.tif", len(tiff), None, tiff)], listing)
    files = spark.createDataFrame([(f"/data/pairs/{n}", len(b), None, b) for n, b in scans.items()], listing)
    rows = spark.createDataFrame([("m", i, route, "UO2", scan, ["/i.tif"]) for i, (route, scan) in enumerate(records)],
                                 "manifest_path string, record_index int, route string, finalmat string, xrd_file string, "
                                 "sem_files array<string>")
    root = root or run_dir(spark, "paired-small")
    return root, lambda: pp.build_paired_dataset(spark, rows, files, images, root)


def test_scans_with_equal_bytes_and_no_route(spark):
    scan = b"Angle Intensity\n10 7\n20 9\n"
    root, build = _build(spark, [("UO2SDU", "a.raw"), ("UO2SDU", "b.txt"), (None, "b.txt"), ("UO2MDU", "a.raw")],
                         {"a.raw": scan, "b.txt": scan})
    for _ in range(2):  # the second run finds all signals stored
        built = build()
        assert built.index.count() == 20
        assert sorted((r.record_index, r.reason) for r in built.rejects.collect()) == [(0, "bad_scan: bad_suffix"),
                                                                                      (3, "bad_scan: bad_suffix")]
        assert spark.read.parquet(f"{root}/signals").count() == 2


def test_build_without_usable_pair(spark):
    root, build = _build(spark, [("UO2SDU", "a.txt")], {"a.txt": b"nothing known\n"})
    built = build()
    assert built.index.count() == 0 and built.rejects.count() == 1
    assert pp.read_paired(spark, root).count() == 0


def test_new_route_of_a_judged_scan(spark):
    """A later build stores the signal under a route that an earlier one did not know."""
    scan = b"Angle Intensity\n10 7\n20 9\n"  # made up for the test
    root, build = _build(spark, [("UO2SDU", "_c.txt")], {"_c.txt": scan})
    assert build().index.count() == 10
    _, again = _build(spark, [("UO2SDU", "_c.txt"), ("UO2MDU", "_c.txt")], {"_c.txt": scan}, root)
    assert again().index.count() == 20
    assert sorted(r.route for r in spark.read.parquet(f"{root}/signals").collect()) == ["UO2MDU", "UO2SDU"]
