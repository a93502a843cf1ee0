"""Incremental jobs give the batch result whatever the arrival order, across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from labprep.plans import catalog as cat
from labprep.plans.signals import preprocess_signals
from labprep.session import run_dir
from labprep.sources.files import read_table
from labprep.streaming import catalog as sc
from labprep.streaming import signals as ss


def _land(df, folder, waves):
    """Write a listing as ``waves`` parquet folders; later waves hold files stamped earlier."""
    keyed = df.withColumn("__w", F.pmod(F.xxhash64("path"), F.lit(waves)))
    paths = []
    for w in range(waves):
        path = f"{folder}/wave-{w}"
        keyed.where(F.col("__w") == w).drop("__w").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_catalog_stream_equals_batch_after_restart(spark, sf001):
    files = read_table(spark, sf001, "micrographs")
    work = run_dir(spark, "stream-test").replace("file:", "", 1)
    waves = _land(files, f"{work}/staged", 3)
    landing = f"{work}/landing"
    os.makedirs(landing)
    os.rename(waves[2], f"{landing}/wave-2")
    sc.start_catalog_ingest(sc.read_listing_stream(spark, f"{landing}/*", 1), f"{work}/out",
                            f"{work}/cp").awaitTermination()
    for w in waves[:2]:
        os.rename(w, f"{landing}/{os.path.basename(w)}")
    sc.start_catalog_ingest(sc.read_listing_stream(spark, f"{landing}/*", 1), f"{work}/out",
                            f"{work}/cp").awaitTermination()
    streamed = sorted(tuple(r) for r in sc.current_catalog(spark, f"{work}/out").collect())
    batch = sorted(tuple(r) for r in cat.build_catalog(files).catalog.collect())
    assert streamed == batch


def test_merge_is_idempotent_and_order_free(spark, sf001):
    files = read_table(spark, sf001, "micrographs")
    a = files.where(F.pmod(F.xxhash64("path"), F.lit(2)) == 0)
    b = files.where(F.pmod(F.xxhash64("path"), F.lit(2)) == 1)
    ca, cb = cat.build_catalog(a).catalog, cat.build_catalog(b).catalog
    once = sc.merge_catalog(spark, ca, cb)
    twice = sc.merge_catalog(spark, once, cb)
    other = sc.merge_catalog(spark, cb, ca)
    whole = sorted(tuple(r) for r in cat.build_catalog(files).catalog.collect())
    for merged in (once, twice, other):
        assert sorted(tuple(r) for r in merged.collect()) == whole


def test_signal_stream_equals_batch(spark, sf001):
    files = read_table(spark, sf001, "diffraction_files")
    work = run_dir(spark, "signal-stream-test").replace("file:", "", 1)
    landing = f"{work}/landing"
    os.makedirs(landing)
    for w in _land(files, f"{work}/staged", 2):
        os.rename(w, f"{landing}/{os.path.basename(w)}")
    ss.start_signal_stream(spark, sc.read_listing_stream(spark, f"{landing}/*", 1), f"{work}/out",
                           f"{work}/cp").awaitTermination()
    streamed = {r.path: r.intensity for r in ss.current_signals(spark, f"{work}/out").collect()}
    batch = {r.path: r.intensity for r in preprocess_signals(files).signals.collect()}
    assert streamed == batch


def test_catalog_stream_from_raw_files(spark, sf001, tmp_path):
    """Files written to a folder as they are (bytes made up from the sf0.01 micrographs)."""
    files = read_table(spark, sf001, "micrographs").collect()
    folder = tmp_path / "landing"
    folder.mkdir()
    for r in files:
        (folder / r.path.rsplit("/", 1)[1]).write_bytes(bytes(r.content))
    work = run_dir(spark, "raw-stream-test").replace("file:", "", 1)
    stream = sc.read_listing_stream(spark, str(folder), 2, source="files")
    sc.start_catalog_ingest(stream, f"{work}/out", f"{work}/cp").awaitTermination()
    streamed = sorted(r.hash for r in sc.current_catalog(spark, f"{work}/out").collect())
    listing = spark.read.format("binaryFile").load(str(folder))
    batch = sorted(r.hash for r in cat.build_catalog(listing).catalog.collect())
    assert streamed == batch and streamed


def test_catalog_versions(spark, sf001):
    files = read_table(spark, sf001, "micrographs")
    root = run_dir(spark, "versions-test")
    catalog = cat.build_catalog(files).catalog
    assert sc.latest_version(spark, root + "/none") is None
    sc.write_catalog_version(catalog, root, 1)
    sc.write_catalog_version(sc.merge_catalog(spark, catalog, catalog), root, 2)
    assert sc.latest_version(spark, root) == 2
    assert spark.read.parquet(f"{root}/version=2").count() == catalog.count()


def test_equal_bytes_are_judged_by_each_file_name(spark):
    scan = b"Angle Intensity\n10 7\n20 9\n"  # made up for the test
    listing = "path string, length bigint, modificationTime timestamp, content binary"
    root = run_dir(spark, "stream-equal")
    for number, names in enumerate([["a.raw", "b.txt"], ["c.raw", "d.csv"]]):
        batch = spark.createDataFrame([(f"/x/{n}", len(scan), None, scan) for n in names], listing)
        ss.process_batch(spark, batch, root, number)
    assert sorted(r.path for r in ss.current_signals(spark, root).collect()) == ["/x/b.txt", "/x/d.csv"]
