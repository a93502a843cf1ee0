"""The streaming pair build gives the pairs of a batch over all files, whatever arrives first."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from labprep.operators.images import decode_images
from labprep.plans.signals import preprocess_signals
from labprep.session import run_dir
from labprep.sources.files import read_table
from labprep.sources.manifests import explode_pairs, scan_manifests
from labprep.streaming import pairs as sp
from labprep.streaming.catalog import read_listing_stream
from labprep.streaming.store import read_batches, write_batch
from tests.conftest import data_root

TABLES = ["manifest_files", "diffraction_files", "micrographs"]


def expected(spark, folder):
    records, _ = scan_manifests(read_table(spark, folder, "manifest_files"))
    scans, images = read_table(spark, folder, "diffraction_files"), read_table(spark, folder, "micrographs")
    def hashes(files):
        return {r.path: r.h for r in files.select("path", F.substring(F.sha2("content", 256), 1, 16).alias("h")).collect()}

    usable = {r.path for r in preprocess_signals(scans).signals.select("path").collect()}
    large = {r.path for r in decode_images(images)[0].where("height >= 316 AND width >= 256").select("path").collect()}
    scan_of, image_of = hashes(scans), hashes(images)
    every = [(r, f"/data/pairs/{r.xrd_file}") for r in explode_pairs(records).collect()]
    complete = [(r.manifest_path, r.record_index, r.sem_index, r.route, scan_of[scan], image_of[r.sem_file])
                for r, scan in every if scan in usable and r.sem_file in large]
    waiting = sum(scan not in scan_of or r.sem_file not in image_of for r, scan in every)
    return sorted(complete, key=str), waiting, len(every)


@pytest.mark.parametrize("first", [["manifest_files"], ["diffraction_files", "micrographs"]])
def test_pairs_do_not_depend_on_what_comes_first(spark, first):
    folder = os.path.join(data_root(), "sf0.1")
    work = run_dir(spark, "paired-stream-test").replace("file:", "", 1)
    for table in TABLES:
        os.makedirs(f"{work}/landing/{table}")

    def run(tables, wave):
        for table in tables:
            rows = read_table(spark, folder, table).where(F.pmod(F.xxhash64("path"), F.lit(2)) == wave)
            rows.coalesce(1).write.parquet(f"{work}/landing/{table}/wave-{wave}")
        files = sp.arrivals(*(read_listing_stream(spark, f"{work}/landing/{t}/*") for t in TABLES))
        sp.start_paired_stream(spark, files, f"{work}/store", f"{work}/checkpoint").awaitTermination()

    rest = [t for t in TABLES if t not in first]
    # Every source needs a first file before a stream over it can start.
    for table in rest:
        read_table(spark, folder, table).limit(0).write.parquet(f"{work}/landing/{table}/none")
    run(first, 0)
    run(first, 1)
    assert sp.current_pairs(spark, f"{work}/store").count() == 0
    complete, waiting, every = expected(spark, folder)
    assert sp.waiting_pairs(spark, f"{work}/store").count() == (every if "manifest_files" in first else 0)
    run(rest, 1)
    run(rest, 0)
    assert sorted(map(tuple, sp.current_pairs(spark, f"{work}/store").collect()), key=str) == complete
    assert sp.waiting_pairs(spark, f"{work}/store").count() == waiting
    rejects = read_batches(spark, f"{work}/store/rejects")
    assert rejects.count() == every - waiting - len(complete) and rejects.where("reason IS NULL").count() == 0
    signals = read_batches(spark, f"{work}/store/signals").select("hash16", "route").collect()
    assert len(signals) == len(set(signals)) == len({(r[4], r[3]) for r in complete})
    crops = {r.hash16: r.n for r in read_batches(spark, f"{work}/store/crops").select("hash16", F.size("crops").alias("n")).collect()}
    assert crops == {r[5]: 10 for r in complete}
    assert read_batches(spark, f"{work}/store/quarantine").count() == scan_manifests(read_table(spark, folder, "manifest_files"))[1].count()


def test_replayed_batch_changes_nothing(spark):
    folder, root = os.path.join(data_root(), "sf0.01"), run_dir(spark, "paired-replay")
    files = sp.arrivals(*(read_table(spark, folder, t) for t in TABLES))
    results = []
    for number in (0, 0, 1):  # batch 0 runs twice; batch 1 brings files that are known already
        sp.process_batch(spark, files if number == 0 else files.where("kind <> 'manifest'"), root, number)
        results.append(sorted(map(tuple, sp.current_pairs(spark, root).collect()), key=str))
    assert results[0] == results[1] == results[2] == expected(spark, folder)[0]


def test_only_batches_with_wanted_files_are_read(spark):
    """A wanted file is found with the content that its pairs were decided with, also if it came again with another."""
    root = run_dir(spark, "paired-wanted")
    for number, rows in enumerate([[("/a", "h1", None, b"one"), ("/a", "h1", None, b"one"), ("/b", "h2", None, b"two"), (None, "h4", None, b"x")],
                                   [("/a", "h3", None, b"new"), ("/c", "h5", "bad_image", None)]]):
        write_batch(spark.createDataFrame(rows, sp.IMAGE_SCHEMA), f"{root}/images", number)

    def found(rows):
        wanted = spark.createDataFrame(rows, "path string, hash16 string, batch_id int")
        return sp.wanted_rows(spark, root, "images", sp.IMAGE_SCHEMA, wanted, ["hash16"])

    first = found([("/a", "h1", 0), (None, "h4", 0)])
    assert [(r.path, bytes(r.content)) for r in first.collect()] == [("/a", b"one")]
    assert re.search(r"PartitionFilters: \[[^\]]*batch_id#\d+ (= 0|IN \(0\))", first._jdf.queryExecution().executedPlan().toString())
    assert found([]).collect() == []
