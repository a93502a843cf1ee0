"""Cross-validation sets, mislabelled scans and stored signals read back, on rows made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from labprep.jobs import signals as js
from labprep.plans.pairs import cross_validation_sets
from labprep.plans.patterns import find_mislabelled, labelled_signals
from labprep.plans.signals import preprocess_signals, read_signals
from tests.test_typed_catalog import listing


def test_no_file_stands_on_both_sides(spark):
    scans = {"/data/pairs/a.txt": b"1", "/data/pairs/b.txt": b"1", "/data/pairs/c.txt": b"2"}
    images = {"/i/1.tif": b"x", "/i/2.tif": b"y", "/i/copy.tif": b"x", "/i/3.tif": b"1"}
    named = [("a.txt", "/i/1.tif", 1), ("b.txt", "/i/2.tif", 2), ("c.txt", "/i/copy.tif", 3), ("c.txt", "/i/3.tif", 4), (None, None, 1),
             (None, None, 2), ("lost.txt", "/i/lost.tif", 2), ("lost.txt", "/i/3.tif", 3), ("a.txt", "/i/1.tif", 1)]
    rows = [("m", i, 0, *pair) for i, pair in enumerate(named)]
    pairs = spark.createDataFrame(rows, "manifest_path string, record_index int, sem_index int, xrd_file string, sem_file string, fold int")
    got = {(r.held_out, r.record_index): r.role for r in cross_validation_sets(pairs, listing(spark, scans), listing(spark, images)).collect()}

    def same(a, b):
        scan = [scans.get(f"/data/pairs/{x[0]}", x[0]) for x in (a, b)]
        image = [images.get(x[1], x[1]) for x in (a, b)]
        return (scan[0] == scan[1] is not None) or (image[0] == image[1] is not None)

    expected = {(f, i): "test" if p[2] == f else "left_out" if any(same(p, q) for q in named if q[2] == f) else "train"
                for f in range(1, 6) for i, p in enumerate(named)}
    assert got == expected and set(got.values()) == {"test", "left_out", "train"}


def scan(*peaks: float) -> bytes:
    """A two-column scan with a peak at each angle."""
    x = np.arange(10, 70, 0.5)
    y = 1 + sum(100 * np.exp(-((x - p) ** 2)) for p in peaks)
    return ("Angle Intensity\n" + "".join(f"{a} {b:.4f}\n" for a, b in zip(x, y, strict=True))).encode()


def test_scans_that_fit_another_material(spark):
    files = {f"/data/pairs/{i}.txt": scan(20 + i / 10, 40) for i in range(5)} | {f"/data/pairs/{i}.txt": scan(30 + i / 10, 55) for i in range(5, 10)}
    files |= {"/data/pairs/flat.txt": b"Angle\n10 1\n70 1\n", "/data/pairs/bad.txt": b"?"}
    stated = [(f"{i}.txt", "U3O8" if i < 5 else "UO2") for i in range(10)] * 2
    stated += [("0.txt", "UO2"), ("flat.txt", "UO2"), ("bad.txt", "UO2"), ("lost.txt", "UO3"), (None, "UO2"), ("1.txt", "uo2"), ("1.txt", None)]
    table = listing(spark, files)
    got = find_mislabelled(labelled_signals(spark.createDataFrame(stated, "xrd_file string, finalmat string"), table)).collect()
    signals = {r.path: np.array(r.intensity, float) for r in preprocess_signals(table).signals.collect() if r.intensity}
    labels = sorted({(f"/data/pairs/{f}", m) for f, m in stated if m in ("U3O8", "UO2", "UO3") and f"/data/pairs/{f}" in signals})
    means = {m: np.mean([signals[p] for p, other in labels if other == m], axis=0) for m in ("U3O8", "UO2")}

    def cosine(a, b):
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b)

    assert sorted((r.path, r.finalmat) for r in got) == labels
    for r in got:
        fits = {m: cosine(signals[r.path], v) for m, v in means.items()}
        assert r.own_similarity == pytest.approx(fits[r.finalmat]) and r.best_similarity == pytest.approx(max(fits.values()))
        assert r.best_finalmat == max(fits, key=fits.get) and r.mismatch == (r.best_finalmat != r.finalmat)
    assert [(r.path, r.finalmat) for r in got if r.mismatch] == [("/data/pairs/0.txt", "UO2")]


def test_stored_signals_read_by_location_and_path(spark, tmp_path):
    listing(spark, {"/x/a b.txt": scan(20), "/x/é.csv": scan(50), "/x/flat.txt": b"Angle\n10 1\n70 1\n"}).write.parquet(str(tmp_path / "diffraction_files.parquet"))
    place = js.write_signals(spark, str(tmp_path))
    every = {r.path: r for r in read_signals(spark, place, lambda v: v / v.max()).collect()}
    assert every.keys() == {"/x/a b.txt", "/x/é.csv", "/x/flat.txt"} and every["/x/flat.txt"].sample is None is every["/x/flat.txt"].intensity
    assert all(max(r.sample) == 1 and len(r.sample) == 4096 for p, r in every.items() if p != "/x/flat.txt")
    asked = read_signals(spark, place, paths=["/x/é.csv", "/x/a b.txt", "/x/é.csv"]).collect()
    assert sorted(r.path for r in asked) == ["/x/a b.txt", "/x/é.csv", "/x/é.csv"] and all(r.sample == r.intensity for r in asked)
    assert read_signals(spark, place, paths=[]).count() == 0
    with pytest.raises(PySparkException, match="/x/É.csv"):
        read_signals(spark, place, paths=["/x/É.csv"]).collect()
    with pytest.raises(FileNotFoundError):
        read_signals(spark, str(tmp_path / "nothing"))
