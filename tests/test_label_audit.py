"""Doubtful labels and the scan classifier, on pairs and scans made up for the test."""

from __future__ import annotations

import random

from labprep.functions.names import canonical_material, with_name_fields
from labprep.plans.label_audit import FLAGS, audit_labels
from labprep.plans.patterns import labelled_signals
from labprep.plans.scan_classifier import cross_validate, prediction_report, scan_features
from labprep.presets import ROUTES
from tests.test_scan_reviews import scan
from tests.test_typed_catalog import listing


def image_name(material: str) -> str:
    return f"/i/{material}_" + "_".join(["NA"] * 14) + ".tif"


def test_doubts_match_a_comparison_of_all_pairs(spark):
    scans = {"/data/pairs/a.txt": b"1", "/data/pairs/b.txt": b"1", "/data/pairs/c.txt": b"2"}
    images = {image_name("UO3"): b"x", image_name("UO2"): b"y", image_name("U3O8"): b"x", "/i/short.tif": b"z"}
    rng = random.Random(5)
    named = [(rng.choice(["UO3AUC", "UO3AUC", "UO3MDU", "U3O8SDU", "uo3auc", None]), rng.choice(["UO3", "UO3", "U3O8", None]),
              rng.choice(["a.txt", "b.txt", "c.txt", "lost.txt", None]), rng.choice([*images, image_name("UO4"), None])) for _ in range(12)]
    named += named[:2] + [("UO2MDU", "UO2", "own.txt", image_name("UO2-steam"))]
    rows = [("m", i, 0, *pair) for i, pair in enumerate(named)]
    pairs = spark.createDataFrame(rows, "manifest_path string, record_index int, sem_index int, route string, finalmat string, xrd_file string, sem_file string")
    got = {r.record_index: [r[f] for f in FLAGS] for r in audit_labels(pairs, listing(spark, scans), listing(spark, images)).collect()}
    names = with_name_fields(listing(spark, images).where("path != '/i/short.tif'").select("path")).select("path", canonical_material("material"))
    materials = dict(map(tuple, names.collect()))

    def file(pair, k):
        path = pair[k] if k == 3 or pair[k] is None else f"/data/pairs/{pair[k]}"
        return (images if k == 3 else scans).get(path, path)

    def conflict(pair, k):
        return file(pair, k) is not None and len({q[0] for q in named if q[0] and file(q, k) == file(pair, k)}) > 1

    expected = {}
    for i, p in enumerate(named):
        flags = [p[0] not in ROUTES, bool(p[0] and p[1]) and not p[0].startswith(p[1]), conflict(p, 2), conflict(p, 3),
                 bool(p[1] and p[3] in materials) and not materials[p[3]].endswith(p[1])]
        if any(flags):
            expected[i] = flags
    assert got == expected and len(named) - 1 not in got


def test_materials_told_from_unseen_scans(spark):
    places = {"U3O8": 20, "UO2": 30, "UO3": 45}
    files = {f"/data/pairs/{m}{i}.txt": scan(at + i / 10, at + 15) for m, at in places.items() for i in range(9)}
    files["/data/pairs/copy.txt"] = files["/data/pairs/UO20.txt"]
    stated = [(f"{m}{i}.txt", m) for m in places for i in range(9)] + [("copy.txt", "UO2"), ("copy.txt", "UO3")]
    table = listing(spark, files)
    shapes = scan_features(labelled_signals(spark.createDataFrame(stated, "xrd_file string, finalmat string"), table), table, 0)
    rows = cross_validate(shapes).collect()
    assert sorted((r.path, r.finalmat) for r in rows) == sorted((f"/data/pairs/{f}", m) for f, m in stated)
    assert sum(r.predicted == r.finalmat for r in rows) >= 27 and all(1 / 3 - 1e-9 <= r.probability <= 1 + 1e-9 for r in rows)
    folds = {r.path: r.fold for r in rows}
    assert set(folds.values()) == {1, 2, 3, 4, 5} and folds["/data/pairs/copy.txt"] == folds["/data/pairs/UO20.txt"]
    assert sum(r.n_right + r.n_wrong for r in prediction_report(spark.createDataFrame(rows)).collect()) == len(rows)

    one = shapes.where("path = '/data/pairs/UO21.txt'")
    alone = cross_validate(one).collect()  # no other fold to learn from
    assert [(r.predicted, r.probability) for r in alone] == [(None, None)]
