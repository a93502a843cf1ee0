"""Manifest reading on hand-made files (made up for the test): layouts, repeats and bad files."""

from __future__ import annotations

from labprep.plans.pairs import dangling_pair_references, with_fixed_labels
from labprep.sources.manifests import explode_pairs, scan_manifests

GOOD = b'''[
  {"route": "UO2SDU", "finalmat": "UO2", "xrd_file": "xrd/a.txt", "sem_files": ["/data/sem/x.tif", "/data/sem/y.tif"]},
  {"route": "UO2SDU", "finalmat": "UO2", "xrd_file": "xrd/a.txt", "sem_files": ["/data/sem/x.tif", "/data/sem/y.tif"]}
]'''
COMPACT = ('[{"route":"uo2sdu","finalmat":"UO3","xrd_file":"xrd/b.txt","sem_files":null,"note":"\\u00b5m"},'
           '{"route":"U3O8AUC","finalmat":"U3O8","xrd_file":"xrd/c.txt","sem_files":[],"extra":"é"}]').encode()
FILES = [
    ("/data/pairs/good.json", GOOD),
    ("/data/pairs/compact.json", COMPACT),
    ("/data/pairs/cut.json", GOOD[:60]),
    ("/data/pairs/object.json", b'{"route": "UO2SDU"}'),
    ("/data/pairs/legacy.csv", b"route,xrd_file\nUO2SDU,xrd/a.txt\n"),
    ("/data/pairs/sub/nested.json", GOOD),
    ("/data/pairs/_hidden.json", GOOD),
]


def test_records_and_quarantine(spark):
    files = spark.createDataFrame(FILES, "path string, content binary")
    records, rejects = scan_manifests(files)
    got = sorted((r.manifest_path, r.record_index, r.route, r.finalmat, r.xrd_file,
                  None if r.sem_files is None else list(r.sem_files)) for r in records.collect())
    assert got == [
        ("/data/pairs/compact.json", 0, "uo2sdu", "UO3", "xrd/b.txt", None),
        ("/data/pairs/compact.json", 1, "U3O8AUC", "U3O8", "xrd/c.txt", []),
        ("/data/pairs/good.json", 0, "UO2SDU", "UO2", "xrd/a.txt", ["/data/sem/x.tif", "/data/sem/y.tif"]),
        ("/data/pairs/good.json", 1, "UO2SDU", "UO2", "xrd/a.txt", ["/data/sem/x.tif", "/data/sem/y.tif"]),
    ]
    assert sorted(r.path for r in rejects.collect()) == ["/data/pairs/cut.json", "/data/pairs/object.json"]

    pairs = explode_pairs(records)
    assert pairs.count() == 4
    labeled, bad = with_fixed_labels(pairs)
    assert labeled.count() == 4 and bad.count() == 0

    listing_scans = spark.createDataFrame([("/data/pairs/xrd/a.txt",)], "path string")
    listing_images = spark.createDataFrame([("/data/sem/x.tif",)], "path string")
    dangling = {(r.manifest_path, r.record_index, r.sem_file, r.missing_scan, r.missing_image)
                for r in dangling_pair_references(records, listing_scans, listing_images).collect()}
    assert dangling == {
        ("/data/pairs/good.json", 0, "/data/sem/y.tif", False, True),
        ("/data/pairs/good.json", 1, "/data/sem/y.tif", False, True),
        ("/data/pairs/compact.json", 0, None, True, False),
        ("/data/pairs/compact.json", 1, None, True, False),
    }


def test_files_are_valid_with_exactly_one_array(spark):
    files = spark.createDataFrame([
        ("/data/pairs/newline.json", GOOD + b"\r\n\n"),
        ("/data/pairs/latin.json", COMPACT.decode().encode("latin-1")),
        ("/data/pairs/two.json", GOOD + b"\n" + GOOD),
        ("/data/pairs/comma.json", GOOD + b"," + GOOD),
        ("/data/pairs/none.json", b"[]"),
    ], "path string, content binary")
    records, rejects = scan_manifests(files)
    assert [r.manifest_path for r in records.collect()] == ["/data/pairs/newline.json"] * 2
    assert sorted(r.path for r in rejects.collect()) == [f"/data/pairs/{n}.json" for n in ("comma", "latin", "two")]


def test_pairs_without_route_or_material_are_rejected(spark):
    pairs = spark.createDataFrame([("m", 0, 0, None, "UO2"), ("m", 1, 0, "UO2SDU", None), ("m", 2, 0, "UO2SDU", "UO2")],
                                  "manifest_path string, record_index int, sem_index int, route string, finalmat string")
    labeled, rejects = with_fixed_labels(pairs)
    assert [r.record_index for r in labeled.collect()] == [2]
    assert sorted(r.reason for r in rejects.collect()) == ["unknown finalmat: NULL", "unknown route: NULL"]
