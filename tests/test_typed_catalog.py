"""Typed catalog values and subset overlap on files with names and headers made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np

from labprep.operators.filters import Condition, SubsetSpec
from labprep.plans.catalog import build_catalog, build_typed_catalog
from labprep.plans.splits import subset_train_overlap
from tests.test_images import tiff

# resolution, calcination time, aging time, humidity, image, date, header date -> the values expected for them
CASES = [
    ("1024x943", "8hr", "2wk", "90RH", "001", "20200229", None, (8.0, 336.0, 1024, 943, 90.0, dt.date(2020, 2, 29), "001")),
    ("10X20", "0.5HR", "3d", "7.5rh", "20200230", "002", None, (0.5, 72.0, 10, 20, 7.5, None, "20200230")),
    ("NA", "NA", "8", "RH", "20210704", "0003", None, (None, None, None, None, None, dt.date(2021, 7, 4), "0003")),
    ("9999999999x1", ".5h", "1.h", "90 RH", "004.", "20200101.", "12/31/2019", (None, None, None, 1, None, dt.date(2019, 12, 31), "004")),
    ("1x2x3", "8hr ", "1wks", "90RHx", "20200101", "20200102", "31/12/2019", (None, None, None, None, None, dt.date(2020, 1, 2), "20200101")),
    ("1x2", "1h", "1d", "0RH", "005", "00000101", "2/3/2020", (1.0, 24.0, 1, 2, 0.0, None, "005")),
]


def listing(spark, files: dict[str, bytes]):
    rows = [(path, None, len(content), content) for path, content in files.items()]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


def test_values_of_tokens_and_header(spark):
    files, expected = {}, {}
    for i, (size, calcined, aged, humid, image, date, header, values) in enumerate(CASES):
        path = f"/s/UO2_5kx_{size}_3um_SDU_400C_{calcined}_{aged}_NA_{humid}_NA_Fe_NA_SE_Au_1_part1_{image}_{date}.tif"
        text = f"[System]\nDate=01/01/2001\n[User]\nDate={header}\n" if header else None
        files[path] = tiff(np.full((2, 2, 1), i, np.uint8), text)
        expected[path] = values
    files["/s/copy-" + next(iter(files))[3:]] = next(iter(files.values()))  # equal bytes under a later name
    table = listing(spark, files)
    got = build_typed_catalog(table).collect()
    assert {r.file_name: tuple(r)[2:] for r in got} == expected
    assert {(r.hash, r.file_name) for r in got} == {tuple(r) for r in build_catalog(table).catalog.select("hash", "file_name").collect()}


def test_overlap_counts_shared_images_and_classes(spark):
    rows = [("a", "SDU", "UO2", "1"), ("b", "SDU", "UO2", "2"), ("c", "SDU", "UO2", "9"), ("d", "MDU", "UO2", "9"), ("e", "MDU", "U3O8", None)]
    catalog = spark.createDataFrame(rows, "hash string, starting_material string, material string, magnification string")
    specs = {s.name: s for s in [
        SubsetSpec("train", "trainval", 0.5, [Condition("Magnification", "1", "3")]),
        SubsetSpec("all", "test"),
        SubsetSpec("strong", "trainval", 0.1, [Condition("Magnification", allowed=["2", "9"])]),
        SubsetSpec("none", "ood", None, [Condition("Magnification", allowed=[])]),
        SubsetSpec("broken", "ood", None, [Condition("Magnification", "3", "1")])]}
    got = {tuple(r) for r in subset_train_overlap(catalog, specs, {"broken"}).collect()}
    assert got == {("all", "SDUUO2", 3, 2, True), ("all", "MDUUO2", 1, 0, False), ("all", "MDUU3O8", 1, 0, False),
                   ("strong", "SDUUO2", 2, 1, True), ("strong", "MDUUO2", 1, 0, False)}
