"""The growing patch dataset: real files, updates without moved images, and reports read back."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from labprep.functions import pixels as px
from labprep.operators.filters import Condition, SubsetSpec, load_subset_specs
from labprep.plans.patch_store import Cropping, PatchStore, build_store, update_store
from labprep.session import run_dir
from labprep.sources.files import read_folder, read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def table(spark):
    return read_table(spark, os.path.join(data_root(), "sf0.1"), "micrographs").cache()


@pytest.fixture(scope="module")
def specs(spark):
    return load_subset_specs(read_table(spark, os.path.join(data_root(), "sf0.1"), "subset_filters"))


def patches(store):
    rows = store.patches().select("subset", "hash", "file_name", "patch_index", "top", "left", "label", "label_str", F.md5("pixels"))
    return sorted(map(tuple, rows.collect()))


def test_update_equals_one_build_and_moves_no_image(spark, table, specs):
    late = F.col("modificationTime") >= F.lit("2021-07-01").cast("timestamp")
    first = build_store(spark, table.where(~late), specs, run_dir(spark, "grown"))
    updated = update_store(first, table.where(late), table, specs)
    assert patches(updated) == patches(build_store(spark, table, specs, run_dir(spark, "whole")))

    old = {(r.subset, r.hash): r for r in updated.members(first.version).collect()}
    new = {(r.subset, r.hash): r for r in updated.members().collect()}
    both = old.keys() & new.keys()
    assert both and all(old[k].split == new[k].split for k in both)
    assert all(old[k].run == new[k].run for k in both if old[k].footer == new[k].footer)  # not cropped again
    pool = [r.split for (subset, _), r in new.items() if subset == "train"]
    assert pool.count("val") == int(len(pool) * specs["train"].val_fraction)
    assert {r.subset for r in updated.invalid_subsets().collect()} == {n for n, s in specs.items() if s.error()} != set()

    again = update_store(updated, table.where(late), table, specs)
    assert again.version == updated.version and again.pixels().select("run").distinct().count() == 2
    # An image that enters another subset later is copied there, not cut anew.
    wider = specs | {"late": SubsetSpec("late", "test", None, [Condition("Material", allowed=["U3O8", "UO2", "alphaUO3"])])}
    copied = update_store(updated, table.limit(0), table.limit(0), wider)
    late_patches = {(p[1], p[3], p[8]) for p in patches(copied) if p[0] == "late"}
    assert late_patches and late_patches <= {(p[1], p[3], p[8]) for p in patches(updated)}


def test_dataset_of_real_files(spark, table, specs, tmp_path):
    for row in table.collect():
        if max(len(part.encode()) for part in row.path.split("/")) <= 255:
            target = tmp_path / "source files" / row.path.lstrip("/")
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(row.content)
    root = str(tmp_path / "dataset")
    with pytest.raises(FileNotFoundError):
        PatchStore(spark, root)
    build_store(spark, read_folder(spark, str(tmp_path / "source files")), specs, root, Cropping("grid", 128))
    store = PatchStore(spark, root)
    assert store.cropping == Cropping("grid", 128)
    files = {r.path: r.content for r in table.collect()}
    samples = store.samples(lambda image: [float(image.shape[0]), float(image.mean(dtype=np.float64))], "array<double>", "train").collect()
    assert samples and {r.split for r in samples} == {"train", "val"}
    footers = {r.hash: r.footer for r in store.members().collect()}
    for r in samples[:200]:
        image = px.to_channels_first(px.to_8bit(px.decode_tiff(files[r.file_name]).pixels))
        window = image[:, r.top : r.top + r.height, r.left : r.left + r.width]
        assert r.top + r.height <= image.shape[1] - footers[r.hash]
        assert r.value == [image.shape[0], pytest.approx(window.mean())]
    rejects = store.rejects().collect()
    assert rejects and all(r.reason for r in rejects)
    assert not {r.hash for r in rejects} & {r.hash for r in store.patches().select("hash").distinct().collect()}
