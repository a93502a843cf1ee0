"""What jobs set aside is stored and can be read back: rejects, quarantined manifests and invalid subsets."""

from __future__ import annotations

import os

import pytest

from labprep.jobs import catalog as jc
from labprep.jobs import images as ji
from labprep.jobs import pairs as jp
from labprep.session import read_report
from labprep.sources.files import read_table
from tests.conftest import data_root


@pytest.mark.parametrize(("job", "table"), [(ji.decode_images, "micrographs"), (jc.parse_name_fields, "micrographs"),
                                            (ji.trim_footer, "micrographs"), (ji.crop_random, "micrographs"),
                                            (ji.crop_grid, "micrographs")])
def test_each_file_gives_rows_or_a_reason(spark, job, table):
    folder = os.path.join(data_root(), "sf0.1")
    kept = {r.path for r in job(spark, folder).select("path").collect()}
    rejects = {r.path: r.reason for r in read_report(spark, job.__name__, "rejects").collect()}
    assert kept and rejects and all(rejects.values()) and not kept & rejects.keys()
    assert kept | rejects.keys() == {r.path for r in read_table(spark, folder, table).select("path").collect()}


def test_pairs_and_manifests(spark):
    folder = os.path.join(data_root(), "sf0.1")
    n = jp.lookup_fixed_label(spark, folder).count()
    rejects = read_report(spark, "lookup_fixed_label", "rejects").collect()
    assert n + len(rejects) == jp.explode_pairs(spark, folder).count()
    assert all(r.reason.startswith(("unknown route: ", "unknown finalmat: ")) for r in rejects)
    read = {r.manifest_path for r in jp.scan_manifests(spark, folder).collect()}
    quarantined = {r.path for r in read_report(spark, "scan_manifests", "quarantine").collect()}
    assert not read & quarantined
    jp.build_paired_dataset(spark, folder)
    assert {r.path for r in read_report(spark, "build_paired_dataset", "quarantine").collect()} == quarantined


def test_subsets(spark):
    folder = os.path.join(data_root(), "sf0.1")
    broken = {n for n, s in jc.subset_specs(spark, folder).items() if s.error()}
    for job in (jc.named_subsets, jc.build_splits, jc.subset_train_overlap):
        job(spark, folder)
        assert {r.subset for r in read_report(spark, job.__name__, "invalid_subsets").collect()} == broken != set()
    assert read_report(spark, "build_splits", "rejects").columns == ["subset", "hash", "file_name", "reason"]
