"""Exact positions: permutations, split sizes and fold sizes, independent of partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from labprep.operators.ordering import assign_folds, shuffle_rows, split_train_val


def _ids(spark, n, parts):
    return spark.range(n).repartition(parts).select(F.concat(F.lit("id-"), F.col("id").cast("string")).alias("id"))


@pytest.mark.parametrize("n", [0, 1, 7, 1000])
def test_permutation_is_exact_and_stable(spark, n):
    a = {r.id: r.pos for r in shuffle_rows(_ids(spark, n, 3), "id", seed=5).collect()}
    b = {r.id: r.pos for r in shuffle_rows(_ids(spark, n, 11), "id", seed=5).collect()}
    assert sorted(a.values()) == list(range(n))
    assert a == b
    if n > 10:
        c = {r.id: r.pos for r in shuffle_rows(_ids(spark, n, 3), "id", seed=6).collect()}
        assert c != a


@pytest.mark.parametrize("n,f,val", [(10, 0.25, 2), (3, 0.2, 0), (100, 0.29, 28)])
def test_split_sizes(spark, n, f, val):
    rows = split_train_val(_ids(spark, n, 4), "id", f, seed=1).groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in rows}
    assert counts.get("val", 0) == val and counts.get("train", 0) == n - val


@pytest.mark.parametrize("n,sizes", [(10, [2, 2, 2, 2, 2]), (11, [3, 3, 3, 2, 0]), (6, [2, 2, 2, 0, 0])])
def test_fold_sizes(spark, n, sizes):
    folded = assign_folds(_ids(spark, n, 3), ["id"], 5, seed=2)
    counts = {r.fold: r["count"] for r in folded.groupBy("fold").count().collect()}
    assert [counts.get(k, 0) for k in range(1, 6)] == sizes
    size = math.ceil(n / 5)
    for r in folded.collect():
        assert r.fold == r.pos // size + 1


def test_class_counts_follow_the_pool(spark, sf001):
    from labprep.jobs import catalog as jc

    counts = jc.class_counts_by_split(spark, sf001).collect()
    pool = {r.label: r["count"] for r in jc.encode_labels(spark, sf001).groupBy("label").count().collect()}
    per_label = {}
    for r in counts:
        per_label[r.label] = per_label.get(r.label, 0) + r.n
    assert per_label == pool
    fraction = jc.subset_specs(spark, sf001)["train"].val_fraction
    n_val = sum(r.n for r in counts if r.split == "val")
    assert n_val == math.floor(sum(pool.values()) * fraction)
