"""Subset filters at their edges: half-open ranges and specifications without extra subsets."""

from __future__ import annotations

import pytest

from labprep.operators.filters import Condition, SubsetSpec, range_predicate, tag_subsets


def test_a_range_needs_both_bounds(spark):
    with pytest.raises(ValueError, match="both bounds"):
        range_predicate("hfw", None, 5)
    assert SubsetSpec("wide", "ood", conditions=[Condition("HFW", "3", None)]).error()


def test_no_subsets_give_no_rows(spark):
    catalog = spark.createDataFrame([("h", "UO2")], "hash string, material string")
    tagged = tag_subsets(catalog, [])
    assert tagged.columns == ["subset", "subset_type", "hash", "material"] and tagged.count() == 0
