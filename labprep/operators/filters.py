"""Catalog filters and subset specifications.

A subset specification is a small configuration table (one row per condition). It is read
on the driver once, validated before any job starts, and turned into a single boolean
``Column`` per subset, so each filter is a plain ``where`` that Spark can push down and
combine.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labprep.presets import SPEC_COLUMNS

_NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")


def as_number(value) -> float | None:
    """The value as a finite float when it is a number or numeric text, else None."""
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value) if math.isfinite(value) else None
    if isinstance(value, str) and _NUMBER.match(value):
        return float(value)
    return None


def range_predicate(c: str | Column, lo, hi) -> Column:
    """``lo <= c <= hi``. Numeric bounds compare ``c`` read as double, text bounds compare text.

    Raises ``ValueError`` unless both bounds are given and ``lo`` is strictly below ``hi``. NULL
    never passes.
    """
    if lo is None or hi is None:
        raise ValueError(f"invalid range: needs both bounds, not {lo!r} and {hi!r}")
    col = F.col(c) if isinstance(c, str) else c
    nlo, nhi = as_number(lo), as_number(hi)
    if nlo is not None and nhi is not None:
        if not nlo < nhi:
            raise ValueError(f"invalid range: lower bound {lo!r} is not below upper bound {hi!r}")
        return col.cast("string").try_cast("double").between(F.lit(nlo), F.lit(nhi))
    slo, shi = str(lo), str(hi)
    if not slo < shi:
        raise ValueError(f"invalid range: lower bound {lo!r} is not below upper bound {hi!r}")
    return col.cast("string").between(F.lit(slo), F.lit(shi))


def values_predicate(c: str | Column, values) -> Column:
    """``c`` equals one listed value: exact text match, or numeric match for numeric values.

    An empty list keeps nothing; NULL never matches.
    """
    col = F.col(c) if isinstance(c, str) else c
    values = list(values or [])
    if not values:
        return F.lit(False)
    texts = [v for v in values if as_number(v) is None]
    numbers = [as_number(v) for v in values if as_number(v) is not None]
    parts = []
    if texts:
        parts.append(col.cast("string").isin([str(v) for v in texts]))
    if numbers:
        parts.append(col.cast("string").try_cast("double").isin(numbers))
    return F.coalesce(reduce(lambda a, b: a | b, parts), F.lit(False))


def filter_range(df: DataFrame, c: str, lo, hi) -> DataFrame:
    """Rows with ``lo <= c <= hi`` (see ``range_predicate``)."""
    return df.where(range_predicate(c, lo, hi))


def filter_values(df: DataFrame, c: str, values) -> DataFrame:
    """Rows whose ``c`` is in ``values`` (see ``values_predicate``)."""
    return df.where(values_predicate(c, values))


@dataclass
class Condition:
    column_name: str | None
    range_lo: str | None = None
    range_hi: str | None = None
    allowed: list | None = None


@dataclass
class SubsetSpec:
    """One named subset: its type, validation fraction and ANDed conditions."""
    name: str
    subset_type: str
    val_fraction: float | None = None
    conditions: list[Condition] = field(default_factory=list)

    def predicate(self) -> Column:
        """AND of all conditions; an empty specification keeps every row.

        Raises ``ValueError`` for an invalid range or an unknown column.
        """
        preds = [F.lit(True)]
        for cond in self.conditions:
            if cond.column_name is None:
                continue
            column = SPEC_COLUMNS.get(cond.column_name)
            if column is None:
                raise ValueError(f"subset {self.name!r}: unknown column {cond.column_name!r}")
            if cond.range_lo is not None or cond.range_hi is not None:
                preds.append(range_predicate(column, cond.range_lo, cond.range_hi))
            elif cond.allowed is not None:
                preds.append(values_predicate(column, cond.allowed))
        return reduce(lambda a, b: a & b, preds)

    def error(self) -> str | None:
        """Why the specification is invalid, or None."""
        try:
            self.predicate()
        except ValueError as exc:
            return str(exc)
        return None


def load_subset_specs(subset_filters: DataFrame) -> dict[str, SubsetSpec]:
    """Read the (small, fixed-size) subset specification table into driver-side specs."""
    specs: dict[str, SubsetSpec] = {}
    rows = subset_filters.select("subset", "subset_type", "val_fraction", "column_name",
                                 "range_lo", "range_hi", "allowed").collect()
    for row in sorted(rows, key=lambda r: (r.subset, r.column_name or "", str(r.range_lo), str(r.allowed))):
        spec = specs.setdefault(row.subset, SubsetSpec(row.subset, row.subset_type))
        if row.val_fraction is not None and not (isinstance(row.val_fraction, float) and math.isnan(row.val_fraction)):
            spec.val_fraction = float(row.val_fraction)
        spec.conditions.append(Condition(row.column_name, row.range_lo, row.range_hi,
                                         list(row.allowed) if row.allowed is not None else None))
    return specs


def spec_errors(specs: dict[str, SubsetSpec]) -> list[tuple[str, str]]:
    """(subset, reason) for every invalid specification."""
    return [(name, err) for name, spec in sorted(specs.items()) if (err := spec.error()) is not None]


def filter_spec(catalog: DataFrame, spec: SubsetSpec) -> DataFrame:
    """Catalog rows passing every condition of one subset."""
    return catalog.where(spec.predicate())


def tag_subsets(catalog: DataFrame, specs: list[SubsetSpec]) -> DataFrame:
    """Every (subset, row) membership of several subsets in one pass over the catalog.

    Each row is tested against every subset predicate and exploded once per subset it
    passes; subsets may overlap. Without subsets there are no rows.
    """
    tags = F.array(*[F.when(s.predicate(), F.struct(F.lit(s.name).alias("subset"),
                                                    F.lit(s.subset_type).alias("subset_type")))
                     for s in specs]).cast("array<struct<subset:string,subset_type:string>>")
    return (catalog.select("*", F.explode(F.array_compact(tags)).alias("__t"))
            .select(F.col("__t.subset").alias("subset"), F.col("__t.subset_type").alias("subset_type"),
                    *[F.col(c) for c in catalog.columns]))
