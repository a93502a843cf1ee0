"""Signal preprocessing on per-scan point arrays.

Each step maps ``array<struct<pos, x, y>>`` to a new array inside the scan's own row, with
Spark's higher-order array functions, so the chain baseline -> clip -> resample -> area
normalisation -> packing is one narrow stage without any shuffle.

Resampling follows piecewise-linear interpolation with held ends over points sorted by
``(x, pos)``: the point ``i`` owns grid indexes ``ceil((x_i - x0) / step)`` up to
``ceil((x_{i+1} - x0) / step) - 1`` (the first point from 0, the last one up to the end), so
each grid value is produced exactly once in time linear in points plus grid size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labprep.functions.arrays import let
from labprep.presets import GRID_POINTS, GRID_START, GRID_STOP

GRID_TYPE = "array<struct<k:int,x:double,y:double>>"


def grid_step(start: float = GRID_START, stop: float = GRID_STOP, points: int = GRID_POINTS) -> float:
    return (stop - start) / (points - 1)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def subtract_baseline(points: Column | str) -> Column:
    """``y - min(y)`` with the minimum over every point with a y (also out-of-range ones);
    points lacking x or y are dropped."""
    def body(p):
        base = F.array_min(F.transform(p, lambda e: e["y"]))
        kept = F.filter(p, lambda e: e["x"].isNotNull() & e["y"].isNotNull())
        return let(base, lambda b: F.transform(kept, lambda e: F.struct(
            e["pos"].alias("pos"), e["x"].alias("x"), (e["y"] - b).alias("y"))))
    return let(_c(points), body)


def clip_signal(points: Column | str, lo: float = GRID_START, hi: float = GRID_STOP) -> Column:
    """Points with ``lo <= x <= hi``."""
    return F.filter(_c(points), lambda e: (e["x"] >= lo) & (e["x"] <= hi))


def sort_points(points: Column | str) -> Column:
    """Points ordered by ``(x, pos)``."""
    keyed = F.transform(_c(points), lambda e: F.struct(e["x"].alias("x"), e["pos"].alias("pos"), e["y"].alias("y")))
    return F.array_sort(keyed)


def resample_linear(points: Column | str, start: float = GRID_START, stop: float = GRID_STOP,
                    n: int = GRID_POINTS) -> Column:
    """Interpolated ``(k, x, y)`` on ``x = start + k * step``, k = 0..n-1; NULL for no points."""
    step = grid_step(start, stop, n)
    last = n - 1

    def over_sorted(s):
        def segment(p, i):
            nxt = F.try_element_at(s, (i + 2).cast("int"))
            lo = F.when(i == 0, F.lit(0)).otherwise(F.ceil((p["x"] - start) / step))
            hi = F.when(nxt.isNull(), F.lit(last)).otherwise(F.ceil((nxt["x"] - start) / step) - 1)
            lo = F.greatest(lo.cast("int"), F.lit(0))
            hi = F.least(hi.cast("int"), F.lit(last))
            dx = nxt["x"] - p["x"]

            def value(k):
                g = F.lit(start) + k.cast("double") * F.lit(step)
                interp = p["y"] + (nxt["y"] - p["y"]) * F.greatest(g - p["x"], F.lit(0.0)) / dx
                y = F.when(nxt.isNull() | (dx == 0), p["y"]).otherwise(interp)
                return F.struct(k.alias("k"), g.alias("x"), y.alias("y"))

            return F.when(lo <= hi, F.transform(F.sequence(lo, hi), value)).otherwise(F.array().cast(GRID_TYPE))

        return F.when(F.size(s) > 0, F.flatten(F.transform(s, segment)))

    return let(sort_points(points), over_sorted)


def trapezoid_area(grid: Column | str, step: float | None = None) -> Column:
    """``step * sum(y * w)`` with w = 0.5 at both ends and 1 elsewhere."""
    step = grid_step() if step is None else step

    def body(g):
        total = F.aggregate(g, F.lit(0.0), lambda acc, e: acc + e["y"])
        ends = (F.try_element_at(g, F.lit(1))["y"] + F.try_element_at(g, F.lit(-1))["y"]) * 0.5
        return (total - ends) * F.lit(step)
    return let(_c(grid), body)


def normalize_area(grid: Column | str, step: float | None = None) -> Column:
    """Divide by the trapezoid area; y is NULL when the area is 0."""
    def body(g):
        return let(trapezoid_area(g, step), lambda area: F.transform(g, lambda e: F.struct(
            e["k"].alias("k"), e["x"].alias("x"), F.try_divide(e["y"], area).alias("y"))))
    return let(_c(grid), body)


def pack_signal(grid: Column | str) -> Column:
    """The y values in k order as ``array<float>``; NULL when any value is NULL."""
    ys = F.transform(_c(grid), lambda e: e["y"].cast("float"))
    return let(ys, lambda v: F.when(~F.exists(v, lambda y: y.isNull()), v))


def preprocess(points: Column | str, start: float = GRID_START, stop: float = GRID_STOP,
               n: int = GRID_POINTS) -> Column:
    """Baseline, clip, resample and normalise: the unit-area ``(k, x, y)`` grid of a scan."""
    clipped = clip_signal(subtract_baseline(points), start, stop)
    return normalize_area(resample_linear(clipped, start, stop, n), grid_step(start, stop, n))
