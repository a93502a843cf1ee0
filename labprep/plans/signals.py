"""Signal job: diffraction files -> unit-area intensity vectors on a common angle grid.

One row per file all the way: read (text dialects natively, archives through a small Arrow
UDF), subtract the baseline, clip to the grid range, resample, normalise and pack, all as
array expressions in that row. The job has no shuffle; it scales with the number of files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labprep.operators import signals as S
from labprep.operators.transforms import apply_array_transform
from labprep.session import path_exists
from labprep.sources.scans import read_scans


@dataclass
class SignalsResult:
    signals: DataFrame      # path, intensity array<float>
    rejects: DataFrame      # path, reason


def signal_rows(files: DataFrame) -> DataFrame:
    """One row per listed diffraction file: ``path``, packed ``intensity`` and ``reason``.

    ``reason`` is NULL for accepted files; rejected files (unreadable, empty, no point between
    10 and 70) carry it and no intensity. One pass yields both, so callers that need the
    signals and the rejects can store this once.
    """
    scans = read_scans(files)
    staged = scans.withColumn("__clipped", S.clip_signal(S.subtract_baseline("points")))
    reason = F.coalesce(F.col("reason"),
                        F.when(F.size("__clipped") == 0, F.lit("no point between 10 and 70")))
    staged = staged.withColumn("reason", reason)
    grid = S.normalize_area(S.resample_linear(F.col("__clipped")))
    return staged.select("path", F.when(F.col("reason").isNull(), S.pack_signal(grid)).alias("intensity"),
                         "reason")


def preprocess_signals(files: DataFrame) -> SignalsResult:
    """Accepted files with their packed signals; unreadable, empty or out-of-range scans rejected."""
    rows = signal_rows(files)
    return SignalsResult(signals=rows.where(F.col("reason").isNull()).select("path", "intensity"),
                         rejects=rows.where(F.col("reason").isNotNull()).select("path", "reason"))


def read_signals(spark: SparkSession, location: str, fn: Callable[[np.ndarray], np.ndarray] | None = None,
                 paths: list[str] | None = None) -> DataFrame:
    """Stored signals with ``sample``, what ``fn`` returns for the intensities (without it, the same).

    ``paths`` asks for certain scans, each as often as it is named; one without a stored signal is an error
    that names it, as is a location without stored signals. A NULL signal gives a NULL sample.
    """
    if not path_exists(spark, location):
        raise FileNotFoundError(f"no stored signals at {location}")
    signals = spark.read.schema("path string, intensity array<float>").parquet(location)
    if paths is not None:
        stored = signals.withColumn("stored", F.lit(True))
        asked = spark.createDataFrame([(p,) for p in paths], "path string")
        missing = F.raise_error(F.concat(F.lit("no stored signal of "), F.coalesce("path", F.lit("NULL"))))
        # The paths come from a list in memory, so they are small enough to send to every task.
        found = stored.join(F.broadcast(asked.distinct()), "path")
        signals = asked.join(found, "path", "left").withColumn("path", F.when(F.col("stored"), F.col("path")).otherwise(missing)) \
            .select("path", "intensity")
    return signals.withColumn("sample", F.col("intensity")) if fn is None else apply_array_transform(signals, "intensity", fn, "sample")


def scan_profile(scans: DataFrame) -> DataFrame:
    """Per usable scan with points: point count, angle and intensity ranges and ordering defects."""
    usable = scans.where(F.col("reason").isNull() & (F.size("points") > 0))
    xs = F.transform("points", lambda e: e["x"])
    ys = F.transform("points", lambda e: e["y"])
    known_x = F.filter(xs, lambda v: v.isNotNull())
    n = F.size("points")
    steps = F.zip_with(F.slice(xs, 2, F.greatest(n - 1, F.lit(0))), F.slice(xs, 1, F.greatest(n - 1, F.lit(0))),
                       lambda b, a: b < a)
    return usable.select(
        "path", n.cast("long").alias("n_points"),
        F.array_min(xs).alias("x_min"), F.array_max(xs).alias("x_max"),
        F.size(F.filter(xs, lambda v: (v >= 10) & (v <= 70))).cast("long").alias("n_in_range"),
        F.coalesce(F.exists(steps, lambda v: v), F.lit(False)).alias("unsorted"),
        (F.size(F.array_distinct(known_x)) < F.size(known_x)).alias("repeated_x"),
        F.array_min(ys).alias("y_min"), F.array_max(ys).alias("y_max"))
