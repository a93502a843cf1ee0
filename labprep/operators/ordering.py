"""Exact positions at scale: shuffles, train/validation splits, folds and positional fetches.

A random permutation numbered 0..n-1 normally needs a global ``row_number``, which sends
every row to one task. Instead each row gets a seeded hash key; rows are bucketed on the
key's leading hex digits, a small table of bucket counts (at most 16^digits rows) gives each
bucket its starting offset, and ``row_number`` runs within buckets only. The result equals a
global rank by key, does not depend on partitioning, and survives task retries because
nothing depends on ``rand()``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def permutation_key(id_cols: list[str], seed: int) -> Column:
    """Seeded hash of a row's unique id (hex text)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.to_json(F.struct(*[F.col(c) for c in id_cols]))))


def with_positions(df: DataFrame, id_cols: list[str], seed: int = 0, bucket_digits: int = 4,
                   pos_col: str = "pos", total_col: str | None = None,
                   group_cols: list[str] | None = None) -> DataFrame:
    """Add ``pos``: a random permutation of 0..n-1 by a seeded key of the unique ``id_cols``.

    With ``group_cols`` the numbering restarts in every group. ``total_col``, when given,
    carries the (group's) row count n on every row.
    """
    groups = list(group_cols or [])
    keyed = (df.withColumn("__key", permutation_key(id_cols, seed))
             .withColumn("__bucket", F.substring("__key", 1, bucket_digits)))
    counts = keyed.groupBy(*groups, "__bucket").agg(F.count(F.lit(1)).alias("__count"))
    by_group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(1))
    ordered = by_group.orderBy("__bucket")
    offsets = counts.select(
        *groups, "__bucket",
        (F.sum("__count").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("__count")).alias("__start"),
        F.sum("__count").over(by_group).alias("__n"))
    # One row per (group, bucket): at most 16^bucket_digits rows per group, a bounded table.
    joined = keyed.join(F.broadcast(offsets), [*groups, "__bucket"])
    within = Window.partitionBy(*groups, "__bucket").orderBy("__key", *id_cols)
    out = joined.withColumn(pos_col, (F.col("__start") + F.row_number().over(within) - 1).cast("long"))
    if total_col:
        out = out.withColumn(total_col, F.col("__n").cast("long"))
    return out.drop("__key", "__bucket", "__start", "__n", "__count")


def shuffle_rows(df: DataFrame, id_cols: list[str] | str, seed: int = 0) -> DataFrame:
    """Every row once with ``pos``, a reproducible random permutation of 0..n-1."""
    ids = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    return with_positions(df, ids, seed)


def split_train_val(pool: DataFrame, id_cols: list[str] | str, val_fraction: float,
                    seed: int = 0) -> DataFrame:
    """Adds ``split``: after a seeded permutation the first floor(n * f) rows are ``val``."""
    ids = [id_cols] if isinstance(id_cols, str) else list(id_cols)
    f = float(val_fraction)
    out = with_positions(pool, ids, seed, total_col="__total")
    n_val = F.floor(F.col("__total").cast("double") * F.lit(f))
    return (out.withColumn("split", F.when(F.col("pos") < n_val, F.lit("val")).otherwise(F.lit("train")))
            .drop("__total"))


def split_keeping(pool: DataFrame, kept: DataFrame, id_col: str, val_fraction: float, seed: int = 0) -> DataFrame:
    """Like ``split_train_val``, but rows named in ``kept`` (``id_col``, ``split``) stay where they are.

    The others are drawn so that ``val`` has floor(n * f) of all n rows, or as near as the kept ones allow.
    """
    known = pool.join(kept.select(id_col, "split"), id_col, "left")
    counts = known.agg(F.count("*").alias("n"), F.count_if(F.col("split") == "val").alias("val")).first()
    missing = math.floor(counts.n * float(val_fraction)) - counts.val
    drawn = with_positions(known.where(F.col("split").isNull()).drop("split"), [id_col], seed)
    drawn = drawn.withColumn("split", F.when(F.col("pos") < missing, "val").otherwise("train")).drop("pos")
    return known.where(F.col("split").isNotNull()).unionByName(drawn)


def assign_folds(pairs: DataFrame, id_cols: list[str], k: int = 5, seed: int = 0) -> DataFrame:
    """Adds ``pos`` and ``fold`` = pos div ceil(n / k) + 1; late folds may be short or empty."""
    out = with_positions(pairs, id_cols, seed, total_col="__total")
    size = F.floor((F.col("__total") + F.lit(k - 1)) / F.lit(k))
    return (out.withColumn("fold", (F.floor(F.col("pos") / size) + 1).cast("int"))
            .drop("__total"))


def rows_at(stored: DataFrame, positions: DataFrame, index_col: str = "row_index",
            position_col: str = "position") -> DataFrame:
    """The stored rows at each listed position; repeats repeat; an out-of-range position fails."""
    joined = positions.join(stored, positions[position_col] == stored[index_col], "left")
    check = F.when(F.col(index_col).isNull(),
                   F.raise_error(F.concat(F.lit("position out of range: "),
                                          F.col(position_col).cast("string"))))
    return joined.where(check.isNull()).drop(index_col)
