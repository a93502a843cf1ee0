"""Deduplication by file content.

Identical bytes under several paths (copies, re-exports, a calibration image stored
thousands of times) must enter a dataset once. The aggregate below picks the smallest path
per content hash with ``min_by``, which Spark aggregates partially before the shuffle: a
hash that covers a large share of all rows still reaches the reducer as one row per map
task, so a hot hash cannot overload a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the smallest ``order_col`` (ties broken by the full row)."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (df.groupBy(*keys)
            .agg(F.min_by(packed, F.struct(F.col(order_col), packed)).alias("__row"))
            .select(*keys, *[F.col("__row")[c].alias(c) for c in others]))


def dedup_by_content(rows: DataFrame, hash_col: str = "hash", path_col: str = "file_name") -> DataFrame:
    """Per content hash: the smallest path and the number of rows sharing the hash."""
    return (rows.groupBy(hash_col)
            .agg(F.min(path_col).alias(path_col), F.count(F.lit(1)).alias("copies")))


def duplicate_file_groups(files: DataFrame, table: str) -> DataFrame:
    """Contents stored under two or more paths, with every path, sorted.

    The list of paths is the requested output; it holds one string per copy.
    """
    hashed = files.select("path", F.sha2(F.col("content"), 256).alias("hash"))
    return (hashed.groupBy("hash")
            .agg(F.count(F.lit(1)).alias("n"), F.min("path").alias("kept"),
                 F.sort_array(F.collect_list("path")).alias("paths"))
            .where(F.col("n") >= 2)
            .select(F.lit(table).alias("table"), "hash", "n", "kept", "paths"))
