"""Append-only tables written one micro-batch at a time, read merged by key.

Each batch lands in ``root/batch_id=N`` (overwritten if the batch is replayed). Readers merge
all batches by key with an aggregate that Spark combines map-side, so a key repeated in many
batches reaches the reducer as one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labprep.functions.large_rows import LARGE_ROW_FILES
from labprep.operators.dedup import first_by_key
from labprep.session import path_exists


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows; a replay of the same batch replaces them."""
    df.write.options(**LARGE_ROW_FILES).mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={int(batch_id)}")


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    """All batches written so far (with ``batch_id``), or None before the first batch."""
    if not path_exists(spark, root):
        return None
    reader = spark.read.schema(schema + ", batch_id int") if schema else spark.read
    return reader.parquet(root)


def read_merged(spark: SparkSession, root: str, key: str | list[str], order_col: str,
                schema: str | None = None) -> DataFrame | None:
    """One row per key over all batches: the row with the smallest ``order_col``."""
    batches = read_batches(spark, root, schema)
    if batches is None:
        return None
    return first_by_key(batches.drop("batch_id"), key, order_col)
