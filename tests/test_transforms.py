"""User transforms on stored samples (values made up for the test)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labprep.operators.images import pixel_udf
from labprep.operators.transforms import apply_array_transform, apply_column_transform


def test_array_transform_on_bytes_and_arrays(spark):
    df = spark.createDataFrame([(bytes([0, 51, 255]), [1.0, 2.0, 4.0]), (None, None)],
                               "pixels binary, intensity array<float>")
    scaled = apply_array_transform(df, "pixels", lambda a: a.astype(np.float32) / 255.0, "scaled")
    peaked = apply_array_transform(scaled, "intensity", lambda a: a / a.max(), "peaked")
    rows = peaked.collect()
    assert np.allclose(rows[0].scaled, [0.0, 0.2, 1.0]) and np.allclose(rows[0].peaked, [0.25, 0.5, 1.0])
    assert rows[1].scaled is None and rows[1].peaked is None


def test_column_transform_stays_native(spark):
    df = spark.createDataFrame([([1.0, 3.0],)], "intensity array<double>")
    out = apply_column_transform(df, "intensity", lambda c: F.transform(c, lambda v: v * 2), "doubled")
    assert out.first().doubled == [2.0, 6.0]
    assert "ArrowEvalPython" not in out._jdf.queryExecution().executedPlan().toString()


def test_large_rows_reach_python_one_by_one(spark):
    """Whatever the size of Spark's batches, memory holds one image's result or one sample's."""
    rows = spark.range(40).coalesce(1).select("id", F.array(F.col("id").cast("float")).alias("sample"))
    held = pixel_udf(T.IntegerType())(lambda ids, samples: pa.array([len(ids)] * len(ids), pa.int32()))
    assert {r[0] for r in rows.select(held("id", "sample")).collect()} == {1}
    doubled = apply_array_transform(rows, "sample", lambda a: a * 2, "doubled")
    assert [r["doubled"] for r in doubled.orderBy("id").collect()] == [[2.0 * i] for i in range(40)]
