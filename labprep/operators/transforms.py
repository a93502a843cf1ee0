"""User transforms applied to images or signals while reading a stored dataset.

A transform is either a ``Column -> Column`` function (stays in the JVM, preferred) or an
``ndarray -> ndarray`` function, which runs in an Arrow-batched UDF on the executors, one
sample at a time, and returns float32 values.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from labprep.functions.large_rows import large_row_udf


def apply_column_transform(df: DataFrame, column: str, fn: Callable[[Column], Column],
                           out: str | None = None) -> DataFrame:
    """``fn`` applied to ``column`` as a native expression."""
    return df.withColumn(out or column, fn(F.col(column)))


def float_lists(samples: list[np.ndarray], valid: pa.Array) -> pa.Array:
    """One list per true value of ``valid``, NULL for the others, from NumPy buffers as they are."""
    valid = valid.to_numpy(zero_copy_only=False)
    lengths = np.zeros(len(valid), np.int32)
    lengths[valid] = [len(s) for s in samples]
    ends = np.append(0, lengths.cumsum()).astype(np.int32)
    values = np.concatenate(samples) if samples else np.zeros(0, np.float32)
    return pa.ListArray.from_arrays(pa.array(ends, mask=np.append(~valid, False)), pa.array(values, pa.float32()))


def _array_udf(fn: Callable[[np.ndarray], np.ndarray], dtype: str):
    source = np.dtype(dtype)

    @large_row_udf(T.ArrayType(T.FloatType()))
    def run(values: pa.Array) -> pa.Array:
        binary = pa.types.is_binary(values.type) or pa.types.is_large_binary(values.type)
        samples = (np.frombuffer(v.as_buffer(), source) if binary else v.values.to_numpy(zero_copy_only=False)
                   for v in values.drop_null())
        return float_lists([np.asarray(fn(s), np.float32).ravel() for s in samples], values.is_valid())

    return run


def apply_array_transform(df: DataFrame, column: str, fn: Callable[[np.ndarray], np.ndarray],
                          out: str | None = None, dtype: str = "uint8") -> DataFrame:
    """``fn`` applied to each sample of ``column`` (bytes of ``dtype``, or a numeric array)
    as a NumPy array; the result is stored as ``array<float>``."""
    return df.withColumn(out or column, _array_udf(fn, dtype)(F.col(column)))


def image_values(fn: Callable[[np.ndarray], object], returns: T.DataType | str, pixels: Column, channels: Column,
                 height: Column, width: Column) -> Column:
    """What ``fn`` returns for each image, given as floats from 0 to 255 in a (channels, height, width) array."""
    kind = T.DataType.fromDDL(returns) if isinstance(returns, str) else returns

    @F.pandas_udf(kind)
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for batch in batches:
            for data, *shape in zip(*batch, strict=True):
                yield pd.Series([fn(np.frombuffer(data, np.uint8).reshape(shape).astype(np.float32))], dtype=object)

    return run(pixels, channels, height, width)
