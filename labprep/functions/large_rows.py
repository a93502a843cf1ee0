"""Arrow functions over rows that are large, or become so, such as images, scans and signals.

Spark hands rows over in batches of up to 64 MB. The crops of an image, or the points of a scan, take many times
the memory of its file, so results for a whole batch could fill an executor. Parquet files of such rows need options too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Writer options. Without them Parquet gathers 100 rows before it looks at the size of a page, and packs the page as a
#: whole outside the heap: hundreds of MB per task if a row holds an image's crops.
LARGE_ROW_FILES = {"parquet.page.size.row.check.min": "1", "parquet.block.size.row.check.min": "1"}


def large_row_udf(return_type: T.DataType) -> Callable:
    """Like ``pyspark.sql.functions.arrow_udf``, but the function gets one row at a time and its result leaves at once.

    The function takes and returns Arrow arrays of one element.
    """
    def wrap(f: Callable[..., pa.Array]):
        def run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
            for batch in batches:
                columns = batch if isinstance(batch, tuple) else (batch,)
                for i in range(len(columns[0])):
                    yield f(*[c.slice(i, 1) for c in columns])

        return F.arrow_udf(run, return_type)
    return wrap
