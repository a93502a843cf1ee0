"""Joins whose small side is only broadcast after its size has been measured.

Joining file contents (images, scans) to a table of wanted paths would shuffle every byte of
content unless the wanted side is broadcast. The wanted side grows with the data, so it is
broadcast only when a count shows it is below a row limit; above it the join falls back to a
shuffle join, where adaptive execution still splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow key table (a path or hash and a few short columns) that are still cheap to
# ship to every executor.
DEFAULT_BROADCAST_ROWS = 200_000


def maybe_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when it has at most ``max_rows`` rows, else unchanged."""
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def join_wanted(big: DataFrame, wanted: DataFrame, on, how: str = "inner",
                max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``big`` joined to a narrow ``wanted`` table, broadcasting ``wanted`` when it is small."""
    return big.join(maybe_broadcast(wanted, max_rows), on, how)
