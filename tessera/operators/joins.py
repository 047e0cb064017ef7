"""Measured broadcasts.

A side is broadcast only after its size has been measured under a limit;
beyond the limit the join is left to the planner (a shuffle join, with
adaptive skew handling), so a listing that grows with the data never
overwhelms executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def broadcast_if_small(df: DataFrame, size_bytes: int,
                       limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast when the measured size is within ``limit``."""
    return F.broadcast(df) if size_bytes <= limit else df


def many_rows(df: DataFrame) -> DataFrame:
    """Hint that a side grows with the data and must be shuffled.

    The planner judges written tables by their compressed size. Paths and line
    numbers shrink a hundredfold in files, so millions of row ids pass for a
    small table, and a broadcast would gather them all in the driver.
    """
    return df.hint("merge")

