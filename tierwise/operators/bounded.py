"""Size-checked broadcasting.

A side is broadcast only after it has been counted at or below a bound; above
the bound the caller's plan falls back to a shuffle join, which Spark's adaptive
execution can still split when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame) -> int:
    """Number of rows (one small aggregation job)."""
    return df.count()


def broadcast_if_bounded(df: DataFrame, max_rows: int, rows: int | None = None) -> tuple[DataFrame, bool]:
    """``(broadcast(df), True)`` when ``df`` has at most ``max_rows`` rows, else ``(df, False)``.

    Pass ``rows`` when the count is already known to skip the counting job.
    """
    n = count_rows(df) if rows is None else rows
    if n <= max_rows:
        return F.broadcast(df), True
    return df, False
