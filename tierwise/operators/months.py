"""Month keys of calendar dates.

Runs take explicit months and never read the clock; this operator derives the
``yyyyMM`` keys of dates and of the dates a number of days earlier, for example
to pick the back-test month (30 days back) and the traffic month (60 days back)
of a visit date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.columns import month_key


def month_keys(df: DataFrame, date_col: str, lags: Sequence[int] = (0, 30, 60)) -> DataFrame:
    """Add ``month_<lag>``: the ``yyyyMM`` of ``date_col`` minus ``lag`` days."""
    return df.select("*", *[month_key(F.col(date_col), lag).alias(f"month_{lag}") for lag in lags])
