"""Column expressions shared by the operators. All are Spark built-ins, so they
stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

MICROS_PER_DAY = 86_400_000_000


def first_listed(col: str | Column, dtype: DataType) -> Column:
    """First website of a visit's website list.

    Null when the list is null, empty or starts with a null. Lists stored in
    their bracketed text form (``[a, b]``) are read the same way.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, ArrayType):
        return F.try_element_at(c, F.lit(1))
    first = F.trim(F.regexp_extract(c, r"^\[([^,\]]*)", 1))
    return F.when((first == "") | (first == "null"), F.lit(None).cast("string")).otherwise(first)


def contains_pattern(value: Column, pattern: Column) -> Column:
    """Whether ``value`` contains ``pattern``, in which ``%`` and ``_`` are wildcards.

    A backslash stands for itself. Patterns without wildcards are searched as plain
    text, which is much faster than a ``LIKE`` with a different pattern per row.
    """
    literal = F.replace(pattern, F.lit("\\"), F.lit("\\\\"))
    wildcard = F.contains(pattern, F.lit("%")) | F.contains(pattern, F.lit("_"))
    return F.when(wildcard, F.like(value, F.concat(F.lit("%"), literal, F.lit("%")))).otherwise(F.contains(value, pattern))


def ratio(numerator: Column, denominator: Column, scale: float | None = None) -> Column:
    """``numerator / denominator`` (times ``scale``), guarded on the numerator.

    0 when the numerator is not positive or null; null when the denominator is
    zero or null.
    """
    value = F.try_divide(numerator, denominator)
    if scale is not None:
        value = value * F.lit(scale)
    return F.when(numerator > 0, value).otherwise(F.lit(0.0))


def funnel_rates(sent: Column, clicked: Column, filledform: Column) -> dict[str, Column]:
    """Click-through rate, conversion rate and leads per 10,000 messages sent."""
    return {
        "ctr": ratio(clicked, sent),
        "cvr": ratio(filledform, clicked),
        "lead10k": ratio(filledform, sent, 10000.0),
    }


def traffic_rate(hits: Column, days: int = 30, hours: int = 12) -> Column:
    """Monthly hits as hits per second over ``days`` days of ``hours`` active hours.

    Divided step by step, which is not always bit-equal to one division by the
    product of the factors.
    """
    return (((hits / F.lit(days)) / F.lit(hours)) / F.lit(60)) / F.lit(60)


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def month_key(date: Column, lag_days: int = 0) -> Column:
    """``yyyyMM`` of the date ``lag_days`` days before ``date``."""
    shifted = F.date_sub(date, lag_days) if lag_days else date
    return F.date_format(shifted, "yyyyMM")


def previous_month(month: Column) -> Column:
    """The calendar month before a ``yyyyMM`` key, as ``yyyyMM``."""
    first_day = F.to_date(F.concat(month, F.lit("01")), "yyyyMMdd")
    return F.date_format(F.add_months(first_day, -1), "yyyyMM")


def next_month_key(month: str) -> str:
    """The calendar month after ``month`` (``yyyyMM``), computed without Spark."""
    year, mon = int(month[:4]), int(month[4:])
    year, mon = (year + 1, 1) if mon == 12 else (year, mon + 1)
    return f"{year:04d}{mon:02d}"


def previous_month_key(month: str) -> str:
    """The calendar month before ``month`` (``yyyyMM``), computed without Spark."""
    year, mon = int(month[:4]), int(month[4:])
    year, mon = (year - 1, 12) if mon == 1 else (year, mon - 1)
    return f"{year:04d}{mon:02d}"
