"""Column-level building blocks (built-in Spark expressions only)."""

from tierwise.functions.columns import (
    contains_pattern,
    first_listed,
    funnel_rates,
    month_key,
    next_month_key,
    previous_month,
    previous_month_key,
    ratio,
    traffic_rate,
    utc_date,
)

__all__ = [
    "contains_pattern",
    "first_listed",
    "funnel_rates",
    "month_key",
    "next_month_key",
    "previous_month",
    "previous_month_key",
    "ratio",
    "traffic_rate",
    "utc_date",
]
