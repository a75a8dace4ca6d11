"""Small monthly summaries that answer questions about any range of months.

Distinct visitors and quantiles don't add up over months, but their sketches merge.
One sketch per group and month is stored; a range of months is answered from the
sketches alone, without reading a visit or a tier row again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.operators.ranking import unpivot_metrics

# Sketch sizes: a standard error of 0.8% for counts, a rank error well under 1% for quantiles.
REACH_LOG_SIZE = 14
QUANTILE_SIZE = 400


def month_ranges(months: Sequence[str]) -> list[tuple[str, str]]:
    """Every run of consecutive entries of ``months``, single ones included, as its two ends."""
    months = sorted(set(months))
    return [(first, last) for i, first in enumerate(months) for last in months[i:]]


def _in_ranges(summaries: DataFrame, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    table = summaries.sparkSession.createDataFrame(list(ranges), "first_month string, last_month string")
    # One row per asked range.
    return summaries.join(F.broadcast(table), F.col("month").between(F.col("first_month"), F.col("last_month")))


def reach_summaries(audience: DataFrame) -> DataFrame:
    """One sketch of the distinct visitors of each segment and month: ``segment, visitors, month``.
    A segment whose rows have no visitor has an empty sketch."""
    return audience.groupBy("segment", "month").agg(F.hll_sketch_agg("id", REACH_LOG_SIZE).alias("visitors")).select("segment", "visitors", "month")


def reach_of_ranges(summaries: DataFrame, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """Estimated distinct visitors of each segment over ranges of months, ends included."""
    merged = _in_ranges(summaries, ranges).groupBy("segment", "first_month", "last_month").agg(F.hll_union_agg("visitors").alias("visitors"))
    return merged.withColumn("visitors", F.hll_sketch_estimate("visitors").cast("double"))


def metric_summaries(tiers: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """One quantile sketch of each metric's values per month: ``metric, rows, value_sketch, month``."""
    values = unpivot_metrics(tiers, ["month"], metrics).where(F.col("value").isNotNull())
    sketch = F.kll_sketch_agg_double("value", F.lit(QUANTILE_SIZE)).alias("value_sketch")
    return values.groupBy("metric", "month").agg(F.count(F.lit(1)).alias("rows"), sketch).select("metric", "rows", "value_sketch", "month")


def quartiles_of_ranges(summaries: DataFrame, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """Estimated quartiles of each metric over ranges of months, ends included."""
    groups = _in_ranges(summaries, ranges).groupBy("metric", "first_month", "last_month")
    merged = groups.agg(F.sum("rows").alias("rows"), F.kll_merge_agg_double("value_sketch").alias("s"))
    quartiles = [F.kll_sketch_get_quantile_double("s", F.lit(q)).alias(f"q{round(100 * q)}") for q in (0.25, 0.5, 0.75)]
    return merged.select("metric", "first_month", "last_month", "rows", *quartiles)
