"""Sizing: attach the previous month's traffic and keep websites inside limits.

Traffic rows are de-duplicated, not summed: a website with two different
session counts in the traffic month yields two sized rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import SizingLimits
from tierwise.functions.columns import previous_month, traffic_rate

SIZED_COLS = [
    "domainname",
    "segment",
    "sent_all_prod",
    "clicked_all_prod",
    "filledform_all_prod",
    "ctr_all_prod",
    "cvr_all_prod",
    "lead10k_all_prod",
    "lead10k_paid_prod",
    "session_hit_cnt",
    "tps",
    "month",
]


def domain_tps(domain_traffic: DataFrame, months: str | Sequence[str], limits: SizingLimits = SizingLimits()) -> DataFrame:
    """Distinct ``(domainname, session_hit_cnt)`` of the months with hits per second."""
    months = [months] if isinstance(months, str) else list(months)
    rows = domain_traffic.where(F.col("month").isin(months)).select("domainname", "session_hit_cnt", "month").distinct()
    return rows.select(
        "domainname", "session_hit_cnt", traffic_rate(F.col("session_hit_cnt"), limits.days, limits.hours).alias("tps"), "month"
    )


def domain_hits(domain_traffic: DataFrame, backtest: DataFrame, traffic_month: str) -> DataFrame:
    """Distinct traffic rows of ``traffic_month`` for back-tested websites (any count)."""
    websites = backtest.select("domainname").distinct()
    rows = domain_traffic.where(F.col("month") == traffic_month).select("domainname", "session_hit_cnt", "month")
    return rows.join(websites, "domainname", "left_semi").distinct()


def positive_hits(domain_traffic: DataFrame, traffic_month: str) -> DataFrame:
    """Distinct positive session counts per website in ``traffic_month``."""
    return (
        domain_traffic.where((F.col("month") == traffic_month) & (F.col("session_hit_cnt") > 0))
        .select("domainname", "session_hit_cnt")
        .distinct()
    )


def eligible(limits: SizingLimits = SizingLimits()):
    """Inclusive traffic and rate limits; a null value fails them."""
    return (
        F.col("tps").between(limits.min_tps, limits.max_tps)
        & (F.col("lead10k_all_prod") <= limits.max_lead10k)
        & (F.col("cvr_all_prod") <= limits.max_cvr)
    )


def eligible_domains(df: DataFrame, limits: SizingLimits = SizingLimits()) -> DataFrame:
    """Rows inside the inclusive traffic and rate limits."""
    return df.where(eligible(limits))


def attach_traffic(backtest: DataFrame, hits: DataFrame, limits: SizingLimits = SizingLimits()) -> DataFrame:
    """Back-test rows with each positive session count of their website and its ``tps``.

    An inner join: a website without a positive count has no traffic to size.
    """
    joined = backtest.join(hits.where(F.col("session_hit_cnt") > 0), "domainname")
    return joined.withColumn("tps", traffic_rate(F.col("session_hit_cnt"), limits.days, limits.hours))


def size_domains(
    backtest: DataFrame,
    domain_traffic: DataFrame,
    month: str,
    traffic_month: str,
    limits: SizingLimits = SizingLimits(),
) -> DataFrame:
    """Back-tested websites of ``month`` with traffic of ``traffic_month`` inside the limits."""
    bt = backtest.where(F.col("month") == month)
    rated = attach_traffic(bt, positive_hits(domain_traffic, traffic_month), limits)
    return eligible_domains(rated, limits).select(*SIZED_COLS)


def size_domains_by_previous_month(
    backtest: DataFrame, domain_traffic: DataFrame, limits: SizingLimits = SizingLimits()
) -> DataFrame:
    """Size back-test rows of any number of months, each with its previous month's traffic.

    The traffic month is a join key, so one join sizes every month at once.
    """
    keyed = backtest.withColumn("traffic_month", previous_month(F.col("month")))
    hits = (
        domain_traffic.where(F.col("session_hit_cnt") > 0)
        .select("domainname", F.col("month").alias("traffic_month"), "session_hit_cnt")
        .distinct()
    )
    joined = keyed.join(hits, ["domainname", "traffic_month"])
    rated = joined.withColumn("tps", traffic_rate(F.col("session_hit_cnt"), limits.days, limits.hours))
    return eligible_domains(rated, limits).select(*SIZED_COLS)


def sizing_drop_reasons(
    backtest: DataFrame,
    domain_traffic: DataFrame,
    month: str,
    traffic_month: str,
    limits: SizingLimits = SizingLimits(),
) -> DataFrame:
    """Back-test rows paired with each positive count (or none), counted by the first failed limit."""
    bt = backtest.where(F.col("month") == month)
    joined = bt.join(positive_hits(domain_traffic, traffic_month), "domainname", "left")
    tps = traffic_rate(F.col("session_hit_cnt"), limits.days, limits.hours)
    lead = F.col("lead10k_all_prod")
    cvr = F.col("cvr_all_prod")
    reason = (
        F.when(F.col("session_hit_cnt").isNull(), "no_traffic")
        .when(tps < limits.min_tps, "tps_low")
        .when(tps > limits.max_tps, "tps_high")
        .when(lead.isNull() | (lead > limits.max_lead10k), "lead10k_high")
        .when(cvr.isNull() | (cvr > limits.max_cvr), "cvr_high")
        .otherwise("kept")
    )
    return joined.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("pairs"))


def traffic_conflicts(domain_traffic: DataFrame) -> DataFrame:
    """Websites with two or more different non-null session counts in one month."""
    counts = domain_traffic.where(F.col("session_hit_cnt").isNotNull()).groupBy("domainname", "month").agg(
        F.count_distinct("session_hit_cnt").alias("counts"),
        F.min("session_hit_cnt").alias("min_hits"),
        F.max("session_hit_cnt").alias("max_hits"),
    )
    return counts.where(F.col("counts") > 1)
