"""Tiering: decile every metric across a month's sized websites and label tiers.

Deciles are global within a month (across segments); 10 holds the highest
values. The first tier rule that matches wins; ``1.high`` means best performing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.config import RANK_TIE_KEYS, TIER_METRICS, Bounds, TierRules
from tierwise.operators.ranking import metric_deciles

TIER_COLS = [
    "risk_group",
    "domainname",
    "segment",
    "sent_all_prod",
    "clicked_all_prod",
    "filledform_all_prod",
    "ctr_all_prod",
    "cvr_all_prod",
    "lead10k_all_prod",
    "tps",
    "filledform_all_prod_ntile",
    "ctr_all_prod_ntile",
    "cvr_all_prod_ntile",
    "lead10k_all_prod_ntile",
    "tps_ntile",
    "month",
]


def tier_label(rules: TierRules = TierRules()) -> Column:
    """The tier of a row from its ``*_ntile`` columns; ordered rules, first match wins."""
    label = None
    for rule in rules.rules:
        any_of = F.lit(False)
        for metric, minimum in rule.any_of:
            any_of = any_of | (F.col(f"{metric}_ntile") >= minimum)
        cond = (
            (F.col("filledform_all_prod_ntile") >= rule.min_filledform)
            & any_of
            & (F.col("lead10k_all_prod_ntile") >= rule.min_lead10k)
        )
        label = F.when(cond, F.lit(rule.name)) if label is None else label.when(cond, F.lit(rule.name))
    return F.lit(rules.default) if label is None else label.otherwise(F.lit(rules.default))


def assign_tiers(deciles: DataFrame, rules: TierRules = TierRules()) -> DataFrame:
    """Add ``risk_group`` to rows that already carry the ``*_ntile`` columns."""
    return deciles.withColumn("risk_group", tier_label(rules))


def tier_domains(
    sized: DataFrame,
    rules: TierRules = TierRules(),
    bounds: Bounds = Bounds(),
    method: str = "auto",
    rows: int | None = None,
) -> DataFrame:
    """Tier table of sized websites; deciles span each month's rows across segments.

    ``rows`` is the number of sized rows when already known."""
    deciles = metric_deciles(sized, TIER_METRICS, RANK_TIE_KEYS, 10, bounds, method, rows, by=("month",))
    return assign_tiers(deciles, rules).select(*TIER_COLS)
