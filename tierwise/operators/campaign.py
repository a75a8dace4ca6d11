"""Campaign results: product groups, kept rows, cohorts and per-visitor totals.

Kept rows are those with a campaign type that is not null and not excluded
(``retarget`` by default, compared case-sensitively). Cohorts slice the kept rows
by product; a cohort with nothing to sum has null totals, never zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.config import COUNTERS, DEFAULT_PRODUCT_GROUPS, CampaignFilter, Cohort, product_cohorts
from tierwise.functions.columns import funnel_rates


def product_groups(
    campaign: DataFrame,
    mapping: Sequence[tuple[str, Sequence[str]]] = DEFAULT_PRODUCT_GROUPS,
    default: str = "other",
    column: str = "product",
    output: str = "product_group",
) -> DataFrame:
    """Add the product group: the first group whose list holds the product, else ``default``."""
    group = None
    for name, products in mapping:
        cond = F.col(column).isin(list(products))
        group = F.when(cond, F.lit(name)) if group is None else group.when(cond, F.lit(name))
    group = F.lit(default) if group is None else group.otherwise(F.lit(default))
    return campaign.withColumn(output, group)


def kept_condition(cfilter: CampaignFilter = CampaignFilter()) -> Column:
    """True for rows with a non-null campaign type outside the excluded types."""
    kept = F.col("campaign_type").isNotNull()
    if cfilter.exclude_types:
        kept = kept & ~F.col("campaign_type").isin(list(cfilter.exclude_types))
    return kept


def cohort_condition(cohort: Cohort) -> Column:
    """Membership of a kept row in ``cohort`` (never null)."""
    if not cohort.values:
        return F.lit(True)
    member = F.col(cohort.column).isin(list(cohort.values))
    if cohort.negate:
        return F.col(cohort.column).isNotNull() & ~member
    return F.coalesce(member, F.lit(False))


def cohort_sums(cohorts: Sequence[Cohort], condition: Column | None = None) -> list[Column]:
    """``sum`` of each counter over each cohort's rows, named ``<counter>_<cohort>_prod``."""
    aggs = []
    for cohort in cohorts:
        member = cohort_condition(cohort) if condition is None else condition & cohort_condition(cohort)
        for counter in COUNTERS:
            aggs.append(F.sum(F.when(member, F.col(counter))).alias(f"{counter}_{cohort.name}_prod"))
    return aggs


def counter_columns(cohorts: Sequence[Cohort]) -> list[str]:
    return [f"{counter}_{c.name}_prod" for c in cohorts for counter in COUNTERS]


def kept_campaign(
    campaign: DataFrame, months: str | Sequence[str], cfilter: CampaignFilter = CampaignFilter()
) -> DataFrame:
    """Kept campaign rows of the months."""
    months = [months] if isinstance(months, str) else list(months)
    return campaign.where(F.col("month").isin(months) & kept_condition(cfilter))


def campaign_cohorts(
    campaign: DataFrame,
    months: str | Sequence[str],
    cohorts: Sequence[Cohort] = product_cohorts(),
    cfilter: CampaignFilter = CampaignFilter(),
) -> DataFrame:
    """Kept campaign rows of the months with a boolean ``in_<cohort>`` column per cohort."""
    kept = kept_campaign(campaign, months, cfilter)
    return kept.select("*", *[cohort_condition(c).alias(f"in_{c.name}") for c in cohorts])


def visitor_totals(
    campaign: DataFrame,
    months: str | Sequence[str],
    cohorts: Sequence[Cohort] = product_cohorts(),
    cfilter: CampaignFilter = CampaignFilter(),
) -> DataFrame:
    """Per month and non-null visitor, the counters of each cohort over kept rows.

    Summing per visitor before joining to the audience bounds the join by the
    audience size instead of audience x campaign rows, and the partial
    aggregation runs before the shuffle.
    """
    rows = kept_campaign(campaign, months, cfilter).where(F.col("id").isNotNull())
    return rows.groupBy("month", "id").agg(*cohort_sums(cohorts))


def with_rates(df: DataFrame, cohorts: Sequence[str]) -> DataFrame:
    """Add ``ctr``, ``cvr`` and ``lead10k`` for each cohort from its counters."""
    cols = []
    for c in cohorts:
        rates = funnel_rates(F.col(f"sent_{c}_prod"), F.col(f"clicked_{c}_prod"), F.col(f"filledform_{c}_prod"))
        cols += [rates[name].alias(f"{name}_{c}_prod") for name in ("ctr", "cvr", "lead10k")]
    return df.select("*", *cols)


def campaign_cohort_totals(
    campaign: DataFrame,
    cohorts: Sequence[Cohort] = product_cohorts(),
    cfilter: CampaignFilter = CampaignFilter(),
) -> DataFrame:
    """Per month present in the campaign table and per cohort: totals and rates.

    One aggregation over the table; the cohorts are then unpivoted into rows.
    """
    sums = campaign.groupBy("month").agg(*cohort_sums(cohorts, kept_condition(cfilter)))
    long = sums.select(
        "month",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c.name).alias("cohort"),
                        *[F.col(f"{x}_{c.name}_prod").alias(x) for x in COUNTERS],
                    )
                    for c in cohorts
                ]
            )
        ).alias("t"),
    ).select("month", "t.*")
    rates = funnel_rates(F.col("sent"), F.col("clicked"), F.col("filledform"))
    return long.select("month", "cohort", *COUNTERS, *[rates[r].alias(r) for r in ("ctr", "cvr", "lead10k")])


def campaign_summary(campaign: DataFrame) -> DataFrame:
    """Distinct recipients and messages sent per month, every campaign type included."""
    return campaign.groupBy("month").agg(
        F.count_distinct("id").alias("recipients"), F.sum("sent").alias("sent")
    )
