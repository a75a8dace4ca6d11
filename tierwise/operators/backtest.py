"""Back-test: how the visitors of each audience website responded to campaigns.

For each ``(domainname, segment)`` pair of a month's audience, the counters of
every cohort are summed over the pair's distinct visitors, and rates are derived
from those sums. The back-test keeps pairs with at least one lead and, per
website, only the pair with the smallest segment name.

Plan: campaign rows are summed per visitor first (partial aggregation before the
shuffle), joined once to the audience on ``(month, id)``, and summed per pair
with every cohort as a conditional sum, so all cohorts share one join and one
aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.config import COUNTERS, CampaignFilter, Cohort, product_cohorts
from tierwise.operators.campaign import counter_columns, visitor_totals, with_rates

PAIR_KEYS = ["month", "domainname", "segment"]


def _months(months: str | Sequence[str]) -> list[str]:
    return [months] if isinstance(months, str) else list(months)


def audience_responses(
    audience: DataFrame,
    totals: DataFrame,
    cohorts: Sequence[Cohort],
    all_pairs: bool,
    keys: Sequence[str] = ("month", "id"),
) -> DataFrame:
    """Audience rows of named pairs with their visitor's per-cohort counters.

    One join on ``(month, id)`` with per-visitor totals (:func:`visitor_totals`)
    serves every cohort; where both sides are of one month, ``keys`` may be ``id`` alone. With ``all_pairs`` visitors without kept campaign rows
    stay with null counters; otherwise only matched visitors remain. Audience
    rows without an id never take part in the join (a null key would pile onto
    one task); with ``all_pairs`` they still contribute their pair.
    """
    counters = counter_columns(cohorts)
    pairs = audience.where(F.col("domainname").isNotNull() & F.col("segment").isNotNull())
    known = pairs.where(F.col("id").isNotNull()).select("month", "id", "domainname", "segment")
    joined = known.join(totals.select(*keys, *counters), [*keys], "left" if all_pairs else "inner").select(*PAIR_KEYS, *counters)
    if all_pairs:
        anonymous = pairs.where(F.col("id").isNull()).select(
            *PAIR_KEYS, *[F.lit(None).cast("bigint").alias(c) for c in counters]
        )
        joined = joined.unionByName(anonymous)
    return joined


def funnel_totals(
    audience: DataFrame,
    totals: DataFrame,
    cohorts: Sequence[Cohort],
    all_pairs: bool,
    keys: Sequence[str] = ("month", "id"),
) -> DataFrame:
    """Counters per ``(month, domainname, segment)`` summed over the pair's visitors.

    All cohorts are summed in one aggregation over :func:`audience_responses`,
    where a join per cohort and a join of the cohort results would otherwise be
    needed; a cohort with nothing to sum keeps null totals.
    """
    counters = counter_columns(cohorts)
    joined = audience_responses(audience, totals, cohorts, all_pairs, keys)
    return joined.groupBy(*PAIR_KEYS).agg(*[F.sum(c).alias(c) for c in counters])


def cohort_matrix(pairs: DataFrame, cohort_totals: dict[str, DataFrame]) -> DataFrame:
    """Left-join each cohort's pair totals onto the distinct pairs: one wide row per pair.

    ``cohort_totals`` maps a cohort name to its ``(month, domainname, segment,
    sent, clicked, filledform)`` sums. This is the one-join-per-cohort form;
    :func:`funnel_totals` computes the same columns with a single aggregation.
    """
    out = pairs.select(*PAIR_KEYS).distinct()
    for name, totals in cohort_totals.items():
        renamed = totals.select(*PAIR_KEYS, *[F.col(x).alias(f"{x}_{name}_prod") for x in COUNTERS])
        out = out.join(renamed, PAIR_KEYS, "left")
    return out


def _ordered(df: DataFrame, cohorts: Sequence[Cohort]) -> DataFrame:
    cols = []
    for c in cohorts:
        cols += [f"{x}_{c.name}_prod" for x in ("sent", "clicked", "filledform", "ctr", "cvr", "lead10k")]
    return df.select("domainname", "segment", *cols, "month")


def domain_segment_funnel(
    audience: DataFrame,
    campaign: DataFrame,
    months: str | Sequence[str],
    cohorts: Sequence[Cohort] = product_cohorts(),
    cfilter: CampaignFilter = CampaignFilter(),
) -> DataFrame:
    """Totals and rates of every audience pair, before the lead filter and segment choice."""
    months = _months(months)
    audience = audience.where(F.col("month").isin(months))
    sums = funnel_totals(audience, visitor_totals(campaign, months, cohorts, cfilter), cohorts, all_pairs=True)
    return _ordered(with_rates(sums, [c.name for c in cohorts]), cohorts)


def one_segment_per_domain(df: DataFrame) -> DataFrame:
    """Per ``(month, domainname)`` keep the row whose segment is smallest in byte order.

    An aggregation, not a sorted window: partial ``min_by`` runs before the
    shuffle, so a website with many segments never gathers in one sort.
    """
    others = [c for c in df.columns if c not in ("month", "domainname")]
    best = df.groupBy("month", "domainname").agg(
        F.min_by(F.struct(*others), F.col("segment")).alias("best")
    )
    return best.select("month", "domainname", "best.*")


def converting_domains(totals: DataFrame, month: str | None = None) -> DataFrame:
    """Pairs with at least one lead (``filledform_all_prod > 0``), stamped with ``month`` if given."""
    leading = totals.where(F.col("filledform_all_prod") > 0)
    return leading if month is None else leading.withColumn("month", F.lit(month))


def backtest_domains(
    audience: DataFrame,
    campaign: DataFrame,
    months: str | Sequence[str],
    cohorts: Sequence[Cohort] = product_cohorts(),
    cfilter: CampaignFilter = CampaignFilter(),
) -> DataFrame:
    """Back-test of the months' audience websites: one row per website with a lead.

    Pairs with ``filledform_all_prod > 0`` survive; each website then keeps the
    surviving pair with the smallest segment, not the best-performing one.
    """
    months = _months(months)
    audience = audience.where(F.col("month").isin(months))
    return backtest_totals(audience, visitor_totals(campaign, months, cohorts, cfilter), cohorts)


def backtest_totals(
    audience: DataFrame, totals: DataFrame, cohorts: Sequence[Cohort] = product_cohorts(), keys: Sequence[str] = ("month", "id")
) -> DataFrame:
    """:func:`backtest_domains` from campaign totals that are already summed per visitor."""
    sums = funnel_totals(audience, totals, cohorts, all_pairs=False, keys=keys)
    chosen = one_segment_per_domain(converting_domains(sums))
    return _ordered(with_rates(chosen, [c.name for c in cohorts]), cohorts)
