"""Reports that help to plan the next rules and campaigns, and to check a month's inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.config import Bounds, CampaignFilter, Cohort
from tierwise.functions.columns import first_listed
from tierwise.operators.bounded import broadcast_if_bounded
from tierwise.operators.campaign import counter_columns, visitor_totals, with_rates
from tierwise.operators.ranking import global_rank, ntile_of_rank
from tierwise.session import checkpoint_root

_ALL = (Cohort("all"),)
_FUNNEL = [f"{x}_all_prod" for x in ("sent", "clicked", "filledform", "ctr", "cvr", "lead10k")]

# Where each monthly table names its visitor and its website, if it has one.
AUDITED = {
    "domain_visits": ("id", "domainname"),
    "host_visits": ("id", "server_hostname"),
    "labelled_visits": ("id", "domainname"),
    "domain_catalog": (None, "domainname"),
    "domain_traffic": (None, "domainname"),
    "campaign_responses": ("id", None),
}


def campaign_target_list(
    audience: DataFrame, tiers: DataFrame, snapshot: DataFrame, month: str, bounds: Bounds = Bounds()
) -> DataFrame:
    """Each visitor of tiered websites once, with the best tier among their websites.

    ``segments`` (ascending) and ``domains`` cover the visitor's websites of that
    tier only. ``score`` is null for visitors that the snapshot does not score.
    """
    tiered = tiers.where(F.col("month") == month).select("risk_group", "domainname", "segment").distinct()
    targets, _ = broadcast_if_bounded(tiered, bounds.max_broadcast_rows)
    members = audience.where((F.col("month") == month) & F.col("id").isNotNull()).select("id", "domainname", "segment")
    per_tier = (
        members.join(targets, ["domainname", "segment"])
        .groupBy("id", "risk_group")
        .agg(F.sort_array(F.collect_set("segment")).alias("segments"), F.count_distinct("domainname").alias("domains"))
    )
    best = per_tier.groupBy("id").agg(F.min(F.struct("risk_group", "segments", "domains")).alias("best"))
    scores = snapshot.groupBy("id").agg(F.max("score").alias("score"))
    return best.join(scores, "id", "left").select("id", "best.*", "score", F.lit(month).alias("month"))


def uncovered_website_backtest(
    audience: DataFrame,
    domain_visits: DataFrame,
    campaign: DataFrame,
    month: str,
    cfilter: CampaignFilter = CampaignFilter(),
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Funnel of every visited website with a lead that is in no audience.

    ``visitors`` counts the website's visitors with or without campaign rows.
    """
    checkpoint_root(audience.sparkSession)
    # Stored once, so that counting the websites does not build the audience again.
    covered = audience.where((F.col("month") == month) & F.col("domainname").isNotNull()).select("domainname").distinct().checkpoint()
    covered, _ = broadcast_if_bounded(covered, bounds.max_broadcast_rows)
    visits = domain_visits.where((F.col("month") == month) & F.col("id").isNotNull() & F.col("domainname").isNotNull())
    visitors = visits.select("domainname", "id").join(covered, "domainname", "left_anti").distinct()
    totals = visitor_totals(campaign, month, _ALL, cfilter).drop("month")
    sums = (
        visitors.join(totals, "id", "left")
        .groupBy("domainname")
        .agg(F.count(F.lit(1)).alias("visitors"), *[F.sum(c).alias(c) for c in counter_columns(_ALL)])
        .where(F.col("filledform_all_prod") > 0)
    )
    return with_rates(sums, ["all"]).select("domainname", "visitors", *_FUNNEL, F.lit(month).alias("month"))


def model_score_backtest(
    snapshot: DataFrame,
    campaign: DataFrame,
    month: str,
    cfilter: CampaignFilter = CampaignFilter(),
    bounds: Bounds = Bounds(),
    method: str = "auto",
) -> DataFrame:
    """Funnel per decile of the model score (1 lowest), and of the unscored visitors
    as a group with a null decile. Equal scores are ordered by id."""
    scored = F.col("score").isNotNull() & ~F.isnan("score")
    ranked = global_rank(snapshot.where(scored).select("id", "score"), [], ["score", "id"], "_rank", "_of", bounds, method)
    deciles = ranked.select("id", "score", ntile_of_rank(F.col("_rank"), F.col("_of"), 10).alias("decile"))
    unscored = snapshot.where(~F.coalesce(scored, F.lit(False))).select(
        "id", F.lit(None).cast("double").alias("score"), F.lit(None).cast("int").alias("decile")
    )
    totals = visitor_totals(campaign, month, _ALL, cfilter).drop("month")
    sums = (
        deciles.unionByName(unscored)
        .join(totals, "id", "left")
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("visitors"),
            F.min("score").alias("min_score"),
            F.max("score").alias("max_score"),
            *[F.sum(c).alias(c) for c in counter_columns(_ALL)],
        )
    )
    return with_rates(sums, ["all"]).select("decile", "visitors", "min_score", "max_score", *_FUNNEL, F.lit(month).alias("month"))


def _table_audit(name: str, table: DataFrame) -> DataFrame:
    """Counts per month of one table. Repeated rows are merged first, so the
    distinct counts work on fewer rows and no month gathers in one task."""
    visitor, website = AUDITED[name]
    if name == "labelled_visits":
        site = first_listed("domainname", table.schema["domainname"].dataType)
    else:
        site = F.col(website) if website else None
    none = F.lit(None).cast("long")
    return (
        table.groupBy(*table.columns)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("month")
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            (F.count_distinct(visitor) if visitor else F.max(none)).alias("visitors"),
            (F.count_distinct(site) if website else F.max(none)).alias("websites"),
        )
        .select(F.lit(name).alias("table_name"), "month", "rows", "distinct_rows", "visitors", "websites")
    )


def raw_month_audit(tables: Mapping[str, DataFrame], rules: DataFrame) -> DataFrame:
    """Rows, different rows, visitors and websites per monthly table and month.

    Every table has a row for every month that any of them or the rule list
    knows; zero rows mark a load that is missing. ``visitors`` and ``websites`` are
    null for tables without such a column.
    """
    checkpoint_root(rules.sparkSession)
    found = reduce(DataFrame.unionByName, [_table_audit(name, table) for name, table in tables.items()]).checkpoint()
    months = found.select("month").union(rules.select("month")).distinct()
    expected = months.select(F.explode(F.array(*[F.lit(name) for name in tables])).alias("table_name"), "month")

    def count(column: str, missing: Sequence[str] = ()) -> Column:
        return F.when(~F.col("table_name").isin([*missing]), F.coalesce(column, F.lit(0))).alias(column)

    no_visitor, no_website = ([name for name, has in AUDITED.items() if has[i] is None] for i in (0, 1))
    return expected.join(found, ["table_name", "month"], "left").select(
        "table_name", "month", count("rows"), count("distinct_rows"), count("visitors", no_visitor), count("websites", no_website)
    )


def segment_reach_trend(audience: DataFrame, rules: DataFrame, months: Sequence[str]) -> DataFrame:
    """Visitors per segment and month next to the month before.

    Covers every segment of the rule list in each of ``months``. ``stopped`` marks
    segments that have rules and had visitors, but reach nobody any more.
    """
    listed = rules.select("segment", "month", "kind", "text").distinct()
    counts = listed.groupBy("segment", "month").agg(F.count(F.lit(1)).alias("rules"))
    grid = listed.select("segment").distinct().withColumn("month", F.explode(F.array(*[F.lit(m) for m in months])))
    reach = audience.groupBy("segment", "month").agg(F.count_distinct("id").alias("visitors"))
    rows = grid.join(counts, ["segment", "month"], "left").join(reach, ["segment", "month"], "left").fillna(0, ["rules", "visitors"])
    before = F.lag("visitors").over(Window.partitionBy("segment").orderBy("month"))
    change = F.col("visitors") - F.col("previous_visitors")
    stopped = (F.col("rules") > 0) & (F.col("previous_visitors") > 0) & (F.col("visitors") == 0)
    return rows.withColumn("previous_visitors", before).select(
        "segment", "month", "rules", "visitors", "previous_visitors", change.alias("change"),
        F.try_divide(change, F.col("previous_visitors")).alias("change_rate"),
        F.coalesce(stopped, F.lit(False)).alias("stopped"),
    )


def segment_lookalikes(audience: DataFrame, domain_visits: DataFrame, month: str) -> DataFrame:
    """For each visited website outside the month's audience, how much more often its
    visitors belong to a segment than all visitors do (``lift``).

    Visitors are counted per set of segments first, so a visitor of many websites and
    segments never stands for each pair of them.
    """
    checkpoint_root(audience.sparkSession)
    of_month = audience.where(F.col("month") == month)
    visits = domain_visits.where((F.col("month") == month) & F.col("id").isNotNull() & F.col("domainname").isNotNull())
    segments = of_month.where(F.col("id").isNotNull()).groupBy("id").agg(F.array_sort(F.collect_set("segment")).alias("segments"))
    tagged = visits.select("id", "domainname").distinct().join(segments, "id", "left").checkpoint()
    # One row per set of segments that some visitor has.
    sets = tagged.groupBy("id").agg(F.any_value("segments").alias("segments")).groupBy("segments").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    everyone = sets.agg(F.sum("n")).first()[0]
    members = sets.select(F.explode("segments").alias("segment"), "n").groupBy("segment").agg(F.sum("n").alias("members"))
    covered = of_month.where(F.col("domainname").isNotNull()).select("domainname").distinct()
    per_set = tagged.join(covered, "domainname", "left_anti").groupBy("domainname", "segments").agg(F.count(F.lit(1)).alias("n"))
    per_website = per_set.withColumn("visitors", F.sum("n").over(Window.partitionBy("domainname")))
    shared = per_website.select("domainname", "visitors", F.explode("segments").alias("segment"), "n")
    shared = shared.groupBy("domainname", "visitors", "segment").agg(F.sum("n").alias("shared")).join(F.broadcast(members), "segment")
    lift = (F.col("shared") / F.col("visitors")) / (F.col("members") / F.lit(everyone))
    return shared.select("domainname", "segment", "visitors", "members", "shared", lift.alias("lift"), F.lit(month).alias("month"))
