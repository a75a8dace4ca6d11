"""Audits and validation statistics over audiences, back-tests and tier tables.

Everything here is a grouped aggregation that stays distributed: exact
quantiles use the ranking plan of :mod:`tierwise.operators.ranking`, distinct
counts run as partial aggregations, and chart data is returned as small tables
(bins, counts, five-number summaries) instead of points.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.config import Bounds, CampaignFilter, Cohort
from tierwise.functions.columns import funnel_rates, next_month_key
from tierwise.operators.audience import keyword_domains
from tierwise.operators.bounded import broadcast_if_bounded
from tierwise.operators.campaign import counter_columns, kept_campaign, with_rates
from tierwise.operators.ranking import exact_quantiles, unpivot_metrics
from tierwise.session import checkpoint_root

# The four back-test metrics summarised across tiered websites, with short names.
MOMENT_METRICS = (
    ("ff", "filledform_all_prod"),
    ("ctr", "ctr_all_prod"),
    ("cvr", "cvr_all_prod"),
    ("lead10k", "lead10k_all_prod"),
)
PROFILE_METRICS = (*MOMENT_METRICS, ("tps", "tps"))
DESCRIBE_COLUMNS = (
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
)
BOX_METRICS = ("ctr_all_prod", "cvr_all_prod", "lead10k_all_prod", "tps")
SWARM_METRICS = ("ctr_all_prod", "cvr_all_prod", "lead10k_all_prod")
DECILE_METRICS = ("filledform_all_prod", "ctr_all_prod", "cvr_all_prod", "lead10k_all_prod", "tps")
QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


# ------------------------------------------------------------------ audience audits


def audience_counts(audience: DataFrame, by: Sequence[str] = ("month",)) -> DataFrame:
    """Rows, non-null ids, distinct ids and distinct websites, per ``by`` group."""
    return audience.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("id").alias("ids"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_distinct("domainname").alias("distinct_domains"),
    )


def segment_audience_sizes(audience: DataFrame) -> DataFrame:
    """Rows, distinct visitors and distinct websites per segment and month."""
    return audience.groupBy("segment", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("visitors"),
        F.count_distinct("domainname").alias("domains"),
    )


def segment_reach_approx(audience: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct visitors per segment and month (HyperLogLog++ sketches)."""
    return audience.groupBy("segment", "month").agg(
        F.approx_count_distinct("id", rsd).cast("double").alias("visitors")
    )


def domain_reach_approx(domain_visits: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct visitors per website and month; sketches merge across tasks,
    so a very popular website never gathers its visitors in one place."""
    return (
        domain_visits.where(F.col("domainname").isNotNull())
        .groupBy("domainname", "month")
        .agg(F.approx_count_distinct("id", rsd).cast("double").alias("visitors"))
    )


def domain_reach(domain_visits: DataFrame) -> DataFrame:
    """Exact distinct visitors per website and month."""
    return (
        domain_visits.where(F.col("domainname").isNotNull())
        .groupBy("domainname", "month")
        .agg(F.count_distinct("id").alias("visitors"))
    )


def domain_key_audit(df: DataFrame) -> DataFrame:
    """Rows against distinct websites; ``duplicated > 0`` means a website repeats."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("domainname").alias("distinct_domains")
    ).select("rows", "distinct_domains", (F.col("rows") - F.col("distinct_domains")).alias("duplicated"))


def keyword_reach(
    domain_catalog: DataFrame,
    domain_visits: DataFrame,
    keyword: str,
    month: str,
    exact: bool = False,
    rsd: float = 0.02,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Catalogued websites containing ``keyword`` in ``month`` and their distinct visitors.

    Both counts come from one aggregation over the union of matched websites and
    their visits. Exact counts are bigint; estimates are double.
    """
    matches = keyword_domains(domain_catalog, keyword, month)
    targets, _ = broadcast_if_bounded(matches, bounds.max_broadcast_rows)
    visits = domain_visits.where(F.col("month") == month).join(targets, ["domainname", "month"], "left_semi")
    tagged = matches.select(F.lit("d").alias("kind"), F.col("domainname").alias("value")).unionByName(
        visits.select(F.lit("v").alias("kind"), F.col("id").alias("value"))
    )
    dom = F.when(F.col("kind") == "d", F.col("value"))
    vis = F.when(F.col("kind") == "v", F.col("value"))
    if exact:
        return tagged.agg(F.count_distinct(dom).alias("domains"), F.count_distinct(vis).alias("visitors"))
    return tagged.agg(
        F.approx_count_distinct(dom, rsd).cast("double").alias("domains"),
        F.approx_count_distinct(vis, rsd).cast("double").alias("visitors"),
    )


def label_reach(labelled_visits: DataFrame) -> DataFrame:
    """Rows and distinct visitors per label (as stored) and month."""
    return labelled_visits.groupBy("label", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("visitors")
    )


def preview(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """The first ``n`` rows in ascending order (nulls first); a distributed top-n."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def _ordered_pairs(arr):
    """All ``(a, b)`` with ``a`` before ``b`` in a sorted array, as an array of structs."""
    return F.flatten(
        F.transform(
            arr,
            lambda a, i: F.transform(F.slice(arr, i + 2, F.size(arr)), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )


def segment_overlap(audience: DataFrame) -> DataFrame:
    """Distinct visitors shared by each pair of segments of the audience, per month.

    Each visitor's segments are gathered into one sorted set (bounded by the
    number of segments) and visitors are counted per set. Only those few counts
    are stored and expanded into segment pairs, so the audience is read once and
    no pair is emitted per visitor. Rows without a visitor only name segments.
    """
    checkpoint_root(audience.sparkSession)
    memberships = audience.select("month", "id", "segment").distinct()
    per_visitor = memberships.groupBy("month", "id").agg(F.array_sort(F.collect_set("segment")).alias("segments"))
    per_set = per_visitor.groupBy("month", "segments").agg(F.count("id").alias("visitors")).checkpoint()
    shared = (
        per_set.select("month", "visitors", F.explode(_ordered_pairs(F.col("segments"))).alias("p"))
        .groupBy("month", F.col("p.a").alias("segment_a"), F.col("p.b").alias("segment_b"))
        .agg(F.sum("visitors").alias("shared"))
    )
    segments = (
        per_set.select("month", F.explode("segments").alias("segment"))
        .groupBy("month")
        .agg(F.array_sort(F.collect_set("segment")).alias("segments"))
    )
    all_pairs = segments.select("month", F.explode(_ordered_pairs(F.col("segments"))).alias("p")).select(
        "month", F.col("p.a").alias("segment_a"), F.col("p.b").alias("segment_b")
    )
    return all_pairs.join(shared, ["month", "segment_a", "segment_b"], "left").select(
        "segment_a", "segment_b", F.coalesce(F.col("shared"), F.lit(0)).cast("long").alias("shared"), "month"
    )


def rule_overlap(hits: DataFrame) -> DataFrame:
    """Pairs of rules of the same segment and month that select shared audience rows.

    ``hits`` are tagged rule hits. Each distinct audience row gathers the sorted
    set of rules selecting it (bounded by the number of rules), rows are counted
    per set, and only those set counts are expanded into rule pairs. The result
    grows with the square of the number of rules that select the same row.
    """
    rule = F.struct(F.col("kind"), F.col("text"))
    rows = hits.select("kind", "text", "segment", "id", "domainname", "month").distinct()
    per_row = rows.groupBy("month", "segment", "id", "domainname").agg(F.array_sort(F.collect_set(rule)).alias("rules"))
    per_set = per_row.where(F.size("rules") > 1).groupBy("month", "segment", "rules").agg(F.count(F.lit(1)).alias("n"))
    pairs = per_set.select("month", "segment", "n", F.explode(_ordered_pairs(F.col("rules"))).alias("p"))
    shared = pairs.groupBy(
        "month",
        "segment",
        F.col("p.a.kind").alias("kind_a"),
        F.col("p.a.text").alias("text_a"),
        F.col("p.b.kind").alias("kind_b"),
        F.col("p.b.text").alias("text_b"),
    ).agg(F.sum("n").alias("shared"))
    return shared.select("kind_a", "text_a", "kind_b", "text_b", "segment", "shared", "month")


def rule_drift(hits: DataFrame, months: Sequence[str]) -> DataFrame:
    """Per rule and pair of consecutive listed months: rows it selects in each month,
    rows selected in both (same visitor and website) and their Jaccard overlap.

    A rule is its ``(kind, text, segment)``; rows are distinct ``(id, domainname)``
    with nulls comparing equal. Pairs where the rule selects nothing in either
    month are left out. The distinct rows are stored once, so the hits are
    computed once.
    """
    checkpoint_root(hits.sparkSession)
    rule = ["kind", "text", "segment"]
    listed = set(months)
    pairs = [(m, next_month_key(m)) for m in sorted(listed) if next_month_key(m) in listed]
    pair_table = hits.sparkSession.createDataFrame(pairs, "month_from string, month_to string")
    rows = hits.select(*rule, "month", "id", "domainname").distinct().checkpoint()
    sizes = rows.groupBy(*rule, "month").agg(F.count(F.lit(1)).alias("n"))
    # One row per listed month pair: a proven bound.
    pair_b = F.broadcast(pair_table)
    before = rows.join(pair_b, F.col("month") == F.col("month_from")).drop("month").alias("a")
    after = rows.withColumnRenamed("month", "month_to").alias("b")
    keys = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (*rule, "month_to")]
    keys += [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("id", "domainname")]
    cond = keys[0]
    for k in keys[1:]:
        cond = cond & k
    shared = (
        before.join(after, cond)
        .groupBy(*[F.col(f"a.{c}").alias(c) for c in (*rule, "month_from", "month_to")])
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    sized = sizes.join(pair_b, F.col("month") == F.col("month_from")).select(*rule, "month_from", "month_to", F.col("n").alias("rows_from"))
    sized_to = sizes.join(pair_b, F.col("month") == F.col("month_to")).select(*rule, "month_from", "month_to", F.col("n").alias("rows_to"))
    keyed = [*rule, "month_from", "month_to"]
    out = sized.join(sized_to, keyed, "full_outer").join(shared, keyed, "left")
    rows_from = F.coalesce(F.col("rows_from"), F.lit(0))
    rows_to = F.coalesce(F.col("rows_to"), F.lit(0))
    common = F.coalesce(F.col("shared"), F.lit(0))
    return out.select(
        *keyed,
        rows_from.alias("rows_from"),
        rows_to.alias("rows_to"),
        common.alias("shared"),
        (common / (rows_from + rows_to - common)).alias("overlap"),
    )


def tier_audience_sizes(audience: DataFrame, tiers: DataFrame, month: str, bounds: Bounds = Bounds()) -> DataFrame:
    """Distinct targetable visitors and websites per tier and segment of ``month``."""
    tiered = tiers.where(F.col("month") == month).select("risk_group", "domainname", "segment").distinct()
    targets, _ = broadcast_if_bounded(tiered, bounds.max_broadcast_rows)
    members = audience.where((F.col("month") == month) & F.col("id").isNotNull()).select("id", "domainname", "segment")
    joined = targets.join(members, ["domainname", "segment"], "left")
    out = joined.groupBy("risk_group", "segment").agg(
        F.count_distinct("id").alias("visitors"), F.count_distinct("domainname").alias("domains")
    )
    return out.select("risk_group", "segment", "visitors", "domains", F.lit(month).alias("month"))


def audience_campaign_coverage(
    audience: DataFrame, campaign: DataFrame, month: str, cfilter: CampaignFilter = CampaignFilter()
) -> DataFrame:
    """Per segment, audience visitors of ``month`` and how many got a kept campaign row."""
    members = audience.where(F.col("month") == month).select("segment", "id").distinct()
    reached = kept_campaign(campaign, month, cfilter).where(F.col("id").isNotNull()).select("id").distinct()
    flagged = members.join(reached.withColumn("reached", F.lit(1)), "id", "left")
    # Rows without an id keep their segment in the result but count as no visitor.
    out = flagged.groupBy("segment").agg(F.count("id").alias("audience_ids"), F.count("reached").alias("reached_ids"))
    return out.select("segment", "audience_ids", "reached_ids", F.lit(month).alias("month"))


def campaign_month_coverage(
    audience: DataFrame, campaign: DataFrame, months: Sequence[str], cfilter: CampaignFilter = CampaignFilter()
) -> DataFrame:
    """Per month: distinct recipients of kept campaign rows, how many are in any audience
    segment that month, and their share."""
    recipients = kept_campaign(campaign, months, cfilter).where(F.col("id").isNotNull()).select("month", "id").distinct()
    members = (
        audience.where(F.col("month").isin(list(months)) & F.col("id").isNotNull())
        .select("month", "id")
        .distinct()
        .withColumn("member", F.lit(1))
    )
    flagged = recipients.join(members, ["month", "id"], "left")
    out = flagged.groupBy("month").agg(F.count(F.lit(1)).alias("recipients"), F.count("member").alias("in_audience"))
    return out.select("month", "recipients", "in_audience", (F.col("in_audience") / F.col("recipients")).alias("share"))


def rule_hit_counts(hits: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule ``(kind, text, segment)``: distinct audience rows, visitors and websites.

    ``hits`` are tagged rule hits; ``rules`` the distinct rules, so rules that
    select nothing appear with zeros.
    """
    rows = hits.select("kind", "text", "segment", "id", "domainname", "month").distinct()
    counts = rows.groupBy("kind", "text", "segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("visitors"),
        F.count_distinct("domainname").alias("domains"),
    )
    out = rules.select("kind", "text", "segment").distinct().join(counts, ["kind", "text", "segment"], "left")
    return out.select(
        "kind", "text", "segment", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "visitors", "domains")]
    )


# ------------------------------------------------------------------ back-test views


def top_converting_domains(backtest: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` back-tested websites with the most leads per 10,000 messages, ranked."""
    order = [F.col("lead10k_all_prod").desc_nulls_last(), F.col("domainname").asc_nulls_first()]
    top = backtest.orderBy(*order).limit(k)
    ranked = top.select("*", F.row_number().over(Window.orderBy(*order)).alias("rank"))
    return ranked.select("rank", "domainname", "segment", "filledform_all_prod", "lead10k_all_prod", "month")


# ------------------------------------------------------------------ tier statistics


def describe_metrics(
    tiers: DataFrame,
    cols: Sequence[str] = DESCRIBE_COLUMNS,
    bounds: Bounds = Bounds(),
    method: str = "auto",
    rows: int | None = None,
) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each numeric column."""
    long = unpivot_metrics(tiers, [], cols)
    stats = {
        "count": F.count("value"),
        "mean": F.avg("value"),
        "std": F.stddev_samp("value"),
        "min": F.min("value"),
        "max": F.max("value"),
    }
    known = None if rows is None else rows * len(cols)
    summary = exact_quantiles(long, ["metric"], "value", QUARTILES, bounds, method, known, stats)
    # The metric list has one row per column: a proven bound.
    out = _metric_list(tiers, cols).join(F.broadcast(summary), "metric", "left")
    return out.select(
        "metric", F.coalesce(F.col("count"), F.lit(0)).alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def _metric_list(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """One row per metric name, so an empty input still reports every metric."""
    return df.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")


def decile_profile(tiers: DataFrame, metrics: Sequence[str] = DECILE_METRICS) -> DataFrame:
    """Per metric and decile of that metric: min, max, mean and sample variance."""
    pairs = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"), F.col(f"{m}_ntile").alias("ntile"))
            for m in metrics
        ]
    )
    long = tiers.select(F.explode(pairs).alias("p")).select("p.*")
    return long.groupBy("metric", F.col("ntile").cast("int").alias("ntile_num")).agg(
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("avg"),
        F.var_samp("value").alias("var"),
    )


def metric_statistics(
    tiers: DataFrame, metrics: Sequence[str] = DECILE_METRICS, bounds: Bounds = Bounds(), method: str = "auto", rows: int | None = None
) -> DataFrame:
    """Statistics of each metric per month: over all rows and by its decile, tier and segment.

    ``count`` covers every tier row of the group; the other statistics cover the metric's
    values. One pass turns each row into its groups, so the tiers are read once.
    """
    checkpoint_root(tiers.sparkSession)
    groups = {"all": lambda m: F.lit("all"), "decile": lambda m: F.col(f"{m}_ntile").cast("string")}
    groups |= {"tier": lambda m: F.col("risk_group"), "segment": lambda m: F.col("segment")}
    entries = [
        F.struct(F.lit(m).alias("metric"), F.lit(name).alias("grouping"), of(m).alias("group_value"), F.col(m).cast("double").alias("value"))
        for m in metrics
        for name, of in groups.items()
    ]
    keys = ["month", "metric", "grouping", "group_value"]
    long = tiers.select("month", F.explode(F.array(*entries)).alias("e")).select("month", "e.*").checkpoint()
    counts = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))
    moments = {"avg": F.avg("value"), "var": F.var_samp("value"), "min": F.min("value"), "max": F.max("value")}
    known = None if rows is None else rows * len(entries)
    summary = exact_quantiles(long, keys, "value", QUARTILES, bounds, method, known, moments)
    return counts.join(summary, keys, "left").select(*keys, "count", "avg", "var", "min", "q25", "q50", "q75", "max")


def metric_moments(tiers: DataFrame) -> DataFrame:
    """One row: mean and sample variance of the four back-test metrics."""
    aggs = []
    for short, col in MOMENT_METRICS:
        aggs += [F.avg(col).alias(f"avg_{short}"), F.var_samp(col).alias(f"var_{short}")]
    return tiers.agg(*aggs)


def group_profile(tiers: DataFrame, group: str) -> DataFrame:
    """Per group: websites counted, and mean, minimum and maximum of five metrics."""
    aggs = [F.count("domainname").alias("count")]
    for short, col in PROFILE_METRICS:
        v = F.col(col).cast("double")
        aggs += [F.avg(v).alias(f"avg_{short}"), F.min(v).alias(f"min_{short}"), F.max(v).alias(f"max_{short}")]
    return tiers.groupBy(group).agg(*aggs)


def box_stats(
    tiers: DataFrame,
    group: str = "risk_group",
    metrics: Sequence[str] = BOX_METRICS,
    bounds: Bounds = Bounds(),
    method: str = "auto",
    rows: int | None = None,
) -> DataFrame:
    """Five-number summary per group and metric (whiskers at the extremes, no outliers)."""
    long = unpivot_metrics(tiers, [group], metrics)
    groups = long.select(group, "metric").distinct()
    probs = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    known = None if rows is None else rows * len(metrics)
    extremes = {"min": F.min("value"), "max": F.max("value")}
    summary = exact_quantiles(long, [group, "metric"], "value", probs, bounds, method, known, extremes)
    g, s = groups.alias("g"), summary.alias("s")
    cond = F.col(f"g.{group}").eqNullSafe(F.col(f"s.{group}")) & (F.col("g.metric") == F.col("s.metric"))
    return g.join(s, cond, "left").select(
        F.col(f"g.{group}").alias(group), F.col("g.metric").alias("metric"), "s.min", "s.q1", "s.median", "s.q3", "s.max"
    )


def metric_distribution(
    tiers: DataFrame,
    metrics: Sequence[str] = SWARM_METRICS,
    by: Sequence[str] = ("segment", "risk_group"),
    bins: int = 20,
) -> DataFrame:
    """Equal-width histogram of each metric per ``by`` group; edges span the metric's range."""
    long = unpivot_metrics(tiers, list(by), metrics).where(F.col("value").isNotNull())
    ranges = long.groupBy("metric").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    # One row per metric: a proven bound, so it is broadcast without counting.
    with_range = long.join(F.broadcast(ranges), "metric")
    scaled = F.floor((F.col("value") - F.col("lo")) / (F.col("hi") - F.col("lo")) * F.lit(bins))
    bin_ = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.least(scaled, F.lit(bins - 1))).cast("int")
    return with_range.groupBy("metric", *by, bin_.alias("bin")).agg(F.count(F.lit(1)).alias("n"))


def category_counts(tiers: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Tier rows per value combination of ``cols``."""
    return tiers.groupBy(*cols).agg(F.count(F.lit(1)).alias("domains"))


def approx_metric_quartiles(
    tiers: DataFrame, metrics: Sequence[str] = DECILE_METRICS, accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles per metric from mergeable quantile summaries (rank error
    about ``1/accuracy`` of the count)."""
    long = unpivot_metrics(tiers, [], metrics)
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    per_metric = long.groupBy("metric").agg(q.alias("q"))
    return _metric_list(tiers, metrics).join(per_metric, "metric", "left").select(
        "metric", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def tier_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each website's tiers in two runs; a side without the website is null."""
    a = before.select("domainname", F.col("risk_group").alias("tier_before")).distinct()
    b = after.select("domainname", F.col("risk_group").alias("tier_after")).distinct()
    return a.join(b, "domainname", "full_outer").select("domainname", "tier_before", "tier_after").distinct()


def tier_stability(tiers: DataFrame, months: Sequence[str]) -> DataFrame:
    """Per pair of consecutive run months and tier of the first: websites in that
    tier, how many hold the same tier the next month, and their share.

    Pairs are the months of ``months`` whose following calendar month is also
    listed; a month with no tier rows still counts as a month nobody kept.
    """
    listed = set(months)
    pairs = [(m, next_month_key(m)) for m in sorted(listed) if next_month_key(m) in listed]
    pair_table = tiers.sparkSession.createDataFrame(pairs, "month_from string, month_to string")
    rows = tiers.select("month", "domainname", "risk_group").distinct()
    before = rows.select(F.col("month").alias("month_from"), "domainname", F.col("risk_group").alias("tier"))
    after = rows.select(F.col("month").alias("month_to"), "domainname", F.col("risk_group").alias("tier"), F.lit(1).alias("kept"))
    # The pair table has one row per listed month: a proven bound.
    paired = before.join(F.broadcast(pair_table), "month_from").join(after, ["month_to", "domainname", "tier"], "left")
    out = paired.groupBy("month_from", "month_to", "tier").agg(
        F.count_distinct("domainname").alias("websites"), F.count_distinct(F.when(F.col("kept") == 1, F.col("domainname"))).alias("kept")
    )
    return out.select("month_from", "month_to", "tier", "websites", "kept", (F.col("kept") / F.col("websites")).alias("share"))


def segment_backtest(audience: DataFrame, totals: DataFrame, cohorts: Sequence[Cohort]) -> DataFrame:
    """Funnel totals and rates per segment and month over the segment's distinct visitors.

    ``totals`` are per-visitor counters; a visitor counts once per segment
    whatever the number of websites that put them there.
    """
    members = audience.where(F.col("id").isNotNull() & F.col("segment").isNotNull()).select("month", "segment", "id").distinct()
    counters = counter_columns(cohorts)
    sums = members.join(totals, ["month", "id"], "left").groupBy("month", "segment").agg(*[F.sum(c).alias(c) for c in counters])
    rated = with_rates(sums, [c.name for c in cohorts])
    cols = [f"{x}_{c.name}_prod" for c in cohorts for x in ("sent", "clicked", "filledform", "ctr", "cvr", "lead10k")]
    return rated.select("segment", *cols, "month")


def tier_lift(
    audience: DataFrame,
    tiers: DataFrame,
    totals: DataFrame,
    baseline: DataFrame,
    month: str,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Each tier's funnel over the distinct visitors of its websites, against the month's baseline.

    ``totals`` are per-visitor counters of the ``all`` cohort; ``baseline`` is the
    month's ``all`` row of the campaign cohort totals (one row, broadcast). A
    visitor counts once per tier whatever the number of its websites there.
    """
    tiered = tiers.where(F.col("month") == month).select("risk_group", "domainname", "segment").distinct()
    targets, _ = broadcast_if_bounded(tiered, bounds.max_broadcast_rows)
    members = (
        audience.where((F.col("month") == month) & F.col("id").isNotNull())
        .join(targets, ["domainname", "segment"])
        .select("risk_group", "id")
        .distinct()
    )
    counters = ("sent_all_prod", "clicked_all_prod", "filledform_all_prod")
    joined = members.join(totals.where(F.col("month") == month).select("id", *counters), "id", "left")
    sums = joined.groupBy("risk_group").agg(
        F.count(F.lit(1)).alias("visitors"), *[F.sum(c).alias(c.split("_")[0]) for c in counters]
    )
    rates = funnel_rates(F.col("sent"), F.col("clicked"), F.col("filledform"))
    rated = sums.select(
        "risk_group", "visitors", "sent", "clicked", "filledform",
        *[rates[r].alias(r) for r in ("ctr", "cvr", "lead10k")], F.lit(month).alias("month"),
    )
    base = baseline.where(F.col("month") == month).select("month", *[F.col(r).alias(f"base_{r}") for r in ("ctr", "cvr", "lead10k")])
    # The baseline holds one row for the month: a proven bound.
    lifted = rated.join(F.broadcast(base), "month", "left")
    return lifted.select(
        "risk_group", "visitors", "sent", "clicked", "filledform", "ctr", "cvr", "lead10k",
        *[F.try_divide(F.col(r), F.col(f"base_{r}")).alias(f"{r}_lift") for r in ("ctr", "cvr", "lead10k")],
        "month",
    )


def rule_yield(hits: DataFrame, rules: DataFrame, backtest: DataFrame, month: str) -> DataFrame:
    """Per rule: back-tested websites it selects (in the website's chosen segment) and their leads."""
    selected = hits.select("kind", "text", "segment", "domainname").where(F.col("domainname").isNotNull()).distinct()
    tested = backtest.where(F.col("month") == month).select("domainname", "segment", "filledform_all_prod")
    joined = selected.join(tested, ["domainname", "segment"])
    per_rule = joined.groupBy("kind", "text", "segment").agg(
        F.count(F.lit(1)).alias("websites"), F.sum("filledform_all_prod").alias("leads")
    )
    out = rules.select("kind", "text", "segment").distinct().join(per_rule, ["kind", "text", "segment"], "left")
    return out.select(
        "kind", "text", "segment",
        F.coalesce(F.col("websites"), F.lit(0)).cast("long").alias("websites"),
        F.coalesce(F.col("leads"), F.lit(0)).cast("long").alias("leads"),
        F.lit(month).alias("month"),
    )


def high_tier_audience(
    audience: DataFrame, tiers: DataFrame, month: str, tier: str = "1.high", bounds: Bounds = Bounds()
) -> DataFrame:
    """Audience visitors of ``month`` on websites (and segments) tiered ``tier``."""
    chosen = tiers.where((F.col("risk_group") == tier) & (F.col("month") == month)).select("domainname", "segment").distinct()
    targets, _ = broadcast_if_bounded(chosen, bounds.max_broadcast_rows)
    members = audience.where((F.col("month") == month) & F.col("id").isNotNull())
    return members.join(targets, ["domainname", "segment"], "left_semi").select("id", "domainname", "segment", "month").distinct()


def validation_report(
    tiers: DataFrame, bounds: Bounds = Bounds(), method: str = "auto", rows: int | None = None
) -> dict[str, DataFrame]:
    """The monthly validation bundle as named tables (``rows``: tier rows, when known)."""
    report = {
        "describe": describe_metrics(tiers, bounds=bounds, method=method, rows=rows),
        "moments": metric_moments(tiers),
        "tier_profile": group_profile(tiers, "risk_group"),
        "segment_profile": group_profile(tiers, "segment"),
        "box": box_stats(tiers, bounds=bounds, method=method, rows=rows),
        "distribution": metric_distribution(tiers),
        "tier_counts": category_counts(tiers, ["risk_group"]),
        "segment_counts": category_counts(tiers, ["segment"]),
    }
    report["deciles"] = decile_profile(tiers)
    return report


def report_long_form(report: dict[str, DataFrame]) -> DataFrame:
    """All report tables as ``(section, item, statistic, value)`` rows.

    ``item`` joins the string columns of a row with ``|``; every numeric column
    becomes one ``(statistic, value)`` pair.
    """
    frames = []
    for section, df in report.items():
        text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
        nums = [f.name for f in df.schema.fields if f.name not in text]
        item = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("NULL")) for c in text]) if text else F.lit("")
        stats = F.array(*[F.struct(F.lit(c).alias("statistic"), F.col(c).cast("double").alias("value")) for c in nums])
        frames.append(
            df.select(F.lit(section).alias("section"), item.alias("item"), F.explode(stats).alias("s")).select(
                "section", "item", "s.statistic", "s.value"
            )
        )
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
