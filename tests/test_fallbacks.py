"""Plans beyond the size bounds give the same rows as the broadcast plans, also with a hot website."""

from pyspark.sql import functions as F

from tierwise.config import Bounds
from tierwise.operators.audience import AudienceSources, audience_by_rules, keyword_visits
from tierwise.operators.backtest import backtest_domains
from tierwise.operators.rules import prepare_rules
from tierwise.sources.tables import TableFrames, TableSet

M = "202505"
NO_BROADCAST = Bounds(max_broadcast_rows=0, max_local_rules=0)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _hot_tables(spark, sf_dir):
    """The given tables plus made-up visits: one website gets half as many extra rows as the month has."""
    raw = TableSet(spark, sf_dir)
    visits = raw.table("domain_visits")
    extra = visits.where(F.col("month") == M).count() // 2
    hot = spark.range(extra).select(
        F.concat(F.lit("hot"), (F.col("id") % 97).cast("string")).alias("id"),
        F.lit("streamhub.example").alias("domainname"),
        F.lit("2025-05-15 12:00:00").cast("timestamp").alias("visit_ts"),
        F.lit(M).alias("month"),
    )
    frames = {name: raw.table(name) for name in ("labelled_visits", "host_visits", "domain_catalog", "segment_rules", "campaign_responses")}
    frames["domain_visits"] = visits.unionByName(hot)
    return TableFrames(spark, frames)


def test_unbroadcast_plans_match(spark, sf_small):
    tables = _hot_tables(spark, sf_small)
    sources = AudienceSources.from_tables(tables)
    rules = tables.table("segment_rules")
    default = audience_by_rules(sources, prepare_rules(rules, M), M)
    spread = audience_by_rules(sources, prepare_rules(rules, M, NO_BROADCAST), M, NO_BROADCAST)
    assert _rows(default) == _rows(spread)
    campaign = tables.table("campaign_responses")
    assert _rows(backtest_domains(default, campaign, M)) == _rows(backtest_domains(spread, campaign, M))


def test_unbroadcast_plan_joins_by_shuffle(spark, sf_small):
    """With Spark's own size-based broadcast off too, every join shuffles and rows stay equal."""
    tables = _hot_tables(spark, sf_small)
    sources = AudienceSources.from_tables(tables)
    rules = tables.table("segment_rules")
    default = _rows(audience_by_rules(sources, prepare_rules(rules, M), M))
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        spread = audience_by_rules(sources, prepare_rules(rules, M, NO_BROADCAST), M, NO_BROADCAST)
        plan = spread._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
        assert _rows(spread) == default
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_keyword_visits_without_broadcast(spark, sf_small):
    tables = TableSet(spark, sf_small)
    a = keyword_visits(tables.table("domain_catalog"), tables.table("domain_visits"), "insur", M)
    b = keyword_visits(tables.table("domain_catalog"), tables.table("domain_visits"), "insur", M, NO_BROADCAST)
    assert _rows(a) == _rows(b)
