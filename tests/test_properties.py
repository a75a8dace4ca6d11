"""Properties: fused cohort sums equal per-cohort joins, results ignore partitioning,
and the rule-table build equals the union of single-rule selectors."""

from pyspark.sql import functions as F

from tierwise.config import product_cohorts
from tierwise.operators import audience as aud
from tierwise.operators.backtest import cohort_matrix, funnel_totals
from tierwise.operators.campaign import cohort_condition, kept_campaign, visitor_totals
from tierwise.plans.monthly import build_audience
from tierwise.sources.tables import TableFrames, TableSet

M = "202505"
SOURCES = ("labelled_visits", "domain_visits", "host_visits", "domain_catalog", "segment_rules", "campaign_responses")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fused_cohorts_equal_one_join_per_cohort(spark, sf_small):
    tables = TableSet(spark, sf_small)
    audience = build_audience(aud.AudienceSources.from_tables(tables), tables.table("segment_rules"), M)
    campaign = tables.table("campaign_responses")
    cohorts = product_cohorts()
    fused = funnel_totals(audience, visitor_totals(campaign, M, cohorts), cohorts, all_pairs=True)

    named = audience.where(F.col("domainname").isNotNull() & F.col("segment").isNotNull())
    per_cohort = {}
    for cohort in cohorts:
        rows = kept_campaign(campaign, M).where(cohort_condition(cohort)).where(F.col("id").isNotNull())
        joined = named.join(rows.select("month", "id", "sent", "clicked", "filledform"), ["month", "id"])
        per_cohort[cohort.name] = joined.groupBy("month", "domainname", "segment").agg(
            F.sum("sent").alias("sent"), F.sum("clicked").alias("clicked"), F.sum("filledform").alias("filledform")
        )
    matrix = cohort_matrix(named, per_cohort)
    assert _rows(matrix.select(*fused.columns)) == _rows(fused)


def test_build_ignores_input_partitioning(spark, sf_small):
    raw = TableSet(spark, sf_small)
    shuffled = TableFrames(spark, {name: raw.table(name).repartition(7).orderBy(F.rand(3)) for name in SOURCES})
    a = build_audience(aud.AudienceSources.from_tables(raw), raw.table("segment_rules"), M)
    b = build_audience(aud.AudienceSources.from_tables(shuffled), shuffled.table("segment_rules"), M)
    assert _rows(a) == _rows(b)


def test_rule_table_equals_single_rule_selectors(spark, sf_small):
    tables = TableSet(spark, sf_small)
    sources = aud.AudienceSources.from_tables(tables)
    rules = [tuple(r) for r in tables.table("segment_rules").where(F.col("month") == M).distinct().collect()]
    parts = []
    for kind, text, segment, _ in rules:
        if kind == "gws":
            parts.append(aud.audience_by_label(sources.labelled_visits, text, segment, M))
        elif kind == "kw":
            parts.append(aud.audience_by_keyword(sources.domain_catalog, sources.domain_visits, text, segment, M))
        elif kind == "ws":
            parts.append(aud.audience_by_domain(sources.domain_visits, [text], segment, M))
        else:
            parts.append(aud.audience_by_hostname(sources.host_visits, [text], segment, M))
    whole = build_audience(sources, tables.table("segment_rules"), M)
    assert _rows(aud.merge_audiences(*parts)) == _rows(whole)
