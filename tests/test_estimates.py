"""Jobs without an exact statement: estimates within their error, staged reads and the report bundle."""

import math

import pytest
from pyspark.sql import functions as F

from tierwise.jobs import audience, tiers
from tierwise.operators.report import segment_audience_sizes


def _within(estimate, exact, rel=0.1):
    return abs(estimate - exact) <= rel * exact


def test_keyword_reach_estimate(spark, sf_small):
    approx = audience.keyword_reach(spark, sf_small).first()
    exact = audience.keyword_reach_exact(spark, sf_small).first()
    assert _within(approx["domains"], exact["domains"]) and _within(approx["visitors"], exact["visitors"])


def test_segment_reach_estimate(spark, sf_small):
    approx = {(r["segment"], r["month"]): r["visitors"] for r in audience.segment_reach_approx(spark, sf_small).collect()}
    exact = {(r["segment"], r["month"]): r["visitors"] for r in audience.segment_audience_sizes(spark, sf_small).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_approx_quartiles_by_rank(spark, data_root):
    sf = f"{data_root}/sf0.01"
    got = {r["metric"]: r for r in tiers.approx_metric_quartiles(spark, sf).collect()}
    tier_rows = tiers.tier_domains(spark, sf)
    for metric, row in got.items():
        values = sorted(v for (v,) in tier_rows.select(F.col(metric).cast("double")).collect() if v is not None)
        n = len(values)
        for name, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert any(abs(r - target) <= max(1, 0.01 * n) for r in ranks)


def test_scan_staged_outputs_reads_only_staged_kinds(spark, sf_small):
    staged = audience.scan_staged_outputs(spark, sf_small)
    built = audience.build_audience(spark, sf_small)
    assert staged.subtract(built).count() == 0
    assert 0 < staged.distinct().count() <= built.count()


def test_validation_report_sections(spark, data_root):
    report = tiers.validation_report(spark, f"{data_root}/sf0.01")
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert {"describe", "moments", "tier_profile", "box", "distribution", "deciles"} <= sections


def test_segment_sizes_count_nulls_apart(spark):
    audience_rows = spark.createDataFrame(
        [("a", "s", "x", "m"), (None, "s", "x", "m"), ("a", "s", None, "m")], "id string, segment string, domainname string, month string"
    )
    row = segment_audience_sizes(audience_rows).first()
    assert (row["rows"], row["visitors"], row["domains"]) == (3, 1, 1)


@pytest.mark.parametrize("job", [audience.resume_audience_build])
def test_resume_after_partial_staging(spark, sf_small, workdir, job):
    """A stopped build left one kind committed and another half-written; the rerun fixes both."""
    from tierwise.operators.audience import AudienceSources
    from tierwise.plans.monthly import stage_audience_kinds, staged_kind_path
    from tierwise.sources.datasets import StageStore
    from tierwise.sources.tables import TableSet

    store = StageStore(workdir)
    tables = TableSet(spark, sf_small)
    stage_audience_kinds(spark, AudienceSources.from_tables(tables), tables.table("segment_rules"), "202505", store, ["gws"])
    # A partial output without its commit marker, as a stopped run leaves it.
    spark.createDataFrame([("junk", "s", "d", "202505")], "id string, segment string, domainname string, month string").write.parquet(
        staged_kind_path(store, "kw", "202505")
    )
    got = job(spark, sf_small, store_root=workdir)
    expected = audience.build_audience(spark, sf_small)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_empty_month_reports_every_metric(spark):
    from tierwise.operators.report import DESCRIBE_COLUMNS, approx_metric_quartiles, describe_metrics
    from tierwise.schemas import TIERS

    empty = spark.createDataFrame([], TIERS)
    desc = describe_metrics(empty).collect()
    assert sorted(r["metric"] for r in desc) == sorted(DESCRIBE_COLUMNS)
    assert all(r["count"] == 0 and r["mean"] is None and r["q50"] is None for r in desc)
    assert all(r["q25"] is None for r in approx_metric_quartiles(empty).collect())


def test_coverage_keeps_segments_without_ids(spark):
    from tierwise.operators.report import audience_campaign_coverage
    from tierwise.schemas import AUDIENCE, CAMPAIGN_RESPONSES

    audience_rows = spark.createDataFrame(
        [(None, "anon", "x", "202505"), ("a", "named", "x", "202505"), ("b", "named", "y", "202505")], AUDIENCE
    )
    campaign = spark.createDataFrame([("a", "p", "broadcast", 1, 0, 0, "202505")], CAMPAIGN_RESPONSES)
    got = {r["segment"]: (r["audience_ids"], r["reached_ids"]) for r in audience_campaign_coverage(audience_rows, campaign, "202505").collect()}
    assert got == {"anon": (0, 0), "named": (2, 1)}


def test_validation_report_values_match_its_parts(spark, data_root):
    from tierwise.operators import report as rep

    sf = f"{data_root}/sf0.01"
    tiers_rows = tiers.tier_domains(spark, sf)
    long = rep.report_long_form(rep.validation_report(tiers_rows))
    got = {(r["section"], r["item"], r["statistic"]): r["value"] for r in long.collect()}
    for r in rep.describe_metrics(tiers_rows).collect():
        for stat in ("count", "mean", "std", "min", "q25", "q50", "q75", "max"):
            want = None if r[stat] is None else float(r[stat])
            assert got[("describe", r["metric"], stat)] == pytest.approx(want)
    for r in rep.category_counts(tiers_rows, ["risk_group"]).collect():
        assert got[("tier_counts", r["risk_group"], "domains")] == r["domains"]
