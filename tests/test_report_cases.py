"""Reports on small invented tables, with results worked out by hand."""

import pytest

from tierwise.operators import report
from tierwise.operators.sizing import traffic_conflicts

SITE, KEYWORD = ("ws", "a.example", "cars"), ("kw", "ex", "cars")


@pytest.fixture(scope="module")
def hits(spark):
    rows = [(*SITE, v, "a.example", "202505") for v in ("v1", "v1", "v2", None)]
    rows += [(*KEYWORD, "v1", site, "202505") for site in ("a.example", "b.example")]
    rows += [(*SITE, v, "a.example", "202506") for v in ("v1", "v3")]
    return spark.createDataFrame(rows, "kind string, text string, segment string, id string, domainname string, month string")


@pytest.fixture(scope="module")
def rules(spark):
    return spark.createDataFrame([SITE, SITE, KEYWORD, ("sh", "unused.example", "cars")], "kind string, text string, segment string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_rule_counts_overlap_and_drift(hits, rules):
    may = hits.where("month = '202505'")
    assert _rows(report.rule_hit_counts(may, rules)) == [(*KEYWORD, 2, 1, 2), ("sh", "unused.example", "cars", 0, 0, 0), (*SITE, 3, 2, 1)]
    assert _rows(report.rule_overlap(may)) == [("kw", "ex", "ws", "a.example", "cars", 1, "202505")]
    drift = report.rule_drift(hits, ["202505", "202506"])
    assert _rows(drift) == [(*KEYWORD, "202505", "202506", 2, 0, 0, 0.0), (*SITE, "202505", "202506", 3, 2, 1, 0.25)]


def test_rule_yield_counts_a_website_in_its_chosen_segment_only(spark, hits, rules):
    rows = [("a.example", "cars", 7, "202505"), ("b.example", "loans", 5, "202505"), ("a.example", "cars", 9, "202506")]
    backtest = spark.createDataFrame(rows, "domainname string, segment string, filledform_all_prod long, month string")
    got = _rows(report.rule_yield(hits.where("month = '202505'"), rules, backtest, "202505"))
    assert got == [(*KEYWORD, 1, 7, "202505"), ("sh", "unused.example", "cars", 0, 0, "202505"), (*SITE, 1, 7, "202505")]


def test_tier_stability(spark):
    rows = [("a", "1.high", "202505"), ("b", "1.high", "202505"), ("c", "3.low", "202505"), ("a", "1.high", "202506"), ("b", "3.low", "202506")]
    tiers = spark.createDataFrame(rows, "domainname string, risk_group string, month string")
    got = _rows(report.tier_stability(tiers, ["202505", "202506"]))
    assert got == [("202505", "202506", "1.high", 2, 1, 0.5), ("202505", "202506", "3.low", 1, 0, 0.0)]


def test_traffic_conflicts_need_two_different_counts(spark):
    rows = [("a", 10, "202505"), ("a", 10, "202505"), ("a", 12, "202505"), ("b", 5, "202505"), ("b", None, "202505"), ("c", 1, "202505"), ("c", 2, "202506")]
    table = spark.createDataFrame(rows, "domainname string, session_hit_cnt long, month string")
    got = [(r.domainname, r.month, r.min_hits, r.max_hits) for r in traffic_conflicts(table).collect()]
    assert got == [("a", "202505", 10, 12)]


def test_top_websites_break_ties_by_name(spark):
    rows = [("c", "s", 1, None, "202505"), ("b", "s", 1, 5.0, "202505"), ("a", "s", 1, 5.0, "202505"), ("d", "s", 1, 4.0, "202505")]
    table = spark.createDataFrame(rows, "domainname string, segment string, filledform_all_prod long, lead10k_all_prod double, month string")
    assert [(r["rank"], r.domainname) for r in report.top_converting_domains(table, 2).collect()] == [(1, "a"), (2, "b")]


def test_pairs_without_shared_visitors_and_rows_without_a_visitor(spark):
    # Made up for this test: a visitor on two websites of a segment counts once.
    rows = [
        ("v1", "cars", "a.example", "202505"), ("v1", "cars", "b.example", "202505"), ("v1", "loans", "c.example", "202505"),
        ("v2", "cars", "a.example", "202505"), ("v2", "loans", "c.example", "202505"), ("v3", "loans", None, "202505"),
        (None, "cars", "a.example", "202505"), (None, "travel", "d.example", "202505"), ("v1", None, "e.example", "202505"),
        ("v1", "travel", "d.example", "202506"),
    ]
    audience = spark.createDataFrame(rows, "id string, segment string, domainname string, month string")
    got = sorted(tuple(r) for r in report.segment_overlap(audience).collect())
    assert got == [("cars", "loans", 2, "202505"), ("cars", "travel", 0, "202505"), ("loans", "travel", 0, "202505")]
    assert report.segment_overlap(audience.where("false")).count() == 0
