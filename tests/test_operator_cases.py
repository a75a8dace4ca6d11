"""Operators on a handful of made-up rows, with results worked out by hand."""

import datetime as dt

import pytest

from tierwise.operators.campaign import campaign_summary
from tierwise.operators.report import audience_counts, decile_profile, domain_key_audit, group_profile, preview
from tierwise.operators.sizing import domain_hits
from tierwise.schemas import AUDIENCE, CAMPAIGN_RESPONSES, DOMAIN_TRAFFIC, DOMAIN_VISITS, TIERS
from tierwise.sources import TableFrames, scan_snapshot, scan_table_month

TS = dt.datetime(2025, 5, 2, 12)


def _rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_scan_of_a_month_takes_the_stored_month(spark):
    visits = [("a", "x.test", TS, "202505"), ("b", "x.test", TS, "202506"), (None, None, TS, "202505"), ("c", "x.test", TS, "2025-05")]
    tables = TableFrames(spark, {"domain_visits": spark.createDataFrame(visits, DOMAIN_VISITS)})
    assert _rows(scan_table_month(tables, "domain_visits", "202505"), "id") == [("a",), (None,)]
    assert scan_table_month(tables, "domain_visits", ["202507"]).count() == 0


def test_snapshot_takes_the_month_it_is_used_for(spark):
    snapshot = spark.createDataFrame([("a", 0.5, "old"), ("b", None, "old")], "id string, score double, month string")
    assert _rows(scan_snapshot(snapshot, "202505")) == [("a", 0.5, "202505"), ("b", None, "202505")]


def test_hits_of_the_traffic_month(spark):
    backtest = spark.createDataFrame([("x.test", "202505"), ("y.test", "202505"), ("z.test", "202505")], "domainname string, month string")
    traffic = [("x.test", 7, "202504"), ("x.test", 7, "202504"), ("x.test", 9, "202504"), ("y.test", 0, "202504"), ("z.test", 5, "202505"), ("w.test", 5, "202504")]
    got = domain_hits(spark.createDataFrame(traffic, DOMAIN_TRAFFIC), backtest, "202504")
    assert _rows(got, "domainname", "session_hit_cnt") == [("x.test", 7), ("x.test", 9), ("y.test", 0)]


@pytest.fixture(scope="module")
def audience(spark):
    rows = [("a", "s", "x", "202505"), ("a", "s", "y", "202505"), (None, "s", "x", "202505"), ("b", "t", None, "202505"), ("a", "s", "x", "202504")]
    return spark.createDataFrame(rows, AUDIENCE)


def test_counts_and_preview_of_an_audience(audience):
    counts = {r["month"]: r.asDict() for r in audience_counts(audience).collect()}
    assert sorted(counts) == ["202504", "202505"]
    assert counts["202505"] == {"month": "202505", "rows": 4, "ids": 3, "distinct_ids": 2, "distinct_domains": 2}
    first = preview(audience, 2, ["id", "segment", "domainname", "month"]).collect()
    assert [tuple(r) for r in first] == [(None, "s", "x", "202505"), ("a", "s", "x", "202504")]


def test_recipients_and_messages_of_a_campaign_month(spark):
    rows = [("a", "p", "broadcast", 2, 0, 0, "202505"), ("a", "p", "retarget", 3, 0, 0, "202505"), (None, "p", None, 5, 0, 0, "202505"), ("b", None, "trigger", None, 1, 1, "202506")]
    got = {r["month"]: tuple(v for k, v in r.asDict().items() if k != "month") for r in campaign_summary(spark.createDataFrame(rows, CAMPAIGN_RESPONSES)).collect()}
    assert got == {"202505": (1, 10), "202506": (1, None)}


def test_key_audit_shows_repeated_websites(spark):
    got = domain_key_audit(spark.createDataFrame([("x",), ("x",), ("y",), (None,)], "domainname string")).first()
    assert tuple(got)[:2] == (4, 2)


def test_profiles_by_decile_and_group(spark):
    def tier(name, group, leads, decile):
        row = {f.name: None for f in TIERS} | {"risk_group": group, "domainname": name, "filledform_all_prod": leads, "filledform_all_prod_ntile": decile}
        return tuple(row.values())

    tiers = spark.createDataFrame([tier("a", "1.high", 1, 1), tier("b", "1.high", 4, 1), tier("c", "3.low", 9, 2)], TIERS)
    deciles = {(r["metric"], r["ntile_num"]): (r["min"], r["max"], r["avg"], r["var"]) for r in decile_profile(tiers, ("filledform_all_prod",)).collect()}
    assert deciles == {("filledform_all_prod", 1): (1.0, 4.0, 2.5, 4.5), ("filledform_all_prod", 2): (9.0, 9.0, 9.0, None)}
    groups = {r["risk_group"]: tuple(r)[1:5] for r in group_profile(tiers, "risk_group").collect()}
    assert groups == {"1.high": (2, 2.5, 1.0, 4.0), "3.low": (1, 9.0, 9.0, 9.0)}
