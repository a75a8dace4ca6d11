"""Column helpers and small operators: month keys, UTC dates, rates, rule tables, cohorts."""

import datetime as dt

from pyspark.sql import functions as F

from tierwise.config import product_cohorts
from tierwise.functions.columns import next_month_key, previous_month, previous_month_key, ratio, traffic_rate, utc_date
from tierwise.operators.campaign import campaign_cohorts
from tierwise.operators.months import month_keys
from tierwise.operators.rules import rules_table
from tierwise.schemas import CAMPAIGN_RESPONSES


def test_month_keys_by_day_offsets(spark):
    dates = spark.createDataFrame([(dt.date(2024, 3, 15),), (dt.date(2024, 3, 31),), (dt.date(2023, 3, 1),)], "d date")
    got = {r["d"]: (r["month_0"], r["month_30"], r["month_60"]) for r in month_keys(dates, "d").collect()}
    assert got == {
        dt.date(2024, 3, 15): ("202403", "202402", "202401"),
        dt.date(2024, 3, 31): ("202403", "202403", "202401"),
        dt.date(2023, 3, 1): ("202303", "202301", "202212"),
    }


def test_utc_date_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        ts = spark.createDataFrame([(dt.datetime(2025, 1, 1, 3, 0, tzinfo=dt.timezone.utc),)], "ts timestamp")
        assert ts.select(utc_date(F.col("ts")).alias("d")).first()["d"] == dt.date(2025, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_month_arithmetic(spark):
    assert previous_month_key("202501") == "202412" and next_month_key("202412") == "202501"
    row = spark.createDataFrame([("202501",), ("202507",)], "m string").select(previous_month(F.col("m")).alias("p")).collect()
    assert [r["p"] for r in row] == ["202412", "202506"]


def test_ratio_guards(spark):
    df = spark.createDataFrame([(5, 100), (0, 100), (None, 100), (3, 0), (3, None)], "n long, d long")
    got = [r["r"] for r in df.select(ratio(F.col("n"), F.col("d")).alias("r")).collect()]
    assert got == [0.05, 0.0, 0.0, None, None]


def test_traffic_rate_divides_in_order(spark):
    df = spark.createDataFrame([(h,) for h in (51_840, 12_345, 99_991)], "h long")
    got = [r["t"] for r in df.select(traffic_rate(F.col("h")).alias("t")).collect()]
    assert got == [h / 30 / 12 / 60 / 60 for h in (51_840, 12_345, 99_991)]


def test_rules_table_expands_lists(spark):
    out = rules_table(spark, [("ws", ["a.example", "b.example"], "s", "202501"), ("gws", "fin", "f", "202501")])
    assert sorted(tuple(r) for r in out.collect()) == [
        ("gws", "fin", "f", "202501"), ("ws", "a.example", "s", "202501"), ("ws", "b.example", "s", "202501")
    ]
    assert rules_table(spark, []).count() == 0


def test_campaign_cohort_flags(spark):
    campaign = spark.createDataFrame(
        [
            ("a", "term_life", "broadcast", 1, 0, 0, "202501"),
            ("a", "term_life_free", "Retarget", 1, 0, 0, "202501"),
            ("a", None, "trigger", 1, 0, 0, "202501"),
            ("a", "term_life", "retarget", 1, 0, 0, "202501"),
            ("a", "term_life", None, 1, 0, 0, "202501"),
        ],
        CAMPAIGN_RESPONSES,
    )
    rows = campaign_cohorts(campaign, "202501", product_cohorts()).collect()
    flags = sorted((r["product"] or "", r["in_all"], r["in_paid"], r["in_free"]) for r in rows)
    assert flags == [("", True, False, False), ("term_life", True, True, False), ("term_life_free", True, False, True)]


def test_first_listed_reads_bracketed_text_lists(spark):
    from pyspark.sql.types import StringType

    from tierwise.functions.columns import first_listed

    rows = [("[a.example, b.example]",), ("[a.example]",), ("[]",), ("[null, b.example]",), (None,)]
    df = spark.createDataFrame(rows, "lst string")
    got = [r["f"] for r in df.select(first_listed("lst", StringType()).alias("f")).collect()]
    assert got == ["a.example", "a.example", None, None, None]
