"""Stages in named catalog tables, and reports that read only what a run stored."""

import inspect
import uuid

import pytest
from pyspark.errors import AnalysisException

from tierwise.jobs import tiers as jobs
from tierwise.jobs.stored import staged_table_run, stored_tier_report
from tierwise.operators.report import metric_statistics
from tierwise.plans.monthly import monthly_run_counted
from tierwise.plans.staged import backtest_stored, store_audience, store_backtest, store_tiers, store_totals
from tierwise.schemas import STAGES, TIERS
from tierwise.sources import StageStore, StageTables, TableSet
from tierwise.testing import diff, spark_rows

M = "202505"
REPORTS = [f for _, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and "stored" in inspect.signature(f).parameters and not f.__name__.startswith("_")]


def _tables():
    run = uuid.uuid4().hex[:8]
    return StageTables({stage: f"test_{run}_{stage}" for stage in STAGES})


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def stored(spark, odd):
    """Two months run through catalog tables."""
    stages = _tables()
    staged_table_run(spark, odd, ("202504", M), stages)
    return stages


def test_stages_in_tables_equal_the_run_in_folders(spark, odd, stored, workdir):
    store = StageStore(workdir)
    rows, count = monthly_run_counted(TableSet(spark, odd), M, store, export=False)
    assert count > 5
    for stage in ("audience", "backtest", "sized", "tiers"):
        assert diff(spark_rows(stored.read(spark, stage, M)), spark_rows(store.read(spark, stage, M))) is None


def test_running_a_month_again_changes_nothing(spark, odd, stored):
    before = spark_rows(stored.read(spark, "tiers"))
    staged_table_run(spark, odd, (M,), stored)
    # Tiering needs the sized table alone.
    store_tiers(spark, stored, "202504")
    assert diff(spark_rows(stored.read(spark, "tiers")), before) is None


def test_backtest_of_bucketed_tables_joins_without_a_shuffle(spark, odd, stored):
    stages = _tables()
    stages.buckets = 4
    store_audience(TableSet(spark, odd), stages, M)
    store_totals(TableSet(spark, odd), stages, M)
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        backtest = backtest_stored(spark, stages, M)
        plan = backtest._jdf.queryExecution().executedPlan().toString()
        rows = spark_rows(backtest)
    finally:
        spark.conf.set(key, before)
    assert "Join" in plan and "Exchange" not in plan[plan.index("Join") :]
    assert diff(rows, spark_rows(stored.read(spark, "backtest", M))) is None


def test_missing_stage_table_fails_and_stores_nothing(spark, odd):
    stages = _tables()
    with pytest.raises(AnalysisException):
        store_backtest(TableSet(spark, odd), stages, M)
    assert not spark.catalog.tableExists(stages.names["backtest"])


def test_writes_replace_only_months_with_rows(spark):
    stages = _tables()
    row = {f.name: None for f in TIERS} | {"risk_group": "1.high", "domainname": "a.test"}

    def make(month, tps):
        return spark.createDataFrame([tuple((row | {"month": month, "tps": tps}).values())], TIERS)

    stages.write("tiers", make("202501", 1.0), "202501")
    stages.write("tiers", make("202502", 2.0), "202502")
    assert stages.write("tiers", make("202501", 3.0), ["202501", "202502"]) == 1
    assert stages.write("tiers", make("202501", 3.0).where("false"), "202502") == 0
    with pytest.raises(Exception, match="202503"):
        stages.write("tiers", make("202503", 1.0), "202502")
    assert sorted((r.month, r.tps) for r in stages.read(spark, "tiers").collect()) == [("202501", 3.0), ("202502", 2.0)]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_reports_read_the_stored_run_only(spark, odd, stored, report):
    # The campaign baseline of tier_lift is the one raw table that a report needs.
    tables = odd if report.__name__ == "tier_lift" else "/no/such/folder"
    more = {"months": ("202504", M)} if report.__name__ == "tier_stability" else {}
    if report.__name__ == "export_tiers_csv":
        assert report(spark, tables, stored=stored).count() == stored.read(spark, "tiers", M).count()
        return
    got = report(spark, tables, stored=stored, **more)
    assert not any("_visits" in f for f in got.inputFiles())
    assert diff(spark_rows(got), spark_rows(report(spark, odd, **more))) is None


def test_statistics_by_hand(spark):
    # Four websites of a made-up month: 1, 2, 3 and 10 leads, one of them with no rate.
    def tier(name, leads, ctr, segment, decile):
        values = {f.name: None for f in TIERS} | {"risk_group": "3.low", "domainname": name, "segment": segment, "month": M}
        return tuple((values | {"filledform_all_prod": leads, "ctr_all_prod": ctr, "filledform_all_prod_ntile": decile, "ctr_all_prod_ntile": 1}).values())

    rows = spark.createDataFrame([tier("a", 1, 0.5, "s", 1), tier("b", 2, None, "s", 2), tier("c", 3, 0.7, "t", 3), tier("d", 10, 0.9, "t", 3)], TIERS)
    got = {(r.metric, r.grouping, r.group_value): tuple(r)[4:] for r in metric_statistics(rows, ("filledform_all_prod", "ctr_all_prod")).collect()}
    assert got["filledform_all_prod", "all", "all"] == pytest.approx((4, 4.0, 50 / 3, 1.0, 1.75, 2.5, 4.75, 10.0))
    assert got["filledform_all_prod", "decile", "3"] == pytest.approx((2, 6.5, 24.5, 3.0, 4.75, 6.5, 8.25, 10.0))
    assert got["ctr_all_prod", "segment", "s"] == (2, 0.5, None, 0.5, 0.5, 0.5, 0.5, 0.5)
    assert len(got) == 2 + 3 + 1 + 2 + 4


def test_stored_report_ignores_other_months(spark, odd, stored):
    report = stored_tier_report(spark, "/no/such/folder", (M,), stored)
    assert {r.month for r in report.collect()} == {M}
