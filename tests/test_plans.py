"""Plan shape: rules broadcast, month filters pushed into scans, no Python in the plan."""

import pytest

from tierwise.jobs import audience as jobs
from tierwise.operators.audience import AudienceSources
from tierwise.operators.backtest import backtest_domains
from tierwise.plans.monthly import build_audience
from tierwise.sources.tables import TableSet

M = "202505"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_audience_and_backtest_plan(spark, sf_small):
    tables = TableSet(spark, sf_small)
    audience = build_audience(AudienceSources.from_tables(tables), tables.table("segment_rules"), M)
    plan = _plan(backtest_domains(audience, tables.table("campaign_responses"), M))
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(month), EqualTo(month,202505)" in plan or "In(month, [202505])" in plan
    assert "SinglePartition" not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    tables = TableSet(spark, sf_small)
    audience = build_audience(AudienceSources.from_tables(tables), tables.table("segment_rules"), M)
    plan = _plan(audience)
    assert "ReadSchema: struct<id:string,domainname:string,month:string>" in plan
    assert "visit_ts" not in plan


@pytest.mark.parametrize("job", [jobs.rule_yield, jobs.rule_drift, jobs.segment_overlap])
def test_rule_reports_read_the_visits_once(spark, sf_small, job):
    # The one scan is stored before the report's branches split, so none is left in their plan.
    tables = TableSet(spark, sf_small)
    audience = build_audience(AudienceSources.from_tables(tables), tables.table("segment_rules"), M)
    assert any("_visits" in f for f in audience.inputFiles())
    assert not any("_visits" in f for f in job(spark, sf_small).inputFiles())
