"""The monthly stages one by one, handed on through named catalog tables.

Every function runs one stage for one month: it takes the month from the table of the
stage before, and replaces only that month in its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import RunConfig
from tierwise.functions.columns import previous_month_key
from tierwise.operators.audience import AudienceSources
from tierwise.operators.backtest import backtest_domains, backtest_totals
from tierwise.operators.campaign import visitor_totals
from tierwise.operators.sizing import size_domains
from tierwise.operators.tiering import tier_domains
from tierwise.plans.monthly import build_audience
from tierwise.sources.stage_tables import StageTables
from tierwise.sources.tables import Tables


def store_audience(tables: Tables, stages: StageTables, month: str, config: RunConfig = RunConfig()) -> int:
    """Build the month's audience from the raw tables and store it."""
    tables = tables.scoped([month])
    audience = build_audience(AudienceSources.from_tables(tables), tables.table("segment_rules"), month, config.bounds)
    return stages.write("audience", audience, month)


def store_totals(tables: Tables, stages: StageTables, month: str, config: RunConfig = RunConfig()) -> int:
    """Sum the month's campaign per visitor and store it, for any number of back-tests."""
    campaign = tables.scoped([month]).table("campaign_responses")
    return stages.write("totals", visitor_totals(campaign, month, config.cohorts, config.campaign_filter), month)


def backtest_stored(spark: SparkSession, stages: StageTables, month: str, config: RunConfig = RunConfig()) -> DataFrame:
    """Back-test the stored audience against the stored campaign totals. Where both lie in
    buckets by visitor, their join needs no shuffle."""
    audience, totals = (stages.read(spark, stage, month) for stage in ("audience", "totals"))
    return backtest_totals(audience, totals, config.cohorts, keys=("id",))


def store_backtest(tables: Tables, stages: StageTables, month: str, config: RunConfig = RunConfig()) -> int:
    """Back-test the stored audience against the month's campaign and store the result."""
    campaign = tables.scoped([month]).table("campaign_responses")
    audience = stages.read(campaign.sparkSession, "audience", month)
    return stages.write("backtest", backtest_domains(audience, campaign, month, config.cohorts, config.campaign_filter), month)


def store_sized(tables: Tables, stages: StageTables, month: str, config: RunConfig = RunConfig(), traffic_month: str | None = None) -> int:
    """Size the stored back-test with the traffic of ``traffic_month`` (default: the month before)."""
    traffic_month = traffic_month or previous_month_key(month)
    traffic = tables.scoped([traffic_month]).table("domain_traffic")
    backtest = stages.read(traffic.sparkSession, "backtest", month)
    return stages.write("sized", size_domains(backtest, traffic, month, traffic_month, config.limits), month)


def store_tiers(spark: SparkSession, stages: StageTables, month: str, config: RunConfig = RunConfig()) -> int:
    """Tier the stored sized websites; no raw table is needed."""
    return stages.write("tiers", tier_domains(stages.read(spark, "sized", month), config.tier_rules, config.bounds), month)


def run_stages(tables: Tables, stages: StageTables, months: Sequence[str], config: RunConfig = RunConfig()) -> None:
    """Run all four stages for each month."""
    for month in months:
        for stage in (store_audience, store_backtest, store_sized):
            stage(tables, stages, month, config)
        store_tiers(tables.spark, stages, month, config)
