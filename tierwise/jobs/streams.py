"""Streaming jobs: each reads its visit or campaign table as a stream of files,
runs until everything available is processed, and returns the stored result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierwise.jobs.common import RUN_MONTH, store_for
from tierwise.jobs.pipeline_sql import audience_ctes, with_ctes
from tierwise.jobs.campaign import CAMPAIGN_COHORT_TOTALS_SQL
from tierwise.jobs.audience import AUDIENCE_BY_DOMAIN_SQL, AUDIENCE_BY_LABEL_SQL
from tierwise.jobs.ingest import DOMAIN_REACH_SQL
from tierwise.sources.datasets import write_month
from tierwise.sources.tables import TableSet
from tierwise.streaming import audience as stream_audience
from tierwise.streaming import campaign as stream_campaign
from tierwise.streaming import reach as stream_reach


def stream_audience_by_domain(
    spark: SparkSession,
    data_dir: str,
    domains: Sequence[str] = ("streamhub.example", "quickloan.example"),
    segment: str = "entertainment",
    month: str = RUN_MONTH,
    store_root: str | None = None,
) -> DataFrame:
    """Website-list audience maintained from the visit stream."""
    store = store_for(spark, "stream_audience_by_domain", store_root)
    rows = stream_audience.domain_stream(TableSet(spark, data_dir).stream("domain_visits"), domains, segment, month)
    out = f"{store.root}/sink"
    stream_audience.run_to_end(stream_audience.start_distinct_sink(rows, out, f"{store.root}/checkpoint"))
    return stream_audience.read_sink(spark, out)


def stream_audience_by_label(
    spark: SparkSession,
    data_dir: str,
    label: str = "insurance",
    segment: str = "insurance",
    month: str = RUN_MONTH,
    store_root: str | None = None,
) -> DataFrame:
    """Label-pattern audience maintained from the labelled-visit stream."""
    store = store_for(spark, "stream_audience_by_label", store_root)
    rows = stream_audience.label_stream(TableSet(spark, data_dir).stream("labelled_visits"), label, segment, month)
    out = f"{store.root}/sink"
    stream_audience.run_to_end(stream_audience.start_distinct_sink(rows, out, f"{store.root}/checkpoint"))
    return stream_audience.read_sink(spark, out)


def stream_build_audience(
    spark: SparkSession, data_dir: str, month: str = RUN_MONTH, store_root: str | None = None
) -> DataFrame:
    """The month's rule-based audience from three visit streams, stored as that month."""
    store = store_for(spark, "stream_build_audience", store_root)
    rows = stream_audience.rule_streams(TableSet(spark, data_dir), month)
    out = f"{store.root}/sink"
    stream_audience.run_to_end(stream_audience.start_distinct_sink(rows, out, f"{store.root}/checkpoint"))
    return write_month(stream_audience.read_sink(spark, out), store.audience, month, store.fmt)


def stream_campaign_cohort_totals(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Monthly cohort totals maintained from the campaign stream."""
    store = store_for(spark, "stream_campaign_cohort_totals", store_root)
    out = f"{store.root}/totals"
    query = stream_campaign.start_cohort_totals(
        TableSet(spark, data_dir).stream("campaign_responses"), out, f"{store.root}/checkpoint"
    )
    stream_audience.run_to_end(query)
    return spark.read.parquet(out)


def stream_domain_reach(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Exact distinct visitors per website and month maintained from the visit stream."""
    store = store_for(spark, "stream_domain_reach", store_root)
    out = f"{store.root}/reach"
    query = stream_reach.start_domain_reach(TableSet(spark, data_dir).stream("domain_visits"), out, f"{store.root}/checkpoint")
    stream_audience.run_to_end(query)
    return stream_reach.read_domain_reach(spark, out)


# ---------------------------------------------------------------- reference SQL
# Once the whole table has arrived, each stream equals its batch statement.

STREAM_AUDIENCE_BY_DOMAIN_SQL = AUDIENCE_BY_DOMAIN_SQL
STREAM_AUDIENCE_BY_LABEL_SQL = AUDIENCE_BY_LABEL_SQL
STREAM_BUILD_AUDIENCE_SQL = with_ctes(audience_ctes([RUN_MONTH])) + " SELECT id, segment, domainname, month FROM audience"
STREAM_CAMPAIGN_COHORT_TOTALS_SQL = CAMPAIGN_COHORT_TOTALS_SQL
STREAM_DOMAIN_REACH_SQL = DOMAIN_REACH_SQL
