"""Sizing jobs: traffic rates, traffic rows of back-tested websites and the limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import SizingLimits
from tierwise.jobs.common import RUN_MONTH, store_for, traffic_month_of
from tierwise.jobs.pipeline_sql import backtest_ctes, sized_ctes, with_ctes
from tierwise.operators import backtest as bt
from tierwise.operators import report
from tierwise.operators import sizing as ops
from tierwise.operators.audience import AudienceSources
from tierwise.plans import monthly
from tierwise.sources.datasets import write_month
from tierwise.sources.tables import TableSet


def _backtest(tables: TableSet, month: str) -> DataFrame:
    audience = monthly.build_audience(AudienceSources.from_tables(tables), tables.table("segment_rules"), month)
    return bt.backtest_domains(audience, tables.table("campaign_responses"), month)


def domain_tps(spark: SparkSession, data_dir: str, traffic_month: str = "202504") -> DataFrame:
    """Distinct session counts of a month converted to hits per second."""
    return ops.domain_tps(TableSet(spark, data_dir).table("domain_traffic"), traffic_month, SizingLimits())


def domain_hits(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None) -> DataFrame:
    """Traffic rows of the traffic month for the websites that passed the back-test."""
    tables = TableSet(spark, data_dir)
    return ops.domain_hits(tables.table("domain_traffic"), _backtest(tables, month), traffic_month_of(month, traffic_month))


def size_domains(
    spark: SparkSession,
    data_dir: str,
    month: str = RUN_MONTH,
    traffic_month: str | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Back-tested websites inside the traffic and rate limits, stored as the run month."""
    tables = TableSet(spark, data_dir)
    store = store_for(spark, "size_domains", store_root)
    audience = monthly.build_audience(AudienceSources.from_tables(tables), tables.table("segment_rules"), month)
    audience = write_month(audience, store.audience, month, store.fmt)
    backtest = write_month(
        bt.backtest_domains(audience, tables.table("campaign_responses"), month), store.backtest, month, store.fmt
    )
    sized = ops.size_domains(backtest, tables.table("domain_traffic"), month, traffic_month_of(month, traffic_month))
    return write_month(sized, store.sized, month, store.fmt)


def sizing_drop_reasons(
    spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None
) -> DataFrame:
    """Back-test rows counted by the first sizing limit they fail, or kept."""
    tables = TableSet(spark, data_dir)
    return ops.sizing_drop_reasons(
        _backtest(tables, month), tables.table("domain_traffic"), month, traffic_month_of(month, traffic_month)
    )


def traffic_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Websites with more than one different session count in a month."""
    return ops.traffic_conflicts(TableSet(spark, data_dir).table("domain_traffic"))


def domain_key_audit(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None) -> DataFrame:
    """Rows against distinct websites of the sized stage."""
    return report.domain_key_audit(size_domains(spark, data_dir, month, traffic_month))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return for their default arguments.

_M, _T = RUN_MONTH, "202504"

DOMAIN_TPS_SQL = f"""
SELECT domainname, session_hit_cnt, session_hit_cnt / 30 / 12 / 60 / 60 AS tps, month
FROM (SELECT DISTINCT domainname, session_hit_cnt, month FROM domain_traffic WHERE month = '{_T}')"""

DOMAIN_HITS_SQL = with_ctes(backtest_ctes([_M])) + f"""
SELECT DISTINCT domainname, session_hit_cnt, month FROM domain_traffic
WHERE month = '{_T}' AND domainname IN (SELECT domainname FROM backtest)"""

SIZE_DOMAINS_SQL = with_ctes(sized_ctes(_M, _T)) + " SELECT * FROM sized"

SIZING_DROP_REASONS_SQL = with_ctes(sized_ctes(_M, _T)) + """
, paired AS (
  SELECT b.*, h.session_hit_cnt, h.session_hit_cnt / 30 / 12 / 60 / 60 AS tps
  FROM sized_backtest b LEFT JOIN sized_hits h ON b.domainname = h.domainname
)
SELECT CASE WHEN session_hit_cnt IS NULL THEN 'no_traffic'
            WHEN tps < 0.04 THEN 'tps_low'
            WHEN tps > 55 THEN 'tps_high'
            WHEN lead10k_all_prod IS NULL OR lead10k_all_prod > 10 THEN 'lead10k_high'
            WHEN cvr_all_prod IS NULL OR cvr_all_prod > 0.2 THEN 'cvr_high'
            ELSE 'kept' END AS reason,
       COUNT(*) AS pairs
FROM paired GROUP BY 1"""

TRAFFIC_CONFLICTS_SQL = """
SELECT domainname, month, COUNT(DISTINCT session_hit_cnt) AS counts, MIN(session_hit_cnt) AS min_hits,
       MAX(session_hit_cnt) AS max_hits
FROM domain_traffic WHERE session_hit_cnt IS NOT NULL
GROUP BY domainname, month HAVING COUNT(DISTINCT session_hit_cnt) > 1"""

DOMAIN_KEY_AUDIT_SQL = with_ctes(sized_ctes(_M, _T)) + """
SELECT COUNT(*) AS rows, COUNT(DISTINCT domainname) AS distinct_domains,
       COUNT(*) - COUNT(DISTINCT domainname) AS duplicated
FROM sized"""
