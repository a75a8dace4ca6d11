"""Campaign and back-test jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import DEFAULT_FREE_PRODUCTS, RunConfig, product_cohorts
from tierwise.functions.columns import next_month_key
from tierwise.jobs.common import AUDIT_MONTHS, RUN_MONTH, store_for
from tierwise.jobs.pipeline_sql import (
    FREE_SQL,
    audience_ctes,
    backtest_ctes,
    funnel_select,
    kept_campaign_cte,
    pair_sums_cte,
    rate_columns,
    visitor_totals_cte,
    with_ctes,
)
from tierwise.operators import backtest as bt
from tierwise.operators import campaign as camp
from tierwise.operators import report
from tierwise.operators.audience import AudienceSources
from tierwise.plans import monthly
from tierwise.sources.datasets import write_month
from tierwise.sources.tables import TableSet


def _audience(tables: TableSet, months: str | Sequence[str]) -> DataFrame:
    return monthly.build_audience(AudienceSources.from_tables(tables), tables.table("segment_rules"), months)


def campaign_product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every campaign row with its product group."""
    return camp.product_groups(TableSet(spark, data_dir).table("campaign_responses"))


def visitor_funnel_totals(
    spark: SparkSession, data_dir: str, month: str = RUN_MONTH, free_products: Sequence[str] = DEFAULT_FREE_PRODUCTS
) -> DataFrame:
    """Per visitor, the month's kept campaign totals for all, paid and free products."""
    campaign = TableSet(spark, data_dir).table("campaign_responses")
    totals = camp.visitor_totals(campaign, month, product_cohorts(tuple(free_products)))
    return totals.select("id", *camp.counter_columns(product_cohorts()), "month")


def campaign_cohort_totals(
    spark: SparkSession, data_dir: str, free_products: Sequence[str] = DEFAULT_FREE_PRODUCTS
) -> DataFrame:
    """Monthly totals and rates of all, paid and free products."""
    campaign = TableSet(spark, data_dir).table("campaign_responses")
    return camp.campaign_cohort_totals(campaign, product_cohorts(tuple(free_products)))


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct recipients and messages sent per month, every campaign type included."""
    return camp.campaign_summary(TableSet(spark, data_dir).table("campaign_responses"))


def audience_campaign_coverage(spark: SparkSession, data_dir: str, month: str = RUN_MONTH) -> DataFrame:
    """Per segment, audience visitors reached by a kept campaign row in the month."""
    tables = TableSet(spark, data_dir)
    return report.audience_campaign_coverage(_audience(tables, month), tables.table("campaign_responses"), month)


def campaign_month_coverage(spark: SparkSession, data_dir: str, months: Sequence[str] = AUDIT_MONTHS) -> DataFrame:
    """Per month, the share of kept campaign recipients that fall in any audience segment."""
    tables = TableSet(spark, data_dir)
    return report.campaign_month_coverage(_audience(tables, months), tables.table("campaign_responses"), months)


def domain_segment_funnel(
    spark: SparkSession, data_dir: str, month: str = RUN_MONTH, free_products: Sequence[str] = DEFAULT_FREE_PRODUCTS
) -> DataFrame:
    """Totals and rates of every audience website and segment pair of the month."""
    tables = TableSet(spark, data_dir)
    return bt.domain_segment_funnel(
        _audience(tables, month), tables.table("campaign_responses"), month, product_cohorts(tuple(free_products))
    )


def backtest_domains(
    spark: SparkSession,
    data_dir: str,
    month: str = RUN_MONTH,
    free_products: Sequence[str] = DEFAULT_FREE_PRODUCTS,
    store_root: str | None = None,
) -> DataFrame:
    """The month's back-test, built on the stored audience and stored as that month."""
    tables = TableSet(spark, data_dir)
    store = store_for(spark, "backtest_domains", store_root)
    audience = write_month(_audience(tables, month), store.audience, month, store.fmt)
    result = bt.backtest_domains(audience, tables.table("campaign_responses"), month, product_cohorts(tuple(free_products)))
    return write_month(result, store.backtest, month, store.fmt)


def backtest_months(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = ("202502", "202503", "202504", "202505", "202506"),
    free_products: Sequence[str] = DEFAULT_FREE_PRODUCTS,
) -> DataFrame:
    """Back-test of several months in one run, each with its own rules and rows."""
    config = RunConfig(cohorts=product_cohorts(tuple(free_products)))
    return monthly.backtest_months(TableSet(spark, data_dir), months, config)


def backtest_holdout(
    spark: SparkSession,
    data_dir: str,
    month: str = RUN_MONTH,
    campaign_month: str | None = None,
    free_products: Sequence[str] = DEFAULT_FREE_PRODUCTS,
) -> DataFrame:
    """Back-test of a month's audience against a later month's campaign rows.

    The same-month back-test credits responses that may have shaped the
    audience itself; scoring the audience on the following month's campaigns
    (by default) is a time hold-out. Rows are as the back-test, for the audience
    ``month``, with ``campaign_month`` added.
    """
    later = campaign_month or next_month_key(month)
    tables = TableSet(spark, data_dir)
    campaign_rows = tables.table("campaign_responses").where(F.col("month") == later).withColumn("month", F.lit(month))
    result = bt.backtest_domains(_audience(tables, month), campaign_rows, month, product_cohorts(tuple(free_products)))
    return result.withColumn("campaign_month", F.lit(later))


def segment_backtest(
    spark: SparkSession, data_dir: str, month: str = RUN_MONTH, free_products: Sequence[str] = DEFAULT_FREE_PRODUCTS
) -> DataFrame:
    """Funnel totals and rates per segment over its distinct visitors, before any website split."""
    tables = TableSet(spark, data_dir)
    cohorts = product_cohorts(tuple(free_products))
    totals = camp.visitor_totals(tables.table("campaign_responses"), month, cohorts)
    return report.segment_backtest(_audience(tables, month), totals, cohorts)


def top_converting_domains(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, k: int = 20) -> DataFrame:
    """The back-tested websites with the most leads per 10,000 messages."""
    tables = TableSet(spark, data_dir)
    result = bt.backtest_domains(_audience(tables, month), tables.table("campaign_responses"), month)
    return report.top_converting_domains(result, k)




# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return for their default arguments.

_M = RUN_MONTH

CAMPAIGN_PRODUCT_GROUPS_SQL = """
SELECT *, CASE WHEN product IN ('term_life', 'whole_life') THEN 'life'
               WHEN product IN ('health_basic', 'health_plus', 'health_family') THEN 'health'
               ELSE 'other' END AS product_group
FROM campaign_responses"""

VISITOR_FUNNEL_TOTALS_SQL = with_ctes(visitor_totals_cte([_M])) + """
SELECT id, sent_all_prod, clicked_all_prod, filledform_all_prod, sent_paid_prod, clicked_paid_prod,
       filledform_paid_prod, sent_free_prod, clicked_free_prod, filledform_free_prod, month
FROM visitor_totals"""

CAMPAIGN_COHORT_TOTALS_SQL = f"""
WITH k AS (
  SELECT *, campaign_type IS NOT NULL AND campaign_type <> 'retarget' AS kept FROM campaign_responses
),
cohorts AS (
  SELECT month, 'all' AS cohort, CASE WHEN kept THEN sent END AS sent, CASE WHEN kept THEN clicked END AS clicked,
         CASE WHEN kept THEN filledform END AS filledform FROM k
  UNION ALL
  SELECT month, 'paid', CASE WHEN kept AND product IS NOT NULL AND product NOT IN {FREE_SQL} THEN sent END,
         CASE WHEN kept AND product IS NOT NULL AND product NOT IN {FREE_SQL} THEN clicked END,
         CASE WHEN kept AND product IS NOT NULL AND product NOT IN {FREE_SQL} THEN filledform END FROM k
  UNION ALL
  SELECT month, 'free', CASE WHEN kept AND product IN {FREE_SQL} THEN sent END,
         CASE WHEN kept AND product IN {FREE_SQL} THEN clicked END,
         CASE WHEN kept AND product IN {FREE_SQL} THEN filledform END FROM k
),
sums AS (
  SELECT month, cohort, CAST(SUM(sent) AS BIGINT) AS sent, CAST(SUM(clicked) AS BIGINT) AS clicked,
         CAST(SUM(filledform) AS BIGINT) AS filledform
  FROM cohorts GROUP BY month, cohort
)
SELECT month, cohort, sent, clicked, filledform,
       CASE WHEN clicked > 0 THEN clicked / NULLIF(sent, 0) ELSE 0 END AS ctr,
       CASE WHEN filledform > 0 THEN filledform / NULLIF(clicked, 0) ELSE 0 END AS cvr,
       CASE WHEN filledform > 0 THEN filledform / NULLIF(sent, 0) * 10000 ELSE 0 END AS lead10k
FROM sums"""

CAMPAIGN_SUMMARY_SQL = """
SELECT month, COUNT(DISTINCT id) AS recipients, CAST(SUM(sent) AS BIGINT) AS sent
FROM campaign_responses GROUP BY month"""

AUDIENCE_CAMPAIGN_COVERAGE_SQL = with_ctes(audience_ctes([_M]), kept_campaign_cte([_M])) + f"""
, members AS (SELECT DISTINCT segment, id FROM audience)
SELECT segment, COUNT(id) AS audience_ids,
       COUNT(*) FILTER (WHERE id IN (SELECT id FROM kept WHERE id IS NOT NULL)) AS reached_ids,
       '{_M}' AS month
FROM members GROUP BY segment"""

DOMAIN_SEGMENT_FUNNEL_SQL = with_ctes(
    audience_ctes([_M]), visitor_totals_cte([_M]), pair_sums_cte("audience", "visitor_totals")
) + " " + funnel_select("pair_sums")

BACKTEST_DOMAINS_SQL = with_ctes(backtest_ctes([_M])) + " " + funnel_select("backtest")

BACKTEST_MONTHS_SQL = with_ctes(backtest_ctes(["202502", "202503", "202504", "202505", "202506"])) + " " + funnel_select(
    "backtest"
)

TOP_CONVERTING_DOMAINS_SQL = with_ctes(backtest_ctes([_M])) + """
SELECT CAST(row_number() OVER (ORDER BY lead10k_all_prod DESC NULLS LAST, domainname ASC) AS INTEGER) AS rank,
       domainname, segment, filledform_all_prod, lead10k_all_prod, month
FROM backtest ORDER BY rank LIMIT 20"""

BACKTEST_HOLDOUT_SQL = (
    with_ctes(
        """
campaign_responses AS (
  SELECT * REPLACE ('202505' AS month) FROM campaign_responses WHERE month = '202506'
)""",
        backtest_ctes([_M]),
    )
    + " SELECT *, '202506' AS campaign_month FROM ("
    + funnel_select("backtest")
    + ")"
)

SEGMENT_BACKTEST_SQL = with_ctes(audience_ctes([_M]), visitor_totals_cte([_M])) + """
, members AS (SELECT DISTINCT month, segment, id FROM audience WHERE id IS NOT NULL AND segment IS NOT NULL),
sums AS (
  SELECT m.month, m.segment, """ + ", ".join(
    f"CAST(SUM(t.{x}_{c}_prod) AS BIGINT) AS {x}_{c}_prod" for c in ("all", "paid", "free") for x in ("sent", "clicked", "filledform")
) + """
  FROM members m LEFT JOIN visitor_totals t ON m.id = t.id AND m.month = t.month
  GROUP BY m.month, m.segment
)
SELECT segment, """ + ", ".join(
    f"sent_{c}_prod, clicked_{c}_prod, filledform_{c}_prod, {rate_columns(c)}" for c in ("all", "paid", "free")
) + ", month FROM sums"

CAMPAIGN_MONTH_COVERAGE_SQL = with_ctes(audience_ctes(list(AUDIT_MONTHS)), kept_campaign_cte(list(AUDIT_MONTHS))) + """
, recipients AS (SELECT DISTINCT month, id FROM kept WHERE id IS NOT NULL),
members AS (SELECT DISTINCT month, id FROM audience WHERE id IS NOT NULL)
SELECT r.month, COUNT(*) AS recipients, COUNT(m.id) AS in_audience, COUNT(m.id) / COUNT(*) AS share
FROM recipients r LEFT JOIN members m ON m.month = r.month AND m.id = r.id
GROUP BY r.month"""
