"""Jobs for planning rules and campaigns, and for checking the raw tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import TIER_METRICS
from tierwise.jobs.common import AUDIT_MONTHS, RUN_MONTH, staged_run, store_for
from tierwise.jobs.pipeline_sql import audience_ctes, rate_columns, tier_ctes, visitor_totals_cte, with_ctes
from tierwise.operators import planning as ops
from tierwise.operators import summaries
from tierwise.operators.audience import AudienceSources
from tierwise.operators.response_model import score_visitors
from tierwise.plans import monthly
from tierwise.sources.datasets import write_month
from tierwise.sources.tables import TableSet


def campaign_target_list(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None) -> DataFrame:
    """Send list: each visitor of the month's tiered websites with their best tier and score."""
    stages = staged_run(spark, data_dir, month, traffic_month, store_for(spark, "campaign_target_list", None))
    snapshot = TableSet(spark, data_dir).table("model_snapshot")
    return ops.campaign_target_list(stages["audience"], stages["tiers"], snapshot, month)


def uncovered_website_backtest(spark: SparkSession, data_dir: str, month: str = RUN_MONTH) -> DataFrame:
    """Back-test of visited websites that no rule selects, to find new rules."""
    tables = TableSet(spark, data_dir)
    audience = monthly.build_audience(AudienceSources.from_tables(tables), tables.table("segment_rules"), month)
    return ops.uncovered_website_backtest(audience, tables.table("domain_visits"), tables.table("campaign_responses"), month)


def model_score_backtest(spark: SparkSession, data_dir: str, month: str = RUN_MONTH) -> DataFrame:
    """Campaign totals and rates per decile of the outside model's score."""
    tables = TableSet(spark, data_dir)
    return ops.model_score_backtest(tables.table("model_snapshot"), tables.table("campaign_responses"), month)


def raw_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing loads, repeated rows, visitors and websites per raw table and month."""
    tables = TableSet(spark, data_dir)
    return ops.raw_month_audit({name: tables.table(name) for name in ops.AUDITED}, tables.table("segment_rules"))


def segment_reach_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each segment's visitors from month to month, to find rules that stopped matching."""
    tables = TableSet(spark, data_dir)
    rules = tables.table("segment_rules")
    # The rule list is kept by hand; its months are few.
    months = sorted(r.month for r in rules.select("month").distinct().collect())
    audience = monthly.build_audience(AudienceSources.from_tables(tables), rules, months)
    return ops.segment_reach_trend(audience, rules, months)


def segment_lookalikes(spark: SparkSession, data_dir: str, month: str = RUN_MONTH) -> DataFrame:
    """Which segment each website without a rule would suit, by its visitors."""
    tables = TableSet(spark, data_dir)
    audience = monthly.build_audience(AudienceSources.from_tables(tables), tables.table("segment_rules"), month)
    return ops.segment_lookalikes(audience, tables.table("domain_visits"), month)


def segment_reach_ranges(
    spark: SparkSession, data_dir: str, months: Sequence[str] = AUDIT_MONTHS, store_root: str | None = None
) -> DataFrame:
    """Estimated visitors of each segment over every range of months, from one stored summary a month."""
    tables = TableSet(spark, data_dir)
    audience = monthly.build_audience(AudienceSources.from_tables(tables), tables.table("segment_rules"), months)
    folder = f"{store_for(spark, 'segment_reach_ranges', store_root).root}/reach_summaries"
    return summaries.reach_of_ranges(write_month(summaries.reach_summaries(audience), folder, months), summaries.month_ranges(months))


def tier_metric_ranges(
    spark: SparkSession, data_dir: str, months: Sequence[str] = AUDIT_MONTHS[1:], store_root: str | None = None
) -> DataFrame:
    """Estimated quartiles of the tier metrics over every range of run months, from one stored summary a month."""
    tiers = monthly.tier_months(TableSet(spark, data_dir), months)
    folder = f"{store_for(spark, 'tier_metric_ranges', store_root).root}/metric_summaries"
    return summaries.quartiles_of_ranges(write_month(summaries.metric_summaries(tiers, TIER_METRICS), folder, months), summaries.month_ranges(months))


def train_response_model(spark: SparkSession, data_dir: str, month: str = RUN_MONTH) -> DataFrame:
    """Learn from past visits and campaigns who answers, and score every known visitor for the month."""
    tables = TableSet(spark, data_dir)
    return score_visitors(tables.table("domain_visits"), tables.table("campaign_responses"), month)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return for their default arguments.

_M, _T = RUN_MONTH, "202504"
_TOTALS = "CAST(SUM(sent_all_prod) AS BIGINT) AS sent_all_prod, CAST(SUM(clicked_all_prod) AS BIGINT) AS clicked_all_prod, CAST(SUM(filledform_all_prod) AS BIGINT) AS filledform_all_prod"

CAMPAIGN_TARGET_LIST_SQL = with_ctes(tier_ctes(_M, _T), audience_ctes([_M])) + f"""
, matches AS (
  SELECT a.id, t.risk_group, a.segment, a.domainname,
         MIN(t.risk_group) OVER (PARTITION BY a.id) AS best
  FROM audience a JOIN tiers t ON a.domainname = t.domainname AND a.segment = t.segment
  WHERE a.id IS NOT NULL
)
SELECT m.id, m.risk_group, list_sort(list(DISTINCT m.segment)) AS segments, COUNT(DISTINCT m.domainname) AS domains,
       ANY_VALUE(s.score) AS score, '{_M}' AS month
FROM matches m LEFT JOIN model_snapshot s ON s.id = m.id
WHERE m.risk_group = m.best GROUP BY m.id, m.risk_group"""

UNCOVERED_WEBSITE_BACKTEST_SQL = with_ctes(audience_ctes([_M]), visitor_totals_cte([_M])) + f"""
, visitors AS (
  SELECT DISTINCT domainname, id FROM domain_visits v
  WHERE month = '{_M}' AND id IS NOT NULL AND domainname IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM audience a WHERE a.domainname = v.domainname)
),
sums AS (
  SELECT v.domainname, COUNT(*) AS visitors, {_TOTALS}
  FROM visitors v LEFT JOIN visitor_totals t ON t.id = v.id GROUP BY v.domainname
)
SELECT domainname, visitors, sent_all_prod, clicked_all_prod, filledform_all_prod, {rate_columns("all")}, '{_M}' AS month
FROM sums WHERE filledform_all_prod > 0"""

MODEL_SCORE_BACKTEST_SQL = with_ctes(visitor_totals_cte([_M])) + f"""
, deciles AS (
  SELECT id, score, CAST(ntile(10) OVER (ORDER BY score, id) AS INTEGER) AS decile
  FROM model_snapshot WHERE score IS NOT NULL AND NOT isnan(score)
  UNION ALL
  SELECT id, NULL, NULL FROM model_snapshot WHERE score IS NULL OR isnan(score)
),
sums AS (
  SELECT decile, COUNT(*) AS visitors, MIN(score) AS min_score, MAX(score) AS max_score, {_TOTALS}
  FROM deciles d LEFT JOIN visitor_totals t ON t.id = d.id GROUP BY decile
)
SELECT decile, visitors, min_score, max_score, sent_all_prod, clicked_all_prod, filledform_all_prod, {rate_columns("all")},
       '{_M}' AS month
FROM sums"""


def _audit_sql(table: str, visitor: str | None, website: str | None) -> str:
    if table == "labelled_visits":
        website = "domainname[1]"
    visitors = f"(SELECT COUNT(DISTINCT {visitor}) FROM {table} WHERE month = m.month)" if visitor else "CAST(NULL AS BIGINT)"
    websites = f"(SELECT COUNT(DISTINCT {website}) FROM {table} WHERE month = m.month)" if website else "CAST(NULL AS BIGINT)"
    return f"""
SELECT '{table}' AS table_name, m.month, (SELECT COUNT(*) FROM {table} WHERE month = m.month) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}) d WHERE d.month = m.month) AS distinct_rows,
       {visitors} AS visitors, {websites} AS websites
FROM months m"""


RAW_MONTH_AUDIT_SQL = (
    f"WITH months AS ({' UNION '.join(f'SELECT month FROM {t}' for t in [*ops.AUDITED, 'segment_rules'])})"
    + " UNION ALL ".join(_audit_sql(table, *names) for table, names in ops.AUDITED.items())
)

SEGMENT_REACH_TREND_SQL = with_ctes(audience_ctes([*AUDIT_MONTHS, "202507"])) + """
, counted AS (
  SELECT s.segment, m.month,
         (SELECT COUNT(*) FROM (SELECT DISTINCT segment, month, kind, text FROM segment_rules) r
          WHERE r.segment = s.segment AND r.month = m.month) AS rules,
         (SELECT COUNT(DISTINCT id) FROM audience a WHERE a.segment = s.segment AND a.month = m.month) AS visitors
  FROM (SELECT DISTINCT segment FROM segment_rules) s, (SELECT DISTINCT month FROM segment_rules) m
),
compared AS (SELECT *, LAG(visitors) OVER (PARTITION BY segment ORDER BY month) AS previous_visitors FROM counted)
SELECT segment, month, rules, visitors, previous_visitors, visitors - previous_visitors AS change,
       (visitors - previous_visitors) / NULLIF(previous_visitors, 0) AS change_rate,
       COALESCE(rules > 0 AND previous_visitors > 0 AND visitors = 0, FALSE) AS stopped
FROM compared"""

SEGMENT_LOOKALIKES_SQL = with_ctes(audience_ctes([_M])) + f"""
, visits AS (SELECT DISTINCT id, domainname FROM domain_visits WHERE month = '{_M}' AND id IS NOT NULL AND domainname IS NOT NULL),
member_ids AS (SELECT DISTINCT segment, id FROM audience WHERE id IN (SELECT id FROM visits)),
members AS (SELECT segment, COUNT(*) AS members FROM member_ids GROUP BY segment),
candidates AS (SELECT * FROM visits WHERE domainname NOT IN (SELECT domainname FROM audience WHERE domainname IS NOT NULL)),
sizes AS (SELECT domainname, COUNT(*) AS visitors FROM candidates GROUP BY domainname),
overlap AS (SELECT domainname, segment, COUNT(*) AS shared FROM candidates JOIN member_ids USING (id) GROUP BY domainname, segment)
SELECT domainname, segment, visitors, members, shared,
       (shared / visitors) / (members / (SELECT COUNT(DISTINCT id) FROM visits)) AS lift, '{_M}' AS month
FROM overlap JOIN sizes USING (domainname) JOIN members USING (segment)"""
