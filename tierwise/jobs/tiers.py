"""Tiering, export and validation jobs.

Every report takes ``stored``, a run that is already in a folder or in catalog tables,
and then reads only its stored rows. Without it the month is tiered for the report; only
reports that also need the audience store the stages, so that the visits are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.config import ALL_DECILE_METRICS, RANK_TIE_KEYS, RunConfig, product_cohorts
from tierwise.jobs.common import RUN_MONTH, Stored, staged_run, store_for, traffic_month_of
from tierwise.operators import ranking, report
from tierwise.operators.campaign import campaign_cohort_totals, visitor_totals
from tierwise.plans import monthly
from tierwise.schemas import TIERS
from tierwise.sources.datasets import export_csv, read_csv
from tierwise.sources.tables import TableSet
from tierwise.functions.columns import next_month_key, previous_month_key
from tierwise.jobs.pipeline_sql import audience_ctes, sized_ctes, tier_ctes, visitor_totals_cte, with_ctes


def _stages(
    spark: SparkSession, data_dir: str, month: str, traffic_month: str | None, purpose: str, stored: Stored | None
) -> dict[str, DataFrame]:
    if stored is not None:
        return {stage: stored.read(spark, stage, month) for stage in ("audience", "tiers")}
    return staged_run(spark, data_dir, month, traffic_month, store_for(spark, purpose, None))


def _tiers(spark: SparkSession, data_dir: str, month: str, traffic_month: str | None, stored: Stored | None) -> DataFrame:
    """Tier rows of the month: stored ones, or else computed for one report."""
    if stored is not None:
        return stored.read(spark, "tiers", month)
    return monthly.tier_month(TableSet(spark, data_dir), month, traffic_month)[1]


def monthly_segmentation_run(
    spark: SparkSession,
    data_dir: str,
    month: str = RUN_MONTH,
    traffic_month: str | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """The monthly entry point: every stage stored as the run month, tiers exported."""
    store = store_for(spark, "monthly_segmentation_run", store_root)
    return monthly.monthly_segmentation_run(
        TableSet(spark, data_dir), month, store, traffic_month_of(month, traffic_month), RunConfig()
    )


def tier_domains(
    spark: SparkSession,
    data_dir: str,
    month: str = RUN_MONTH,
    traffic_month: str | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Tier rows of the month (stored and exported by the monthly run)."""
    return monthly_segmentation_run(spark, data_dir, month, traffic_month, store_root)


def metric_deciles(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None) -> DataFrame:
    """Global deciles of six back-test metrics over the month's sized websites."""
    sized, _ = monthly.tier_month(TableSet(spark, data_dir), month, traffic_month)
    deciles = ranking.metric_deciles(sized, ALL_DECILE_METRICS, RANK_TIE_KEYS)
    return deciles.select(*RANK_TIE_KEYS, *[f"{m}_ntile" for m in ALL_DECILE_METRICS])


def export_tiers_csv(
    spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, store_root: str | None = None, stored: Stored | None = None
) -> DataFrame:
    """Export the month's tiers as one CSV file with a header, then read it back."""
    store = store_for(spark, "export_tiers_csv", store_root)
    tiers = _tiers(spark, data_dir, month, traffic_month, stored)
    path = f"{store.root}/tiers_csv"
    export_csv(tiers, path, single_file=True)
    return read_csv(spark, path, TIERS)


def tier_counts(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """Tier rows per tier."""
    return report.category_counts(_tiers(spark, data_dir, month, traffic_month, stored), ["risk_group"])


def segment_counts(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """Tier rows per segment."""
    return report.category_counts(_tiers(spark, data_dir, month, traffic_month, stored), ["segment"])


def tier_segment_counts(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """Tier rows per tier and segment."""
    tiers = _tiers(spark, data_dir, month, traffic_month, stored)
    return report.category_counts(tiers, ["risk_group", "segment"])


def tier_changes(spark: SparkSession, data_dir: str, before: str = "202504", after: str = RUN_MONTH, stored: Stored | None = None) -> DataFrame:
    """Each website's tier in two run months."""
    a = _tiers(spark, data_dir, before, None, stored)
    b = _tiers(spark, data_dir, after, None, stored)
    return report.tier_changes(a, b)


def high_tier_audience(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """Audience visitors of the month's high-tier websites."""
    stages = _stages(spark, data_dir, month, traffic_month, "high_tier_audience", stored)
    return report.high_tier_audience(stages["audience"], stages["tiers"], month)


def tier_audience_sizes(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """Distinct targetable visitors and websites per tier and segment of the month."""
    stages = _stages(spark, data_dir, month, traffic_month, "tier_audience_sizes", stored)
    return report.tier_audience_sizes(stages["audience"], stages["tiers"], month)


def tier_stability(
    spark: SparkSession,
    data_dir: str,
    months: tuple[str, ...] = ("202502", "202503", "202504", "202505", "202506"),
    stored: Stored | None = None,
) -> DataFrame:
    """Share of each tier's websites that keep their tier the next run month."""
    tiered = stored.read(spark, "tiers", months) if stored else monthly.tier_months(TableSet(spark, data_dir), months, RunConfig())
    return report.tier_stability(tiered, months)


def tier_lift(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """Each tier's funnel rates over its distinct visitors against the month's campaign baseline."""
    stages = _stages(spark, data_dir, month, traffic_month, "tier_lift", stored)
    campaign = TableSet(spark, data_dir).table("campaign_responses")
    cohorts = product_cohorts()
    baseline = campaign_cohort_totals(campaign.where(F.col("month") == month), cohorts).where(F.col("cohort") == "all")
    totals = visitor_totals(campaign, month, cohorts)
    return report.tier_lift(stages["audience"], stages["tiers"], totals, baseline, month)


def describe_metrics(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """Summary statistics of every numeric tier column."""
    return report.describe_metrics(_tiers(spark, data_dir, month, traffic_month, stored))


def decile_profile(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """Range, mean and variance of each metric per decile."""
    return report.decile_profile(_tiers(spark, data_dir, month, traffic_month, stored))


def metric_moments(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """Mean and variance of four metrics across tiered websites."""
    return report.metric_moments(_tiers(spark, data_dir, month, traffic_month, stored))


def group_profile(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """Per tier: websites and mean, minimum and maximum of five metrics."""
    return report.group_profile(_tiers(spark, data_dir, month, traffic_month, stored), "risk_group")


def segment_profile(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """Per segment: websites and mean, minimum and maximum of five metrics."""
    return report.group_profile(_tiers(spark, data_dir, month, traffic_month, stored), "segment")


def box_stats(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """Five-number summaries of four metrics per tier."""
    return report.box_stats(_tiers(spark, data_dir, month, traffic_month, stored))


def metric_distribution(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """Equal-width histograms of three rates per segment and tier."""
    return report.metric_distribution(_tiers(spark, data_dir, month, traffic_month, stored))


def approx_metric_quartiles(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """Approximate quartiles of five metrics, for very large months."""
    return report.approx_metric_quartiles(_tiers(spark, data_dir, month, traffic_month, stored))


def validation_report(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, traffic_month: str | None = None, stored: Stored | None = None) -> DataFrame:
    """The validation bundle of the month's tiers in long form."""
    return report.report_long_form(report.validation_report(_tiers(spark, data_dir, month, traffic_month, stored)))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return for their default arguments.

_M, _T = RUN_MONTH, "202504"
_TIERS = with_ctes(tier_ctes(_M, _T))


def _long_sql(source: str, metrics: tuple[str, ...], keys: str = "") -> str:
    keep = f"{keys}, " if keys else ""
    return " UNION ALL ".join(
        f"SELECT {keep}'{m}' AS metric, CAST({m} AS DOUBLE) AS value FROM {source}" for m in metrics
    )


TIER_DOMAINS_SQL = _TIERS + " SELECT * FROM tiers"
MONTHLY_SEGMENTATION_RUN_SQL = TIER_DOMAINS_SQL
EXPORT_TIERS_CSV_SQL = TIER_DOMAINS_SQL

METRIC_DECILES_SQL = with_ctes(sized_ctes(_M, _T)) + " SELECT domainname, session_hit_cnt, " + ", ".join(
    f"CAST(ntile(10) OVER (ORDER BY {m} ASC NULLS FIRST, domainname, session_hit_cnt) AS INTEGER) AS {m}_ntile"
    for m in ALL_DECILE_METRICS
) + " FROM sized"

TIER_COUNTS_SQL = _TIERS + " SELECT risk_group, COUNT(*) AS domains FROM tiers GROUP BY risk_group"
SEGMENT_COUNTS_SQL = _TIERS + " SELECT segment, COUNT(*) AS domains FROM tiers GROUP BY segment"
TIER_SEGMENT_COUNTS_SQL = _TIERS + " SELECT risk_group, segment, COUNT(*) AS domains FROM tiers GROUP BY risk_group, segment"

TIER_CHANGES_SQL = with_ctes(tier_ctes("202504", "202503", "before_tiers"), tier_ctes(_M, _T, "after_tiers")) + """
SELECT DISTINCT COALESCE(a.domainname, b.domainname) AS domainname, a.risk_group AS tier_before,
       b.risk_group AS tier_after
FROM (SELECT DISTINCT domainname, risk_group FROM before_tiers) a
FULL OUTER JOIN (SELECT DISTINCT domainname, risk_group FROM after_tiers) b ON a.domainname = b.domainname"""

HIGH_TIER_AUDIENCE_SQL = with_ctes(tier_ctes(_M, _T), audience_ctes([_M])) + """
SELECT DISTINCT a.id, a.domainname, a.segment, a.month
FROM audience a JOIN (SELECT DISTINCT domainname, segment FROM tiers WHERE risk_group = '1.high') t
  ON a.domainname = t.domainname AND a.segment = t.segment
WHERE a.id IS NOT NULL"""

DESCRIBE_METRICS_SQL = _TIERS + f"""
, long AS ({_long_sql("tiers", report.DESCRIBE_COLUMNS)}),
names AS (SELECT * FROM (VALUES {", ".join(f"('{c}')" for c in report.DESCRIBE_COLUMNS)}) AS t(metric))
SELECT n.metric, COUNT(l.value) AS count, AVG(l.value) AS mean, STDDEV_SAMP(l.value) AS std, MIN(l.value) AS min,
       QUANTILE_CONT(l.value, 0.25) AS q25, QUANTILE_CONT(l.value, 0.5) AS q50, QUANTILE_CONT(l.value, 0.75) AS q75,
       MAX(l.value) AS max
FROM names n LEFT JOIN long l ON l.metric = n.metric GROUP BY n.metric"""

DECILE_PROFILE_SQL = _TIERS + " " + " UNION ALL ".join(
    f"SELECT '{m}' AS metric, {m}_ntile AS ntile_num, CAST(MIN({m}) AS DOUBLE) AS min, CAST(MAX({m}) AS DOUBLE) AS max,"
    f" AVG({m}) AS avg, VAR_SAMP({m}) AS var FROM tiers GROUP BY {m}_ntile"
    for m in report.DECILE_METRICS
)

METRIC_MOMENTS_SQL = _TIERS + " SELECT " + ", ".join(
    f"AVG({col}) AS avg_{short}, VAR_SAMP({col}) AS var_{short}" for short, col in report.MOMENT_METRICS
) + " FROM tiers"


def _profile_sql(group: str) -> str:
    stats = ", ".join(
        f"AVG({c}) AS avg_{s}, CAST(MIN({c}) AS DOUBLE) AS min_{s}, CAST(MAX({c}) AS DOUBLE) AS max_{s}"
        for s, c in report.PROFILE_METRICS
    )
    return _TIERS + f" SELECT {group}, COUNT(domainname) AS count, {stats} FROM tiers GROUP BY {group}"


GROUP_PROFILE_SQL = _profile_sql("risk_group")
SEGMENT_PROFILE_SQL = _profile_sql("segment")

BOX_STATS_SQL = _TIERS + f"""
, long AS ({_long_sql("tiers", report.BOX_METRICS, "risk_group")})
SELECT risk_group, metric, MIN(value) AS min, QUANTILE_CONT(value, 0.25) AS q1, QUANTILE_CONT(value, 0.5) AS median,
       QUANTILE_CONT(value, 0.75) AS q3, MAX(value) AS max
FROM long GROUP BY risk_group, metric"""

METRIC_DISTRIBUTION_SQL = _TIERS + f"""
, long AS ({_long_sql("tiers", report.SWARM_METRICS, "segment, risk_group")}),
vals AS (SELECT * FROM long WHERE value IS NOT NULL),
ranges AS (SELECT metric, MIN(value) AS lo, MAX(value) AS hi FROM vals GROUP BY metric)
SELECT v.metric, v.segment, v.risk_group,
       CAST(CASE WHEN r.hi = r.lo THEN 0 ELSE LEAST(FLOOR((v.value - r.lo) / (r.hi - r.lo) * 20), 19) END AS INTEGER) AS bin,
       COUNT(*) AS n
FROM vals v JOIN ranges r ON v.metric = r.metric
GROUP BY 1, 2, 3, 4"""

TIER_AUDIENCE_SIZES_SQL = with_ctes(tier_ctes(_M, _T), audience_ctes([_M])) + f"""
SELECT t.risk_group, t.segment, COUNT(DISTINCT a.id) AS visitors, COUNT(DISTINCT t.domainname) AS domains,
       '{_M}' AS month
FROM (SELECT DISTINCT risk_group, domainname, segment FROM tiers) t
LEFT JOIN (SELECT * FROM audience WHERE id IS NOT NULL) a ON a.domainname = t.domainname AND a.segment = t.segment
GROUP BY t.risk_group, t.segment"""


def _tier_stability_sql(months: tuple[str, ...]) -> str:
    ctes = [tier_ctes(m, previous_month_key(m), f"tiers_{m}") for m in months]
    union = " UNION ALL ".join(f"SELECT DISTINCT month, domainname, risk_group FROM tiers_{m}" for m in months)
    pairs = ", ".join(f"('{m}', '{next_month_key(m)}')" for m in months if next_month_key(m) in months)
    return with_ctes(*ctes) + f"""
, all_tiers AS ({union}),
pairs AS (SELECT * FROM (VALUES {pairs}) AS p(month_from, month_to))
SELECT p.month_from, p.month_to, a.risk_group AS tier, COUNT(DISTINCT a.domainname) AS websites,
       COUNT(DISTINCT b.domainname) AS kept,
       COUNT(DISTINCT b.domainname) / COUNT(DISTINCT a.domainname) AS share
FROM pairs p JOIN all_tiers a ON a.month = p.month_from
LEFT JOIN all_tiers b ON b.month = p.month_to AND b.domainname = a.domainname AND b.risk_group = a.risk_group
GROUP BY p.month_from, p.month_to, a.risk_group"""


TIER_STABILITY_SQL = _tier_stability_sql(("202502", "202503", "202504", "202505", "202506"))

TIER_LIFT_SQL = with_ctes(tier_ctes(_M, _T), audience_ctes([_M]), visitor_totals_cte([_M])) + f"""
, members AS (
  SELECT DISTINCT t.risk_group, a.id
  FROM audience a JOIN (SELECT DISTINCT risk_group, domainname, segment FROM tiers) t
    ON a.domainname = t.domainname AND a.segment = t.segment
  WHERE a.id IS NOT NULL
),
sums AS (
  SELECT m.risk_group, COUNT(*) AS visitors, CAST(SUM(v.sent_all_prod) AS BIGINT) AS sent,
         CAST(SUM(v.clicked_all_prod) AS BIGINT) AS clicked, CAST(SUM(v.filledform_all_prod) AS BIGINT) AS filledform
  FROM members m LEFT JOIN visitor_totals v ON m.id = v.id
  GROUP BY m.risk_group
),
rated AS (
  SELECT *, CASE WHEN clicked > 0 THEN clicked / NULLIF(sent, 0) ELSE 0 END AS ctr,
         CASE WHEN filledform > 0 THEN filledform / NULLIF(clicked, 0) ELSE 0 END AS cvr,
         CASE WHEN filledform > 0 THEN filledform / NULLIF(sent, 0) * 10000 ELSE 0 END AS lead10k
  FROM sums
),
base_sums AS (
  SELECT CAST(SUM(sent) AS BIGINT) AS sent, CAST(SUM(clicked) AS BIGINT) AS clicked,
         CAST(SUM(filledform) AS BIGINT) AS filledform
  FROM campaign_responses WHERE month = '{_M}' AND campaign_type IS NOT NULL AND campaign_type <> 'retarget'
),
base AS (
  SELECT CASE WHEN clicked > 0 THEN clicked / NULLIF(sent, 0) ELSE 0 END AS ctr,
         CASE WHEN filledform > 0 THEN filledform / NULLIF(clicked, 0) ELSE 0 END AS cvr,
         CASE WHEN filledform > 0 THEN filledform / NULLIF(sent, 0) * 10000 ELSE 0 END AS lead10k
  FROM base_sums
)
SELECT r.risk_group, r.visitors, r.sent, r.clicked, r.filledform, r.ctr, r.cvr, r.lead10k,
       r.ctr / NULLIF(b.ctr, 0) AS ctr_lift, r.cvr / NULLIF(b.cvr, 0) AS cvr_lift,
       r.lead10k / NULLIF(b.lead10k, 0) AS lead10k_lift, '{_M}' AS month
FROM rated r, base b"""
