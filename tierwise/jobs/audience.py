"""Audience jobs: rule loading, selectors, the monthly build, staging and audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import RULE_KINDS, Bounds
from tierwise.functions.columns import next_month_key
from tierwise.jobs.common import AUDIT_MONTHS, RUN_MONTH, store_for
from tierwise.jobs.pipeline_sql import audience_ctes, backtest_ctes, with_ctes
from tierwise.operators import audience as ops
from tierwise.operators import report
from tierwise.operators.backtest import backtest_domains
from tierwise.operators.rules import load_rules, prepare_rules
from tierwise.plans import monthly
from tierwise.schemas import AUDIENCE
from tierwise.session import checkpoint_root
from tierwise.sources.datasets import scan_dataset_month, scan_staged, write_month, write_read
from tierwise.sources.tables import TableSet


def _build(tables: TableSet, months: str | Sequence[str]) -> DataFrame:
    return monthly.build_audience(ops.AudienceSources.from_tables(tables), tables.table("segment_rules"), months)


def load_segment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule list as a typed table with readable kinds; bad rules fail the job."""
    return load_rules(TableSet(spark, data_dir).table("segment_rules"))


def first_listed_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled visit with the first website of its list."""
    return ops.first_listed_domain(TableSet(spark, data_dir).table("labelled_visits"))


def keyword_domains(spark: SparkSession, data_dir: str, keyword: str = "loan", month: str = RUN_MONTH) -> DataFrame:
    """Catalogued websites of a month whose name contains a keyword."""
    return ops.keyword_domains(TableSet(spark, data_dir).table("domain_catalog"), keyword, month).select("domainname")


def audience_by_label(
    spark: SparkSession, data_dir: str, label: str = "insurance", segment: str = "insurance", month: str = RUN_MONTH
) -> DataFrame:
    """Visitors whose visit label matches a pattern, with the visit's first website."""
    return ops.audience_by_label(TableSet(spark, data_dir).table("labelled_visits"), label, segment, month)


def audience_by_keyword(
    spark: SparkSession, data_dir: str, keyword: str = "insur", segment: str = "insurance", month: str = RUN_MONTH
) -> DataFrame:
    """Visitors of catalogued websites whose name contains a keyword."""
    tables = TableSet(spark, data_dir)
    return ops.audience_by_keyword(
        tables.table("domain_catalog"), tables.table("domain_visits"), keyword, segment, month
    )


def audience_by_domain(
    spark: SparkSession,
    data_dir: str,
    domains: Sequence[str] = ("streamhub.example", "quickloan.example"),
    segment: str = "entertainment",
    month: str = RUN_MONTH,
) -> DataFrame:
    """Visitors of an exact list of websites."""
    return ops.audience_by_domain(TableSet(spark, data_dir).table("domain_visits"), list(domains), segment, month)


def audience_by_hostname(
    spark: SparkSession,
    data_dir: str,
    hosts: Sequence[str] = ("www.streamhub.example", "m.safeinsure.example"),
    segment: str = "entertainment",
    month: str = RUN_MONTH,
) -> DataFrame:
    """Visitors of an exact list of server host names; the host is the website."""
    return ops.audience_by_hostname(TableSet(spark, data_dir).table("host_visits"), list(hosts), segment, month)


def build_audience(
    spark: SparkSession, data_dir: str, month: str = RUN_MONTH, store_root: str | None = None
) -> DataFrame:
    """The month's rule-based audience, stored as that month of the audience dataset."""
    store = store_for(spark, "build_audience", store_root)
    return write_month(_build(TableSet(spark, data_dir), month), store.audience, month, store.fmt)


def backfill_audience(
    spark: SparkSession, data_dir: str, months: Sequence[str] = AUDIT_MONTHS, store_root: str | None = None
) -> DataFrame:
    """Rebuild and store the audience of a range of months in one run."""
    store = store_for(spark, "backfill_audience", store_root)
    return monthly.backfill_audience(TableSet(spark, data_dir), months, store)


def resume_audience_build(
    spark: SparkSession, data_dir: str, month: str = RUN_MONTH, store_root: str | None = None
) -> DataFrame:
    """The audience build through per-kind staging; a rerun resumes committed kinds."""
    tables = TableSet(spark, data_dir)
    store = store_for(spark, "resume_audience_build", store_root)
    return monthly.resume_audience_build(
        spark, ops.AudienceSources.from_tables(tables), tables.table("segment_rules"), month, store
    )


def scan_staged_outputs(
    spark: SparkSession,
    data_dir: str,
    month: str = RUN_MONTH,
    kinds: Sequence[str] = ("gws", "ws"),
    store_root: str | None = None,
) -> DataFrame:
    """Stage some rule kinds of a month, then read every kind that exists, skipping the rest."""
    tables = TableSet(spark, data_dir)
    store = store_for(spark, "scan_staged_outputs", store_root)
    monthly.stage_audience_kinds(
        spark, ops.AudienceSources.from_tables(tables), tables.table("segment_rules"), month, store, kinds
    )
    paths = [monthly.staged_kind_path(store, kind, month) for kind in RULE_KINDS]
    return scan_staged(spark, paths, AUDIENCE, store.fmt)


def scan_stage_month(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = ("202504", "202505"),
    stored: Sequence[str] = ("202503", "202504", "202505", "202506"),
    store_root: str | None = None,
) -> DataFrame:
    """Store the audience of ``stored`` months, then read back only ``months``."""
    store = store_for(spark, "scan_stage_month", store_root)
    monthly.backfill_audience(TableSet(spark, data_dir), stored, store)
    return scan_dataset_month(spark, store.audience, months, AUDIENCE, store.fmt)


def write_read_checkpoint(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, store_root: str | None = None) -> DataFrame:
    """Overwrite a dataset with the month's audience and continue from the stored copy."""
    store = store_for(spark, "write_read_checkpoint", store_root)
    return write_read(_build(TableSet(spark, data_dir), month), f"{store.root}/audience_checkpoint", store.fmt)


def write_month_partition(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[str] = ("202504", "202505", "202505"),
    store_root: str | None = None,
) -> DataFrame:
    """Write each month's audience in turn (a repeat replaces, never doubles) and read all back."""
    tables = TableSet(spark, data_dir)
    store = store_for(spark, "write_month_partition", store_root)
    for month in months:
        write_month(_build(tables, month), store.audience, month, store.fmt)
    return scan_dataset_month(spark, store.audience, sorted(set(months)), AUDIENCE, store.fmt)


def rule_hit_counts(spark: SparkSession, data_dir: str, month: str = RUN_MONTH) -> DataFrame:
    """Per rule of the month: audience rows, visitors and websites it selects alone."""
    tables = TableSet(spark, data_dir)
    rules = tables.table("segment_rules")
    ruleset = prepare_rules(rules, month)
    hits = ops.rule_hits(ops.AudienceSources.from_tables(tables), ruleset, [month], Bounds(), tagged=True)
    return report.rule_hit_counts(hits, rules.where(rules.month == month))


def rule_overlap(spark: SparkSession, data_dir: str, month: str = RUN_MONTH) -> DataFrame:
    """Pairs of the month's rules that select shared audience rows, to spot redundant rules."""
    tables = TableSet(spark, data_dir)
    ruleset = prepare_rules(tables.table("segment_rules"), month)
    hits = ops.rule_hits(ops.AudienceSources.from_tables(tables), ruleset, [month], Bounds(), tagged=True)
    return report.rule_overlap(hits)


def rule_yield(spark: SparkSession, data_dir: str, month: str = RUN_MONTH) -> DataFrame:
    """Per rule of the month: back-tested websites it selects and the leads they bring."""
    tables = TableSet(spark, data_dir)
    rules = tables.table("segment_rules")
    ruleset = prepare_rules(rules, month)
    checkpoint_root(spark)
    # Stored once, so that the audience comes from the same scan of the visits.
    hits = ops.rule_hits(ops.AudienceSources.from_tables(tables), ruleset, [month], Bounds(), tagged=True).distinct().checkpoint()
    backtest = backtest_domains(ops.merge_audiences(hits), tables.table("campaign_responses"), month)
    return report.rule_yield(hits, rules.where(rules.month == month), backtest, month)


def rule_drift(spark: SparkSession, data_dir: str, months: Sequence[str] = AUDIT_MONTHS) -> DataFrame:
    """How much each rule's selected audience changes between consecutive months."""
    tables = TableSet(spark, data_dir)
    ruleset = prepare_rules(tables.table("segment_rules"), months)
    hits = ops.rule_hits(ops.AudienceSources.from_tables(tables), ruleset, list(months), Bounds(), tagged=True)
    return report.rule_drift(hits, months)


def audience_preview(spark: SparkSession, data_dir: str, month: str = RUN_MONTH, n: int = 5) -> DataFrame:
    """The first rows of the month's audience in (id, segment, domainname) order."""
    return report.preview(_build(TableSet(spark, data_dir), month), n, ["id", "segment", "domainname"])


def segment_overlap(spark: SparkSession, data_dir: str, month: str = RUN_MONTH) -> DataFrame:
    """Visitors shared by each pair of segments of the month's audience."""
    return report.segment_overlap(_build(TableSet(spark, data_dir), month))


def label_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct visitors per content label and month."""
    return report.label_reach(TableSet(spark, data_dir).table("labelled_visits"))


def audience_counts(spark: SparkSession, data_dir: str, months: Sequence[str] = AUDIT_MONTHS) -> DataFrame:
    """Rows, ids, distinct ids and websites of the audience per month."""
    return report.audience_counts(_build(TableSet(spark, data_dir), months))


def segment_audience_sizes(spark: SparkSession, data_dir: str, months: Sequence[str] = AUDIT_MONTHS) -> DataFrame:
    """Rows, distinct visitors and websites per segment and month."""
    return report.segment_audience_sizes(_build(TableSet(spark, data_dir), months))


def segment_reach_approx(spark: SparkSession, data_dir: str, months: Sequence[str] = AUDIT_MONTHS) -> DataFrame:
    """Estimated distinct visitors per segment and month."""
    return report.segment_reach_approx(_build(TableSet(spark, data_dir), months))


def keyword_reach(spark: SparkSession, data_dir: str, keyword: str = "insur", month: str = RUN_MONTH) -> DataFrame:
    """Estimated catalogued websites with a keyword and their visitors."""
    tables = TableSet(spark, data_dir)
    return report.keyword_reach(tables.table("domain_catalog"), tables.table("domain_visits"), keyword, month)


def keyword_reach_exact(spark: SparkSession, data_dir: str, keyword: str = "insur", month: str = RUN_MONTH) -> DataFrame:
    """Exact catalogued websites with a keyword and their visitors."""
    tables = TableSet(spark, data_dir)
    return report.keyword_reach(
        tables.table("domain_catalog"), tables.table("domain_visits"), keyword, month, exact=True
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return for their default arguments.

_M = RUN_MONTH

LOAD_SEGMENT_RULES_SQL = """
SELECT DISTINCT CASE kind WHEN 'gws' THEN 'label' WHEN 'kw' THEN 'keyword'
                          WHEN 'ws' THEN 'domain' WHEN 'sh' THEN 'hostname' END AS kind,
       text, segment, month
FROM segment_rules"""

FIRST_LISTED_DOMAIN_SQL = "SELECT id, label, domainname[1] AS first_domain, month FROM labelled_visits"

KEYWORD_DOMAINS_SQL = f"""
SELECT DISTINCT domainname FROM domain_catalog WHERE month = '{_M}' AND contains(domainname, 'loan')"""

AUDIENCE_BY_LABEL_SQL = f"""
SELECT DISTINCT id, 'insurance' AS segment, domainname[1] AS domainname, month
FROM labelled_visits WHERE month = '{_M}' AND label LIKE '%insurance%'"""

AUDIENCE_BY_KEYWORD_SQL = f"""
SELECT DISTINCT id, 'insurance' AS segment, domainname, month FROM domain_visits
WHERE month = '{_M}'
  AND domainname IN (SELECT domainname FROM domain_catalog WHERE month = '{_M}' AND contains(domainname, 'insur'))"""

AUDIENCE_BY_DOMAIN_SQL = f"""
SELECT DISTINCT id, 'entertainment' AS segment, domainname, month FROM domain_visits
WHERE month = '{_M}' AND domainname IN ('streamhub.example', 'quickloan.example')"""

AUDIENCE_BY_HOSTNAME_SQL = f"""
SELECT DISTINCT id, 'entertainment' AS segment, server_hostname AS domainname, month FROM host_visits
WHERE month = '{_M}' AND server_hostname IN ('www.streamhub.example', 'm.safeinsure.example')"""

BUILD_AUDIENCE_SQL = with_ctes(audience_ctes([_M])) + " SELECT id, segment, domainname, month FROM audience"

BACKFILL_AUDIENCE_SQL = with_ctes(audience_ctes(list(AUDIT_MONTHS))) + " SELECT id, segment, domainname, month FROM audience"

SCAN_STAGE_MONTH_SQL = with_ctes(audience_ctes(["202504", "202505"])) + " SELECT id, segment, domainname, month FROM audience"

WRITE_MONTH_PARTITION_SQL = SCAN_STAGE_MONTH_SQL

AUDIENCE_COUNTS_SQL = with_ctes(audience_ctes(list(AUDIT_MONTHS))) + """
SELECT month, COUNT(*) AS rows, COUNT(id) AS ids, COUNT(DISTINCT id) AS distinct_ids,
       COUNT(DISTINCT domainname) AS distinct_domains
FROM audience GROUP BY month"""

SEGMENT_AUDIENCE_SIZES_SQL = with_ctes(audience_ctes(list(AUDIT_MONTHS))) + """
SELECT segment, month, COUNT(*) AS rows, COUNT(DISTINCT id) AS visitors, COUNT(DISTINCT domainname) AS domains
FROM audience GROUP BY segment, month"""

AUDIENCE_PREVIEW_SQL = with_ctes(audience_ctes([_M])) + """
SELECT id, segment, domainname, month FROM audience
ORDER BY id ASC NULLS FIRST, segment ASC NULLS FIRST, domainname ASC NULLS FIRST LIMIT 5"""

SEGMENT_OVERLAP_SQL = with_ctes(audience_ctes([_M])) + """
, segs AS (SELECT DISTINCT segment FROM audience WHERE segment IS NOT NULL),
ids AS (SELECT DISTINCT segment, id FROM audience WHERE id IS NOT NULL)
SELECT a.segment AS segment_a, b.segment AS segment_b,
       (SELECT COUNT(*) FROM ids x JOIN ids y ON x.id = y.id
        WHERE x.segment = a.segment AND y.segment = b.segment) AS shared,
       '""" + _M + """' AS month
FROM segs a JOIN segs b ON a.segment < b.segment"""

LABEL_REACH_SQL = """
SELECT label, month, COUNT(*) AS rows, COUNT(DISTINCT id) AS visitors FROM labelled_visits GROUP BY label, month"""

KEYWORD_REACH_EXACT_SQL = f"""
WITH d AS (SELECT DISTINCT domainname FROM domain_catalog WHERE month = '{_M}' AND contains(domainname, 'insur'))
SELECT (SELECT COUNT(*) FROM d) AS domains,
       (SELECT COUNT(DISTINCT id) FROM domain_visits WHERE month = '{_M}' AND domainname IN (SELECT domainname FROM d))
         AS visitors"""

RULE_HIT_COUNTS_SQL = with_ctes(audience_ctes([_M])) + f"""
, hits AS (
  SELECT 'gws' AS kind, r.text, r.segment, v.id, v.domainname[1] AS domainname
  FROM labelled_visits v JOIN audience_rules r
    ON r.kind = 'gws' AND v.month = r.month AND v.label LIKE '%' || r.text || '%'
  UNION
  SELECT 'kw', r.text, r.segment, v.id, v.domainname
  FROM domain_visits v JOIN domain_catalog c ON v.domainname = c.domainname AND v.month = c.month
  JOIN audience_rules r ON r.kind = 'kw' AND c.month = r.month AND contains(c.domainname, r.text)
  UNION
  SELECT 'ws', r.text, r.segment, v.id, v.domainname
  FROM domain_visits v JOIN audience_rules r ON r.kind = 'ws' AND v.month = r.month AND v.domainname = r.text
  UNION
  SELECT 'sh', r.text, r.segment, v.id, v.server_hostname
  FROM host_visits v JOIN audience_rules r ON r.kind = 'sh' AND v.month = r.month AND v.server_hostname = r.text
)
SELECT r.kind, r.text, r.segment,
       CAST(COUNT(h.kind) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT h.id) AS BIGINT) AS visitors,
       CAST(COUNT(DISTINCT h.domainname) AS BIGINT) AS domains
FROM (SELECT DISTINCT kind, text, segment FROM segment_rules WHERE month = '{_M}') r
LEFT JOIN hits h ON h.kind = r.kind AND h.text = r.text AND h.segment = r.segment
GROUP BY r.kind, r.text, r.segment"""

RULE_OVERLAP_SQL = RULE_HIT_COUNTS_SQL[: RULE_HIT_COUNTS_SQL.index("SELECT r.kind, r.text, r.segment,")] + f"""
SELECT a.kind AS kind_a, a.text AS text_a, b.kind AS kind_b, b.text AS text_b, a.segment,
       COUNT(*) AS shared, '{_M}' AS month
FROM hits a JOIN hits b
  ON a.segment = b.segment AND a.id IS NOT DISTINCT FROM b.id AND a.domainname IS NOT DISTINCT FROM b.domainname
 AND (a.kind < b.kind OR (a.kind = b.kind AND a.text < b.text))
GROUP BY a.kind, a.text, b.kind, b.text, a.segment"""

RULE_YIELD_SQL = (
    RULE_HIT_COUNTS_SQL[: RULE_HIT_COUNTS_SQL.index("SELECT r.kind, r.text, r.segment,")].replace(
        "WITH ", "WITH " + backtest_ctes([_M]) + ",", 1
    )
    + f"""
SELECT r.kind, r.text, r.segment, COUNT(b.domainname) AS websites,
       CAST(COALESCE(SUM(b.filledform_all_prod), 0) AS BIGINT) AS leads, '{_M}' AS month
FROM (SELECT DISTINCT kind, text, segment FROM segment_rules WHERE month = '{_M}') r
LEFT JOIN (SELECT DISTINCT kind, text, segment, domainname FROM hits WHERE domainname IS NOT NULL) h
  ON h.kind = r.kind AND h.text = r.text AND h.segment = r.segment
LEFT JOIN backtest b ON b.domainname = h.domainname AND b.segment = h.segment
GROUP BY r.kind, r.text, r.segment"""
)


def _rule_drift_sql(months: tuple[str, ...]) -> str:
    ms = "(" + ", ".join(f"'{m}'" for m in months) + ")"
    pairs = ", ".join(
        f"('{m}', '{n}')" for m, n in ((m, next_month_key(m)) for m in months) if n in months
    )
    return f"""
WITH r AS (SELECT DISTINCT kind, text, segment, month FROM segment_rules WHERE month IN {ms}),
hits AS (
  SELECT r.kind, r.text, r.segment, v.month, v.id, v.domainname[1] AS domainname
  FROM labelled_visits v JOIN r ON r.kind = 'gws' AND v.month = r.month AND v.label LIKE '%' || r.text || '%'
  UNION
  SELECT r.kind, r.text, r.segment, v.month, v.id, v.domainname
  FROM domain_visits v JOIN domain_catalog c ON v.domainname = c.domainname AND v.month = c.month
  JOIN r ON r.kind = 'kw' AND c.month = r.month AND contains(c.domainname, r.text)
  UNION
  SELECT r.kind, r.text, r.segment, v.month, v.id, v.domainname
  FROM domain_visits v JOIN r ON r.kind = 'ws' AND v.month = r.month AND v.domainname = r.text
  UNION
  SELECT r.kind, r.text, r.segment, v.month, v.id, v.server_hostname
  FROM host_visits v JOIN r ON r.kind = 'sh' AND v.month = r.month AND v.server_hostname = r.text
),
pairs AS (SELECT * FROM (VALUES {pairs}) AS p(month_from, month_to)),
sizes AS (SELECT kind, text, segment, month, COUNT(*) AS n FROM hits GROUP BY ALL),
shared AS (
  SELECT a.kind, a.text, a.segment, p.month_from, p.month_to, COUNT(*) AS shared
  FROM pairs p JOIN hits a ON a.month = p.month_from
  JOIN hits b ON b.month = p.month_to AND b.kind = a.kind AND b.text = a.text AND b.segment = a.segment
   AND b.id IS NOT DISTINCT FROM a.id AND b.domainname IS NOT DISTINCT FROM a.domainname
  GROUP BY ALL
),
keys AS (
  SELECT s.kind, s.text, s.segment, p.month_from, p.month_to FROM sizes s JOIN pairs p ON s.month = p.month_from
  UNION
  SELECT s.kind, s.text, s.segment, p.month_from, p.month_to FROM sizes s JOIN pairs p ON s.month = p.month_to
)
SELECT k.kind, k.text, k.segment, k.month_from, k.month_to,
       COALESCE(f.n, 0) AS rows_from, COALESCE(t.n, 0) AS rows_to, COALESCE(sh.shared, 0) AS shared,
       COALESCE(sh.shared, 0) / (COALESCE(f.n, 0) + COALESCE(t.n, 0) - COALESCE(sh.shared, 0)) AS overlap
FROM keys k
LEFT JOIN sizes f ON f.kind = k.kind AND f.text = k.text AND f.segment = k.segment AND f.month = k.month_from
LEFT JOIN sizes t ON t.kind = k.kind AND t.text = k.text AND t.segment = k.segment AND t.month = k.month_to
LEFT JOIN shared sh ON sh.kind = k.kind AND sh.text = k.text AND sh.segment = k.segment
  AND sh.month_from = k.month_from AND sh.month_to = k.month_to"""


RULE_DRIFT_SQL = _rule_drift_sql(AUDIT_MONTHS)
