"""Reference SQL of the monthly job, written independently of the DataFrame code.

The builders return common table expressions over the raw tables (registered
as views under their own names), in a dialect DuckDB runs. The tests compare
every job with the statement built here for its default arguments: the rules,
cohorts, limits and tiers stated once more in plain SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

# Free offers of the default run, as an SQL list.
FREE_SQL = "('term_life_free', 'whole_life_free')"
COUNTER_NAMES = ("sent", "clicked", "filledform")
COHORTS = ("all", "paid", "free")


def months_sql(months: Sequence[str]) -> str:
    return "(" + ", ".join(f"'{m}'" for m in months) + ")"


def audience_ctes(months: Sequence[str], name: str = "audience") -> str:
    """``{name}``: distinct (id, segment, domainname, month) selected by the months' rules."""
    ms = months_sql(months)
    return f"""
{name}_rules AS (
  SELECT DISTINCT kind, text, segment, month FROM segment_rules WHERE month IN {ms}
),
{name}_kw AS (
  SELECT DISTINCT c.domainname, r.segment, c.month
  FROM domain_catalog c JOIN {name}_rules r
    ON r.kind = 'kw' AND c.month = r.month AND contains(c.domainname, r.text)
),
{name} AS (
  SELECT v.id, r.segment, v.domainname[1] AS domainname, v.month
  FROM labelled_visits v JOIN {name}_rules r
    ON r.kind = 'gws' AND v.month = r.month AND v.label LIKE '%' || r.text || '%'
  UNION
  SELECT v.id, k.segment, v.domainname, v.month
  FROM domain_visits v JOIN {name}_kw k ON v.domainname = k.domainname AND v.month = k.month
  UNION
  SELECT v.id, r.segment, v.domainname, v.month
  FROM domain_visits v JOIN {name}_rules r
    ON r.kind = 'ws' AND v.month = r.month AND v.domainname = r.text
  UNION
  SELECT v.id, r.segment, v.server_hostname AS domainname, v.month
  FROM host_visits v JOIN {name}_rules r
    ON r.kind = 'sh' AND v.month = r.month AND v.server_hostname = r.text
)"""


def _cohort_case(cohort: str, counter: str, free_sql: str = FREE_SQL) -> str:
    if cohort == "all":
        return counter
    if cohort == "paid":
        return f"CASE WHEN product IS NOT NULL AND product NOT IN {free_sql} THEN {counter} END"
    return f"CASE WHEN product IN {free_sql} THEN {counter} END"


def rate_columns(cohort: str, prefix: str = "") -> str:
    s, c, f = (f"{prefix}{x}_{cohort}_prod" for x in COUNTER_NAMES)
    return (
        f"CASE WHEN {c} > 0 THEN {c} / NULLIF({s}, 0) ELSE 0 END AS ctr_{cohort}_prod, "
        f"CASE WHEN {f} > 0 THEN {f} / NULLIF({c}, 0) ELSE 0 END AS cvr_{cohort}_prod, "
        f"CASE WHEN {f} > 0 THEN {f} / NULLIF({s}, 0) * 10000 ELSE 0 END AS lead10k_{cohort}_prod"
    )


def kept_campaign_cte(months: Sequence[str], name: str = "kept") -> str:
    return f"""
{name} AS (
  SELECT * FROM campaign_responses
  WHERE month IN {months_sql(months)} AND campaign_type IS NOT NULL AND campaign_type <> 'retarget'
)"""


def visitor_totals_cte(months: Sequence[str], name: str = "visitor_totals", free_sql: str = FREE_SQL) -> str:
    sums = ", ".join(
        f"CAST(SUM({_cohort_case(c, x, free_sql)}) AS BIGINT) AS {x}_{c}_prod" for c in COHORTS for x in COUNTER_NAMES
    )
    return kept_campaign_cte(months, f"{name}_kept") + f""",
{name} AS (
  SELECT month, id, {sums}
  FROM {name}_kept WHERE id IS NOT NULL GROUP BY month, id
)"""


def funnel_select(source: str) -> str:
    cols = []
    for c in COHORTS:
        cols += [f"{x}_{c}_prod" for x in COUNTER_NAMES]
        cols.append(rate_columns(c))
    return f"SELECT domainname, segment, {', '.join(cols)}, month FROM {source}"


def pair_sums_cte(audience: str, totals: str, name: str = "pair_sums") -> str:
    sums = ", ".join(f"CAST(SUM(t.{x}_{c}_prod) AS BIGINT) AS {x}_{c}_prod" for c in COHORTS for x in COUNTER_NAMES)
    return f"""
{name} AS (
  SELECT a.month, a.domainname, a.segment, {sums}
  FROM {audience} a LEFT JOIN {totals} t ON a.id = t.id AND a.month = t.month
  WHERE a.domainname IS NOT NULL AND a.segment IS NOT NULL
  GROUP BY a.month, a.domainname, a.segment
)"""


def backtest_ctes(months: Sequence[str], name: str = "backtest", free_sql: str = FREE_SQL) -> str:
    """``{name}``: one row per website with a lead, smallest segment kept."""
    return (
        audience_ctes(months, f"{name}_audience")
        + ","
        + visitor_totals_cte(months, f"{name}_totals", free_sql)
        + ","
        + pair_sums_cte(f"{name}_audience", f"{name}_totals", f"{name}_sums")
        + f""",
{name}_rates AS ({funnel_select(f"{name}_sums")}),
{name} AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY month, domainname ORDER BY segment) AS rn
    FROM {name}_rates WHERE filledform_all_prod > 0
  ) WHERE rn = 1
)"""
    )


def sized_ctes(month: str, traffic_month: str, name: str = "sized", free_sql: str = FREE_SQL) -> str:
    return (
        backtest_ctes([month], f"{name}_backtest", free_sql)
        + f""",
{name}_hits AS (
  SELECT DISTINCT domainname, session_hit_cnt FROM domain_traffic
  WHERE month = '{traffic_month}' AND session_hit_cnt > 0
),
{name}_all AS (
  SELECT b.domainname, b.segment, b.sent_all_prod, b.clicked_all_prod, b.filledform_all_prod,
         b.ctr_all_prod, b.cvr_all_prod, b.lead10k_all_prod, b.lead10k_paid_prod,
         h.session_hit_cnt, h.session_hit_cnt / 30 / 12 / 60 / 60 AS tps, b.month
  FROM {name}_backtest b JOIN {name}_hits h ON b.domainname = h.domainname
),
{name} AS (
  SELECT * FROM {name}_all
  WHERE tps BETWEEN 0.04 AND 55 AND lead10k_all_prod <= 10 AND cvr_all_prod <= 0.2
)"""
    )


def _ntile(metric: str) -> str:
    return (
        f"CAST(ntile(10) OVER (ORDER BY {metric} ASC NULLS FIRST, domainname ASC, session_hit_cnt ASC) AS INTEGER)"
        f" AS {metric}_ntile"
    )


TIER_METRIC_NAMES = ("filledform_all_prod", "ctr_all_prod", "cvr_all_prod", "lead10k_all_prod", "tps")


def tier_ctes(month: str, traffic_month: str, name: str = "tiers", free_sql: str = FREE_SQL) -> str:
    deciles = ", ".join(_ntile(m) for m in TIER_METRIC_NAMES)
    return (
        sized_ctes(month, traffic_month, f"{name}_sized", free_sql)
        + f""",
{name}_deciles AS (SELECT *, {deciles} FROM {name}_sized),
{name} AS (
  SELECT CASE
           WHEN filledform_all_prod_ntile >= 8
                AND (ctr_all_prod_ntile >= 7 OR cvr_all_prod_ntile >= 6 OR tps_ntile >= 8)
                AND lead10k_all_prod_ntile >= 6 THEN '1.high'
           WHEN filledform_all_prod_ntile >= 6
                AND (ctr_all_prod_ntile >= 5 OR cvr_all_prod_ntile >= 4 OR tps_ntile >= 4)
                AND lead10k_all_prod_ntile >= 6 THEN '2.mid'
           ELSE '3.low' END AS risk_group,
         domainname, segment, sent_all_prod, clicked_all_prod, filledform_all_prod,
         ctr_all_prod, cvr_all_prod, lead10k_all_prod, tps,
         filledform_all_prod_ntile, ctr_all_prod_ntile, cvr_all_prod_ntile, lead10k_all_prod_ntile, tps_ntile,
         month
  FROM {name}_deciles
)"""
    )


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)
