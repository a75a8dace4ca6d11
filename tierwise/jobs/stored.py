"""Jobs on stages that are stored as named catalog tables."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierwise.functions.columns import previous_month_key
from tierwise.jobs.pipeline_sql import tier_ctes, with_ctes
from tierwise.operators import report
from tierwise.plans.monthly import tier_months
from tierwise.plans.staged import run_stages
from tierwise.schemas import STAGES
from tierwise.sources.stage_tables import StageTables
from tierwise.sources.tables import TableSet


def _new_tables() -> StageTables:
    """Stage tables under names that nothing else uses."""
    run = uuid.uuid4().hex[:12]
    return StageTables({stage: f"tierwise_{run}_{stage}" for stage in STAGES})


def staged_table_run(
    spark: SparkSession, data_dir: str, months: Sequence[str] = ("202504", "202505"), stages: StageTables | None = None
) -> DataFrame:
    """Run the monthly stages one by one through named tables and return all stored tiers."""
    stages = stages or _new_tables()
    run_stages(TableSet(spark, data_dir), stages, months)
    return stages.read(spark, "tiers")


def stored_tier_report(
    spark: SparkSession, data_dir: str, months: Sequence[str] = ("202504", "202505", "202506"), stages: StageTables | None = None
) -> DataFrame:
    """Metric statistics of stored tiers per month, overall and by decile, tier and segment.

    Without ``stages`` the months are tiered and stored first; with it the report reads
    what earlier runs stored and nothing else.
    """
    if stages is None:
        stages = _new_tables()
        stages.write("tiers", tier_months(TableSet(spark, data_dir), months), months)
    return report.metric_statistics(stages.read(spark, "tiers", months))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the jobs above return for their default arguments.


def _all_tiers(months: Sequence[str]) -> str:
    ctes = [tier_ctes(m, previous_month_key(m), f"tiers_{m}") for m in months]
    return with_ctes(*ctes) + ", stored AS (" + " UNION ALL ".join(f"SELECT * FROM tiers_{m}" for m in months) + ")"


STAGED_TABLE_RUN_SQL = _all_tiers(("202504", "202505")) + " SELECT * FROM stored"

_GROUPINGS = {"all": "'all'", "decile": "CAST({m}_ntile AS VARCHAR)", "tier": "risk_group", "segment": "segment"}
STORED_TIER_REPORT_SQL = _all_tiers(("202504", "202505", "202506")) + ", long AS (" + " UNION ALL ".join(
    f"SELECT month, '{m}' AS metric, '{name}' AS grouping, {value.format(m=m)} AS group_value, CAST({m} AS DOUBLE) AS value FROM stored"
    for m in report.DECILE_METRICS
    for name, value in _GROUPINGS.items()
) + """)
SELECT month, metric, grouping, group_value, COUNT(*) AS count, AVG(value) AS avg, VAR_SAMP(value) AS var, MIN(value) AS min,
       QUANTILE_CONT(value, 0.25) AS q25, QUANTILE_CONT(value, 0.5) AS q50, QUANTILE_CONT(value, 0.75) AS q75, MAX(value) AS max
FROM long GROUP BY ALL"""
