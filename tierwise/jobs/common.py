"""Shared pieces of the jobs: default months, stores and the staged pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierwise.config import RunConfig
from tierwise.functions.columns import previous_month_key
from tierwise.plans.monthly import monthly_run_counted
from tierwise.session import run_folder
from tierwise.sources.datasets import StageStore, scan_dataset_month
from tierwise.sources.stage_tables import StageTables
from tierwise.sources.tables import TableSet
from tierwise.schemas import AUDIENCE, BACKTEST, SIZED

# Default run month of the jobs; traffic defaults to the month before the run.
RUN_MONTH = "202505"
# Months of the audit jobs that look across the whole loaded range.
AUDIT_MONTHS = ("202501", "202502", "202503", "202504", "202505", "202506")

# A run whose stages are stored in a folder or in catalog tables.
Stored = StageStore | StageTables


def traffic_month_of(month: str, traffic_month: str | None) -> str:
    return traffic_month or previous_month_key(month)


def store_for(spark: SparkSession, purpose: str, store_root: str | None) -> StageStore:
    return StageStore(store_root or run_folder(spark, purpose))


def staged_run(
    spark: SparkSession,
    data_dir: str,
    month: str,
    traffic_month: str | None,
    store: StageStore,
    config: RunConfig = RunConfig(),
    export: bool = False,
) -> dict[str, DataFrame]:
    """Run the monthly job into ``store`` and return every stored stage of ``month``
    (``tier_rows`` holds the number of tier rows)."""
    tiers, tier_rows = monthly_run_counted(
        TableSet(spark, data_dir), month, store, traffic_month_of(month, traffic_month), config, export=export
    )
    return {
        "tier_rows": tier_rows,
        "audience": scan_dataset_month(spark, store.audience, month, AUDIENCE, store.fmt, missing_ok=True),
        "backtest": scan_dataset_month(spark, store.backtest, month, BACKTEST, store.fmt, missing_ok=True),
        "sized": scan_dataset_month(spark, store.sized, month, SIZED, store.fmt, missing_ok=True),
        "tiers": tiers,
    }
