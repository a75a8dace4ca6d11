"""Readers and writers: raw tables, month-partitioned stage datasets, CSV exports."""

from tierwise.sources.datasets import (
    StageStore,
    export_csv,
    ingest_table,
    scan_dataset_month,
    scan_staged,
    write_month,
    write_read,
)
from tierwise.sources.stage_tables import StageTables
from tierwise.sources.tables import CatalogTables, TableFrames, TableSet, in_months, scan_snapshot, scan_table_month

__all__ = [
    "CatalogTables",
    "StageStore",
    "StageTables",
    "TableFrames",
    "TableSet",
    "export_csv",
    "in_months",
    "ingest_table",
    "scan_dataset_month",
    "scan_snapshot",
    "scan_staged",
    "write_month",
    "write_read",
]
