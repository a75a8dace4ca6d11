"""Whole jobs composed from the operators."""

from tierwise.plans.monthly import (
    backfill_audience,
    backtest_months,
    build_audience,
    monthly_segmentation_run,
    resume_audience_build,
    stage_audience_kinds,
)

__all__ = [
    "backfill_audience",
    "backtest_months",
    "build_audience",
    "monthly_segmentation_run",
    "resume_audience_build",
    "stage_audience_kinds",
]
