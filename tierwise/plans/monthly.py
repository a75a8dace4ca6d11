"""The monthly job: audience, back-test, sizing, tiering and validation.

Each stage is a DataFrame-to-DataFrame function; :func:`monthly_segmentation_run`
chains them for one run month, storing every stage as that month's partition of
its dataset and handing the stored rows (not the lineage) to the next stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tierwise.config import RULE_KINDS, Bounds, RunConfig
from tierwise.functions.columns import previous_month_key
from tierwise.operators.audience import AUDIENCE_COLS, AudienceSources, audience_by_rules, kind_hits
from tierwise.operators.backtest import backtest_domains
from tierwise.operators.rules import prepare_rules
from tierwise.operators.sizing import size_domains, size_domains_by_previous_month
from tierwise.operators.tiering import tier_domains
from tierwise.schemas import AUDIENCE, CAMPAIGN_RESPONSES, DOMAIN_TRAFFIC, require_columns
from tierwise.session import checkpoint_root, describe_jobs
from tierwise.sources.changes import stored_files
from tierwise.sources.datasets import StageStore, export_csv, scan_staged, write_month, write_month_counted
from tierwise.sources.tables import Tables

_MARKER = StructType(
    [StructField("kind", StringType()), StructField("month", StringType()), StructField("rows", LongType()), StructField("inputs", StringType())]
)
# Source tables that each rule kind reads.
KIND_SOURCES = {"gws": ("labelled_visits",), "kw": ("domain_catalog", "domain_visits"), "ws": ("domain_visits",), "sh": ("host_visits",)}


def _months(months: str | Sequence[str]) -> list[str]:
    return [months] if isinstance(months, str) else list(months)


def build_audience(
    sources: AudienceSources, rules: DataFrame, months: str | Sequence[str], bounds: Bounds = Bounds()
) -> DataFrame:
    """Audience of the months from their rules; an unknown rule kind raises first."""
    months = _months(months)
    return audience_by_rules(sources, prepare_rules(rules, months, bounds), months, bounds)


# ------------------------------------------------------------------ staged build


def staged_kind_path(store: StageStore, kind: str, month: str) -> str:
    return f"{store.staging}/{kind}/month={month}"


def _marker_path(store: StageStore, kind: str, month: str) -> str:
    return f"{store.staging}/committed/{kind}/month={month}"


def _committed(spark: SparkSession, path: str, inputs: str) -> bool:
    return not scan_staged(spark, [path], _MARKER).where(F.col("inputs") == inputs).isEmpty()


def _inputs(sources: AudienceSources, rules: DataFrame, kind: str, month: str) -> str:
    """A mark of what a kind is built from: its rules and the files of the month's
    source rows. Only sources that aren't read from files are hashed row by row."""
    marks = [_row_mark(rules)]
    for name in KIND_SOURCES[kind]:
        rows = getattr(sources, name).where(F.col("month") == month)
        files = stored_files(rows)
        marks.append(_row_mark(rows) if files is None else sha256("\n".join(sorted(files)).encode()).hexdigest())
    return " ".join(marks)


def _row_mark(rows: DataFrame) -> str:
    """Row count and summed row hashes, in any order."""
    count, hashes = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)"))).first()
    return f"{count}:{hashes or 0}"


def stage_audience_kinds(
    spark: SparkSession,
    sources: AudienceSources,
    rules: DataFrame,
    month: str,
    store: StageStore,
    kinds: Sequence[str] = tuple(RULE_KINDS),
    bounds: Bounds = Bounds(),
) -> list[str]:
    """Write each rule kind's distinct audience rows of ``month`` to its staging folder.

    A kind is reused if its commit marker names the same inputs: rules and source
    files as they are now. Any other staged output (missing, left partial by a
    stopped run, or built before late visits or changed rules) is rewritten from
    scratch. The marker is written only after the kind's rows are committed.
    """
    ruleset = prepare_rules(rules, month, bounds)
    paths = []
    for kind in kinds:
        path = staged_kind_path(store, kind, month)
        marker = _marker_path(store, kind, month)
        inputs = _inputs(sources, ruleset.rules(kind), kind, month)
        if not _committed(spark, marker, inputs):
            rows = kind_hits(sources, ruleset, kind, [month], bounds).select(*AUDIENCE_COLS).distinct()
            rows.write.format(store.fmt).mode("overwrite").save(path)
            count = spark.read.format(store.fmt).schema(AUDIENCE).load(path).count()
            spark.createDataFrame([(kind, month, count, inputs)], _MARKER).coalesce(1).write.mode("overwrite").format(
                store.fmt
            ).save(marker)
        paths.append(path)
    return paths


def resume_audience_build(
    spark: SparkSession,
    sources: AudienceSources,
    rules: DataFrame,
    month: str,
    store: StageStore,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Build ``month``'s audience through per-kind staging, resuming what a stopped
    run already committed, then merge into the audience dataset (month only)."""
    paths = stage_audience_kinds(spark, sources, rules, month, store, bounds=bounds)
    merged = scan_staged(spark, paths, AUDIENCE, store.fmt).distinct()
    return write_month(merged, store.audience, month, store.fmt)


# ------------------------------------------------------------------ whole runs


def monthly_segmentation_run(
    tables: Tables,
    month: str,
    store: StageStore,
    traffic_month: str | None = None,
    config: RunConfig = RunConfig(),
    method: str = "auto",
) -> DataFrame:
    """Run every stage for ``month`` and return the stored tier rows (see
    :func:`monthly_run_counted`)."""
    return monthly_run_counted(tables, month, store, traffic_month, config, method)[0]


def monthly_run_counted(
    tables: Tables,
    month: str,
    store: StageStore,
    traffic_month: str | None = None,
    config: RunConfig = RunConfig(),
    method: str = "auto",
    export: bool = True,
) -> tuple[DataFrame, int]:
    """Run every stage for ``month``; return the stored tier rows and their count.

    Traffic comes from ``traffic_month`` (default: the month before). Each
    stage's rows replace only month ``month`` of its dataset, and the next stage
    reads them back from storage, so a rerun gives the same stored data and a
    lost executor never forces an earlier stage to rerun. Tier rows are also
    exported as one CSV file with a header (unless ``export`` is false).
    """
    traffic_month = traffic_month or previous_month_key(month)
    tables = tables.scoped([month, traffic_month])
    sources = AudienceSources.from_tables(tables)
    campaign = require_columns(tables.table("campaign_responses"), CAMPAIGN_RESPONSES)
    traffic = require_columns(tables.table("domain_traffic"), DOMAIN_TRAFFIC)

    spark = campaign.sparkSession
    describe_jobs(spark, f"tierwise {month}: audience")
    audience = build_audience(sources, tables.table("segment_rules"), month, config.bounds)
    audience = write_month(audience, store.audience, month, store.fmt)
    describe_jobs(spark, f"tierwise {month}: back-test")
    backtest = backtest_domains(audience, campaign, month, config.cohorts, config.campaign_filter)
    backtest = write_month(backtest, store.backtest, month, store.fmt)
    describe_jobs(spark, f"tierwise {month}: sizing with traffic of {traffic_month}")
    sized = size_domains(backtest, traffic, month, traffic_month, config.limits)
    sized, sized_rows = write_month_counted(sized, store.sized, month, store.fmt)
    describe_jobs(spark, f"tierwise {month}: tiers")
    tiers = tier_domains(sized, config.tier_rules, config.bounds, method, sized_rows)
    tiers, tier_rows = write_month_counted(tiers, store.tiers, month, store.fmt)
    if export:
        describe_jobs(spark, f"tierwise {month}: tier export")
        # Stored rows need no shuffle to end up in one file: one task reads and writes them.
        export_csv(tiers.coalesce(1), store.tiers_csv)
    describe_jobs(spark, None)
    return tiers, tier_rows


def backfill_audience(
    tables: Tables, months: Sequence[str], store: StageStore, bounds: Bounds = Bounds()
) -> DataFrame:
    """Build every month of a range with its own rules in one plan and store each
    month's partition; months outside the range are untouched."""
    months = _months(months)
    tables = tables.scoped(months)
    audience = build_audience(AudienceSources.from_tables(tables), tables.table("segment_rules"), months, bounds)
    return write_month(audience, store.audience, months, store.fmt)


def backtest_months(tables: Tables, months: Sequence[str], config: RunConfig = RunConfig()) -> DataFrame:
    """Back-test several months in one plan; each month uses only its own rules,
    audience and campaign rows (the month is a key of every join and group)."""
    months = _months(months)
    tables = tables.scoped(months)
    sources = AudienceSources.from_tables(tables)
    audience = build_audience(sources, tables.table("segment_rules"), months, config.bounds)
    campaign = tables.table("campaign_responses")
    return backtest_domains(audience, campaign, months, config.cohorts, config.campaign_filter)


def tier_month(tables: Tables, month: str, traffic_month: str | None = None, config: RunConfig = RunConfig()) -> tuple[DataFrame, DataFrame]:
    """Sized and tier rows of ``month`` for a report, without storing the stages.

    Only these two small results are checkpointed, so a report may read them
    several times without visiting the raw tables again.
    """
    traffic_month = traffic_month or previous_month_key(month)
    tables = tables.scoped([month, traffic_month])
    backtest = backtest_months(tables, month, config)
    traffic = require_columns(tables.table("domain_traffic"), DOMAIN_TRAFFIC)
    checkpoint_root(backtest.sparkSession)
    sized = size_domains(backtest, traffic, month, traffic_month, config.limits).checkpoint()
    return sized, tier_domains(sized, config.tier_rules, config.bounds).checkpoint()


def tier_months(tables: Tables, months: Sequence[str], config: RunConfig = RunConfig()) -> DataFrame:
    """Tier rows of several run months from one plan over the raw tables.

    Each month uses its own rules, audience and campaign rows and the previous
    month's traffic; deciles are ranked within each month. The sized rows are
    checkpointed once, so counting them for the ranking plan does not rerun the
    upstream stages.
    """
    months = _months(months)
    tables = tables.scoped([*months, *[previous_month_key(m) for m in months]])
    backtest = backtest_months(tables, months, config)
    traffic = require_columns(tables.table("domain_traffic"), DOMAIN_TRAFFIC)
    checkpoint_root(backtest.sparkSession)
    sized = size_domains_by_previous_month(backtest, traffic, config.limits).checkpoint(eager=True)
    return tier_domains(sized, config.tier_rules, config.bounds)


__all__ = [
    "backfill_audience",
    "backtest_months",
    "build_audience",
    "monthly_segmentation_run",
    "resume_audience_build",
    "stage_audience_kinds",
    "tier_month",
    "tier_months",
]


