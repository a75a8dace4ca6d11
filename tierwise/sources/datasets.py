"""Stage datasets: month-partitioned storage, lineage-cutting hand-offs and exports.

Stages hand their results to each other through storage, one ``month=yyyyMM``
partition per run. :func:`write_month` replaces only the months it writes, in
one pass over its input: rows of any other month abort the write before the
commit, and an empty input leaves storage alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierwise.schemas import RAW_TABLES, STAGES, check_schema


def _months(months: str | Sequence[str]) -> list[str]:
    return [months] if isinstance(months, str) else list(months)


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def scan_dataset_month(
    spark: SparkSession,
    path: str,
    months: str | Sequence[str],
    schema: StructType,
    fmt: str = "parquet",
    missing_ok: bool = False,
) -> DataFrame:
    """Read the given months of a month-partitioned dataset.

    Only the listed months' folders are opened (a glob under the dataset root),
    so reading one month of a long history lists that month's files, not every
    file of the dataset. The declared schema keeps ``month`` a string (partition
    discovery would turn ``202505`` into a number). Months never written read as
    no rows; with ``missing_ok`` so does a dataset never written at all.
    """
    months = _months(months)
    if not months:
        return _empty(spark, schema)
    folders = f"{path}/month={months[0]}" if len(months) == 1 else f"{path}/month={{{','.join(months)}}}"
    try:
        df = spark.read.format(fmt).schema(schema).option("basePath", path).load(folders)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        if not missing_ok:
            spark.read.format(fmt).schema(schema).load(path)
        return _empty(spark, schema)
    return df.where(F.col("month").isin(months)).select(*schema.fieldNames())


def write_read(df: DataFrame, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Overwrite the dataset at ``path`` with ``df`` and return it read back; ``options``
    go to the writer.

    The returned frame starts from storage, so later stages do not recompute
    ``df`` and a lost executor costs a re-read, not a rerun of the stage.
    """
    df.write.format(fmt).options(**options).mode("overwrite").save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path).select(*df.columns)


def only_months(df: DataFrame, months: str | Sequence[str], target: str) -> DataFrame:
    """``df``, which fails when it is computed if a row is not of ``months``."""
    months = _months(months)
    message = F.concat(
        F.lit("row of month "), F.coalesce(F.col("month"), F.lit("NULL")), F.lit(f" written as month {months} to {target}")
    )
    return df.withColumn("month", F.when(F.col("month").isin(months), F.col("month")).otherwise(F.raise_error(message)))


def write_month(
    df: DataFrame,
    path: str,
    months: str | Sequence[str],
    fmt: str = "parquet",
) -> DataFrame:
    """Store ``df`` as the given months of a month-partitioned dataset (see
    :func:`write_month_counted`) and return the stored rows."""
    return write_month_counted(df, path, months, fmt)[0]


def write_month_counted(
    df: DataFrame,
    path: str,
    months: str | Sequence[str],
    fmt: str = "parquet",
) -> tuple[DataFrame, int]:
    """Store ``df`` as the given months of a month-partitioned dataset.

    Only the partitions of months present in ``df`` are replaced (dynamic
    partition overwrite); other months stay as they are. A row whose month is
    not one of ``months`` fails the job before its commit. With no rows, storage
    is left unchanged and an empty frame is returned; otherwise the months that
    had rows are returned as read back from storage, with the number of rows
    written (both observed during the write, not by another pass). Several months
    are first balanced by month, so a month gets a few files, not one per task.
    """
    months = _months(months)
    spark = df.sparkSession
    checked = only_months(df, months, path)
    if len(months) > 1:
        checked = checked.hint("rebalance", F.col("month"))
    written = Observation()
    (
        checked.observe(written, F.count(F.lit(1)).alias("rows"), F.collect_set("month").alias("months"))
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .save(path)
    )
    rows = int(written.get["rows"])
    if rows == 0:
        return _empty(spark, df.schema), 0
    return scan_dataset_month(spark, path, sorted(written.get["months"]), df.schema, fmt), rows


def scan_staged(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    fmt: str = "parquet",
) -> DataFrame:
    """Read whichever of ``paths`` exist as one table, skipping missing ones.

    Only a missing path is skipped; any other read error propagates. With no
    path present the result is an empty frame of ``schema``.
    """
    frames = []
    for path in paths:
        try:
            frames.append(spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames()))
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
    if not frames:
        return _empty(spark, schema)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


# Keep cell text exactly as stored: Spark trims CSV values by default.
_CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a CSV export with a header line.

    With ``single_file`` the rows are gathered into one data file by a final
    shuffle, so the stages before it keep their parallelism.
    """
    out = df.repartition(1) if single_file else df
    out.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export back with its declared column types.

    The export writes a null as an empty field and an empty string as ``""``.
    A null marker that never occurs in text keeps the two apart on the way back.
    Text may hold line breaks, so quoted cells are read across lines.
    """
    return spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine="true").option("nullValue", "\u0000").csv(path)


def ingest_table(
    spark: SparkSession,
    source_path: str,
    name: str,
    target_path: str,
    source_fmt: str = "parquet",
    fmt: str = "parquet",
) -> DataFrame:
    """Load a raw table with its declared schema and store it partitioned by month.

    The stored schema is checked first, so a missing or retyped column fails the
    run before anything is written. Rows pass unchanged. Only the months present
    in the input are replaced; the stored rows of those months are returned.
    """
    declared = RAW_TABLES[name]
    check_schema(spark.read.format(source_fmt).load(source_path).schema, declared, name)
    rows = spark.read.format(source_fmt).schema(declared).load(source_path).hint("rebalance", F.col("month"))
    seen = Observation()
    (
        rows.observe(seen, F.collect_set("month").alias("months"))
        .write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .save(target_path)
    )
    months = seen.get["months"] or []
    if not months:
        return _empty(spark, declared)
    return scan_dataset_month(spark, target_path, sorted(months), declared, fmt)


@dataclass(frozen=True)
class StageStore:
    """Locations of the stage datasets of the monthly job under one root."""

    root: str
    fmt: str = "parquet"

    def read(self, spark: SparkSession, stage: str, months: str | Sequence[str]) -> DataFrame:
        """Stored rows of the given months of a stage (``audience``, ``backtest``, ``sized``, ``tiers``)."""
        return scan_dataset_month(spark, getattr(self, stage), months, STAGES[stage], self.fmt)

    @property
    def audience(self) -> str:
        return f"{self.root}/audience"

    @property
    def totals(self) -> str:
        return f"{self.root}/totals"

    @property
    def backtest(self) -> str:
        return f"{self.root}/backtest"

    @property
    def sized(self) -> str:
        return f"{self.root}/sized"

    @property
    def tiers(self) -> str:
        return f"{self.root}/tiers"

    @property
    def support(self) -> str:
        """Which rule selects which audience row."""
        return f"{self.root}/support"

    @property
    def support_inputs(self) -> str:
        """The rules and source files behind :attr:`support`."""
        return f"{self.root}/support_inputs"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"

    @property
    def tiers_csv(self) -> str:
        return f"{self.root}/export/tiers_csv"
