"""Raw table access with declared schemas.

A :class:`TableSet` names where the raw monthly tables live. Each table is read
with its declared schema after its stored schema is checked, so a missing or
retyped column fails before any work is done, and Spark prunes columns and
pushes month filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierwise.schemas import MODEL_SNAPSHOT, RAW_TABLES, check_schema


def _as_pattern(path: str) -> str:
    # Streaming file sources need a folder or a glob; a one-character class
    # turns a single file into a pattern that matches exactly that file.
    if path.endswith("/") or path[-1] in "*]":
        return path
    return f"{path[:-1]}[{path[-1]}]"


class TableSet:
    """Where the raw tables live: ``{root}/{name}{suffix}`` in format ``fmt``.

    ``suffix`` is ``.parquet`` for one-file-per-table drops and ``""`` for
    folders, such as the month-partitioned ones the ingest jobs write.
    ``partition_columns`` take their declared type from directory names, where
    partition discovery alone would read ``month=202505`` as a number.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        suffix: str = ".parquet",
        fmt: str = "parquet",
        partition_columns: tuple[str, ...] = ("month",),
        months: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self.fmt = fmt
        self.partition_columns = partition_columns
        self.months = tuple(months)

    def scoped(self, months: Sequence[str]) -> TableSet:
        """The same tables, opening only the folders of ``months`` where a table is
        stored as ``month=`` folders (other tables are read whole)."""
        return TableSet(self.spark, self.root, self.suffix, self.fmt, self.partition_columns, tuple(sorted(set(months))))

    def _reader(self, schema: StructType | None = None):
        reader = self.spark.read.format(self.fmt)
        return reader.schema(schema) if schema is not None else reader

    def _load(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Open a table, limited to the scoped month folders when they exist."""
        path = self.path(name)
        # Only folder layouts (no file suffix) can hold month folders.
        if self.months and not self.suffix and "month" in self.partition_columns:
            folders = f"{path}/month={{{','.join(self.months)}}}"
            try:
                return self._reader(schema).option("basePath", path).load(folders)
            except AnalysisException as err:
                if err.getCondition() != "PATH_NOT_FOUND":
                    raise
        return self._reader(schema).load(path)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def schema(self, name: str) -> StructType:
        return RAW_TABLES[name]

    def stored_schema(self, name: str) -> StructType:
        """The schema stored with the data (read from file footers, not rows)."""
        return self.spark.read.format(self.fmt).load(self.path(name)).schema

    def table(self, name: str, validate: bool = True) -> DataFrame:
        """Read a raw table, checking its stored schema against the declared one.

        The stored schema comes from file footers when the table is opened; the
        declared columns are then selected, so any extra stored column is pruned
        from the scan.
        """
        declared = self.schema(name)
        if not validate:
            return self._load(name, declared)
        stored = self._load(name)
        have = {f.name: f.dataType for f in stored.schema.fields}
        retyped = [
            f.name
            for f in declared.fields
            if f.name in self.partition_columns and f.name in have and have[f.name] != f.dataType
        ]
        if not retyped:
            check_schema(stored.schema, declared, name)
            return stored.select(*declared.fieldNames())
        data_only = StructType([f for f in declared.fields if f.name not in retyped])
        check_schema(stored.schema, data_only, name)
        return self._load(name, declared).select(*declared.fieldNames())

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        """Read a raw table as an unbounded stream of files with its declared schema."""
        reader = self.spark.readStream.format(self.fmt).schema(self.schema(name))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.load(_as_pattern(self.path(name)))


class TableFrames:
    """Tables given as DataFrames, read like a :class:`TableSet` (checked, in declared column order)."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        self.spark = spark
        self.frames = dict(frames)

    def schema(self, name: str) -> StructType:
        return RAW_TABLES[name]

    def scoped(self, months: Sequence[str]) -> TableFrames:
        """Frames are already in memory plans; the month scope changes nothing."""
        return self

    def table(self, name: str, validate: bool = True) -> DataFrame:
        frame = self.frames[name]
        if validate:
            check_schema(frame.schema, RAW_TABLES[name], name)
        return frame.select(*RAW_TABLES[name].fieldNames())


class CatalogTables:
    """Raw tables registered in the session's catalog and read by name.

    ``names`` maps a raw table to its catalog name, plain or with a schema prefix,
    of a table or a view; a table that it lacks goes by its own name.
    """

    def __init__(self, spark: SparkSession, names: dict[str, str] | None = None):
        self.spark = spark
        self.names = dict(names or {})

    def schema(self, name: str) -> StructType:
        return RAW_TABLES[name]

    def scoped(self, months: Sequence[str]) -> CatalogTables:
        """The catalog knows its partitions; the month filters of the plans prune them."""
        return self

    def table(self, name: str, validate: bool = True) -> DataFrame:
        frame = self.spark.table(self.names.get(name, name))
        if validate:
            check_schema(frame.schema, RAW_TABLES[name], name)
        return frame.select(*RAW_TABLES[name].fieldNames())


def in_months(df: DataFrame, months: str | Sequence[str], month_col: str = "month") -> DataFrame:
    """Rows whose month equals one of ``months`` exactly."""
    months = [months] if isinstance(months, str) else list(months)
    return df.where(F.col(month_col).isin(months))


def scan_table_month(tables: TableSet, name: str, months: str | Sequence[str]) -> DataFrame:
    """One raw table restricted to a list of months; the filter reaches the scan."""
    return in_months(tables.table(name), months)


def scan_snapshot(snapshot: DataFrame, month: str) -> DataFrame:
    """An undated snapshot stamped with the month it is used for."""
    cols = [c for c in MODEL_SNAPSHOT.fieldNames() if c in snapshot.columns]
    extra = [c for c in snapshot.columns if c not in cols and c != "month"]
    return snapshot.select(*cols, *extra, F.lit(month).alias("month"))


# Anything with ``table(name)`` returning a checked raw table.
Tables = TableSet | TableFrames | CatalogTables
