"""The monthly stages as named catalog tables.

Each stage has one table, partitioned by month. A stage reads the table before it
by name, so any stage can be run again, or by another job, without the ones before.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierwise.schemas import STAGES, require_columns
from tierwise.sources.datasets import only_months
from tierwise.sources.tables import in_months

_OVERWRITE = "spark.sql.sources.partitionOverwriteMode"


@contextmanager
def _dynamic_overwrite(spark: SparkSession) -> Iterator[None]:
    """Inserts by table name take this from the session, not from the writer's options."""
    before = spark.conf.get(_OVERWRITE)
    spark.conf.set(_OVERWRITE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(_OVERWRITE, before)


class StageTables:
    """Catalog tables of the stages ``audience``, ``totals``, ``backtest``, ``sized`` and ``tiers``.

    ``names`` maps a stage to its table's name, plain or with a schema prefix; a stage
    that it lacks is stored as ``tierwise_{stage}``. With ``buckets`` the stages that have
    visitors are stored in that many buckets by visitor, so they join without a shuffle.
    """

    def __init__(self, names: dict[str, str] | None = None, fmt: str = "parquet", buckets: int = 0):
        self.buckets = buckets
        self.names = {stage: f"tierwise_{stage}" for stage in STAGES} | dict(names or {})
        self.fmt = fmt

    def read(self, spark: SparkSession, stage: str, months: str | Sequence[str] | None = None) -> DataFrame:
        """Stored rows of a stage, of all months or of the given ones. A table that the
        catalog lacks fails at once."""
        rows = require_columns(spark.table(self.names[stage]), STAGES[stage], self.names[stage])
        return rows if months is None else in_months(rows, months)

    def write(self, stage: str, rows: DataFrame, months: str | Sequence[str]) -> int:
        """Store ``rows`` as the given months of a stage's table and return their number.

        The table is made if it isn't there. Only months that have rows are replaced; a
        row of any other month fails the job before anything is stored.
        """
        spark, name, schema = rows.sparkSession, self.names[stage], STAGES[stage]
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        bucketed = self.buckets and "id" in schema.fieldNames()
        layout = f"CLUSTERED BY (id) SORTED BY (id) INTO {self.buckets} BUCKETS" if bucketed else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING {self.fmt} PARTITIONED BY (month) {layout}")
        written = Observation()
        checked = only_months(require_columns(rows, schema, stage), months, name).observe(written, F.count(F.lit(1)).alias("rows"))
        if bucketed:
            checked = checked.repartition(self.buckets, "id")  # one file for each bucket
        with _dynamic_overwrite(spark):
            checked.write.mode("overwrite").insertInto(name)
        return int(written.get["rows"])
