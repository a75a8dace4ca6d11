"""Exact distinct visitors per website and month, maintained over a visit stream.

Two stateful steps: a de-duplication on ``(domainname, month, id)`` keeps each
visitor once per website and month, then a count per ``(domainname, month)``
adds the new visitors. Both states live in the checkpoint. Distinct counts
cannot be merged from partial counts, so this keeps exact state per key; for
estimates over the full log the batch sketches are far cheaper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

REACH_COLUMNS = "domainname string, month string, visitors long"


def reach_counts(visits: DataFrame) -> DataFrame:
    pairs = visits.where(F.col("domainname").isNotNull()).select("domainname", "month", "id")
    distinct = pairs.dropDuplicates(["domainname", "month", "id"])
    return distinct.groupBy("domainname", "month").agg(F.count("id").alias("visitors"))


def start_domain_reach(visits_stream: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """Maintain the per-website visitor counts at ``output_path``, read by :func:`read_domain_reach`.

    Each trigger stores only the counts that it changed, in a folder of its own, so
    readers always find whole results and replaying a batch after a restart is harmless.
    """
    counts = reach_counts(visits_stream)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output_path}/batch={batch_id}")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint_path).foreachBatch(publish)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_domain_reach(spark: SparkSession, output_path: str) -> DataFrame:
    """The latest count of each website and month. Visitors are only ever added, so it is the largest."""
    changes = spark.read.schema(f"{REACH_COLUMNS}, batch long").parquet(output_path)
    return changes.groupBy("domainname", "month").agg(F.max("visitors").alias("visitors"))
