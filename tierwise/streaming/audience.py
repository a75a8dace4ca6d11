"""Streaming audience builds.

Visit tables arrive as files; rule and catalog tables are read whole as fixed
tables. Every selected row goes through one streaming de-duplication on
``(id, segment, domainname, month)``, whose state (kept in the checkpoint) makes
each audience row leave the query once, however late or repeated its visits
arrive. The file sink commits through the checkpoint too, so a query stopped at
any point and restarted from its checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierwise.config import Bounds
from tierwise.functions.columns import contains_pattern, first_listed
from tierwise.operators.audience import AUDIENCE_COLS, domain_rule_domains, keyword_rule_domains
from tierwise.operators.bounded import broadcast_if_bounded
from tierwise.operators.rules import prepare_rules
from tierwise.schemas import AUDIENCE
from tierwise.session import checkpoint_root
from tierwise.sources.tables import TableSet


def label_stream(labelled: DataFrame, label: str, segment: str, month: str) -> DataFrame:
    """Audience rows of a label pattern from a stream of labelled visits."""
    dtype = labelled.schema["domainname"].dataType
    rows = labelled.where((F.col("month") == month) & contains_pattern(F.col("label"), F.lit(label)))
    return rows.select("id", F.lit(segment).alias("segment"), first_listed("domainname", dtype).alias("domainname"), "month")


def domain_stream(visits: DataFrame, domains: Sequence[str], segment: str, month: str) -> DataFrame:
    """Audience rows of an exact website list from a stream of website visits."""
    rows = visits.where((F.col("month") == month) & F.col("domainname").isin(list(domains)))
    return rows.select("id", F.lit(segment).alias("segment"), "domainname", "month")


def rule_streams(
    tables: TableSet,
    month: str,
    bounds: Bounds = Bounds(),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """All rule kinds of ``month`` applied to the three visit streams, unioned.

    Rules (validated first) and the keyword-matched catalog are fixed tables
    joined to the streams; the rules are broadcast after their size check. The
    website targets are computed once and checkpointed, so micro-batches read a
    small stored table instead of re-matching the catalog each time.
    """
    ruleset = prepare_rules(tables.table("segment_rules"), month, bounds)
    labelled = tables.stream("labelled_visits", max_files_per_trigger).where(
        (F.col("month") == month) & F.col("label").isNotNull()
    )
    dtype = labelled.schema["domainname"].dataType
    gws = ruleset.rules("gws")
    gws = (F.broadcast(gws) if ruleset.broadcastable("gws", bounds) else gws).alias("r")
    v = labelled.select("id", "label", first_listed("domainname", dtype).alias("domainname"), "month").alias("v")
    labels = v.join(gws, (F.col("v.month") == F.col("r.month")) & contains_pattern(F.col("v.label"), F.col("r.text"))).select(
        F.col("v.id"), F.col("r.segment"), F.col("v.domainname"), F.col("v.month")
    )

    checkpoint_root(tables.spark)
    targets = (
        keyword_rule_domains(tables.table("domain_catalog"), ruleset.rules("kw"), [month], ruleset.broadcastable("kw", bounds))
        .unionByName(domain_rule_domains(ruleset.rules("ws")))
        .select("segment", "domainname", "month")
        .distinct()
        .checkpoint(eager=True)
    )
    targets, _ = broadcast_if_bounded(targets, bounds.max_broadcast_rows)
    visits = tables.stream("domain_visits", max_files_per_trigger).where(F.col("month") == month)
    websites = visits.select("id", "domainname", "month").join(targets, ["domainname", "month"]).select(*AUDIENCE_COLS)

    sh = ruleset.rules("sh")
    sh = F.broadcast(sh) if ruleset.broadcastable("sh", bounds) else sh
    host_rows = tables.stream("host_visits", max_files_per_trigger).where(F.col("month") == month)
    hosts = (
        host_rows.select("id", F.col("server_hostname").alias("text"), "month")
        .join(sh, ["text", "month"])
        .select("id", "segment", F.col("text").alias("domainname"), "month")
    )
    return labels.unionByName(websites).unionByName(hosts)


def start_distinct_sink(rows: DataFrame, output_path: str, checkpoint_path: str, available_now: bool = True) -> StreamingQuery:
    """De-duplicate audience rows across the whole stream and append each new row
    to a parquet file sink exactly once."""
    distinct = rows.select(*AUDIENCE_COLS).dropDuplicates(AUDIENCE_COLS)
    writer = (
        distinct.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_sink(spark: SparkSession, output_path: str) -> DataFrame:
    """Rows committed by a file sink (its log hides files of unfinished batches)."""
    return spark.read.schema(AUDIENCE).parquet(output_path).select(*AUDIENCE_COLS)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed everything, raising its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
