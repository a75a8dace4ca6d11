"""Exact de-duplication through a stateful stream.

Each document is reduced to a record of its text's digest, its id and the place
of its row in the stored table. The records stream through one keyed state that
never expires: per digest it keeps the smallest id seen, where that row is
stored, and how many rows had the digest. The state lives in RocksDB on local
disk and in the stream's checkpoint in the shared folder, so a stopped run goes
on where it was and lost executors lose nothing.

A digest seen twice is only a claim. The full texts behind every repeated digest
are compared, and where a digest covers different texts its documents are
grouped by the text itself. Only DataFrame operations are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tierwise.llm.text import single_spaced
from tierwise.session import ROCKSDB_STATE, checkpoint_root, run_folder

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Bits of the filter that marks repeated digests. It is sent to every task, so
# this fixes its size: 2**25 bits are 4 MB however many documents there are.
FILTER_BITS = 2**25
_BITS_PER_ROW = 32768
# Memory of an executor for the open state, beside what it holds on disk.
STATE_MEMORY_MB = 256

Digest = Callable[[Column], Column]


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, as lowercase hex."""
    return F.sha2(text, 256)


def with_locator(docs: DataFrame) -> DataFrame:
    """Rows as ``(row struct<all columns>, place struct<file, row>)``.

    The place comes from the stored table. A frame that is not read straight
    from files is stored in the shared folder first.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    if docs.columns.count("_metadata") == 0:
        try:
            return docs.select(whole, place.alias("place"))
        except AnalysisException:
            pass  # not a table of files, or files without row numbers
    spark = docs.sparkSession
    folder = run_folder(spark, "located")
    docs.select(whole).write.parquet(folder)
    return spark.read.parquet(folder).select("row", place.alias("place"))


def digest_stream(records: DataFrame) -> DataFrame:
    """Per digest: the first row in ``(doc_id, place)`` order and the row count.

    ``records`` is a stream of ``(digest, doc_id, place)``. A null id sorts last.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")
    return records.groupBy("digest").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("n"))


def start_state(records: DataFrame, checkpoint: str) -> StreamingQuery:
    """Run the records that are there through the keyed state kept at ``checkpoint``."""
    return (
        digest_stream(records)
        .writeStream.format("noop")
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The keyed state as a table ``(digest, first, n)``."""
    state = spark.read.format("statestore").load(checkpoint)
    first, n = (F.col(f"value.`{f.name}`") for f in state.schema["value"].dataType.fields)
    return state.select(F.col("key.digest").alias("digest"), first.alias("first"), n.alias("n"))


def _state_session(spark: SparkSession) -> SparkSession:
    """A session of the same application whose streams keep their state in RocksDB."""
    session = spark.newSession()
    for key in ("spark.sql.shuffle.partitions", "spark.sql.session.timeZone"):
        session.conf.set(key, spark.conf.get(key))
    session.conf.set(STATE_PROVIDER, ROCKSDB_STATE)
    # Small stores in many partitions would each reserve megabytes of disk ahead.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # All stores of an executor share this much memory, however many partitions it has.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", str(STATE_MEMORY_MB))
    return session


def _filter_place(digest: str) -> tuple[Column, Column, Column]:
    """Block, byte (from 1) and bit of a digest's mark in the filter."""
    position = F.pmod(F.xxhash64(digest), F.lit(FILTER_BITS))
    offset = position % _BITS_PER_ROW
    return F.floor(position / _BITS_PER_ROW), F.floor(offset / 8).cast("int") + 1, (offset % 8).cast("int")


def _repeated_filter(state: DataFrame) -> DataFrame:
    """A bitmap of the hashed digests that were seen more than once."""
    block, byte, bit = _filter_place("digest")
    return (
        state.where(F.col("n") > 1)
        .groupBy(block.alias("block"))
        .agg(F.bitmap_construct_agg(((byte - 1) * 8 + bit).cast("long")).alias("bits"))
    )


def _maybe_repeated(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Rows whose digest may be repeated: all that are, and few others."""
    block, byte, bit = _filter_place("digest")
    marks = F.conv(F.hex(F.substring("bits", byte, F.lit(1))), 16, 10).cast("int")
    marked = F.call_function("shiftright", marks, bit).bitwiseAND(F.lit(1)) == 1
    return texts.withColumn("block", block).join(F.broadcast(repeated), "block").where(marked).select(*texts.columns)


def exact_groups(docs: DataFrame, digest: Digest = text_digest) -> DataFrame:
    """Group documents of equal text; one row per input row.

    Texts are equal when they are identical after every run of white space has
    become one space; a null text counts as empty. Returns ``place``, ``doc_id``,
    ``digest``, ``keep_id`` (smallest id of the group), ``group_size`` and
    ``kept``. Exactly one row of each group is kept: the one with the smallest
    id, and among rows that repeat that id the one stored first. A null id sorts
    after all others. An empty table gives no rows. ``digest`` may be any hash
    of the text: wrong matches are found by comparing the texts.
    """
    return _group(with_locator(docs), digest)


def _group(located: DataFrame, digest: Digest) -> DataFrame:
    spark = located.sparkSession
    checkpoint_root(spark)
    texts = located.select("place", F.col("row.doc_id").alias("doc_id"), single_spaced("row.text").alias("norm"))
    texts = texts.withColumn("digest", digest(F.col("norm")))
    folder = run_folder(spark, "exact-dedup")
    texts.select("digest", "doc_id", "place").write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    if records.isEmpty():
        return records.select(
            "place", "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
        )

    stream = _state_session(spark).readStream.schema(records.schema).parquet(f"{folder}/records")
    start_state(stream, f"{folder}/state").awaitTermination()
    state = read_state(spark, f"{folder}/state")

    mixed = (
        _maybe_repeated(texts.select("digest", "norm"), _repeated_filter(state))
        .groupBy("digest")
        .agg(F.min("norm").alias("low"), F.max("norm").alias("high"))
        .where(F.col("low") != F.col("high"))
        .select("digest")
        .checkpoint()
    )
    groups = records.join(state, "digest")
    if not mixed.isEmpty():
        # The digest itself stands for several texts here, so the text is the key.
        apart = texts.join(mixed, "digest", "left_semi")
        by_text = digest_stream(apart.select(F.struct("digest", "norm").alias("digest"), "doc_id", "place"))
        by_text = by_text.select("digest.*", "first", "n")
        groups = groups.join(mixed, "digest", "left_anti").unionByName(
            apart.join(by_text, ["digest", "norm"]).drop("norm")
        )
    return groups.select(
        "place",
        "doc_id",
        "digest",
        F.col("first.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("place") == F.col("first.place")).alias("kept"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns as they were."""
    located = with_locator(docs)
    kept = _group(located, text_digest).where("kept").select("place")
    return located.join(kept, "place", "left_semi").select("row.*")
