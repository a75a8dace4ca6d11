"""Mix document sources to target weights by Sainte-Lague apportionment.

The mix is counted in blocks of equally many words. Each source gets a whole
number of blocks by the highest quotients ``target / (2k - 1)``, then its blocks
are shared out over shards of the corpus in the same way. Within one shard a
source's documents lie end to end in a seeded order, and its quota is filled
from the start of that order, beginning again when it is used up. Reruns with
the same seed take the same words. Only DataFrame operations are used.

Each source has shards by its own size: a small one stays whole, so its pieces are
never smaller than a block, and no task sorts the whole of a large one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.config import Bounds
from tierwise.llm.text import WORD, present, word_count
from tierwise.operators.bounded import broadcast_if_bounded
from tierwise.operators.ranking import global_rank
from tierwise.session import checkpoint_root


@dataclass(frozen=True)
class MixConfig:
    """``max_repeats``: how often a document may be used at most.
    ``block_words``: most words per block, the unit of the quotas; blocks are smaller
    where a source's target is not many times that."""

    max_repeats: int = 3
    block_words: int = 64
    seed: int = 42


def cyclic_weights(sources: DataFrame, cycle: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Add ``weight``: ``cycle`` repeated over the sources by code point, null last."""
    ordered = global_rank(sources.withColumn("_unnamed", F.col("source").isNull()), [], ["_unnamed", "source"], "_rank", "_of")
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return ordered.withColumn("weight", weights[((F.col("_rank") - 1) % len(cycle)).cast("int")]).drop("_rank", "_of", "_unnamed")


def source_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target``: words of the mix that each source should supply.

    ``sources`` has ``source``, ``source_size`` and ``weight``. The targets share
    the size of all sources by weight. None is above ``max_repeats`` times its
    source's size; what that cuts off is shared again among the others.
    """
    cap = F.col("source_size") * max_repeats
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    per_weight, before = 0.0, -1.0
    while per_weight != before:
        before = per_weight
        full = F.col("weight") * before > cap
        capped, weight = sources.agg(F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        per_weight = max(before, (total - (capped or 0)) / weight) if weight else before
    return sources.withColumn("target", F.least(F.col("weight") * per_weight, cap.cast("double")))


def apportion(parties: DataFrame, within: Sequence[str], key: str, votes: str, seats: str, out: str) -> DataFrame:
    """Add ``out``: whole seats by the Sainte-Lague method.

    Every group of ``within`` shares out the number in its column ``seats`` among
    its parties by ``votes``; ties go to the smaller ``key``. A party's seats lie
    within a known distance of its exact share, so only the quotients in that
    range are ranked: about two for each party, however many seats there are. Without
    ``within``, totals and ranks are found without gathering the parties in one task.
    """
    group = Window.partitionBy(*within)

    def total(df: DataFrame, column: str | Column) -> Column:
        return F.sum(column).over(group) if within else F.lit(df.agg(F.sum(column)).first()[0])

    share = F.when(F.col("_votes") > 0, F.col(votes) / F.col("_votes")).otherwise(0.0)
    sized = parties.withColumns({"_votes": total(parties, votes), "_half": total(parties, F.lit(1)) / 2})
    low = F.greatest(F.lit(0), F.floor(share * (F.col(seats) - F.col("_half")) - 0.5))
    high = F.floor(share * (F.col(seats) + F.col("_half")) + 0.5) + 1
    sized = sized.withColumns({"_low": low.cast("long"), "_high": high.cast("long")})
    sized = sized.withColumn("_open", F.col(seats) - total(sized, "_low"))
    quotients = sized.withColumn("_k", F.explode(F.sequence(F.col("_low") + 1, F.greatest("_high", F.col("_low") + 1))))
    quotients = quotients.withColumns({"_less": -F.col(votes) / (2 * F.col("_k") - 1), "_unnamed": F.col(key).isNull()})
    order = ["_less", "_unnamed", key, "_k"]
    if within:
        quotients = quotients.withColumn("_rank", F.row_number().over(group.orderBy(*order)))
    else:
        quotients = global_rank(quotients, [], order, "_rank", "_of")
    won = (F.col("_rank") <= F.col("_open")) & (F.col(votes) > 0)
    names = [F.col(f"`{c}`") for c in parties.columns]
    return (
        quotients.withColumn("_won", won.cast("long"))
        .groupBy(*names)
        .agg((F.first("_low") + F.sum("_won")).alias(out))
    )


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def _place(rows: DataFrame, shards: DataFrame, seed: int) -> DataFrame:
    """Add ``shard`` and ``order`` to rows with ``doc_id`` and ``source``; ``shards`` has the
    number of shards of each source."""
    counts, _ = broadcast_if_bounded(shards.select(F.col("source").alias("_source"), F.col("shards").alias("_shards")), Bounds().max_broadcast_rows)
    joined = rows.join(counts, rows["source"].eqNullSafe(counts["_source"]))
    shard = F.pmod(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), F.col("_shards"))
    return joined.withColumns({"shard": shard, "order": _order(seed)}).drop("_source", "_shards")


def plan_mix(docs: DataFrame, weights: DataFrame | None = None, config: MixConfig = MixConfig()) -> tuple[DataFrame, DataFrame]:
    """Decide how many words of every document the mix takes.

    ``weights`` has ``source`` and ``weight``; without it the weights are 1, 2, 3,
    repeating by source name. Returns one row per document with ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target`` (its source's), ``taken``
    (repeats counted, at most ``max_repeats`` times ``size``), ``shard`` and
    ``order``, and a table of each ``source`` with its number of ``shards``. A null text has size 0 and nothing is
    taken; a null source is a source of its own; a source that ``weights`` lacks
    has weight 0. Rows that repeat an id are taken one after the other.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).checkpoint()
    if weights is None:
        sources = cyclic_weights(sources)
    else:
        given = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
        sources = sources.join(given, sources["source"].eqNullSafe(given["_source"]), "left").drop("_source").fillna(0.0, ["weight"])
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    # Shards grow in number and in size with the root of their source.
    sources = sources.withColumn("shards", F.greatest(F.lit(1), F.ceil(F.sqrt(F.col("source_size") / 10_000))).cast("long"))

    targets = source_targets(sources, config.max_repeats)
    least = targets.where("target > 0").agg(F.min("target")).first()[0] or 0
    block_words = max(1, min(config.block_words, int(least / 100)))
    targets = targets.withColumn("_blocks", F.lit(round(total / block_words)))
    quotas = apportion(targets, [], "source", "target", "_blocks", "blocks").drop("_blocks").checkpoint()

    shards = quotas.select("source", "shards")
    placed = _place(sizes, shards, config.seed)
    cells = placed.groupBy("source", "shard").agg(F.sum("size").alias("cell_size"))
    q = quotas.withColumnRenamed("source", "_source")
    small, _ = broadcast_if_bounded(q, Bounds().max_broadcast_rows)
    cells = cells.join(small, cells["source"].eqNullSafe(q["_source"])).drop("_source")
    cells = apportion(cells, ["source"], "shard", "cell_size", "blocks", "cell_blocks")
    words = F.least(F.col("cell_blocks") * block_words, F.col("cell_size") * config.max_repeats)
    cells = cells.select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "source_size", "target", "cell_size", words.alias("_words")
    )

    in_order = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("_start", F.coalesce(F.sum("size").over(in_order), F.lit(0)))
    passes = F.when(F.col("cell_size") > 0, F.floor(F.col("_words") / F.col("cell_size"))).otherwise(0)
    rest = F.col("_words") - passes * F.col("cell_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_start")))
    joined = placed.join(cells, placed["source"].eqNullSafe(cells["_source"]) & (placed["shard"] == cells["_shard"]))
    taken = (passes * F.col("size") + last).cast("long")
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"), "shard", "order"), shards


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, config: MixConfig = MixConfig()) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, all columns
    as they were.

    Documents stay whole: one that the mix takes in part comes once more if at
    least half of it is taken. Documents without words are left out. Each shard's
    choice is one cut in the seeded order, so the texts are not shuffled.
    """
    plan, shards = plan_mix(docs, weights, config)
    times = F.floor(F.col("taken") / F.col("size") + 0.5)
    cuts = (
        plan.where(F.col("size") > 0)
        .withColumn("times", times)
        .groupBy(F.col("source").alias("_source"), F.col("shard").alias("_shard"))
        .agg(F.min("times").alias("_least"), F.max_by(F.struct("times", "order"), F.struct("times", "order")).alias("_most"))
    )
    small, _ = broadcast_if_bounded(cuts.checkpoint(), Bounds().max_broadcast_rows)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "source", "doc_id", present("text").rlike(WORD).alias("_any"))
    rows = _place(rows, shards, config.seed)
    on = rows["source"].eqNullSafe(small["_source"]) & (rows["shard"] == small["_shard"])
    more = (F.col("_most.times") > F.col("_least")) & (F.col("order") <= F.col("_most.order"))
    n = F.when(more, F.col("_most.times")).otherwise(F.col("_least"))
    chosen = rows.where("_any").join(small, on).withColumn("_n", n.cast("int")).where("_n > 0")
    return chosen.select("row", F.explode(F.array_repeat(F.lit(0), F.col("_n")))).select("row.*")
