"""Mine hard negatives for training embeddings: rows of another label that score
almost as high with an anchor as its positives do.

Anchors are clustered by direction. The angle between a candidate and a cluster's
centre bounds its score with every member, so the candidates are sorted by that
bound once for a cluster. Each member walks the sorted list until nothing further
on can reach its result; what it has found by then is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.best import best_rows, raise_floors
from tierwise.session import checkpoint_root

# Candidates that a walk looks at in one go.
_STRIDE = 512
_ALL = 1 << 62
# Scores of vectors up to this length fit 64-bit integers a hundred times over.
_LONGEST = float(1 << 28)
_FOUND = "anchor_id long, positive_id long, positive_score long, score long, found_id long"


@dataclass(frozen=True)
class NegativeConfig:
    """``scale``: components are multiplied by it and rounded down before scoring.
    ``positives``, ``negatives``: how many to take of each. ``low``, ``high``: percent
    of the positive's score that a negative's must lie between. ``sample``: anchors
    that the clusters are fitted on; results do not depend on it. ``block_rows``,
    ``block_anchors``: rows and anchors that a task compares at a time."""

    scale: int = 256
    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95
    sample: int = 4096
    block_rows: int = 4096
    block_anchors: int = 16_384


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The lists of a column as the rows of a matrix; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
    return vectors / np.maximum(lengths, 1e-300)[:, None], lengths


def cluster_centres(vectors: np.ndarray, count: int) -> np.ndarray:
    """Directions of up to ``count`` clusters, by k-means on the unit sphere."""
    units, lengths = _units(vectors)
    units = units[lengths > 0]
    centres = units[:count]
    for _ in range(8):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = _units(sums)[0]
    return centres


def _exact_type(longest: float) -> type:
    """The fastest type that holds every partial sum of such products exactly."""
    return np.float32 if longest < 1 << 24 else np.float64 if longest < 1 << 53 else np.int64


def walk_lists(anchors: pa.Table, rows: pa.Table, centres: np.ndarray, same_label: bool, top: int) -> pa.Table:
    """The ``top`` best of ``rows`` for every row of ``anchors`` within its limits ``low`` and ``high``.

    An anchor may come in several rows with different limits.
    """
    width = max([centres.shape[1], *(int(t["vector"].combine_chunks().value_lengths().to_numpy().max(initial=0)) for t in (anchors, rows))])
    ids, first, member = np.unique(anchors["vec_id"].to_numpy(), return_index=True, return_inverse=True)
    members, candidates = _matrix(anchors["vector"].take(first), width), _matrix(rows["vector"], width)
    labels, row_labels, row_ids = anchors["label"].to_numpy()[first], rows["label"].to_numpy(), rows["vec_id"].to_numpy()
    floors, high = anchors["low"].to_numpy().copy(), anchors["high"].to_numpy()
    units, lengths = _units(members)
    row_units, row_lengths = _units(candidates)
    exact = _exact_type(lengths.max(initial=0) * row_lengths.max(initial=0))
    members, candidates = members.astype(exact), candidates.astype(exact)
    centres = np.pad(centres, ((0, 0), (0, width - centres.shape[1])))
    closeness = units @ centres.T
    cluster = closeness.argmax(axis=1)
    best = tuple(np.zeros(0, np.int64) for _ in range(3))
    for c in np.unique(cluster):
        inside = (cluster == c) & (lengths > 0)
        spread = np.arccos(np.clip(closeness[inside, c], -1, 1)).max(initial=0)
        angles = np.arccos(np.clip(row_units @ centres[c], -1, 1))
        # The slack covers rounding, so a bound is never below a score.
        bounds = row_lengths * (np.cos(np.maximum(0, angles - spread - 1e-6)) + 1e-9)
        order = np.argsort(-bounds, kind="stable")
        searches = np.flatnonzero(cluster[member] == c)
        for start in range(0, len(order), _STRIDE):
            reach = np.ceil(lengths[member[searches]] * bounds[order[start]])
            searches = searches[(reach >= floors[searches]) & (floors[searches] <= high[searches])]
            if not len(searches):
                break
            part = order[start : start + _STRIDE]
            own, at = np.unique(member[searches], return_inverse=True)
            scores = (members[own] @ candidates[part].T).astype(np.int64)
            allowed = (labels[own][:, None] == row_labels[part]) == same_label
            allowed &= ids[own][:, None] != row_ids[part]
            fits = allowed[at] & (scores[at] >= floors[searches][:, None]) & (scores[at] <= high[searches][:, None])
            search, place = np.nonzero(fits)
            new = (searches[search], scores[at[search], place], row_ids[part[place]])
            best = best_rows(*(np.concatenate(x) for x in zip(best, new)), top)
            raise_floors(floors, best[0], best[1], top)
    search, score, found = best
    kept = anchors.select(["vec_id", "positive_id", "positive_score"]).take(search)
    return pa.table([*kept.columns, score, found], names=["anchor_id", "positive_id", "positive_score", "score", "found_id"])


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """One row per id with a label and a finite vector, its components as integers."""
    parts = F.col("embedding")
    broken = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(parts, lambda x: F.floor(x.cast("double") * scale))
    length = F.aggregate(whole, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & parts.isNotNull() & ~broken)
    rows = rows.where(length < _LONGEST**2).select("vec_id", F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    return rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _hundredth(x: Column) -> Column:
    """A hundredth of a whole number, rounded down."""
    return F.call_function("div", x - F.pmod(x, F.lit(100)), F.lit(100))


def mine_negatives(vectors: DataFrame, is_anchor: Column, config: NegativeConfig = NegativeConfig()) -> DataFrame:
    """Hard negatives for every anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` (a whole number) and ``embedding``. Scores
    are inner products of the scaled, rounded-down components. An anchor's positives
    are the other rows of its label with the highest scores. A positive's negatives
    are the highest-scoring rows of other labels whose score lies between ``low`` and
    ``high`` percent of the positive's. Equal scores go by the smaller id. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id, label, vector or component, with a component that is not
    finite, or with a vector so long that scores would not fit 64 bits take no part.
    Of rows with the same id the one with the smallest label and vector counts.
    Shorter vectors count as ending in zeros. Other columns are ignored.

    Anchors and rows meet in blocks of bounded size, dealt out by id, so a frequent
    label or vector is spread like any other. Only the best results of a block leave it.
    """
    checkpoint_root(vectors.sparkSession)
    rows = _usable(vectors, config.scale).checkpoint()
    anchors = rows.where(is_anchor)
    total, chosen = rows.count(), anchors.count()
    blocks, wings = -(-total // config.block_rows) or 1, -(-chosen // config.block_anchors) or 1
    sample = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(config.sample).select("vector").toArrow()["vector"]
    width = int(sample.combine_chunks().value_lengths().to_numpy().max(initial=0)) if len(sample) else 0
    centres = cluster_centres(_matrix(sample, width), max(1, min(256, chosen // 64))) if len(sample) else np.zeros((1, 0))
    if not len(centres):
        centres = np.zeros((1, width))

    def search(seekers: DataFrame, same_label: bool, top: int) -> DataFrame:
        """The best rows for each seeker: every block of rows meets every block of anchors."""
        wing = F.pmod(F.xxhash64("vec_id"), F.lit(wings)).cast("int")
        block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
        left = seekers.withColumn("wing", wing).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        right = rows.select(*[F.col(c).alias(c) for c in rows.columns]).withColumn("block", block).withColumn("wing", F.explode(F.sequence(F.lit(0), F.lit(wings - 1))))
        tasks = blocks * wings
        pairs = left.repartition(tasks, "block", "wing").groupBy("block", "wing").cogroup(right.repartition(tasks, "block", "wing").groupBy("block", "wing"))
        found = pairs.applyInArrow(lambda a, b: walk_lists(a, b, centres, same_label, top), _FOUND)
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    none = F.lit(None).cast("long")
    seekers = anchors.withColumns({"positive_id": none, "positive_score": none, "low": F.lit(-_ALL), "high": F.lit(_ALL)})
    positives = search(seekers, True, config.positives).select(
        F.col("anchor_id").alias("vec_id"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    # Whole numbers between the limits: the lower one rounded up, the upper one down.
    low, high = -_hundredth(-F.col("positive_score") * config.low), _hundredth(F.col("positive_score") * config.high)
    limits = positives.withColumns({"low": low, "high": high})
    found = search(anchors.join(limits, "vec_id"), False, config.negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
