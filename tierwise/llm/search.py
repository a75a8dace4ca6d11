"""Rank all documents for many search texts at once.

The search texts share many terms, so their scores share many partial sums. The
term sets that several texts have in common are mined first; together they form
a graph in which every shared sum is worked out once for a document and is then
used by all texts above it. Scores are whole numbers, so the order of the
additions does not change them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tierwise.llm.best import best_rows, raise_floors
from tierwise.session import checkpoint_root

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
# Every other byte becomes a space, and A to Z become lower case.
_CLEAN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Bytes of a long text that are cut into terms at a time.
_SLICE = 1 << 20
# Search texts are worked on in blocks of about this many terms, repeats included.
BLOCK_TERMS = 10_000
# Documents that are scored together.
_DOCS = 256
_NO_ID = -(1 << 63)


def count_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in lists of bounded size."""
    start = 0
    while start < len(text):
        part = text[start : start + _SLICE].translate(_CLEAN)
        end = len(part)
        if start + end < len(text):
            end = part.rfind(b" ") + 1
            if not end:  # one term fills the slice: look for its end
                rest = text[start:].translate(_CLEAN)
                end = rest.find(b" ") + 1 or len(rest)
                part = rest[:end]
        yield part[:end].split()
        start += end


@dataclass(frozen=True)
class SharedSums:
    """How to add up the scores of several texts with shared partial sums.

    ``leaves`` has a term number for each leaf (a term that a text repeats has one
    leaf for each repeat). Every step of ``steps`` makes new sums, numbered on from
    the leaves, each out of two earlier ones. ``roots`` has the number of each
    text's whole sum, -1 for a text without terms.
    """

    leaves: np.ndarray
    steps: list[tuple[np.ndarray, np.ndarray]]
    roots: np.ndarray

    @property
    def additions(self) -> int:
        return sum(len(a) for a, _ in self.steps)

    def evaluate(self, terms: np.ndarray) -> np.ndarray:
        """Sums of every text (rows) from the values of every term (rows), for many documents (columns)."""
        sums = np.empty((len(self.leaves) + self.additions, terms.shape[1]), terms.dtype)
        done = len(self.leaves)
        sums[:done] = terms[self.leaves]
        for a, b in self.steps:
            np.add(sums[a], sums[b], out=sums[done : done + len(a)])
            done += len(a)
        whole = np.zeros((len(self.roots), terms.shape[1]), terms.dtype)
        whole[self.roots >= 0] = sums[self.roots[self.roots >= 0]]
        return whole


def mine_shared_sums(texts: list[Counter[int]]) -> SharedSums:
    """Find the term sets that several texts share, largest use first.

    In every step the pairs of sums that most texts have in common are joined,
    each sum in one pair at most. When no two texts share a pair any more, the
    sums left in each text are added up.
    """
    repeats = Counter()
    for text in texts:
        for term, n in text.items():
            repeats[term] = max(repeats[term], n)
    leaves = [(term, copy) for term in sorted(repeats) for copy in range(repeats[term])]
    number = {leaf: i for i, leaf in enumerate(leaves)}
    uses = np.zeros((len(texts), len(leaves)), np.float32)
    for row, text in enumerate(texts):
        uses[row, [number[term, copy] for term, n in text.items() for copy in range(n)]] = 1
    names = np.arange(len(leaves))
    count = len(leaves)
    steps = []
    while (uses.sum(axis=1) > 1).any():
        shared = np.flatnonzero(uses.sum(axis=0) > 1)
        both = np.triu(uses[:, shared].T @ uses[:, shared], 1)
        left, right = np.nonzero(both > 1)
        order = np.argsort(-both[left, right], kind="stable")
        pairs, taken = [], set()
        for a, b in zip(shared[left[order]].tolist(), shared[right[order]].tolist()):
            if a not in taken and b not in taken:
                pairs.append((a, b))
                taken |= {a, b}
        if not pairs:
            for row in uses:
                own = [a for a in np.flatnonzero(row).tolist() if a not in taken]
                pairs += zip(own[::2], own[1::2])
                taken.update(own if len(own) > 1 else [])
        a, b = np.array(pairs).T
        new = uses[:, a] * uses[:, b]
        uses[:, a] -= new
        uses[:, b] -= new
        steps.append((names[a], names[b]))
        uses, names = np.hstack([uses, new]), np.concatenate([names, np.arange(count, count + len(a))])
        count += len(a)
        kept = uses.any(axis=0)
        uses, names = uses[:, kept], names[kept]
    roots = np.full(len(texts), -1)
    rows, columns = np.nonzero(uses)
    roots[rows] = names[columns]
    return SharedSums(np.array([term for term, _ in leaves], np.int64), steps, roots)


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[Counter[bytes]]]]:
    """Ids and term counts of the search texts, a bounded number of terms at a time."""
    ids, texts, size = [], [], 0
    for item, text in items.select("item_id", "text").toLocalIterator():
        terms = Counter(t for part in count_terms((text or "").encode()) for t in part)
        if ids and size + terms.total() > BLOCK_TERMS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(terms)
        size += terms.total()
    if ids:
        yield ids, texts


def _term_matches(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and which terms of ``vocabulary`` it has how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, times, ends = [], [], [], [0]
            for text in batch.column("text").cast(pa.binary()):
                n, counts = 0, Counter()
                for terms in count_terms(text.as_py() or b""):
                    n += len(terms)
                    counts.update([vocabulary[t] for t in terms if t in vocabulary])
                sizes.append(n)
                found += counts.keys()
                times += counts.values()
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "times"])

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id")
    return docs.select(doc_id, "text").mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


def _rank_block(docs: DataFrame, ids: list, texts: list[Counter[bytes]], top: int, item_field: StructField) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*texts)))}
    sums = mine_shared_sums([Counter({vocabulary[t]: n for t, n in text.items()}) for text in texts])
    matches = _term_matches(docs, vocabulary).checkpoint()
    filled, length = matches.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    # One row for each of the block's terms, a bounded number.
    holders = dict(matches.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.zeros(0, np.int64) for _ in range(3))
        least = np.ones(len(texts), np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, _DOCS):
                part = batch.slice(start, _DOCS)
                # Longer documents need more repeats of a term for the same score.
                damping = np.array([8 * (25 + 75 * n * filled // length) for n in part.column("n").to_pylist()], np.int64)
                column = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
                term = part.column("terms").flatten().to_numpy()
                times = part.column("times").flatten().to_numpy().astype(np.int64)
                values = np.zeros((len(vocabulary), part.num_rows), np.int64)
                values[term, column] = weights[term] * (1_000_000_000 * times // (1000 * times + damping[column]))
                scores = sums.evaluate(values)
                text, place = np.nonzero(scores >= least[:, None])
                new = [text, scores[text, place], part.column("doc_id").to_numpy()[place]]
                best = best_rows(*(np.concatenate(x) for x in zip(best, new)), top)
                raise_floors(least, best[0], best[1], top)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in best], names=["_text", "score", "doc_id"])

    found = matches.where(F.size("terms") > 0).mapInArrow(run, "_text long, score long, doc_id long")
    order = Window.partitionBy("_text").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame(list(enumerate(ids)), StructType([StructField("_text", LongType()), item_field]))
    doc_id = F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id")
    return ranked.join(F.broadcast(names), "_text").select("item_id", "rank", doc_id, "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` best documents (``doc_id``, ``text``) for each search text (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; only documents
    with a score above 0, equal scores by ascending id. A rare term counts more
    than a common one, repeats of a term in a document add less and less, and long
    documents need more of them. Null and empty texts have no terms: such documents
    are never found, and such search texts find none. Every row of either table
    counts for itself, also if it repeats another; a null ``doc_id`` comes before
    all others. Other columns are ignored.

    The search texts may be many: they are taken in blocks of bounded size, each
    with one pass over the documents' texts. Tasks keep only their best documents.
    """
    checkpoint_root(docs.sparkSession)
    field = StructField("item_id", items.schema["item_id"].dataType)
    result = None
    for ids, texts in _blocks(items):
        if any(texts):
            block = _rank_block(docs, ids, texts, top, field)
            result = block if result is None else result.unionByName(block)
    if result is None:
        schema = StructType([field, StructField("rank", LongType()), StructField("doc_id", LongType()), StructField("score", LongType())])
        result = docs.sparkSession.createDataFrame([], schema).withColumn("rank", F.col("rank").cast("int"))
    return result
