"""Near-duplicate groups by SimHash fingerprints and pigeonhole blocks.

A fingerprint sums up a text's shingles in 64 bits, so that texts sharing most
shingles differ in few bits. Cutting the bits into ``max_bits + 3`` blocks leaves
at least three blocks equal in any pair within ``max_bits``, so close pairs meet
in a join on three blocks (about 32 bits) and are then verified. Equal
fingerprints are one node from the start, so copies never pair up.

Where many different fingerprints share three blocks, the remaining bits are cut
again in the same way. Such a pair then meets on about 48 equal bits, and no
bucket can hold more than some ten thousand fingerprints, however large a group
of near copies is.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.components import connected_components
from tierwise.session import checkpoint_root

BITS = 64
SEED = 42
# Fingerprints that may share three blocks before the bucket is cut further.
CROWDED = 1000
_CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as an unsigned 64-bit number.

    A-Z is lower-cased. A bit is 1 if it is set in over half of the shingles'
    hashes, repeats included. A text with fewer words than a shingle has one
    shingle of all its words; a text without words, or null, gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles, n = iter([b" ".join(words)]), 1
    else:
        shingles, n = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))), len(words) - shingle_words + 1
    hashes = map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, _CHUNK):  # long texts in pieces of bounded size
        part = np.fromiter(hashes, ">u8", min(_CHUNK, n - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def fingerprint_column(text: str | Column, shingle_words: int) -> Column:
    """The fingerprint as a signed bigint with the same bits."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        prints = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    return signed(text)


def _cut(mask: int, blocks: int) -> list[int]:
    """The set bits of ``mask`` in ``blocks`` runs of nearly equal length."""
    bits = [i for i in range(BITS) if mask >> i & 1]
    edges = [len(bits) * k // blocks for k in range(blocks + 1)]
    return [sum(1 << b for b in bits[lo:hi]) for lo, hi in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def key_masks(max_bits: int, equal_bits: int = 0, kept: int = 3) -> list[int]:
    """Masks of which each pair within ``max_bits`` agrees on at least one.

    Bits of ``equal_bits`` are already known to be equal and stay in every mask.
    """
    free = (1 << BITS) - 1 & ~equal_bits
    return [equal_bits | sum(chosen) for chosen in combinations(_cut(free, max_bits + kept), kept)]


def close_pairs(prints: DataFrame, max_bits: int, crowded: int = CROWDED) -> DataFrame:
    """All pairs ``(a, b)`` of different fingerprints within ``max_bits`` bits.

    ``prints`` has one column ``fp`` without repeats. A pair may come more than once.
    """
    first = key_masks(max_bits)
    keys = prints.select("fp", F.posexplode(F.array(*[F.lit(_signed(m)) for m in first])).alias("mask", "bits"))
    keys = keys.select("fp", "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("key"))
    sizes = keys.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    shared = keys.join(sizes, ["mask", "key"]).checkpoint()

    def pairs(rows: DataFrame) -> DataFrame:
        left, right = rows.alias("l"), rows.alias("r")
        apart = F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp")))
        same = (F.col("l.mask") == F.col("r.mask")) & (F.col("l.key") == F.col("r.key"))
        close = (F.col("l.fp") < F.col("r.fp")) & (apart <= max_bits)
        return left.join(right, same & close).select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b"))

    found = pairs(shared.where(F.col("n") <= crowded))
    full = shared.where(F.col("n") > crowded)
    if full.isEmpty():
        return found
    finer = F.array(*[F.array(*[F.lit(_signed(m)) for m in key_masks(max_bits, bits)]) for bits in first])
    full = full.select("fp", "mask", F.posexplode(F.element_at(finer, F.col("mask") + 1)).alias("part", "bits"))
    full = full.select("fp", (F.col("mask") * 1000 + F.col("part")).alias("mask"), F.col("fp").bitwiseAND(F.col("bits")).alias("key"))
    return found.unionByName(pairs(full))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, crowded: int = CROWDED) -> DataFrame:
    """Group documents whose fingerprints are linked within ``max_bits`` bits.

    Returns one row per input row: ``doc_id``, ``fp`` (signed bigint) and
    ``component_id``, the smallest id that can be reached over links, itself
    included. Texts without words share fingerprint zero and are linked like any
    others. Null ids are passed over when the smallest is chosen; a group of only
    null ids has a null ``component_id``. An empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    prints = docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fp")).checkpoint()
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("least_id"))
    roots = connected_components(close_pairs(nodes.select("fp"), max_bits, crowded))
    rooted = nodes.join(roots, nodes["fp"] == roots["node"], "left").select("fp", "least_id", F.coalesce("root", "fp").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return prints.join(rooted.join(groups, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, all columns
    as they were. Rows without an id stay if their whole group has none."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["kept_id"]), "left_semi")
