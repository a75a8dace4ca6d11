"""Ranked search and hard negatives against plain versions that compare everything."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierwise.llm import negatives, search
from tierwise.llm.negatives import NegativeConfig, mine_negatives
from tierwise.llm.search import mine_shared_sums, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def _terms(text):
    return [t.translate(LOWER) for t in TERM.findall(text or "")]


def _ranked(docs, items, top):
    """Score every document for every item, one after the other."""
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    filled = [c for _, c in counts if c]
    total = sum(c.total() for c in filled)
    rows = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            damping = c and 25 + 75 * c.total() * len(filled) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * sum(t in f for f in filled) + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * damping))
                for t in _terms(text)
                if c[t]
            )
            scores.append((-score, doc))
        rows += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1) if score]
    return sorted(rows)


@pytest.fixture(scope="module")
def library(spark):
    draw = random.Random(5)
    words = ["the", "The", "of", "é", "É", "x1", "don't", "a_b", "q", "r", "s\u0085t", "żółw", "_", "--"]
    docs = [(i, " ".join(draw.choices(words, range(14, 0, -1), k=draw.randrange(1, 40)))) for i in range(300)]
    # A null, an empty and a very long text, texts that repeat, and one without terms.
    docs += [(300, None), (301, ""), (302, "the of " * 30_000), (303, docs[7][1]), (304, docs[7][1]), (305, "?! -")]
    items = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 12)))) for i in range(25)] + [(25, None), (26, "unheard"), (27, "!"), (28, "the the the of")]
    frame = spark.createDataFrame([(i, t, -1, "x") for i, t in docs], "doc_id long, text string, score int, terms string").repartition(5)
    return docs, items, frame, spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_terms", [10_000, 20])
def test_ranking_equals_scoring_every_pair(library, monkeypatch, block_terms):
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    docs, items, frame, queries = library
    got = rank_documents(frame, queries, top=7)
    assert sorted(map(tuple, got.collect())) == _ranked(docs, items, 7)


def test_ranking_of_empty_tables(library):
    _, _, docs, items = library
    assert rank_documents(docs, items.where("false")).collect() == []
    assert rank_documents(docs.where("false"), items).collect() == []
    assert rank_documents(docs, items).dtypes == rank_documents(docs, items.where("false")).dtypes


def test_terms_of_long_texts_are_not_cut(monkeypatch):
    monkeypatch.setattr(search, "_SLICE", 7)
    text = "One twentyseven, 3 é " * 9 + "averyveryverylongterm"
    assert [t.decode() for part in search.count_terms(text.encode()) for t in part] == _terms(text)


def test_shared_sums_save_additions_and_keep_results():
    draw = random.Random(1)
    texts = [Counter(draw.choices(range(40), range(40, 0, -1), k=25)) for _ in range(60)] + [Counter()]
    sums = mine_shared_sums(texts)
    values = np.array([[draw.randrange(10**9) for _ in range(3)] for _ in range(40)])
    expected = [[sum(values[t, d] * n for t, n in text.items()) for d in range(3)] for text in texts]
    assert sums.evaluate(values).tolist() == expected
    assert sums.additions < 0.7 * sum(t.total() - 1 for t in texts if t)


def _negatives(rows, is_anchor, config):
    """Compare every anchor with every row."""
    good = {}
    for i, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            good[i] = min(good.get(i, (label, None)), (label, [math.floor(config.scale * x) for x in vector])) if i in good else (label, [math.floor(config.scale * x) for x in vector])
    out = []
    for a, (label, u) in good.items():
        if not is_anchor(a):
            continue
        by_label = defaultdict(list)
        for i, (other, v) in good.items():
            if i != a:
                by_label[other == label].append((-sum(x * y for x, y in zip(u, v)), i))
        for ps, p in sorted(by_label[True])[: config.positives]:
            near = [(s, i) for s, i in sorted(by_label[False]) if config.low * -ps <= 100 * -s <= config.high * -ps]
            out += [(a, p, rank, n, -ps, -s) for rank, (s, n) in enumerate(near[: config.negatives], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    middles = draw.normal(size=(4, 6))
    rows = []
    for i in range(400):
        label = int(draw.integers(4))
        v = middles[label] * 0.6 + draw.normal(size=6) * 0.7
        rows.append((i, [float(np.float32(x)) for x in v / np.linalg.norm(v)], label))
    # Equal vectors under one label, then nulls, numbers that are not finite, zeros and a short vector.
    rows += [(400 + i, rows[8][1], 1) for i in range(30)]
    rows += [(430, None, 1), (431, rows[0][1], None), (432, [0.1, None, 0.2], 1), (433, [float("nan")] * 6, 2), (434, [float("inf")] * 6, 2)]
    return [*rows, (436, [0.0] * 6, 3), (437, [0.5], 0), (440, [], 0)]


@pytest.mark.parametrize("config", [NegativeConfig(), NegativeConfig(block_rows=60, block_anchors=20), NegativeConfig(scale=10_000_000, low=90, high=100, block_rows=150)])
def test_negatives_equal_comparing_every_pair(spark, vectors, monkeypatch, config):
    monkeypatch.setattr(negatives, "_STRIDE", 16)
    frame = spark.createDataFrame([(i, v, label, 0, "x") for i, v, label in vectors], "vec_id long, embedding array<float>, label int, score int, block string")
    got = mine_negatives(frame.repartition(3), F.col("vec_id") % 4 == 0, config)
    expected = _negatives(vectors, lambda i: i % 4 == 0, config)
    assert len(expected) > 200
    assert sorted(map(tuple, got.collect())) == expected


def test_negatives_of_empty_tables_and_repeated_rows(spark, vectors):
    frame = spark.createDataFrame(vectors[:60], "vec_id long, embedding array<float>, label int")
    once = mine_negatives(frame, F.col("vec_id") < 9)
    assert mine_negatives(frame.where("false"), F.col("vec_id") < 9).collect() == []
    assert mine_negatives(frame, F.lit(False)).collect() == []
    assert sorted(mine_negatives(frame.unionByName(frame), F.col("vec_id") < 9).collect()) == sorted(once.collect())
