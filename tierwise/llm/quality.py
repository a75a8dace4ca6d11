"""Document quality: fixed rules, then gradient-boosted trees over text statistics."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.boosting import TreeModel, fit_trees

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
WINDOW = 5
# Texts longer than this are counted in slices of this size.
LONG_BYTES = 1 << 20
_SPACE = re.compile(rb"[ \t\n\x0b\x0c\r]")
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# Labelled documents that the trees are fitted on at most.
MAX_LABELLED = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Statistics the trees see, each with the direction in which it may move quality:
# -1 where more of it never makes a document better, 0 where either is possible.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbols_per_word": -1,
    "repeated_line_share": -1,
    "repeated_word_share": -1,
    "capital_share": 0,
    "exclamations_per_word": -1,
    "distinct_word_share": 0,
    "digit_share": 0,
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside a run of five words that occurs twice or more in the text."""
    runs = list(zip(*(words[i:] for i in range(WINDOW))))
    if len(set(runs)) == len(runs):
        return 0
    counts = Counter(runs)
    covered = end = 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            covered += i + WINDOW - max(i, end)
            end = i + WINDOW
    return covered


def _slices(raw: bytes) -> Iterator[bytes]:
    """The text in parts of bounded size that end between words."""
    start = 0
    while start < len(raw):
        space = _SPACE.search(raw, start + LONG_BYTES)
        end = space.end() if space else len(raw)
        yield raw[start:end]
        start = end


def _renumbered(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each different pair."""
    return np.unique(left * (int(right.max()) + 1) + right, return_inverse=True)[1]


def long_word_counts(raw: bytes) -> tuple[int, int, int]:
    """Words, different words and ``repeated_words`` of a long text, in little more memory
    than one number for each word."""
    numbers: dict[bytes, int] = {}
    words = np.concatenate([np.array([numbers.setdefault(w, len(numbers)) for w in part.split()], np.int64) for part in _slices(raw)])
    if len(words) < WINDOW:
        return len(words), len(numbers), 0
    runs = words[: len(words) - WINDOW + 1]
    for i in range(1, WINDOW):
        runs = _renumbered(runs, words[i : len(words) - WINDOW + 1 + i])
    steps = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(np.bincount(runs)[runs] > 1)
    steps[again] += 1
    steps[again + WINDOW] -= 1
    return len(words), len(numbers), int((np.cumsum(steps) > 0).sum())


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The five counts of a text, then the features of the trees."""
    text = text or ""
    raw = text.encode()
    if len(raw) > LONG_BYTES:
        n, different, repeats = long_word_counts(raw)
    else:
        words = raw.split()
        n, different, repeats = len(words), len(set(words)), repeated_words(words)
    of = sum(np.bincount(np.frombuffer(raw, np.uint8, min(LONG_BYTES, len(raw) - i), i), minlength=256) for i in range(0, len(raw) or 1, LONG_BYTES))
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    chars = len(text) - int(of[list(SPACES)].sum())
    symbols = int(of[list(SYMBOLS)].sum())
    dup_lines = len(lines) - len(set(lines))
    some, letters = max(n, 1), max(chars, 1)
    return (
        n, chars, symbols, dup_lines, repeats,
        np.log1p(n), chars / some, symbols / some, dup_lines / max(len(lines), 1), repeats / some,
        of[65:91].sum() / letters, of[33] / some, different / some, of[48:58].sum() / letters,
    )


def _statistics_column(text: str | Column, model: TreeModel | None = None, threshold: float = 0.5) -> Column:
    """Struct of the counts and either the features or the verdict of ``model``."""
    rest = [f"{c} double" for c in FEATURES] if model is None else ["base_failed boolean", "quality double", "kept boolean"]

    @F.pandas_udf(", ".join([f"{c} long" for c in COUNTS] + rest))
    def statistics(texts: pd.Series) -> pd.DataFrame:
        table = np.array([text_statistics(t) for t in texts], np.float64).reshape(len(texts), len(COUNTS) + len(FEATURES))
        counts, features = table[:, : len(COUNTS)].astype(np.int64), table[:, len(COUNTS) :]
        out = pd.DataFrame(counts, columns=list(COUNTS))
        if model is None:
            return out.join(pd.DataFrame(features, columns=list(FEATURES)))
        out["base_failed"] = (out.n_words < MIN_WORDS) | (100 * out.n_repeat_words > MAX_REPEAT_PERCENT * out.n_words)
        out["quality"] = model.probability(features)
        out["kept"] = ~out.base_failed & (out.quality >= threshold)
        return out

    return statistics(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``max_rows`` labelled documents, chosen
    by a hash of their ids. The choice is small enough to send to every task."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").alias("_labelled"), F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("_labelled"), "_labelled", "label")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_labelled")).drop("_labelled")


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> TreeModel:
    """Fit the trees on at most ``max_labelled`` documents with a ``quality`` label.

    Only their statistics reach the driver. Without labels of both kinds the
    model has no opinion and the fixed rules decide alone.
    """
    sample = labelled_sample(docs, labels, "quality", max_labelled)
    rows = sample.select("doc_id", _statistics_column("text").alias("s"), "label").select("doc_id", "label", *[f"s.{c}" for c in FEATURES])
    table = rows.toArrow().to_pandas().sort_values(["doc_id", "label", *FEATURES], ignore_index=True)
    return fit_trees(table[list(FEATURES)].to_numpy(np.float64), table["label"].to_numpy(np.float64), list(FEATURES.values()))


def judge_quality(docs: DataFrame, model: TreeModel, threshold: float = 0.5) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed`` marks documents with fewer than ten words or over 20% of
    their words in repeated runs; ``kept`` is false for them, and otherwise true
    if the trees give at least ``threshold``. A null text counts as empty.
    Repeated rows are judged alike, each on its own row.
    """
    return docs.select("doc_id", _statistics_column("text", model, threshold).alias("s")).select("doc_id", "s.*")


def keep_good_documents(docs: DataFrame, model: TreeModel, threshold: float = 0.5) -> DataFrame:
    """The documents that ``judge_quality`` keeps, all columns as they were."""
    return docs.where(_statistics_column("text", model, threshold)["kept"])
