"""Toxicity by class-conditional Kneser-Ney language models over the letters of words.

Two models spell out each word, one of toxic and one of ordinary documents. They
first predict the word's head (its first letters), then each further letter from
everything before it. Where a class has seen little, it backs off to counts that
both classes share: how many different words of the whole corpus, labelled or not,
go on that way. So a rare or invented word is scored alike by both, unless words
that begin like it are typical of one class.

The difference of the two log-likelihoods is a word's gain. A document's score rests
on the gains of its different words, divided by their number: the mean gain, and the
logarithm of the mean likelihood ratio, which a few toxic words in a long text raise.

All counts are exact and stay in tables that grow with the corpus. Words are dealt out
by their heads, so every count that a word needs lies in its own partition. Documents
read the gains of common words from a broadcast table, whose size has a fixed bound,
and join the others by a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.config import Bounds
from tierwise.llm.quality import labelled_sample
from tierwise.llm.text import present
from tierwise.operators.bounded import broadcast_if_bounded
from tierwise.session import run_folder

DISCOUNT = 0.75
# Letters that are predicted at once; words are dealt out by them.
HEAD_LETTERS = 5
# A common word makes up one of so many uses at least, so there are no more common words than that.
MAX_COMMON_WORDS = 2_000_000
MAX_COMMON_LETTERS = 40
# Gains above this count as this much in the mean likelihood ratio.
MAX_GAIN = 20.0
# Labelled documents that the two weights of the final score are fitted on at most.
MAX_LABELLED = 20_000
# One labelled document in so many serves for the weights, the others for the counts.
WEIGHT_SHARE = 5
_END = "\x03"


@dataclass(frozen=True)
class ToxicityModel:
    """``words`` has the ``gain`` of every known ``word``; ``common`` those of the most
    used ones. ``weights`` are the bias and the weights of a document's two measures."""

    words: DataFrame
    common: DataFrame
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)


def _different_words(text: str) -> Column:
    return F.array_distinct(F.split(F.lower(present(text)), r"[^\p{L}]+"))


def count_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every different ``word`` with the number of documents that use it: all (``uses``),
    those labelled ``toxic`` and those labelled ``ordinary``."""
    marks = labels.where(F.col("toxic").isNotNull()).groupBy(F.col("doc_id").alias("_id")).agg(F.max("toxic").alias("toxic"))
    # Up to a counted size the marks go to the texts; beyond it both are shuffled.
    marks, _ = broadcast_if_bounded(marks, Bounds().max_broadcast_rows)
    marked = docs.select("doc_id", "text").join(marks, F.col("doc_id") == F.col("_id"), "left")
    rows = marked.select(F.explode(_different_words("text")).alias("word"), "toxic").where("word <> ''")
    return rows.groupBy("word").agg(
        F.count(F.lit(1)).alias("uses"), F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary")
    )


def _chance(seen: Column, kinds: Column, total: Column, shared: Column) -> Column:
    """Discounted share of ``seen`` in ``total``; what the ``kinds`` of continuations
    gave up is dealt out by the ``shared`` chance."""
    own = (F.greatest(seen - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds * shared) / total
    return F.when(total > 0, own).otherwise(shared)


def word_gains(counts: DataFrame) -> DataFrame:
    """``word``, ``uses`` and ``gain``: its toxic minus its ordinary log-likelihood.

    ``counts`` is the result of ``count_words``; it is read twice.
    """
    ended = F.concat("word", F.lit(_END))
    headed = counts.withColumn("head", F.left(ended, F.lit(HEAD_LETTERS)))
    heads = headed.groupBy("head").agg(F.count(F.lit(1)).alias("words"), F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    whole = heads.agg(
        F.sum("words").alias("words"),
        *[F.sum(c).alias(c) for c in ("toxic", "ordinary")],
        *[F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("toxic", "ordinary")],
    ).first()

    # One row for the head of each word and one for each longer beginning.
    lengths = F.sequence(F.length("head"), F.length(ended))
    rows = headed.repartition("head").select("head", "word", "uses", "toxic", "ordinary", F.explode(lengths).alias("n"))
    rows = rows.withColumn("part", F.left(ended, F.col("n"))).withColumn("before", F.left(ended, F.col("n") - 1))
    same, first = Window.partitionBy("head", "part"), Window.partitionBy("head", "part").orderBy("word")
    rows = rows.select(
        "head", "word", "uses", "toxic", "ordinary", "before",
        (F.col("n") == F.length("head")).alias("at_head"),
        (F.row_number().over(first) == 1).alias("first"),
        F.count(F.lit(1)).over(same).alias("words_seen"),
        *[F.sum(c).over(same).alias(f"{c}_seen") for c in ("toxic", "ordinary")],
    )
    siblings = Window.partitionBy("head", "before")

    def of_all(over_siblings: Column, name: str) -> Column:
        return F.when(F.col("at_head"), F.lit(whole[name] or 0)).otherwise(over_siblings.over(siblings))

    shared = F.col("words_seen") / of_all(F.count(F.lit(1)), "words")
    chances = [
        _chance(F.col(f"{c}_seen"), of_all(F.count_if(F.col("first") & (F.col(f"{c}_seen") > 0)), f"{c}_kinds"), of_all(F.sum(c), c), shared).alias(f"{c}_chance")
        for c in ("toxic", "ordinary")
    ]
    gain = F.sum(F.log("toxic_chance") - F.log("ordinary_chance"))
    return rows.select("head", "word", "uses", *chances).groupBy("head", "word", "uses").agg(F.round(gain, 6).alias("gain")).drop("head")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """Fit both models and the weights of the score.

    ``labels`` has ``doc_id`` and ``toxic``; pass only the rows that may be learnt
    from. The backoff counts cover every document. Without toxic or without
    ordinary labels every text gets the same even score.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "toxicity")
    # The weights are fitted on documents whose own words the models have not counted.
    counted = F.pmod(F.xxhash64("doc_id"), F.lit(WEIGHT_SHARE)) > 0
    count_words(docs, labels.where(counted)).write.parquet(f"{folder}/counts")
    word_gains(spark.read.parquet(f"{folder}/counts")).write.parquet(f"{folder}/gains")
    words = spark.read.parquet(f"{folder}/gains")
    uses = words.agg(F.sum("uses")).first()[0] or 0
    common = words.where((F.col("uses") * MAX_COMMON_WORDS >= uses) & (F.length("word") <= MAX_COMMON_LETTERS))
    model = ToxicityModel(words.select("word", "gain"), common.select("word", "gain"))
    sample = labelled_sample(docs, labels.where(~counted), "toxic", max_labelled)
    rows = measure_texts(sample, model, "label").toArrow().to_pandas()
    return ToxicityModel(model.words, model.common, _fit_weights(rows[["mean", "ratio"]].to_numpy(), rows["label"].to_numpy()))


def _fit_weights(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float, float]:
    """Logistic regression with a weak pull towards zero."""
    if len(np.unique(y)) < 2:
        return 0.0, 0.0, 0.0
    order = np.lexsort((*x.T, y))
    x, y = np.column_stack([np.ones(len(y)), x])[order], y[order]
    w, ridge = np.zeros(3), np.diag([1e-3, 1e-1, 1e-1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (y - p) - ridge @ w)
    return tuple(map(float, w))


def measure_texts(docs: DataFrame, model: ToxicityModel, *keep: str) -> DataFrame:
    """The columns ``keep`` of each row with the ``mean`` gain of its different words and
    the logarithm of their mean likelihood ``ratio``. Words that the model does not
    know gain nothing; without words both measures are zero."""
    keys = [*keep, "_text"]
    # An empty word, whose gain is null, marks each row, so rows without words and repeated rows stay.
    words = F.array_distinct(F.concat(F.array(F.lit("")), _different_words("text")))
    # The text is hashed before its words become rows, once a text and not once a word.
    texts = docs.select(*keep, F.hash("text").alias("_text"), words.alias("_words"))
    rows = texts.select(*keys, F.explode("_words").alias("word"))
    common = F.broadcast(model.common.union(docs.sparkSession.sql("SELECT '' AS word, CAST(NULL AS DOUBLE) AS gain")))
    rare = rows.join(F.broadcast(common.select("word")), "word", "left_anti").join(model.words, "word", "left")
    gains = rows.join(common, "word").select(*keys, "gain").union(rare.select(*keys, F.coalesce("gain", F.lit(0.0))))
    sums = gains.groupBy(*keys).agg(
        F.count_if(F.col("gain").isNull()).alias("_rows"),
        F.avg("gain").alias("mean"),
        F.log(F.avg(F.exp(F.least("gain", F.when(F.col("gain").isNotNull(), F.lit(MAX_GAIN)))))).alias("ratio"),
    )
    measures = [F.round(F.coalesce(c, F.lit(0.0)), 6).alias(c) for c in ("mean", "ratio")]
    return sums.select(*keep, *measures, F.explode(F.sequence(F.lit(1), F.col("_rows").cast("int")))).drop("col")


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is more likely toxic) and ``predicted``
    (1 from ``threshold`` on), one row for each row of ``docs``. A text without words,
    or null, gets the score of a text that both models find equally likely."""
    bias, mean, ratio = model.weights
    score = 1 / (1 + F.exp(-(bias + mean * F.col("mean") + ratio * F.col("ratio"))))
    return measure_texts(docs, model, "doc_id").select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
