"""The text operators applied to whole tables: ``job(spark, data_dir)``.

``data_dir`` holds ``documents.parquet``, ``pages.parquet``, ``labels.parquet`` and
``benchmark.parquet``, each a file or a folder, on any storage that Spark can read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import bpe, dedup, html, licenses, mixing, quality, search, secrets, simhash, toxicity, urls


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = html.extract_main_text(_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and lines that are a known licence text or notice."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"), licenses.known_licenses(spark))


def filter_urls(spark: SparkSession, data_dir: str, terms: str | None = None) -> DataFrame:
    """Allow or block every page by its URL. ``terms`` names a Parquet table of unwanted
    terms (``term``, ``strict``); without it a short example list is used."""
    weights = urls.read_terms(spark.read.parquet(terms)) if terms else urls.TERM_WEIGHTS
    return urls.judge_urls(_table(spark, data_dir, "pages"), weights=weights)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    plan, _ = mixing.plan_mix(_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, tokens and passwords in all documents."""
    return secrets.scan_secrets(_table(spark, data_dir, "documents"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and quality verdict of every document."""
    docs = _table(spark, data_dir, "documents")
    judged = quality.judge_quality(docs, quality.fit_quality(docs, _table(spark, data_dir, "labels")))
    return judged.select("doc_id", *quality.COUNTS, "base_failed", "kept")


def _held_out() -> Column:
    """Whether a document is kept out of training: a quarter of all, by id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; labels of held-out documents are not learnt."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(~_held_out()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def digest_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's tokens and of their decoded text."""
    return bpe.token_digests(_table(spark, data_dir, "documents"), bpe.read_vocabulary())


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document and whether its row stays."""
    groups = dedup.exact_groups(_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def rank_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
