"""Licence scan by digests of canonical texts.

A text and every single line of it are brought to one canonical form: lower
case, no copyright lines, one spelling for equivalent words, no punctuation and
single spaces. Their digests are joined with those of known licences, so a text
counts only if it matches a licence from end to end. Only DataFrame operations
are used, and no text leaves the task that reads it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.license_texts import LICENSE_TEXTS
from tierwise.llm.text import present

# Spellings that mean the same in a licence, as (pattern, replacement). Compounds become
# two words, as a line break may part them.
EQUIVALENT_SPELLINGS = (
    (r"\blicen[cs]e", "license"),
    (r"\bsub[- ]?licen[cs]e", "sub license"),
    (r"\bv(?:er(?:sion|\.)?|\.)? ?(?=\d)", "version "),
    (r"\bnon[- ]?infringement\b", "non infringement"),
    (r"\bnon[- ]?commercial\b", "non commercial"),
    (r"\bmerchantibility\b", "merchantability"),
    (r"\bhttps\b", "http"),
    (r"&", " and "),
)
# A line of the terms can begin with the same word or with an item "(c)", depending on where it is broken.
_TERMS = r"(?!\s+(?:notices?|holders?|owners?|licen[cs]es?|laws?|statements?|interests?|disclaimers?|and|or|on|in|to|under|the|you|representations)\b)"
_COPYRIGHT_LINE = rf"^\s*(?:copyright\b|\(c\)|©){_TERMS}.*$|^\s*all rights reserved\.?\s*$"


def canonical_line(line: Column) -> Column:
    """Canonical form of one line; empty for a copyright line."""
    line = F.regexp_replace(F.lower(line), _COPYRIGHT_LINE, "")
    for pattern, spelling in EQUIVALENT_SPELLINGS:
        line = F.regexp_replace(line, pattern, spelling)
    return F.trim(F.regexp_replace(line, r"[^\p{L}\p{N}]+", " "))


def _digests(text: str) -> tuple[Column, Column]:
    """Digest of the whole text, and of each line that has text."""
    lines = F.filter(F.transform(F.split(present(text), r"\r?\n|\r"), canonical_line), lambda line: line != "")
    return F.sha2(F.array_join(lines, " "), 256), F.transform(lines, lambda line: F.sha2(line, 256))


def known_licenses(spark: SparkSession, texts: Iterable[tuple[str, str]] = LICENSE_TEXTS) -> DataFrame:
    """``(license, digest)`` of licence texts, each digest once."""
    table = spark.createDataFrame([*texts], "license string, text string")
    return table.select("license", _digests("text")[0].alias("digest")).groupBy("digest").agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Find documents that are a known licence, and lines that are one.

    ``known`` has ``license`` and ``digest`` and is a hand-kept list, small enough
    for every task. Returns one row per match: ``doc_id``, ``line`` (0 for the
    whole text, else the position among the lines that have text) and
    ``license``. Texts without a match, null and empty ones among them, have no
    row; repeated documents each have theirs.
    """
    whole, lines = _digests("text")
    parts = docs.select("doc_id", F.posexplode(F.array_prepend(lines, whole)).alias("line", "digest"))
    return parts.join(F.broadcast(known), "digest").select("doc_id", "line", "license")
