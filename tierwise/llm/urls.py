"""URL filter: site rules first, then a weighted vocabulary of unwanted terms."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class SiteRule:
    """Decides for a host, its subdomains, and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


# Example rule list; pass your own to ``judge_urls``.
SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)

# Example vocabulary, used where the caller has no table of terms. One strict term is
# enough to block a URL; soft terms only count together.
STRICT_TERMS = ("adult", "casino", "escort", "hentai", "milf", "nude", "porn", "porno", "sex", "viagra", "warez", "xxx")
SOFT_TERMS = (
    "ads", "bet", "bets", "betting", "bingo", "bonus", "cam", "cheap", "click", "crack", "dating", "farm", "free", "gambling",
    "keygen", "loan", "loans", "lottery", "meds", "payday", "pharmacy", "pills", "poker", "slots", "spam", "track", "tracker", "win",
)
LIMIT = 2
MAX_TERMS = 100_000
TERM_WEIGHTS = dict.fromkeys(STRICT_TERMS, LIMIT) | dict.fromkeys(SOFT_TERMS, 1)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def _lower(text: Column) -> Column:
    """A-Z in lower case, all else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower
    case; empty for a null or a URL without ``://``."""
    return F.coalesce(_lower(F.regexp_extract(url, _PARTS, 1)), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; may be empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def read_terms(terms: DataFrame, limit: int = LIMIT) -> dict[str, int]:
    """Weights from a table of ``term`` and ``strict``; a term that is listed as both is strict.

    The vocabulary is kept by hand and goes to every task: more than ``MAX_TERMS`` terms
    are refused. Null and empty terms are left out.
    """
    named = terms.select(F.lower(F.trim("term")).alias("term"), "strict").where("term <> ''")
    rows = named.groupBy("term").agg(F.bool_or(F.coalesce("strict", F.lit(False))).alias("strict")).limit(MAX_TERMS + 1).collect()
    if len(rows) > MAX_TERMS:
        raise ValueError(f"more than {MAX_TERMS} URL terms")
    return {r["term"]: limit if r["strict"] else 1 for r in rows}


def term_weight(url: str | Column, weights: Mapping[str, int] = TERM_WEIGHTS) -> Column:
    """Summed weight of the different terms in a URL.

    One pass of an Aho-Corasick automaton finds all terms, in any letter case. A
    hit counts only between two characters that are neither letters nor digits,
    and each term counts once.
    """

    @F.pandas_udf("int")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in weights:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def weight(text: str | None) -> int:
            text = f" {(text or '').lower()} "
            found = {t for end, t in automaton.iter(text) if not text[end + 1].isalnum() and not text[end - len(t)].isalnum()}
            return sum(weights[t] for t in found)

        for urls in batches:
            yield urls.map(weight, na_action=None).astype("int32")

    return weigh(url)


def judge_urls(pages: DataFrame, rules: Sequence[SiteRule] = SITE_RULES, weights: Mapping[str, int] = TERM_WEIGHTS, limit: int = LIMIT) -> DataFrame:
    """Judge every page's URL.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest rule that fits,
    else null), ``term_weight`` and ``verdict``: the rule's, or without one
    ``block`` if the terms in the URL weigh ``limit`` or more. A null URL has an
    empty host and path and is allowed. Repeated pages are each judged.
    """
    parts = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"), term_weight("url", weights).alias("term_weight"))
    rule = verdict = None
    for r in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = rule.when(fits, r.name) if rule is not None else F.when(fits, r.name)
        verdict = verdict.when(fits, r.verdict) if verdict is not None else F.when(fits, r.verdict)
    by_terms = F.when(F.col("term_weight") >= limit, BLOCK).otherwise(ALLOW)
    none = F.lit(None).cast("string")
    return parts.select(
        "page_id", "host", "path",
        (none if rule is None else rule).alias("rule"),
        "term_weight",
        (by_terms if verdict is None else F.coalesce(verdict, by_terms)).alias("verdict"),
    )
