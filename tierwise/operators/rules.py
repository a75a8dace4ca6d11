"""The hand-kept audience rule list as a typed, validated table.

A rule is ``(kind, text, segment, month)``: ``gws`` matches a label pattern,
``kw`` a keyword inside catalogued website names, ``ws`` an exact website and
``sh`` an exact server host name. Each rule only selects visits of its own month.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierwise.config import RULE_KINDS, Bounds
from tierwise.schemas import SEGMENT_RULES, require_columns


_RULE_TARGETS = StructType(
    [StructField("text", StringType()), StructField("segment", StringType()), StructField("month", StringType())]
)


class InvalidRules(ValueError):
    """A rule has an unknown kind or a missing field."""


def _kind_codes() -> list[str]:
    return list(RULE_KINDS)


def rules_table(spark: SparkSession, rules: Iterable[tuple]) -> DataFrame:
    """A typed rule table from ``(kind, text, segment, month)`` tuples.

    ``text`` may be a list of websites or hosts, giving one row per listed
    value. No tuples give an empty table with the rule schema.
    """
    rows = []
    for kind, text, segment, month in rules:
        texts = [text] if isinstance(text, str) or text is None else list(text)
        rows += [(kind, t, segment, month) for t in texts]
    return spark.createDataFrame(rows, SEGMENT_RULES)


def load_rules(rules: DataFrame) -> DataFrame:
    """Typed rule table with readable kinds, one row per distinct rule.

    Kind codes become ``label``, ``keyword``, ``domain`` and ``hostname``. An
    unknown code or a null field fails the job when the table is computed. Text
    is kept exactly as stored.
    """
    rules = require_columns(rules, SEGMENT_RULES, "segment_rules")
    bad_fields = F.col("text").isNull() | F.col("segment").isNull() | F.col("month").isNull()
    chain = None
    for code, name in RULE_KINDS.items():
        chain = (F.when if chain is None else chain.when)(F.col("kind") == code, F.lit(name))
    kind = F.when(bad_fields, F.raise_error(F.lit("rule with a null field"))).otherwise(
        chain.otherwise(F.raise_error(F.concat(F.lit("unknown rule kind: "), F.coalesce(F.col("kind"), F.lit("NULL")))))
    )
    return rules.select(kind.alias("kind"), "text", "segment", "month").distinct()


@dataclass(frozen=True)
class RuleSet:
    """The distinct rules of some months, split by kind, each side size-checked.

    ``broadcast[kind]`` tells whether that kind's rules were counted small enough
    to broadcast to every task.
    """

    by_kind: dict[str, DataFrame]
    counts: dict[str, int]

    def rules(self, code: str) -> DataFrame:
        return self.by_kind[code]

    def broadcastable(self, code: str, bounds: Bounds) -> bool:
        return self.counts[code] <= bounds.max_broadcast_rows


def prepare_rules(rules: DataFrame, months: str | Sequence[str], bounds: Bounds = Bounds()) -> RuleSet:
    """Validate the rules of ``months`` and split them by kind.

    The rule list is hand-kept and small: at most ``bounds.max_local_rules + 1``
    distinct rules are fetched in one bounded job, validated, and turned into
    local tables, so the audience plan neither re-reads nor re-shuffles them.
    A longer list stays distributed and is validated by one aggregation. Either
    way an unknown kind or a null field raises :class:`InvalidRules` before any
    visit is read, and a repeated rule is kept once.
    """
    months = [months] if isinstance(months, str) else list(months)
    rules = require_columns(rules, SEGMENT_RULES, "segment_rules")
    of_months = rules.where(F.col("month").isin(months)).distinct()
    fetched = of_months.limit(bounds.max_local_rules + 1).collect()
    if len(fetched) <= bounds.max_local_rules:
        bad = sorted({str(r["kind"]) for r in fetched if r["kind"] not in RULE_KINDS or r["text"] is None or r["segment"] is None})
        if bad:
            raise InvalidRules(f"invalid rules for months {months}: kinds {bad}")
        spark = rules.sparkSession
        by_kind, counts = {}, {}
        for code in RULE_KINDS:
            rows = [(r["text"], r["segment"], r["month"]) for r in fetched if r["kind"] == code]
            by_kind[code] = spark.createDataFrame(rows, _RULE_TARGETS)
            counts[code] = len(rows)
        return RuleSet(by_kind, counts)
    invalid = (
        ~F.coalesce(F.col("kind").isin(_kind_codes()), F.lit(False))
        | F.col("text").isNull()
        | F.col("segment").isNull()
    )
    aggs = [F.sum(F.when(invalid, 1).otherwise(0)).alias("invalid"),
            F.collect_set(F.when(invalid, F.coalesce(F.col("kind"), F.lit("NULL")))).alias("bad_kinds")]
    aggs += [F.sum(F.when(F.col("kind") == code, 1).otherwise(0)).alias(code) for code in RULE_KINDS]
    stats = of_months.agg(*aggs).first()
    if stats["invalid"]:
        raise InvalidRules(f"invalid rules for months {months}: kinds {sorted(stats['bad_kinds'])}")
    counts = {code: int(stats[code] or 0) for code in RULE_KINDS}
    by_kind = {code: of_months.where(F.col("kind") == code).select("text", "segment", "month") for code in RULE_KINDS}
    return RuleSet(by_kind, counts)
