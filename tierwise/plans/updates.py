"""Keep a stored month's audience up to date without rebuilding it.

Beside the audience the store keeps its support: for every audience row, the rules
that select it. Late visits and new rules add support, a removed rule takes its own
away, and a row leaves the audience with its last support. What changed is found by
comparing rules and source files with those of the last update.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tierwise.config import RULE_KINDS, Bounds
from tierwise.operators.audience import AUDIENCE_COLS, HIT_COLS, AudienceSources, kind_hits
from tierwise.operators.rules import prepare_rules
from tierwise.plans.monthly import KIND_SOURCES
from tierwise.schemas import AUDIENCE, SEGMENT_RULES
from tierwise.session import checkpoint_root
from tierwise.sources.changes import rows_of_files, stored_files
from tierwise.sources.datasets import StageStore, scan_dataset_month
from tierwise.sources.tables import Tables, in_months

_RULE = ["kind", "text", "segment"]
_SUPPORT = StructType([StructField(c, StringType()) for c in HIT_COLS])
_INPUTS = StructType([StructField(c, StringType()) for c in ("source", *_RULE, "month")])


def _replace_month(rows: DataFrame, path: str, month: str, fmt: str) -> None:
    """Make ``rows`` the whole of one month's partition, also if there are none."""
    rows.drop("month").write.format(fmt).mode("overwrite").save(f"{path}/month={month}")


def _changed_hits(
    sources: AudienceSources,
    month: str,
    now: dict[str, set[str] | None],
    before: dict[str, set[str]],
    kept: DataFrame,
    added: DataFrame,
    bounds: Bounds,
) -> tuple[list[DataFrame], list[str]]:
    """New support rows, and the kinds whose old support is void."""
    old_rules, new_rules, all_rules = (prepare_rules(r, month, bounds) for r in (kept, added, kept.unionByName(added)))
    hits, void = [], []
    for kind in RULE_KINDS:
        *catalog, visits = KIND_SOURCES[kind]
        files = now[visits]
        same_catalog = all(now[c] is not None and now[c] == before.get(c, set()) for c in catalog)
        if files is None or before.get(visits, set()) - files or not same_catalog:
            # Rows may be gone, or old visits may match anew: select again from all visits.
            void.append(kind)
            hits.append(kind_hits(sources, all_rules, kind, [month], bounds))
            continue
        if new := files - before.get(visits, set()):
            late = replace(sources, **{visits: rows_of_files(getattr(sources, visits), new)})
            hits.append(kind_hits(late, old_rules, kind, [month], bounds))
        if new_rules.counts[kind]:
            hits.append(kind_hits(sources, new_rules, kind, [month], bounds))
    return hits, void


def update_audience(tables: Tables, month: str, store: StageStore, bounds: Bounds = Bounds()) -> DataFrame:
    """Bring the stored audience of ``month`` up to date and return it.

    The result equals a fresh build from the tables as they are now; other months stay
    as they are. The first call builds the month. Later ones read only visit files that
    are new, or all of the month's visits for rules that are new. A source file that
    was replaced or removed, or a changed website catalog, voids the support of the
    rule kinds that read it, and they alone are built again. Tables that aren't read
    from files always count as changed.

    The month's inputs are recorded last, so an update that was stopped is made up for
    by the next one.
    """
    tables = tables.scoped([month])
    sources = AudienceSources.from_tables(tables)
    rules = in_months(tables.table("segment_rules"), month).distinct()
    spark = rules.sparkSession
    checkpoint_root(spark)
    now = {name: stored_files(in_months(getattr(sources, name), month)) for name in AudienceSources.__dataclass_fields__}
    inputs = scan_dataset_month(spark, store.support_inputs, month, _INPUTS, store.fmt, missing_ok=True)
    before: dict[str, set[str]] = {}
    for row in inputs.where("source != 'rule'").collect():
        before.setdefault(row.source, set()).add(row.text)

    known = inputs.where("source = 'rule'").select(*SEGMENT_RULES.fieldNames())
    kept, added = rules.join(known, _RULE, "left_semi"), rules.join(known, _RULE, "left_anti")
    hits, void = _changed_hits(sources, month, now, before, kept, added, bounds)
    if not hits and known.join(rules, _RULE, "left_anti").isEmpty():
        return scan_dataset_month(spark, store.audience, month, AUDIENCE, store.fmt)

    support = scan_dataset_month(spark, store.support, month, _SUPPORT, store.fmt, missing_ok=True)
    support = support.where(~F.col("kind").isin(void)).join(kept, _RULE, "left_semi")
    for frame in hits:
        support = support.unionByName(frame.select(*HIT_COLS))
    # Stored apart first: the old support is read while the new one is written.
    support = support.distinct().checkpoint()
    _replace_month(support, store.support, month, store.fmt)
    _replace_month(support.select(*AUDIENCE_COLS).distinct(), store.audience, month, store.fmt)
    files = [(name, None, file, None, month) for name, found in now.items() for file in found or ()]
    recorded = rules.select(F.lit("rule").alias("source"), *_RULE, "month").unionByName(spark.createDataFrame(files, _INPUTS)).checkpoint()
    _replace_month(recorded, store.support_inputs, month, store.fmt)
    return scan_dataset_month(spark, store.audience, month, AUDIENCE, store.fmt)


def audience_changes(before: DataFrame, after: DataFrame, columns: Sequence[str] = tuple(AUDIENCE_COLS)) -> DataFrame:
    """Distinct rows that only one of two audiences has, as ``added`` or ``removed`` in ``change``."""
    sides = before.select(*columns, F.lit(True).alias("_old")).unionByName(after.select(*columns, F.lit(False).alias("_old")))
    only = sides.groupBy(*columns).agg(F.bool_and("_old").alias("_gone"), F.bool_or("_old").alias("_old")).where(F.col("_gone") == F.col("_old"))
    return only.select(*columns, F.when(F.col("_gone"), "removed").otherwise("added").alias("change"))


__all__ = ["audience_changes", "update_audience"]
