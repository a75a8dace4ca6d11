"""Declared schemas of the raw tables and of every stage output.

Tables are always read with these schemas (never inferred), and
:func:`require_columns` fails a run before anything is written when an input
lacks a column or stores it with another type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


S, L, D, I = StringType(), LongType(), DoubleType(), IntegerType()

DOMAIN_VISITS = _schema(("id", S), ("domainname", S), ("visit_ts", TimestampType()), ("month", S))
HOST_VISITS = _schema(("id", S), ("server_hostname", S), ("visit_ts", TimestampType()), ("month", S))
LABELLED_VISITS = _schema(("id", S), ("label", S), ("domainname", ArrayType(S)), ("month", S))
DOMAIN_CATALOG = _schema(("domainname", S), ("month", S))
DOMAIN_TRAFFIC = _schema(("domainname", S), ("session_hit_cnt", L), ("month", S))
CAMPAIGN_RESPONSES = _schema(
    ("id", S),
    ("product", S),
    ("campaign_type", S),
    ("sent", L),
    ("clicked", L),
    ("filledform", L),
    ("month", S),
)
MODEL_SNAPSHOT = _schema(("id", S), ("score", D))
SEGMENT_RULES = _schema(("kind", S), ("text", S), ("segment", S), ("month", S))

RAW_TABLES: dict[str, StructType] = {
    "domain_visits": DOMAIN_VISITS,
    "host_visits": HOST_VISITS,
    "labelled_visits": LABELLED_VISITS,
    "domain_catalog": DOMAIN_CATALOG,
    "domain_traffic": DOMAIN_TRAFFIC,
    "campaign_responses": CAMPAIGN_RESPONSES,
    "model_snapshot": MODEL_SNAPSHOT,
    "segment_rules": SEGMENT_RULES,
}

AUDIENCE = _schema(("id", S), ("segment", S), ("domainname", S), ("month", S))


def funnel_columns(cohorts: tuple[str, ...] = ("all", "paid", "free")) -> list[str]:
    """Counter and rate columns of the back-test, cohort by cohort."""
    cols = []
    for c in cohorts:
        cols += [f"{x}_{c}_prod" for x in ("sent", "clicked", "filledform", "ctr", "cvr", "lead10k")]
    return cols


def _funnel_fields(cohorts: tuple[str, ...]) -> list[tuple[str, DataType]]:
    return [(c, D if c.split("_")[0] in ("ctr", "cvr", "lead10k") else L) for c in funnel_columns(cohorts)]


BACKTEST = _schema(("domainname", S), ("segment", S), *_funnel_fields(("all", "paid", "free")), ("month", S))

SIZED = _schema(
    ("domainname", S),
    ("segment", S),
    *_funnel_fields(("all",)),
    ("lead10k_paid_prod", D),
    ("session_hit_cnt", L),
    ("tps", D),
    ("month", S),
)

TIERS = _schema(
    ("risk_group", S),
    ("domainname", S),
    ("segment", S),
    *_funnel_fields(("all",)),
    ("tps", D),
    ("filledform_all_prod_ntile", I),
    ("ctr_all_prod_ntile", I),
    ("cvr_all_prod_ntile", I),
    ("lead10k_all_prod_ntile", I),
    ("tps_ntile", I),
    ("month", S),
)

# Campaign counters of each visitor and month.
VISITOR_TOTALS = _schema(("id", S), *[(f"{x}_{c}_prod", L) for c in ("all", "paid", "free") for x in ("sent", "clicked", "filledform")], ("month", S))

# What each stage of the monthly run stores.
STAGES: dict[str, StructType] = {"audience": AUDIENCE, "totals": VISITOR_TOTALS, "backtest": BACKTEST, "sized": SIZED, "tiers": TIERS}


class SchemaMismatch(ValueError):
    """An input lacks a required column or stores it with another type."""


def check_schema(actual: StructType, required: StructType, what: str = "input") -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` has every required column and type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for f in required.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name!r}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name!r} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def require_columns(df: DataFrame, required: StructType, what: str = "input") -> DataFrame:
    """Check ``df`` against ``required`` and return it with the required columns in order."""
    check_schema(df.schema, required, what)
    return df.select(*required.fieldNames())
