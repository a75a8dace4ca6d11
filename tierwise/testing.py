"""Helpers to compare a DataFrame with the rows of a DuckDB statement.

Used by the test-suite: both sides are turned into sorted lists of normalised
tuples (floats compared with a relative tolerance, timestamps in UTC) and
matched as multisets.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

TABLES = (
    "domain_visits",
    "host_visits",
    "labelled_visits",
    "domain_catalog",
    "domain_traffic",
    "campaign_responses",
    "model_snapshot",
    "segment_rules",
    "lineitem",
    "orders",
    "part",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables of ``data_dir`` registered as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, int) and not isinstance(value, bool):
        return ("f", float(value))
    return ("v", value)


def _key(row: tuple):
    return tuple((0, "") if v is None else (1, repr(v)) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-300)
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a == b


def normalise(rows: Iterable[tuple]) -> list[tuple]:
    out = [tuple(None if v is None else _norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df: DataFrame, columns: list[str] | None = None) -> list[tuple]:
    if columns is not None:
        df = df.select(*columns)
    return [tuple(r) for r in df.collect()]


def diff(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> str | None:
    """``None`` when the multisets match, else a short description of the first gap."""
    a, e = normalise(actual), normalise(expected)
    if len(a) != len(e):
        return f"{len(a)} rows, expected {len(e)}"
    # Sorting by repr can separate float neighbours; fall back to a greedy match.
    if all(_close(x, y, rel) for row_a, row_e in zip(a, e) for x, y in zip(row_a, row_e)):
        return None
    remaining = list(e)
    for row in a:
        for i, cand in enumerate(remaining):
            if len(cand) == len(row) and all(_close(x, y, rel) for x, y in zip(row, cand)):
                del remaining[i]
                break
        else:
            return f"unexpected row {row}"
    return None
