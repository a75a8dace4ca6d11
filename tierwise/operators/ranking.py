"""Exact ranks, deciles and quantiles without gathering a group in one task.

A global ``ntile`` or an exact quantile needs each row's position in a total
order. Spark's ``ntile`` window sorts a whole group in one task. That is kept
for inputs counted small; larger inputs use a range-partitioned plan:

1. range-partition on ``(group, order keys)`` and sort inside each partition;
2. tag rows with their partition and position in it, then ``checkpoint`` so the
   sampled range boundaries are frozen for the steps below;
3. count rows per ``(group, partition)``, a table of groups x partitions rows,
   and turn it into per-block offsets with a window over that small table;
4. rank = offset of the block + position inside the block.

Every step is parallel; no task holds more than one range partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.config import Bounds
from tierwise.operators.bounded import broadcast_if_bounded
from tierwise.session import checkpoint_root

# Points of the quantile summary that narrows down the borders of tiles.
GRID = 1000
_PART, _POS, _LOCAL = "_range_part", "_range_pos", "_range_local"


def _asc(cols: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def choose_method(rows: int, bounds: Bounds, method: str) -> str:
    """``window`` when ``rows`` fits one task under the bound, else ``distributed``."""
    if method != "auto":
        return method
    return "window" if rows <= bounds.max_single_task_rows else "distributed"


def rank_in_window(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], rank_col: str, size_col: str) -> DataFrame:
    """Built-in ``row_number`` per group; one task sorts a whole group."""
    group = Window.partitionBy(*group_cols)
    return df.select(
        "*",
        F.row_number().over(group.orderBy(*_asc(order_cols))).alias(rank_col),
        F.count(F.lit(1)).over(group).alias(size_col),
    )


def rank_by_ranges(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rank_col: str,
    size_col: str,
    rows: int,
    bounds: Bounds,
) -> DataFrame:
    """Range-partitioned ranking (see module notes); exact and fully parallel."""
    checkpoint_root(df.sparkSession)
    keys = [*group_cols, *order_cols]
    parts = max(1, math.ceil(rows / bounds.rows_per_range))
    tagged = (
        df.repartitionByRange(parts, *_asc(keys))
        .sortWithinPartitions(*_asc(keys))
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_POS))
        .withColumn(_LOCAL, F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33))
        .drop(_POS)
        .checkpoint(eager=True)
    )
    blocks = tagged.groupBy(*group_cols, _PART).agg(
        F.count(F.lit(1)).alias("_block_rows"), F.min(_LOCAL).alias("_block_first")
    )
    in_group = Window.partitionBy(*group_cols)
    blocks = blocks.select(
        *group_cols,
        _PART,
        "_block_first",
        F.coalesce(
            F.sum("_block_rows").over(in_group.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_block_before"),
        F.sum("_block_rows").over(in_group).alias(size_col),
    )
    small, _ = broadcast_if_bounded(blocks, bounds.max_broadcast_rows)
    b = small.alias("b")
    t = tagged.alias("t")
    cond = _null_safe_on(t, b, group_cols) & (F.col(f"t.{_PART}") == F.col(f"b.{_PART}"))
    joined = t.join(b, cond)
    rank = F.col("b._block_before") + (F.col(f"t.{_LOCAL}") - F.col("b._block_first")) + F.lit(1)
    return joined.select(
        *[F.col(f"t.{c}") for c in df.columns], rank.cast("long").alias(rank_col), F.col(f"b.{size_col}").cast("long").alias(size_col)
    )


def global_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    rank_col: str = "rank",
    size_col: str = "group_rows",
    bounds: Bounds = Bounds(),
    method: str = "auto",
    rows: int | None = None,
) -> DataFrame:
    """Add each row's 1-based position within its group, ordered ascending with
    nulls first, and the group's row count.

    ``method`` is ``window``, ``distributed`` or ``auto`` (count, then pick by
    ``bounds.max_single_task_rows``).
    """
    if method == "auto" or method == "distributed":
        rows = df.count() if rows is None else rows
    chosen = choose_method(rows or 0, bounds, method)
    if chosen == "window":
        return rank_in_window(df, group_cols, order_cols, rank_col, size_col)
    return rank_by_ranges(df, group_cols, order_cols, rank_col, size_col, rows, bounds)


def ntile_of_rank(rank: Column, size: Column, n: int) -> Column:
    """The ``ntile(n)`` bucket of a 1-based rank among ``size`` rows.

    ``min(n, size)`` buckets, sizes differing by at most one, larger ones first.
    """
    base = F.floor(size / F.lit(n)).cast("long")
    extra = size - base * F.lit(n)
    wide = base + F.lit(1)
    narrow = F.greatest(base, F.lit(1))
    first = F.floor((rank - F.lit(1)) / wide) + F.lit(1)
    rest = extra + F.floor((rank - F.lit(1) - extra * wide) / narrow) + F.lit(1)
    return F.when(rank <= extra * wide, first).otherwise(rest).cast("int")


def unpivot_metrics(df: DataFrame, keys: Sequence[str], metrics: Sequence[str], value_col: str = "value") -> DataFrame:
    """Long form ``(*keys, metric, value)`` with every metric as a double."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias(value_col)) for m in metrics])
    return df.select(*keys, F.explode(pairs).alias("_m")).select(*keys, "_m.metric", f"_m.{value_col}")


def metric_deciles(
    df: DataFrame,
    metrics: Sequence[str],
    tie_keys: Sequence[str],
    n: int = 10,
    bounds: Bounds = Bounds(),
    method: str = "auto",
    rows: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<metric>_ntile`` for each metric: ascending ``ntile(n)`` over all rows
    (within each ``by`` group, such as a month).

    Rows are ordered by the metric (nulls first), ties by ``tie_keys``, which must
    identify a row. Small inputs use Spark's ``ntile`` window; larger ones are cut at
    selected borders (see :func:`tile_borders`), so no task sorts a group. Pass
    ``rows`` when the row count is known to skip counting.
    """
    if rows is None:
        rows = df.count() if method in ("auto", "distributed") else 0
    if choose_method(rows, bounds, method) == "window":
        return df.select(
            "*",
            *[
                F.ntile(n).over(Window.partitionBy(*by).orderBy(*_asc([m, *tie_keys]))).alias(f"{m}_ntile")
                for m in metrics
            ],
        )
    borders = tile_borders(df, metrics, tie_keys, n, bounds, by)
    # One row for each group: its list of borders per metric.
    joined = df.join(F.broadcast(borders), list(by)) if by else df.join(F.broadcast(borders), F.lit(True))
    return joined.select(*[df[c] for c in df.columns], *[_tile(m, tie_keys).alias(f"{m}_ntile") for m in metrics])


def _tile(metric: str, tie_keys: Sequence[str]) -> Column:
    """One more than the borders before the row, which is ordered by the metric and then
    the tie keys; nulls come first."""
    position = F.struct(F.col(metric).cast("double").alias("value"), *tie_keys)
    return (F.size(F.filter(f"_{metric}_borders", lambda last: last < position)) + 1).cast("int")


def tile_borders(df: DataFrame, metrics: Sequence[str], tie_keys: Sequence[str], n: int, bounds: Bounds, by: Sequence[str] = ()) -> DataFrame:
    """The last row of each of the first ``n - 1`` tiles of every metric, exactly.

    A quantile summary gives a narrow range of values around each border. Rows below
    the range are counted, and only rows inside it are ranked to find the border's own.
    ``df`` is read once for each of these steps and never stored; keep its plan short.
    Returns ``*by`` and for each metric a list ``_{metric}_borders`` of positions.
    """
    checkpoint_root(df.sparkSession)
    group = [*by, "metric"]
    long = unpivot_metrics(df, [*by, *tie_keys], metrics)
    grid = F.percentile_approx("value", [i / GRID for i in range(GRID + 1)], 20 * GRID)
    stats = long.groupBy(*group).agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("value").isNull()).alias("_nulls"), grid.alias("_grid"))

    def border(b: Column) -> Column:
        """Rank of the border's row, and the range that its value lies in (open ends are null)."""
        rank = b * F.floor(F.col("_n") / n) + F.least(b, F.col("_n") % n)
        at = (rank - F.col("_nulls")) / (F.col("_n") - F.col("_nulls")) * GRID
        low, high = (F.try_element_at("_grid", F.greatest(i, F.lit(1)).cast("int")) for i in (F.floor(at), F.ceil(at) + 2))
        return F.struct(
            b.alias("b"), rank.alias("rank"), F.when(F.floor(at) >= 1, low).alias("low"), F.when(F.ceil(at) + 2 <= GRID + 1, high).alias("high"), (rank <= F.col("_nulls")).alias("null")
        )

    ranges = stats.select(*group, "_nulls", F.transform(F.sequence(F.lit(1), F.lit(n - 1)), border).alias("_borders")).checkpoint()
    ranged = long.join(F.broadcast(ranges), group)
    value, null = F.col("value"), F.col("value").isNull()

    def inside(r: Column) -> Column:
        above = r["low"].isNull() | (value >= r["low"])
        return F.when(r["null"] | null, r["null"] & null).otherwise(above & (r["high"].isNull() | (value <= r["high"])))

    below = [F.count_if(~null & (value < F.col("_borders")[i]["low"])).alias(f"_{i}") for i in range(n - 1)]
    counts = ranged.groupBy(*group).agg(*below).select(*group, F.posexplode(F.array(*[f"_{i}" for i in range(n - 1)])).alias("_at", "_below"))
    near = ranged.select(*group, "_nulls", F.struct("value", *tie_keys).alias("_row"), F.explode(F.filter("_borders", inside)).alias("_border"))
    near = near.select(*group, "_nulls", "_row", (F.col("_border.b") - 1).alias("_at"), "_border.rank", "_border.null")
    ranked = global_rank(near, [*group, "_at"], ["_row"], "_place", "_size", bounds)
    skipped = F.when(F.col("null"), 0).otherwise(F.col("_nulls") + F.col("_below"))
    found = ranked.join(F.broadcast(counts), [*group, "_at"]).where(F.col("_place") + skipped == F.col("rank"))
    lists = [F.collect_list(F.when(F.col("metric") == m, F.col("_row"))).alias(f"_{m}_borders") for m in metrics]
    # Stored, as it is a few rows that every task needs.
    return found.groupBy(*by).agg(*lists).checkpoint()


def quantile_columns(value_col: str, probs: dict[str, float], rank_col: str = "_rank", size_col: str = "_size") -> tuple[list[Column], list[Column]]:
    """Aggregates that pick order statistics from ranked rows, and the final quantiles.

    Returns ``(aggregates, finals)``: the aggregates keep, per group, the two
    values around each wanted position; the finals (over the aggregated row)
    interpolate ``v[lo] + (v[hi] - v[lo]) * f`` with ``lo, hi`` the floor and
    ceiling of ``p * (n - 1)`` and ``f`` its fraction.
    """
    n = F.col(size_col)
    aggs = [F.max(n).alias("_n")]
    finals = []
    for name, p in probs.items():
        position = F.lit(p) * (n - F.lit(1))
        lo = (F.floor(position) + F.lit(1)).cast("long")
        hi = (F.ceil(position) + F.lit(1)).cast("long")
        aggs.append(F.max(F.when(F.col(rank_col) == lo, F.col(value_col))).alias(f"_{name}_lo"))
        aggs.append(F.max(F.when(F.col(rank_col) == hi, F.col(value_col))).alias(f"_{name}_hi"))
        at = F.lit(p) * (F.col("_n") - F.lit(1))
        frac = at - F.floor(at)
        finals.append((F.col(f"_{name}_lo") + (F.col(f"_{name}_hi") - F.col(f"_{name}_lo")) * frac).alias(name))
    return aggs, finals


def exact_quantiles(
    long: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
    bounds: Bounds = Bounds(),
    method: str = "auto",
    rows: int | None = None,
    extra_aggs: dict[str, Column] | None = None,
) -> DataFrame:
    """Exact quantiles per group with linear interpolation between order statistics.

    Output: ``*group_cols``, any ``extra_aggs`` (name to aggregate, computed over
    the same non-null values in the same aggregation) and one column per name in ``probs``, for
    groups with at least one non-null value. Values 1, 2, 3, 10 give 1.75, 2.5
    and 4.75 at the quartiles. Rows are ranked within each group (see
    :func:`global_rank`), then one aggregation picks the values around each
    wanted position. ``rows``, when known, bounds the input size.
    """
    # Equal values may take any order, so a tie key lets ranges split a common value.
    tie = F.xxhash64(F.monotonically_increasing_id()).alias("_tie")
    values = long.where(F.col(value_col).isNotNull()).select(*group_cols, value_col, tie)
    ranked = global_rank(values, group_cols, [value_col, "_tie"], "_rank", "_size", bounds, method, rows)
    aggs, finals = quantile_columns(value_col, probs)
    extra = extra_aggs or {}
    picked = ranked.groupBy(*group_cols).agg(*[agg.alias(name) for name, agg in extra.items()], *aggs)
    return picked.select(*group_cols, *extra, *finals)
