"""Deciles, tiers and exact quantiles: the window plan and the range-partitioned plan agree."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tierwise.config import Bounds
from tierwise.operators.ranking import exact_quantiles, global_rank, metric_deciles
from tierwise.operators.report import box_stats, describe_metrics, metric_moments
from tierwise.operators.tiering import assign_tiers

# Forces the range-partitioned plan on tiny inputs, several rows per partition.
SPREAD = Bounds(max_single_task_rows=0, rows_per_range=4)


def _deciles(spark, values, method, bounds=Bounds()):
    df = spark.createDataFrame([(f"d{i:03d}", 1, v) for i, v in enumerate(values)], "domainname string, session_hit_cnt long, m double")
    out = metric_deciles(df, ["m"], ["domainname", "session_hit_cnt"], 10, bounds, method)
    return {r["domainname"]: r["m_ntile"] for r in out.collect()}


@pytest.mark.parametrize("method,bounds", [("window", Bounds()), ("distributed", SPREAD)])
def test_fewer_rows_than_buckets(spark, method, bounds):
    got = _deciles(spark, [float(v) for v in range(7)], method, bounds)
    assert sorted(got.values()) == list(range(1, 8))


@pytest.mark.parametrize("method,bounds", [("window", Bounds()), ("distributed", SPREAD)])
def test_bucket_sizes_larger_first(spark, method, bounds):
    got = _deciles(spark, [float(v) for v in range(23)], method, bounds)
    sizes = [list(got.values()).count(b) for b in range(1, 11)]
    assert sizes == [3, 3, 3, 2, 2, 2, 2, 2, 2, 2]


def test_nulls_first_and_ties_by_name(spark):
    got = _deciles(spark, [None, 5.0, 5.0, 1.0], "distributed", SPREAD)
    assert got == {"d000": 1, "d003": 2, "d001": 3, "d002": 4}


def test_distributed_equals_builtin_ntile(spark):
    rng = random.Random(7)
    rows = [(f"w{rng.randrange(50):02d}", i, rng.choice([None, 0.0, 1.0, 2.5, float(rng.randrange(5))])) for i in range(211)]
    df = spark.createDataFrame(rows, "domainname string, session_hit_cnt long, m double")
    builtin = df.select(
        "domainname", "session_hit_cnt",
        F.ntile(10).over(Window.orderBy(F.col("m").asc_nulls_first(), "domainname", "session_hit_cnt")).alias("m_ntile"),
    )
    ours = metric_deciles(df, ["m"], ["domainname", "session_hit_cnt"], 10, Bounds(max_single_task_rows=0, rows_per_range=17), "distributed")
    a = sorted(tuple(r) for r in builtin.collect())
    b = sorted(tuple(r) for r in ours.select("domainname", "session_hit_cnt", "m_ntile").collect())
    assert a == b


def test_distributed_plan_has_no_single_partition_exchange(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("domainname"), F.col("id").alias("session_hit_cnt"), (F.col("id") % 7).cast("double").alias("m"))
    out = metric_deciles(df, ["m"], ["domainname", "session_hit_cnt"], 10, SPREAD, "distributed")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_global_rank_groups(spark):
    df = spark.createDataFrame([("a", 3.0), ("a", 1.0), ("b", 2.0), (None, 1.0), ("a", 2.0)], "g string, v double")
    ranked = global_rank(df, ["g"], ["v"], bounds=SPREAD, method="distributed")
    got = sorted(((r["g"], r["v"], r["rank"], r["group_rows"]) for r in ranked.collect()), key=repr)
    want = [("a", 1.0, 1, 3), ("a", 2.0, 2, 3), ("a", 3.0, 3, 3), ("b", 2.0, 1, 1), (None, 1.0, 1, 1)]
    assert got == sorted(want, key=repr)


TIER_CASES = [
    ((8, 7, 1, 1, 6), "1.high"), ((8, 1, 6, 1, 6), "1.high"), ((8, 1, 1, 8, 6), "1.high"),
    ((8, 6, 5, 7, 6), "2.mid"), ((7, 10, 10, 10, 10), "2.mid"), ((6, 5, 1, 1, 6), "2.mid"),
    ((6, 1, 4, 1, 6), "2.mid"), ((6, 1, 1, 4, 6), "2.mid"), ((6, 4, 3, 3, 6), "3.low"),
    ((10, 10, 10, 10, 5), "3.low"), ((5, 10, 10, 10, 10), "3.low"),
]


def test_tier_rules(spark):
    cols = ["filledform_all_prod_ntile", "ctr_all_prod_ntile", "cvr_all_prod_ntile", "tps_ntile", "lead10k_all_prod_ntile"]
    df = spark.createDataFrame([(i, *d) for i, (d, _) in enumerate(TIER_CASES)], ["i", *cols])
    got = {r["i"]: r["risk_group"] for r in assign_tiers(df).collect()}
    assert [got[i] for i in range(len(TIER_CASES))] == [t for _, t in TIER_CASES]


@pytest.mark.parametrize("method,bounds", [("window", Bounds()), ("distributed", SPREAD)])
def test_quartiles_interpolate(spark, method, bounds):
    df = spark.createDataFrame([("x", v) for v in (10.0, 2.0, 1.0, 3.0)] + [("y", 5.0), ("z", None)], "g string, value double")
    q = {r["g"]: (r["q25"], r["q50"], r["q75"]) for r in exact_quantiles(df, ["g"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, bounds, method).collect()}
    assert q["x"] == pytest.approx((1.75, 2.5, 4.75))
    assert q["y"] == (5.0, 5.0, 5.0)
    assert "z" not in q


def _tier_rows(spark, values, group="1.high"):
    cols = "risk_group string, filledform_all_prod long, ctr_all_prod double, cvr_all_prod double, lead10k_all_prod double, tps double"
    return spark.createDataFrame([(group, int(v), v, v, v, v) for v in values], cols)


def test_moments_and_single_value(spark):
    row = metric_moments(_tier_rows(spark, [1.0, 2.0, 3.0, 10.0])).first()
    assert row["avg_ctr"] == pytest.approx(4.0) and row["var_ctr"] == pytest.approx(50 / 3)
    assert metric_moments(_tier_rows(spark, [1.0])).first()["var_ff"] is None


def test_box_stats_and_describe(spark):
    tiers = _tier_rows(spark, [1.0, 2.0, 3.0, 10.0]).unionByName(_tier_rows(spark, [7.0], "2.mid"))
    box = {(r["risk_group"], r["metric"]): r for r in box_stats(tiers, bounds=SPREAD, method="distributed").collect()}
    high = box[("1.high", "tps")]
    assert (high["min"], high["q1"], high["median"], high["q3"], high["max"]) == pytest.approx((1.0, 1.75, 2.5, 4.75, 10.0))
    assert box[("2.mid", "cvr_all_prod")]["median"] == 7.0
    full = tiers
    for c in ("sent_all_prod", "clicked_all_prod"):
        full = full.withColumn(c, F.lit(None).cast("long"))
    for c in ("filledform_all_prod_ntile", "ctr_all_prod_ntile", "cvr_all_prod_ntile", "lead10k_all_prod_ntile", "tps_ntile"):
        full = full.withColumn(c, F.lit(1))
    desc = {r["metric"]: r for r in describe_metrics(full).collect()}
    assert desc["sent_all_prod"]["count"] == 0 and desc["sent_all_prod"]["mean"] is None
    assert desc["tps"]["std"] == pytest.approx(statistics.stdev([1.0, 2.0, 3.0, 10.0, 7.0]))
    assert (desc["tps"]["q25"], desc["tps"]["q50"], desc["tps"]["q75"]) == pytest.approx((2.0, 3.0, 7.0))
    assert desc["tps_ntile"]["std"] == 0.0


@pytest.mark.parametrize("method,bounds", [("window", Bounds()), ("distributed", SPREAD)])
def test_deciles_per_month(spark, method, bounds):
    rows = [(m, f"d{i:02d}", 1, float(i)) for m in ("202401", "202402") for i in range(12 if m == "202401" else 5)]
    df = spark.createDataFrame(rows, "month string, domainname string, session_hit_cnt long, m double")
    out = metric_deciles(df, ["m"], ["domainname", "session_hit_cnt"], 10, bounds, method, by=("month",))
    got = {(r["month"], r["domainname"]): r["m_ntile"] for r in out.collect()}
    assert [got[("202402", f"d{i:02d}")] for i in range(5)] == [1, 2, 3, 4, 5]
    assert [got[("202401", f"d{i:02d}")] for i in range(12)] == [1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 10]


@pytest.mark.parametrize("n", [1, 3, 10])
def test_bucket_of_rank_matches_definition(spark, n):
    from tierwise.operators.ranking import ntile_of_rank

    grid = [(size, rank) for size in range(1, 41) for rank in range(1, size + 1)]
    df = spark.createDataFrame(grid, "size long, rank long")
    got = {(r["size"], r["rank"]): r["b"] for r in df.select("size", "rank", ntile_of_rank(F.col("rank"), F.col("size"), n).alias("b")).collect()}
    for size in range(1, 41):
        sizes = [size // n + (1 if b < size % n else 0) for b in range(min(n, size))]
        expected = [b + 1 for b, k in enumerate(sizes) for _ in range(k)]
        assert [got[(size, r)] for r in range(1, size + 1)] == expected
