"""Reruns after inputs changed, on small made-up tables."""

from pyspark.sql import functions as F

from tierwise.functions.columns import contains_pattern
from tierwise.operators.audience import AudienceSources
from tierwise.operators.ranking import exact_quantiles
from tierwise.plans.monthly import build_audience, resume_audience_build, stage_audience_kinds
from tierwise.schemas import AUDIENCE
from tierwise.sources.datasets import StageStore, export_csv, read_csv, write_month
from tierwise.testing import diff, spark_rows

M = "202505"


def _sources(spark, visits):
    return AudienceSources(
        labelled_visits=spark.createDataFrame([("a", "news/sport", ["x.test"], M)], "id string, label string, domainname array<string>, month string"),
        domain_catalog=spark.createDataFrame([("shop.test", M)], "domainname string, month string"),
        domain_visits=spark.createDataFrame(visits, "id string, domainname string, month string"),
        host_visits=spark.createDataFrame([("h", "www.x.test", M)], "id string, server_hostname string, month string"),
    )


def _rules(spark, rows):
    return spark.createDataFrame([(*r, "s", M) for r in rows], "kind string, text string, segment string, month string")


def test_resumed_build_equals_a_fresh_one_after_changes(spark, workdir):
    store = StageStore(workdir)
    runs = [
        ([("b", "shop.test", M)], [("gws", "sport"), ("kw", "shop")]),
        ([("b", "shop.test", M), ("late", "shop.test", M)], [("gws", "sport"), ("kw", "shop")]),
        ([("b", "shop.test", M), ("late", "shop.test", M)], [("gws", "sport"), ("kw", "shop"), ("sh", "www.x.test")]),
        ([("b", "shop.test", M), ("late", "shop.test", M)], [("kw", "shop")]),
    ]
    for visits, rules in runs:
        sources, table = _sources(spark, visits), _rules(spark, rules)
        stage_audience_kinds(spark, sources, table, M, store, kinds=["gws", "kw"])
        resumed = spark_rows(resume_audience_build(spark, sources, table, M, store))
        assert diff(resumed, spark_rows(build_audience(sources, table, M))) is None


def test_range_write_returns_only_months_with_rows(spark, workdir):
    both = spark.createDataFrame([("a", "s", "x.test", "202501"), ("b", "s", "x.test", "202502")], AUDIENCE)
    assert write_month(both, workdir, ["202501", "202502"]).count() == 2
    again = write_month(both.where("month = '202501'"), workdir, ["202501", "202502"])
    assert [r["month"] for r in again.collect()] == ["202501"]
    assert spark.read.schema(AUDIENCE).parquet(workdir).count() == 2


def test_csv_keeps_line_breaks(spark, workdir):
    rows = spark.createDataFrame([("a\nb", 1), ("c\rd", 2), ("", 3), (None, 4)], "name string, n int")
    export_csv(rows, f"{workdir}/csv", single_file=True)
    assert diff(spark_rows(read_csv(spark, f"{workdir}/csv", rows.schema)), spark_rows(rows)) is None


def test_label_patterns_take_backslashes_literally(spark):
    rows = [(r"a\b/c", r"a\b", True), (r"a\b/c", r"a\b%c", True), ("axb", "a_b", True), ("ab", "a_b", False), ("50%", "50", True), ("a", "b", False)]
    table = spark.createDataFrame(rows, "value string, pattern string, expected boolean")
    assert table.where(contains_pattern(F.col("value"), F.col("pattern")) != F.col("expected")).isEmpty()


def test_quantiles_of_a_common_value(spark):
    table = spark.range(1000).select(F.lit("g").alias("g"), F.when(F.col("id") < 900, 1.0).otherwise(F.col("id").cast("double")).alias("v"))
    for method in ("window", "distributed"):
        assert exact_quantiles(table, ["g"], "v", {"q50": 0.5, "q95": 0.95}, method=method).first()["q50"] == 1.0
