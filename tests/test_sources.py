"""Month partitions, staged reads, lineage-cutting hand-offs, CSV exports and ingest checks."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from tierwise.schemas import AUDIENCE, DOMAIN_TRAFFIC, TIERS, SchemaMismatch
from tierwise.sources.datasets import (
    export_csv,
    ingest_table,
    read_csv,
    scan_dataset_month,
    scan_staged,
    write_month,
    write_read,
)


def _aud(spark, month, n, tag="a"):
    return spark.createDataFrame([(f"{tag}{i}", "s", "x.example", month) for i in range(n)], AUDIENCE)


def test_write_month_replaces_only_its_month(spark, workdir):
    path = f"{workdir}/audience"
    write_month(_aud(spark, "202401", 3), path, "202401")
    write_month(_aud(spark, "202402", 4), path, "202402")
    back = write_month(_aud(spark, "202402", 2, "b"), path, "202402")
    assert sorted(r["id"] for r in back.collect()) == ["b0", "b1"]
    stored = scan_dataset_month(spark, path, ["202401", "202402"], AUDIENCE)
    assert dict(stored.groupBy("month").count().collect()) == {"202401": 3, "202402": 2}
    assert dict(stored.dtypes)["month"] == "string"


def test_write_month_empty_input_changes_nothing(spark, workdir):
    path = f"{workdir}/audience"
    write_month(_aud(spark, "202402", 4), path, "202402")
    before = sorted(glob.glob(f"{path}/month=202402/*"))
    out = write_month(_aud(spark, "202402", 0), path, "202402")
    assert out.count() == 0
    assert sorted(glob.glob(f"{path}/month=202402/*")) == before


def test_write_month_rejects_other_months(spark, workdir):
    path = f"{workdir}/audience"
    write_month(_aud(spark, "202401", 3), path, "202401")
    with pytest.raises(Exception):
        write_month(_aud(spark, "202402", 2).unionByName(_aud(spark, "202403", 1)), path, "202402")
    stored = scan_dataset_month(spark, path, ["202401", "202402", "202403"], AUDIENCE)
    assert dict(stored.groupBy("month").count().collect()) == {"202401": 3}


def test_month_filter_prunes_partitions(spark, workdir):
    path = f"{workdir}/audience"
    write_month(_aud(spark, "202401", 1), path, "202401")
    plan = scan_dataset_month(spark, path, ["202401"], AUDIENCE)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "202401" in plan


def test_scan_staged_skips_missing(spark, workdir):
    _aud(spark, "202402", 2).write.parquet(f"{workdir}/gws")
    got = scan_staged(spark, [f"{workdir}/gws", f"{workdir}/kw"], AUDIENCE)
    assert got.count() == 2
    assert scan_staged(spark, [f"{workdir}/none"], AUDIENCE).count() == 0


def test_write_read_overwrites(spark, workdir):
    path = f"{workdir}/hand_off"
    write_read(_aud(spark, "202402", 5), path)
    back = write_read(_aud(spark, "202402", 2, "z"), path)
    assert sorted(r["id"] for r in back.collect()) == ["z0", "z1"]
    assert "Scan parquet" in back._jdf.queryExecution().executedPlan().toString()


def test_csv_round_trip_keeps_text_and_nulls(spark, workdir):
    # Made-up tier rows with awkward text: spaces, commas, quotes and non-ASCII letters.
    values = [
        ("1.high", " spaced.example ", "s,1", 10, 2, 1, 0.1, 0.5, 1 / 3, 0.123456789012345, 1, 2, 3, 4, 5, "202402"),
        ("3.low", 'quo"te.example', "", None, None, None, None, None, None, None, None, None, None, None, None, "202402"),
        ("2.mid", "grün.example", "s", 1, 0, 0, 0.0, None, 0.0, 55.0, 10, 10, 10, 10, 10, "202402"),
    ]
    tiers = spark.createDataFrame(values, TIERS)
    path = f"{workdir}/tiers_csv"
    export_csv(tiers, path, single_file=True)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(f"{path}/{files[0]}", encoding="utf-8") as fh:
        assert fh.readline().strip() == ",".join(TIERS.fieldNames())
    back = read_csv(spark, path, TIERS)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(values, key=repr)


def test_ingest_rejects_bad_columns(spark, workdir):
    spark.createDataFrame([("a", "1", "202401")], "domainname string, session_hit_cnt string, month string").write.parquet(
        f"{workdir}/bad"
    )
    with pytest.raises(SchemaMismatch):
        ingest_table(spark, f"{workdir}/bad", "domain_traffic", f"{workdir}/out")
    assert not os.path.exists(f"{workdir}/out")
    spark.createDataFrame([("a", "202401")], "domainname string, month string").write.parquet(f"{workdir}/missing")
    with pytest.raises(SchemaMismatch):
        ingest_table(spark, f"{workdir}/missing", "domain_traffic", f"{workdir}/out")


def test_ingest_replaces_only_present_months(spark, workdir):
    first = spark.createDataFrame([("a", 1, "202401"), ("b", 2, "202402")], DOMAIN_TRAFFIC)
    first.write.parquet(f"{workdir}/raw1")
    ingest_table(spark, f"{workdir}/raw1", "domain_traffic", f"{workdir}/out")
    spark.createDataFrame([("c", 3, "202402"), ("c", 3, "202402")], DOMAIN_TRAFFIC).write.parquet(f"{workdir}/raw2")
    back = ingest_table(spark, f"{workdir}/raw2", "domain_traffic", f"{workdir}/out")
    assert back.count() == 2
    stored = scan_dataset_month(spark, f"{workdir}/out", ["202401", "202402"], DOMAIN_TRAFFIC)
    assert sorted(tuple(r) for r in stored.collect()) == [("a", 1, "202401"), ("c", 3, "202402"), ("c", 3, "202402")]
    assert stored.where(F.col("month") == "202401").count() == 1


def test_tables_read_back_from_ingested_folders(spark, sf_small, workdir):
    from tierwise.operators.audience import AudienceSources
    from tierwise.plans.monthly import build_audience
    from tierwise.sources.tables import TableSet

    raw = TableSet(spark, sf_small)
    for name in ("labelled_visits", "domain_visits", "host_visits", "domain_catalog", "segment_rules"):
        ingest_table(spark, raw.path(name), name, f"{workdir}/tables/{name}")
    stored = TableSet(spark, f"{workdir}/tables", suffix="")
    assert dict(stored.table("domain_visits").dtypes)["month"] == "string"
    pruned = stored.table("domain_visits").where(F.col("month") == "202505")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in pruned and "202505" in pruned
    got = build_audience(AudienceSources.from_tables(stored), stored.table("segment_rules"), "202505")
    want = build_audience(AudienceSources.from_tables(raw), raw.table("segment_rules"), "202505")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_month_read_opens_only_listed_months(spark, workdir):
    path = f"{workdir}/audience"
    write_month(_aud(spark, "202401", 3), path, "202401")
    write_month(_aud(spark, "202402", 2), path, "202402")
    # A made-up unreadable file in another month's folder: reading 202401 must not touch it.
    with open(f"{path}/month=202402/part-broken.parquet", "w") as fh:
        fh.write("not parquet")
    assert scan_dataset_month(spark, path, ["202401"], AUDIENCE).count() == 3
    assert scan_dataset_month(spark, path, ["202409"], AUDIENCE).count() == 0
    assert scan_dataset_month(spark, f"{workdir}/never", ["202401"], AUDIENCE, missing_ok=True).count() == 0
    with pytest.raises(Exception):
        scan_dataset_month(spark, f"{workdir}/never", ["202401"], AUDIENCE).count()


def test_scoped_tables_open_only_their_months(spark, sf_small, workdir):
    from tierwise.sources.tables import TableSet

    raw = TableSet(spark, sf_small)
    ingest_table(spark, raw.path("domain_visits"), "domain_visits", f"{workdir}/tables/domain_visits")
    ingest_table(spark, raw.path("segment_rules"), "segment_rules", f"{workdir}/tables/segment_rules")
    # A made-up unreadable file in a month outside the scope.
    with open(f"{workdir}/tables/domain_visits/month=202501/part-broken.parquet", "w") as fh:
        fh.write("not parquet")
    scoped = TableSet(spark, f"{workdir}/tables", suffix="").scoped(["202505", "202504"])
    visits = scoped.table("domain_visits")
    assert sorted(r["month"] for r in visits.select("month").distinct().collect()) == ["202504", "202505"]
    assert visits.count() == raw.table("domain_visits").where(F.col("month").isin("202504", "202505")).count()
    rules = TableSet(spark, f"{workdir}/tables", suffix="").scoped(["209901"]).table("segment_rules")
    assert rules.count() == raw.table("segment_rules").count()
