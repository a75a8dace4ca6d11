"""Streaming builds equal the batch build, also across a stop and restart."""

import time

from tierwise.operators.audience import AudienceSources
from tierwise.plans.monthly import build_audience
from tierwise.sources.tables import TableSet
from tierwise.streaming import audience as stream_audience
from tierwise.streaming import campaign as stream_campaign
from tierwise.operators.campaign import campaign_cohort_totals

M = "202505"


def _land(spark, sf_dir, landing, names, files=3):
    source = TableSet(spark, sf_dir)
    for name in names:
        source.table(name).repartition(files).write.parquet(f"{landing}/{name}")
    return TableSet(spark, landing, suffix="")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_restart_from_checkpoint_matches_batch(spark, sf_small, workdir):
    tables = _land(
        spark, sf_small, f"{workdir}/landing",
        ["labelled_visits", "domain_visits", "host_visits", "domain_catalog", "segment_rules"],
    )
    out, ckpt = f"{workdir}/sink", f"{workdir}/ckpt"
    first = stream_audience.start_distinct_sink(stream_audience.rule_streams(tables, M, max_files_per_trigger=1), out, ckpt)
    while first.isActive and len(first.recentProgress) < 2:
        time.sleep(0.1)
    first.stop()
    partial = stream_audience.read_sink(spark, out).count()
    second = stream_audience.start_distinct_sink(stream_audience.rule_streams(tables, M, max_files_per_trigger=1), out, ckpt)
    stream_audience.run_to_end(second)
    assert second.recentProgress, "the restarted query resumed with work left"
    expected = build_audience(AudienceSources.from_tables(TableSet(spark, sf_small)), TableSet(spark, sf_small).table("segment_rules"), M)
    got = stream_audience.read_sink(spark, out)
    assert partial <= got.count()
    assert _rows(got) == _rows(expected)


def test_streamed_cohort_totals_match_batch(spark, sf_small, workdir):
    tables = _land(spark, sf_small, f"{workdir}/landing", ["campaign_responses"], files=3)
    query = stream_campaign.start_cohort_totals(tables.stream("campaign_responses", 1), f"{workdir}/totals", f"{workdir}/ckpt")
    stream_audience.run_to_end(query)
    got = spark.read.parquet(f"{workdir}/totals")
    expected = campaign_cohort_totals(TableSet(spark, sf_small).table("campaign_responses"))
    assert _rows(got.select(*expected.columns)) == _rows(expected)
