"""Planning reports, tier reports and catalog tables on small made-up tables with rows worked out by hand."""

import pytest

from tierwise.operators import planning, report
from tierwise.schemas import BACKTEST
from tierwise.sources import CatalogTables, StageStore, TableSet, scan_dataset_month
from tierwise.jobs.campaign import backtest_domains
from tierwise.plans.monthly import monthly_segmentation_run

M = "202505"
AUDIENCE = "id string, segment string, domainname string, month string"
CAMPAIGN = "id string, product string, campaign_type string, sent long, clicked long, filledform long, month string"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def audience(spark):
    rows = [("a", "s2", "x", M), ("a", "s1", "y", M), ("a", "s1", "z", M), ("b", "s1", "z", M), (None, "s1", "y", M), ("c", "s1", "other", M)]
    return spark.createDataFrame(rows, AUDIENCE)


@pytest.fixture(scope="module")
def campaign(spark):
    rows = [
        ("a", "p", "broadcast", 10, 4, 1, M), ("a", "p", "broadcast", 10, 4, 1, M), ("a", "p", "retarget", 99, 99, 99, M),
        ("b", "p", None, 9, 9, 9, M), ("b", "p", "trigger", 20, 0, 0, M), ("a", "p", "broadcast", 7, 7, 7, "202504"),
    ]
    return spark.createDataFrame(rows, CAMPAIGN)


def test_target_list_takes_only_the_best_tier(spark, audience):
    tiers = [("1.high", "x", "s2", M), ("1.high", "y", "s1", M), ("2.mid", "y", "s1", M), ("3.low", "z", "s1", M)]
    tiers = spark.createDataFrame(tiers, "risk_group string, domainname string, segment string, month string")
    snapshot = spark.createDataFrame([("a", 0.5), ("zz", 0.9)], "id string, score double")
    got = _rows(planning.campaign_target_list(audience, tiers, snapshot, M))
    assert got == [("a", "1.high", ["s1", "s2"], 2, 0.5, M), ("b", "3.low", ["s1"], 1, None, M)]


def test_uncovered_websites_keep_visitors_without_campaigns(spark, audience, campaign):
    visits = [("a", "new", M), ("a", "new", M), ("c", "new", M), (None, "new", M), ("b", "dull", M), ("a", "x", M), ("a", "X", "202504")]
    visits = spark.createDataFrame(visits, "id string, domainname string, month string")
    got = _rows(planning.uncovered_website_backtest(audience, visits, campaign, M))
    assert got == [("new", 2, 20, 8, 2, 0.4, 0.25, 1000.0, M)]


@pytest.mark.parametrize("method", ["window", "distributed"])
def test_score_deciles_put_the_larger_ones_first(spark, campaign, method):
    scores = [(f"v{i:02}", 0.5) for i in range(11)] + [("a", 0.9), ("b", None), ("n", float("nan"))]
    snapshot = spark.createDataFrame(scores, "id string, score double")
    got = {r.decile: r for r in planning.model_score_backtest(snapshot, campaign, M, method=method).collect()}
    assert [got[d].visitors for d in range(1, 11)] == [2, 2] + [1] * 8
    assert (got[10].min_score, got[10].sent_all_prod, got[10].lead10k_all_prod) == (0.9, 20, 1000.0)
    assert (got[None].visitors, got[None].max_score, got[None].sent_all_prod, got[None].ctr_all_prod) == (2, None, 20, 0.0)
    assert got[1].sent_all_prod is None


def test_audit_shows_missing_loads(spark):
    labelled = [("a", "l", ["x", "y"], M), ("a", "l", ["x", "y"], M), ("a", "l", ["y", "x"], M), (None, "l", None, M)]
    tables = {
        "labelled_visits": spark.createDataFrame(labelled, "id string, label string, domainname array<string>, month string"),
        "domain_catalog": spark.createDataFrame([("x", "202504")], "domainname string, month string"),
    }
    rules = spark.createDataFrame([("202504",), ("202507",)], "month string")
    assert _rows(planning.raw_month_audit(tables, rules)) == sorted([
        ("labelled_visits", M, 4, 3, 1, 2), ("labelled_visits", "202504", 0, 0, 0, 0), ("labelled_visits", "202507", 0, 0, 0, 0),
        ("domain_catalog", M, 0, 0, None, 0), ("domain_catalog", "202504", 1, 1, None, 1), ("domain_catalog", "202507", 0, 0, None, 0),
    ], key=repr)


def test_reach_trend_marks_stopped_segments(spark, audience):
    rules = [("ws", "x", "s2", M), ("ws", "x", "s2", "202506"), ("ws", "x", "s2", "202506"), ("ws", "y", "s1", M)]
    rules = spark.createDataFrame(rules, "kind string, text string, segment string, month string")
    assert _rows(planning.segment_reach_trend(audience, rules, [M, "202506"])) == [
        ("s1", M, 1, 3, None, None, None, False), ("s1", "202506", 0, 0, 3, -3, -1.0, False),
        ("s2", M, 1, 1, None, None, None, False), ("s2", "202506", 1, 0, 1, -1, -1.0, True),
    ]


def test_tier_changes_lists_every_pair_of_tiers(spark):
    schema = "domainname string, risk_group string"
    before = spark.createDataFrame([("x", "1.high"), ("x", "2.mid"), ("gone", "3.low")], schema)
    after = spark.createDataFrame([("x", "3.low"), ("x", "3.low"), ("new", "1.high")], schema)
    assert _rows(report.tier_changes(before, after)) == [
        ("gone", "3.low", None), ("new", None, "1.high"), ("x", "1.high", "3.low"), ("x", "2.mid", "3.low"),
    ]


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    first, *others = report.SWARM_METRICS
    columns = ", ".join(f"{m} double" for m in report.SWARM_METRICS)
    rows = [("s", "1.high", v, *[5.0 for _ in others]) for v in (0.0, 0.5, 1.0, None)]
    got = report.metric_distribution(spark.createDataFrame(rows, f"segment string, risk_group string, {columns}")).collect()
    assert sorted((r.bin, r.n) for r in got if r.metric == first) == [(0, 1), (10, 1), (19, 1)]
    assert all((r.bin, r.n) == (0, 4) for r in got if r.metric != first)


def test_catalog_tables_run_like_files(spark, sf_small, workdir):
    files = TableSet(spark, sf_small)
    raw = ("labelled_visits", "domain_visits", "host_visits", "domain_catalog", "segment_rules", "campaign_responses", "domain_traffic")
    for name in raw:
        files.table(name).createOrReplaceTempView(f"named_{name}")
    store = StageStore(workdir)
    monthly_segmentation_run(CatalogTables(spark, {n: f"named_{n}" for n in raw}), M, store)
    stored = scan_dataset_month(spark, store.backtest, M, BACKTEST, store.fmt)
    assert stored.count() > 0 and _rows(stored) == _rows(backtest_domains(spark, sf_small, M))

    files.table("domain_traffic").drop("session_hit_cnt").createOrReplaceTempView("named_domain_traffic")
    with pytest.raises(Exception, match="session_hit_cnt"):
        monthly_segmentation_run(CatalogTables(spark, {n: f"named_{n}" for n in raw}), M, StageStore(f"{workdir}/failed"))
