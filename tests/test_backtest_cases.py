"""Hand-computed back-test cases: NULL versus zero, the lead filter and the segment choice."""

import pytest

from tierwise.config import Cohort, product_cohorts
from tierwise.operators.backtest import backtest_domains, domain_segment_funnel
from tierwise.operators.campaign import product_groups
from tierwise.schemas import AUDIENCE, CAMPAIGN_RESPONSES

M = "202402"
FREE = ("life1_free", "life2_free")

AUDIENCE_ROWS = [
    ("u1", "finance", "a.example", M),
    ("u2", "finance", "a.example", M),
    ("u1", "insurance", "a.example", M),
    ("u2", "insurance", "b.example", M),
    ("u3", "insurance", "b.example", M),
    ("u4", "finance", "c.example", M),
    ("u5", "finance", "d.example", M),
    ("u6", "finance", "e.example", M),
    ("u7", "finance", "f.example", M),
    ("u1", "finance", None, M),
]

CAMPAIGN_ROWS = [
    ("u1", "life1", "broadcast", 1000, 20, 1, M),
    ("u1", "life1_free", "broadcast", 1000, 10, 0, M),
    ("u2", "health1", "broadcast", 2000, 10, 1, M),
    ("u3", "life1", "retarget", 500, 50, 5, M),
    ("u5", "life1", None, 100, 10, 1, M),
    ("u6", "life1", "broadcast", 1000, 0, 1, M),
    ("u7", "life1", "broadcast", 1000, 5, 0, M),
]


@pytest.fixture()
def frames(spark):
    return spark.createDataFrame(AUDIENCE_ROWS, AUDIENCE), spark.createDataFrame(CAMPAIGN_ROWS, CAMPAIGN_RESPONSES)


def _by_domain(df):
    return {r["domainname"]: r.asDict() for r in df.collect()}


def _cohort(row, c):
    return tuple(row[f"{x}_{c}_prod"] for x in ("sent", "clicked", "filledform", "ctr", "cvr", "lead10k"))


def test_backtest_hand_case(frames):
    audience, campaign = frames
    rows = _by_domain(backtest_domains(audience, campaign, M, product_cohorts(FREE)))
    assert set(rows) == {"a.example", "b.example", "e.example"}
    a, b, e = rows["a.example"], rows["b.example"], rows["e.example"]
    assert a["segment"] == "finance"
    assert _cohort(a, "all") == pytest.approx((4000, 40, 2, 0.01, 0.05, 5.0))
    assert _cohort(a, "paid") == pytest.approx((3000, 30, 2, 0.01, 1 / 15, 20 / 3))
    assert _cohort(a, "free") == pytest.approx((1000, 10, 0, 0.01, 0.0, 0.0))
    assert _cohort(b, "all") == pytest.approx((2000, 10, 1, 0.005, 0.1, 5.0))
    assert _cohort(b, "paid") == _cohort(b, "all")
    assert _cohort(b, "free") == (None, None, None, 0.0, 0.0, 0.0)
    all_e = _cohort(e, "all")
    assert all_e[:4] == (1000, 0, 1, 0.0) and all_e[4] is None and all_e[5] == pytest.approx(10.0)
    assert e["month"] == M


def test_funnel_keeps_every_pair(frames):
    audience, campaign = frames
    rows = domain_segment_funnel(audience, campaign, M, product_cohorts(FREE)).collect()
    pairs = {(r["domainname"], r["segment"]) for r in rows}
    assert pairs == {(d, s) for _, s, d, _ in AUDIENCE_ROWS if d is not None}
    c = next(r for r in rows if r["domainname"] == "c.example")
    assert c["sent_all_prod"] is None and c["ctr_all_prod"] == 0.0


def test_literal_product_group_cohorts(frames):
    """Cohorts compared against product groups: paid equals all and free is empty."""
    audience, campaign = frames
    grouped = product_groups(campaign, (("life", ("life1", "life2")), ("health", ("health1",))))
    literal = (
        Cohort("all"),
        Cohort("paid", "product_group", ("life1", "life2", "life3"), negate=True),
        Cohort("free", "product_group", ("life1_free", "life2_free", "life3_free")),
    )
    rows = _by_domain(backtest_domains(audience, grouped, M, literal))
    for row in rows.values():
        assert _cohort(row, "paid") == _cohort(row, "all")
        assert _cohort(row, "free") == (None, None, None, 0.0, 0.0, 0.0)


def test_product_groups_first_match_and_default(spark):
    campaign = spark.createDataFrame(
        [("x", p, "broadcast", 1, 0, 0, M) for p in ("life1", "health1", "other1", None)], CAMPAIGN_RESPONSES
    )
    out = product_groups(campaign, (("life", ("life1",)), ("health", ("health1", "life1"))))
    assert [r["product_group"] for r in out.orderBy("product").collect()] == ["other", "health", "life", "other"]
