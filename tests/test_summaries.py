"""Answers from merged monthly summaries against exact ones."""

import numpy as np

from tierwise.operators.summaries import metric_summaries, month_ranges, quartiles_of_ranges, reach_of_ranges, reach_summaries
from tierwise.schemas import AUDIENCE

MONTHS = ("202411", "202412", "202501")


def test_reach_of_ranges_counts_a_visitor_once(spark):
    rows = [(f"v{i % (4000 * (k + 1))}", "s", f"d{i % 3}", m) for k, m in enumerate(MONTHS) for i in range(9000)]
    rows += [(None, "none", "x", "202412"), ("a", "t", "x", "202501")]
    ranges = month_ranges(MONTHS)
    assert len(ranges) == 6
    got = {(r.segment, r.first_month, r.last_month): r.visitors for r in reach_of_ranges(reach_summaries(spark.createDataFrame(rows, AUDIENCE)), ranges).collect()}
    for first, last in ranges:
        exact = len({i for i, s, _, m in rows if s == "s" and first <= m <= last})
        assert abs(got["s", first, last] - exact) <= 0.05 * exact
    assert got["none", "202411", "202412"] == 0 and got["t", "202411", "202501"] == 1
    assert ("t", "202411", "202412") not in got and len(got) == 6 + 4 + 3


def test_quartiles_of_ranges_by_rank(spark):
    draw = np.random.default_rng(2)
    values = {m: draw.lognormal(k, 1, 20_000) for k, m in enumerate(MONTHS)}
    rows = spark.createDataFrame([(float(v), None, m) for m, vs in values.items() for v in vs], "a double, b int, month string")
    got = {(r.metric, r.first_month, r.last_month): r for r in quartiles_of_ranges(metric_summaries(rows, ["a", "b"]), month_ranges(MONTHS)).collect()}
    assert len(got) == 6
    for (_, first, last), r in got.items():
        merged = np.concatenate([v for m, v in values.items() if first <= m <= last])
        assert r.rows == len(merged)
        for share, value in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert abs((merged <= value).mean() - share) < 0.01
