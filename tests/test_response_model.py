"""The response model finds who answers, from the past alone."""

import pytest
from pyspark.sql import functions as F

from tierwise.operators.response_model import score_visitors
from tierwise.schemas import CAMPAIGN_RESPONSES, DOMAIN_VISITS
from tierwise.sources import TableSet

M = "202505"


@pytest.mark.parametrize("sf,month", [("sf0.1", M), ("sf0.1", "202506"), ("sf0.01", M)])
def test_upper_half_brings_more_leads(spark, data_root, sf, month):
    tables = TableSet(spark, f"{data_root}/{sf}")
    campaign, visits = tables.table("campaign_responses"), tables.table("domain_visits")
    scores = score_visitors(visits, campaign, month)
    kept = campaign.where((F.col("month") == month) & F.col("campaign_type").isNotNull() & (F.col("campaign_type") != "retarget"))
    sums = kept.groupBy("id").agg(F.sum("sent").alias("sent"), F.sum("filledform").alias("leads"))
    table = scores.join(sums, "id").toPandas().fillna(0).sort_values(["score", "id"])
    half = len(table) // 2
    lower, upper = table.iloc[:half], table.iloc[half:]
    lift = (upper.leads.sum() / upper.sent.sum()) / (lower.leads.sum() / lower.sent.sum())
    assert lift >= (2 if table.leads.sum() >= 1000 else 1.5)


def test_every_known_visitor_has_one_score_from_the_past(spark, data_root):
    tables = TableSet(spark, f"{data_root}/odd")
    campaign, visits = tables.table("campaign_responses"), tables.table("domain_visits")
    got = {r.id: r.score for r in score_visitors(visits, campaign, M).collect()}
    early, kept = F.col("month") < M, F.col("campaign_type").isNotNull() & (F.col("campaign_type") != "retarget")
    known = visits.where(early).select("id").union(campaign.where(early & kept).select("id")).where("id is not null").distinct()
    assert set(got) == {r.id for r in known.collect()} and score_visitors(visits, campaign, M).count() == len(got)
    assert all(0 <= s <= 1 for s in got.values())
    again = {r.id: r.score for r in score_visitors(visits.where(early), campaign.where(early), M).collect()}
    assert again == pytest.approx(got)


def test_without_a_past_there_is_nothing_to_learn(spark):
    visits = spark.createDataFrame([("a", "x", None, "202504"), (None, "x", None, "202504"), ("b", None, None, M)], DOMAIN_VISITS)
    none = spark.createDataFrame([], CAMPAIGN_RESPONSES)
    assert [r.id for r in score_visitors(visits, none, M).collect()] == ["a"]
    assert score_visitors(visits.where("false"), none, M).count() == 0
