"""Score visitors by how likely they fill in a form when they get a message.

A logistic regression learns from the last month before the scored one: what visitors
had done until then against what they did in it. The same description, a month
further on, then gives the scores.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.config import CampaignFilter
from tierwise.functions.columns import previous_month_key
from tierwise.operators.campaign import kept_condition
from tierwise.session import checkpoint_root

FEATURES = ("clicks", "leads", "website_clicks", "website_leads")
# Messages that a visitor's or website's own rates must outweigh: the mean rate counts as much.
CLICK_PRIOR, LEAD_PRIOR = 60.0, 1200.0


def _sums(rows: DataFrame, *by: str) -> DataFrame:
    """Messages, clicks and leads, none of them null or below zero."""
    return rows.groupBy(*by).agg(*[F.greatest(F.coalesce(F.sum(c), F.lit(0)), F.lit(0)).cast("double").alias(c) for c in ("sent", "clicked", "filledform")])


def describe_visitors(visits: DataFrame, campaign: DataFrame) -> DataFrame:
    """``id`` and :data:`FEATURES` of every visitor in the visits or the campaign: log rates
    of clicks and leads per message, their own and those of the websites they visit.
    A visitor or website with few messages is held close to the mean rate."""
    past = _sums(campaign.where(F.col("id").isNotNull()), "id").checkpoint()
    sent, clicked, leads = past.agg(*[F.coalesce(F.sum(c), F.lit(0.0)) for c in ("sent", "clicked", "filledform")]).first()
    means = {"clicked": (clicked + 1) / (sent + CLICK_PRIOR), "filledform": (leads + 1) / (sent + LEAD_PRIOR)}

    def rate(count: str, prior: float) -> Column:
        own = F.coalesce(F.col(count), F.lit(0.0)) + prior * means[count]
        return F.log(own / (F.coalesce(F.col("sent"), F.lit(0.0)) + prior))

    rates = {"clicks": rate("clicked", CLICK_PRIOR), "leads": rate("filledform", LEAD_PRIOR)}
    seen = visits.where(F.col("id").isNotNull()).select("id", "domainname").distinct()
    websites = _sums(seen.where(F.col("domainname").isNotNull()).join(past, "id"), "domainname")
    websites = websites.select("domainname", *[r.alias(f"website_{name}") for name, r in rates.items()])
    tastes = seen.join(websites, "domainname", "left").groupBy("id").agg(*[F.avg(f"website_{name}").alias(f"website_{name}") for name in rates])
    everyone = past.join(tastes, "id", "full_outer")
    # Who visited no website with a known rate is taken to have average taste.
    average = {f"website_{name}": F.log(F.lit(means[c])) for name, c in (("clicks", "clicked"), ("leads", "filledform"))}
    return everyone.select("id", *[r.alias(name) for name, r in rates.items()], *[F.coalesce(F.col(c), a).alias(c) for c, a in average.items()])


def score_visitors(visits: DataFrame, campaign: DataFrame, month: str, cfilter: CampaignFilter = CampaignFilter()) -> DataFrame:
    """``id``, ``score`` from 0 to 1 and ``month`` for every visitor known before ``month``.

    Only visits and kept campaign rows of earlier months count. Without leads and
    messages to learn from in the month before, visitors are scored by their own click rate.
    """
    checkpoint_root(visits.sparkSession)
    kept = campaign.where(kept_condition(cfilter))

    def known_before(m: str) -> DataFrame:
        return describe_visitors(visits.where(F.col("month") < m), kept.where(F.col("month") < m))

    last = previous_month_key(month)
    answers = _sums(kept.where((F.col("month") == last) & F.col("id").isNotNull()), "id")
    # Every message is one example: it brought a lead or it did not.
    examples = F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("filledform").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.greatest(F.col("sent") - F.col("filledform"), F.lit(0.0)).alias("weight")),
    )
    learnt = known_before(last).join(answers.select("id", F.explode(examples).alias("e")), "id").select(*FEATURES, "e.*").where("weight > 0").checkpoint()
    visitors = known_before(month)
    if learnt.select("label").distinct().count() < 2:
        return visitors.select("id", F.least(F.exp("clicks"), F.lit(1.0)).alias("score"), F.lit(month).alias("month"))
    vectors = VectorAssembler(inputCols=[*FEATURES], outputCol="_features")
    model = LogisticRegression(featuresCol="_features", weightCol="weight", regParam=1e-5).fit(vectors.transform(learnt))
    # The fitted formula as a plain expression, so scoring needs no model in the tasks.
    terms = [F.lit(float(w)) * F.col(name) for w, name in zip(model.coefficients, FEATURES)]
    score = 1 / (1 + F.exp(-sum(terms, F.lit(float(model.intercept)))))
    return visitors.select("id", score.alias("score"), F.lit(month).alias("month"))
