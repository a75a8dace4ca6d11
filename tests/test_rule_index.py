"""The trigram index of long rule lists against comparing every pair."""

import random

import pytest
from pyspark.sql import functions as F

from tierwise.functions.columns import contains_pattern
from tierwise.operators.audience import match_by_trigram


@pytest.mark.parametrize("wildcards", [True, False])
def test_index_equals_all_pairs(spark, wildcards):
    draw = random.Random(4)
    matches = contains_pattern if wildcards else F.contains

    def text(longest, letters):
        return "".join(draw.choices(letters, k=draw.randrange(longest + 1)))

    values = [(text(12, "abcdé%_\\"), draw.choice("12")) for _ in range(400)] + [(None, "1"), ("", "1"), ("", "2")]
    rules = [(text(6, "abcdé%_\\"), draw.choice("st"), draw.choice("123")) for _ in range(300)]
    rules += [("", "s", "1"), ("%", "s", "2"), ("a_b", "t", "1"), ("abc%d", "s", "2"), ("żż", "s", "1")]
    v = spark.createDataFrame(values, "label string, month string")
    r = spark.createDataFrame(rules, "text string, segment string, month string").distinct()
    got = match_by_trigram(v, r, "label", matches, wildcards).collect()
    pairs = v.distinct().join(r, (v.month == r.month) & matches(v.label, r.text)).select("label", v.month, "text", "segment").collect()
    assert len(pairs) > 1000
    assert sorted(map(tuple, got)) == sorted(map(tuple, pairs))


def test_index_without_rules_or_values(spark):
    v = spark.createDataFrame([("a", "1")], "label string, month string")
    r = spark.createDataFrame([("a", "s", "1")], "text string, segment string, month string")
    assert match_by_trigram(v, r.where("false"), "label", F.contains, False).count() == 0
    assert match_by_trigram(v.where("false"), r, "label", F.contains, False).count() == 0
