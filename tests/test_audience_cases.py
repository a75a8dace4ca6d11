"""Audience rules: wildcards, literal keywords, catalog months, list heads and rule kinds."""

import pytest

from tierwise.operators.audience import AudienceSources, audience_by_rules, first_listed_domain, rule_hits
from tierwise.operators.rules import InvalidRules, load_rules, prepare_rules
from tierwise.plans.monthly import build_audience
from tierwise.schemas import DOMAIN_CATALOG, DOMAIN_VISITS, HOST_VISITS, LABELLED_VISITS, SEGMENT_RULES

M = "202402"


@pytest.fixture()
def sources(spark):
    labelled = spark.createDataFrame(
        [
            ("v1", "finance", ["a.example", "b.example"], M),
            ("v2", "Finance", ["a.example"], M),
            ("v3", "finance/x", [], M),
            ("v4", "finance", [None, "b.example"], M),
            ("v5", "finance", None, M),
            ("v6", None, ["z.example"], M),
            ("v7", "finance", ["old.example"], "202401"),
        ],
        LABELLED_VISITS,
    )
    visits = spark.createDataFrame(
        [
            ("v1", "a_b.example", None, M),
            ("v2", "axb.example", None, M),
            ("v3", "kwonly.example", None, M),
            ("v4", "site.example", None, M),
            (None, "site.example", None, M),
            ("v5", None, None, M),
        ],
        DOMAIN_VISITS,
    )
    hosts = spark.createDataFrame([("v1", "www.site.example", None, M), ("v2", "site.example", None, M)], HOST_VISITS)
    catalog = spark.createDataFrame(
        [("a_b.example", M), ("axb.example", M), ("kwonly.example", "202401"), ("a_b.example", M)], DOMAIN_CATALOG
    )
    return AudienceSources(labelled, visits, hosts, catalog)


def _rules(spark, rows):
    return spark.createDataFrame([(*r, M) for r in rows], SEGMENT_RULES)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_label_wildcards_and_first_site(spark, sources):
    rules = _rules(spark, [("gws", "fin_nce", "finance")])
    got = _rows(build_audience(sources, rules, M))
    assert got == sorted(
        [("v1", "finance", "a.example", M), ("v3", "finance", None, M), ("v4", "finance", None, M), ("v5", "finance", None, M)],
        key=repr,
    )


def test_keyword_literal_and_catalog_month(spark, sources):
    rules = _rules(spark, [("kw", "a_b", "k"), ("kw", "kwonly", "k")])
    assert _rows(build_audience(sources, rules, M)) == [("v1", "k", "a_b.example", M)]


def test_domain_and_host_rules_and_nulls(spark, sources):
    rules = _rules(spark, [("ws", "site.example", "w"), ("sh", "www.site.example", "h"), ("ws", "site.example", "w")])
    got = _rows(build_audience(sources, rules, M))
    assert got == sorted(
        [("v4", "w", "site.example", M), (None, "w", "site.example", M), ("v1", "h", "www.site.example", M)], key=repr
    )


def test_two_rules_one_row_per_segment(spark, sources):
    rules = _rules(spark, [("ws", "site.example", "w"), ("kw", "a_b", "w"), ("ws", "a_b.example", "w"), ("ws", "a_b.example", "x")])
    got = _rows(build_audience(sources, rules, M))
    assert ("v1", "w", "a_b.example", M) in got and ("v1", "x", "a_b.example", M) in got
    assert len(got) == len(set(got))


def test_unknown_kind_fails(spark, sources):
    with pytest.raises(InvalidRules):
        build_audience(sources, _rules(spark, [("xx", "a", "b")]), M)
    with pytest.raises(Exception):
        load_rules(_rules(spark, [("hs", "a", "b")])).collect()


def test_rules_table_readable_kinds(spark):
    out = load_rules(_rules(spark, [("gws", "a", "s"), ("gws", "a", "s"), ("sh", "h", "s")]))
    assert sorted(tuple(r) for r in out.collect()) == [("hostname", "h", "s", M), ("label", "a", "s", M)]


def test_rule_table_equals_union_of_single_kinds(spark, sources):
    rules = _rules(spark, [("gws", "finance", "f"), ("kw", "a_b", "k"), ("ws", "site.example", "w"), ("sh", "site.example", "h")])
    ruleset = prepare_rules(rules, M)
    whole = _rows(audience_by_rules(sources, ruleset, M))
    tagged = rule_hits(sources, ruleset, M).select("id", "segment", "domainname", "month").distinct()
    assert whole == _rows(tagged)


def test_first_listed_domain(spark, sources):
    got = {r["id"]: r["first_domain"] for r in first_listed_domain(sources.labelled_visits).collect()}
    assert got["v1"] == "a.example" and got["v3"] is None and got["v4"] is None and got["v5"] is None
