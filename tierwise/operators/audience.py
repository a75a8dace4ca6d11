"""Audience selection: which visitors of which websites feed which segment.

Four kinds of rule select visits of one month:

* label (``gws``): labelled visits whose label matches ``LIKE '%text%'``; the
  website is the first one listed for the visit;
* keyword (``kw``): website visits whose website is catalogued that month with
  a name containing ``text`` literally;
* domain (``ws``): website visits of exactly ``text``;
* hostname (``sh``): host visits of exactly ``text``; the host is the website.

Matching is case-sensitive with no trimming. Results are distinct
``(id, segment, domainname, month)`` rows; null ids and null websites are kept
and compare equal.

Plan: every rule kind is one join against its (size-checked, broadcast) rule
table, so a month with many rules still scans each visit table once. Rules carry
their month, and the month is a join key, so several months build in one plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.config import Bounds
from tierwise.functions.columns import contains_pattern, first_listed
from tierwise.operators.bounded import broadcast_if_bounded
from tierwise.operators.rules import RuleSet
from tierwise.session import checkpoint_root
from tierwise.sources.tables import Tables, in_months

AUDIENCE_COLS = ["id", "segment", "domainname", "month"]
# Characters in a row by which the rules of a very long list are looked up.
GRAM = 3
HIT_COLS = ["kind", "text", "segment", "id", "domainname", "month"]


@dataclass(frozen=True)
class AudienceSources:
    """The four tables the audience rules read."""

    labelled_visits: DataFrame
    domain_visits: DataFrame
    host_visits: DataFrame
    domain_catalog: DataFrame

    @classmethod
    def from_tables(cls, tables: Tables) -> AudienceSources:
        return cls(
            tables.table("labelled_visits"),
            tables.table("domain_visits"),
            tables.table("host_visits"),
            tables.table("domain_catalog"),
        )


def _months(months: str | Sequence[str]) -> list[str]:
    return [months] if isinstance(months, str) else list(months)


# ---------------------------------------------------------------- single rules


def first_listed_domain(labelled_visits: DataFrame) -> DataFrame:
    """Every labelled visit with the first website of its list as ``first_domain``."""
    dtype = labelled_visits.schema["domainname"].dataType
    return labelled_visits.select(
        "id", "label", first_listed("domainname", dtype).alias("first_domain"), "month"
    )


def audience_by_label(labelled_visits: DataFrame, label: str, segment: str, months: str | Sequence[str]) -> DataFrame:
    """Visitors whose visit label matches ``LIKE '%label%'``, with the visit's first website."""
    dtype = labelled_visits.schema["domainname"].dataType
    rows = in_months(labelled_visits, _months(months)).where(contains_pattern(F.col("label"), F.lit(label)))
    return rows.select(
        "id", F.lit(segment).alias("segment"), first_listed("domainname", dtype).alias("domainname"), "month"
    ).distinct()


def keyword_domains(domain_catalog: DataFrame, keyword: str, months: str | Sequence[str]) -> DataFrame:
    """Distinct catalogued websites of the months whose name contains ``keyword`` literally."""
    return (
        in_months(domain_catalog, _months(months))
        .where(F.contains(F.col("domainname"), F.lit(keyword)))
        .select("domainname", "month")
        .distinct()
    )


def keyword_visits(
    domain_catalog: DataFrame,
    domain_visits: DataFrame,
    keyword: str,
    months: str | Sequence[str],
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Visits of the months to websites catalogued that month with ``keyword`` in the name.

    The matched websites are broadcast when counted within the bound, otherwise
    joined by a shuffle.
    """
    matches, _ = broadcast_if_bounded(keyword_domains(domain_catalog, keyword, months), bounds.max_broadcast_rows)
    visits = in_months(domain_visits, _months(months))
    return visits.join(matches, ["domainname", "month"], "left_semi")


def audience_by_keyword(
    domain_catalog: DataFrame,
    domain_visits: DataFrame,
    keyword: str,
    segment: str,
    months: str | Sequence[str],
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Visitors of catalogued websites whose name contains ``keyword``, as ``segment``."""
    visits = keyword_visits(domain_catalog, domain_visits, keyword, months, bounds)
    return visits.select("id", F.lit(segment).alias("segment"), "domainname", "month").distinct()


def audience_by_domain(
    domain_visits: DataFrame, domains: str | Sequence[str], segment: str, months: str | Sequence[str]
) -> DataFrame:
    """Visitors of exactly the listed websites, as ``segment``."""
    domains = [domains] if isinstance(domains, str) else list(domains)
    rows = in_months(domain_visits, _months(months)).where(F.col("domainname").isin(domains))
    return rows.select("id", F.lit(segment).alias("segment"), "domainname", "month").distinct()


def audience_by_hostname(
    host_visits: DataFrame, hosts: str | Sequence[str], segment: str, months: str | Sequence[str]
) -> DataFrame:
    """Visitors of exactly the listed server host names; the host becomes the website."""
    hosts = [hosts] if isinstance(hosts, str) else list(hosts)
    rows = in_months(host_visits, _months(months)).where(F.col("server_hostname").isin(hosts))
    return rows.select(
        "id", F.lit(segment).alias("segment"), F.col("server_hostname").alias("domainname"), "month"
    ).distinct()


# ------------------------------------------------------------- rule-table joins


def _substrings(text: Column, size: Column | int) -> Column:
    """All substrings of ``size`` characters; none if the text is shorter."""
    size = F.lit(size)
    last = F.length(text) - size + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda at: F.substring(text, at, size))).otherwise(F.array())


def match_by_trigram(values: DataFrame, rules: DataFrame, column: str, matches, wildcards: bool) -> DataFrame:
    """Join ``(column, month)`` values to a very long rule list by a trigram index.

    A text that contains a pattern contains every trigram of it. So each rule is
    looked up by the one that fewest of its month's values have, and only those
    values are compared with the whole pattern. Patterns without three characters in
    a row are looked up by what they have; an empty one meets every value. With
    ``wildcards``, ``%`` and ``_`` stand for other text and are no part of a trigram.
    Returns ``(column, month, text, segment)``.
    """
    checkpoint_root(values.sparkSession)
    pieces = F.split("text", "[%_]") if wildcards else F.array("text")
    size = F.least(F.lit(GRAM), F.array_max(F.transform(pieces, F.length)))
    keyed = rules.select("text", "segment", "month", pieces.alias("pieces"), size.alias("size"))
    grams = F.when(F.col("size") == 0, F.array(F.lit(""))).otherwise(F.flatten(F.transform("pieces", lambda p: _substrings(p, F.col("size")))))
    keyed = keyed.select("text", "segment", "month", "size", F.explode(F.array_distinct(grams)).alias("gram"))
    # At most four sizes: those that the rules need.
    sizes = [r["size"] for r in keyed.select("size").distinct().collect()]
    parts = [F.array(F.lit("")) if n == 0 else _substrings(F.col(column), n) for n in sizes] or [F.array().cast("array<string>")]
    index = values.where(F.col(column).isNotNull()).distinct()
    index = index.select(column, "month", F.explode(F.array_distinct(F.concat(*parts))).alias("gram")).checkpoint()
    counts = index.groupBy("month", "gram").agg(F.count(F.lit(1)).alias("uses"))
    # A rule with a trigram that no value has drops out: it matches nothing.
    rarest = keyed.join(counts, ["month", "gram"], "left").groupBy("text", "segment", "month")
    rarest = rarest.agg(F.min_by("gram", F.struct(F.coalesce("uses", F.lit(0)), "gram")).alias("gram"))
    joined = index.join(rarest, ["month", "gram"]).where(matches(F.col(column), F.col("text")))
    return joined.select(column, "month", "text", "segment")


def label_hits(labelled_visits: DataFrame, rules: DataFrame, months: Sequence[str], broadcast: bool) -> DataFrame:
    """Labelled visits matched to label rules: ``kind, text, segment, id, domainname, month``.

    With ``broadcast`` every visit probes its month's rules in place (no shuffle).
    Otherwise the distinct labels of each month are matched first and joined back.
    """
    dtype = labelled_visits.schema["domainname"].dataType
    visits = (
        in_months(labelled_visits, months)
        .where(F.col("label").isNotNull())
        .select("id", "label", first_listed("domainname", dtype).alias("domainname"), "month")
        .alias("v")
    )
    r = rules.alias("r")
    if broadcast:
        joined = visits.join(
            F.broadcast(r), (F.col("v.month") == F.col("r.month")) & contains_pattern(F.col("v.label"), F.col("r.text"))
        )
    else:
        matched = match_by_trigram(visits.select("label", "month"), rules, "label", contains_pattern, wildcards=True)
        joined = visits.join(matched, ["label", "month"])
        return joined.select(F.lit("gws").alias("kind"), "text", "segment", "id", "domainname", "month")
    return joined.select(
        F.lit("gws").alias("kind"), F.col("r.text"), F.col("r.segment"), F.col("v.id"), F.col("v.domainname"), F.col("v.month")
    )


def keyword_rule_domains(domain_catalog: DataFrame, rules: DataFrame, months: Sequence[str], broadcast: bool) -> DataFrame:
    """Distinct catalogued websites matched to keyword rules: ``kind, text, segment, domainname, month``.

    Catalog rows are matched where they are read and only the matches are
    de-duplicated, so the shuffle carries matched names, not the catalog.
    """
    catalog = in_months(domain_catalog, months).select("domainname", "month").alias("c")
    if not broadcast:
        matched = match_by_trigram(catalog, rules, "domainname", F.contains, wildcards=False)
        return matched.select(F.lit("kw").alias("kind"), "text", "segment", "domainname", "month").distinct()
    r = F.broadcast(rules).alias("r")
    joined = catalog.join(
        r, (F.col("c.month") == F.col("r.month")) & F.contains(F.col("c.domainname"), F.col("r.text"))
    )
    return joined.select(
        F.lit("kw").alias("kind"), F.col("r.text"), F.col("r.segment"), F.col("c.domainname"), F.col("c.month")
    ).distinct()


def domain_rule_domains(rules: DataFrame) -> DataFrame:
    """Website rules as ``kind, text, segment, domainname, month``."""
    return rules.select(F.lit("ws").alias("kind"), "text", "segment", F.col("text").alias("domainname"), "month")


def domain_hits(domain_visits: DataFrame, rule_domains: DataFrame, months: Sequence[str], bounds: Bounds) -> DataFrame:
    """Website visits joined to ``(kind, text, segment, domainname, month)`` rule targets.

    The targets are broadcast when counted within the bound; otherwise both sides
    shuffle on the website and adaptive execution splits a hot website.
    """
    targets, _ = broadcast_if_bounded(rule_domains, bounds.max_broadcast_rows)
    visits = in_months(domain_visits, months).select("id", "domainname", "month")
    joined = visits.join(targets, ["domainname", "month"])
    return joined.select(*[c for c in HIT_COLS if c in joined.columns])


def host_hits(host_visits: DataFrame, rules: DataFrame, months: Sequence[str], broadcast: bool) -> DataFrame:
    """Host visits matched to host rules; the host becomes ``domainname``."""
    visits = in_months(host_visits, months).select(
        "id", F.col("server_hostname").alias("text"), "month"
    )
    r = F.broadcast(rules) if broadcast else rules
    joined = visits.join(r, ["text", "month"])
    return joined.select(F.lit("sh").alias("kind"), "text", "segment", "id", F.col("text").alias("domainname"), "month")


def kind_hits(sources: AudienceSources, ruleset: RuleSet, code: str, months: Sequence[str], bounds: Bounds) -> DataFrame:
    """Rows selected by the rules of one kind, tagged with the selecting rule."""
    small = ruleset.broadcastable(code, bounds)
    rules = ruleset.rules(code)
    if code == "gws":
        return label_hits(sources.labelled_visits, rules, months, small)
    if code == "kw":
        targets = keyword_rule_domains(sources.domain_catalog, rules, months, small)
        return domain_hits(sources.domain_visits, targets, months, bounds)
    if code == "ws":
        return domain_hits(sources.domain_visits, domain_rule_domains(rules), months, bounds)
    if code == "sh":
        return host_hits(sources.host_visits, rules, months, small)
    raise ValueError(f"unknown rule kind {code!r}")


def rule_hits(
    sources: AudienceSources,
    ruleset: RuleSet,
    months: str | Sequence[str],
    bounds: Bounds = Bounds(),
    tagged: bool = True,
) -> DataFrame:
    """Every row selected by every rule; not de-duplicated.

    Tagged rows carry the selecting rule's ``kind`` and ``text``. Keyword and
    website rules share one join against the website visits; untagged, their
    targets are first reduced to distinct ``(segment, domainname, month)``.
    """
    months = _months(months)
    small_gws = ruleset.broadcastable("gws", bounds)
    small_kw = ruleset.broadcastable("kw", bounds)
    targets = keyword_rule_domains(sources.domain_catalog, ruleset.rules("kw"), months, small_kw).unionByName(
        domain_rule_domains(ruleset.rules("ws"))
    )
    keep = HIT_COLS if tagged else AUDIENCE_COLS
    if not tagged:
        targets = targets.select("segment", "domainname", "month").distinct()
    labels = label_hits(sources.labelled_visits, ruleset.rules("gws"), months, small_gws).select(*keep)
    hosts = host_hits(sources.host_visits, ruleset.rules("sh"), months, ruleset.broadcastable("sh", bounds)).select(*keep)
    websites = domain_hits(sources.domain_visits, targets, months, bounds).select(*keep)
    return labels.unionByName(websites).unionByName(hosts)


def merge_audiences(*audiences: DataFrame) -> DataFrame:
    """Union of audience frames with whole-row de-duplication (nulls compare equal)."""
    out = audiences[0].select(*AUDIENCE_COLS)
    for frame in audiences[1:]:
        out = out.unionByName(frame.select(*AUDIENCE_COLS))
    return out.distinct()


def audience_by_rules(
    sources: AudienceSources, ruleset: RuleSet, months: str | Sequence[str], bounds: Bounds = Bounds()
) -> DataFrame:
    """The audience of a rule table: distinct ``(id, segment, domainname, month)``.

    Before the final de-duplication the rule tags are dropped, so a row selected
    by several rules of the same segment is kept once; the partial aggregation
    removes most repeats before the shuffle.
    """
    return merge_audiences(rule_hits(sources, ruleset, months, bounds, tagged=False))
