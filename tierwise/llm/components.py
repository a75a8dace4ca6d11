"""Connected components of a table of links, without gathering a component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.session import checkpoint_root


def _least_neighbours(links: DataFrame) -> DataFrame:
    """Per node, the smallest of its neighbours and itself."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction, repeats and
    nulls do not matter. Returns ``(node, root)`` for every node that has a link
    to another one. Alternates two steps until nothing changes: every node hands
    its larger neighbours, then its smaller ones, to the smallest node it knows.
    Both steps keep components whole, and chains shrink to stars in a number of
    rounds that grows with the logarithm of their length. A node with very many
    links is only ever aggregated or joined, never held by one task. Each round
    is checkpointed, so lost executors do not bring back earlier rounds.
    """
    checkpoint_root(links.sparkSession)
    left, right = (F.col(f"`{c}`") for c in links.columns)
    links = links.where(left.isNotNull() & right.isNotNull())
    links = links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    links = links.where(F.col("a") != F.col("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_least_neighbours(both), "a").where(F.col("b") > F.col("a"))
        large = larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = _least_neighbours(large)
        handed = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = handed.unionByName(least.withColumnRenamed("least", "b"))
        links = small.where(F.col("a") != F.col("b")).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
