"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.llm.common import saved


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns ``high``, ``low``).

    Alternates large-star and small-star steps: each hands a node's neighbours on to the smallest of them,
    until every node points at the smallest of its component. Links are summed up before they are shuffled; a join on
    a node with very many links is left to adaptive execution, which splits it.
    """
    edges = saved(edges.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
                  .filter("high != low").distinct())
    before = None
    while (now := _state(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        least = least.select(F.col("high").alias("node"), F.least("high", "least").alias("least"))
        # Large star: larger neighbours of a node point at the smallest node around it.
        large = (edges.join(least, edges["low"] == least["node"])
                 .select("high", F.col("least").alias("low")).distinct())
        # Small star: a node and its smaller neighbours point at the smallest of these.
        smaller = large.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        passed = large.join(smaller, large["high"] == smaller["node"]).select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = saved(passed.filter("high != low").unionByName(
            smaller.select(F.col("node").alias("high"), F.col("least").alias("low"))).distinct())
    nodes = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct()
