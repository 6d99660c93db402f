"""Connected components of an edge table, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _largest_first(edges: DataFrame) -> DataFrame:
    """Edges as distinct (high, low) rows, without loops."""
    return (edges.where("a <> b")
            .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every node on an edge: ``node``, ``component`` (its smallest node).

    Nodes may be of any type that orders. Each pass links every node's neighbours to the smallest
    one among them, first for the larger neighbours, then for the smaller ones, so paths shorten
    by halves until only stars remain. A node's smallest neighbour comes from an aggregate that
    combines before the shuffle, and the joins can be split on skew, so a hub of any degree is
    never gathered in one task. Each pass is checkpointed to shared storage.

    Edges with a null end are ignored; loops and repeated edges change nothing; nodes without
    an edge to another node are not listed; an empty table gives an empty result.
    """
    links = _largest_first(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))).checkpoint()
    seen = None
    while True:
        state = links.select(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return _stars(links)
        seen = state
        both = links.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
            links.select(F.col("low").alias("node"), F.col("high").alias("near")))
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
        links = _largest_first(both.where("near > node").join(least, "node")
                               .select(F.col("near").alias("a"), F.col("least").alias("b")))
        least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
        near = links.withColumnRenamed("high", "node").join(least, "node")
        links = _largest_first(near.select(F.col("low").alias("a"), F.col("least").alias("b"))
                               .union(least.select("node", "least"))).checkpoint()


def _stars(links: DataFrame) -> DataFrame:
    leaves = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.union(links.select(F.col("low"), F.col("low")).distinct())
