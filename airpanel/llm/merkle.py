"""A Merkle manifest of a table: one root digest, and for every row the proof that it belongs to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airpanel.session import materialize

RUN = 8  # nodes under one parent
NODE = ["tree", "low", "high", "node"]


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 (hex) of a row: each value as its UTF-8 byte count, a colon and the value, or ``-`` for null."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(p.isNull(), "-").otherwise(F.concat(F.octet_length(p).cast("string"), F.lit(":"), p))
                             for p in parts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to, with the siblings that ``proof`` lists."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def _ranked(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` by ``group``, then ``order``: each with its group's number (``tree``), its place ``low`` in the group, and the group's size.

    Sorted ranges number their own rows; counts of each group and range shift them. So no group,
    whatever its size, is numbered in one task.
    """
    keys = [group, *order]
    numbered = rows.withColumn("given", F.monotonically_increasing_id())  # parts equal rows, which any range could hold
    ranged = numbered.repartitionByRange(*keys, "given").sortWithinPartitions(*keys, "given").drop("given")
    ranged = materialize(ranged.withColumn("at", F.monotonically_increasing_id()), rows.sparkSession, "manifest_rows")
    part = F.shiftright("at", 33).alias("part")
    before = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(part, F.struct(group).alias("name")).agg(F.min("at").alias("first"), F.count("*").alias("some")).select(
        "part", "name", (F.coalesce(F.sum("some").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.min("first").over(Window.partitionBy("name")).alias("tree"), F.sum("some").over(Window.partitionBy("name")).alias("rows"))
    return ranged.withColumns({"part": part, "name": F.struct(group)}).join(parts, ["part", "name"]).withColumn(
        "low", F.col("at") + F.col("shift")).drop("part", "name", "at", "shift")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All nodes by level, from the leaves up; ``low`` and ``high`` bound the leaf places that a node covers."""
    levels, width = [leaves], 1
    largest = leaves.agg(F.max("rows")).first()[0] or 0
    while width < largest:
        runs = levels[-1].where(F.col("rows") > width).groupBy("tree", "rows", F.expr(f"low div {width * RUN}").alias("bucket")).agg(
            F.sort_array(F.collect_list(F.struct("low", "high", "node"))).alias("children"))
        levels.append(runs.select("tree", "rows", F.col("children")[0]["low"].alias("low"), F.element_at("children", -1)["high"].alias("high"),
                                  F.sha2(F.array_join("children.node", ""), 256).alias("node"), "children").checkpoint())
        width *= RUN
    return levels


def _proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their ``proof``: for each level, the digests left and right of the node on the way up.

    ``tops`` has for each tree the ``proof`` of its top node and whatever else its leaves shall carry.
    From the top down, nodes join the parents whose interval holds theirs, within the bucket
    of that level. A parent's other children are those whose intervals lie before or after the node's.
    """
    placed, carried = None, [c for c in tops.columns if c not in ("tree", "proof")]
    for level in range(len(levels) - 1, -1, -1):
        width, nodes = RUN ** level, levels[level]
        out = nodes.where(F.col("rows") <= width).join(tops, "tree")
        if placed is not None:
            parents = placed.select(*[F.col(c).alias(f"parent_{c}") for c in ("tree", "low", "high", "children", "proof")], *carried)
            inside = nodes.where(F.col("rows") > width).join(parents, F.expr(
                f"tree = parent_tree and low div {width * RUN} = parent_low div {width * RUN} and parent_low <= low and high <= parent_high"))
            beside = F.expr("struct(array_join(filter(parent_children, c -> c.high <= low).node, '') as left, "
                            "array_join(filter(parent_children, c -> c.low >= high).node, '') as right)")
            out = out.unionByName(inside.withColumn("proof", F.concat(F.array(beside), "parent_proof")).select(*out.columns))
        placed = out
    return placed


def manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with ``proof``, ``subroot`` and ``root``; the column ``leaf`` holds their digests.

    The rows of each value of ``group`` form a tree, in the order of the column ``order``: every ``RUN``
    consecutive nodes become the digest of their joined hex digests, until one is left, the
    group's subroot. The subroots, in the order of ``group``, form the last tree, whose top is the root.
    ``proof`` lists a (``left``, ``right``) pair of joined digests for each level, from the leaf up; ``fold``
    leads from a leaf's digest over it to the root.

    Nulls in ``group`` are a group of their own and come first, as nulls in ``order`` do. Equal places are
    ordered by digest, so repeated rows are leaves like any other. A row alone in the table is the
    root itself, with an empty proof. Other columns stay; an empty table gives an empty result.
    """
    kept = {c: f"row_{i}" for i, c in enumerate(rows.columns)}  # no column of the table can clash with those added here
    named = rows.select(*[F.col(f"`{c}`").alias(n) for c, n in kept.items()])
    leaves = _ranked(named.withColumn("node", F.col(kept[leaf])), kept[group], [kept[order], "node"])
    leaves = materialize(leaves.withColumn("high", F.col("low") + 1), rows.sparkSession, "manifest_leaves")
    levels = _levels(leaves)
    subroots = None
    for level, nodes in enumerate(levels):
        done = nodes.where(f"rows <= {RUN ** level}").select(F.col("tree").alias("below"), "node")
        subroots = done if subroots is None else subroots.union(done)
    upper = _ranked(subroots.withColumn("all", F.lit(0)), "all", ["below"]).withColumn("high", F.col("low") + 1).checkpoint()
    upper_levels = _levels(upper)
    root = upper_levels[-1].select("tree", F.col("node").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    tops = _proven(upper_levels, root).select(F.col("below").alias("tree"), "proof", F.col("node").alias("subroot"), "root").checkpoint()
    return _proven(levels, tops).select(*[F.col(n).alias(c) for c, n in kept.items()], "proof", "subroot", "root")
