"""Approximate nearest neighbours from a forest of random-projection trees, reranked exactly."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FIT_ROWS = 50_000  # vectors that the trees' planes are fitted on; every vector is indexed
TREES, LEAF = 12, 32  # leaf: vectors of the table, as long as the fitted ones can tell leaves of that size apart
EFFORT = 110  # a search visits this many times the square root of the table's distinct vectors, counted over all trees
CELL = 4096  # neighbouring leaves of a tree travel together, about this many vectors at once
QUERIES_AT_ONCE = 64


@dataclass
class Tree:
    """Planes by inner node; children are node numbers, or ~leaf for a leaf."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    sizes: np.ndarray  # of the leaves, in vectors of the sample


def grow_tree(vectors: np.ndarray, leaf: int, rng: np.random.Generator) -> Tree:
    """Split at the median along the difference of two random vectors, until a leaf is small."""
    normals, offsets, children, sizes = [], [], [], []
    pending = [(np.arange(len(vectors)), None)]
    while pending:
        rows, parent = pending.pop()
        side = None
        if len(rows) > leaf:
            a, b = vectors[rng.choice(rows, 2, replace=False)]
            along = vectors[rows] @ (a - b)
            offset = float(np.median(along))
            side = along > offset
        if side is None or not side.any():
            sizes.append(len(rows))
            number = ~(len(sizes) - 1)
        else:
            number = len(normals)
            normals.append((a - b) / max(np.linalg.norm(a - b), 1e-300))
            offsets.append(offset / max(np.linalg.norm(a - b), 1e-300))
            children.append([0, 0])
            pending += [(rows[~side], (number, 0)), (rows[side], (number, 1))]
        if parent:
            children[parent[0]][parent[1]] = number
    width = vectors.shape[1] if vectors.ndim == 2 else 0
    return Tree(np.array(normals).reshape(-1, width), np.array(offsets), np.array(children, np.int64).reshape(-1, 2), np.array(sizes))


def leaves_of(tree: Tree, vectors: np.ndarray) -> np.ndarray:
    """The leaf of every vector."""
    at = np.zeros(len(vectors), np.int64) if len(tree.normals) else np.full(len(vectors), -1)
    while (inner := np.nonzero(at >= 0)[0]).size:
        nodes = at[inner]
        side = np.einsum("ij,ij->i", vectors[inner], tree.normals[nodes]) > tree.offsets[nodes]
        at[inner] = tree.children[nodes, side.astype(int)]
    return ~at


def search(forest: list[Tree], query: np.ndarray, reach: float) -> list[tuple[int, int]]:
    """(tree, leaf) pairs near a query until their sizes add up to ``reach``.

    One queue serves all trees. A leaf's place in it is the sum of squared distances to the planes
    between it and the query.
    """
    queue = [(0.0, number, 0 if len(tree.normals) else -1) for number, tree in enumerate(forest)]
    found, visited = [], 0
    while queue and visited < reach:
        gap, number, node = heapq.heappop(queue)
        tree = forest[number]
        while node >= 0:
            margin = float(tree.normals[node] @ query - tree.offsets[node])
            near = int(margin > 0)
            heapq.heappush(queue, (gap + margin * margin, number, int(tree.children[node, 1 - near])))
            node = int(tree.children[node, near])
        found.append((number, ~node))
        visited += int(tree.sizes[~node])
    return found


def nearest_in_leaf(vectors: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query rows, vector rows and exact distances of each query's ``k`` nearest vectors, and of all that tie with the last."""
    squares, lengths = (vectors * vectors).sum(1), (queries * queries).sum(1)
    rough = squares + lengths[:, None] - 2 * queries @ vectors.T
    last = np.partition(rough, k - 1, axis=1)[:, k - 1] if k < len(vectors) else np.full(len(queries), np.inf)
    asked, found = np.nonzero(rough <= (last + 1e-9 * (lengths + squares.max()))[:, None])  # leaves room for rounding
    apart = vectors[found] - queries[asked]
    return asked, found, np.sqrt(np.einsum("ij,ij->i", apart, apart))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows that take part: no null, non-finite or all-zero vectors."""
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                       vector_col: str = "embedding", seed: int = 11, effort: float = EFFORT) -> DataFrame:
    """For each row of ``queries``, the ``k`` nearest rows of ``rows`` that a forest search finds.

    Returns ``query_id``, ``rank`` (from 1), ``id_col`` and ``score``, the Euclidean distance in double
    precision; ties go to the smaller id, and a row is no neighbour of its own id. Rows without a
    usable vector (null, zero, or holding null or non-finite components) take no part, nor do rows
    with a null id; all vectors must have one length. Of rows that repeat an id, the smallest vector counts.

    The planes are fitted on at most ``FIT_ROWS`` distinct vectors, then every vector is put into its
    leaf in each tree. Queries travel to the leaves that their search visits and are compared there, so only
    the nearest of each leaf go on. Equal vectors share one entry, which keeps the k + 1 smallest ids: no
    other could be among the k nearest. The vectors compared for a query grow with ``effort`` and
    with the square root of the table.
    """
    spark = rows.sparkSession
    single = all(t.schema[vector_col].dataType.simpleString() == "array<float>" for t in (rows, queries))

    def distinct_ids(table: DataFrame) -> DataFrame:
        table = usable_vectors(table, id_col, vector_col).where("id is not null")
        return table.withColumn("vector", F.col("vector").cast("array<float>" if single else "array<double>")).groupBy("id").agg(F.min("vector").alias("vector"))

    usable = distinct_ids(rows)
    smallest = Window.partitionBy("vector").orderBy("id")
    entries = (usable.withColumn("nth", F.row_number().over(smallest)).where(F.col("nth") <= k + 1)
               .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint())
    sample = entries.orderBy(F.xxhash64("vector")).limit(FIT_ROWS).select("vector").toArrow().column(0).combine_chunks()
    kind, vector = usable.schema["id"].dataType.simpleString(), usable.schema["vector"].dataType.simpleString()
    if not len(sample):
        return spark.createDataFrame([], f"query_id {kind}, rank int, `{id_col}` {kind}, score double")
    fitted, rng, count = _matrix(sample), np.random.default_rng(seed), entries.count()
    share = len(fitted) / count
    forest = [grow_tree(fitted, max(2, int(LEAF * share)), rng) for _ in range(TREES)]
    reach = effort * count ** 0.5 * share  # in vectors of the sample, as leaves are counted
    together = max(1, int(CELL * share / np.mean(forest[0].sizes)))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _matrix(batch.column(0))
                for number, tree in enumerate(forest):
                    leaves = leaves_of(tree, vectors)
                    yield pa.RecordBatch.from_arrays([pa.array(number << 32 | leaves // together), pa.array(leaves), *batch.columns],
                                                     names=["cell", "leaf", "vector", "ids"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, QUERIES_AT_ONCE):
                batch = whole.slice(start, QUERIES_AT_ONCE)
                visits: dict[tuple[int, int], list[int]] = {}
                for row, query in enumerate(_matrix(batch.column(1))):
                    for number, leaf in search(forest, query, reach):
                        visits.setdefault((row, number << 32 | leaf // together), []).append(leaf)
                sent = batch.take(pa.array([row for row, _ in visits]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([cell for _, cell in visits]), pa.array(list(visits.values()), pa.list_(pa.int64())), *sent.columns],
                    names=["cell", "leaves", "query_key", "query"])

    def compared(members: pa.Table, visits: pa.Table) -> pa.Table:
        keys, ids, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        if members.num_rows and visits.num_rows:
            vectors, queries = (_matrix(t[c].combine_chunks()) for t, c in ((members, "vector"), (visits, "query")))
            leaf_of, wanted = members["leaf"].to_numpy(), visits["leaves"].combine_chunks()
            wanted_leaf, wanted_by = wanted.flatten().to_numpy(), wanted.value_parent_indices().to_numpy()
            for leaf in np.intersect1d(leaf_of, wanted_leaf):
                inside, by = np.nonzero(leaf_of == leaf)[0], wanted_by[wanted_leaf == leaf]
                asked, found, score = nearest_in_leaf(vectors[inside], queries[by], k + 1)
                keys.append(by[asked])
                ids.append(inside[found])
                scores.append(score)
        by, found, score = map(np.concatenate, (keys, ids, scores))
        order = np.lexsort((score, by))
        by, found, score = by[order], found[order], score[order]
        last = np.minimum(np.searchsorted(by, by) + k, np.searchsorted(by, by, "right") - 1)  # each query's place k + 1
        kept = score <= score[last]
        return pa.table({"query_key": visits["query_key"].take(pa.array(by[kept])), "ids": members["ids"].take(pa.array(found[kept])),
                         "score": score[kept]})

    asked = distinct_ids(queries).withColumn("query_key", F.xxhash64("vector"))
    members = entries.select("vector", "ids").mapInArrow(indexed, f"cell bigint, leaf bigint, vector {vector}, ids array<{kind}>")
    # A search takes long for a row of few bytes, so queries keep to as many tasks as a shuffle has.
    spread = asked.select("query_key", "vector").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "query_key")
    visits = spread.dropDuplicates(["query_key"]).mapInArrow(
        searched, f"cell bigint, leaves array<bigint>, query_key bigint, query {vector}")
    near = members.groupBy("cell").cogroup(visits.groupBy("cell")).applyInArrow(compared, f"query_key bigint, ids array<{kind}>, score double")
    best = near.distinct().select("query_key", "score", F.explode("ids").alias("id")).withColumn(
        "place", F.row_number().over(Window.partitionBy("query_key").orderBy("score", "id"))).where(F.col("place") <= k + 1)
    lists = best.groupBy("query_key").agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    return asked.select(F.col("id").alias("query_id"), "query_key").join(lists, "query_key").select(
        "query_id", F.posexplode(others).alias("place", "other")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("other.id").alias(id_col), "other.score")
