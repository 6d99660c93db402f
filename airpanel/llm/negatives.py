"""Hard negatives by inner product, from packed R-trees searched best first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ANCHORS_AT_ONCE = 4096  # whose searches go to the tasks together
SEARCHES_AT_ONCE = 256  # that go through a tree together
TREE_ROWS = 1 << 15
LEAF, FAN = 64, 16  # rows of a leaf, children of an inner node
TILED = 3  # coordinates that rows are tiled by
SAMPLE = 32  # one in so many rows gives each search a first bound
SIZE_BITS = 26  # of the largest component that takes part, so that inner products fit 64 bits


def _counts(scores: np.ndarray, ids: np.ndarray, worst_score: np.ndarray, worst_id: np.ndarray) -> np.ndarray:
    """Which scores and ids come no later than the worst ones still wanted."""
    return (scores > worst_score) | ((scores == worst_score) & (ids <= worst_id))


def _tiled(rows: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """Sort-tile-recursive order: sort by the first key, cut into even slabs of whole leaves, order each by the other keys."""
    rows = rows[np.argsort(keys[0][rows], kind="stable")]
    if len(keys) == 1 or len(rows) <= LEAF:
        return rows
    leaves = -(-len(rows) // LEAF)
    slab = LEAF * -(-leaves // int(np.ceil(leaves ** (1 / len(keys)))))
    return np.concatenate([_tiled(rows[i:i + slab], keys[1:]) for i in range(0, len(rows), slab)])


class PackedTree:
    """An R-tree over labelled vectors; each level's boxes bound the components, labels and ids below them."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        widest = np.argsort(-np.ptp(vectors, axis=0), kind="stable")[:TILED]
        order = np.argsort(ids, kind="stable")
        order = order[np.argsort(labels[order], kind="stable")]
        cuts = np.flatnonzero(np.diff(labels[order])) + 1
        order = np.concatenate([_tiled(part, [vectors[:, d] for d in widest]) for part in np.split(order, cuts)])
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.levels, step = [], LEAF
        low, high = (self.vectors, self.labels, self.ids), (self.vectors, self.labels)
        while not self.levels or len(low[0]) > 1:
            starts = np.arange(0, len(low[0]), step)
            low, high = tuple(np.minimum.reduceat(x, starts) for x in low), tuple(np.maximum.reduceat(x, starts) for x in high)
            self.levels.append((low, high))
            step = FAN

    def find(self, *searches: Search) -> None:
        """Put the tree's best rows into each search's ``best``, opening the most hopeful leaves first.

        The searches go down the tree together, so that one matrix product compares all of them with a level's boxes
        or with a leaf's rows. A box is left out once no search can still gain from it.
        """
        vectors = np.stack([search.vector for search in searches], axis=1)
        above, below = np.maximum(vectors, 0), np.minimum(vectors, 0)
        own, label, same, top = (np.array([getattr(search, x) for search in searches]) for x in ("id", "label", "same", "high"))
        worst_score, worst_id = (np.array(x) for x in zip(*((-search.worst[0], search.worst[1]) for search in searches)))
        nodes = np.zeros(1, np.int64)
        for level in reversed(self.levels):
            nodes = nodes[nodes < len(level[0][0])]
            (low, label_low, id_low), (high, label_high) = (tuple(x[nodes] for x in side) for side in level)
            label_low, label_high, id_low = label_low[:, None], label_high[:, None], id_low[:, None]
            hope = np.minimum(high @ above + low @ below, top)
            some = _counts(hope, id_low, worst_score, worst_id) & (low @ above + high @ below <= top)
            some &= np.where(same, (label_low <= label) & (label <= label_high), (label_low != label) | (label_high != label))
            if level is not self.levels[0]:
                nodes = (nodes[some.any(axis=1), None] * FAN + np.arange(FAN)).ravel()

        for leaf in np.argsort(-hope.max(axis=1), kind="stable"):
            now = np.flatnonzero(some[leaf] & _counts(hope[leaf], id_low[leaf], worst_score, worst_id))
            if not len(now):
                continue
            rows = slice(nodes[leaf] * LEAF, (nodes[leaf] + 1) * LEAF)
            scores, ids, one = vectors[:, now].T @ self.vectors[rows].T, self.ids[rows], now[:, None]
            fits = _counts(scores, ids, worst_score[one], worst_id[one]) & (scores <= top[one])
            fits &= ((self.labels[rows] == label[one]) == same[one]) & (ids != own[one])
            for i in np.flatnonzero(fits.any(axis=1)):
                search = searches[now[i]]
                search.add(zip((-scores[i][fits[i]]).tolist(), ids[fits[i]].tolist()))
                worst_score[now[i]], worst_id[now[i]] = -search.worst[0], search.worst[1]


class Search:
    """The ``k`` rows with the highest inner products with a vector, within bounds, of its label or of all others."""

    def __init__(self, k: int, same: bool, row: dict):
        self.k, self.same, self.id, self.label, self.vector = k, same, row["id"], row["label"], row["vector"]
        self.high = row["high"]
        self.best: list[tuple] = []  # negative score and id, in order
        self.worst = (-max(row["floor"], row["low"]), np.iinfo(np.int64).max)

    def add(self, rows: Iterator[tuple]) -> None:
        self.best = sorted([*self.best, *rows])[:self.k]
        if len(self.best) == self.k:
            self.worst = min(self.worst, self.best[-1])


def _best(rows: DataFrame, asked: list[dict], k: int, same: bool, whole: type) -> DataFrame:
    """The ``k`` best rows of each search: ``number`` (its place in ``asked``), ``id``, ``score`` and ``rank``.

    Each task packs its rows into trees and keeps only the best of each search, so results don't grow
    with the number of trees. A search of a sample gives every task a bound to start from.
    """
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [Search(k, same, row) for row in sent.value]
        held, some = [], 0

        def search_held() -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            vectors = table["vector"].chunk(0).flatten().to_numpy(zero_copy_only=False).astype(whole).reshape(len(table), -1)
            tree = PackedTree(table["id"].to_numpy(), table["label"].to_numpy(), vectors)
            for i in range(0, len(searches), SEARCHES_AT_ONCE):
                tree.find(*searches[i:i + SEARCHES_AT_ONCE])

        for batch in batches:
            held, some = held + [batch] * bool(len(batch)), some + len(batch)
            if some >= TREE_ROWS:
                search_held()
                held, some = [], 0
        if held:
            search_held()
        found = [(number, i, int(-score)) for number, search in enumerate(searches) for score, i in search.best]
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found)], names=["number", "id", "score"])

    context, order = rows.sparkSession.sparkContext, Window.partitionBy("number").orderBy(F.desc("score"), "id")
    for part in (rows.where(F.xxhash64("id") % SAMPLE == 0), rows):
        sent = context.broadcast(asked)
        best = part.mapInArrow(searched, "number bigint, id bigint, score bigint").withColumn(
            "rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if part is not rows:
            bounds = dict(map(tuple, best.where(F.col("rank") == k).select("number", "score").collect()))
            asked = [row | {"floor": max(row["floor"], bounds.get(number, row["floor"]))} for number, row in enumerate(asked)]
    return best


def hard_negatives(rows: DataFrame, anchors: str, positives: int, negatives: int, shares: tuple[int, int], scale: int = 256,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its positives, the rows of other labels that come close to the positive.

    A row's score is its inner product with the anchor, of components times ``scale``, rounded down. Higher
    scores come first, ties by smaller id. An anchor's positives are the first ``positives`` other rows of its
    label. A positive's negatives are the first ``negatives`` rows of other labels whose scores lie between the two
    ``shares`` (in percent) of the positive's score. ``anchors`` is a condition on ``rows``. Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``; all matches, exactly.

    Rows with a null id, label or vector take no part, nor do vectors that hold nulls, non-finite or huge
    components (2**26 or more, scaled) or whose length isn't the most frequent one. Of rows that repeat an id, the
    one with the smallest label and vector counts. A positive with a score below zero has no negatives.
    Other columns are ignored; an empty table gives an empty result.

    Anchors are searched ``ANCHORS_AT_ONCE`` at a time; only they and their positives pass through the driver.
    """
    number = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    usable = rows.where(F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x * F.lit(float(scale))) < float(1 << SIZE_BITS)))).select(
        F.col(id_col).cast("bigint").alias("id"), F.expr(f"({anchors})").alias("anchor"), F.col(label_col).cast("bigint").alias("label"), number.alias("vector"))
    usable = usable.where("id is not null and label is not null and vector is not null and size(vector) > 0")
    usual = usable.agg(F.mode(F.size("vector"), True), F.max(F.array_max(F.transform("vector", F.abs)))).first()
    usable = usable.where(F.size("vector") == (usual[0] or 0)).groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    # Doubles multiply fast, and exactly as long as sums stay below 2**53.
    whole = np.float64 if (usual[0] or 0) * (usual[1] or 0) ** 2 < 1 << 53 else np.int64
    packed = usable.repartitionByRange("label", F.col("vector")[0], "id").checkpoint()

    chunks = -(-packed.where("anchor").count() // ANCHORS_AT_ONCE)
    out = rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    limit = {"low": -(1 << 62), "high": 1 << 62, "floor": -(1 << 62)}
    for chunk in range(chunks):
        asked = [{"id": i, "label": label, "vector": np.array(vector, whole)} | limit for i, label, vector in packed.where("anchor").where(
            F.pmod(F.xxhash64("id", F.lit(1)), F.lit(chunks)) == chunk).select("id", "label", "vector").toLocalIterator()]
        near = _best(packed, asked, positives, True, whole).collect()
        bounded = [asked[r.number] | {"low": -(-shares[0] * r.score // 100), "high": shares[1] * r.score // 100, "positive": (r.id, r.score)}
                   for r in near if r.score >= 0]
        names = rows.sparkSession.createDataFrame(
            [(n, row["id"], *row["positive"]) for n, row in enumerate(bounded)], "number bigint, anchor_id bigint, positive_id bigint, positive_score bigint")
        out = out.union(_best(packed, bounded, negatives, False, whole).join(names, "number").select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
    return out
