"""Hard negatives against a comparison of all rows."""

import math

import numpy as np
import pytest

from airpanel.llm import negatives
from airpanel.llm.negatives import PackedTree, Search, hard_negatives


def brute_force(rows, step, positives, count, shares):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows]
    out = []
    for anchor, label, vector in rows:
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and shares[0] * -score <= 100 * -s[0] <= shares[1] * -score][:count]
            out += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("size, at_once", [(1.0, 4096), (60000.0, 7)])
def test_equals_all_rows(spark, monkeypatch, size, at_once):
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", at_once)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 9))
    rows = [(i, int(rng.integers(0, 4)), (size * (centres[i % 6] + 0.3 * rng.normal(size=9))).tolist()) for i in range(900)]
    rows += [(i, i % 3, rows[0][2]) for i in range(900, 1300)] + [(1300, 1, [0.0] * 9), (1310, 1, [-x for x in rows[0][2]])]
    odd = [(None, 1, rows[0][2]), (2000, None, rows[0][2]), (2010, 1, None), (2020, 1, [None] * 9), (2030, 1, [math.nan] * 9),
           (2040, 1, [math.inf] * 9), (2050, 1, [1.0]), (2060, 1, []), rows[5], rows[10]]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, label int, embedding array<double>, id int").repartition(6)
    found = hard_negatives(table, "vec_id % 10 = 0", 5, 10, (30, 90))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 10, 5, 10, (30, 90))
    assert hard_negatives(table.limit(0), "vec_id % 10 = 0", 5, 10, (30, 90)).count() == 0


def test_boxes_below_the_bound_stay_closed():
    rng = np.random.default_rng(5)
    vectors = np.floor(256 * (np.repeat(rng.normal(size=(40, 8)), 200, axis=0) + 0.02 * rng.normal(size=(8000, 8))))
    tree = PackedTree(np.arange(8000), np.zeros(8000, np.int64), vectors)
    opened = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            opened.append(key)
            return super().__getitem__(key)

    tree.vectors = tree.vectors.view(Watched)
    row = {"id": 0, "label": 0, "vector": vectors[0], "low": -(1 << 62), "high": 1 << 62, "floor": -(1 << 62)}
    search = Search(5, True, row)
    tree.find(search)
    scores = vectors @ vectors[0]
    assert [i for _, i in search.best] == [i for i in np.lexsort((np.arange(8000), -scores)) if i][:5]
    assert 0 < len(opened) < 8000 / negatives.LEAF / 4


def test_searches_share_the_leaves_they_open():
    rng = np.random.default_rng(6)
    vectors = np.floor(256 * rng.normal(size=(2000, 8)))
    vectors[500:900] = vectors[0]  # equal scores go by id
    labels = rng.integers(0, 3, 2000)
    tree = PackedTree(np.arange(2000), labels, vectors)
    opened = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            opened.append(key)
            return np.asarray(self)[key]

    leaves = -(-len(tree.vectors) // negatives.LEAF)
    tree.vectors = tree.vectors.view(Watched)
    for same in (True, False):
        opened.clear()
        asked = [{"id": i, "label": labels[i], "vector": vectors[i], "low": -90000, "high": 400000, "floor": -(1 << 62)} for i in range(0, 2000, 20)]
        searches = [Search(5, same, row) for row in asked]
        tree.find(*searches)
        for row, search in zip(asked, searches):
            scores = vectors @ row["vector"]
            fits = ((labels == row["label"]) == same) & (np.arange(2000) != row["id"]) & (scores >= row["low"]) & (scores <= row["high"])
            assert search.best == sorted((-score, i) for i, score in enumerate(scores.tolist()) if fits[i])[:5]
        assert 0 < len(opened) <= leaves
