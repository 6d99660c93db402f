"""Neighbour search: recall against brute force, exact scores, and rows that take no part."""

import numpy as np
import pandas as pd

from airpanel.llm.neighbours import nearest_in_leaf, nearest_neighbours


def test_recall_and_scores(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(20, 32))[rng.integers(0, 20, 4000)] + 0.4 * rng.normal(size=(4000, 32))).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(rows, rows.where("vec_id % 100 = 0"), 10).collect()
    assert len(found) == 400
    hits = 0
    for query in range(0, 4000, 100):
        gaps = np.linalg.norm(vectors.astype(float) - vectors[query].astype(float), axis=1)
        gaps[query] = np.inf
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert np.allclose([r.score for r in mine], gaps[[r.vec_id for r in mine]], rtol=1e-12)
        assert [r.score for r in mine] == sorted(r.score for r in mine)
        hits += len({r.vec_id for r in mine} & set(np.argsort(gaps)[:10].tolist()))
    assert hits >= 0.9 * 400


def test_recall_while_comparing_under_half_of_the_rows(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 24))[rng.integers(0, 400, 20_000)] + 0.5 * rng.normal(size=(20_000, 24))).astype(np.float32)
    rows = spark.createDataFrame(pd.DataFrame({"vec_id": range(20_000), "embedding": list(vectors)}), "vec_id long, embedding array<float>")
    found = nearest_neighbours(rows, rows.where("vec_id % 400 = 0"), 10, effort=60).collect()  # 60 * sqrt(20000) = 8485 visited
    hits = 0
    for query in range(0, 20_000, 400):
        gaps = np.linalg.norm(vectors - vectors[query], axis=1)
        gaps[query] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(gaps)[:10].tolist()))
    assert hits >= 0.9 * 500


def test_nearest_in_leaf_keeps_ties():
    vectors = np.array([[0.0, 1], [1, 0], [0, -1], [3, 0]])
    asked, found, score = nearest_in_leaf(vectors, np.zeros((1, 2)), 2)
    assert (asked.tolist(), found.tolist(), score.tolist()) == ([0, 0, 0], [0, 1, 2], [1.0, 1.0, 1.0])


def test_an_id_with_several_vectors_counts_once(spark):
    rows = spark.createDataFrame([(1, [0.0, 1.0]), (2, [0.0, 2.0]), (2, [0.0, 3.0])], "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, rows.where("vec_id = 1"), 10).collect()
    assert [(r["rank"], r.vec_id, r.score) for r in found] == [(1, 2, 1.0)]


def test_odd_vectors_and_copies(spark):
    rows = [(i, [1.0, 2.0]) for i in range(30)] + [(30, None), (31, [0.0, 0.0]), (32, [1.0, None]), (33, [float("nan"), 1.0]),
                                                  (34, [float("inf"), 1.0]), (None, [1.0, 2.0]), (35, [1.0, 3.0]), (35, [1.0, 3.0])]
    rows = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, rows.where("vec_id in (5, 31, 35)"), 10).collect()
    assert [(r.vec_id, r.score) for r in sorted(found) if r.query_id == 5] == [(i, 0.0) for i in (0, 1, 2, 3, 4, 6, 7, 8, 9, 10)]
    assert [(r.vec_id, r.score) for r in sorted(found) if r.query_id == 35] == [(i, 1.0) for i in range(10)]
    assert {r.query_id for r in found} == {5, 35}
    assert nearest_neighbours(rows.limit(0), rows, 10).count() == 0
