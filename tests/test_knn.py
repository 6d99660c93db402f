"""The distributed KNN imputer equals a brute-force NumPy version."""

import math

import numpy as np
import pandas as pd
import pytest

from airpanel.operators import impute

FEATURES = ["a", "b", "c", "m"]


def brute_force(rec: pd.DataFrame, don: pd.DataFrame, k: int) -> pd.DataFrame:
    out = rec.copy()
    don = don.sort_values(["node_id", "t"]).reset_index(drop=True)
    dx = don[FEATURES].to_numpy(float)
    means = np.nanmean(dx, axis=0)
    for i, row in rec.iterrows():
        r = row[FEATURES].to_numpy(float)
        both = ~np.isnan(r) & ~np.isnan(dx)
        p = both.sum(axis=1)
        sq = np.where(both, (np.nan_to_num(r) - np.nan_to_num(dx)) ** 2, 0).sum(axis=1)
        dist = np.where(p > 0, np.sqrt(len(FEATURES) / np.maximum(p, 1) * sq), np.inf)
        for j, col in enumerate(FEATURES):
            if not np.isnan(r[j]):
                continue
            cand = [(dist[d], d) for d in range(len(dx)) if not np.isnan(dx[d, j]) and np.isfinite(dist[d])]
            if not cand:
                out.at[i, col] = means[j]
                continue
            top = sorted(cand)[:k]
            if top[0][0] == 0:
                out.at[i, col] = np.mean([dx[d, j] for dd, d in top if dd == 0])
            else:
                w = [1 / dd for dd, _ in top]
                out.at[i, col] = sum(wi * dx[d, j] for wi, (_, d) in zip(w, top)) / sum(w)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    n = 300
    df = pd.DataFrame({
        "city": rng.choice(["x", "y"], n), "node_id": [f"n{i % 7}" for i in range(n)], "t": np.arange(n),
        "a": rng.integers(0, 5, n).astype(float), "b": rng.normal(size=n).round(1),
        "c": rng.integers(0, 3, n).astype(float), "m": rng.integers(0, 2, n).astype(float)})
    for col in ["a", "b", "c"]:
        df.loc[rng.random(n) < 0.15, col] = np.nan
    df.loc[rng.random(n) < 0.03, ["a", "b", "c", "m"]] = np.nan
    df.loc[10:30, ["a", "b", "c", "m"]] = 0.0
    donors = df[df.t < 200]
    sdf = spark.createDataFrame(df)
    got = impute.knn_impute(sdf, spark.createDataFrame(donors), FEATURES, FEATURES, ["node_id", "t"], k=5,
                            block_rows=17, at_once=23).toPandas()
    want = pd.concat([brute_force(df[df.city == c], donors[donors.city == c], 5) for c in ["x", "y"]])
    got = got.sort_values("t").reset_index(drop=True)
    want = want.sort_values("t").reset_index(drop=True)
    for col in FEATURES:
        for g, w in zip(got[col], want[col]):
            assert (g is None or (isinstance(g, float) and math.isnan(g))) == (w is None or math.isnan(w)) \
                or math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-12), (col, g, w)
            if not (w is None or math.isnan(w)):
                assert math.isclose(g, w, rel_tol=1e-9, abs_tol=1e-12), (col, g, w)


def test_hidden_values_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    n = 160
    df = pd.DataFrame({"city": ["x"] * 130 + ["y"] * 30, "node_id": [f"n{i % 3}" for i in range(n)], "ts": np.arange(n),
                       **{f: rng.integers(0, 6, n) + rng.random(n).round(1) for f in "abc"}, "m": np.nan})
    for f in "abc":
        df.loc[rng.random(n) < 0.3, f] = np.nan
    df.loc[df.city == "y", "c"] = np.nan
    donors, rows = df[df.ts % 4 > 0].rename(columns={"ts": "t"}), df[df.ts % 4 == 0].rename(columns={"ts": "t"})
    want = {}
    for city in "xy":
        don = donors[donors.city == city]
        for hidden in "abc":
            some = rows[(rows.city == city) & rows[hidden].notna()]
            if len(some):
                filled = brute_force(some.assign(**{hidden: np.nan}), don, 5)[hidden]
                want[city, hidden] = (len(some), (filled - some[hidden]).abs().mean(), (don[hidden].mean() - some[hidden]).abs().mean())
    back = {"t": "ts"}
    errors = impute.hidden_value_errors(*[spark.createDataFrame(x.rename(columns=back)).replace(float("nan"), None) for x in (rows, donors)],
                                        FEATURES, ["a", "b", "c"])
    got = {(r.city, r.pollutant): (r.n, r.mae_knn, r.mae_mean) for r in errors.collect()}
    assert set(got) == set(want) and len(want) == 5
    for cell in want:
        assert got[cell] == pytest.approx(want[cell], rel=1e-9)


def test_only_the_first_of_equal_donors_take_part(spark):
    rows = [("x", "n1", t, 0.0, 0.0) for t in range(50)] + [("x", "n0", 7, 0.0, 0.0), ("x", "n0", 8, 0.0, None), ("y", "n1", 1, 0.0, 0.0)]
    donors = spark.createDataFrame(rows, "city string, node_id string, t long, a double, b double")
    left = {tuple(r) for r in impute.first_of_equals(donors, ["a", "b"], ["node_id", "t"], 3).select("city", "node_id", "t").collect()}
    assert left == {("x", "n0", 7), ("x", "n1", 0), ("x", "n1", 1), ("x", "n0", 8), ("y", "n1", 1)}


def test_a_task_of_far_donors_compares_few_pairs(monkeypatch):
    compared = []
    meet = impute._local_top_k
    monkeypatch.setattr(impute, "_local_top_k", lambda r, x, *rest: compared.append(len(r) * len(x)) or meet(r, x, *rest))
    rng = np.random.default_rng(0)
    donors = pd.DataFrame({"city": "a", "id": range(4000), "x": rng.random(4000), "y": rng.random(4000)})
    receivers = pd.DataFrame({"city": "a", "id": range(100), "x": rng.random(100), "y": np.nan})
    search = impute._search(["x", "y"], ["y"], ["id"], 5, 64)
    near, reach = search(receivers, donors, np.full(100, np.inf))
    assert len(near) == 500 and sum(compared) < 100 * 4000 / 5
    compared.clear()
    far, still = search(receivers, donors.assign(x=donors.x + 2), reach)
    assert far.empty and not sum(compared) and (still == reach).all()


def test_donors_without_the_wanted_value_are_not_compared(monkeypatch):
    met = []
    meet = impute._local_top_k
    monkeypatch.setattr(impute, "_local_top_k", lambda r, x, *rest: met.append((len(r), np.isnan(x[:, 1]).any())) or meet(r, x, *rest))
    rng = np.random.default_rng(0)
    donors = pd.DataFrame({"city": "a", "id": range(2000), "x": rng.random(2000), "y": np.where(np.arange(2000) % 2, np.nan, 1.0)})
    receivers = pd.DataFrame({"city": "a", "id": range(100), "x": rng.random(100), "y": np.nan})
    near, _ = impute._search(["x", "y"], ["y"], ["id"], 5, 64)(receivers, donors, np.full(100, np.inf))
    assert len(near) == 500 and not any(rows and without for rows, without in met)
