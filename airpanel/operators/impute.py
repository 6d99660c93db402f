"""Imputation cutoff and exact k-nearest-neighbour imputation.

The imputer follows the nan-Euclidean KNN rule (Troyanskaya et al. 2001):
the distance between two rows is ``sqrt(F / P * sum (a - b)^2)`` over the
``P`` of ``F`` features present in both; each missing cell takes the
1/distance-weighted mean of that column over the ``k`` nearest donors that
have it, with exact-zero distances averaged alone, ties broken by the donor
key, and the donors' column mean when no donor shares any feature.

The search is exact and distributed. Of donors with equal values, only the first
``k`` can ever count, so the others (hours without readings above all) stay out of it.
Donors are dealt out by city and value, once. Each task cuts its donors into small blocks of similar rows and notes
between which values each block lies. Receivers first meet a few donors of their city, whose ``k`` nearest bound
how far the search must go. Then they travel to the tasks in bounded numbers. There, each first meets the block
that could be nearest, and then only those that could still beat the ``k`` nearest found so far. Blocks beyond
the bound are never met. A final group limit merges the tasks' candidates.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpanel.session import materialize

TASK_ROWS = 1 << 16  # donors dealt to one task
FIRST_MET = 1 << 15  # donors, about, that every receiver meets first; they bound the search and never its result
MET_ROWS = 1 << 14  # receivers that a task compares with its blocks at once
HELD_ROWS = 1 << 19  # candidates that a task holds before it drops all but the nearest


def train_cutoff(periods: DataFrame, val: float = 0.05, test: float = 0.05) -> DataFrame:
    """Last date per city from which imputers may learn (inclusive).

    ``cutoff = min_date + floor(span_days * (1 - (val + test)))``, with
    ``max_date`` the last day of the period.
    """
    share = F.lit(1 - (val + test)).cast("decimal(12,9)")
    return (periods.select(
        "city", F.col("period_start").alias("min_date"),
        F.date_sub(F.col("period_end"), 1).alias("max_date"))
        .withColumn("span_days", F.datediff("max_date", "min_date").cast("int"))
        .withColumn("cutoff_date", F.date_add(
            "min_date", F.floor(F.col("span_days").cast("decimal(12,0)") * share).cast("int"))))


def _candidate_schema(id_types: dict[str, T.DataType]) -> T.StructType:
    fields = [T.StructField("city", T.StringType())]
    fields += [T.StructField(n, t) for n, t in id_types.items()]
    fields += [T.StructField("column", T.StringType()),
               T.StructField("dist", T.DoubleType()),
               T.StructField("value", T.DoubleType())]
    fields += [T.StructField(f"d_{n}", t) for n, t in id_types.items()]
    return T.StructType(fields)


def _exact_distance(r: np.ndarray, d: np.ndarray, n_feat: int) -> np.ndarray:
    """nan-Euclidean distance of paired rows ``r[i]``, ``d[i]`` (inf with nothing shared)."""
    both = ~np.isnan(r) & ~np.isnan(d)
    diff = np.where(both, np.nan_to_num(r) - np.nan_to_num(d), 0.0)
    sq = (diff * diff).sum(axis=1)
    p = both.sum(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(p > 0, np.sqrt(n_feat / np.maximum(p, 1) * sq), np.inf)


def _first_k(found: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """Of ``found`` receivers, columns, donors and distances, the ``k`` nearest donors of each receiver and column, in order."""
    at, column, donor, dist = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((donor, dist, column, at))
    at, column, donor, dist = at[order], column[order], donor[order], dist[order]
    new = np.r_[True, (np.diff(at) != 0) | (np.diff(column) != 0)][:len(at)]
    starts = np.flatnonzero(new)
    keep = np.arange(len(at)) - np.repeat(starts, np.diff(np.r_[starts, len(at)])) < k
    return at[keep], column[keep], donor[keep], dist[keep]


def _local_top_k(r: np.ndarray, x: np.ndarray, columns: list[int], k: int, reach: np.ndarray, chunk: int = 4096) -> tuple[np.ndarray, ...]:
    """At least the ``k`` nearest rows of ``x`` within ``reach`` for each row of ``r`` and each of ``columns`` that it misses.

    All rows of ``x`` must miss the same values. Returns row of ``r``, place in ``columns``, row of ``x`` and distance.
    Squared distances are first computed for a whole chunk with one matrix product; every donor within rounding
    error of the k-th smallest is kept as a candidate, and the candidates' distances are recomputed
    exactly, so zero distances and the tie order on the rows of ``x`` are exact.
    """
    n_feat, there = r.shape[1], ~np.isnan(x[0])
    have = [place for place, fi in enumerate(columns) if there[fi]]
    xs = x[:, there]
    parts, largest, kk = np.vstack([(xs * xs).T, -2.0 * xs.T]), (xs * xs).sum(axis=1).max(), min(k, len(x))
    found = [(np.empty(0, int), np.empty(0, int), np.empty(0, int), np.empty(0))]
    for start in range(0, len(r), chunk):
        some = r[start:start + chunk]
        present = ~np.isnan(some[:, there])
        rz = np.where(present, some[:, there], 0.0)
        own = (rz * rz).sum(axis=1)
        sq = np.hstack([present, rz]) @ parts + own[:, None]
        with np.errstate(invalid="ignore"):  # rows that share nothing get no limit and so no candidate
            limit = np.minimum(np.partition(sq, kk - 1, axis=1)[:, kk - 1], reach[start:start + chunk] ** 2 * (present.sum(axis=1) / n_feat))
        ri, di = np.nonzero(sq <= (limit + 1e-9 * (own + largest) + 1e-12)[:, None])
        dist = _exact_distance(some[ri], x[di], n_feat)
        for place in have:
            need = np.isnan(some[ri, columns[place]]) & np.isfinite(dist)
            found.append((start + ri[need], np.full(need.sum(), place), di[need], dist[need]))
    return tuple(np.concatenate(part) for part in zip(*found))


def _similar_blocks(x: np.ndarray, block_rows: int) -> list[np.ndarray]:
    """Row numbers of ``x`` in blocks that miss the same values and lie close together.

    Rows are halved across their widest column until a block is small enough.
    """
    missing = np.isnan(x) @ (1 << np.arange(x.shape[1]))
    pending = [np.flatnonzero(missing == m) for m in np.unique(missing)]
    done = []
    while pending:
        rows = pending.pop()
        spread = np.nan_to_num(np.ptp(x[rows], axis=0), nan=0.0)
        if len(rows) <= block_rows or not spread.any():
            done += np.array_split(rows, -(-len(rows) // block_rows))
            continue
        order = rows[np.argsort(x[rows, spread.argmax()], kind="stable")]
        pending += np.array_split(order, 2)
    return [np.sort(rows) for rows in done]


def _least_distances(r: np.ndarray, low: np.ndarray, high: np.ndarray, columns: list[int]) -> np.ndarray:
    """For each row of ``r`` and each block, a distance that no row of the block comes closer than.

    ``low`` and ``high`` hold each block's bounds. The distance is infinite for blocks that share nothing with the row, or
    miss the same ``columns``.
    """
    square = np.zeros((len(r), len(low)))
    for fi in range(r.shape[1]):
        value = r[:, fi, None]
        square += np.fmax(np.maximum(low[:, fi] - value, value - high[:, fi]), 0.0) ** 2  # zero where either has none
    shared = (~np.isnan(r)).astype(float) @ (~np.isnan(low)).T.astype(float)
    useful = np.isnan(r[:, columns]).astype(float) @ (~np.isnan(low[:, columns])).T.astype(float)
    return np.where((shared > 0) & (useful > 0), np.sqrt(r.shape[1] / np.maximum(shared, 1) * square), np.inf)


def _search(features: list[str], targets: list[str], id_cols: list[str], k: int, block_rows: int):
    """Build the search for the ``k`` nearest donors of each receiver and missing column, and for how far they reach.

    Donors farther from a receiver than its ``reach`` may be left out.
    """
    columns = [features.index(c) for c in targets]

    def reached(r: np.ndarray, found: tuple[np.ndarray, ...]) -> np.ndarray:
        """The distance of the k-th donor, in the column where it is largest; infinite where a column is short of k."""
        at, column, _, dist = found
        count, last = np.zeros((len(r), len(columns)), int), np.zeros((len(r), len(columns)))
        np.add.at(count, (at, column), 1)
        np.maximum.at(last, (at, column), dist)
        return np.where(np.isnan(r[:, columns]), np.where(count == k, last, np.inf), 0.0).max(axis=1) * (1 + 1e-9)

    def nearest(r: np.ndarray, x: np.ndarray, blocks: list[np.ndarray], low: np.ndarray, high: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, ...]:
        def meet(wanted: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
            at, column, donor, dist = _local_top_k(r[wanted], x[rows], columns, k, reach[wanted])
            return wanted[at], column, rows[donor], dist

        least = _least_distances(r, low, high, columns)
        first = np.where(least.min(axis=1) <= reach, least.argmin(axis=1), -1)
        found = _first_k([meet(np.flatnonzero(first == b), rows) for b, rows in enumerate(blocks)], k)
        reach = np.minimum(reach, reached(r, found))
        held = [found]
        for b, rows in enumerate(blocks):
            wanted = np.flatnonzero((least[:, b] <= reach) & np.isfinite(least[:, b]) & (first != b))
            if len(wanted):
                held.append(meet(wanted, rows))
            if sum(len(h[0]) for h in held[1:]) > HELD_ROWS:
                held = [_first_k(held, k)]
                reach = np.minimum(reach, reached(r, held[0]))
        return _first_k(held, k)

    def search(receivers: pd.DataFrame, donors: pd.DataFrame, reach: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
        donors = donors.sort_values(id_cols, kind="stable")
        x, r = donors[features].to_numpy(dtype=float), receivers[features].to_numpy(dtype=float)
        blocks = _similar_blocks(x, block_rows)
        low, high = (np.stack([bound(x[rows], axis=0) for rows in blocks]) for bound in (np.min, np.max))
        found = []
        for start in range(0, len(r), MET_ROWS):
            at, *rest = nearest(r[start:start + MET_ROWS], x, blocks, low, high, reach[start:start + MET_ROWS])
            found.append((start + at, *rest))
        at, column, donor, dist = found = tuple(np.concatenate(part) for part in zip(*found))
        frame = {"city": receivers["city"].iloc[0], **{c: receivers[c].to_numpy()[at] for c in id_cols}, "column": np.array(targets, object)[column],
                 "dist": dist, "value": x[donor, np.array(columns)[column]], **{f"d_{c}": donors[c].to_numpy()[donor] for c in id_cols}}
        return pd.DataFrame(frame), np.minimum(reach, reached(r, found))

    return search


def _bound_reach(met, search):
    """Build the task that adds to receivers how far the ``k`` nearest of the donors in ``met`` reach."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for city, receivers in pdf.groupby("city", sort=False):
                donors, reach = met.value[met.value["city"] == city], np.full(len(receivers), np.inf)
                yield receivers.assign(reach=search(receivers, donors, reach)[1] if len(donors) else reach)

    return run


def _search_donors(sent, search):
    """Build the task that finds, among its donors, the ``k`` nearest of each receiver in ``sent`` and missing column."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [pdf for pdf in batches if len(pdf)]
        if held:
            for city, donors in pd.concat(held, ignore_index=True).groupby("city", sort=False):
                receivers = sent.value[sent.value["city"] == city]
                if len(receivers):
                    yield search(receivers, donors, receivers["reach"].to_numpy())[0]

    return run


def first_of_equals(donors: DataFrame, features: Sequence[str], id_cols: Sequence[str], k: int) -> DataFrame:
    """The first ``k`` donors, by ``id_cols``, of each city and set of equal ``features``."""
    equals = Window.partitionBy("city", *features).orderBy(*id_cols)
    return donors.withColumn("_place", F.row_number().over(equals)).where(F.col("_place") <= k).drop("_place")


def knn_impute(df: DataFrame, donors: DataFrame, features: Sequence[str],
               targets: Sequence[str], id_cols: Sequence[str] = ("node_id", "ts"),
               k: int = 5, block_rows: int = 256, at_once: int = 100_000) -> DataFrame:
    """Fill nulls of ``targets`` in ``df`` from the ``k`` nearest ``donors`` of its city.

    ``features`` are the columns the distance is measured on (targets
    included); ``id_cols`` with ``city`` identify a row and break ties.
    Non-null values are never changed. Returns ``df`` with targets filled.

    The rows to fill are sent to the donors ``at_once`` rows at a time.
    """
    features, targets, id_cols = list(features), list(targets), list(id_cols)
    key = ["city", *id_cols]
    any_null = F.lit(False)
    for c in targets:
        any_null = any_null | F.col(c).isNull()
    some_feature = F.lit(False)
    for c in features:
        some_feature = some_feature | F.col(c).isNotNull()
    # Rows without any feature share none with a donor; they take the column mean below.
    receivers = df.where(any_null & some_feature).select(*key, *features)
    donor_rows = donors.select(*key, *features)

    spark = df.sparkSession
    distinct = materialize(first_of_equals(donor_rows, features, id_cols, k), spark, "donors")
    count = distinct.count()
    tasks = max(spark.sparkContext.defaultParallelism, -(-count // TASK_ROWS))
    dealt = distinct.repartitionByRange(tasks, "city", *targets, *id_cols).checkpoint()
    search = _search(features, targets, id_cols, k, block_rows)
    met = distinct.sample(min(1.0, FIRST_MET / max(count, 1)), seed=0).toPandas()
    receivers = receivers.repartition(tasks, *key).mapInPandas(
        _bound_reach(spark.sparkContext.broadcast(met), search), T.StructType([*receivers.schema, T.StructField("reach", T.DoubleType())])).checkpoint()
    schema = _candidate_schema({c: df.schema[c].dataType for c in id_cols})
    cands = spark.createDataFrame([], schema)
    chunks = -(-receivers.count() // at_once)
    for chunk in range(chunks):
        some = receivers.where(F.pmod(F.xxhash64(*key), F.lit(chunks)) == chunk).toPandas()
        cands = cands.union(dealt.mapInPandas(_search_donors(spark.sparkContext.broadcast(some), search), schema))

    w = Window.partitionBy(*key, "column").orderBy("dist", *[f"d_{c}" for c in id_cols])
    top = cands.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    filled = (top.groupBy(*key, "column").agg(
        F.min("dist").alias("_min"),
        F.avg(F.when(F.col("dist") == 0, F.col("value"))).alias("_zero_mean"),
        F.try_divide(F.sum(F.try_divide(F.col("value"), F.col("dist"))),
                     F.sum(F.try_divide(F.lit(1.0), F.col("dist")))).alias("_wmean"))
        .select(*key, "column", F.when(F.col("_min") == 0, F.col("_zero_mean"))
                .otherwise(F.col("_wmean")).alias("_v")))
    wide = filled.groupBy(*key).pivot("column", targets).agg(F.first("_v"))
    wide = wide.select(*key, *[F.col(c).alias(f"_imp_{c}") for c in targets])
    wide = wide.toDF(*wide.columns)

    means = donor_rows.groupBy("city").agg(*[F.avg(c).alias(f"_mean_{c}") for c in targets])
    means = means.toDF(*means.columns)
    out = (df.join(wide, key, "left").join(F.broadcast(means), "city", "left"))
    return out.withColumns({
        c: F.coalesce(F.col(c), F.col(f"_imp_{c}"), F.col(f"_mean_{c}")) for c in targets
    }).drop(*[f"_imp_{c}" for c in targets], *[f"_mean_{c}" for c in targets])



def hidden_value_errors(rows: DataFrame, donors: DataFrame, features: Sequence[str], targets: Sequence[str],
                        k: int = 5) -> DataFrame:
    """How far imputed values lie from known ones, per city and target: ``n``, ``mae_knn`` and ``mae_mean``.

    Each value of ``targets`` in ``rows`` is hidden alone, and imputed from the rest of its row. ``mae_mean`` is the
    error of the donors' column mean instead. Values of a column without donors are not counted.
    """
    ids = ["node_id", "ts"]
    cells = rows.select("city", *ids, *features, F.explode(F.array(*[
        F.struct(F.lit(c).alias("hidden"), F.col(c).alias("truth")) for c in targets])).alias("_cell")).select(
        "city", *ids, *features, "_cell.*").where("truth is not null")
    covered = cells.withColumns({c: F.when(F.col("hidden") != c, F.col(c)) for c in targets})
    filled = knn_impute(covered, donors.withColumn("hidden", F.lit("")), features, targets, [*ids, "hidden"], k)
    means = donors.groupBy("city").agg(*[F.avg(c).alias(c) for c in targets]).unpivot(["city"], list(targets), "hidden", "mean")
    imputed = F.coalesce(*[F.when(F.col("hidden") == c, F.col(c)) for c in targets])
    scored = filled.select("city", "hidden", "truth", imputed.alias("imputed")).join(
        F.broadcast(means.where("mean is not null")), ["city", "hidden"])
    return scored.groupBy("city", F.col("hidden").alias("pollutant")).agg(
        F.count("*").alias("n"), F.avg(F.abs(F.col("imputed") - F.col("truth"))).alias("mae_knn"),
        F.avg(F.abs(F.col("mean") - F.col("truth"))).alias("mae_mean"))
