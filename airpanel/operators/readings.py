"""Clean the raw device feed and aggregate it to clock hours."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpanel.functions.rules import MEASURES, nan_to_null

CLEAN_COLUMNS = ["city", "node_id", "ts", "lat", "lon"] + MEASURES + ["id", "received_at"]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence) -> DataFrame:
    """Keep one row per key: the first under ``order`` (columns sorted descending).

    Spark plans this as a partial per-partition group limit before the
    shuffle, so repeated deliveries are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
            .drop("_rn"))


def clean_readings(raw: DataFrame) -> DataFrame:
    """One reading per device and second from the raw feed.

    Copies of an id collapse; among rows of the same device and second the one
    received last wins, ties to the larger id. NaN becomes null in every
    double column; coordinates and measures are otherwise kept as given.
    """
    df = raw.select(
        "city", F.col("device_name").alias("node_id"),
        F.col("data_created_time").alias("ts"), "lat",
        F.col("long").alias("lon"), *MEASURES, "id", "received_at")
    df = nan_to_null(df, ["lat", "lon"] + MEASURES)
    return latest_per_key(df, ["city", "node_id", "ts"], ["received_at", "id"]).select(*CLEAN_COLUMNS)


def hourly_mean(df: DataFrame, keys: Sequence[str] = ("city", "node_id"), ts: str = "ts",
                measures: Sequence[str] = MEASURES, count_as: str | None = None) -> DataFrame:
    """Null-skipping mean of each measure per key and clock hour.

    The output hour column is named ``ts`` and holds the start of the hour.
    With ``count_as`` the number of readings in the hour is added.
    """
    aggs = [F.avg(m).alias(m) for m in measures]
    if count_as:
        aggs = [F.count(F.lit(1)).alias(count_as)] + aggs
    return (df.groupBy(*keys, F.date_trunc("hour", F.col(ts)).alias("ts"))
            .agg(*aggs))
