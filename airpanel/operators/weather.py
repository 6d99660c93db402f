"""Packed daily weather series: expansion to hourly rows and hourly panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.functions.timecols import epoch_to_ntz, with_date_hour
from airpanel.operators.panel import PANEL_KEYS, align_to_panel, base_panel, site_nodes
from airpanel.operators.readings import latest_per_key
from airpanel.sources.tables import WEATHER_VARIABLES


def expand_series(packets: DataFrame, variables=WEATHER_VARIABLES) -> DataFrame:
    """One row per packet and step over ``[start_s, end_s)``.

    Step ``i`` takes element ``i`` of every variable's array; a short array or
    a null or NaN element gives null.
    """
    n_steps = F.ceil((F.col("end_s") - F.col("start_s")) / F.col("step_s"))
    steps = F.when(n_steps > 0, F.sequence(F.lit(0).cast("bigint"), n_steps - 1)) \
        .otherwise(F.array().cast("array<bigint>"))
    exploded = packets.select("*", F.explode(steps).alias("_i"))
    values = {}
    for v in variables:
        e = F.try_element_at(F.col(v), (F.col("_i") + 1).cast("int"))
        values[v] = F.when(~F.isnan(e), e)
    ts = epoch_to_ntz(F.col("start_s") + F.col("_i") * F.col("step_s"))
    return exploded.select(
        "packet_id", "feed", "city", F.col("node").alias("node_id"), ts.alias("ts"),
        *[values[v].alias(v) for v in variables],
        "device_lat", "device_long", "om_lat", "om_long", "fetched_at")


def latest_hourly_weather(packets: DataFrame, feed: str | None) -> DataFrame:
    """Per node and hour, the values of the packet fetched last (ties: larger id)."""
    src = packets if feed is None else packets.where(F.col("feed") == feed)
    return latest_per_key(expand_series(src), PANEL_KEYS, ["fetched_at", "packet_id"])


def hourly_weather(packets: DataFrame, feed: str | None, prefix: str) -> DataFrame:
    """One feed's weather keyed by node and hour (one row per key), variables prefixed."""
    return latest_hourly_weather(packets, feed).select(
        *PANEL_KEYS, *[F.col(v).alias(f"{prefix}{v}") for v in WEATHER_VARIABLES])


def weather_panel(packets: DataFrame, site_list: DataFrame, periods: DataFrame,
                  feed: str = "archive", prefix: str = "a_", keep_packet: bool = False) -> DataFrame:
    """Hourly weather of one feed per listed sensor over its city's period.

    Variables are prefixed (``a_`` observed, ``f_`` forecast). With
    ``keep_packet`` the supplying ``packet_id`` is kept, so coverage can be
    told apart from null values.
    """
    hourly = latest_hourly_weather(packets, feed).select(
        *PANEL_KEYS, "packet_id", *[F.col(v).alias(f"{prefix}{v}") for v in WEATHER_VARIABLES])
    panel = with_date_hour(align_to_panel(base_panel(site_nodes(site_list), periods), hourly))
    cols = [*PANEL_KEYS, "date", "hour", *[f"{prefix}{v}" for v in WEATHER_VARIABLES]]
    if keep_packet:
        cols.append("packet_id")
    return panel.select(*cols)


def check_coverage(panel: DataFrame, column: str = "packet_id") -> DataFrame:
    """Per city, panel hours and hours the source failed to cover."""
    return (panel.groupBy("city").agg(
        F.count(F.lit(1)).alias("panel_hours"),
        F.count_if(F.col(column).isNull()).alias("uncovered_hours"))
        .withColumn("status", F.when(F.col("uncovered_hours") > 0, F.lit("error"))
                    .otherwise(F.lit("ok"))))


def require_covered(coverage: DataFrame) -> None:
    """Stop a dependent write when any city has uncovered hours."""
    bad = coverage.where(F.col("status") == "error").limit(1).collect()
    if bad:
        raise ValueError(f"weather coverage error: {bad[0].asDict()}")
