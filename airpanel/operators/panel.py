"""Dense hourly panels: every node and every hour of its city's period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.functions.rules import MEASURES, POLLUTANTS
from airpanel.functions.timecols import with_date_hour
from airpanel.operators.readings import hourly_mean

PANEL_KEYS = ["city", "node_id", "ts"]


def site_nodes(site_list: DataFrame) -> DataFrame:
    """Distinct listed (city, sensor) pairs, whatever their coordinates say."""
    return site_list.select("city", F.col("sensor_id").alias("node_id")).distinct()


def base_panel(nodes: DataFrame, periods: DataFrame, step_hours: int = 1) -> DataFrame:
    """Every node x every hour from ``period_start`` up to, not including, ``period_end``.

    The period table holds one row per city and is joined by broadcast; the
    hours are generated per node, so the panel is built in parallel per node.
    """
    p = periods.select(
        "city", F.col("period_start").cast("timestamp_ntz").alias("_start"),
        F.col("period_end").cast("timestamp_ntz").alias("_end"))
    step = F.expr(f"INTERVAL {int(step_hours)} HOURS")
    return (nodes.join(F.broadcast(p), "city")
            .where(F.col("_end") > F.col("_start"))
            .select("city", "node_id", F.explode(F.sequence(
                F.col("_start"), F.col("_end") - step, step)).alias("ts")))


def align_to_panel(panel: DataFrame, df: DataFrame, keys: Sequence[str] = PANEL_KEYS) -> DataFrame:
    """Left join a source on node and hour: gaps become null rows.

    Rows of unknown nodes and hours outside the period fall away.
    """
    return panel.join(df, list(keys), "left")


def add_masks(df: DataFrame, measures: Sequence[str] = POLLUTANTS,
              presence: str | None = None, presence_name: str = "m_sensor_reading") -> DataFrame:
    """``m_<col>`` is 1 where the measure is observed, else 0.

    ``presence`` names a column that is non-null exactly when the row had any
    reading; it becomes the row-presence mask.
    """
    cols = {f"m_{m}": F.col(m).isNotNull().cast("int") for m in measures}
    if presence:
        cols[presence_name] = F.col(presence).isNotNull().cast("int")
    return df.withColumns(cols)


def fill_constant(df: DataFrame, columns: Sequence[str], value: float = 0.0) -> DataFrame:
    """Replace nulls in ``columns`` by a constant (after masking)."""
    return df.fillna(value, subset=list(columns))


def sensor_panel(clean: DataFrame, site_list: DataFrame, periods: DataFrame, gaps: float | None = 0.0) -> DataFrame:
    """Hourly sensor panel with observation masks; gaps hold ``gaps`` after masking (None: they stay null).

    Readings are averaged per device and clock hour before the join, so the
    panel join shuffles one row per device-hour rather than every reading.
    """
    hourly = hourly_mean(clean, count_as="_n_readings")
    panel = align_to_panel(base_panel(site_nodes(site_list), periods), hourly)
    panel = add_masks(panel, POLLUTANTS, presence="_n_readings")
    if gaps is not None:
        panel = fill_constant(panel, MEASURES, gaps)
    return with_date_hour(panel).select(
        *PANEL_KEYS, "date", "hour", *MEASURES, *[f"m_{p}" for p in POLLUTANTS],
        "m_sensor_reading")


def between(df: DataFrame, start=None, end=None, ts: str = "ts", date: str | None = None) -> DataFrame:
    """Keep rows with ``start <= ts < end``; a missing bound does not limit.

    ``date``, the column with the day of ``ts``, is compared as well if given: readers of stored files skip
    by dates, but not by timestamps without zone.
    """
    for bound, inside in ((start, F.col(ts).__ge__), (end, F.col(ts).__lt__)):
        if bound is not None:
            df = df.where(inside(F.lit(bound).cast("timestamp_ntz")))
    if date and start is not None:
        df = df.where(F.col(date) >= F.lit(start).cast("timestamp_ntz").cast("date"))
    if date and end is not None:
        df = df.where(F.col(date) <= F.lit(end).cast("timestamp_ntz").cast("date"))
    return df


def repeated_keys(sources: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """One row per source that holds a repeated key (with the source's position).

    All sources are checked in one job: each contributes the keys it repeats,
    and the union stops at the first hit.
    """
    out = None
    for i, (src, keys) in enumerate(sources):
        dup = (src.groupBy(*keys).count().where(F.col("count") > 1)
               .select(F.lit(i).alias("source"), F.to_json(F.struct(*keys)).alias("key")).limit(1))
        out = dup if out is None else out.unionByName(dup)
    return out


def merge_sources(base: DataFrame, sources: Sequence[tuple[DataFrame, Sequence[str]]],
                  check_unique: bool = True) -> DataFrame:
    """Left-join each source to ``base`` on its keys; columns come in the caller's order.

    A source keyed on node and hour joins on both; a static source joins on
    the node alone. With ``check_unique`` a repeated key in any source stops
    the job, since it would multiply panel rows.
    """
    if check_unique and sources:
        hit = repeated_keys(sources).limit(1).collect()
        if hit:
            raise ValueError(f"source {hit[0].source} repeats key {hit[0].key}")
    # Static sources meet the base while it is narrow. The hourly ones then share its keys, so the widening table stays where it is.
    out = base
    for src, keys in sorted(sources, key=lambda s: len(s[1])):
        out = out.join(src, list(keys), "left")
    return out.select(*base.columns, *[c for src, keys in sources for c in src.columns if c not in keys])


def sort_panel(df: DataFrame) -> DataFrame:
    """Order a panel by city, hour and node, so that files written from it each hold a stretch of hours."""
    order = ["city", "ts", "node_id"]
    return df.repartitionByRange(*order).sortWithinPartitions(*order)


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows lacking any of the required columns."""
    return df.dropna(subset=list(columns))
