"""Data-quality profiles of the raw feed, the clean readings and the panels.

Per-device statistics group on the device; any step that needs an order
over a device's readings is bucketed by day, so one very busy device never
has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpanel.functions.geo import haversine_km
from airpanel.functions.rules import LIMITS, POLLUTANTS
from airpanel.functions.timecols import ntz_to_epoch
from airpanel.operators.stats import exact_quantiles
from airpanel.session import broadcast_if_small


def device_locations(clean: DataFrame) -> DataFrame:
    """Per device: number of full fixes and the per-axis median and mean position."""
    fixes = clean.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    stats = fixes.groupBy("city", "node_id").agg(
        F.count(F.lit(1)).alias("n_fixes"), F.avg("lat").alias("mean_lat"), F.avg("lon").alias("mean_lon"))
    axes = fixes.select("city", "node_id", F.explode(F.array(
        F.struct(F.lit("lat").alias("axis"), F.col("lat").alias("x")),
        F.struct(F.lit("lon").alias("axis"), F.col("lon").alias("x")))).alias("_a")) \
        .select("city", "node_id", "_a.axis", "_a.x")
    med = (exact_quantiles(axes, ["city", "node_id", "axis"], "x", [0.5])
           .groupBy("city", "node_id").pivot("axis", ["lat", "lon"]).agg(F.first("q_0_5"))
           .select("city", "node_id", F.col("lat").alias("median_lat"), F.col("lon").alias("median_lon")))
    devices = clean.select("city", "node_id").distinct()
    return (devices.join(stats, ["city", "node_id"], "left").join(med, ["city", "node_id"], "left")
            .select("city", "node_id", F.coalesce(F.col("n_fixes"), F.lit(0)).cast("bigint").alias("n_fixes"),
                    "median_lat", "median_lon", "mean_lat", "mean_lon"))


def location_drift(clean: DataFrame, by: str = "std_lat", k: int = 5) -> DataFrame:
    """The ``k`` devices with the largest sample deviation of one axis, ranked.

    Each axis is summarised over its own non-null values; deviation is null
    with fewer than two values. Ties order by city then node id.
    """
    axes = clean.select("city", "node_id", F.explode(F.array(
        F.struct(F.lit("lat").alias("axis"), F.col("lat").alias("x")),
        F.struct(F.lit("lon").alias("axis"), F.col("lon").alias("x")))).alias("_a")) \
        .select("city", "node_id", "_a.axis", "_a.x").where(F.col("x").isNotNull())
    med = exact_quantiles(axes, ["city", "node_id", "axis"], "x", [0.5])
    sd = axes.groupBy("city", "node_id", "axis").agg(F.stddev_samp("x").alias("sd"))
    per = (med.join(sd, ["city", "node_id", "axis"])
           .groupBy("city", "node_id").pivot("axis", ["lat", "lon"])
           .agg(F.first("q_0_5").alias("median"), F.first("sd").alias("std")))
    devices = clean.select("city", "node_id").distinct()
    per = devices.join(per, ["city", "node_id"], "left").select(
        "city", "node_id", F.col("lat_median").alias("median_lat"), F.col("lon_median").alias("median_lon"),
        F.col("lat_std").alias("std_lat"), F.col("lon_std").alias("std_lon"))
    top = per.orderBy(F.col(by).desc_nulls_last(), "city", "node_id").limit(k)
    w = Window.orderBy(F.col(by).desc_nulls_last(), "city", "node_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "city", "node_id",
                      "median_lat", "median_lon", "std_lat", "std_lon")


def coordinate_frequency(clean: DataFrame, digits: int = 4) -> DataFrame:
    """Count and share of each rounded position (half to even) per device."""
    fixes = clean.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    counts = fixes.groupBy("city", "node_id", F.bround("lat", digits).alias("lat_r"),
                           F.bround("lon", digits).alias("lon_r")).agg(F.count(F.lit(1)).alias("n"))
    totals = fixes.groupBy("city", "node_id").agg(F.count(F.lit(1)).alias("_t"))
    # One row per device: broadcast only when the measured device count is small.
    totals = broadcast_if_small(totals, "fix_totals")
    return (counts.join(totals, ["city", "node_id"])
            .select("city", "node_id", "lat_r", "lon_r", "n", (F.col("n") / F.col("_t")).alias("share")))


def global_index(df: DataFrame, order: Sequence[str], name: str, spark) -> DataFrame:
    """Zero-based position of each row in a total order, without a single-task sort.

    Rows are range-partitioned and sorted on ``order``; each row takes its
    local position plus the row count of all earlier partitions, read from a
    table with one row per partition. The indexed rows are written to the
    checkpoint folder first so both passes see the same partitioning.
    """
    from airpanel.session import materialize
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed = materialize(ranged.withColumn("_pid", F.spark_partition_id())
                          .withColumn("_mid", F.monotonically_increasing_id()), spark, "global_index")
    per_part = indexed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per partition: bounded by the partition count.
    return (indexed.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_mid") - F.col("_first")).cast("bigint"))
            .drop("_pid", "_mid", "_off", "_first"))


def location_ids(raw: DataFrame, spark) -> DataFrame:
    """Zero-based id of each distinct (lat, long) pair in order of first appearance."""
    fixes = raw.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
    firsts = fixes.groupBy("lat", "long").agg(
        F.min(F.struct("data_created_time", "id")).alias("_f"), F.count(F.lit(1)).alias("n"))
    firsts = firsts.select(F.col("lat"), F.col("long").alias("lon"),
                           F.col("_f.data_created_time").alias("first_ts"),
                           F.col("_f.id").alias("first_id"), "n")
    indexed = global_index(firsts, ["first_ts", "first_id"], "location_id", spark)
    return indexed.select("location_id", "lat", "lon", "first_ts", "first_id", "n")


def extreme_fixes(clean: DataFrame, k: int = 3) -> DataFrame:
    """Per device, the ``k`` lowest and ``k`` highest latitudes (ties by ts, id).

    The rank filter is planned as a per-partition group limit before the
    shuffle, so only ``k`` rows per device and side cross the network.
    """
    fixes = clean.where(F.col("lat").isNotNull()).select("city", "node_id", "id", "ts", "lat", "lon")
    out = None
    for side, order in (("low", F.col("lat").asc()), ("high", F.col("lat").desc())):
        w = Window.partitionBy("city", "node_id").orderBy(order, "ts", "id")
        part = (fixes.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                .select("city", "node_id", F.lit(side).alias("side"), F.col("rank").cast("int"),
                        "id", "ts", "lat", "lon"))
        out = part if out is None else out.unionByName(part)
    return out


def reading_gaps(clean: DataFrame) -> DataFrame:
    """Seconds and minutes since the same device's previous reading.

    The lag runs within (device, day) buckets; the first reading of a bucket
    takes the last reading time of the device's previous non-empty day from
    a per-day summary, so the window never spans a device's whole history.
    """
    df = clean.select("city", "node_id", "ts", "id").withColumn("_day", F.to_date("ts"))
    w = Window.partitionBy("city", "node_id", "_day").orderBy("ts", "id")
    df = df.withColumn("_prev", F.lag("ts").over(w))
    days = df.groupBy("city", "node_id", "_day").agg(F.max("ts").alias("_last"))
    dw = Window.partitionBy("city", "node_id").orderBy("_day")
    days = days.withColumn("_prev_day_last", F.lag("_last").over(dw)).drop("_last")
    df = df.join(days, ["city", "node_id", "_day"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day_last"))
    gap = ntz_to_epoch(F.col("ts")) - ntz_to_epoch(prev)
    return df.select("city", "node_id", "ts", "id", gap.cast("bigint").alias("gap_s"),
                     (gap / 60.0).alias("gap_min"))


def gap_ecdf(gaps: DataFrame, bucket_s: int = 3600) -> DataFrame:
    """Empirical CDF over distinct gap lengths.

    Distinct values are grouped in ranges of ``bucket_s`` seconds (so a range
    holds at most that many rows); a running sum within each range plus the
    running total of earlier ranges gives the cumulative count.
    """
    counts = gaps.where(F.col("gap_s").isNotNull()).groupBy("gap_s").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("_b", F.floor(F.col("gap_s") / bucket_s))
    within = Window.partitionBy("_b").orderBy("gap_s").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_cum_in", F.sum("n").over(within))
    buckets = counts.groupBy("_b").agg(F.sum("n").alias("_bn"))
    bw = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range of gap lengths: bounded by the longest gap / bucket_s.
    buckets = (buckets.withColumn("_off", F.coalesce(F.sum("_bn").over(bw), F.lit(0)))
               .withColumn("_total", F.sum("_bn").over(Window.partitionBy())))
    return (counts.join(F.broadcast(buckets.select("_b", "_off", "_total")), "_b")
            .select("gap_s", "n", (F.col("_off") + F.col("_cum_in")).cast("bigint").alias("cum_n"),
                    ((F.col("_off") + F.col("_cum_in")) / F.col("_total")).alias("cum_share")))


def gap_regularity(gaps: DataFrame, below: int = 3600) -> DataFrame:
    """Per device: number of gaps and of distinct gap lengths, overall and under a bound."""
    return gaps.groupBy("city", "node_id").agg(
        F.count("gap_s").alias("n_gaps"), F.count_distinct("gap_s").alias("distinct_gaps"),
        F.count_distinct(F.when(F.col("gap_s") < below, F.col("gap_s"))).alias("distinct_gaps_below"))


def readings_per_timestamp(clean: DataFrame) -> DataFrame:
    """Number of clean readings at each distinct reading second."""
    return clean.groupBy("ts").agg(F.count(F.lit(1)).alias("n"))


def distinct_counts(raw: DataFrame) -> DataFrame:
    """Per city: rows, distinct devices and distinct full, non-NaN positions."""
    full = F.col("lat").isNotNull() & F.col("long").isNotNull() & ~F.isnan("lat") & ~F.isnan("long")
    return raw.groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("device_name").alias("devices"),
        F.count_distinct(F.when(full, F.col("lat")), F.when(full, F.col("long"))).alias("locations"))


def city_boxes(sensors: DataFrame, margin: float = 0.1) -> DataFrame:
    """Bounding box of each city's sensors widened by ``margin`` degrees."""
    return sensors.groupBy("city").agg(
        (F.min("lat") - margin).alias("_lat_lo"), (F.max("lat") + margin).alias("_lat_hi"),
        (F.min("lon") - margin).alias("_lon_lo"), (F.max("lon") + margin).alias("_lon_hi"))


def filter_bbox(df: DataFrame, boxes: DataFrame, outside: bool = True) -> DataFrame:
    """Fixes strictly outside (or strictly inside) their city's box; null fixes pass neither."""
    # One row per city.
    j = df.join(F.broadcast(boxes), "city")
    out = ((F.col("lat") < F.col("_lat_lo")) | (F.col("lat") > F.col("_lat_hi"))
           | (F.col("lon") < F.col("_lon_lo")) | (F.col("lon") > F.col("_lon_hi")))
    inside = ((F.col("lat") > F.col("_lat_lo")) & (F.col("lat") < F.col("_lat_hi"))
              & (F.col("lon") > F.col("_lon_lo")) & (F.col("lon") < F.col("_lon_hi")))
    known = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return j.where(known & (out if outside else inside)).drop("_lat_lo", "_lat_hi", "_lon_lo", "_lon_hi")


def devices_outside_city(locations: DataFrame, centroids: DataFrame, max_km: float = 50.0) -> DataFrame:
    """Devices whose median position lies more than ``max_km`` from the city centroid."""
    j = locations.where(F.col("median_lat").isNotNull() & F.col("median_lon").isNotNull()) \
        .join(F.broadcast(centroids), "city")
    d = haversine_km("median_lat", "median_lon", "centroid_lat", "centroid_lon")
    return (j.withColumn("dist_km", d).where(F.col("dist_km") > max_km)
            .select("city", "node_id", "median_lat", "median_lon", "dist_km"))


def round_half_up(col, digits: int) -> F.Column:
    """Round half up through ``floor(x * 10^d + 0.5) / 10^d``."""
    scale = 10 ** digits
    return F.floor(col * scale + 0.5) / scale


def missing_profile(raw: DataFrame, warn: float = 0.0, error: float = 1.0) -> DataFrame:
    """Null (and NaN) share of every column with warning and error flags."""
    fields = raw.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(f.name)
        aggs.append(F.count_if(miss).alias(f.name))
    one = raw.agg(*aggs)
    long = one.unpivot(["_rows"], [f.name for f in fields], "column_name", "missing")
    share = F.col("missing") / F.col("_rows")
    return long.select("column_name", F.col("missing").cast("bigint"), share.alias("share"),
                       round_half_up(share, 3).alias("share_3"),
                       F.when(share > error, F.lit("error")).when(share > warn, F.lit("warn"))
                       .otherwise(F.lit("ok")).alias("status"))


def require_no_errors(profile: DataFrame) -> None:
    """Fail the job when a profile row has status ``error``."""
    bad = profile.where(F.col("status") == "error").limit(1).collect()
    if bad:
        raise ValueError(f"data-quality error: {bad[0].asDict()}")


def hourly_outlier_counts(panel: DataFrame, periods: DataFrame,
                          limits: dict[str, float] = LIMITS) -> DataFrame:
    """Per city and pollutant: observed hourly means, those above the limit and below zero."""
    pols = [p for p in POLLUTANTS if p in limits]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(p).alias("pollutant"), F.when(F.col(f"m_{p}") == 1, F.col(p)).alias("v"),
                 F.lit(float(limits[p])).alias("lim")) for p in pols]))
    long = panel.select("city", stacked.alias("_s")).select("city", "_s.*")
    agg = long.groupBy("city", "pollutant").agg(
        F.count("v").alias("observed"), F.count_if(F.col("v") > F.col("lim")).alias("above"),
        F.count_if(F.col("v") < 0).alias("negative"))
    grid = periods.select("city", F.explode(F.array(*[F.lit(p) for p in pols])).alias("pollutant"))
    return (grid.join(agg, ["city", "pollutant"], "left")
            .select("city", "pollutant", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                           for c in ("observed", "above", "negative")]))


def sensor_uptime_daily(panel: DataFrame) -> DataFrame:
    """Per sensor and day: hours with any reading, uptime share and hours per pollutant."""
    return (panel.groupBy("city", "node_id", "date").agg(
        F.sum("m_sensor_reading").cast("int").alias("hours_reporting"),
        *[F.sum(f"m_{p}").cast("int").alias(f"hours_{p}") for p in POLLUTANTS])
        .select("city", "node_id", "date", "hours_reporting",
                (F.col("hours_reporting") / 24.0).alias("uptime"), *[f"hours_{p}" for p in POLLUTANTS]))


def correction_audit(raw: DataFrame) -> DataFrame:
    """Raw readings superseded by a later reading of the same device and second."""
    key = ["city", "device_name", "data_created_time"]
    w = Window.partitionBy(*key).orderBy(F.col("received_at").desc(), F.col("id").desc())
    pm = F.when(~F.isnan("pm_25"), F.col("pm_25"))
    df = (raw.select(*key, "id", "received_at", pm.alias("_pm"))
          .withColumn("_w", F.first(F.struct("id", "received_at", "_pm")).over(w))
          .where(F.col("id") != F.col("_w.id")))
    return (df.select(F.col("city"), F.col("device_name").alias("node_id"),
                      F.col("data_created_time").alias("ts"), "id", F.col("_w.id").alias("winner_id"),
                      "received_at", F.col("_w.received_at").alias("winner_received_at"),
                      (F.col("_w._pm") - F.col("_pm")).alias("pm_25_delta"))
            .dropDuplicates(["id"]))


def duplicate_delivery_report(raw: DataFrame) -> DataFrame:
    """Per city and arrival day: rows, re-delivered copies of an id, and distinct ids.

    A copy beyond an id's first delivery counts on its own arrival day.
    """
    w = Window.partitionBy("id").orderBy("received_at")
    first_seen = raw.select("city", "id", "received_at").withColumn("_r", F.row_number().over(w))
    return (first_seen.groupBy("city", F.to_date("received_at").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_r") > 1).alias("repeats"),
        F.count_distinct("id").alias("distinct_ids")))


def approx_quantiles(clean: DataFrame, column: str = "pm_25", qs: Sequence[float] = (0.5, 0.9, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per city (rank error at most 1/accuracy of n) and exact n."""
    qs = [float(q) for q in qs]
    agg = (clean.where(F.col(column).isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(column, qs, accuracy).alias("_v")))
    return agg.select("city", F.posexplode("_v").alias("_i", "value"), "n").select(
        "city", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"), "value", "n")


def approx_distinct_positions(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per device: rows with a fix and an HyperLogLog++ estimate of distinct positions."""
    fixes = raw.where(F.col("lat").isNotNull() & F.col("long").isNotNull())
    return fixes.groupBy("city", F.col("device_name").alias("node_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(F.struct("lat", "long"), rsd).alias("approx_locations"))


def compare_summary(long: DataFrame, group: Sequence[str] = ("feed", "variable"), value: str = "x") -> DataFrame:
    """Count, mean, deviation, min, quartiles and max per group, quantiles exact.

    Nulls do not count; a group of nothing else has a count of 0 and no statistics.
    """
    group = list(group)
    base = long.groupBy(*group).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"), F.max(value).alias("max"))
    q = exact_quantiles(long, group, value, [0.25, 0.5, 0.75]).drop("n")
    return base.join(q, group, "left").select(
        *group, "n", "mean", "std", "min", F.col("q_0_25").alias("q25"), F.col("q_0_5").alias("median"),
        F.col("q_0_75").alias("q75"), "max")


def sample_rows(df: DataFrame, n: int, seed: int, key: Sequence[str]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen by a seeded hash of the key.

    The order is a pure function of the row key and the seed, so the same
    rows come back whatever the partitioning; the top ``n`` is taken per
    partition before the merge.
    """
    h = F.xxhash64(F.lit(int(seed)), *key)
    return df.orderBy(h, *key).limit(n)


def sample_groups(df: DataFrame, key: Sequence[str], n: int, seed: int) -> DataFrame:
    """All rows of ``n`` groups chosen by a seeded hash of the group key."""
    keys = df.select(*key).distinct()
    chosen = keys.orderBy(F.xxhash64(F.lit(int(seed)), *key), *key).limit(n)
    # At most n rows.
    return df.join(F.broadcast(chosen), list(key), "left_semi")
