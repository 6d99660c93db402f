"""Laws the jobs must keep whatever the data: counts, symmetry, round trips, idempotence."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from airpanel.operators import profile
from airpanel.plans import jobs
from airpanel.session import scratch_path
from airpanel.sources.store import CleanReadingsStore
from airpanel.sources.tables import Tables


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.001"


def test_panel_rows_are_nodes_times_hours(spark, sf):
    t = Tables(spark, sf)
    p = jobs.sensor_hourly_panel(spark, sf)
    hours = {r.city: (r.period_end - r.period_start).days * 24 for r in t.city_periods.collect()}
    n_nodes = {r.city: r["count"] for r in
               t.site_list.select("city", "sensor_id").distinct().groupBy("city").count().collect()}
    assert p.count() == sum(hours[c] * n for c, n in n_nodes.items())
    assert p.select("city", "node_id", "ts").distinct().count() == p.count()


def test_global_index_is_dense_and_ordered(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(7)
    out = profile.global_index(df, ["k"], "idx", spark).orderBy("k").collect()
    assert [r.idx for r in out] == list(range(5000))


def test_sample_readings_ignore_partitioning(spark, sf):
    a = jobs.sample_readings(spark, sf, n=50, seed=3).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.sample_readings(spark, sf, n=50, seed=3).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) and len(a) == 50
    c = jobs.sample_readings(spark, sf, n=50, seed=4).collect()
    assert sorted(map(tuple, a)) != sorted(map(tuple, c))


def test_sample_locations_keep_whole_groups(spark, sf):
    got = jobs.sample_locations(spark, sf, n=5, seed=42)
    pos = {(r.lat, r.lon) for r in got.select("lat", "lon").distinct().collect()}
    assert len(pos) == 5
    clean = jobs.ingest_sensor_readings(spark, sf)
    full = clean.where(F.struct("lat", "lon").isin([F.struct(F.lit(a), F.lit(b)) for a, b in pos])).count()
    assert got.count() == full


def test_approximations_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    clean = jobs.ingest_sensor_readings(spark, folder).where(F.col("pm_25").isNotNull())
    vals = {}
    for r in clean.select("city", "pm_25").collect():
        vals.setdefault(r.city, []).append(r.pm_25)
    for r in jobs.approx_pm25_quantiles(spark, folder).collect():
        v = np.sort(vals[r.city])
        n = len(v)
        lo, hi = np.searchsorted(v, r.value, "left"), np.searchsorted(v, r.value, "right")
        target = r.q * n
        assert r.n == n and (lo - 0.01 * n) <= target <= (hi + 0.01 * n)
    raw = Tables(spark, folder).sensor_readings.where("lat is not null and long is not null")
    exact = {(r.city, r.device_name): r.e for r in
             raw.groupBy("city", "device_name").agg(F.count_distinct("lat", "long").alias("e")).collect()}
    for r in jobs.approx_distinct_fixes(spark, folder).collect():
        e = exact[(r.city, r.node_id)]
        assert abs(r.approx_locations - e) <= (1 if e < 20 else 0.05 * e)


def test_csv_round_trip(spark, sf):
    long = jobs.forecasts_long(spark, sf)
    back = jobs.export_forecasts_csv(spark, sf)
    assert back.schema == long.schema
    assert long.exceptAll(back).count() == 0 and back.exceptAll(long).count() == 0


def test_city_load_reads_only_chosen_cities(spark, sf):
    store = scratch_path(spark, "load")
    one = jobs.city_dataset_load(spark, sf, cities=["corvel", "nowhere"], store=store)
    assert {r.city for r in one.select("city").distinct().collect()} == {"corvel"}
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "corvel" in plan


def test_store_batches_equal_one_shot_ingest(spark, sf):
    raw = Tables(spark, sf).sensor_readings
    store = CleanReadingsStore(spark, scratch_path(spark, "store"))
    cut = raw.select(F.percentile(F.unix_micros(F.col("received_at").cast("timestamp")), 0.5)).first()[0]
    recv = F.unix_micros(F.col("received_at").cast("timestamp"))
    assert store.upsert(raw.where(recv < cut), 0)
    assert store.upsert(raw.where(recv >= cut), 1)
    assert not store.upsert(raw.where(recv >= cut), 1)
    want = jobs.ingest_sensor_readings(spark, sf)
    got = store.table()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    store.compact(2)
    assert store.table().exceptAll(want).count() == 0 and store.last_committed() == 2


def test_failed_batch_leaves_table_unchanged(spark, sf):
    raw = Tables(spark, sf).sensor_readings
    store = CleanReadingsStore(spark, scratch_path(spark, "store_fail"))
    store.upsert(raw.where("city = 'corvel'"), 0)
    before = store.table().count()
    # A batch whose segment is written but never committed, as after a crash midway.
    partial = jobs.ingest_sensor_readings(spark, sf).where("city = 'amberpur'")
    partial.write.mode("overwrite").parquet(f"{store.path}/segments/batch_id=1")
    assert store.table().count() == before
    assert store.upsert(raw.where("city = 'amberpur'"), 1)
    assert store.table().count() > before
