"""Stored job outputs: reruns, city-only replacement, quarantines and checks."""

import tempfile

import pytest
from pyspark.sql import functions as F

from airpanel.operators import panel
from airpanel.plans import jobs
from airpanel.sources.tables import Tables


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.001"


def test_rerun_gives_the_same_readings_and_replaces_only_cities_written(spark, sf):
    out = tempfile.mkdtemp(prefix="airpanel-store-")
    def signature(df):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first()

    first = signature(jobs.ingest_sensor_readings(spark, sf, out))
    again = jobs.ingest_sensor_readings(spark, sf, out)
    assert signature(again) == first
    cities = sorted(r.city for r in again.select("city").distinct().collect())
    keep, redo = cities[0], cities[1]
    before_keep = again.where(F.col("city") == keep).count()
    part = again.where(F.col("city") == redo).limit(5)
    spark.createDataFrame(part.collect(), part.schema).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("city").parquet(f"{out}/clean/readings")
    stored = spark.read.parquet(f"{out}/clean/readings")
    assert stored.where(F.col("city") == keep).count() == before_keep
    assert stored.where(F.col("city") == redo).count() == 5


def test_merge_stops_on_a_repeated_key(spark):
    base = spark.createDataFrame([("c", "n1", 1), ("c", "n2", 1)], "city string, node_id string, ts int")
    twice = spark.createDataFrame([("c", "n1", 5.0), ("c", "n1", 6.0)], "city string, node_id string, v double")
    with pytest.raises(ValueError, match="repeats key"):
        panel.merge_sources(base, [(twice, ["city", "node_id"])], check_unique=True)


def test_merged_values_and_columns_by_hand(spark):
    base = spark.createDataFrame([("c", "n1", 1, 0.5), ("c", "n1", 2, 0.6), ("c", "n2", 1, 0.7)], "city string, node_id string, ts int, pm double")
    hourly = spark.createDataFrame([("c", "n1", 2, 10), ("c", "n2", 5, 11)], "city string, node_id string, ts int, a int")
    static = spark.createDataFrame([("c", "n2", 8.0), ("d", "n1", 9.0)], "city string, node_id string, height double")
    later = hourly.withColumnRenamed("a", "b")
    keys = ["city", "node_id", "ts"]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = panel.merge_sources(base, [(hourly, keys), (static, keys[:2]), (later, keys)])
        # One exchange for each source, one of the base by node, and one by hour.
        assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 5
        assert merged.columns == [*keys, "pm", "a", "height", "b"]
        assert sorted(map(tuple, merged.collect())) == [("c", "n1", 1, 0.5, None, None, None), ("c", "n1", 2, 0.6, 10, None, 10), ("c", "n2", 1, 0.7, None, 8.0, None)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_imputation_null_report_ends_at_zero(spark, sf):
    out = tempfile.mkdtemp(prefix="airpanel-impute-")
    filled = jobs.clean_and_impute_panel(spark, sf, out)
    report = spark.read.parquet(f"{out}/checks/sensor_imputation_nulls")
    assert report.where(F.col("nulls_after") != 0).count() == 0
    assert report.agg(F.sum("nulls_before")).first()[0] > 0
    assert filled.count() == jobs.sensor_hourly_panel(spark, sf).count()


def test_unparseable_payloads_are_quarantined(spark, data_dir):
    folder = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="airpanel-quarantine-")
    jobs.flatten_pollution_payloads(spark, folder, out)
    got = {r.request_id for r in spark.read.parquet(f"{out}/quarantine/pollution_payloads").collect()}
    raw = Tables(spark, folder).pollution_payloads
    bad = raw.where(F.from_json("body", "struct<list:array<struct<dt:bigint>>>").isNull()
                    | ~F.rtrim("body").endswith("}"))
    assert got == {r.request_id for r in bad.select("request_id").collect()}
    assert got


def test_a_rerun_empties_cities_that_now_yield_nothing(spark):
    root, out = tempfile.mkdtemp(prefix="airpanel-sites-"), tempfile.mkdtemp(prefix="airpanel-rerun-")
    sites = [("s1", "10.0, 20.0", "a b"), ("s2", "10.01, 20.0", "a b"), ("s1", "30.0, 40.0", "c"), ("s2", "30.01, 40.0", "c"), ("s1", "5.0, 6.0", "kept")]

    def run(rows):
        spark.createDataFrame(rows, "sensor_id string, geo_coordinates string, city string").write.mode("overwrite").parquet(f"{root}/site_list.parquet")
        spark.catalog.clearCache()
        return [{r.city for r in job(spark, root, out).collect()} for job in (jobs.build_node_registry, jobs.radius_graph)]

    assert run(sites)[0] == {"a b", "c", "kept"}
    assert run([(i, " " if city == "a b" else at, city) for i, at, city in sites[:4]]) == [{"c", "kept"}, {"c"}]
    assert spark.read.parquet(f"{out}/quarantine/site_list").select("city").distinct().collect()[0].city == "a b"
    assert run(sites) == [{"a b", "c", "kept"}, {"a b", "c"}]
