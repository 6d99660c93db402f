"""Small hand-worked cases with known answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from airpanel.functions.rules import null_above
from airpanel.operators import  impute, nodes, panel, profile, raster, readings


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_hourly_mean_skips_nulls(spark):
    df = spark.createDataFrame(
        [("c", "n", ts("2024-01-01 00:05:00"), 10.0), ("c", "n", ts("2024-01-01 00:30:00"), None),
         ("c", "n", ts("2024-01-01 00:59:59"), 20.0), ("c", "n", ts("2024-01-01 01:00:00"), 7.0)],
        "city string, node_id string, ts timestamp_ntz, pm_25 double")
    out = {r.ts.hour: r.pm_25 for r in readings.hourly_mean(df, measures=["pm_25"]).collect()}
    assert out == {0: 15.0, 1: 7.0}


def test_base_panel_excludes_end(spark):
    nodes_df = spark.createDataFrame([("c", "n")], "city string, node_id string")
    periods = spark.createDataFrame([("c", dt.date(2024, 6, 1), dt.date(2025, 2, 27))],
                                    "city string, period_start date, period_end date")
    assert panel.base_panel(nodes_df, periods).count() == 6504


def test_masks_and_fill(spark):
    df = spark.createDataFrame([(0.0, 1), (None, None)], "pm_25 double, _n int")
    out = panel.fill_constant(panel.add_masks(df, ["pm_25"], presence="_n"), ["pm_25"]).collect()
    assert [(r.pm_25, r.m_pm_25, r.m_sensor_reading) for r in out] == [(0.0, 1, 1), (0.0, 0, 0)]


def test_null_above_is_strict(spark):
    df = spark.createDataFrame([(1000.0,), (1000.1,), (-5.0,)], "pm_25 double")
    assert [r.pm_25 for r in null_above(df).collect()] == [1000.0, None, -5.0]
    with pytest.raises(TypeError):
        null_above(df, [("pm_25", 1.0)])


def test_parse_coordinates_repairs(spark):
    # Hand-typed site rows, made up for the test.
    sites = spark.createDataFrame(
        [("s1", "28.4O1, 77.O5", "c"), ("s2", "19.93390, 7359377", "c"), ("s3", " ", "c"), ("s4", None, "c"),
         ("s5", "12.5; 77.1", "c"), ("s6", "1.0, 2.0", "c"), ("s6", "1.0, 3.0", "c"), ("s7", " 5,6 ", "c"),
         ("s7", "5.0, 6.0", "c")],
        "sensor_id string, geo_coordinates string, city string")
    got = {r.node_id: (r.lat, r.lon) for r in nodes.sensor_nodes(sites).collect()}
    assert got == {"s1": (28.401, 77.05), "s2": (19.9339, 73.59377), "s7": (5.0, 6.0)}
    rej = {r.sensor_id: r.reason for r in nodes.site_rejects(sites).collect()}
    assert rej == {"s3": "empty", "s4": "empty", "s5": "unparseable", "s6": "conflict"}


def test_boundary_ring(spark):
    c = spark.createDataFrame([("c", 25.0, 85.0)], "city string, centroid_lat double, centroid_lon double")
    ring = {r.node_id: (r.lat, r.lon) for r in nodes.boundary_ring(c).collect()}
    assert len(ring) == 32
    assert ring["extra_node_1"] == (26.0, 84.0)
    assert ring["extra_node_10"] == (24.0, 84.0)
    assert ring["extra_node_19"] == (24.25, 84.0)
    assert ring["extra_node_32"] == (25.75, 86.0)


def test_mosaic_first_valid_rank(spark):
    cells = spark.createDataFrame([("L", 0, 1, 1, -1.0), ("L", 1, 1, 1, 4.0), ("L", 2, 1, 1, 9.0)],
                                  "layer string, tile_rank int, ix long, iy long, value double")
    grids = spark.createDataFrame([("L", "ESRI:54009", 0.0, 0.0, 100.0, -1.0)],
                                  "layer string, crs string, x0 double, y0 double, cell_size double, nodata double")
    out = raster.mosaic(cells, grids).collect()
    assert [(r.value, r.tile_rank) for r in out] == [(4.0, 1)]


def test_buffer_sum_on_corner(spark):
    ones = spark.range(-10, 10).select(F.col("id").alias("ix")).crossJoin(
        spark.range(-10, 10).select(F.col("id").alias("iy"))).select(
        F.lit("L").alias("layer"), "ix", "iy", F.lit(1.0).alias("value"))
    grids = spark.createDataFrame([("L", "ESRI:54009", 0.0, 0.0, 100.0, -1.0)],
                                  "layer string, crs string, x0 double, y0 double, cell_size double, nodata double")
    pts = spark.createDataFrame([("c", "n", "ESRI:54009", 0.0, 0.0)],
                                "city string, node_id string, crs string, x double, y double")
    out = {r.radius_m: (r.total, r.n_cells) for r in raster.buffer_sum(pts, ones, grids, (0, 500), ["L"]).collect()}
    assert out[500] == (80.0, 80)
    assert out[0] == (1.0, 1)


def test_cutoff(spark):
    p = spark.createDataFrame([("c", dt.date(2024, 6, 1), dt.date(2025, 2, 27))],
                              "city string, period_start date, period_end date")
    assert impute.train_cutoff(p).first().cutoff_date == dt.date(2025, 1, 30)


def test_knn_worked_example(spark):
    donors = spark.createDataFrame(
        [("c", "d1", 1, 1.0, 10.0), ("c", "d2", 2, 2.0, 20.0), ("c", "d3", 3, 4.0, 40.0)],
        "city string, node_id string, t int, a double, b double")
    recv = spark.createDataFrame(
        [("c", "r1", 1, 3.0, None), ("c", "r2", 2, 2.0, None), ("c", "r3", 3, None, None)],
        "city string, node_id string, t int, a double, b double")
    out = {r.node_id: (r.a, r.b) for r in impute.knn_impute(recv, donors, ["a", "b"], ["a", "b"],
                                                              ["node_id", "t"], k=5).collect()}
    w = [1 / math.sqrt(2 * 4), 1 / math.sqrt(2 * 1), 1 / math.sqrt(2 * 1)]
    expect_r1 = (10 * w[0] + 20 * w[1] + 40 * w[2]) / sum(w)
    assert out["r1"][1] == pytest.approx(expect_r1)
    assert out["r2"] == (2.0, 20.0)
    assert out["r3"] == (pytest.approx(7 / 3), pytest.approx(70 / 3))


def test_gap_counts_whole_seconds(spark):
    df = spark.createDataFrame([("c", "n", ts("2024-01-01 00:00:00"), 1), ("c", "n", ts("2024-01-02 01:00:00"), 2)],
                               "city string, node_id string, ts timestamp_ntz, id long")
    assert [r.gap_s for r in profile.reading_gaps(df).orderBy("ts").collect()] == [None, 90000]


def test_date_text_to_epoch_seconds(spark):
    from airpanel.functions.timecols import date_to_epoch
    assert spark.range(1).select(date_to_epoch(F.lit("2025-03-01"))).first()[0] == 1740787200


def test_summary_has_a_row_for_a_variable_without_values(spark):
    rows = spark.createDataFrame([("a", "t", 1.0), ("a", "t", 3.0), ("a", "rain", None)], "feed string, variable string, x double")
    found = {r.variable: r for r in profile.compare_summary(rows).collect()}
    assert (found["t"].n, found["t"]["median"]) == (2, 2.0)
    assert (found["rain"].n, found["rain"]["mean"], found["rain"]["median"]) == (0, None, None)
