"""Declared schemas of the raw inputs and a typed scan for each.

Every source is read with an explicit ``StructType`` so that a drifting file
cannot silently change a column's type, and so that Spark can prune columns
and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEASURES = ["pm_25", "pm_10", "no2", "co", "co2", "ch4", "temp", "rh"]
WEATHER_VARIABLES = [
    "temperature", "wind_speed", "wind_direction", "humidity", "precipitation",
    "soil_temperature", "soil_moisture", "pressure", "cloud_cover",
]

SENSOR_READINGS = T.StructType(
    [T.StructField("id", T.LongType()),
     T.StructField("device_name", T.StringType()),
     T.StructField("data_created_time", T.TimestampNTZType()),
     T.StructField("lat", T.DoubleType()),
     T.StructField("long", T.DoubleType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [T.StructField("city", T.StringType()),
       T.StructField("received_at", T.TimestampNTZType())])

SITE_LIST = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("geo_coordinates", T.StringType()),
    T.StructField("city", T.StringType()),
])

CITY_PERIODS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
])

WEATHER_PACKETS = T.StructType(
    [T.StructField("packet_id", T.LongType()),
     T.StructField("feed", T.StringType()),
     T.StructField("city", T.StringType()),
     T.StructField("node", T.StringType()),
     T.StructField("device_lat", T.DoubleType()),
     T.StructField("device_long", T.DoubleType()),
     T.StructField("om_lat", T.DoubleType()),
     T.StructField("om_long", T.DoubleType()),
     T.StructField("start_s", T.LongType()),
     T.StructField("end_s", T.LongType()),
     T.StructField("step_s", T.IntegerType()),
     T.StructField("fetched_at", T.TimestampNTZType())]
    + [T.StructField(v, T.ArrayType(T.DoubleType())) for v in WEATHER_VARIABLES])

POLLUTION_PAYLOADS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("node", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
    T.StructField("start_s", T.LongType()),
    T.StructField("end_s", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

RASTER_CELLS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("tile_rank", T.IntegerType()),
    T.StructField("ix", T.LongType()),
    T.StructField("iy", T.LongType()),
    T.StructField("value", T.DoubleType()),
])

RASTER_GRIDS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("crs", T.StringType()),
    T.StructField("x0", T.DoubleType()),
    T.StructField("y0", T.DoubleType()),
    T.StructField("cell_size", T.DoubleType()),
    T.StructField("nodata", T.DoubleType()),
])

FORECAST_WIDE = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("node_id", T.StringType()),
    T.StructField("horizon", T.IntegerType()),
    T.StructField("pm_25", T.DoubleType()),
    T.StructField("pm_10", T.DoubleType()),
    T.StructField("no2", T.DoubleType()),
    T.StructField("co", T.DoubleType()),
    T.StructField("co2", T.DoubleType()),
    T.StructField("ch4", T.DoubleType()),
    T.StructField("city", T.StringType()),
])

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "site_list": SITE_LIST,
    "city_periods": CITY_PERIODS,
    "weather_packets": WEATHER_PACKETS,
    "pollution_payloads": POLLUTION_PAYLOADS,
    "raster_cells": RASTER_CELLS,
    "raster_grids": RASTER_GRIDS,
    "forecast_wide": FORECAST_WIDE,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed Parquet scan of raw table ``name`` stored at ``root/name.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
