"""Regional pollution responses: JSON parsing, quarantine and hourly panels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airpanel.functions.timecols import epoch_to_ntz, with_date_hour
from airpanel.operators.panel import PANEL_KEYS, align_to_panel, base_panel, site_nodes
from airpanel.operators.readings import latest_per_key

COMPONENTS = ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
OW_COLUMNS = ["aqi"] + COMPONENTS

PAYLOAD_SCHEMA = T.StructType([
    T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()),
                                         T.StructField("lat", T.DoubleType())])),
    T.StructField("list", T.ArrayType(T.StructType([
        T.StructField("main", T.StructType([T.StructField("aqi", T.IntegerType())])),
        T.StructField("components", T.StructType(
            [T.StructField(c, T.DoubleType()) for c in COMPONENTS])),
        T.StructField("dt", T.LongType()),
    ]))),
])
ENVELOPE_SCHEMA = T.StructType([T.StructField("documents", T.ArrayType(PAYLOAD_SCHEMA)),
                                T.StructField("closed", T.BooleanType()),
                                T.StructField("_corrupt_record", T.StringType())])


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Parse each body; ``valid`` is false for text that is not one whole JSON object.

    The parser stops after a complete value and would overlook what follows. So the body is read
    as the only element of a list inside another object, whose last field must be reached.
    """
    envelope = F.concat(F.lit('{"documents":['), F.col("body"), F.lit('],"closed":true}'))
    parsed = F.from_json(envelope, ENVELOPE_SCHEMA, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
        "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})
    valid = (F.col("_all._corrupt_record").isNull() & F.col("_all.closed")
             & (F.size("_all.documents") == 1) & F.get("_all.documents", F.lit(0)).isNotNull())
    return (payloads.withColumn("_all", parsed)
            .withColumns({"_doc": F.get("_all.documents", F.lit(0)), "valid": F.coalesce(valid, F.lit(False))})
            .drop("_all"))


def quarantined_payloads(payloads: DataFrame) -> DataFrame:
    """Requests whose body could not be parsed, kept aside for re-fetching."""
    return (parse_payloads(payloads).where(~F.col("valid"))
            .select("request_id", "city", "node", "start_s", "end_s", "fetched_at",
                    F.length("body").alias("body_chars")))


def flatten_air_quality(payloads: DataFrame) -> DataFrame:
    """One row per list entry of every valid body, latest fetch per node and hour."""
    entries = (parse_payloads(payloads).where(F.col("valid"))
               .select("request_id", "city", F.col("node").alias("node_id"), "lat",
                       F.col("long").alias("lon"), "fetched_at",
                       F.explode("_doc.list").alias("e")))
    flat = entries.select(
        "city", "node_id",
        epoch_to_ntz(F.col("e.dt")).alias("ts"),
        "request_id", "lat", "lon", F.col("e.main.aqi").alias("aqi"),
        *[F.col(f"e.components.{c}").alias(c) for c in COMPONENTS], "fetched_at")
    return latest_per_key(flat, PANEL_KEYS, ["fetched_at", "request_id"]).drop("fetched_at")


def hourly_pollution(payloads: DataFrame) -> DataFrame:
    """Regional pollution keyed by node and hour (one row per key), prefixed ``ow_``."""
    return flatten_air_quality(payloads).select(
        *PANEL_KEYS, *[F.col(c).alias(f"ow_{c}") for c in OW_COLUMNS])


def pollution_panel(payloads: DataFrame, site_list: DataFrame, periods: DataFrame) -> DataFrame:
    """Hourly regional pollution per listed sensor, columns prefixed ``ow_``."""
    panel = align_to_panel(base_panel(site_nodes(site_list), periods), hourly_pollution(payloads))
    return with_date_hour(panel).select(*PANEL_KEYS, "date", "hour",
                                        *[f"ow_{c}" for c in OW_COLUMNS])
