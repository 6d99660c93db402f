"""The stored training panel and its export for graph models."""

import glob
import tempfile
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airpanel.functions.rules import POLLUTANTS
from airpanel.operators import panel
from airpanel.plans import jobs

START = datetime(2025, 3, 1)


@pytest.fixture(scope="module")
def stored(spark, data_dir):
    """The folder that the export of the smallest tables writes to, with its result."""
    out = tempfile.mkdtemp(prefix="airpanel-graph-")
    return out, jobs.graph_dataset_export(spark, f"{data_dir}/sf0.001", out)


def test_stretches_of_the_panel_add_up_and_skip_files(spark, data_dir, stored):
    out, _ = stored
    whole = spark.read.parquet(f"{out}/dataset/training_panel").withColumn("city", F.col("city").cast("string"))
    merged = spark.read.parquet(f"{out}/panels/merged")
    assert whole.count() == merged.count() == whole.select("city", "node_id", "ts").distinct().count()
    cuts = [None, START + timedelta(days=40, hours=7), START + timedelta(days=41), None]
    parts = [panel.between(whole, a, b, date="date") for a, b in zip(cuts, cuts[1:])]
    assert sum(p.count() for p in parts) == whole.count()
    assert parts[1].agg(F.min("ts"), F.max("ts")).first() == (cuts[1], cuts[2] - timedelta(hours=1))
    assert panel.between(whole, START - timedelta(days=9), START, date="date").count() == 0
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    assert "GreaterThanOrEqual(date,2025-04-10)" in parts[1]._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    nulls = spark.read.parquet(f"{out}/checks/training_panel_nulls")
    assert nulls.where("column_name in ('pm_25', 'ow_co') and nulls > 0").count() == 0


def test_sorted_files_hold_stretches_of_hours(spark):
    rows = spark.range(40000).select(F.lit("a").alias("city"), (F.col("id") % 20).cast("string").alias("node_id"),
                                     F.timestamp_add("HOUR", F.expr("id div 20"), F.lit(START).cast("timestamp_ntz")).alias("ts"))
    out = tempfile.mkdtemp(prefix="airpanel-sorted-")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        panel.sort_panel(rows.repartition(5)).write.mode("overwrite").partitionBy("city").parquet(out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = []
    for path in glob.glob(f"{out}/city=a/*.parquet"):
        file = pq.ParquetFile(path)
        table = file.read(["ts", "node_id"]).to_pylist()
        assert table == sorted(table, key=lambda r: (r["ts"], r["node_id"]))
        at = file.schema_arrow.names.index("ts")
        groups += [file.metadata.row_group(i).column(at).statistics for i in range(file.num_row_groups)]
    day = START + timedelta(days=30)
    assert len(groups) >= 8 and sum(g.min < day + timedelta(days=1) and g.max >= day for g in groups) <= 2


def small_panel(spark, hours):
    rows = [("a", node, START + timedelta(hours=h), *[float(h)] * 6, *[h % 2] * 6, None) for node, h in hours]
    return spark.createDataFrame(rows, "city string, node_id string, ts timestamp_ntz, " + ", ".join(f"{p} double" for p in POLLUTANTS) + ", "
                                 + ", ".join(f"m_{p} int" for p in POLLUTANTS) + ", temp double")
