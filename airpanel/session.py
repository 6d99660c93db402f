"""Session defaults and shared-storage helpers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "airpanel",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the operators rely on.

    Timestamps are interpreted in UTC and dynamic partition overwrite is on,
    so a write replaces only the cities (or layers) it contains.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_defaults(spark)
    return spark


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL settings the operators depend on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that must materialise intermediate tables or keep streaming state put
    them below this folder, which a cluster places on shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/airpanel/{name}/{uuid.uuid4().hex}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete each query's shuffle files as soon as the query has ended.

    Use it around steps that write their results: otherwise the files of all steps stay on the executors' disks
    until the driver next collects garbage. The session's own setting comes back afterwards.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def materialize(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and read it back.

    This cuts lineage with a table on shared storage, which survives the
    loss of executors, unlike a local checkpoint.
    """
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def broadcast_if_small(df: DataFrame, name: str, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` written once to shared storage, hinted for broadcast only when it is small.

    Use it for lookup tables whose size grows with devices rather than with
    cities: the row count is read from the written table, so the broadcast
    rests on a measured size. Above ``max_rows`` the table is returned
    without a hint and the join stays a shuffle join, which AQE may still
    convert or split on skew. Writing it also keeps a table that several
    joins reuse from being computed more than once.
    """
    table = materialize(df, df.sparkSession, name)
    return F.broadcast(table) if table.count() <= max_rows else table
