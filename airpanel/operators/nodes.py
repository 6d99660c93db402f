"""Node registry: parsed sensor sites plus a ring of virtual boundary nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airpanel.functions.coords import parse_lat_lon

RING_SIZE = 32


def parse_site_list(site_list: DataFrame, text: str = "geo_coordinates") -> DataFrame:
    """Per site row: the parsed position and a status (ok, empty, unparseable)."""
    lat, lon, status = parse_lat_lon(F.col(text))
    return site_list.select("city", "sensor_id", F.col(text).alias("raw_text"),
                            lat.alias("lat"), lon.alias("lon"), status.alias("status"))


def _site_verdicts(parsed: DataFrame) -> DataFrame:
    ok = F.col("status") == "ok"
    return (parsed.groupBy("city", "sensor_id").agg(
        F.count_if(F.col("status") != "empty").alias("n_filled"),
        F.count_if(ok).alias("n_ok"),
        F.count_distinct(F.when(ok, F.struct("lat", "lon"))).alias("n_positions"),
        F.min(F.when(ok, F.struct("lat", "lon"))).alias("pos"),
        F.array_sort(F.collect_set("raw_text")).alias("raw_values"))
        .withColumn("reason",
                    F.when(F.col("n_filled") == 0, F.lit("empty"))
                    .when(F.col("n_ok") == 0, F.lit("unparseable"))
                    .when(F.col("n_positions") > 1, F.lit("conflict"))))


def sensor_nodes(site_list: DataFrame) -> DataFrame:
    """Sensors whose site text parses to one agreed position.

    Blank and unparseable rows are dropped; a sensor listed more than once is
    kept once when its positions agree and dropped when they differ.
    """
    v = _site_verdicts(parse_site_list(site_list))
    return (v.where(F.col("reason").isNull())
            .select("city", F.col("sensor_id").alias("node_id"),
                    F.col("pos.lat").alias("lat"), F.col("pos.lon").alias("lon"),
                    F.lit(True).alias("is_sensor")))


def site_rejects(site_list: DataFrame) -> DataFrame:
    """Site-list sensors that cannot become nodes, with the first failing reason."""
    v = _site_verdicts(parse_site_list(site_list))
    return v.where(F.col("reason").isNotNull()).select("city", "sensor_id", "reason", "raw_values")


def network_centroids(sensors: DataFrame) -> DataFrame:
    """Mean position of each city's sensors."""
    return (sensors.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_sensors"),
        F.avg("lat").alias("centroid_lat"), F.avg("lon").alias("centroid_lon")))


def ring_offsets() -> tuple:
    """Latitude and longitude offsets (degrees) of ring node ``n`` in 1..32.

    Nodes 1-9 lie on the top side and 10-18 on the bottom, west to east;
    19-25 on the left and 26-32 on the right, south to north, corners
    excluded; neighbours are 0.25 degrees apart.
    """
    n = F.col("_n")
    dlat = (F.when(n <= 9, F.lit(1.0)).when(n <= 18, F.lit(-1.0))
            .when(n <= 25, F.lit(-0.75) + 0.25 * (n - 19))
            .otherwise(F.lit(-0.75) + 0.25 * (n - 26)))
    dlon = (F.when(n <= 9, F.lit(-1.0) + 0.25 * (n - 1))
            .when(n <= 18, F.lit(-1.0) + 0.25 * (n - 10))
            .when(n <= 25, F.lit(-1.0)).otherwise(F.lit(1.0)))
    return dlat, dlon


def boundary_ring(centroids: DataFrame, half_side: float = 1.0) -> DataFrame:
    """32 virtual nodes on a square of half-side ``half_side`` degrees per city."""
    dlat, dlon = ring_offsets()
    return (centroids.select("city", "centroid_lat", "centroid_lon",
                             F.explode(F.sequence(F.lit(1), F.lit(RING_SIZE))).alias("_n"))
            .select("city",
                    F.concat(F.lit("extra_node_"), F.col("_n").cast("string")).alias("node_id"),
                    F.round(F.col("centroid_lat") + dlat * half_side, 4).alias("lat"),
                    F.round(F.col("centroid_lon") + dlon * half_side, 4).alias("lon")))


def merge_registries(base: DataFrame, extra: DataFrame) -> DataFrame:
    """Keyed union of two node sets; ``extra`` wins on a shared (city, node_id)."""
    kept = base.join(extra.select("city", "node_id"), ["city", "node_id"], "left_anti")
    return kept.unionByName(extra, allowMissingColumns=True)


def node_registry(site_list: DataFrame) -> DataFrame:
    """Sensors from the site list plus the 32-node boundary ring of each city."""
    sensors = sensor_nodes(site_list)
    ring = boundary_ring(network_centroids(sensors)).withColumn("is_sensor", F.lit(False))
    return merge_registries(sensors, ring).select("city", "node_id", "lat", "lon", "is_sensor")


def select_nodes(df: DataFrame, nodes: DataFrame, kind: str = "sensor") -> DataFrame:
    """Keep rows of real sensors (``kind='sensor'``) or of virtual nodes.

    Only virtual nodes are known by the registry: a sensor whose listed position is unreadable is missing there, but stays.
    """
    virtual = nodes.where(~F.col("is_sensor")).select("city", "node_id")
    return df.join(virtual, ["city", "node_id"], "left_anti" if kind == "sensor" else "left_semi")


def node_index(nodes: DataFrame) -> DataFrame:
    """Zero-based position of each node in its city's sorted ids (binary order).

    The window holds one city's node registry, a dimension bounded by the
    number of installed sensors.
    """
    w = Window.partitionBy("city").orderBy(F.col("node_id").cast("binary"))
    return nodes.select("city", "node_id",
                        (F.row_number().over(w) - 1).cast("int").alias("node_idx"))
