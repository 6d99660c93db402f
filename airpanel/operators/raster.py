"""Raster tiles as cell tables: mosaic, point sampling and buffer sums.

A raster layer is a grid row ``(layer, crs, x0, y0, cell_size, nodata)`` with
a top-left origin plus a cell table ``(layer, tile_rank, ix, iy, value)``.
Points are mapped to cell indices with ``ix = floor((x - x0) / s)`` and
``iy = floor((y0 - y) / s)``, so every lookup is an equi-join on cell keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airpanel.functions.geo import mollweide_xy
from airpanel.operators.readings import latest_per_key

GEOGRAPHIC = "EPSG:4326"
MOLLWEIDE = "ESRI:54009"
BUILDING_LAYERS = ["built_total_area", "built_nonres_area", "built_total_volume",
                   "built_nonres_volume"]


def mosaic(cells: DataFrame, grids: DataFrame) -> DataFrame:
    """One value per layer and cell: the valid value of the lowest tile rank.

    Null, NaN and the layer's nodata value are invalid; cells with no valid
    value are absent from the result.
    """
    nodata = F.broadcast(grids.select("layer", "nodata"))
    valid = (cells.join(nodata, "layer")
             .where(F.col("value").isNotNull() & ~F.isnan("value")
                    & (F.col("value") != F.col("nodata")))
             .withColumn("_neg_rank", -F.col("tile_rank")))
    return (latest_per_key(valid, ["layer", "ix", "iy"], ["_neg_rank"])
            .select("layer", "ix", "iy", "value", "tile_rank"))


def project_points(nodes: DataFrame) -> DataFrame:
    """Each node's position in both supported CRSs, one row per CRS.

    ``EPSG:4326`` keeps ``x = lon, y = lat``; ``ESRI:54009`` is spherical
    Mollweide in metres.
    """
    mx, my = mollweide_xy("lat", "lon")
    both = F.array(
        F.struct(F.lit(GEOGRAPHIC).alias("crs"), F.col("lon").alias("x"), F.col("lat").alias("y")),
        F.struct(F.lit(MOLLWEIDE).alias("crs"), mx.alias("x"), my.alias("y")))
    return (nodes.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select("city", "node_id", F.explode(both).alias("_p"))
            .select("city", "node_id", "_p.crs", "_p.x", "_p.y"))


def _point_cells(points: DataFrame, grids: DataFrame, layers: Sequence[str] | None) -> DataFrame:
    g = grids if layers is None else grids.where(F.col("layer").isin(list(layers)))
    return (points.join(F.broadcast(g), "crs")
            .withColumn("ix", F.floor((F.col("x") - F.col("x0")) / F.col("cell_size")))
            .withColumn("iy", F.floor((F.col("y0") - F.col("y")) / F.col("cell_size"))))


def sample_raster(points: DataFrame, mosaic_cells: DataFrame, grids: DataFrame,
                  layers: Sequence[str] | None = None) -> DataFrame:
    """Value of the mosaic cell containing each point, for every layer.

    A cell without a valid value gives null, never the nodata number.
    """
    located = _point_cells(points, grids, layers)
    return (located.join(mosaic_cells.select("layer", "ix", "iy", "value"),
                         ["layer", "ix", "iy"], "left")
            .select("city", "node_id", "layer", "ix", "iy", "value"))


def buffer_sum(points: DataFrame, mosaic_cells: DataFrame, grids: DataFrame,
               radii: Sequence[int] = (0, 250, 500, 1000),
               layers: Sequence[str] = BUILDING_LAYERS) -> DataFrame:
    """Sum and count of valid cells whose centre lies within each radius of a point.

    Candidate cells are the index square around the point for the largest
    radius, generated per point and equi-joined to the mosaic; the exact
    centre distance then assigns each cell to the radii it falls within.
    Radius 0 is the value of the containing cell (null if it has none).
    """
    located = _point_cells(points, grids, layers)
    positive = [int(r) for r in radii if r > 0]
    rmax = float(max(positive)) if positive else 0.0
    span = F.ceil(F.lit(rmax) / F.col("cell_size")).cast("bigint") + 1
    cand = (located
            .withColumn("_dx", F.explode(F.sequence(-span, span)))
            .withColumn("_dy", F.explode(F.sequence(-span, span)))
            .select("city", "node_id", "layer", "x", "y", "x0", "y0", "cell_size",
                    (F.col("ix") + F.col("_dx")).alias("cx"), (F.col("iy") + F.col("_dy")).alias("cy"),
                    ((F.col("_dx") == 0) & (F.col("_dy") == 0)).alias("_own")))
    cx_m = F.col("x0") + (F.col("cx") + 0.5) * F.col("cell_size")
    cy_m = F.col("y0") - (F.col("cy") + 0.5) * F.col("cell_size")
    dist = F.sqrt(F.pow(cx_m - F.col("x"), 2) + F.pow(cy_m - F.col("y"), 2))
    cand = cand.withColumn("_dist", dist).where((F.col("_dist") <= rmax) | F.col("_own"))
    m = mosaic_cells.select("layer", F.col("ix").alias("cx"), F.col("iy").alias("cy"), "value")
    joined = cand.join(m, ["layer", "cx", "cy"], "left")
    aggs = []
    for r in radii:
        r = int(r)
        if r == 0:
            aggs += [F.max(F.when(F.col("_own"), F.col("value"))).alias("t_0"),
                     F.count(F.when(F.col("_own"), F.col("value"))).alias("n_0")]
        else:
            inside = F.col("_dist") <= r
            aggs += [F.coalesce(F.sum(F.when(inside, F.col("value"))), F.lit(0.0)).alias(f"t_{r}"),
                     F.count(F.when(inside, F.col("value"))).alias(f"n_{r}")]
    wide = joined.groupBy("city", "node_id", "layer").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(int(r)).alias("radius_m"), F.col(f"t_{int(r)}").alias("total"),
                 F.col(f"n_{int(r)}").cast("bigint").alias("n_cells")) for r in radii]))
    return wide.select("city", "node_id", "layer", stacked.alias("_s")).select(
        "city", "node_id", "layer", "_s.radius_m", "_s.total", "_s.n_cells")


def raster_features(nodes: DataFrame, mosaic_cells: DataFrame, grids: DataFrame,
                    point_layers: Sequence[str] = ("elevation",),
                    buffer_layers: Sequence[str] = BUILDING_LAYERS,
                    buffer_m: int = 500) -> DataFrame:
    """Wide static feature table: point samples and buffer sums per node."""
    points = project_points(nodes)
    sampled = sample_raster(points, mosaic_cells, grids, list(point_layers))
    buffers = buffer_sum(points, mosaic_cells, grids, (0, buffer_m), buffer_layers)
    names = (sampled.select("city", "node_id", F.col("layer").alias("_f"), "value")
             .unionByName(buffers.select(
                 "city", "node_id",
                 F.concat(F.lit("sum_"), F.col("layer"), F.lit("_buffer_"),
                          F.col("radius_m").cast("string")).alias("_f"),
                 F.col("total").alias("value"))))
    feature_names = list(point_layers) + [f"sum_{layer}_buffer_{r}" for layer in buffer_layers
                                          for r in (0, buffer_m)]
    wide = names.groupBy("city", "node_id").pivot("_f", feature_names).agg(F.first("value"))
    return (nodes.select("city", "node_id").join(wide, ["city", "node_id"], "left")
            .select("city", "node_id", *feature_names))
