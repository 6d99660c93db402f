"""Query jobs over a folder of raw tables.

Every public function here takes ``(spark, root)`` where ``root`` is the
folder holding the raw tables (``sensor_readings.parquet``, ``site_list.parquet``
and so on) and returns a lazy DataFrame with the job's result. The functions
compose the operators of :mod:`airpanel.operators`; the end-to-end forecast
run that also writes every stage lives in :mod:`airpanel.plans.forecast_run`.

Jobs whose result is a stored table (clean readings, nodes, panels, mosaic,
features, imputed panels, edges, scaler, coefficients, forecasts) take an
optional ``out`` folder: the table is written below it, partitioned by city
(or layer) with dynamic partition overwrite, so a rerun replaces only the
cities it wrote, and the stored table is returned. Without ``out`` a fresh
folder under ``spark.checkpoint.dir`` is used.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airpanel.functions.geo import haversine_km
from airpanel.functions.rules import LIMITS, MEASURES, POLLUTANTS, null_above
from airpanel.operators import (dataset, forecast, graph, impute, nodes, panel, pollution, profile,
                                raster, readings, report, weather)
from airpanel.sources.tables import SENSOR_READINGS, WEATHER_VARIABLES, Tables
from airpanel.session import materialize, scratch_path
from airpanel.sources import io

PANEL_COLUMNS = ["city", "node_id", "ts"]


def _store(df: DataFrame, spark: SparkSession, out: str | None, layer: str, source: str,
           partition_by: str | None = "city", covered: DataFrame | None = None) -> DataFrame:
    """Write ``df`` to ``out/layer/source`` (partitioned) and return the stored table.

    Cities of ``covered`` that ``df`` has no rows for lose their earlier ones.
    """
    root = out or scratch_path(spark, "jobs")
    if partition_by:
        path = io.write_dataset(df, root, layer, source, partition_by, covered)
    else:
        path = f"{root.rstrip('/')}/{layer}/{source}"
        df.write.mode("overwrite").parquet(path)
    # The declared schema also reads back a table with no rows (no files written).
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


# ----------------------------------------------------------------- ingest
def ingest_sensor_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One clean reading per device and second (latest delivery wins), stored by city.

    The result depends only on the raw rows, so a rerun after a stop writes
    the same table and replaces only the cities it wrote.
    """
    return _store(readings.clean_readings(Tables(spark, root).sensor_readings), spark, out,
                  "clean", "readings")


def load_landed_exports(spark: SparkSession, folder: str, tokens: Sequence[str] = (), start=None, end=None) -> DataFrame:
    """The raw readings in CSV exports landed under ``folder``, in the columns of ``sensor_readings``.

    Only files whose names hold every token are read, such as a city and a month. Rows are kept where
    ``start <= data_created_time < end``, repeated ones as often as they occur.
    """
    return panel.between(io.read_landed_csv(spark, folder, SENSOR_READINGS, tokens), start, end, "data_created_time")


def build_node_registry(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Parsed sensor sites plus 32 virtual boundary nodes per city, stored by city.

    Site rows that cannot be parsed or that conflict are written to
    ``quarantine/site_list`` for correction by hand.
    """
    t = Tables(spark, root)
    target = out or scratch_path(spark, "jobs")
    _store(nodes.site_rejects(t.site_list), spark, target, "quarantine", "site_list", covered=t.site_list)
    return _store(nodes.node_registry(t.site_list), spark, target, "clean", "nodes", covered=t.site_list)


def site_list_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Site-list sensors that cannot become nodes, with the reason."""
    return nodes.site_rejects(Tables(spark, root).site_list)


def network_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean position of each city's parsed sensors."""
    return nodes.network_centroids(nodes.sensor_nodes(Tables(spark, root).site_list))


def boundary_ring_nodes(spark: SparkSession, root: str) -> DataFrame:
    """The 32 virtual nodes on a square around each city's centroid."""
    return nodes.boundary_ring(nodes.network_centroids(nodes.sensor_nodes(Tables(spark, root).site_list)))


def node_index(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based position of each node within its city's sorted ids."""
    return nodes.node_index(nodes.node_registry(Tables(spark, root).site_list))


# ----------------------------------------------------------------- panels
def _sensor_panel(t: Tables) -> DataFrame:
    return panel.sensor_panel(readings.clean_readings(t.sensor_readings), t.site_list, t.city_periods)


def sensor_hourly_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Dense hourly sensor panel with observation masks, stored by city."""
    return _store(_sensor_panel(Tables(spark, root)), spark, out, "panels", "sensor")


def expand_weather_packets(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather packets unpacked to one row per packet and hour."""
    return weather.expand_series(Tables(spark, root).weather_packets).drop("fetched_at")


def weather_actual_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly observed weather per listed sensor, columns prefixed ``a_``, stored by city.

    The panel is stored with the supplying packet id, from which the hours
    without archive weather are counted per city and written to
    ``checks/weather_coverage``; a city with such hours also raises a warning.
    """
    t = Tables(spark, root)
    target = out or scratch_path(spark, "jobs")
    full = weather.weather_panel(t.weather_packets, t.site_list, t.city_periods, "archive", "a_",
                                 keep_packet=True)
    stored = _store(full, spark, target, "panels", "weather_actual")
    cov = _store(weather.check_coverage(stored), spark, target, "checks", "weather_coverage",
                 partition_by=None)
    gaps = cov.where(F.col("status") == "error").collect()
    if gaps:
        warnings.warn("hours without archive weather: " + ", ".join(
            f"{r.city}={r.uncovered_hours}" for r in gaps))
    return stored.drop("packet_id")


def weather_forecast_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly forecast weather per listed sensor, columns prefixed ``f_``, stored by city."""
    t = Tables(spark, root)
    return _store(weather.weather_panel(t.weather_packets, t.site_list, t.city_periods, "forecast", "f_"),
                  spark, out, "panels", "weather_forecast")


def weather_coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Per city, panel hours the observed-weather feed failed to cover."""
    t = Tables(spark, root)
    wp = weather.weather_panel(t.weather_packets, t.site_list, t.city_periods, "archive", "a_",
                               keep_packet=True)
    cov = weather.check_coverage(wp)
    return (t.city_periods.select("city").join(cov, "city", "left")
            .select("city", F.coalesce("panel_hours", F.lit(0)).cast("bigint").alias("panel_hours"),
                    F.coalesce("uncovered_hours", F.lit(0)).cast("bigint").alias("uncovered_hours"),
                    F.coalesce("status", F.lit("ok")).alias("status")))


def flatten_pollution_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Regional pollution bodies parsed to one row per node and hour, stored by city.

    Bodies that are not valid JSON are written with their request id to
    ``quarantine/pollution_payloads`` for re-fetching.
    """
    t = Tables(spark, root)
    target = out or scratch_path(spark, "jobs")
    _store(pollution.quarantined_payloads(t.pollution_payloads), spark, target, "quarantine",
           "pollution_payloads", covered=t.pollution_payloads)
    return _store(pollution.flatten_air_quality(t.pollution_payloads), spark, target, "clean", "pollution",
                  covered=t.pollution_payloads)


def pollution_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly regional pollution per listed sensor, columns prefixed ``ow_``, stored by city."""
    t = Tables(spark, root)
    return _store(pollution.pollution_panel(t.pollution_payloads, t.site_list, t.city_periods),
                  spark, out, "panels", "pollution")


# ----------------------------------------------------------------- rasters
def raster_mosaic(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Overlapping tiles merged: the lowest-rank valid value per cell, stored by layer."""
    t = Tables(spark, root)
    return _store(raster.mosaic(t.raster_cells, t.raster_grids), spark, out, "rasters", "mosaic",
                  partition_by="layer")


def project_nodes_mollweide(spark: SparkSession, root: str) -> DataFrame:
    """Node positions in spherical Mollweide metres."""
    pts = raster.project_points(nodes.node_registry(Tables(spark, root).site_list))
    return pts.where(F.col("crs") == raster.MOLLWEIDE).select("city", "node_id", "x", "y")


def raster_point_samples(spark: SparkSession, root: str) -> DataFrame:
    """Mosaic value of each node's cell for every layer."""
    t = Tables(spark, root)
    pts = raster.project_points(nodes.node_registry(t.site_list))
    return raster.sample_raster(pts, raster.mosaic(t.raster_cells, t.raster_grids), t.raster_grids)


def building_buffer_sums(spark: SparkSession, root: str, radii: Sequence[int] = (0, 250, 500, 1000)) -> DataFrame:
    """Building-layer sums within the given radii (metres) of every node."""
    t = Tables(spark, root)
    pts = raster.project_points(nodes.node_registry(t.site_list))
    return raster.buffer_sum(pts, raster.mosaic(t.raster_cells, t.raster_grids), t.raster_grids, radii)


def node_static_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Elevation and building sums at each node and within 500 m, stored by city."""
    t = Tables(spark, root)
    return _store(raster.raster_features(nodes.node_registry(t.site_list),
                                         raster.mosaic(t.raster_cells, t.raster_grids), t.raster_grids),
                  spark, out, "features", "static")


# ----------------------------------------------------------------- merged panel
def merged_panel(spark: SparkSession, root: str, out: str | None = None,
                 check_unique: bool = True) -> DataFrame:
    """The wide hourly table joining every source to the sensor panel, stored by city.

    Each source is joined in its keyed form (one row per node and hour, or
    per node) straight onto the one dense sensor panel, so no source builds
    its own node-by-hour grid. The sources are stored first; the
    repeated-key check then reads the stored tables, and the join reads the
    same tables, so no source is computed twice. A repeated key stops the job.
    """
    t = Tables(spark, root)
    target = out or scratch_path(spark, "jobs")
    base = _store(_sensor_panel(t), spark, target, "panels", "sensor")
    registry = nodes.node_registry(t.site_list)
    built = {
        "pollution": pollution.hourly_pollution(t.pollution_payloads),
        "coordinates": registry.select("city", "node_id", F.col("lat").alias("latitude"),
                                       F.col("lon").alias("longitude")),
        "weather_actual": weather.hourly_weather(t.weather_packets, "archive", "a_"),
        "weather_forecast": weather.hourly_weather(t.weather_packets, "forecast", "f_"),
        "static": raster.raster_features(registry, raster.mosaic(t.raster_cells, t.raster_grids),
                                         t.raster_grids),
    }
    hourly, node = ["city", "node_id", "ts"], ["city", "node_id"]
    keys = {"pollution": hourly, "coordinates": node, "weather_actual": hourly,
            "weather_forecast": hourly, "static": node}
    sources = [(_store(df, spark, target, "merge_sources", name), keys[name]) for name, df in built.items()]
    merged = panel.merge_sources(base, sources, check_unique=check_unique)
    return _store(merged, spark, target, "panels", "merged")


# ----------------------------------------------------------------- cleaning
def imputation_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Last date per city from which imputers may learn."""
    return impute.train_cutoff(Tables(spark, root).city_periods)


SENSOR_FEATURES = MEASURES + [f"m_{p}" for p in POLLUTANTS] + ["m_sensor_reading"]
OW_FEATURES = [f"ow_{c}" for c in pollution.OW_COLUMNS]


def impute_sensor_panel(sensor: DataFrame, periods: DataFrame) -> DataFrame:
    """Null outliers above the limits, then KNN-impute from rows up to the cutoff."""
    cut = F.broadcast(impute.train_cutoff(periods).select("city", "cutoff_date"))
    thresholded = null_above(sensor, LIMITS)
    donors = thresholded.join(cut, "city").where(F.col("date") <= F.col("cutoff_date"))
    filled = impute.knn_impute(thresholded, donors, SENSOR_FEATURES, MEASURES)
    return filled.select("city", "node_id", "ts", *SENSOR_FEATURES)


def impute_pollution_panel(pol: DataFrame, periods: DataFrame) -> DataFrame:
    """KNN-impute the regional pollution panel from hours up to the cutoff."""
    cut = F.broadcast(impute.train_cutoff(periods).select("city", "cutoff_date"))
    pol = pol.withColumn("ow_aqi", F.col("ow_aqi").cast("double"))
    donors = pol.join(cut, "city").where(F.col("date") <= F.col("cutoff_date"))
    filled = impute.knn_impute(pol, donors, OW_FEATURES, OW_FEATURES)
    return filled.select("city", "node_id", "ts", *OW_FEATURES)


def _null_report(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """Per city and column, nulls before and after imputation."""
    def counts(df, stage):
        return (df.groupBy("city").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
                .unpivot(["city"], columns, "column_name", "nulls")
                .withColumn("stage", F.lit(stage)))
    both = counts(before, "before").unionByName(counts(after, "after"))
    return (both.groupBy("city", "column_name").pivot("stage", ["before", "after"]).agg(F.first("nulls"))
            .select("city", "column_name", F.col("before").alias("nulls_before"),
                    F.col("after").alias("nulls_after")))


def clean_and_impute_panel(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Sensor panel with outliers nulled and every null filled by KNN, stored by city.

    Nulls per city and column before (after thresholding) and after the
    imputation are written to ``checks/sensor_imputation_nulls``.
    """
    t = Tables(spark, root)
    target = out or scratch_path(spark, "jobs")
    sensor = _store(_sensor_panel(t), spark, target, "panels", "sensor")
    filled = _store(impute_sensor_panel(sensor, t.city_periods), spark, target, "panels", "sensor_imputed")
    _store(_null_report(null_above(sensor, LIMITS), filled, MEASURES), spark, target, "checks",
           "sensor_imputation_nulls", partition_by=None)
    return filled


def gap_imputation_error(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Impute the sensors' real gaps, and measure the error on observed hours after the cutoff.

    Gaps and outliers are null, and masked as such. The panel with all of them imputed is stored by city under
    ``panels/sensor_gaps_imputed``. Then every pollutant value after the cutoff is hidden once and imputed from
    the rest of its row. One row per city and pollutant, also where there was nothing to hide.
    """
    t = Tables(spark, root)
    target = out or scratch_path(spark, "jobs")
    plausible = null_above(panel.sensor_panel(readings.clean_readings(t.sensor_readings), t.site_list, t.city_periods, gaps=None), LIMITS)
    masks = {f"m_{p}": F.col(p).isNotNull().cast("int") for p in POLLUTANTS}
    sensor = _store(plausible.withColumns(masks), spark, target, "panels", "sensor_gaps")
    dated = sensor.join(F.broadcast(impute.train_cutoff(t.city_periods).select("city", "cutoff_date")), "city")
    donors = dated.where("date <= cutoff_date").drop("cutoff_date")
    _store(impute.knn_impute(sensor, donors, MEASURES, MEASURES), spark, target, "panels", "sensor_gaps_imputed")
    errors = impute.hidden_value_errors(dated.where("date > cutoff_date"), donors, MEASURES, POLLUTANTS)
    every = t.city_periods.select("city", F.explode(F.array(*[F.lit(p) for p in POLLUTANTS])).alias("pollutant"))
    return every.join(errors, ["city", "pollutant"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))


def impute_regional_pollution(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Regional pollution panel with gaps filled by KNN, stored by city.

    Nulls before and after are written to ``checks/pollution_imputation_nulls``.
    """
    t = Tables(spark, root)
    target = out or scratch_path(spark, "jobs")
    pol = _store(pollution.pollution_panel(t.pollution_payloads, t.site_list, t.city_periods),
                 spark, target, "panels", "pollution")
    filled = _store(impute_pollution_panel(pol, t.city_periods), spark, target, "panels", "pollution_imputed")
    _store(_null_report(pol, filled, OW_FEATURES), spark, target, "checks", "pollution_imputation_nulls",
           partition_by=None)
    return filled


# ----------------------------------------------------------------- graph
def radius_graph(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Directed edges within 5 km between nodes of a city, stored by city.

    A city whose nodes have no edge at all raises a warning.
    """
    sites = Tables(spark, root).site_list
    registry = nodes.node_registry(sites)
    edges = _store(graph.radius_graph(registry, 5.0), spark, out, "dataset", "edges", covered=sites)
    lonely = [r.city for r in graph.cities_without_edges(registry, edges).collect()]
    if lonely:
        warnings.warn(f"cities without edges: {', '.join(sorted(lonely))}")
    return edges


def neighbor_mean(spark: SparkSession, root: str) -> DataFrame:
    """Distance-weighted mean of observed neighbours per sensor and hour."""
    t = Tables(spark, root)
    sp = panel.sensor_panel(readings.clean_readings(t.sensor_readings), t.site_list, t.city_periods)
    edges = graph.radius_graph(nodes.node_registry(t.site_list), 5.0)
    return graph.neighbor_aggregate(sp, edges)


# ----------------------------------------------------------------- training data
def training_panel(spark: SparkSession, root: str, out: str | None = None, start=None, end=None) -> DataFrame:
    """Merged panel with imputed sensor measures and imputed ``ow_`` columns, stored by city in time order.

    ``start`` and ``end`` bound the returned hours (``start <= ts < end``); files outside them are not read.
    Nulls left per city and column are written to ``checks/training_panel_nulls``.
    """
    t = Tables(spark, root)
    target = out or scratch_path(spark, "jobs")
    merged = merged_panel(spark, root, target)
    imputed_sensor = impute_sensor_panel(
        merged.select("city", "node_id", "ts", "date", "hour", *SENSOR_FEATURES), t.city_periods)
    imputed_ow = impute_pollution_panel(
        merged.select("city", "node_id", "ts", "date", "hour", *OW_FEATURES), t.city_periods)
    filled = (merged.drop(*SENSOR_FEATURES, *OW_FEATURES).join(imputed_sensor, PANEL_COLUMNS)
              .join(imputed_ow, PANEL_COLUMNS).select(*merged.columns))
    stored = _store(panel.sort_panel(filled), spark, target, "dataset", "training_panel")
    columns = [c for c in stored.columns if c not in PANEL_COLUMNS]
    nulls = stored.groupBy("city").agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    _store(nulls.unpivot(["city"], columns, "column_name", "nulls"), spark, target, "checks", "training_panel_nulls",
           partition_by=None)
    return panel.between(stored, start, end, date="date")


def graph_dataset_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The training panel as one row of node-ordered arrays per city and hour, for graph models.

    Stored by city under ``dataset/graph_hours``, with the edges by node position under ``dataset/graph_edges``.
    A node that lacks an hour, or has one twice, stops the job before either is written.
    """
    periods = Tables(spark, root).city_periods
    target = out or scratch_path(spark, "jobs")
    tp = training_panel(spark, root, target)
    dataset.require_every_hour(tp, periods)
    positions = nodes.node_index(tp.select("city", "node_id").distinct())
    _store(graph.edges_by_position(radius_graph(spark, root, target), positions), spark, target, "dataset", "graph_edges")
    return _store(dataset.graph_hours(tp, periods), spark, target, "dataset", "graph_hours")


def training_samples(spark: SparkSession, root: str) -> DataFrame:
    """24-hour input windows with 8-hour targets and masks per sensor."""
    t = Tables(spark, root)
    return dataset.make_samples(training_panel(spark, root), t.city_periods)


def sample_split(spark: SparkSession, root: str) -> DataFrame:
    """Chronological train / validation / test labels per city and sample."""
    return dataset.split_samples(Tables(spark, root).city_periods)


def robust_scaler_fit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Median and IQR per city and channel over training hours, saved for scoring and inverse scaling."""
    t = Tables(spark, root)
    return _store(dataset.fit_robust_scaler(training_panel(spark, root), t.city_periods), spark, out,
                  "dataset", "scaler")


def scaled_panel(spark: SparkSession, root: str) -> DataFrame:
    """The training panel with every pollutant robust-scaled."""
    t = Tables(spark, root)
    tp = training_panel(spark, root)
    sc = dataset.fit_robust_scaler(tp, t.city_periods, channels=POLLUTANTS)
    return dataset.apply_scaler(tp, sc, POLLUTANTS).select(
        "city", "node_id", "ts", *[f"s_{p}" for p in POLLUTANTS])


# ----------------------------------------------------------------- model
def model_inputs(spark: SparkSession, root: str):
    """Training panel, periods, registry, scaler and origin features, built once."""
    t = Tables(spark, root)
    target = scratch_path(spark, "jobs")
    tp = training_panel(spark, root, target)
    registry = nodes.node_registry(t.site_list)
    edges = graph.radius_graph(registry, 5.0)
    # Neighbours count with what they observed, not with values imputed in its place.
    nb = graph.neighbor_aggregate(io.read_dataset(spark, target, "panels", "sensor"), edges)
    scaler = materialize(dataset.fit_robust_scaler(tp, t.city_periods,
                                                   channels=POLLUTANTS + forecast.COVARIATES),
                         spark, "scaler")
    feats = materialize(forecast.origin_features(tp, nb, scaler, t.city_periods, registry),
                        spark, "origin_features")
    return feats


def fit_candidates(spark: SparkSession, root: str):
    """Features, all candidate coefficient sets and their validation scores."""
    feats = model_inputs(spark, root)
    coefs = materialize(forecast.fit_forecaster(feats), spark, "coefficients")
    val = forecast.score(feats.where(F.col("split") == "val"), coefs)
    val_scores = (val.where(F.col("y_mask")).groupBy("city", "ridge")
                  .agg(F.avg(F.abs(F.col("y_hat") - F.col("y"))).alias("val_mae")))
    return feats, coefs, val_scores


def fit_forecaster(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Coefficients of the selected ridge strength per city, pollutant, horizon and feature.

    The coefficient table is saved under ``model/coefficients`` and the
    selected model's validation masked MAE per city, pollutant and horizon
    under ``model/validation_mae``.
    """
    target = out or scratch_path(spark, "jobs")
    feats, coefs, val_scores = fit_candidates(spark, root)
    best = F.broadcast(forecast.select_best(val_scores).select("city", "ridge"))
    chosen = _store(coefs.join(best, ["city", "ridge"])
                    .select("city", "pollutant", "horizon", "feature", "coef", "ridge"),
                    spark, target, "model", "coefficients")
    val = forecast.score(feats.where(F.col("split") == "val"), chosen)
    _store(forecast.masked_mae(val, ["city", "pollutant", "horizon"]), spark, target, "model", "validation_mae")
    return chosen


def select_best_model(spark: SparkSession, root: str) -> DataFrame:
    """Per city, the ridge strength with the lowest validation masked MAE."""
    _, _, val_scores = fit_candidates(spark, root)
    return forecast.select_best(val_scores)


def predict_forecasts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every origin, sensor, horizon and pollutant scored with the selected model, stored by city."""
    feats, coefs, val_scores = fit_candidates(spark, root)
    best = F.broadcast(forecast.select_best(val_scores).select("city", "ridge"))
    chosen = coefs.join(best, ["city", "ridge"])
    return _store(forecast.score(feats, chosen).drop("ridge"), spark, out, "model", "forecasts")


def test_masked_mae(spark: SparkSession, root: str) -> DataFrame:
    """Held-out MAE per city, horizon and pollutant."""
    pred = predict_forecasts(spark, root)
    return forecast.masked_mae(pred.where(F.col("split") == "test"), ["city", "horizon", "pollutant"])


def publish_forecasts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The latest week of forecast origins as a wide table, stored by city.

    Dynamic partition overwrite replaces earlier runs only for the cities written.
    """
    target = out or scratch_path(spark, "jobs")
    return _store(report.publish(predict_forecasts(spark, root, target)), spark, target, "output", "published")


# ----------------------------------------------------------------- reports on published forecasts
def forecasts_long(spark: SparkSession, root: str) -> DataFrame:
    """Published forecasts melted to one row per pollutant label."""
    return report.forecasts_long(Tables(spark, root).forecast_wide)


def forecast_risk_bands(spark: SparkSession, root: str) -> DataFrame:
    """Each published forecast value with its risk level and bounds."""
    return report.risk_bands(report.forecasts_long(Tables(spark, root).forecast_wide))


def forecast_snapshot(spark: SparkSession, root: str, date=None, hour=None, horizon: int = 1,
                      pollutant: str = "PM2.5") -> DataFrame:
    """One pollutant's forecasts for one hour and horizon, highest first."""
    t = Tables(spark, root)
    bands = report.risk_bands(report.forecasts_long(t.forecast_wide))
    return report.forecast_snapshot(bands, nodes.node_registry(t.site_list), date, hour, horizon, pollutant)


def forecast_value_domains(spark: SparkSession, root: str) -> DataFrame:
    """Distinct dates, hours, horizons and pollutants of the published forecasts."""
    return report.value_domains(report.forecasts_long(Tables(spark, root).forecast_wide))


def export_forecasts_csv(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the long forecasts as CSV with a header and read the folder back."""
    long = report.forecasts_long(Tables(spark, root).forecast_wide)
    target = path or scratch_path(spark, "forecasts_csv")
    io.write_csv(long, target)
    return io.read_csv(spark, target, long.schema)


def published_forecast_error(spark: SparkSession, root: str) -> DataFrame:
    """Masked MAE of published forecasts against observed hourly means."""
    t = Tables(spark, root)
    sp = panel.sensor_panel(readings.clean_readings(t.sensor_readings), t.site_list, t.city_periods)
    return report.published_forecast_error(t.forecast_wide, sp)


def mae_summary(spark: SparkSession, root: str) -> DataFrame:
    """City x pollutant MAE of published forecasts averaged over horizons."""
    return report.mae_summary(published_forecast_error(spark, root))


def daily_sensor_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and day: valid PM2.5 hours, mean and worst risk level."""
    return report.daily_sensor_summary(_sensor_panel(Tables(spark, root)))


# ----------------------------------------------------------------- profiles
def device_locations(spark: SparkSession, root: str) -> DataFrame:
    """Median and mean GPS position of each device."""
    return profile.device_locations(readings.clean_readings(Tables(spark, root).sensor_readings))


def location_drift_top(spark: SparkSession, root: str, k: int = 5, by: str = "std_lat") -> DataFrame:
    """The devices whose GPS fixes drift most."""
    return profile.location_drift(readings.clean_readings(Tables(spark, root).sensor_readings), by, k)


def coordinate_frequency(spark: SparkSession, root: str, digits: int = 4) -> DataFrame:
    """Count and share of each rounded position per device."""
    return profile.coordinate_frequency(readings.clean_readings(Tables(spark, root).sensor_readings), digits)


def location_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of distinct reported positions in order of first appearance."""
    return profile.location_ids(Tables(spark, root).sensor_readings, spark)


def extreme_fixes(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per device, the k lowest and k highest latitude fixes."""
    return profile.extreme_fixes(readings.clean_readings(Tables(spark, root).sensor_readings), k)


def provider_point_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Distance between each sensor and the weather provider's grid point for it."""
    t = Tables(spark, root)
    pts = t.weather_packets.select("city", F.col("node").alias("node_id"), "feed", "om_lat",
                                   F.col("om_long").alias("om_lon")).distinct()
    sensors = nodes.sensor_nodes(t.site_list)
    return (pts.join(sensors, ["city", "node_id"])
            .select("city", "node_id", "feed", "lat", "lon", "om_lat", "om_lon",
                    haversine_km("lat", "lon", "om_lat", "om_lon").alias("dist_km")))


def weather_feed_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of observed and forecast weather over hours both cover."""
    pk = Tables(spark, root).weather_packets
    a = weather.latest_hourly_weather(pk, "archive")
    f = weather.latest_hourly_weather(pk, "forecast")
    both = a.select("city", "node_id", "ts").join(f.select("city", "node_id", "ts"), ["city", "node_id", "ts"])
    stacked = []
    for df in (a, f):
        df = df.join(both, ["city", "node_id", "ts"], "left_semi")
        stacked.append(df.select("feed", F.explode(F.array(*[
            F.struct(F.lit(v).alias("variable"), F.col(v).alias("x")) for v in WEATHER_VARIABLES])).alias("_s"))
            .select("feed", "_s.variable", "_s.x"))
    return profile.compare_summary(stacked[0].unionByName(stacked[1]))


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since each device's previous reading."""
    return profile.reading_gaps(readings.clean_readings(Tables(spark, root).sensor_readings))


def gap_ecdf(spark: SparkSession, root: str) -> DataFrame:
    """Empirical distribution of reading gaps across all devices."""
    return profile.gap_ecdf(reading_gaps(spark, root))


def gap_regularity(spark: SparkSession, root: str, below: int = 3600) -> DataFrame:
    """Per device, distinct gap lengths overall and under a bound."""
    return profile.gap_regularity(reading_gaps(spark, root), below)


def readings_per_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Number of clean readings at each reading second."""
    return profile.readings_per_timestamp(readings.clean_readings(Tables(spark, root).sensor_readings))


def distinct_devices_locations(spark: SparkSession, root: str) -> DataFrame:
    """Per city, rows, distinct devices and distinct positions of the raw feed."""
    return profile.distinct_counts(Tables(spark, root).sensor_readings)


def fixes_outside_city_box(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings whose fix lies strictly outside the city's sensor box."""
    t = Tables(spark, root)
    boxes = profile.city_boxes(nodes.sensor_nodes(t.site_list), 0.1)
    out = profile.filter_bbox(readings.clean_readings(t.sensor_readings), boxes, outside=True)
    return out.select("city", "node_id", "ts", "id", "lat", "lon")


def devices_outside_city(spark: SparkSession, root: str, max_km: float = 50.0) -> DataFrame:
    """Devices whose median fix lies far from their city's centroid."""
    t = Tables(spark, root)
    locs = profile.device_locations(readings.clean_readings(t.sensor_readings))
    cents = nodes.network_centroids(nodes.sensor_nodes(t.site_list))
    return profile.devices_outside_city(locs, cents, max_km)


def missing_value_profile(spark: SparkSession, root: str, warn: float = 0.0, error: float = 1.0) -> DataFrame:
    """Null share of every raw-feed column with flags; a column flagged ``error`` fails the job."""
    prof = materialize(profile.missing_profile(Tables(spark, root).sensor_readings, warn, error),
                       spark, "missing_profile")
    profile.require_no_errors(prof)
    return prof


def hourly_outlier_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per city and pollutant, observed hourly means above the limit or below zero."""
    return profile.hourly_outlier_counts(_sensor_panel(Tables(spark, root)), Tables(spark, root).city_periods)


def sensor_uptime_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and day, reporting hours and observed pollutants."""
    return profile.sensor_uptime_daily(_sensor_panel(Tables(spark, root)))


def correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Raw readings superseded by a later reading of the same device and second."""
    return profile.correction_audit(Tables(spark, root).sensor_readings)


def duplicate_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per city and arrival day, exact re-deliveries of an id."""
    return profile.duplicate_delivery_report(Tables(spark, root).sensor_readings)


def approx_pm25_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate PM2.5 quantiles per city for dashboards."""
    return profile.approx_quantiles(readings.clean_readings(Tables(spark, root).sensor_readings))


def approx_distinct_fixes(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct positions per device."""
    return profile.approx_distinct_positions(Tables(spark, root).sensor_readings)


def sample_readings(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A reproducible sample of exactly n clean readings."""
    clean = readings.clean_readings(Tables(spark, root).sensor_readings)
    return profile.sample_rows(clean, n, seed, ["city", "node_id", "ts"]).select(
        "city", "node_id", "ts", "id", "lat", "lon", *MEASURES)


def sample_locations(spark: SparkSession, root: str, n: int = 5, seed: int = 42) -> DataFrame:
    """All readings of n reproducibly chosen positions."""
    clean = readings.clean_readings(Tables(spark, root).sensor_readings).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return profile.sample_groups(clean, ["lat", "lon"], n, seed).select(
        "city", "node_id", "ts", "id", "lat", "lon", "pm_25")


def city_dataset_load(spark: SparkSession, root: str, cities=None, store: str | None = None) -> DataFrame:
    """Write the sensor panel partitioned by city, then read back only chosen cities.

    ``cities`` defaults to the first two cities in ascending order.
    """
    t = Tables(spark, root)
    target = store or scratch_path(spark, "store")
    io.write_dataset(_sensor_panel(Tables(spark, root)), target, "clean", "sensor")
    if cities is None:
        cities = [r.city for r in t.city_periods.select("city").orderBy("city").limit(2).collect()]
    return io.read_dataset(spark, target, "clean", "sensor", cities).select(
        "city", "node_id", "ts", "pm_25", "m_pm_25", "m_sensor_reading")


# ----------------------------------------------------------------- streams
#: A pattern for the feed's exact name: file streams take a pattern for a single file and a folder alike.
FEED = "sensor_readings.parque[t]"


def _stream_paths(spark: SparkSession, name: str, out: str | None) -> tuple[str, str]:
    """Folders of a stream's table and of its progress; a call with the same ``out`` goes on where the last one ended."""
    base = out or scratch_path(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def streaming_hourly_means(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly means per device maintained from the feed read as a stream.

    With ``out``, a later call reads only files that are new since, in order of arrival.
    """
    from airpanel.streaming import feed as stream
    out, ckpt = _stream_paths(spark, "stream_hourly", out)
    src = stream.read_feed_stream(spark, f"{root}/{FEED}")
    return stream.streaming_hourly_means(spark, src, out, ckpt)


def streaming_pm25_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Device-hours whose PM2.5 mean is Poor or worse, from the feed as a stream."""
    from airpanel.streaming import feed as stream
    out, ckpt = _stream_paths(spark, "stream_alerts", out)
    src = stream.read_feed_stream(spark, f"{root}/{FEED}")
    return stream.streaming_pm25_alerts(spark, src, out, ckpt)


def streaming_late_arrival_profile(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per city and day, readings that arrived late, from the feed as a stream."""
    from airpanel.streaming import feed as stream
    out, ckpt = _stream_paths(spark, "stream_late", out)
    src = stream.read_feed_stream(spark, f"{root}/{FEED}")
    return stream.streaming_late_arrival_profile(spark, src, out, ckpt)


# ----------------------------------------------------------------- whole chain
def end_to_end_forecast_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw feeds to published forecasts for every city, writing each stage.

    Observed-weather gaps are written to ``checks/weather_coverage`` rather
    than stopping this run.
    """
    from airpanel.plans.forecast_run import run_forecast
    return run_forecast(spark, root, out or scratch_path(spark, "forecast_run"),
                        on_coverage_error="report")
