"""Each job equals its reference SQL, run in DuckDB over the same tables."""

import pytest

from airpanel.plans import jobs, reference_sql
from tests.compare import compare_frames, duckdb_result

NAMES = [n for n in reference_sql.BY_QUERY if hasattr(jobs, n)]
ODD_NAMES = ["ingest_sensor_readings", "sensor_hourly_panel", "build_node_registry", "site_list_rejects",
             "flatten_pollution_payloads", "weather_actual_panel", "raster_mosaic", "forecast_risk_bands",
             "coordinate_frequency", "location_ids", "reading_gaps", "gap_ecdf", "missing_value_profile",
             "correction_audit", "duplicate_delivery_report", "device_locations", "daily_sensor_summary"]


def _check(spark, folder, name):
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duckdb_result(folder, reference_sql.BY_QUERY[name])
    problem = compare_frames(got, want, rel=1e-7, abs_tol=1e-7)
    assert problem is None, f"{name}: {problem}"


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sf0001(spark, data_dir, name):
    _check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_NAMES)
def test_matches_reference_odd(spark, data_dir, name):
    _check(spark, f"{data_dir}/odd", name)
