"""Physical-plan checks: no all-pairs products, no row-at-a-time Python, pushdown reaches the scan."""

import pytest

from airpanel.operators import panel, pollution, raster, readings, weather
from airpanel.plans import jobs
from airpanel.sources.tables import Tables

BUILDERS = {
    "sensor_panel": lambda t: panel.sensor_panel(readings.clean_readings(t.sensor_readings), t.site_list,
                                                 t.city_periods),
    "weather_panel": lambda t: weather.weather_panel(t.weather_packets, t.site_list, t.city_periods),
    "pollution_panel": lambda t: pollution.pollution_panel(t.pollution_payloads, t.site_list, t.city_periods),
}


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.001"


def test_buffer_sums_use_cell_keys(spark, sf):
    p = plan(jobs.building_buffer_sums(spark, sf))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_panels_have_no_row_at_a_time_python(spark, sf, name):
    p = plan(BUILDERS[name](Tables(spark, sf)))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


@pytest.mark.parametrize("name", ["reading_gaps", "device_locations", "forecast_risk_bands"])
def test_no_row_at_a_time_python(spark, sf, name):
    p = plan(getattr(jobs, name)(spark, sf))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_dedup_limits_before_the_shuffle(spark, sf):
    p = plan(readings.clean_readings(Tables(spark, sf).sensor_readings))
    assert "WindowGroupLimit" in p


def test_stored_readings_are_pruned_by_city(spark, sf):
    p = plan(jobs.ingest_sensor_readings(spark, sf).where("city = 'corvel'").select("node_id", "pm_25"))
    assert "PartitionFilters: [isnotnull(city" in p and "(city" in p and "corvel" in p


def test_projection_and_filter_reach_the_scan(spark, sf):
    df = readings.clean_readings(Tables(spark, sf).sensor_readings).where("city = 'corvel'").select(
        "node_id", "pm_25")
    p = plan(df)
    assert "PushedFilters: [IsNotNull(city), EqualTo(city,corvel)]" in p
    scan = [line for line in p.splitlines() if "ReadSchema" in line][0]
    assert "rh" not in scan.split("ReadSchema")[1] and "co2" not in scan.split("ReadSchema")[1]
