"""Landed CSV exports; all rows here are made up for the test."""

import csv
import os
from datetime import datetime

import pytest

from airpanel.plans.jobs import load_landed_exports
from airpanel.sources.tables import SENSOR_READINGS

NAMES = ["AMB1", " lead", "trail ", "a,b", 'say "x"', '"q"', "line\nbreak", "cr\rx", "crlf\r\ny", " ", "\\", "é"]


def write(path, columns, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        out = csv.writer(file, lineterminator=end)
        out.writerow(columns)
        out.writerows(rows)


@pytest.fixture
def landed(tmp_path):
    """Exports whose columns differ in order and number, next to files that can't be read."""
    write(tmp_path / "amberpur_static_2025-03.csv", ["id", "device_name", "data_created_time", "lat", "pm_25", "city"],
          [[i, name, f"2025-03-{i + 1:02} 00:00:01.123456", " ", repr(0.1 * i), "amberpur"] for i, name in enumerate(NAMES)])
    write(tmp_path / "amberpur_static_2025-04.csv", ["city", "pm_25", "data_created_time", "comment", "device_name", "id", "pm_25"],
          [["amberpur", "NaN", "2025-04-01 00:00:00", "x", "AMB1", 9007199254740993, "7"]] * 2, "\r\n")
    write(tmp_path / "corvel_static_2025-03.csv", ["data_created_time", "city"], [])
    os.mkfifo(tmp_path / "amberpur_moving_2025-03.csv")  # opening it would wait for ever
    return str(tmp_path)


def test_columns_are_matched_by_name(spark, landed):
    found = load_landed_exports(spark, landed, ["static"])
    assert found.schema == SENSOR_READINGS
    rows = sorted(found.collect(), key=lambda r: r.id)
    assert [r.device_name for r in rows] == [*NAMES, "AMB1", "AMB1"]
    assert [r.pm_25 for r in rows] == [0.1 * i for i in range(len(NAMES))] + [None, None]
    assert rows[3].data_created_time == datetime(2025, 3, 4, 0, 0, 1, 123456) and rows[-1].id == 9007199254740993
    assert {r.lat for r in rows} == {r.rh for r in rows} == {None} and {r.city for r in rows} == {"amberpur"}


def test_tokens_and_times_choose_rows(spark, landed):
    assert load_landed_exports(spark, landed, ["static", "2025-04"]).count() == 2
    assert load_landed_exports(spark, landed, ["Static"]).count() == 0
    assert load_landed_exports(spark, landed, ["Static"]).schema == SENSOR_READINGS
    some = load_landed_exports(spark, landed, ["amberpur", "static"], datetime(2025, 3, 3, 0, 0, 1, 123456), "2025-04-01")
    assert {r.id for r in some.collect()} == set(range(2, len(NAMES)))
