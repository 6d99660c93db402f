"""Bodies, text fields, city names, time zones and reruns that loose handling would get wrong."""

import tempfile
from datetime import datetime

import pytest
from airpanel.operators import pollution
from airpanel.sources import io


def test_only_one_whole_json_object_is_valid(spark):
    # Made-up bodies; most are broken on purpose.
    good = '{"list":[{"main":{"aqi":2},"components":{"co":1.5},"dt":3600}]}'
    bodies = {good: True, f"{good}\n": True, f"{good} {good}": False, f"{good},{good}": False, f"{good}}}": False,
              f"{good}]}}": False, f"{good} rest}}": False, good.replace("1.5", "NaN"): False, good[:-3]: False,
              "": False, "null": False, "[]": False, None: False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert {r.body: r.valid for r in pollution.parse_payloads(rows).collect()} == bodies


def test_csv_keeps_text_as_it_is(spark):
    rows = [(1, " outer spaces "), (2, "two\nlines"), (3, 'a "quoted", word'), (4, None), (5, "back\\slash")]
    df = spark.createDataFrame(rows, "n int, text string")
    path = io.write_csv(df, tempfile.mkdtemp(prefix="airpanel-csv-"))
    assert sorted(tuple(r) for r in io.read_csv(spark, path, df.schema).collect()) == rows


def test_city_names_stay_text(spark):
    root = tempfile.mkdtemp(prefix="airpanel-cities-")
    io.write_dataset(spark.createDataFrame([("007", 1), ("12", 2)], "city string, n int"), root, "clean", "t")
    assert {tuple(r) for r in io.read_dataset(spark, root, "clean", "t").select("city", "n").collect()} == {("007", 1), ("12", 2)}
    assert io.read_dataset(spark, root, "clean", "t", ["007"]).count() == 1
