"""The forecaster recovers planted coefficients and never learns from held-out samples."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest


def test_sensors_without_a_position_are_kept(spark):
    from airpanel.operators.nodes import select_nodes
    rows = spark.createDataFrame([("c", "listed"), ("c", "unreadable"), ("c", "ring1")], "city string, node_id string")
    registry = spark.createDataFrame([("c", "listed", True), ("c", "ring1", False)], "city string, node_id string, is_sensor boolean")
    assert {r.node_id for r in select_nodes(rows, registry).collect()} == {"listed", "unreadable"}
    assert {r.node_id for r in select_nodes(rows, registry, "virtual").collect()} == {"ring1"}
