"""Helpers to compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["sensor_readings", "site_list", "city_periods", "weather_packets", "pollution_payloads",
              "raster_cells", "raster_grids", "forecast_wide"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every raw table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v).to_pydatetime().replace(tzinfo=None) if not hasattr(v, "hour") or True else v
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v))
                 for v in row)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare_frames(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9,
                   abs_tol: float = 1e-9) -> str | None:
    """None when both frames hold the same rows (any order), else a description."""
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        return f"columns differ: {list(spark_pdf.columns)} vs {list(duck_pdf.columns)}"
    if len(spark_pdf) != len(duck_pdf):
        return f"row counts differ: {len(spark_pdf)} vs {len(duck_pdf)}"
    a = sorted((tuple(_norm(v) for v in r) for r in spark_pdf.itertuples(index=False)), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_pdf.itertuples(index=False)), key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)):
            return f"row {i} differs: {x} vs {y}"
    return None
