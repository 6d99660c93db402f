"""Air-quality rule tables: plausibility limits, risk bands and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POLLUTANTS = ["pm_25", "pm_10", "no2", "co", "co2", "ch4"]
MEASURES = POLLUTANTS + ["temp", "rh"]

# Upper plausibility limits of hourly means; a value strictly above is an outlier.
LIMITS = {"pm_25": 1000.0, "pm_10": 2000.0, "no2": 400.0, "co": 10.0,
          "co2": 2000.0, "ch4": 5.0}

# Display label of each pollutant column.
LABELS = {"pm_25": "PM2.5", "pm_10": "PM10", "no2": "NO2", "co": "CO",
          "co2": "CO2", "ch4": "CH4"}

# Names of the six risk levels, lowest first.
BAND_NAMES = ["Good", "Fair", "Moderate", "Poor", "Very Poor", "Extremely Poor"]

# Lower bound of each risk level, per pollutant label, in the order of BAND_NAMES.
BAND_LOWER = {
    "PM2.5": [0, 10, 20, 25, 50, 75],
    "PM10": [0, 20, 40, 50, 100, 150],
    "NO2": [0, 40, 90, 120, 230, 340],
    "CO": [0, 4, 9, 15, 30, 50],
    "CO2": [0, 500, 1000, 2000, 5000, 10000],
    "CH4": [0, 5, 10, 50, 100, 200],
}


def band_rank(value: Column, label: str) -> Column:
    """Risk level 1..6 of ``value`` for one pollutant label; null stays null.

    A level includes its lower bound and negative values are level 1.
    """
    bounds = BAND_LOWER[label]
    expr = F.when(value.isNull() | F.isnan(value), F.lit(None).cast("int"))
    for rank in range(len(bounds), 1, -1):
        expr = expr.when(value >= F.lit(float(bounds[rank - 1])), F.lit(rank))
    return expr.otherwise(F.lit(1))


def band_rank_by_label(value: Column, label: Column) -> Column:
    """Risk level for rows whose pollutant label is held in a column."""
    expr = None
    for name in BAND_LOWER:
        branch = band_rank(value, name)
        expr = F.when(label == name, branch) if expr is None else expr.when(label == name, branch)
    return expr


def band_name(rank: Column) -> Column:
    """Level name for a rank 1..6; a null rank gives null."""
    names = F.array(*[F.lit(n) for n in BAND_NAMES])
    return F.when(rank.isNotNull(), F.try_element_at(names, rank))


def band_bound(rank: Column, label: Column) -> Column:
    """Lower bound of level ``rank`` for the pollutant label in ``label``."""
    expr = None
    for name, bounds in BAND_LOWER.items():
        arr = F.array(*[F.lit(float(b)) for b in bounds])
        branch = F.when(rank.isNotNull(), F.try_element_at(arr, rank))
        expr = F.when(label == name, branch) if expr is None else expr.when(label == name, branch)
    return expr


def null_above(df, limits: dict[str, float] = LIMITS):
    """Null each cell strictly above its column's limit; rows are kept.

    Columns absent from ``df`` are ignored. Raises ``TypeError`` when the
    limits are not a mapping.
    """
    if not isinstance(limits, dict):
        raise TypeError("limits must be a dict of column name to upper limit")
    present = [c for c in limits if c in df.columns]
    return df.withColumns({c: F.when(~(F.col(c) > F.lit(float(limits[c]))), F.col(c))
                           for c in present})


def nan_to_null(df, columns):
    """Replace NaN by null in the given double columns."""
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in columns})
