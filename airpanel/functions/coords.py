"""Repair and parse hand-typed ``"lat, lon"`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _repair_number(part: Column) -> Column:
    """Trim a coordinate string and restore a lost decimal point.

    A number written without a point whose magnitude exceeds 180 cannot be a
    degree value; the point is put back after its second digit.
    """
    p = F.trim(part)
    value = p.try_cast("double")
    lost_point = (~p.contains(".")) & (F.abs(value) > 180)
    fixed = F.regexp_replace(p, r"^([+-]?\d{2})(\d+)$", "$1.$2")
    return F.when(lost_point, fixed.try_cast("double")).otherwise(value)


def parse_lat_lon(text: Column) -> tuple[Column, Column, Column]:
    """Parse ``"lat, lon"`` after literal repairs.

    Returns ``(lat, lon, status)`` where status is ``empty`` for null or blank
    text, ``unparseable`` when the text does not give two numbers, and ``ok``.
    The letter O (either case) is read as the digit zero, and the text must
    hold exactly one comma.
    """
    t = F.translate(F.trim(text), "Oo", "00")
    parts = F.split(t, ",")
    one_comma = F.size(parts) == 2
    lat = F.when(one_comma, _repair_number(F.try_element_at(parts, F.lit(1))))
    lon = F.when(one_comma, _repair_number(F.try_element_at(parts, F.lit(2))))
    status = (F.when(text.isNull() | (F.trim(text) == ""), F.lit("empty"))
              .when(lat.isNull() | lon.isNull(), F.lit("unparseable"))
              .otherwise(F.lit("ok")))
    return (F.when(status == "ok", lat), F.when(status == "ok", lon), status)
