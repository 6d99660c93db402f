"""Spherical geometry as Spark column expressions (no Python per row)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
MOLLWEIDE_RADIUS_M = 6378137.0


def haversine_km(lat1, lon1, lat2, lon2, radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees.

    Uses ``2R atan2(sqrt(h), sqrt(1-h))`` with the haversine term ``h``
    clamped to [0, 1], which keeps the result defined for antipodes and for
    rounding noise on identical points. A missing coordinate gives null.
    """
    p1, p2 = F.radians(F.col(lat1) if isinstance(lat1, str) else lat1), \
        F.radians(F.col(lat2) if isinstance(lat2, str) else lat2)
    l1 = F.radians(F.col(lon1) if isinstance(lon1, str) else lon1)
    l2 = F.radians(F.col(lon2) if isinstance(lon2, str) else lon2)
    h = (F.pow(F.sin((p2 - p1) / 2), 2)
         + F.cos(p1) * F.cos(p2) * F.pow(F.sin((l2 - l1) / 2), 2))
    h = F.when(h.isNotNull(), F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0)))
    return F.lit(2 * radius_km) * F.atan2(F.sqrt(h), F.sqrt(F.lit(1.0) - h))


def unit_vector(lat: str, lon: str) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for a latitude and longitude in degrees."""
    p, l = F.radians(F.col(lat)), F.radians(F.col(lon))
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def mollweide_theta(lat: str, steps: int = 10) -> Column:
    """Auxiliary angle of the Mollweide projection, by Newton's method.

    Solves ``2t + sin 2t = pi sin(phi)`` starting from ``t = phi``; the poles
    are set to ``+-pi/2`` directly, where the derivative vanishes. The steps
    run in one ``aggregate`` so the expression does not grow with them.
    """
    phi = F.radians(F.col(lat))
    target = F.lit(math.pi) * F.sin(phi)
    newton = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)), phi,
        lambda t, _i: F.when(
            F.cos(2 * t) <= F.lit(-1.0), t).otherwise(
            t - (2 * t + F.sin(2 * t) - target) / (2 + 2 * F.cos(2 * t))))
    return (F.when(F.abs(F.col(lat)) >= 90, F.signum(F.col(lat)) * F.lit(math.pi / 2))
            .otherwise(newton))


def mollweide_xy(lat: str, lon: str, radius_m: float = MOLLWEIDE_RADIUS_M,
                 central_meridian: float = 0.0) -> tuple[Column, Column]:
    """Spherical Mollweide coordinates in metres (ESRI:54009 on a sphere)."""
    theta = mollweide_theta(lat)
    lam = F.radians(F.col(lon) - F.lit(central_meridian))
    x = F.lit(2 * math.sqrt(2) / math.pi * radius_m) * lam * F.cos(theta)
    y = F.lit(math.sqrt(2) * radius_m) * F.sin(theta)
    return x, y
