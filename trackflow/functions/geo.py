"""Great-circle distance and grid cells as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km (the arithmetic mean radius of the GRS 80 ellipsoid).
EARTH_RADIUS_KM = 6371.0088


def haversine_km(
    lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Haversine distance in km between two points given in degrees.

    NULL when any input is NULL. The term under the square root is clamped to 1
    so rounding never pushes ``asin`` out of its domain; the clamp sits behind a
    NULL guard because ``least(1, NULL)`` would otherwise turn a missing
    previous point into half the Earth's circumference.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = phi2 - phi1
    dlambda = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlambda / 2), 2)
    return F.when(h.isNotNull(), 2 * radius_km * F.asin(F.sqrt(F.least(F.lit(1.0), h))))


def grid_cell(degrees: Column, cells_per_degree: int) -> Column:
    """Index of the grid cell holding a coordinate: floor(degrees x cells), as bigint."""
    return F.floor(degrees * F.lit(float(cells_per_degree))).cast("bigint")
