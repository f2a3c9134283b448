"""Distance, validation and grid expressions for coordinates in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def haversine_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the great-circle distance in km, or null if any coordinate is null. Never returns NaN."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(F.sin((F.radians(end) - F.radians(start)) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    term = haversine(lat_a, lat_b) + cos_lat_product * haversine(lng_a, lng_b)
    # Floating-point error can push the term just outside [0, 1] for out-of-range or antipodal points.
    # Replacing the resulting NaN clamps the term without re-evaluating it, and preserves nulls.
    half_chord = F.nanvl(F.sqrt(term), F.lit(0.0))
    return F.nanvl(F.asin(half_chord), F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def is_valid_point(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Return true for in-range coordinates other than (0, 0), which trackers send when they have no GPS fix."""
    abs_lat, abs_lng = F.abs(lat), F.abs(lng)
    # Spark orders NaN above every number, so the range checks reject it too.
    return F.coalesce(
        (abs_lat <= 90) & (abs_lng <= 180) & (abs_lat + abs_lng > 0), F.lit(False)
    )


def grid_index(degrees: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the grid row or column index of a coordinate, or null if it is null or NaN."""
    return F.floor(F.nanvl(as_column(degrees), F.lit(None)) * cells_per_degree)


def unit_vector(lat: ColumnOrName, lng: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert a point to Cartesian (x, y, z) coordinates on the unit sphere."""
    lat_rad, lng_rad = F.radians(lat), F.radians(lng)
    return (
        F.cos(lat_rad) * F.cos(lng_rad),
        F.cos(lat_rad) * F.sin(lng_rad),
        F.sin(lat_rad),
    )
