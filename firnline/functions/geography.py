"""Geographic coordinates as 3D vectors, which avoid the discontinuity at the antimeridian."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    cos,
    radians,
    signum,
    sin,
    sqrt,
    try_divide,
    when,
)

EARTH_RADIUS_KM = 6371.0


def to_unit_vector(latitude: str, longitude: str) -> list[Column]:
    """Convert latitude and longitude in degrees to an Earth-centred unit vector."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return [cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)]


def distance_km(unit_vector: list[Column], other_vector: list[Column]) -> Column:
    """Return the great-circle distance between a unit vector and a vector of any norm, or null if either is null."""
    cosine = try_divide(
        sum(a * b for a, b in zip(unit_vector, other_vector)),
        sqrt(sum(b * b for b in other_vector)),
    )
    return (
        acos(when(F.abs(cosine) > 1, signum(cosine)).otherwise(cosine))
        * EARTH_RADIUS_KM
    )
