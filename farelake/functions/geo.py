"""Distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0
METRES_PER_MILE = 1_609.344

# Length of one degree at the latitude of the service area, for planar approximations.
KM_PER_DEGREE_NORTH = 111.0
KM_PER_DEGREE_EAST = 84.0


def straight_line_metres() -> Column:
    """Compute the great-circle (haversine) distance from a trip's pickup to its dropoff."""
    lat1 = F.radians("pickup_latitude")
    lat2 = F.radians("dropoff_latitude")
    lat_term = F.sin((lat2 - lat1) / 2)
    lon_term = F.sin(
        F.radians(F.col("dropoff_longitude") - F.col("pickup_longitude")) / 2
    )
    haversine = lat_term * lat_term + F.cos(lat1) * F.cos(lat2) * lon_term * lon_term
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * EARTH_RADIUS_METRES)


def unit_vector(latitude: Column | str, longitude: Column | str) -> list[Column]:
    """Convert a point to x, y and z on the unit sphere, so distance checks need no trigonometry."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return [
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    ]


def unit_chord(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(metres / EARTH_RADIUS_METRES / 2)


def within_metres(left_cols: list[str], right_cols: list[str], metres: float) -> Column:
    """Check whether two points, given as unit vector columns, are at most `metres` apart."""
    chord = unit_chord(metres)
    dx, dy, dz = (
        F.col(a) - F.col(b) for a, b in zip(left_cols, right_cols, strict=True)
    )
    return dx * dx + dy * dy + dz * dz <= chord * chord


def max_latitude_delta(metres: float) -> float:
    """Return the maximum latitude difference, in degrees, between two points `metres` apart."""
    return math.degrees(metres / EARTH_RADIUS_METRES)


def max_longitude_delta(latitude: Column | str, metres: float) -> Column:
    """Return the maximum longitude difference, in degrees, within `metres` of a point."""
    sine = F.lit(math.sin(metres / EARTH_RADIUS_METRES)) / F.cos(F.radians(latitude))
    return F.degrees(F.asin(F.least(sine, F.lit(1.0))))
