"""Coordinate and distance calculations on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates(
    lat_col: str = "latitude", lon_col: str = "longitude"
) -> Column:
    """Return true where latitude and longitude are both within their valid ranges."""
    return F.col(lat_col).between(-90, 90) & F.col(lon_col).between(-180, 180)


def great_circle_m(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the haversine distance in metres between two points given in degrees."""
    haversine = (
        f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a}))"
        f" * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    )
    return F.expr(f"{2 * EARTH_RADIUS_M}D * asin(sqrt(least({haversine}, 1D)))")


def to_cartesian(
    lat_col: str = "latitude", lon_col: str = "longitude"
) -> dict[str, Column]:
    """Convert to Earth-centred `x`, `y`, `z` in metres, avoiding antimeridian and pole issues."""
    lat = f"radians({lat_col})"
    lon = f"radians({lon_col})"
    return {
        "x": F.expr(f"{EARTH_RADIUS_M}D * cos({lat}) * cos({lon})"),
        "y": F.expr(f"{EARTH_RADIUS_M}D * cos({lat}) * sin({lon})"),
        "z": F.expr(f"{EARTH_RADIUS_M}D * sin({lat})"),
    }


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)
