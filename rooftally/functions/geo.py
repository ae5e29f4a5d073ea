"""Coordinates and distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def has_valid_coordinates() -> Column:
    """Check that ``geo_lat`` and ``geo_long`` are in range and not the placeholder (0, 0)."""
    latitude = F.col("geo_lat")
    longitude = F.col("geo_long")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def great_circle_m(lat_a: str, long_a: str, lat_b: str, long_b: str) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    sin_lat = F.sin(F.radians(F.col(lat_b) - F.col(lat_a)) / 2)
    sin_long = F.sin(F.radians(F.col(long_b) - F.col(long_a)) / 2)
    haversine = (
        sin_lat * sin_lat
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_long * sin_long
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_m(latitude: str, longitude: str) -> list[Column]:
    """Convert latitude and longitude to Earth-centred x, y and z coordinates in metres."""
    axis_distance = EARTH_RADIUS_M * F.cos(F.radians(latitude))
    return [
        axis_distance * F.cos(F.radians(longitude)),
        axis_distance * F.sin(F.radians(longitude)),
        EARTH_RADIUS_M * F.sin(F.radians(latitude)),
    ]
