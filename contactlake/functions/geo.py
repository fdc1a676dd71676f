"""Geospatial expressions for coordinates in degrees, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, long: Column) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return lat.between(-90, 90) & long.between(-180, 180)


def distance_km(lat_a: Column, long_a: Column, lat_b: Column, long_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula. Identical coordinates give exactly 0."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlong = sin(radians(long_b - long_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlong * sin_half_dlong
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_unit_vector(lat: Column, long: Column) -> dict[str, Column]:
    """Convert coordinates to a Cartesian unit vector, keyed by axis.

    Euclidean distance between these vectors ranks pairs in the same order as great-circle distance.
    """
    lat_rad = radians(lat)
    long_rad = radians(long)
    return {
        "x": cos(lat_rad) * cos(long_rad),
        "y": cos(lat_rad) * sin(long_rad),
        "z": sin(lat_rad),
    }
