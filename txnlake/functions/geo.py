"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: Column, long: Column) -> Column:
    """Check whether both coordinates are in range. Feeds use sentinel values such as 999 for unknown locations."""
    return lat.between(-90, 90) & long.between(-180, 180)


def distance_km(lat_a: Column, long_a: Column, lat_b: Column, long_b: Column) -> Column:
    """Return the great-circle distance using the haversine formula, or null if any coordinate is invalid."""
    lat_term = sin(radians(lat_b - lat_a) / 2) ** 2
    long_term = (
        cos(radians(lat_a))
        * cos(radians(lat_b))
        * sin(radians(long_b - long_a) / 2) ** 2
    )
    central_angle = 2 * asin(sqrt(least(lat_term + long_term, lit(1.0))))
    return when(
        is_valid_coordinate(lat_a, long_a) & is_valid_coordinate(lat_b, long_b),
        EARTH_RADIUS_KM * central_angle,
    )


def km_from_home() -> Column:
    """Return the distance in km between the merchant location and the cardholder's home."""
    return distance_km(col("lat"), col("long"), col("merch_lat"), col("merch_long"))
