"""Distances on a spherical Earth. A *position* is a struct of longitude and latitude in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000


def great_circle_metres(a: Column, b: Column) -> Column:
    """Return the haversine distance in metres between two positions."""
    sin_half_dlat = F.sin(F.radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_cartesian(position: Column) -> Column:
    """Convert a position to a struct of Earth-centred x, y and z coordinates in metres.

    A grid over these coordinates has no discontinuity at the poles or the antimeridian.
    """
    longitude = F.radians(position["longitude"])
    latitude = F.radians(position["latitude"])
    return F.struct(
        (EARTH_RADIUS_METRES * F.cos(latitude) * F.cos(longitude)).alias("x"),
        (EARTH_RADIUS_METRES * F.cos(latitude) * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS_METRES * F.sin(latitude)).alias("z"),
    )


def chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line chord length."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))
