"""Coordinates and distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    greatest,
    least,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_KM = 6371.0


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null in a coordinate column."""
    return nanvl(col_name, lit(None))


def haversine_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Return the haversine distance in km between two positions given in degrees."""
    lat_term = sin((radians(other_lat) - radians(lat)) / 2)
    lon_term = sin((radians(other_lon) - radians(lon)) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat)) * cos(radians(other_lat)) * lon_term * lon_term
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(greatest(lit(0.0), least(lit(1.0), haversine))))
    )


def unit_vector(lat: str, lon: str) -> dict[str, Column]:
    """Convert a position to `x`, `y` and `z` on the unit sphere, avoiding edge cases at the poles and antimeridian."""
    cos_lat = cos(radians(lat))
    return {
        "x": cos_lat * cos(radians(lon)),
        "y": cos_lat * sin(radians(lon)),
        "z": sin(radians(lat)),
    }


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
