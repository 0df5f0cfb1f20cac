"""Geospatial functions on a spherical Earth model. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, struct, when

from flightlake.functions import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0


def position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Build a ``(lat, lon)`` struct, or return null if either coordinate is null."""
    lat = as_column(latitude)
    lon = as_column(longitude)
    return when(
        lat.isNotNull() & lon.isNotNull(), struct(lat.alias("lat"), lon.alias("lon"))
    )


def _to_radians(point: ColumnOrName) -> tuple[Column, Column]:
    point = as_column(point)
    return radians(point["lat"]), radians(point["lon"])


def great_circle_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the haversine distance between two positions, or null if either is null."""
    (lat_a, lon_a), (lat_b, lon_b) = _to_radians(start), _to_radians(end)
    sin_half_dlat = sin((lat_b - lat_a) / 2)
    sin_half_dlon = sin((lon_b - lon_a) / 2)
    haversine = F.abs(
        sin_half_dlat * sin_half_dlat
        + cos(lat_a) * cos(lat_b) * (sin_half_dlon * sin_half_dlon)
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def cartesian_km(point: ColumnOrName) -> list[Column]:
    """Convert a position to Earth-centred Cartesian x, y and z coordinates."""
    lat, lon = _to_radians(point)
    return [
        EARTH_RADIUS_KM * axis
        for axis in (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    ]
