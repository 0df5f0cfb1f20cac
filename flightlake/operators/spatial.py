"""Spatial join by great-circle distance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, isnotnull, sequence

from flightlake.functions.geo import cartesian_km, great_circle_km

_AXES = ("x", "y", "z")


def find_neighbours_within(points: DataFrame, radius_km: float) -> DataFrame:
    """Return ``(code, neighbour, distance_km)`` for pairs of ``(code, position)`` points at most ``radius_km`` apart.

    Points are bucketed into a 3D grid with cells as wide as the radius, and compared only with those in the same or
    adjacent cells. Unlike a latitude/longitude grid, this needs no special case for the poles or the date line.
    """
    cells = {
        axis: floor(km / radius_km) for axis, km in zip(_AXES, cartesian_km("position"))
    }
    bucketed = points.filter(isnotnull("position")).withColumns(cells)
    probes = bucketed
    for axis in _AXES:
        probes = probes.withColumn(
            axis, explode(sequence(col(axis) - 1, col(axis) + 1))
        )
    candidates = bucketed.withColumnsRenamed(
        {"code": "neighbour", "position": "neighbour_position"}
    )
    return (
        probes.join(candidates, list(_AXES))
        .select(
            "code",
            "neighbour",
            great_circle_km("position", "neighbour_position").alias("distance_km"),
        )
        .filter((col("code") != col("neighbour")) & (col("distance_km") <= radius_km))
    )
