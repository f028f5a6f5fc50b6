"""Geospatial helpers for coordinate validation, grid cells and distances."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
)

EARTH_RADIUS_METRES = 6_371_000.0


def is_valid_coordinate_pair(latitude: Column, longitude: Column) -> Column:
    """Return whether the coordinates are in range and not the placeholder (0, 0); false if either is null."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return coalesce(in_range & ((latitude != 0) | (longitude != 0)), lit(False))


def has_valid_coordinates() -> Column:
    """Return whether the row's ``latitude`` and ``longitude`` are valid."""
    return is_valid_coordinate_pair(col("latitude"), col("longitude"))


def grid_cell_columns(cells_per_degree: Column | int) -> list[Column]:
    """Return the ``cell_y`` and ``cell_x`` grid indices of the row's coordinates at the given resolution."""
    return [
        floor(col("latitude") * cells_per_degree).cast("int").alias("cell_y"),
        floor(col("longitude") * cells_per_degree).cast("int").alias("cell_x"),
    ]


def cartesian_coordinates() -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in metres, which avoid edge cases at the poles and antimeridian."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    return {
        "x": cos(latitude) * cos(longitude) * EARTH_RADIUS_METRES,
        "y": cos(latitude) * sin(longitude) * EARTH_RADIUS_METRES,
        "z": sin(latitude) * EARTH_RADIUS_METRES,
    }


def great_circle_distance_metres(latitude: Column, longitude: Column) -> Column:
    """Compute the haversine distance from the row's coordinates to the given point."""
    delta_lat = radians(col("latitude") - latitude)
    delta_lon = radians(col("longitude") - longitude)
    haversine = (
        sin(delta_lat / 2) ** 2
        + cos(radians("latitude")) * cos(radians(latitude)) * sin(delta_lon / 2) ** 2
    )
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(least(haversine, lit(1.0))))


def arc_to_chord_metres(arc_metres: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance between the same points."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))


VALID_COORDINATES_SQL = (
    "coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    " AND (latitude <> 0 OR longitude <> 0), false)"
)
