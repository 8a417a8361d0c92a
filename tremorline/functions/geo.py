"""Geospatial expressions over the `latitude` and `longitude` columns, assuming a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, floor, ln, radians, sin, sqrt, tan

from tremorline.functions.numbers import clamp

EARTH_RADIUS_KM = 6371.0

AXES = ("x", "y", "z")

CELLS_PER_DEGREE = 4

# Maximum latitude of the Web Mercator projection.
MERCATOR_LIMIT = 85.05


def has_valid_coordinates() -> Column:
    """Check whether both coordinates are in range. NaN is out of range; nulls propagate."""
    return col("latitude").between(-90.0, 90.0) & col("longitude").between(
        -180.0, 180.0
    )


def map_cell() -> list[Column]:
    """Return `cell_x` and `cell_y` of the row's quarter-degree cell. Assumes valid coordinates."""
    return [
        floor(col("longitude") * CELLS_PER_DEGREE).cast("int").alias("cell_x"),
        floor(col("latitude") * CELLS_PER_DEGREE).cast("int").alias("cell_y"),
    ]


def map_tile(zoom: int) -> list[Column]:
    """Return `tile_x` and `tile_y` of the row's Web Mercator tile. Assumes valid coordinates."""
    tiles_per_axis = 2**zoom
    lat_rad = radians(clamp("latitude", -MERCATOR_LIMIT, MERCATOR_LIMIT))
    x = tiles_per_axis * (col("longitude") + 180) / 360
    y = tiles_per_axis * (1 - ln(tan(lat_rad) + 1 / cos(lat_rad)) / math.pi) / 2
    return [
        clamp(floor(x), 0, tiles_per_axis - 1).cast("int").alias("tile_x"),
        clamp(floor(y), 0, tiles_per_axis - 1).cast("int").alias("tile_y"),
    ]


def cartesian_position() -> dict[str, Column]:
    """Return geocentric `x`, `y` and `z` in km, avoiding edge cases at the antimeridian and poles."""
    lat_rad = radians("latitude")
    lon_rad = radians("longitude")
    return {
        "x": EARTH_RADIUS_KM * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_KM * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_KM * sin(lat_rad),
    }


def chord_km(great_circle_km: Column) -> Column:
    """Convert a great-circle distance to its chord length in km."""
    return 2 * EARTH_RADIUS_KM * sin(great_circle_km / (2 * EARTH_RADIUS_KM))


def distance_km_to(latitude: Column, longitude: Column) -> Column:
    """Return the great-circle distance from the row's coordinates, using the haversine formula."""
    sin_half_dlat = sin(radians(col("latitude") - latitude) / 2)
    sin_half_dlon = sin(radians(col("longitude") - longitude) / 2)
    cos_lat_product = cos(radians("latitude")) * cos(radians(latitude))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamp(haversine, 0.0, 1.0)))
