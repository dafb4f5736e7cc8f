"""Coordinate validation and distance calculations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from senseweave.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_METRES = 6_371_000.0


def has_valid_coordinates(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check that coordinates are in range and not (0, 0), which indicates no GPS fix."""
    latitude = as_column(latitude)
    longitude = as_column(longitude)
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def haversine_metres(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the haversine distance in metres between two ``latitude``/``longitude`` structs."""
    start, end = as_column(start), as_column(end)

    def haversine(field: str) -> Column:
        return F.pow(F.sin(F.radians(end[field] - start[field]) / 2), 2)

    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    clamped = F.when(half_chord > 1, 1.0).otherwise(half_chord)
    return 2 * EARTH_RADIUS_METRES * F.asin(clamped)
