"""Coordinates held in a GeoJSON point text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coordinates stay text until they are cast, so that each is rounded once and one too large fails the cast.
_POINT_SCHEMA = "coordinates array<string>"
_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def point_coordinates(point: Column | str) -> Column:
    """The point's coordinate array as text, NULL for a NULL or '{}' point."""
    p = F.col(point) if isinstance(point, str) else point
    return F.from_json(p, _POINT_SCHEMA).getField("coordinates")


def _number(coords: Column, place: int) -> Column:
    text = F.get(coords, place)
    return F.when(text.rlike(_NUMBER), text)


def latitude(coords: Column) -> Column:
    """Element 1, rounded to 8 decimals; NULL when missing. Out-of-range values fail."""
    return _number(coords, 1).cast("decimal(10,8)")


def longitude(coords: Column) -> Column:
    """Element 0, rounded to 8 decimals; NULL when missing. Out-of-range values fail."""
    return _number(coords, 0).cast("decimal(11,8)")
