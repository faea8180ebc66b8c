"""Which points lie near which places: a spatial join that never compares a point with far places.

Positions on the sphere become cells of a cubic grid in space, so neither the
poles nor the date line need care.  A place is listed in every cell that its
surroundings reach into (eight at most); a point is in one cell and meets only
the places listed there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in metres."""
    a = F.pow(F.sin((F.radians(lat2) - F.radians(lat1)) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _in_space(latitude: Column, longitude: Column) -> list[Column]:
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.lit(EARTH_RADIUS_M) * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def near_places(points: DataFrame, places: DataFrame, radius_m: float, on: Sequence[str] = ()) -> DataFrame:
    """Each point with each place that lies at most ``radius_m`` from it and is equal in the columns ``on``.

    Both tables have ``latitude`` and ``longitude``.  Returns the columns of
    ``points``, the other columns of ``places`` and the place's position as
    ``place_latitude`` and ``place_longitude``.  Rows with a null position or
    a null in ``on`` are near nothing.
    """
    side, cells = 2.0 * radius_m, ["__x", "__y", "__z"]
    located = points.where("latitude is not null and longitude is not null").withColumns(
        {cell: F.floor(c / side) for cell, c in zip(cells, _in_space(F.col("latitude"), F.col("longitude")))})
    # A centimetre more, so that rounding never hides a place at the very edge.
    reach = F.lit(radius_m + 0.01)
    listed = places.where("latitude is not null and longitude is not null").withColumnsRenamed(
        {"latitude": "place_latitude", "longitude": "place_longitude"})
    for cell, c in zip(cells, _in_space(F.col("place_latitude"), F.col("place_longitude"))):
        listed = listed.withColumn(cell, F.explode(F.sequence(F.floor((c - reach) / side), F.floor((c + reach) / side))))
    distance = great_circle_m(F.col("latitude"), F.col("longitude"), F.col("place_latitude"), F.col("place_longitude"))
    return located.join(listed, [*on, *cells]).where(distance <= radius_m).drop(*cells)
