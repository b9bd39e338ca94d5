"""Great-circle distance and a grid self-join for pairs of nearby points."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere of the given radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def pairs_within(points: DataFrame, distance_m: float, radius: float = EARTH_RADIUS_M) -> DataFrame:
    """Pairs (a, b), a < b, of distinct points at most `distance_m` apart.

    `points` has `latitude` and `longitude`, one row per point. Points are
    binned into grid cells at least `distance_m` wide (the longitude width
    is set by the largest |latitude| present, capped at 89 degrees), and
    each point is matched only against the points of its own and the eight
    neighbouring cells, then filtered by exact distance. The work therefore
    grows with local density, not with the square of all points.
    Returns (a_lat, a_lon, b_lat, b_lon).
    """
    cell_lat = math.degrees(distance_m / radius)
    widest = points.agg(F.least(F.max(F.abs("latitude")), F.lit(89.0))).scalar()
    cell_lon = F.lit(cell_lat) / F.cos(F.radians(widest))
    binned = points.select(
        "latitude",
        "longitude",
        F.floor(F.col("latitude") / F.lit(cell_lat)).alias("_cy"),
        F.floor(F.col("longitude") / cell_lon).alias("_cx"),
    )
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    probes = (
        binned.select(
            F.col("latitude").alias("a_lat"),
            F.col("longitude").alias("a_lon"),
            "_cy",
            "_cx",
            F.explode(offsets).alias("_dy"),
        )
        .select("a_lat", "a_lon", "_cy", "_cx", "_dy", F.explode(offsets).alias("_dx"))
        .select(
            "a_lat", "a_lon", (F.col("_cy") + F.col("_dy")).alias("_cy"), (F.col("_cx") + F.col("_dx")).alias("_cx")
        )
    )
    targets = binned.select(
        F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"), "_cy", "_cx"
    )
    a = F.struct("a_lat", "a_lon")
    b = F.struct("b_lat", "b_lon")
    return (
        probes.join(targets, ["_cy", "_cx"])
        .where(a < b)
        .where(haversine_m(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon"), radius) <= distance_m)
        .select("a_lat", "a_lon", "b_lat", "b_lon")
    )
