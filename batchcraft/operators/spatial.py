"""Nearest neighbors on the globe by a grid in space.

Positions become points on the unit sphere, and cubes of space are the grid's cells. Unlike
a grid of degrees, it has no seam at the 180th meridian and no narrow cells at the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchcraft.operators.ranking import top_k_per_group
from batchcraft.session import shared_dir

EARTH_RADIUS_KM = 6371.0
WIDEN = 4  # how much wider the cells of the next round are


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two positions in degrees, rounded to meters."""
    half_lat, half_lon = F.radians(lat_b - lat_a) / 2, F.radians(lon_b - lon_a) / 2
    h = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(half_lon), 2)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(h))), 3)


def _cell(axis: str, width: float) -> Column:
    return F.floor(F.col(axis) / width)


def nearest_neighbors(points: DataFrame, id_col: str, lat: str, lon: str, k: int) -> DataFrame:
    """(id, rank, neighbor_id, distance_km): the k nearest other points, ties by neighbor_id.

    Points without an id or a position on the globe are ignored; ids must be unique. A point is
    compared with those in its own and the surrounding cells. Its neighbors are certain once k of
    them are nearer than a cell is wide. The others go on to the next round with wider cells,
    until the cells hold the whole globe, so the number of rounds grows with the logarithm of
    the number of points. Of many points at one place only the first k + 1 can be neighbors.
    """
    shared_dir(points.sparkSession)
    on_globe = F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180) & F.col(id_col).isNotNull()
    located = points.filter(on_globe).select(
        F.col(id_col).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon"),
        (F.cos(F.radians(lat)) * F.cos(F.radians(lon))).alias("x"),
        (F.cos(F.radians(lat)) * F.sin(F.radians(lon))).alias("y"),
        F.sin(F.radians(lat)).alias("z"),
    ).checkpoint()
    candidates = top_k_per_group(located, ["lat", "lon"], [F.col("id")], k + 1).select(
        F.col("id").alias("neighbor_id"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), "x", "y", "z"
    ).checkpoint()
    width = math.sqrt(k / max(located.count(), 1)) / WIDEN
    left, found = located, None
    while True:
        width = min(width, 2.0)  # no two points of the unit sphere are further apart
        cells = left
        for axis in "xyz":
            cells = cells.withColumn(f"_{axis}", F.explode(F.sequence(_cell(axis, width) - 1, _cell(axis, width) + 1)))
        targets = candidates.select("neighbor_id", "to_lat", "to_lon", *[_cell(axis, width).alias(f"_{axis}") for axis in "xyz"])
        near = cells.join(targets, ["_x", "_y", "_z"]).filter(F.col("id") != F.col("neighbor_id")).select(
            "id", "neighbor_id", distance_km(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon")).alias("distance_km")
        )
        best = top_k_per_group(near, ["id"], [F.col("distance_km"), F.col("neighbor_id")], k).checkpoint()
        if width < 2.0:
            # A meter less than the cell's width, because distances are rounded.
            reach = 2 * EARTH_RADIUS_KM * math.asin(width / 2) - 0.001
            sure = best.filter((F.col("rank") == k) & (F.col("distance_km") < reach)).select("id")
            left = left.join(sure, "id", "left_anti").checkpoint()
            best = best.join(sure, "id", "left_semi")
        found = best if found is None else found.unionByName(best)
        if width == 2.0 or left.isEmpty():
            return found.select("id", "rank", "neighbor_id", "distance_km")
        width *= WIDEN
