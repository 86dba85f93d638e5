"""Exact k-nearest neighbours by great-circle distance, searched from large cells to small ones.

The globe is divided into cells, and each cell into 4 x 4 smaller ones. A cell is summed up by how many
targets it holds and how far they lie from its centre, so the triangle inequality bounds their distance
from any point. Each query point starts with all of the largest cells, keeps only those that may still
hold one of its k nearest targets, and goes on with their parts. In the end it is compared with the targets
of a few cells some 300 m wide, in a dense city as well as on an island.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlytics.functions.geo import haversine_km

#: Largest cells: 45 degrees wide, 4 from pole to pole and 8 around the globe.
ROWS, COLUMNS, DEGREES = 4, 8, 45.0
#: How often cells are divided. The first levels have at most 32, 512 and 8,192 cells, so these are broadcast.
DIVISIONS, BROADCAST_LEVELS = 7, 3
#: Added to bounds, in kilometres, against rounding.
MARGIN_KM = 1e-6


def _cell(level: int):
    """Number of the cell that holds a target at a level, from its row and column of smallest cells."""
    shift = 2 * (DIVISIONS - level)
    return F.shiftleft(F.shiftright("_row", shift), 32).bitwiseOR(F.shiftright("_column", shift))


def _placed(targets: DataFrame, k: int) -> DataFrame:
    """Targets with their smallest cell; of those at one position only the k that rank first."""
    parts = 4**DIVISIONS
    index = lambda degrees, count: F.greatest(F.lit(0), F.least(
        F.lit(count * parts - 1), F.floor(degrees * parts / DEGREES))).cast("long")
    first = Window.partitionBy("_tlat", "_tlon").orderBy("target_id")
    return targets.select("target_id", F.col("lat").alias("_tlat"), F.col("lon").alias("_tlon")).withColumn(
        "_n", F.row_number().over(first)).where(F.col("_n") <= k).drop("_n").withColumns(
        {"_row": index(F.col("_tlat") + 90, ROWS), "_column": index(F.col("_tlon") + 180, COLUMNS)})


def _summed_up(placed: DataFrame, level: int) -> DataFrame:
    """Cells of a level that hold targets: the larger cell, the centre, the targets and their largest distance from it."""
    size = DEGREES / 4**level
    cell = _cell(level)
    lat = (F.shiftright(cell, 32) + 0.5) * size - 90
    lon = (cell.bitwiseAND(F.lit(0xFFFFFFFF)) + 0.5) * size - 180
    return placed.groupBy(_cell(level - 1 if level else 0).alias("_cell"), cell.alias("_part"), lat.alias("_clat"), lon.alias("_clon")).agg(
        F.count(F.lit(1)).alias("_held"), F.max(haversine_km(lat, lon, F.col("_tlat"), F.col("_tlon"))).alias("_radius"))


def nearest(points: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """points(point_id, lat, lon) x targets(target_id, lat, lon) -> the k nearest targets per point.

    Ranks are by distance, ties to the lower target id; with fewer than k targets all are returned.
    Returns point_id, rank, target_id, distance_km.
    """
    placed = _placed(targets, k)
    whole = F.array(*[F.lit((y << 32) | x) for y in range(ROWS) for x in range(COLUMNS)])
    near = points.select("point_id", F.col("lat").alias("_plat"), F.col("lon").alias("_plon"), F.explode(whole).alias("_cell"))
    each = Window.partitionBy("point_id")
    closest_first = each.orderBy("_most", "_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for level in range(DIVISIONS + 1):
        cells = _summed_up(placed, level)
        middle = haversine_km(F.col("_plat"), F.col("_plon"), F.col("_clat"), F.col("_clon"))
        near = near.join(F.broadcast(cells) if level < BROADCAST_LEVELS else cells, "_cell").select(
            "point_id", "_plat", "_plon", "_part", "_held", (middle - F.col("_radius")).alias("_least"), (middle + F.col("_radius")).alias("_most"))
        # The nearest cells that surely hold k targets bound the distance of the k-th.
        near = near.withColumn("_enough", F.when(F.sum("_held").over(closest_first) >= k, F.col("_most"))).withColumn(
            "_bound", F.min("_enough").over(each)).where(F.col("_bound").isNull() | (F.col("_least") <= F.col("_bound") + MARGIN_KM)).select(
            "point_id", "_plat", "_plon", F.col("_part").alias("_cell"))
    compared = near.join(placed.withColumn("_cell", _cell(DIVISIONS)), "_cell").select(
        "point_id", "target_id", haversine_km(F.col("_plat"), F.col("_plon"), F.col("_tlat"), F.col("_tlon")).alias("distance_km"))
    return compared.withColumn("rank", F.row_number().over(each.orderBy("distance_km", "target_id"))).where(
        F.col("rank") <= k).select("point_id", "rank", "target_id", "distance_km")
