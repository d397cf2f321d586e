"""Spatial join of points with polygons through a grid index.

Every polygon is cut into the cells of a regular grid. A cell lists, ring by ring, the edges that a
ray to the east can cross from inside it, so a point meets only the few edges of its own cell: the
join is an equality of cells, whatever the number of points or polygons. A point is inside a ring
if the ray crosses its edges an odd number of times, and inside a polygon if it is inside the first
ring and none of the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_DEGREES = 0.1


def cell_number(value: Column, cell: float) -> Column:
    return F.floor(value / F.lit(cell)).cast("int")


def ring_edges(areas: DataFrame) -> DataFrame:
    """The edges of every ring of ``area`` and ``coordinates`` (polygons, rings, points), without
    level ones, which no ray to the east crosses."""
    rings = (areas.select("area", F.posexplode("coordinates").alias("polygon", "rings"))
             .select("area", "polygon", F.posexplode("rings").alias("ring", "points")))
    following = F.slice("points", F.lit(2), F.greatest(F.size("points") - 1, F.lit(0)))
    edge = F.struct(F.col("e.points")[0].alias("x1"), F.col("e.points")[1].alias("y1"),
                    F.col("e.next")[0].alias("x2"), F.col("e.next")[1].alias("y2"))
    west = F.array_min(F.transform("points", lambda p: p[0]))
    return (rings.select("area", "polygon", "ring", west.alias("west"), F.explode(F.arrays_zip("points", following.alias("next"))).alias("e"))
            .where("e.next is not null").select("area", "polygon", "ring", "west", edge.alias("edge")).where("edge.y1 <> edge.y2"))


def grid_index(areas: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """One row per grid cell (``row``, ``column``) and area: its polygons there, as lists of rings
    with the edges that a ray to the east can meet."""
    low, high = F.least("edge.y1", "edge.y2"), F.greatest("edge.y1", "edge.y2")
    rows = F.sequence(cell_number(low, cell), cell_number(high, cell))
    columns = F.sequence(cell_number(F.col("west"), cell), cell_number(F.greatest("edge.x1", "edge.x2"), cell))
    place = ["row", "column", "area"]
    return (ring_edges(areas).withColumn("row", F.explode(rows)).withColumn("column", F.explode(columns))
            .groupBy(*place, "polygon", "ring").agg(F.collect_list("edge").alias("edges"))
            .groupBy(*place, "polygon").agg(F.collect_list(F.struct("ring", "edges")).alias("rings"))
            .groupBy(*place).agg(F.collect_list("rings").alias("polygons")))


def inside(x: Column, y: Column, polygons: Column) -> Column:
    """Whether a point is inside one of the ``polygons`` of its cell."""

    def crossed(e: Column) -> Column:
        return ((e.y1 > y) != (e.y2 > y)) & (x < e.x1 + (y - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1))

    def odd(ring: Column) -> Column:
        return F.size(F.filter(ring.edges, crossed)) % 2 == 1

    def within(rings: Column) -> Column:
        return F.exists(rings, lambda r: (r.ring == 0) & odd(r)) & ~F.exists(rings, lambda r: (r.ring > 0) & odd(r))

    return F.exists(polygons, within)


def points_in_areas(points: DataFrame, areas: DataFrame, cell: float = CELL_DEGREES) -> DataFrame:
    """The rows of ``points`` (``x``, ``y`` and others) with each ``area`` that they lie in.
    ``areas`` has ``area`` and ``coordinates``. Points without a coordinate lie nowhere."""
    placed = points.withColumn("row", cell_number(F.col("y"), cell)).withColumn("column", cell_number(F.col("x"), cell))
    return (placed.join(grid_index(areas, cell), ["row", "column"])
            .where(inside(F.col("x"), F.col("y"), F.col("polygons"))).drop("row", "column", "polygons"))
