"""Point-in-polygon lookup of time zones.

Polygons are rows of ``(polygon_id, timezone, rings)`` where ``rings`` is an
array of closed rings of ``(lon, lat)`` points; the first ring is the outline
and later rings are holes.  A point is inside when a ray from it crosses the
edges of all rings together an odd number of times (the even-odd rule), so
holes are outside.

The lookup is an equi-join on grid cells: each polygon is listed once per
cell its bounding box touches, each point in its own cell, and only the
polygons sharing a point's cell are tested, first by bounding box and then by
ray casting over the polygon's edge array with built-in array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightspark.session import with_known_size

DEFAULT_CELL_DEGREES = 5.0


def polygon_edges(rings: Column) -> Column:
    """ARRAY of ``(a, b)`` point pairs: the edges of all rings together."""
    def ring_edges(ring: Column) -> Column:
        n = F.size(ring)
        return F.transform(
            F.sequence(F.lit(0), n - 1),
            lambda i: F.struct(F.get(ring, i).alias("a"), F.get(ring, (i + 1) % n).alias("b")),
        )

    return F.flatten(F.transform(F.filter(rings, lambda r: F.size(r) > 0), ring_edges))


def crossings(edges: Column, x: Column, y: Column) -> Column:
    """How many edges a ray from ``(x, y)`` towards increasing x crosses."""
    def crosses(e: Column) -> Column:
        ax, ay, bx, by = e["a"]["lon"], e["a"]["lat"], e["b"]["lon"], e["b"]["lat"]
        straddles = (ay > y) != (by > y)
        return F.when(straddles, x < (bx - ax) * (y - ay) / (by - ay) + ax).otherwise(F.lit(False))

    return F.size(F.filter(edges, crosses))


def prepare_polygons(polygons: DataFrame) -> DataFrame:
    """Polygons with their edge array and the bounding box of their outline."""
    outline = F.get(F.col("rings"), 0)
    return polygons.select(
        "polygon_id",
        "timezone",
        polygon_edges(F.col("rings")).alias("edges"),
        F.array_min(F.transform(outline, lambda p: p["lon"])).alias("min_lon"),
        F.array_max(F.transform(outline, lambda p: p["lon"])).alias("max_lon"),
        F.array_min(F.transform(outline, lambda p: p["lat"])).alias("min_lat"),
        F.array_max(F.transform(outline, lambda p: p["lat"])).alias("max_lat"),
    ).filter(F.col("min_lon").isNotNull())


def _cell(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell)).cast("long")


def zone_of_points(
    points: DataFrame,
    polygons: DataFrame,
    key: str,
    lon: str = "longitude",
    lat: str = "latitude",
    cell: float = DEFAULT_CELL_DEGREES,
) -> DataFrame:
    """``(key, timezone)`` for every point; NULL where no polygon contains it.

    ``points`` must be unique by ``key``.  When several polygons contain a
    point, the smallest ``polygon_id`` wins.  Points exactly on an edge may go
    either way.
    """
    shapes = prepare_polygons(polygons)
    cells = shapes.select(
        "polygon_id",
        F.explode(F.sequence(_cell(F.col("min_lon"), cell), _cell(F.col("max_lon"), cell))).alias("cx"),
        F.sequence(_cell(F.col("min_lat"), cell), _cell(F.col("max_lat"), cell)).alias("cys"),
    ).select("polygon_id", "cx", F.explode("cys").alias("cy"))

    located = points.select(
        F.col(key).alias("_key"),
        F.col(lon).alias("_x"),
        F.col(lat).alias("_y"),
    ).filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    located = located.withColumn("cx", _cell(F.col("_x"), cell)).withColumn("cy", _cell(F.col("_y"), cell))

    candidates = located.join(with_known_size(cells), ["cx", "cy"])
    tested = candidates.join(with_known_size(shapes), "polygon_id").filter(
        (F.col("_x") >= F.col("min_lon"))
        & (F.col("_x") <= F.col("max_lon"))
        & (F.col("_y") >= F.col("min_lat"))
        & (F.col("_y") <= F.col("max_lat"))
        & (crossings(F.col("edges"), F.col("_x"), F.col("_y")) % 2 == 1)
    )
    winners = tested.groupBy("_key").agg(
        F.min_by(F.col("timezone"), F.col("polygon_id")).alias("timezone")
    )
    return (
        points.select(F.col(key).alias("_key"))
        .join(winners, "_key", "left")
        .select(F.col("_key").alias(key), "timezone")
    )
