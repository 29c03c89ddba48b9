"""Point-in-polygon join on plain coordinates, without a geometry library.

Polygons arrive as GeoJSON text.  Matching a point to the features that
contain it is one equi-join followed by an exact test:

1. Every polygon edge is assigned to the horizontal bands (grid rows) its
   y-range touches.  A ray cast from a point towards +x can only meet edges
   of the point's own band.
2. A *cell index* has one row per grid cell covered by a feature's
   bounding boxes, carrying that band's edges whose right end is not left
   of the cell -- the only edges a ray starting inside the cell can reach.
   A point falls in exactly one cell, so finding its candidate features and
   their edges is an equi-join on (cell_x, cell_y).
3. The exact test folds native higher-order functions over that short edge
   array: the point is contained when it lies on an edge, or when the ray
   crosses an odd number of edges.  Crossings are counted over every ring of
   every part, so holes and detached parts need no special case, and the
   sign of a cross product decides a crossing, so nothing divides by zero.

The cell index depends only on the polygons, never on the points, so its
size is bounded by the boundary data; Spark's size estimate or adaptive
execution decides whether to broadcast it (then the points are never
shuffled).  Otherwise both sides are hash-partitioned by cell and adaptive
skew handling splits hot cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MULTIPOLYGON = "array<array<array<array<double>>>>"


def geometry_parts(geometry: Column) -> Column:
    """GeoJSON Polygon or MultiPolygon text as parts -> rings -> [lon, lat] pairs."""
    kind = F.get_json_object(geometry, "$.type")
    coords = F.get_json_object(geometry, "$.coordinates")
    as_multi = F.when(kind == "Polygon", F.concat(F.lit("["), coords, F.lit("]"))).when(
        kind == "MultiPolygon", coords
    )
    return F.from_json(as_multi, MULTIPOLYGON)


def parse_boundaries(features: DataFrame, geometry_col: str = "geometry") -> DataFrame:
    """Features with a ``parts`` column (array of parts, each an array of rings)."""
    return features.withColumn("parts", geometry_parts(F.col(geometry_col)))


def rings(features: DataFrame, ids: Sequence[str]) -> DataFrame:
    """One row per feature, part and ring, with vertex count and bounding box."""
    parts = parse_boundaries(features).select(*ids, F.posexplode("parts").alias("part_no", "rings"))
    r = parts.select(*ids, "part_no", F.posexplode("rings").alias("ring_no", "ring"))
    xs = F.transform("ring", lambda p: p[0])
    ys = F.transform("ring", lambda p: p[1])
    return r.select(
        *ids, F.col("part_no").cast("int"), F.col("ring_no").cast("int"),
        F.size("ring").cast("int").alias("n_vertices"),
        F.array_min(xs).alias("min_lon"), F.array_min(ys).alias("min_lat"),
        F.array_max(xs).alias("max_lon"), F.array_max(ys).alias("max_lat"),
        "ring",
    )


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def build_polygon_index(features: DataFrame, fid: str, cell_size: float = 0.05) -> tuple[DataFrame, DataFrame]:
    """The cell index ``(cell_x, cell_y, fid)`` and edge bands ``(fid, band, parts)``, an array of edges for each part."""
    rg = rings(features, [fid])
    exterior = rg.where(F.col("ring_no") == 0)
    cells = exterior.select(
        fid,
        F.explode(F.sequence(_cell(F.col("min_lon"), cell_size), _cell(F.col("max_lon"), cell_size))).alias("cell_x"),
        F.sequence(_cell(F.col("min_lat"), cell_size), _cell(F.col("max_lat"), cell_size)).alias("__ys"),
    ).select(fid, "cell_x", F.explode("__ys").alias("cell_y")).distinct()
    edges = rg.where(F.size("ring") >= 2).select(
        fid, "part_no",
        F.explode(
            F.transform(
                F.sequence(F.lit(0), F.size("ring") - 2),
                lambda k: F.struct(
                    F.col("ring")[k][0].alias("x1"), F.col("ring")[k][1].alias("y1"),
                    F.col("ring")[k + 1][0].alias("x2"), F.col("ring")[k + 1][1].alias("y2"),
                ),
            )
        ).alias("e"),
    )
    lo = _cell(F.least(F.col("e.y1"), F.col("e.y2")), cell_size)
    hi = _cell(F.greatest(F.col("e.y1"), F.col("e.y2")), cell_size)
    banded = edges.select(fid, "part_no", "e", F.explode(F.sequence(lo, hi)).alias("band"))
    by_part = banded.groupBy(fid, "part_no", "band").agg(F.collect_list("e").alias("edges"))
    bands = by_part.groupBy(fid, "band").agg(F.collect_list("edges").alias("parts"))
    return cells, bands


def contains(edges: Column, x: Column, y: Column) -> Column:
    """True when (x, y) lies on an edge or inside by the even-odd ray rule."""

    def cross(e):
        return (e["x2"] - e["x1"]) * (y - e["y1"]) - (x - e["x1"]) * (e["y2"] - e["y1"])

    def step(acc, e):
        c = cross(e)
        on = (
            (c == 0)
            & (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
            & (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"]))
        )
        flip = ((e["y1"] <= y) & (e["y2"] > y) & (c > 0)) | ((e["y2"] <= y) & (e["y1"] > y) & (c < 0))
        return F.when(on, F.lit(2)).when(acc == 2, acc).when(flip, F.lit(1) - acc).otherwise(acc)

    # One pass over the edges: 0 outside, 1 inside, 2 on an edge (final).
    state = F.aggregate(edges, F.lit(0), step)
    return state > 0


def build_cell_index(features: DataFrame, fid: str, cell_size: float = 0.05) -> DataFrame:
    """One row per (cell_x, cell_y, feature): the edges a ray from inside the cell can meet.

    A ray cast towards +x from a point in the cell only meets edges of the
    cell's band whose right end is not left of the cell, so each cell keeps
    just those.
    """
    cells, bands = build_polygon_index(features, fid, cell_size)
    joined = cells.join(bands, (cells[fid] == bands[fid]) & (cells["cell_y"] == bands["band"])).select(
        cells[fid].alias(fid), "cell_x", "cell_y", "parts"
    )
    left = F.col("cell_x").cast("double") * F.lit(cell_size)
    near = lambda e: F.greatest(e["x1"], e["x2"]) >= left - F.lit(cell_size * 1e-9)
    return joined.select(fid, "cell_x", "cell_y", F.transform("parts", lambda part: F.filter(part, near)).alias("parts"))


def points_in_polygons(
    points: DataFrame, x_col: str, y_col: str, features: DataFrame, fid: str,
    feature_columns: Sequence[str] = (), cell_size: float = 0.05,
) -> DataFrame:
    """Every (point row, containing feature) pair; points in no feature drop out.

    A point in several overlapping parts of a feature matches it once.
    Points with a NULL coordinate never match.  A point on an edge shared by
    two features matches both.  ``feature_columns`` are copied from the
    feature onto each match.  The points are never shuffled when the cell
    index is broadcast; otherwise both sides are hash-partitioned by cell.
    """
    index = build_cell_index(features.select(fid, "geometry"), fid, cell_size)
    if feature_columns:
        index = index.join(features.select(fid, *feature_columns), fid)
    x, y = F.col(x_col), F.col(y_col)
    located = points.where(x.isNotNull() & y.isNotNull()).withColumn(
        "__cx", _cell(x, cell_size)
    ).withColumn("__cy", _cell(y, cell_size))
    cand = located.join(
        index.withColumnRenamed("cell_x", "__cx").withColumnRenamed("cell_y", "__cy"), ["__cx", "__cy"]
    )
    return cand.where(F.exists("parts", lambda part: contains(part, x, y))).drop("parts", "__cx", "__cy")
