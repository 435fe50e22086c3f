"""Point-in-polygon containment with a tile cover of every outline.

Each outline is covered with square tiles. Tiles that no edge touches lie wholly inside or
outside; only inner tiles and those on the border are kept. Points meet them in an
equi-join on the tile. A point in an inner tile is covered, with no look at the outline.

Points in border tiles are tested against edges. Every edge is listed under the latitude bands of
its own area that it touches, and a point-area pair meets only the edges in the point's
band: a horizontal ray from the point to the right can only cross those. Per (place, area,
part) the crossings are counted with a half-open latitude test; a point is covered when some
part has an odd count or the point lies on an edge (boundaries count as inside). A buffered
outline also accepts points within ``margin`` of an edge, so its edges are spread over the
tiles and bands within the margin too.

The sizes of tiles and bands follow from an area's vertex count, known from its own row: an
outline of n vertices has at most about n / 4 tiles, and 16 edges in a band. No join key is an area
alone, and no geometry is copied per point.

Tiles and edges come out of nested outlines, whose length the planner cannot know: it takes them for a
few bytes and would send all of them to every task. The joins therefore ask for a sorted merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDGES_PER_BAND = 16
BASE = 256.0  # degrees, height of a band and side of a tile at level 0
MAX_LEVEL = 40
#: Tile levels in use are multiples of this, so that points are looked up at few levels.
LEVEL_STEP = 2
#: Tiles across an outline at least. In fewer, most points near a simple outline would lie in border tiles.
TILES_ACROSS = 4
#: Share of a tile's side by which edges count as wider, so that rounding never makes a touched tile an inner one.
SLACK = 1e-6


def _level(size: Column) -> Column:
    """The coarsest level whose cells are no larger than ``size``."""
    return F.least(F.greatest(F.ceil(F.log2(F.lit(BASE) / size)), F.lit(0)), F.lit(MAX_LEVEL)).cast("int")


def _cell_size(level: Column) -> Column:
    return F.lit(BASE) / F.pow(F.lit(2.0), level)


def shaped(areas: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Areas that have an outline, with their margin, band height and tile size."""
    n = F.greatest(F.size(F.flatten(F.flatten("polygons"))), F.lit(1))
    width, height = F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")
    side = F.greatest(width, height, F.lit(1e-9)) * F.least(4 / F.sqrt(n), F.lit(1 / TILES_ACROSS))
    margin = F.col("margin") if "margin" in areas.columns else F.lit(0.0)
    return (areas.where(F.col("polygons").isNotNull() & F.col("xmin").isNotNull())
            .select("area_row", *carry, margin.alias("m"), "polygons",
                    _cell_size(_level(F.greatest(height, F.lit(1e-9)) * EDGES_PER_BAND / n)).alias("band_size"),
                    _cell_size(F.ceil(_level(side) / LEVEL_STEP) * LEVEL_STEP).alias("tile_size")))


def outline_edges(shapes: DataFrame) -> DataFrame:
    """One row per edge, with the part it belongs to and all columns but the polygons."""
    keep = [c for c in shapes.columns if c != "polygons"]
    rings = (shapes.select(*keep, F.posexplode("polygons").alias("part", "rings"))
             .select(*keep, "part", F.explode("rings").alias("ring")))
    edge = lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2"))
    pairs = F.zip_with(F.slice("ring", 1, F.size("ring") - 1), F.slice("ring", 2, F.size("ring") - 1), edge)
    return rings.where(F.size("ring") >= 2).select(*keep, "part", F.inline(pairs))


def edge_bands(edges: DataFrame) -> DataFrame:
    """Each edge once per band it (grown by its margin) touches."""
    h = F.col("band_size")
    lo = F.floor((F.least("y1", "y2") - F.col("m")) / h).cast("long")
    hi = F.floor((F.greatest("y1", "y2") + F.col("m")) / h).cast("long")
    return edges.withColumn("band", F.explode(F.sequence(lo, hi)))


def outline_tiles(edges: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The tiles of each area that hold any of it, with ``inner`` true for those wholly inside.

    A tile that some part of the area fills is inner, whatever other parts do there.
    """
    keys = ["area_row", *carry, "tile_size", "band_size", "part"]
    s, x1, y1, x2, y2 = map(F.col, ("tile_size", "x1", "y1", "x2", "y2"))
    at = lambda y: x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    low, high, wide = F.least(y1, y2), F.greatest(y1, y2), F.col("m") + s * SLACK
    rows = edges.withColumn("ty", F.explode(F.sequence(F.floor((low - wide) / s), F.floor((high + wide) / s))))
    # Where the edge enters and leaves the row of tiles, grown by the margin.
    enters = F.when(y1 == y2, x1).otherwise(at(F.least(F.greatest(F.col("ty") * s - wide, low), high)))
    leaves = F.when(y1 == y2, x2).otherwise(at(F.least(F.greatest((F.col("ty") + 1) * s + wide, low), high)))
    touched = rows.select(*keys, "ty", F.explode(F.sequence(
        F.floor((F.least(enters, leaves) - wide) / s), F.floor((F.greatest(enters, leaves) + wide) / s))).alias("tx"),
        F.lit(True).alias("border"))
    # Between each odd crossing of a row's middle line and the next one lies the inside.
    middle = (F.col("ty") + 0.5) * s
    crossings = (rows.where((y1 > middle) != (y2 > middle)).groupBy(*keys, "ty")
                 .agg(F.array_sort(F.collect_list(F.floor(at(middle) / s))).alias("at")))
    span = F.sequence(F.lit(0), F.floor(F.size("at") / 2).cast("int") - 1)
    spans = F.filter(F.transform(span, lambda k: F.struct((F.get("at", 2 * k) + 1).alias("a"), (F.get("at", 2 * k + 1) - 1).alias("b"))),
                     lambda r: r["a"] <= r["b"])
    between = (crossings.where(F.size("at") >= 2).select(*keys, "ty", F.explode(spans).alias("r"))
               .select(*keys, "ty", F.explode(F.sequence("r.a", "r.b")).alias("tx"), F.lit(False).alias("border")))
    # One bit stands for every 64th part. If two parts share one, a tile may count as border, which is only slower.
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("part") % 64)
    parts = lambda border: F.coalesce(F.bit_or(F.when(F.col("border") == border, bit)), F.lit(0))
    return (touched.unionByName(between).groupBy(*[k for k in keys if k != "part"], "tx", "ty")
            .agg((parts(False).bitwiseAND(F.bitwise_not(parts(True))) != 0).alias("inner")))


def covered_pairs(points: DataFrame, areas: DataFrame, margin: float | None = 0.0,
                  point_cols: tuple[str, ...] = (), area_cols: tuple[str, ...] = ()) -> DataFrame:
    """(place_row, area_row) for every point covered by an area outline.

    ``points``: place_row, lon, lat (non-null).  ``areas``: area_row,
    polygons and bounds, and optionally a per-row ``margin`` column (else
    ``margin``).  Points within an area's margin of one of its edges are
    covered too.  ``point_cols`` and ``area_cols`` ride along through the
    join (they must be determined by the row keys), so callers need no join
    back to either side.  ``areas`` is read several times: pass a checkpointed
    table if it is costly to compute.
    """
    if "margin" not in areas.columns:
        areas = areas.withColumn("margin", F.lit(float(margin or 0.0)))
    shapes = shaped(areas, area_cols)
    edges = outline_edges(shapes)
    sizes = [r[0] for r in shapes.select("tile_size").distinct().collect()]  # at most MAX_LEVEL / LEVEL_STEP + 1
    size = F.col("tile_size")
    met = (points.select("place_row", "lon", "lat", *point_cols,
                         F.explode(F.array(*map(F.lit, sizes)).cast("array<double>")).alias("tile_size"))
           .withColumns({"tx": F.floor(F.col("lon") / size), "ty": F.floor(F.col("lat") / size)})
           .join(outline_tiles(edges, area_cols).hint("merge"), ["tile_size", "tx", "ty"]))
    out = ["place_row", "area_row", *point_cols, *area_cols]
    near = (met.where("not inner").withColumn("band", F.floor(F.col("lat") / F.col("band_size")))
            .select(*out, "lon", "lat", "band"))
    bands = edge_bands(edges).select("area_row", "band", "part", "m", "x1", "y1", "x2", "y2")
    return met.where("inner").select(*out).union(_tested(near, bands, out))


def _tested(near: DataFrame, bands: DataFrame, out: list[str]) -> DataFrame:
    """The point-area pairs of ``near`` whose point is covered, by the area's edges in the point's band."""
    px, py, x1, y1, x2, y2, m = map(F.col, ("lon", "lat", "x1", "y1", "x2", "y2", "m"))
    met = near.join(bands.hint("merge"), ["area_row", "band"]).where(F.greatest(x1, x2) >= px - m)
    crossing = ((y1 > py) != (y2 > py)) & (px < x1 + (py - y1) * (x2 - x1) / (y2 - y1))
    dx, dy = x2 - x1, y2 - y1
    on_edge = ((dx * (py - y1) - dy * (px - x1) == 0) & px.between(F.least(x1, x2), F.greatest(x1, x2))
               & py.between(F.least(y1, y2), F.greatest(y1, y2)))
    length = dx * dx + dy * dy
    t = F.when(length > 0, F.least(F.greatest(((px - x1) * dx + (py - y1) * dy) / length, F.lit(0.0)), F.lit(1.0))).otherwise(0.0)
    away = F.pow(px - x1 - t * dx, F.lit(2)) + F.pow(py - y1 - t * dy, F.lit(2))
    # With the band among the keys, all rows of a group lie together after the join and need not move again.
    return (met.groupBy(*out, "band", "part")
            .agg(F.count_if(crossing).alias("crossings"), F.bool_or(on_edge | ((m > 0) & (away <= m * m))).alias("touching"))
            .where("touching or crossings % 2 = 1").select(*out, "band").distinct().select(*out))


def _box_candidates(points: DataFrame, boxes: DataFrame, cell: float = 1.0,
                    carry: tuple[str, ...] = ()) -> DataFrame:
    """Point rows paired with every box that holds them, plus ``area_row``.

    ``boxes``: area_row, xmin, ymin, xmax, ymax and the ``carry`` columns.
    A grid of ``cell``-degree tiles turns the range join into an equi-join:
    a box is listed under every tile it touches and a point under its own
    tile.  Very large boxes use coarser tiles so their tile lists stay short.
    """
    a = boxes.where(F.col("xmin").isNotNull()).select("area_row", "xmin", "ymin", "xmax", "ymax", *carry)
    span = F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin"))
    # Coarser tiles for wide boxes: about 8 tiles per side at most.
    lvl = F.greatest(F.lit(0), F.ceil(F.log2(span / F.lit(cell * 8)))).cast("int")
    a = a.withColumn("tile_level", F.least(lvl, F.lit(12)))
    size = F.lit(cell) * F.pow(F.lit(2.0), F.col("tile_level"))
    a = (a.withColumn("tx", F.explode(F.sequence(F.floor(F.col("xmin") / size).cast("long"),
                                                  F.floor(F.col("xmax") / size).cast("long"))))
          .withColumn("ty", F.explode(F.sequence(F.floor(F.col("ymin") / size).cast("long"),
                                                  F.floor(F.col("ymax") / size).cast("long")))))
    levels = [r[0] for r in a.select("tile_level").distinct().collect()]  # at most 13 values
    if not levels:
        a = a.limit(0)
        levels = [0]
    p = points.select("*", F.explode(F.array(*[F.lit(v) for v in levels])).alias("tile_level"))
    psize = F.lit(cell) * F.pow(F.lit(2.0), F.col("tile_level"))
    p = p.withColumns({"tx": F.floor(F.col("lon") / psize).cast("long"),
                       "ty": F.floor(F.col("lat") / psize).cast("long")})
    j = p.join(a, ["tile_level", "tx", "ty"]).where(
        (F.col("lon") >= F.col("xmin")) & (F.col("lon") <= F.col("xmax"))
        & (F.col("lat") >= F.col("ymin")) & (F.col("lat") <= F.col("ymax")))
    return j.drop("tile_level", "tx", "ty", "xmin", "ymin", "xmax", "ymax")


def bbox_pairs(points: DataFrame, areas: DataFrame, cell: float = 1.0,
               point_cols: tuple[str, ...] = (), area_cols: tuple[str, ...] = ()) -> DataFrame:
    """(place_row, area_row) where the point lies in the area's vertex bounds, with columns of both sides."""
    return (_box_candidates(points.select("place_row", "lon", "lat", *point_cols), areas, cell, area_cols)
            .select("place_row", "area_row", *point_cols, *area_cols))
