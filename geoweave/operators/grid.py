"""H3 indexing jobs: place cells, leaf counts, parents and the count pyramid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions import columns as C
from geoweave.operators.ingest import with_point
from geoweave.session import spread

LEAF_RES = 10


def place_cells(raw: DataFrame, res: int = LEAF_RES) -> DataFrame:
    """(id, res, cell) per raw row; cell is null unless the geometry is a Point."""
    p = with_point(raw.select("id", "geometry"))
    return p.select("id", F.lit(int(res)).alias("res"),
                    C.h3_cell(F.col("lat"), F.col("lon"), res).alias("cell"))


def with_leaf(raw: DataFrame, cols: tuple[str, ...] = ("id",)) -> DataFrame:
    """Rows with a Point, with lon, lat and their resolution 10 cell as ``leaf``.

    Decoding and indexing share one Arrow pass over the geometry column.
    """
    pc = C.point_and_cells(F.col("geometry"), [LEAF_RES])
    p = spread(raw.select(*cols, "geometry")).select(*cols, "geometry", pc.alias("_pc"))
    return (p.select(*cols, "geometry", F.col("_pc.lon").alias("lon"), F.col("_pc.lat").alias("lat"),
                     F.col("_pc.cells")[0].alias("leaf"))
            .where(F.col("lon").isNotNull()))


def with_cells(raw: DataFrame, resolutions: list[int], cols: tuple[str, ...] = ()) -> DataFrame:
    """Each row with a Point once per resolution, with lon, lat, ``res`` and the cell it indexes to there.

    A point is decoded and indexed at all resolutions in one pass.
    """
    if not resolutions:
        return with_leaf(raw, cols).limit(0).select(*cols, "lon", "lat", F.lit(0).alias("res"), F.col("leaf").alias("cell"))
    names = ["geometry", *[c for c in cols if c != "geometry"]]
    cells = F.arrays_zip(F.array(*map(F.lit, resolutions)).alias("res"), F.col("_pc.cells").alias("cell"))
    return (spread(raw.select(*names)).select(*cols, C.point_and_cells(F.col("geometry"), resolutions).alias("_pc"))
            .where("_pc.cells is not null").select(*cols, "_pc.lon", "_pc.lat", F.inline(cells)))


def leaf_cell_counts(leaves: DataFrame) -> DataFrame:
    """(cell, place_count) per distinct leaf, repeats counted (partial aggregation)."""
    return (leaves.where(F.col("leaf").isNotNull()).groupBy(F.col("leaf").alias("cell"))
            .agg(F.count(F.lit(1)).alias("place_count")))


def cell_parents(leaf_counts: DataFrame, min_res: int = 1, max_res: int = LEAF_RES) -> DataFrame:
    """(leaf, parent_res, parent) for each distinct leaf and coarser resolution."""
    return (leaf_counts.select(F.col("cell").alias("leaf"))
            .select("leaf", F.explode(F.sequence(F.lit(min_res), F.lit(max_res))).alias("parent_res"))
            .withColumn("parent", C.h3_parent(F.col("leaf"), F.col("parent_res"))))


def cell_pyramid(leaf_counts: DataFrame, min_res: int = 1, max_res: int = LEAF_RES) -> DataFrame:
    """(cell, res, place_count) at every resolution: leaf counts summed per ancestor.

    Exploding the distinct leaves (not the places) keeps the roll-up small;
    the sum is partially aggregated before its shuffle.
    """
    return (leaf_counts
            .select("place_count", F.explode(F.sequence(F.lit(min_res), F.lit(max_res))).alias("res"),
                    "cell")
            .select(C.h3_parent(F.col("cell"), F.col("res")).alias("cell"), "res", "place_count")
            .groupBy("cell", "res").agg(F.sum("place_count").cast("long").alias("place_count")))


def pyramid_with_parents(leaf_counts: DataFrame, min_res: int = 1, max_res: int = LEAF_RES) -> DataFrame:
    """(cell, res, place_count, parent_count) at every resolution, with no self-join.

    Each exploded leaf row carries its cell at r and that cell's parent;
    after the roll-up, summing the counts of all cells sharing a parent gives
    the parent's count.  The window groups siblings, at most 7 rows each,
    so no group is large.  At resolution 1 the parent is the base cell.
    """
    rolled = (leaf_counts
              .select("place_count", F.explode(F.sequence(F.lit(min_res), F.lit(max_res))).alias("res"), "cell")
              .select(C.h3_parent(F.col("cell"), F.col("res")).alias("cell"),
                      C.h3_parent(F.col("cell"), F.col("res") - 1).alias("parent"), "res", "place_count")
              .groupBy("parent", "cell", "res").agg(F.sum("place_count").cast("long").alias("place_count")))
    siblings = Window.partitionBy("parent")
    return rolled.withColumn("parent_count", F.sum("place_count").over(siblings)).drop("parent")


def cell_centers(cells: DataFrame) -> DataFrame:
    c = C.h3_center(F.col("cell"))
    return cells.select("cell").withColumn("_c", c).select(
        "cell", F.col("_c.lon").alias("lon"), F.col("_c.lat").alias("lat"))


def cell_boundaries(cells: DataFrame) -> DataFrame:
    b = C.h3_boundary(F.col("cell"))
    return cells.select("cell").withColumn("boundary", b).withColumn(
        "vertices", (F.size("boundary") - 1).cast("int"))
