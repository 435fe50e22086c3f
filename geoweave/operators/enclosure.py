"""Areas that lie entirely within other areas.

An area can only lie within another if the other covers its first vertex and its bounds, which
the containment join of points finds. The other's edges in the latitudes of the inner area are
then gathered per pair, through the same latitude bands, and the two outlines are compared exactly. What
is gathered for a pair is at most one outline, and usually the few edges nearby.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions.enclosure import edges_of, surface_within
from geoweave.operators import containment as CT


@F.arrow_udf(T.BooleanType())
def _within(polygons: pa.Array, edges: pa.Array) -> pa.Array:
    sides = ("x1", "y1", "x2", "y2")
    return pa.array([surface_within(edges_of(inner.values), np.stack([outer.values.field(k).to_numpy() for k in sides], axis=1))
                     for inner, outer in zip(polygons, edges, strict=True)], pa.bool_())


def enclosing_pairs(areas: DataFrame, rank: str) -> DataFrame:
    """``(area_row, outer_row)`` for every area and each area of a smaller ``rank`` that covers all of its surface.

    Borders may touch. ``areas`` needs area_row, polygons and bounds, and is read several
    times: pass a checkpointed table. Areas without an outline or a rank are in no pair.
    """
    bounds = ["xmin", "ymin", "xmax", "ymax"]
    known = areas.where(F.col("polygons").isNotNull() & F.col(rank).isNotNull())
    box = F.struct(F.col(rank).alias("rank"), *bounds)
    first = F.expr("polygons[0][0][0]")
    points = known.select(F.col("area_row").alias("place_row"), first["x"].alias("lon"), first["y"].alias("lat"), box.alias("inner_box"))
    outer = known.withColumns({"outer_box": box, "outer_row": F.col("area_row")})
    met = (CT.covered_pairs(points, outer, point_cols=("inner_box",), area_cols=("outer_row", "outer_box"))
           .where("outer_box.rank < inner_box.rank and outer_box.xmin <= inner_box.xmin and outer_box.xmax >= inner_box.xmax"
                  " and outer_box.ymin <= inner_box.ymin and outer_box.ymax >= inner_box.ymax"))
    edges = CT.outline_edges(CT.shaped(known)).withColumnRenamed("area_row", "outer_row")
    height = CT.shaped(known).select(F.col("area_row").alias("outer_row"), "band_size")
    low, high = (F.floor(F.col(f"inner_box.{c}") / F.col("band_size")) for c in ("ymin", "ymax"))
    wanted = (met.join(height.hint("merge"), "outer_row").withColumn("from", low)
              .select("place_row", "outer_row", "inner_box", "from", F.explode(F.sequence(low, high)).alias("band")))
    # An edge in several bands counts in the first that the inner area reaches.
    first_band = F.greatest("from", F.floor(F.least("y1", "y2") / F.col("band_size")))
    beside = (wanted.join(CT.edge_bands(edges).hint("merge"), ["outer_row", "band"])
              .where((F.col("band") == first_band) & (F.greatest("x1", "x2") >= F.col("inner_box.xmin")))
              .groupBy("place_row", "outer_row").agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges")))
    return (beside.withColumnRenamed("place_row", "area_row").join(known.select("area_row", "polygons").hint("merge"), "area_row")
            .where(_within("polygons", "edges")).select("area_row", "outer_row"))
