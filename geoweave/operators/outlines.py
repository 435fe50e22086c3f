"""Division outline measures and transformed outlines used for containment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.functions import columns as C
from geoweave.session import spread

OUTLINES = ("exact", "simplified_buffered", "preserved", "preserved_buffered")
TOLERANCE = 0.01
MARGIN = 0.01


def with_measures(areas: DataFrame) -> DataFrame:
    """Add points (all vertices, closing ones included) and planar area."""
    return areas.withColumns({
        "points": F.when(F.col("polygons").isNotNull(), C.vertex_count(F.col("polygons"))).cast("int"),
        "area": F.when(F.col("polygons").isNotNull(), C.polygons_area(F.col("polygons"))),
    })


def bounds_of(polygons: F.Column):
    flat = F.flatten(F.flatten(polygons))
    xs = F.transform(flat, lambda v: v["x"])
    ys = F.transform(flat, lambda v: v["y"])
    return {"xmin": F.array_min(xs), "ymin": F.array_min(ys),
            "xmax": F.array_max(xs), "ymax": F.array_max(ys)}


def simplify_outlines(areas: DataFrame, tolerance: float = TOLERANCE, preserve: bool = False) -> DataFrame:
    """Replace polygons by their simplified outline, with points and new bounds.

    The kernel runs per Arrow batch; areas are spread over tasks by row key
    so one large outline does not hold up the others.
    """
    s = C.simplified(F.col("polygons"), tolerance, preserve)
    out = spread(areas).withColumn("_s", s).withColumns({
        "polygons": F.col("_s.polygons"), "points": F.col("_s.points")}).drop("_s")
    return out.withColumns(bounds_of(F.col("polygons")))


def buffered(areas: DataFrame, margin: float = MARGIN) -> DataFrame:
    """An outline grown by ``margin``: kept as the outline plus a margin column
    and widened bounds; containment tests 'covered, or within margin of an edge'."""
    return areas.withColumns({
        "margin": F.lit(float(margin)),
        "xmin": F.col("xmin") - margin, "ymin": F.col("ymin") - margin,
        "xmax": F.col("xmax") + margin, "ymax": F.col("ymax") + margin,
    })


def outline_shapes(areas: DataFrame, outlines=OUTLINES, carry: tuple[str, ...] = ()) -> DataFrame:
    """All requested outlines of the areas, one row per (area, outline).

    Each simplification runs once per area even when two outlines share it
    (preserved and preserved_buffered).  ``shape_row`` keys the row for the
    containment join; ``margin`` is the outline's buffer distance. The ``carry``
    columns ride along.
    """
    cols = ["area_row", *carry, "outline", "margin", "polygons", "xmin", "ymin", "xmax", "ymax"]
    base = areas.where(F.col("polygons").isNotNull())
    frames = []
    if "exact" in outlines:
        frames.append(base.withColumns({"outline": F.lit("exact"), "margin": F.lit(0.0)}).select(*cols))
    if "simplified_buffered" in outlines:
        frames.append(simplify_outlines(base, TOLERANCE, preserve=False)
                      .withColumns({"outline": F.lit("simplified_buffered"), "margin": F.lit(MARGIN)})
                      .select(*cols))
    kinds = [(o, m) for o, m in (("preserved", 0.0), ("preserved_buffered", MARGIN)) if o in outlines]
    if kinds:
        tags = F.array(*[F.struct(F.lit(o).alias("outline"), F.lit(m).alias("margin")) for o, m in kinds])
        frames.append(simplify_outlines(base, TOLERANCE, preserve=True)
                      .withColumn("_t", F.explode(tags))
                      .select("area_row", *carry, "_t.outline", "_t.margin", "polygons", "xmin", "ymin", "xmax", "ymax"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    index = F.array_position(F.array(*[F.lit(o) for o in OUTLINES]), F.col("outline"))
    return out.withColumn("shape_row", F.col("area_row") * len(OUTLINES) + index - 1)


def source_of(shape_row: F.Column) -> tuple[F.Column, F.Column]:
    """A number that all shapes of an area have in common, and the place of a shape's outline in ``OUTLINES``."""
    outline = shape_row % len(OUTLINES)
    return shape_row - outline, outline
