"""Containment jobs: places inside division areas, exactly or against
simplified and buffered outlines, for all areas or for benchmark cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators import containment as CT
from geoweave.operators import ingest
from geoweave.operators import outlines as O
from geoweave.plans.base import latest_divisions, latest_places
from geoweave.session import broadcast_if_small, checkpoint_dir
from geoweave.sources import tables, writers

#: Least number of cases whose results are computed and stored together; a stopped sweep loses one such group.
CASES_PER_WRITE = 50
#: Every group meets all places once, so a sweep of many cases has larger groups instead of more.
MOST_GROUPS = 8
#: Ids that several areas share are sent to every task up to this number.
SHARED_IDS_SENT = 50_000


def place_rows(spark: SparkSession, root: str) -> DataFrame:
    """Latest-release place rows, keyed by a row number; lon and lat are null without a Point."""
    raw = latest_places(spark, root).withColumn("place_row", F.monotonically_increasing_id())
    p = ingest.with_point(raw.select("place_row", "id", "names", "basic_category", "geometry"))
    return p.select("place_row", "id", ingest.primary_name().alias("name"), "basic_category", "lon", "lat")


def place_points(spark: SparkSession, root: str) -> DataFrame:
    """The place rows that have a Point."""
    return place_rows(spark, root).where(F.col("lon").isNotNull())


def area_rows(spark: SparkSession, root: str) -> DataFrame:
    """Latest-place-release division rows, flattened, keyed by a row number."""
    raw = latest_divisions(spark, root).withColumn("area_row", F.monotonically_increasing_id())
    return _flat_with_row(raw)


def _flat_with_row(raw: DataFrame) -> DataFrame:
    o = ingest.C.outline_of(F.col("geometry"))
    return raw.select(
        "area_row", ingest.strip_nul(F.col("id")).alias("id"),
        ingest.source_osm_id().alias("osm_id"), ingest.primary_name().alias("name"),
        "class", "subtype", "country", "region", F.col("admin_level").cast("int").alias("admin_level"),
        "division_id", o.alias("_o")).select(
        "area_row", "id", "osm_id", "name", "class", "subtype", "country", "region", "admin_level",
        "division_id", "_o.polygons", "_o.xmin", "_o.ymin", "_o.xmax", "_o.ymax")


def _pairs(spark, root, outline: str = "exact", areas: DataFrame | None = None) -> DataFrame:
    return outline_pairs(spark, root, (outline,), areas)


def outline_pairs(spark, root, outlines, areas: DataFrame | None = None,
                  place_cols: tuple[str, ...] = (), area_cols: tuple[str, ...] = ()) -> DataFrame:
    """(place_row, place_id, area_row, division_id, outline) covered pairs for
    several outlines at once, with the named columns of both sides: one
    containment join over all outline shapes.

    The outline shapes, one row per area and outline, are checkpointed: all
    passes over them share one run of the decoding and simplification. Columns of
    places are joined to the pairs, as the search itself sends every place several times.
    """
    checkpoint_dir(spark)
    places = place_points(spark, root).select("place_row", F.col("id").alias("place_id"), "lon", "lat", *place_cols).checkpoint()
    areas = area_rows(spark, root) if areas is None else areas
    shapes = O.outline_shapes(areas.withColumn("division_id", F.col("id")), outlines, ("division_id", *area_cols))
    keyed = shapes.select("shape_row", "area_row", "outline", "division_id", *area_cols, "margin", "polygons",
                          "xmin", "ymin", "xmax", "ymax")
    covered = CT.covered_pairs(places.select("place_row", "lon", "lat"),
                               keyed.checkpoint().withColumnRenamed("area_row", "source_row").withColumnRenamed("shape_row", "area_row"),
                               area_cols=("source_row", "outline", "division_id", *area_cols))
    return (covered.join(places.drop("lon", "lat").hint("merge"), "place_row")
            .select("place_row", "place_id", *place_cols, F.col("source_row").alias("area_row"), "division_id", "outline", *area_cols))


def places_in_divisions(spark: SparkSession, root: str) -> DataFrame:
    """Every (place row, area row) where the area's outline covers the point."""
    return _pairs(spark, root, "exact").select("place_id", "division_id")


def places_in_simplified_buffered(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(spark, root, "simplified_buffered").select("place_id", "division_id")


def places_in_preserved(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(spark, root, "preserved").select("place_id", "division_id")


def places_in_preserved_buffered(spark: SparkSession, root: str) -> DataFrame:
    return _pairs(spark, root, "preserved_buffered").select("place_id", "division_id")


def bbox_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Pairs whose point lies in the area's vertex bounds."""
    places = place_points(spark, root).withColumnRenamed("id", "place_id")
    areas = area_rows(spark, root).withColumn("division_id", F.col("id"))
    return (CT.bbox_pairs(places, areas, point_cols=("place_id",), area_cols=("division_id",))
            .select("place_id", "division_id"))


def pairs_to_count(spark, root, outlines, areas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The outline shapes, and covered pairs with no more beside them than counting needs.

    Shapes: area_row (the ``shape_row`` of ``outline_shapes``), id, outline and shared_id. Pairs: place_row,
    area_row and shared_id, which is the id of areas that have it in common and null for all others. Only
    places of shared ids have to be told apart when an id's places are counted.
    """
    checkpoint_dir(spark)
    areas = areas.where(F.col("id").isNotNull())
    shared = areas.groupBy("id").count().where("count > 1").select("id", F.col("id").alias("shared_id")).checkpoint()
    shapes = (O.outline_shapes(areas, outlines, ("id",)).drop("area_row").withColumnRenamed("shape_row", "area_row")
              .join(broadcast_if_small(shared, SHARED_IDS_SENT), "id", "left").checkpoint())
    places = place_points(spark, root).select("place_row", "lon", "lat")
    return shapes, CT.covered_pairs(places, shapes, area_cols=("shared_id",))


def _counts_by_id(spark, root, outlines, areas: DataFrame) -> DataFrame:
    """(id, outline, place_count): place rows covered by any area row of each id."""
    shapes, pairs = pairs_to_count(spark, root, outlines, areas)
    # All places of an area become one row before any row moves, unless its id is shared.
    by_area = pairs.groupBy("area_row", F.when(F.col("shared_id").isNotNull(), F.col("place_row")).alias("place")).agg(F.count("*").alias("n"))
    alone = F.coalesce(F.sum(F.when(F.col("place").isNull(), F.col("n"))), F.lit(0))
    counted = (by_area.join(shapes.select("area_row", "id", "outline"), "area_row").groupBy("id", "outline")
               .agg((alone + F.countDistinct("place")).alias("place_count")))
    ids = areas.where(F.col("id").isNotNull()).select("id").distinct()
    grid = ids.withColumn("outline", F.explode(F.array(*[F.lit(o) for o in outlines])))
    return grid.join(counted, ["id", "outline"], "left").select(
        "id", "outline", F.coalesce("place_count", F.lit(0)).cast("long").alias("place_count"))


def division_place_counts(spark: SparkSession, root: str) -> DataFrame:
    return _counts_by_id(spark, root, ("exact",), area_rows(spark, root)).select("id", "place_count")


def division_counts_by_outline(spark: SparkSession, root: str) -> DataFrame:
    return _counts_by_id(spark, root, O.OUTLINES, area_rows(spark, root))


def _case_areas(spark, root, ids: DataFrame) -> DataFrame:
    return area_rows(spark, root).join(ids.select("id").distinct(), "id", "left_semi")


def case_totals(spark, root, ids: DataFrame, outlines=O.OUTLINES) -> DataFrame:
    """(id, outline, total) for each case id; ids matching no area give 0."""
    areas = _case_areas(spark, root, ids)
    counted = _counts_by_id(spark, root, outlines, areas).withColumnRenamed("place_count", "total")
    cases = ids.select("id").distinct().withColumn("outline", F.explode(F.array(*[F.lit(o) for o in outlines])))
    return cases.join(counted, ["id", "outline"], "left").select(
        "id", "outline", F.coalesce("total", F.lit(0)).cast("long").alias("total"))


def default_case_id(spark, root) -> str | None:
    """The largest complex area: the first benchmark case."""
    row = largest_divisions(spark, root, k=1).first()
    return None if row is None else row["id"]


def division_case_places(spark: SparkSession, root: str, id: str | None = None) -> DataFrame:
    """Places covered by one area id, with details of both sides."""
    case_id = id if id is not None else default_case_id(spark, root)
    places = place_points(spark, root).withColumns({"place_id": F.col("id"), "point": F.struct("lon", "lat")})
    areas = area_rows(spark, root).where(F.col("id") == F.lit(case_id)).withColumns(
        {"division_id": F.col("id"), "division_name": F.col("name")})
    covered = CT.covered_pairs(places, areas, 0.0, ("place_id", "name", "basic_category", "point"),
                               ("division_id", "division_name", "class"))
    return covered.select("place_id", "name", "basic_category", "point.lon", "point.lat",
                          "division_id", "division_name", "class")


def division_case_count(spark: SparkSession, root: str, id: str | None = None,
                        outline: str = "exact") -> DataFrame:
    case_id = id if id is not None else default_case_id(spark, root)
    ids = spark.createDataFrame([(case_id,)], "id string")
    return case_totals(spark, root, ids, (outline,)).select("id", "outline", "total")


def complex_divisions(spark: SparkSession, root: str, prefix: str = "r", min_points: int = 1000) -> DataFrame:
    a = O.with_measures(area_rows(spark, root))
    return (a.where(F.col("osm_id").isNotNull() & F.col("polygons").isNotNull()
                    & F.col("osm_id").startswith(prefix) & (F.col("points") > F.lit(int(min_points))))
            .select("id", "osm_id", "points"))


def largest_divisions(spark: SparkSession, root: str, k: int = 200) -> DataFrame:
    """The k largest complex areas by planar area, largest first (a top-k, no full sort)."""
    a = O.with_measures(area_rows(spark, root))
    cand = a.where(F.col("osm_id").isNotNull() & F.col("polygons").isNotNull()
                   & F.col("osm_id").startswith("r") & (F.col("points") > 1000))
    return (cand.orderBy(F.desc("area"), F.asc("id")).limit(k)
            .select("id", "osm_id", "class", "name", "points", "area"))


CASE_SCHEMA = "id string, osm_id string, class string, name string, points int, area double"


def generate_division_cases(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Write the 200 largest complex areas as the case file and read it back."""
    path = writers.new_case_file_path(spark, store, "division_cases", root)
    writers.write_cases(largest_divisions(spark, root, 200), path)
    return writers.read_cases(spark, path, CASE_SCHEMA).orderBy(F.desc("area"), F.asc("id"))


def division_vertex_counts(spark: SparkSession, root: str) -> DataFrame:
    a = area_rows(spark, root)
    return a.select("id", F.when(F.col("polygons").isNotNull(), ingest.C.vertex_count(F.col("polygons")))
                    .cast("int").alias("points"))


def division_areas(spark: SparkSession, root: str) -> DataFrame:
    a = area_rows(spark, root)
    return a.select("id", F.when(F.col("polygons").isNotNull(), ingest.C.polygons_area(F.col("polygons")))
                    .alias("area"))


def select_case_divisions(spark: SparkSession, root: str) -> DataFrame:
    cases = tables.read_table(spark, root, tables.CASE_REQUEST).select("id").distinct()
    raw = latest_divisions(spark, root)
    return raw.join(cases, "id", "left_semi").select(
        "id", ingest.primary_name().alias("name"), "class", "country", F.col("admin_level").cast("int"))


def simplified_outlines(spark: SparkSession, root: str, tolerance: float = O.TOLERANCE) -> DataFrame:
    s = O.simplify_outlines(area_rows(spark, root), tolerance, preserve=False)
    return s.select("id", "polygons", "points")


def preserved_outlines(spark: SparkSession, root: str, tolerance: float = O.TOLERANCE) -> DataFrame:
    s = O.simplify_outlines(area_rows(spark, root), tolerance, preserve=True)
    return s.select("id", "polygons", "points")


def buffer_outline(spark: SparkSession, root: str, margin: float = O.MARGIN) -> DataFrame:
    """Simplified outlines grown by the margin: outline, margin and widened bounds."""
    s = O.simplify_outlines(area_rows(spark, root), O.TOLERANCE, preserve=False)
    return O.buffered(s, margin).select("id", "polygons", "points", "margin", "xmin", "ymin", "xmax", "ymax")


RESULT_SCHEMA = "id string, outline string, total bigint"


def _stored_ids(spark, path: str) -> DataFrame | None:
    if not writers.exists(spark, path):
        return None
    return writers.read_cases(spark, path, RESULT_SCHEMA).select("id").distinct()


def _results_path(spark: SparkSession, store: str | None, name: str, root: str) -> str:
    """Results file of the latest release, so that totals of an older one are never taken for its own."""
    release = tables.latest_release(tables.read_table(spark, root, tables.PLACE_RAW))
    return writers.case_file_path(spark, store, f"{name}-{release}", root)


def run_sweep(spark, root, cases: DataFrame, path: str) -> None:
    """Compute the totals of all cases without stored ones, group by group, appending each group's results.

    Finished groups stay stored if the sweep stops, and the next run goes on from there.
    """
    done = _stored_ids(spark, path)
    todo = cases if done is None else cases.join(done, "id", "left_anti")
    groups = min(-(-todo.count() // CASES_PER_WRITE), MOST_GROUPS)
    for k in range(groups):
        group = todo.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == k)
        writers.write_cases(case_totals(spark, root, group), path, append=writers.exists(spark, path))


def containment_sweep(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Totals for every requested case under all four outlines, stored as CSV."""
    cases = tables.read_table(spark, root, tables.CASE_REQUEST).select("id").distinct()
    path = _results_path(spark, store, "sweep_results", root)
    run_sweep(spark, root, cases, path)
    stored = writers.read_cases(spark, path, RESULT_SCHEMA)
    return stored.join(cases, "id", "left_semi").select("id", "outline", "total")


def containment_sweep_by_outline_pivot(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The sweep's results in wide form, with a label of each case, stored as CSV."""
    labels = tables.read_table(spark, root, tables.CASE_REQUEST).groupBy("id").agg(F.max("label").alias("label"))
    totals = [F.coalesce(F.max(F.when(F.col("outline") == o, F.col("total"))), F.lit(0)).alias(f"{o}_total") for o in O.OUTLINES]
    wide = labels.join(containment_sweep(spark, root, store).groupBy("id").agg(*totals), "id")
    path = writers.new_case_file_path(spark, store, "sweep_by_outline", root)
    writers.write_cases(wide, path)
    return writers.read_cases(spark, path, "id string, label string, " + ", ".join(f"{o}_total bigint" for o in O.OUTLINES))


def pending_cases(spark: SparkSession, root: str) -> DataFrame:
    cases = tables.read_table(spark, root, tables.CASE_REQUEST).select("id").distinct()
    done = tables.read_table(spark, root, tables.SWEEP_DONE).select("id").where(F.col("id").isNotNull())
    return cases.join(done, "id", "left_anti")


def resume_containment_sweep(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Compute only the pending cases and append them to the sweep's stored results."""
    pending = pending_cases(spark, root)
    path = _results_path(spark, store, "sweep_results", root)
    run_sweep(spark, root, pending, path)
    stored = writers.read_cases(spark, path, RESULT_SCHEMA)
    return stored.join(pending, "id", "left_semi").select("id", "outline", "total")


def division_case_benchmark(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Each generated case with its totals under the four outlines."""
    cases = generate_division_cases(spark, root, store)
    path = _results_path(spark, store, "benchmark_results", root)
    run_sweep(spark, root, cases.select("id"), path)
    totals = writers.read_cases(spark, path, RESULT_SCHEMA)
    wide = totals.groupBy("id").pivot("outline", list(O.OUTLINES)).agg(F.first("total"))
    return cases.join(wide, "id", "left").select(
        "id", "osm_id", "class", "name", "points", "area",
        F.col("exact").alias("exact_total"),
        F.col("simplified_buffered").alias("simplified_buffered_total"),
        F.col("preserved").alias("preserved_total"),
        F.col("preserved_buffered").alias("preserved_buffered_total"))


# DuckDB statements over views named after the raw tables, stating what the
# jobs above return; tests compare each job with its statement.
PENDING_CASES_SQL = """
SELECT DISTINCT id FROM case_request
WHERE id NOT IN (SELECT id FROM sweep_done WHERE id IS NOT NULL)
"""

SELECT_CASE_DIVISIONS_SQL = """
SELECT id, replace(names."primary", chr(0), '') AS name, class, country, admin_level
FROM division_area_raw
WHERE release = (SELECT max(release) FROM place_raw)
  AND id IN (SELECT id FROM case_request)
"""
