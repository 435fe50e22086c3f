"""Import jobs: pick the release, flatten places and divisions, validate and store."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions import columns as C
from geoweave.operators import ingest
from geoweave.sources import store as versioned
from geoweave.sources import tables, writers


log = logging.getLogger(__name__)

#: The stored table of judged places, and the reason that marks kept ones.
CLEAN, KEPT = "places_judged", "kept"


class LoadError(RuntimeError):
    """A table failed its key or geometry checks and was not stored."""


def latest_release(spark: SparkSession, root: str) -> DataFrame:
    """One row: the greatest place release; fails when no place names one."""
    raw = tables.read_table(spark, root, tables.PLACE_RAW)
    release = tables.latest_release(raw)
    return spark.createDataFrame([(release,)], "release string")


def flat_places(spark: SparkSession, root: str) -> DataFrame:
    """Latest-release places flattened to the table columns plus lon and lat."""
    return ingest.flatten_places(tables.latest_places_raw(spark, root))


def _imported(spark: SparkSession, root: str, name: str, rows: DataFrame, store: str | None) -> DataFrame:
    try:
        store_table(spark, root, name, tables.latest_release(tables.read_table(spark, root, tables.PLACE_RAW)), store)
    except LoadError as failed:
        log.warning("%s; no table is present", failed)
        return rows
    return versioned.read(spark, _tables_root(spark, store, root), name)


def import_places(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Latest-release places, flattened, checked and stored.

    Rows that fail the checks are returned as well, but then no table is stored and the failure is logged.
    """
    return _imported(spark, root, "places", flat_places(spark, root), store)


def import_divisions(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Latest-place-release division areas with osm_id, outlines and bounds, checked and stored as places are."""
    return _imported(spark, root, "divisions", ingest.flatten_divisions(tables.latest_divisions_raw(spark, root)), store)


def load_clean_places(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Latest-release places that pass the load checks: one whole row per id.

    Every other row is set aside with its reason (``places_set_aside``). All rows are
    written once, parted by reason, and the kept ones are checked as stored before readers see them.
    """
    flat = ingest.flatten_places(tables.latest_places_raw(spark, root), typed=True)
    judged = ingest.with_reason(flat).withColumn("reason", F.coalesce("reason", F.lit(KEPT))).drop("geometry_type")

    def check(stored: DataFrame) -> None:
        if not ingest.place_violations(stored.where(F.col("reason") == KEPT)).isEmpty():
            raise LoadError("stored places failed their key or geometry checks")

    versioned.write_version(spark, judged, _tables_root(spark, store, root), CLEAN, partition_by="reason", check=check)
    return _judged_places(spark, root, store).where(F.col("reason") == KEPT).drop("reason")


def _judged_places(spark: SparkSession, root: str, store: str | None) -> DataFrame:
    return versioned.read(spark, _tables_root(spark, store, root), CLEAN)


def places_set_aside(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The rows that the last ``load_clean_places`` left out, each with its ``reason``."""
    return _judged_places(spark, root, store).where(F.col("reason") != KEPT)


def import_published(spark: SparkSession, root: str) -> DataFrame:
    """Places and division areas of the newest published release that has place files.

    ``root`` holds ``release/<release>/theme=<theme>/type=<type>/`` folders. One row per record,
    with the bounds of its geometry's vertices; the delivered box is not used.
    """
    release = tables.published_release(spark, root)

    def records(theme: str, type_: str, country: Column, region: Column, bounds: Column) -> DataFrame:
        raw = tables.read_release(spark, root, release, theme, type_)
        return raw.select(F.lit(theme).alias("theme"), F.lit(type_).alias("type"), F.lit(release).alias("release"),
                          ingest.strip_nul(F.col("id")).alias("id"), ingest.primary_name().alias("name"),
                          country.alias("country"), region.alias("region"), bounds.alias("_b")).select(
            "theme", "type", "release", "id", "name", "country", "region", "_b.xmin", "_b.ymin", "_b.xmax", "_b.ymax")

    places = records("places", "place", ingest.first_address("country"), ingest.first_address("region"), C.bounds_of(F.col("geometry")))
    areas = records("divisions", "division_area", ingest.strip_nul(F.col("country")), ingest.strip_nul(F.col("region")),
                    C.bounds_of(F.col("geometry")))
    return places.unionByName(areas)


def release_profile(spark: SparkSession, root: str) -> DataFrame:
    """Null counts, category and subtype counts, and completeness of the hierarchy, for every release.

    ``measure`` says what ``item`` is: ``null`` a column, ``category`` and ``subtype`` a value, and
    ``hierarchy`` a subtype whose areas are counted if the same release has the country and region they
    name. Each table is read once; everything else works on its counts per release and value.
    """
    place_cols = [c for c in ingest.PLACE_COLUMNS if c not in ("lon", "lat")]
    area_cols = [c for c in ingest.DIVISION_COLUMNS if c not in ingest.OUTLINE_COLUMNS]
    places = ingest.flatten_places(tables.read_table(spark, root, tables.PLACE_RAW), keep=("release",))
    areas = ingest.flatten_divisions(tables.read_table(spark, root, tables.DIVISION_AREA_RAW), keep=("release",))
    by_category = ingest.null_counts(places, place_cols, ["release", "basic_category"])
    by_unit = ingest.null_counts(areas, area_cols, ["release", "subtype", "country", "region"])

    def nulls(counts: DataFrame, table: str, columns: list[str]) -> DataFrame:
        each = F.inline(F.arrays_zip(F.array(*map(F.lit, columns)).alias("item"), F.col("nulls")))
        return (counts.select("release", F.col("rows").alias("all"), each).groupBy("release", "item")
                .agg(F.sum("nulls").alias("rows"), F.sum("all").alias("all"))
                .select("release", F.lit(table).alias("table"), F.lit("null").alias("measure"), "item", "rows", "all"))

    def values(counts: DataFrame, table: str, measure: str, column: str) -> DataFrame:
        everything = F.sum(F.sum("rows")).over(Window.partitionBy("release"))
        return (counts.groupBy("release", column).agg(F.sum("rows").alias("rows"), everything.alias("all")).where(F.col(column).isNotNull())
                .select("release", F.lit(table).alias("table"), F.lit(measure).alias("measure"), F.col(column).alias("item"), "rows", "all"))

    has = lambda subtype, *keys: (by_unit.where(F.col("subtype") == subtype).select("release", *keys).dropna().distinct()
                                  .withColumn(f"has_{subtype}", F.lit(True)))
    complete = F.col("has_country") & ((F.col("subtype") == "country") | F.col("has_region"))
    hierarchy = (by_unit.join(has("country", "country"), ["release", "country"], "left")
                 .join(has("region", "country", "region"), ["release", "country", "region"], "left")
                 .groupBy("release", "subtype").agg(F.sum(F.when(complete, F.col("rows")).otherwise(0)).alias("n"), F.sum("rows").alias("all"))
                 .select("release", F.lit("divisions").alias("table"), F.lit("hierarchy").alias("measure"),
                         F.col("subtype").alias("item"), F.col("n").alias("rows"), "all"))
    parts = [nulls(by_category, "places", place_cols), values(by_category, "places", "category", "basic_category"),
             nulls(by_unit, "divisions", area_cols), values(by_unit, "divisions", "subtype", "subtype"), hierarchy]
    return reduce(DataFrame.unionByName, parts).withColumn("share", F.col("rows") / F.col("all")).drop("all")


def place_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    return ingest.place_violations(tables.latest_places_raw(spark, root))


def division_constraint_check(spark: SparkSession, root: str) -> DataFrame:
    return ingest.division_violations(tables.latest_divisions_raw(spark, root))


def place_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Every raw place row of every release with its decoded point."""
    raw = tables.read_table(spark, root, tables.PLACE_RAW)
    return ingest.with_point(raw.select("id", "release", "geometry")).select(
        "id", "release", "geometry_type", "lon", "lat")


def division_outlines(spark: SparkSession, root: str) -> DataFrame:
    return ingest.division_outlines(tables.read_table(spark, root, tables.DIVISION_AREA_RAW))


def hex_geometry_export(spark: SparkSession, root: str) -> DataFrame:
    raw = tables.latest_places_raw(spark, root)
    return raw.select("id", C.hex_wkb(F.col("geometry")).alias("hex_wkb"),
                      C.hex_ewkb_4326(F.col("geometry")).alias("hex_ewkb"))


def filter_places(spark: SparkSession, root: str, category: str | None = "cafe",
                  country: str | None = None, region: str | None = None) -> DataFrame:
    """Equality lookup by category, first-address country and region (None: any)."""
    raw = tables.latest_places_raw(spark, root)
    p = raw.select("id", ingest.primary_name().alias("name"), "basic_category",
                   F.try_element_at("addresses", F.lit(1)).getField("country").alias("primary_country"),
                   F.try_element_at("addresses", F.lit(1)).getField("region").alias("primary_region"))
    for col, value in (("basic_category", category), ("primary_country", country),
                       ("primary_region", region)):
        if value is not None:
            p = p.where(F.col(col) == F.lit(value))
    return p


def divisions_by_attributes(spark: SparkSession, root: str, division_id: str | None = None,
                            country: str | None = "XA", region: str | None = None,
                            admin_level: int | None = None) -> DataFrame:
    raw = tables.latest_divisions_raw(spark, root)
    d = raw.select("id", ingest.primary_name().alias("name"), "division_id", "country", "region",
                   F.col("admin_level").cast("int").alias("admin_level"), "class", "subtype")
    for col, value in (("division_id", division_id), ("country", country), ("region", region),
                       ("admin_level", admin_level)):
        if value is not None:
            d = d.where(F.col(col) == F.lit(value))
    return d


def _tables_root(spark, store, root):
    return writers.scope(spark, store, root) + "/tables"


def store_table(spark: SparkSession, root: str, name: str, release: str, store: str | None = None) -> int:
    """Validate and store one base table of a release; returns rows written."""
    if name == "places":
        raw = tables.of_release(tables.read_table(spark, root, tables.PLACE_RAW), release)
        problems = ingest.place_violations(raw)
        df = ingest.flatten_places(raw)
    elif name == "divisions":
        raw = tables.of_release(tables.read_table(spark, root, tables.DIVISION_AREA_RAW), release)
        problems = ingest.division_violations(raw)
        df = ingest.flatten_divisions(raw)
    else:
        raise ValueError(f"unknown table {name!r}")
    if not problems.isEmpty():
        versioned.mark_absent(spark, _tables_root(spark, store, root), name)
        raise LoadError(f"{name} failed its key or geometry checks")
    path = versioned.write_version(spark, df, _tables_root(spark, store, root), name)
    return spark.read.parquet(path).count()


LOAD_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("rows", T.LongType()),
])


def load_release(spark: SparkSession, root: str, names: list[str] | None = None, drop: bool = False,
                 store: str | None = None) -> DataFrame:
    """Load all or the named base tables, skipping present ones unless ``drop``.

    With ``drop`` the stored cluster tables derived from places are no longer
    present.  A table that fails its checks is reported as failed and left
    absent; a restart loads only tables that are absent.
    """
    wanted = sorted(names or ["divisions", "places"])
    release = tables.latest_release(tables.read_table(spark, root, tables.PLACE_RAW))
    troot = _tables_root(spark, store, root)
    out = []
    for name in wanted:
        if versioned.is_present(spark, troot, name) and not drop:
            out.append((name, "skipped", None))
            continue
        if drop:
            versioned.mark_absent(spark, troot, name)
            if name == "places":
                versioned.forget_thresholds(spark, writers.cluster_table_path(spark, store, root))
        try:
            rows = store_table(spark, root, name, release, store)
            out.append((name, "loaded", rows))
        except LoadError:
            out.append((name, "failed", None))
    return spark.createDataFrame(out, LOAD_SCHEMA)


def _spaced_bits(degrees: Column, span: int) -> Column:
    """A coordinate as 16 bits with a zero before each, so that two of them interleave."""
    bits = F.least(F.floor((degrees + span / 2) / span * (1 << 16)), F.lit((1 << 16) - 1)).cast("long")
    for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
        bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
    return bits


def clustered_place_store(spark: SparkSession, root: str, store: str | None = None,
                          files: int | None = None) -> DataFrame:
    """Store the imported places along a curve that keeps near points together, so each file covers a
    compact area and Parquet min/max statistics on lon and lat skip files for box filters.

    Places at one point, or without one, are told apart by id and may fill several files.
    """
    curve = F.shiftleft(_spaced_bits(F.col("lat"), 180), 1).bitwiseOR(_spaced_bits(F.col("lon"), 360))
    order = [F.col("_curve").asc_nulls_last(), "lon", "lat", "id"]
    n = files or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (flat_places(spark, root).withColumn("_curve", curve)
               .repartitionByRange(n, *order).sortWithinPartitions(*order).drop("_curve"))
    path = versioned.write_version(spark, ordered, _tables_root(spark, store, root), "places_clustered")
    return spark.read.parquet(path)


def export_relational(spark: SparkSession, root: str, url: str, table: str, drop: bool = False,
                      properties: dict | None = None) -> DataFrame:
    """Bulk-load imported places into a relational table over JDBC.

    Geometry goes as upper-case hex WKB and the JSON columns as text.  An
    existing target is left alone unless ``drop``, which replaces it.
    """
    props = dict(properties or {})
    places = flat_places(spark, root).drop("lon", "lat").withColumn(
        "geometry", C.hex_wkb(F.col("geometry")))
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in props.items():
        reader = reader.option(k, v)
    w = places.write.format("jdbc").option("url", url).option("dbtable", table).mode("overwrite" if drop else "ignore")
    for k, v in props.items():
        w = w.option(k, v)
    w.save()
    return reader.load()


# DuckDB statements over views named after the raw tables, stating what the
# jobs above return; tests compare each job with its statement.
LATEST_RELEASE_SQL = """
SELECT max(release) AS release FROM place_raw WHERE release IS NOT NULL
"""

FILTER_PLACES_SQL = """
SELECT id, replace(names."primary", chr(0), '') AS name, basic_category,
       addresses[1].country AS primary_country, addresses[1].region AS primary_region
FROM place_raw
WHERE release = (SELECT max(release) FROM place_raw) AND basic_category = 'cafe'
"""

DIVISIONS_BY_ATTRIBUTES_SQL = """
SELECT id, replace(names."primary", chr(0), '') AS name, division_id, country, region,
       admin_level, class, subtype
FROM division_area_raw
WHERE release = (SELECT max(release) FROM place_raw) AND country = 'XA'
"""

DIVISION_CONSTRAINT_CHECK_SQL = """
WITH d AS (SELECT id FROM division_area_raw WHERE release = (SELECT max(release) FROM place_raw))
SELECT 'null_id' AS problem, NULL::VARCHAR AS id, count(*) AS rows FROM d WHERE id IS NULL
HAVING count(*) > 0
UNION ALL
SELECT 'duplicate_id', id, count(*) FROM d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""
