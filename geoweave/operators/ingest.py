"""Flattening raw releases into the places and divisions tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions import columns as C

PLACE_COLUMNS = ["id", "geometry", "name", "primary_country", "primary_region",
                 "primary_locality", "basic_category", "confidence", "websites", "emails",
                 "phones", "sources", "bbox", "lon", "lat"]
DIVISION_COLUMNS = ["id", "geometry", "osm_id", "name", "class", "subtype", "country", "region",
                    "admin_level", "division_id", "sources", "bbox", "polygons",
                    "xmin", "ymin", "xmax", "ymax"]
OUTLINE_COLUMNS = ("polygons", "xmin", "ymin", "xmax", "ymax")


def strip_nul(c: Column) -> Column:
    """Remove NUL characters from text."""
    return F.regexp_replace(c, "\u0000", "")


def nested_to_json(c: Column) -> Column:
    """JSON text of a list or struct; null stays null, null fields are kept."""
    return strip_nul(F.to_json(c, {"ignoreNullFields": "false"}))


def primary_name(raw_names: Column | None = None) -> Column:
    names = F.col("names") if raw_names is None else raw_names
    return strip_nul(names.getField("primary"))


def first_address(field: str) -> Column:
    return strip_nul(F.try_element_at(F.col("addresses"), F.lit(1)).getField(field))


def source_osm_id() -> Column:
    """First source's record_id up to its first '@' (all of it without one)."""
    rid = F.try_element_at(F.col("sources"), F.lit(1)).getField("record_id")
    return strip_nul(F.split_part(rid, F.lit("@"), F.lit(1)))


def with_point(df: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add geometry_type, lon and lat decoded from WKB."""
    p = C.point_of(F.col(geometry))
    return df.withColumn("_pt", p).withColumns({
        "geometry_type": F.col("_pt.geometry_type"),
        "lon": F.col("_pt.lon"),
        "lat": F.col("_pt.lat"),
    }).drop("_pt")


def flatten_places(raw: DataFrame, keep: tuple[str, ...] = (), typed: bool = False) -> DataFrame:
    """Raw place records to the 13 table columns plus lon and lat, and with ``typed`` the geometry's type."""
    pt = C.point_of(F.col("geometry"))
    cols = [
        strip_nul(F.col("id")).alias("id"),
        F.col("geometry"),
        primary_name().alias("name"),
        first_address("country").alias("primary_country"),
        first_address("region").alias("primary_region"),
        first_address("locality").alias("primary_locality"),
        strip_nul(F.col("basic_category")).alias("basic_category"),
        F.col("confidence").cast("double").alias("confidence"),
        nested_to_json(F.col("websites")).alias("websites"),
        nested_to_json(F.col("emails")).alias("emails"),
        nested_to_json(F.col("phones")).alias("phones"),
        nested_to_json(F.col("sources")).alias("sources"),
        nested_to_json(F.col("bbox")).alias("bbox"),
        pt.getField("lon").alias("lon"),
        pt.getField("lat").alias("lat"),
        pt.getField("geometry_type").alias("geometry_type"),
    ]
    flat = raw.select(*cols, *[F.col(k) for k in keep])
    return flat if typed else flat.drop("geometry_type")


def flatten_divisions(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw division areas to the divisions table with outline arrays and bounds."""
    o = C.outline_of(F.col("geometry"))
    return raw.select(
        strip_nul(F.col("id")).alias("id"),
        F.col("geometry"),
        source_osm_id().alias("osm_id"),
        primary_name().alias("name"),
        strip_nul(F.col("class")).alias("class"),
        strip_nul(F.col("subtype")).alias("subtype"),
        strip_nul(F.col("country")).alias("country"),
        strip_nul(F.col("region")).alias("region"),
        F.col("admin_level").cast("int").alias("admin_level"),
        strip_nul(F.col("division_id")).alias("division_id"),
        nested_to_json(F.col("sources")).alias("sources"),
        nested_to_json(F.col("bbox")).alias("bbox"),
        o.alias("_o"),
        *keep,
    ).select(*keep, *[c for c in DIVISION_COLUMNS if c not in OUTLINE_COLUMNS],
             F.col("_o.polygons").alias("polygons"), F.col("_o.xmin").alias("xmin"),
             F.col("_o.ymin").alias("ymin"), F.col("_o.xmax").alias("xmax"),
             F.col("_o.ymax").alias("ymax"))


def division_outlines(raw: DataFrame) -> DataFrame:
    """Every raw division row decoded to part-ring-vertex arrays and bounds."""
    o = C.outline_of(F.col("geometry"))
    return raw.select("id", "release", o.alias("_o")).select(
        "id", "release", "_o.polygons", "_o.parts", "_o.rings",
        "_o.xmin", "_o.ymin", "_o.xmax", "_o.ymax")


def violations(df: DataFrame, not_point: Column | None = None) -> DataFrame:
    """null_id, duplicate_id and, given the test for it, not_point rows; ids compare exactly.

    One row per id carries all of its problems, so the table is read once.
    """
    bad = F.count_if(not_point) if not_point is not None else F.lit(0)
    row = lambda problem, count: F.struct(F.lit(problem).alias("problem"), "id", count.alias("rows"))
    rows, missing = F.col("rows"), F.col("id").isNull()
    problems = F.array(F.when(missing, row("null_id", rows)), F.when(~missing & (rows > 1), row("duplicate_id", rows)),
                       F.when(F.col("bad") > 0, row("not_point", F.col("bad"))))
    return (df.groupBy("id").agg(F.count(F.lit(1)).alias("rows"), bad.cast("long").alias("bad"))
            .select(F.explode(F.array_compact(problems)).alias("p")).select("p.*"))


def is_not_point() -> Column:
    """Whether a row has a geometry of another type than Point."""
    return F.col("geometry").isNotNull() & ~F.coalesce(F.col("geometry_type") == "Point", F.lit(False))


def place_violations(raw_latest: DataFrame) -> DataFrame:
    """Problems that make a places load fail: keys and non-Point geometry."""
    return violations(with_point(raw_latest.select("id", "geometry")), is_not_point())


def division_violations(raw_latest: DataFrame) -> DataFrame:
    return violations(raw_latest.select("id"))


def with_reason(places: DataFrame) -> DataFrame:
    """Flattened places with the first ``reason`` that keeps a row from being loaded, or null.

    Of an id's rows that have a Point or no geometry, the one with the greatest confidence
    is kept; null counts lowest. Rows are compared whole among ties, so reruns choose alike.
    """
    own = F.when(F.col("id").isNull(), "null_id").when(is_not_point(), "not_point")
    # Rows that already have a reason are not compared, so they are spread by their content.
    content = F.xxhash64("geometry", "name", "sources", "websites", "confidence")
    best = Window.partitionBy("reason", F.coalesce(F.when(F.col("reason").isNull(), F.col("id")), content.cast("string"))) \
        .orderBy(F.desc_nulls_last("confidence"), content)
    return (places.withColumn("reason", own).withColumn("_place", F.row_number().over(best))
            .withColumn("reason", F.when(F.col("_place") > 1, F.coalesce("reason", F.lit("duplicate_id"))).otherwise(F.col("reason")))
            .drop("_place"))


def null_counts(flat: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """Rows per combination of ``keys``, and in the array ``nulls`` how many have a null in each column."""
    return flat.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.array(*[F.count_if(F.col(c).isNull()) for c in columns]).alias("nulls"))
