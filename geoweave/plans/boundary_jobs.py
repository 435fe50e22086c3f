"""Jobs on how places and areas lie in each other: ancestries of areas, the hierarchy each
place lies in, addresses that disagree with it, counts by location, and what approximate outlines cost in correctness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions.columns import polygons_area
from geoweave.operators import containment as CT
from geoweave.operators import ingest
from geoweave.operators import outlines as O
from geoweave.operators.enclosure import enclosing_pairs
from geoweave.plans.base import latest_places
from geoweave.plans.containment_jobs import area_rows, pairs_to_count, place_rows
from geoweave.session import checkpoint_dir

SUBTYPES = ("country", "region", "county", "locality", "neighborhood")
#: Subtypes of areas whose code an address also names, under the same name.
ADDRESS_LEVELS = ("country", "region")


def division_ancestry(spark: SparkSession, root: str) -> DataFrame:
    """Every area with each area of a higher administrative rank that contains it entirely.

    Contained means surface and border; touching from inside is allowed. Codes and
    names play no part. Areas without an outline or an admin level are left out.
    """
    checkpoint_dir(spark)
    areas = (area_rows(spark, root).where("polygons is not null and admin_level is not null")
             .select("area_row", "id", "admin_level", "polygons", "xmin", "ymin", "xmax", "ymax").checkpoint())
    side = lambda row, key, level: areas.select(F.col("area_row").alias(row), F.col("id").alias(key), F.col("admin_level").alias(level))
    return (enclosing_pairs(areas, "admin_level")
            .join(side("area_row", "id", "admin_level"), "area_row")
            .join(side("outer_row", "ancestor_id", "ancestor_level"), "outer_row").where("id <> ancestor_id")
            .select("id", "admin_level", "ancestor_id", "ancestor_level").distinct())


def place_division_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Every place with the division of each subtype that it lies in.

    Where several areas of a subtype cover a place, the smallest one counts, and of
    equal ones the smallest division id. Places outside all areas, and those without a
    point, have nulls.
    """
    checkpoint_dir(spark)
    places = place_rows(spark, root).select("place_row", F.col("id").alias("place_id"), "lon", "lat").checkpoint()
    areas = (area_rows(spark, root).where(F.col("polygons").isNotNull() & F.col("subtype").isin(*SUBTYPES))
             .withColumn("choice", F.struct(polygons_area(F.col("polygons")).alias("area"), "division_id")).checkpoint())
    covered = CT.covered_pairs(places.where("lon is not null"), areas, area_cols=("subtype", "choice"))
    # A row for the place itself brings its id, and keeps places that no area covers.
    every = covered.select("place_row", "subtype", "choice").unionByName(places.select("place_row", "place_id"), allowMissingColumns=True)
    smallest = [F.min(F.when(F.col("subtype") == s, F.col("choice")))["division_id"].alias(s) for s in SUBTYPES]
    return every.groupBy("place_row").agg(F.max("place_id").alias("place_id"), *smallest).drop("place_row")


def address_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Places whose address names another country or region than the areas they lie in.

    One row per place and level, with the stated code and all codes found at its
    location. The case of codes does not matter. Where areas overlap, one that agrees is
    enough. A place without a stated code, or outside all coded areas of the level, is not judged.
    """
    checkpoint_dir(spark)
    stated = F.struct(*[F.upper(ingest.first_address(level)).alias(level) for level in ADDRESS_LEVELS])
    at_level = lambda pair: F.when(F.col("subtype") == "country", pair["country"]).otherwise(pair["region"])
    places = (ingest.with_point(latest_places(spark, root).withColumn("place_row", F.monotonically_increasing_id()))
              .where("lon is not null")
              .select("place_row", ingest.strip_nul(F.col("id")).alias("place_id"), stated.alias("stated"), "lon", "lat").checkpoint())
    areas = (area_rows(spark, root).where(F.col("polygons").isNotNull() & F.col("subtype").isin(*ADDRESS_LEVELS))
             .withColumn("code", F.upper(at_level({c: F.col(c) for c in ADDRESS_LEVELS}))).where("code is not null").checkpoint())
    return (CT.covered_pairs(places, areas, point_cols=("place_id", "stated"), area_cols=("subtype", "code"))
            .select("place_row", "place_id", F.col("subtype").alias("level"), at_level(F.col("stated")).alias("stated"), "code")
            .where("stated is not null")
            .groupBy("place_row", "place_id", "level", "stated").agg(F.array_sort(F.collect_set("code")).alias("located"))
            .where("not array_contains(located, stated)").drop("place_row"))


def category_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Places by category in every group of areas with the same country, region and admin level.

    A place counts once in a group, however many of its areas cover it.
    """
    checkpoint_dir(spark)
    group = ["country", "region", "admin_level"]
    # Only what is counted rides along: each place is sent several times.
    places = place_rows(spark, root).where("lon is not null").select("place_row", "lon", "lat", "basic_category")
    areas = (area_rows(spark, root).where("polygons is not null")
             .select("area_row", *group, "polygons", "xmin", "ymin", "xmax", "ymax").checkpoint())
    pairs = CT.covered_pairs(places, areas, point_cols=("basic_category",), area_cols=tuple(group))
    return pairs.groupBy(*group, "basic_category").agg(F.countDistinct("place_row").alias("place_count"))


def outline_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Per area and approximate outline: places covered exactly, those the outline misses and those it wrongly adds.

    One join finds the places in all outlines; each place and area then has one
    row with a flag for each outline.
    """
    areas = area_rows(spark, root)
    approximate = [o for o in O.OUTLINES if o != "exact"]
    shapes, pairs = pairs_to_count(spark, root, O.OUTLINES, areas)
    source, outline = O.source_of(F.col("area_row"))
    # Areas that share an id count as one; the others are known by their row.
    flags = (pairs.groupBy("place_row", F.when(F.col("shared_id").isNull(), source).alias("source"), "shared_id")
             .agg(*[F.bool_or(outline == k).alias(o) for k, o in enumerate(O.OUTLINES)])
             .groupBy("source", "shared_id", *O.OUTLINES).agg(F.count("*").alias("n")))
    names = shapes.where("shared_id is null").select(source.alias("source"), "id").distinct()
    number = lambda which: F.sum(F.when(F.expr(which), F.col("n")).otherwise(0))
    counts = [F.struct(F.lit(o).alias("outline"), number(f"exact and not {o}").alias("missed"),
                       number(f"not exact and {o}").alias("extra")) for o in approximate]
    counted = (flags.join(names, "source", "left").groupBy(F.coalesce("shared_id", "id").alias("id"))
               .agg(number("exact").alias("exact_count"), F.array(*counts).alias("by_outline")))
    nothing = F.array(*[F.struct(F.lit(o).alias("outline"), F.lit(0).cast("long").alias("missed"), F.lit(0).cast("long").alias("extra"))
                        for o in approximate])
    return (areas.where(F.col("id").isNotNull()).select("id").distinct().join(counted, "id", "left")
            .select("id", F.coalesce("exact_count", F.lit(0)).cast("long").alias("exact_count"),
                    F.inline(F.coalesce("by_outline", nothing)))
            .select("id", "outline", "exact_count", "missed", "extra"))
