"""Shared building blocks of the jobs: the latest-release inputs and the pyramid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.operators import grid
from geoweave.sources import tables

DEFAULT_THRESHOLD = 50


def latest_places(spark: SparkSession, root: str) -> DataFrame:
    """Place records of the latest release (greatest release name as text)."""
    return tables.latest_places_raw(spark, root)


def latest_divisions(spark: SparkSession, root: str) -> DataFrame:
    return tables.latest_divisions_raw(spark, root)


def place_leaves(spark: SparkSession, root: str) -> DataFrame:
    """Latest-release rows with a Point, with their resolution 10 cell."""
    return grid.with_leaf(latest_places(spark, root), cols=("id",))


def leaf_counts(spark: SparkSession, root: str) -> DataFrame:
    return grid.leaf_cell_counts(place_leaves(spark, root))


def pyramid(spark: SparkSession, root: str) -> DataFrame:
    """Counts at resolutions 1 to 10 with each cell's parent count."""
    return grid.pyramid_with_parents(leaf_counts(spark, root))


def distinct_leaves(spark: SparkSession, root: str) -> DataFrame:
    return place_leaves(spark, root).select(F.col("leaf").alias("cell")).distinct()
