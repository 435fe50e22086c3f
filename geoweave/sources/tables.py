"""Readers for raw map-data tables and release selection."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLACE_RAW = "place_raw"
DIVISION_AREA_RAW = "division_area_raw"
NAME_QUERY = "name_query"
CASE_REQUEST = "case_request"
SWEEP_DONE = "sweep_done"
CLUSTER_THRESHOLD = "cluster_threshold"


class NoReleaseError(RuntimeError):
    """Raised when no place record names a release."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def published_release(spark: SparkSession, root: str) -> str:
    """The greatest release, as text, under ``root`` that has place files; only their paths are read."""
    place = r"/release/([^/]+)/theme=places/type=place/[^/]+$"
    try:
        files = spark.read.format("binaryFile").load(f"{root.rstrip('/')}/release/*/theme=places/type=place/").select("path")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        raise NoReleaseError(f"no release under {root} has place files") from missing
    release = files.agg(F.max(F.regexp_extract("path", place, 1))).first()[0]
    if not release:
        raise NoReleaseError(f"no release under {root} has place files")
    return release


def read_release(spark: SparkSession, root: str, release: str, theme: str, type_: str) -> DataFrame:
    """Read a release laid out as ``<root>/release/<r>/theme=<t>/type=<y>/``."""
    return spark.read.parquet(f"{root.rstrip('/')}/release/{release}/theme={theme}/type={type_}")


def latest_release_frame(place_raw: DataFrame) -> DataFrame:
    """One row: the greatest non-null release name, compared as text."""
    return place_raw.where(F.col("release").isNotNull()).agg(F.max("release").alias("release"))


def latest_release(place_raw: DataFrame) -> str:
    """The greatest release among place records (text order, so ``.9`` > ``.10``).

    Only one scalar comes back to the driver; callers filter with it as a
    literal so the release predicate is pushed into the Parquet scan.
    """
    row = latest_release_frame(place_raw).first()
    if row is None or row["release"] is None:
        raise NoReleaseError("no place record names a release")
    return row["release"]


def of_release(df: DataFrame, release: str) -> DataFrame:
    return df.where(F.col("release") == F.lit(release))


def latest_places_raw(spark: SparkSession, root: str) -> DataFrame:
    raw = read_table(spark, root, PLACE_RAW)
    return of_release(raw, latest_release(raw))


def latest_divisions_raw(spark: SparkSession, root: str) -> DataFrame:
    """Division areas of the latest *place* release (divisions reuse it)."""
    release = latest_release(read_table(spark, root, PLACE_RAW))
    return of_release(read_table(spark, root, DIVISION_AREA_RAW), release)
