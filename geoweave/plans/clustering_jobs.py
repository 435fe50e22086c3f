"""Adaptive clustering jobs over the latest place release.

Each job reads the raw place table under ``root``, indexes every point to
its resolution 10 H3 cell once, rolls the leaf counts up into a pyramid and
answers from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.functions import columns as C
from geoweave.operators import clustering as K
from geoweave.operators import grid
from geoweave.plans.base import (DEFAULT_THRESHOLD, distinct_leaves, latest_places, leaf_counts,
                                 place_leaves, pyramid)
from geoweave.session import broadcast_if_small, checkpoint_dir
from geoweave.sources import store as versioned
from geoweave.sources import tables, writers

# Row limits for broadcasting the clusters: (cell, place_count) rows are
# about 16 bytes, rows with a cell outline about 200 bytes, so both stay
# near 32 MB on every executor; larger cluster sets take a shuffled join.
CLUSTER_BROADCAST_ROWS = 2_000_000
OUTLINE_BROADCAST_ROWS = 160_000


def place_cells(spark: SparkSession, root: str, res: int = 10) -> DataFrame:
    """Each latest-release place row with its H3 cell at ``res`` (null unless a Point)."""
    return grid.place_cells(latest_places(spark, root), res)


def leaf_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    return leaf_counts(spark, root)


def cell_parents(spark: SparkSession, root: str) -> DataFrame:
    return grid.cell_parents(leaf_counts(spark, root))


def cell_pyramid(spark: SparkSession, root: str) -> DataFrame:
    return pyramid(spark, root).select("cell", "res", "place_count")


def adaptive_clusters(spark: SparkSession, root: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Coarsest cell per place holding at most ``threshold`` places: (cell, res, place_count)."""
    return K.adaptive_clusters(pyramid(spark, root), threshold)


def cluster_count(spark, root, threshold: int = DEFAULT_THRESHOLD):
    return K.cluster_count(adaptive_clusters(spark, root, threshold))


def stats_by_resolution(spark, root, threshold: int = DEFAULT_THRESHOLD):
    return K.stats_by_resolution(adaptive_clusters(spark, root, threshold))


def stats_by_decile(spark, root, threshold: int = DEFAULT_THRESHOLD):
    return K.stats_by_decile(adaptive_clusters(spark, root, threshold))


def stats_totals(spark, root, threshold: int = DEFAULT_THRESHOLD):
    return K.stats_totals(adaptive_clusters(spark, root, threshold))


def gini(spark, root, threshold: int = DEFAULT_THRESHOLD):
    return K.gini(adaptive_clusters(spark, root, threshold))


def cluster_deciles(spark, root, threshold: int = DEFAULT_THRESHOLD):
    return K.cluster_deciles(adaptive_clusters(spark, root, threshold))


def cumulative_share(spark, root, threshold: int = DEFAULT_THRESHOLD):
    return K.cumulative_share(adaptive_clusters(spark, root, threshold))


def overlapping_cells(spark, root, threshold: int = DEFAULT_THRESHOLD):
    return K.overlapping_cells(adaptive_clusters(spark, root, threshold))


def total_count_check(spark, root, threshold: int = DEFAULT_THRESHOLD):
    return K.total_count_check(adaptive_clusters(spark, root, threshold), latest_places(spark, root))


def threshold_violations(spark, root, threshold: int = DEFAULT_THRESHOLD, k: int = 10):
    return K.threshold_violations(adaptive_clusters(spark, root, threshold), threshold, k)


def cell_ancestors(spark, root, threshold: int = DEFAULT_THRESHOLD):
    return K.cell_ancestors(adaptive_clusters(spark, root, threshold))


def leaf_assignments(spark, root, threshold: int = DEFAULT_THRESHOLD):
    return K.leaf_assignments(leaf_counts(spark, root), adaptive_clusters(spark, root, threshold))


def cell_centers(spark, root):
    """Centre of each distinct resolution 10 cell in use."""
    return grid.cell_centers(distinct_leaves(spark, root))


def cell_boundaries(spark, root):
    """Planar outline of each distinct resolution 10 cell in use."""
    return grid.cell_boundaries(distinct_leaves(spark, root))


def point_in_cell_outline(spark, root):
    """Each place with a Point against the planar ring of its own leaf cell."""
    leaves = place_leaves(spark, root)
    rings = grid.cell_boundaries(leaves.select(F.col("leaf").alias("cell")).distinct())
    j = leaves.join(rings, leaves["leaf"] == rings["cell"])
    return j.select("id", F.col("leaf").alias("cell"),
                    C.point_in_ring(F.col("lon"), F.col("lat"), F.col("boundary")).alias("inside"))


def _stored_clusters(spark, root, threshold: int) -> DataFrame:
    """The clusters computed once and cut from their lineage in the shared
    checkpoint folder, for jobs that read them more than once."""
    checkpoint_dir(spark)
    return adaptive_clusters(spark, root, threshold).checkpoint()


def _resolutions_in_use(clusters: DataFrame) -> list[int]:
    # At most 10 distinct values (resolutions 1 to 10) by construction.
    return sorted(r[0] for r in clusters.select("res").distinct().collect())


def places_by_cell(spark, root, threshold: int = DEFAULT_THRESHOLD):
    """Pairs of place rows and clusters where indexing the point at the cluster's
    resolution gives the cluster's cell."""
    clusters = _stored_clusters(spark, root, threshold)
    direct = grid.with_cells(latest_places(spark, root), _resolutions_in_use(clusters), ("id",))
    j = direct.join(broadcast_if_small(clusters.select("cell", "place_count"), CLUSTER_BROADCAST_ROWS), "cell")
    return j.select(F.col("id").alias("place_id"), "cell", F.col("res").cast("int"))


def boundary_mismatches(spark, root, threshold: int = DEFAULT_THRESHOLD, k: int = 5):
    """Up to k place-cluster pairs whose point lies outside the cluster cell's planar outline."""
    clusters = _stored_clusters(spark, root, threshold)
    direct = grid.with_cells(latest_places(spark, root), _resolutions_in_use(clusters), ("geometry",))
    shaped = grid.cell_boundaries(clusters.select("cell")).join(clusters, "cell")
    j = direct.join(broadcast_if_small(shaped.drop("res"), OUTLINE_BROADCAST_ROWS), "cell")
    bad = j.where(~C.point_in_ring(F.col("lon"), F.col("lat"), F.col("boundary"))).limit(k)
    ctr = C.h3_center(F.col("cell"))
    return bad.select("cell", F.col("res").cast("int").alias("res"), "place_count",
                      ctr.getField("lon").alias("center_lon"), ctr.getField("lat").alias("center_lat"),
                      C.hex_ewkb_4326(F.col("geometry")).alias("place_geom"))


def _mismatch_rates(spark, root, clusters: DataFrame) -> DataFrame:
    """Per threshold and resolution of ``clusters`` the places in their cells, and those outside the outlines.

    Whether a place lies in its cell's outline does not depend on a threshold, so
    places are tested and counted once per cell, and only the counts meet the thresholds.
    """
    rings = grid.cell_boundaries(clusters.select("cell").distinct()).select("cell", "boundary")
    lon = lambda k: F.element_at("boundary", k)["x"]
    crosses = F.exists(F.sequence(F.lit(2), F.size("boundary")), lambda k: F.abs(lon(k) - lon(k - 1)) > 180)
    direct = grid.with_cells(latest_places(spark, root), _resolutions_in_use(clusters)).drop("res")
    rings = rings.where(~crosses).checkpoint()
    tested = (direct.join(broadcast_if_small(rings, OUTLINE_BROADCAST_ROWS), "cell").groupBy("cell").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(~C.point_in_ring(F.col("lon"), F.col("lat"), F.col("boundary"))).alias("mismatches")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    return (clusters.join(tested, "cell", "left").groupBy("threshold", F.col("res").cast("int").alias("res"))
            .agg(total("pairs"), total("mismatches")))


def _swept_clusters(spark, root) -> DataFrame:
    """Clusters at every configured threshold, computed once and cut from their lineage."""
    checkpoint_dir(spark)
    thresholds = tables.read_table(spark, root, tables.CLUSTER_THRESHOLD)
    return K.sweep_clusters(pyramid(spark, root), thresholds).checkpoint()


def boundary_mismatch_rates(spark, root):
    """At every configured threshold and resolution: places that index to a cluster cell, and how many
    of them lie outside its planar outline. Cells across longitude 180 are left out."""
    return _mismatch_rates(spark, root, _swept_clusters(spark, root))


def cluster_reports(spark, root):
    """The resolution, decile and totals reports of the clustering at every configured threshold, in one table."""
    clusters, by = _swept_clusters(spark, root), ["threshold"]
    thresholds = tables.read_table(spark, root, tables.CLUSTER_THRESHOLD).select(F.col("threshold").cast("int")).distinct()

    def report(name, df, bucket, places, avg, low, high, cells="cells", stddev=F.lit(None), single=F.lit(None)):
        whole = lambda c, alias: (F.col(c) if isinstance(c, str) else c).cast("long").alias(alias)
        return df.select(F.col("threshold").cast("int").alias("threshold"), F.lit(name).alias("report"), bucket.cast("int").alias("bucket"),
                         whole(cells, "cells"), whole(places, "places"), whole(avg, "avg_count"), whole(low, "min_count"),
                         whole(high, "max_count"), whole(stddev, "stddev"), whole(single, "single_place_cells"))

    none = F.lit(0)
    totals = thresholds.join(K.stats_totals(clusters, by), "threshold", "left")
    return (report("resolution", K.stats_by_resolution(clusters, by), F.col("res"), "places", "avg_per_cell", "min_per_cell", "max_per_cell")
            .union(report("decile", K.stats_by_decile(clusters, by), F.col("decile"), "total_places", "avg_count", "min_count", "max_count"))
            .union(report("totals", totals, none, "total_places", "avg", "min", "max", F.coalesce("total_cells", none),
                          "stddev", F.coalesce("single_place_cells", none))))


def materialize_clusters(spark, root, threshold: int = DEFAULT_THRESHOLD, store: str | None = None):
    """Store the clusters for one threshold (replacing only that threshold) and read them back."""
    clusters = adaptive_clusters(spark, root, threshold).withColumn("threshold", F.lit(int(threshold)))
    path = writers.cluster_table_path(spark, store, root)
    versioned.replace_thresholds(spark, clusters, [threshold], path)
    return versioned.read_thresholds(spark, [threshold], path).drop("threshold")


def threshold_sweep(spark, root, store: str | None = None):
    """Clusters at every configured threshold in one job, stored per threshold."""
    thresholds = tables.read_table(spark, root, tables.CLUSTER_THRESHOLD)
    wanted = [r[0] for r in thresholds.select("threshold").distinct().collect()]  # the configured list
    sweep = K.sweep_clusters(pyramid(spark, root), thresholds)
    path = writers.cluster_table_path(spark, store, root)
    versioned.replace_thresholds(spark, sweep, wanted, path)
    return versioned.read_thresholds(spark, wanted, path)


def clustering_summary(spark, root, store: str | None = None):
    """Build, profile and validate the clustering for every configured threshold."""
    thresholds = tables.read_table(spark, root, tables.CLUSTER_THRESHOLD)
    clusters = threshold_sweep(spark, root, store)
    by = ["threshold"]
    spark_t = thresholds.select(F.col("threshold").cast("int")).distinct()
    reports = writers.report_path(spark, store, root)
    K.stats_by_resolution(clusters, by).write.parquet(reports + "/by_resolution")
    K.stats_by_decile(clusters, by).write.parquet(reports + "/by_decile")
    totals = K.stats_totals(clusters, by)
    totals.write.parquet(reports + "/totals")
    totals = spark.read.parquet(reports + "/totals")
    checkpoint_dir(spark)
    _mismatch_rates(spark, root, clusters).write.parquet(reports + "/boundary_mismatches")
    g = K.gini(clusters, by)
    ov = K.overlapping_cells(clusters, by)
    table_total = latest_places(spark, root).agg(F.count(F.lit(1)).cast("long").alias("table_total"))
    viol = (clusters.where(F.col("place_count") > F.col("threshold"))
            .groupBy("threshold").agg(F.count(F.lit(1)).cast("long").alias("violating_cells")))
    out = (spark_t.join(totals, "threshold", "left").join(g, "threshold", "left")
           .join(ov, "threshold", "left").join(viol, "threshold", "left")
           .withColumn("_one", F.lit(1))
           .join(table_total.withColumn("_one", F.lit(1)), "_one").drop("_one"))
    return out.select(
        "threshold", F.coalesce("total_cells", F.lit(0)).cast("long").alias("total_cells"),
        "total_places", "gini",
        F.coalesce("overlapping_pairs", F.lit(0)).cast("long").alias("overlapping_pairs"),
        (F.col("total_places") == F.col("table_total")).alias("counts_match"),
        F.coalesce("violating_cells", F.lit(0)).cast("long").alias("violating_cells"))


def threshold_cases(spark, root, store: str | None = None):
    """Thresholds numbered 1.. in ascending order, written as the threshold case file."""
    t = tables.read_table(spark, root, tables.CLUSTER_THRESHOLD)
    # A global row_number runs in one task; the threshold list is a small configuration table.
    from pyspark.sql import Window
    numbered = t.select(F.row_number().over(Window.orderBy("threshold")).cast("int").alias("id"),
                        F.col("threshold").cast("int"))
    path = writers.new_case_file_path(spark, store, "threshold_cases", root)
    writers.write_cases(numbered, path)
    return writers.read_cases(spark, path, "id int, threshold int")


# DuckDB statement over a view named after the threshold table, stating what
# threshold_cases returns; a test compares the job with it.
THRESHOLD_CASES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY threshold) AS INTEGER) AS id, threshold
FROM cluster_threshold
"""
