"""Adaptive H3 clustering and its distribution statistics and validations.

Every function takes a ``by`` list of grouping columns: empty for one
threshold, ``["threshold"]`` for a sweep, so a sweep is one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geoweave.functions import columns as C
from geoweave.session import checkpoint_dir


def emitted(place_count, parent_count, res, t):
    """Whether a pyramid cell is a cluster for threshold t.

    A cell is emitted when its count is within the threshold (or it is a
    leaf) and its parent's count is above it (or it is at resolution 1).
    Counts never grow from parent to child, so this gives each leaf its
    first qualifying ancestor.
    """
    return (((place_count <= t) | (res == 10)) & ((res == 1) | (parent_count > t)))


def adaptive_clusters(pyramid: DataFrame, threshold: int) -> DataFrame:
    """Coarsest cells holding at most ``threshold`` places (leaf cells otherwise).

    ``pyramid`` carries each cell's parent count (grid.pyramid_with_parents),
    so this is a filter: one pass, no join.
    """
    t = F.lit(int(threshold))
    keep = emitted(F.col("place_count"), F.col("parent_count"), F.col("res"), t)
    return pyramid.where(keep).select("cell", F.col("res").cast("int").alias("res"), "place_count")


def sweep_clusters(pyramid: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Clusters for every distinct threshold, tagged with it, in one job.

    A pyramid row belongs to the clustering for T when count <= T < parent
    count (leaves: T < parent count; top level: count <= T).  The thresholds
    are a configuration table, inlined as one array value that each row
    filters, which avoids any cross product.
    """
    distinct_t = thresholds.select(F.col("threshold").cast("int")).where(F.col("threshold").isNotNull()).distinct()
    values = sorted(r[0] for r in distinct_t.collect())
    arr = F.from_json(F.lit(str(values)), "array<int>")
    pc, par, res = F.col("place_count"), F.col("parent_count"), F.col("res")
    return (pyramid.select("cell", "res", "place_count",
                           F.explode(F.filter(arr, lambda t: emitted(pc, par, res, t))).alias("threshold"))
            .select("threshold", "cell", F.col("res").cast("int").alias("res"), "place_count"))


def join_on_keys(left: DataFrame, right: DataFrame, by) -> DataFrame:
    """Equi-join on the group columns; one-row sides join on a constant key."""
    if by:
        return left.join(right, list(by))
    return (left.withColumn("_one", F.lit(1)).join(right.withColumn("_one", F.lit(1)), "_one")
            .drop("_one"))


def _group(df: DataFrame, by, *cols):
    return df.groupBy(*by, *cols)


def rounded_mean(total, count):
    """Exact mean rounded half up: (2 * total + n) div (2 * n)."""
    return F.when(F.col(count) > 0, F.expr(f"(2 * {total} + {count}) div (2 * {count})")).cast("long")


def cluster_count(clusters: DataFrame, by=()) -> DataFrame:
    return _group(clusters, by).agg(F.count(F.lit(1)).alias("total_cells"))


def stats_by_resolution(clusters: DataFrame, by=()) -> DataFrame:
    s = (_group(clusters, by, "res")
         .agg(F.count(F.lit(1)).alias("cells"), F.sum("place_count").cast("long").alias("places"),
              F.min("place_count").alias("min_per_cell"), F.max("place_count").alias("max_per_cell")))
    return (s.withColumn("avg_per_cell", rounded_mean("places", "cells"))
            .select(*by, "res", "cells", "places", "avg_per_cell", "min_per_cell", "max_per_cell")
            .orderBy(*by, "res"))


def stats_totals(clusters: DataFrame, by=()) -> DataFrame:
    s = _group(clusters, by).agg(
        F.count(F.lit(1)).alias("total_cells"),
        F.sum("place_count").cast("long").alias("total_places"),
        F.stddev_samp("place_count").alias("_sd"),
        F.min("place_count").alias("min"), F.max("place_count").alias("max"),
        F.count_if(F.col("place_count") == 1).alias("single_place_cells"))
    return s.select(
        *by, "total_cells", "total_places",
        rounded_mean("total_places", "total_cells").alias("avg"),
        F.when(F.col("total_cells") > 1, F.floor(F.col("_sd") + F.lit(0.5))).cast("long").alias("stddev"),
        "min", "max", F.coalesce(F.col("single_place_cells"), F.lit(0)).cast("long").alias("single_place_cells"))


def count_histogram(clusters: DataFrame, by=()) -> DataFrame:
    """(by, place_count, cells, cum_cells, cum_places, n, total).

    A histogram of counts has at most sqrt(2 * places) rows per group,
    because distinct counts must sum to no more than the place total, so its
    windows stay small even when the clustering has millions of cells.
    """
    h = _group(clusters, by, "place_count").agg(F.count(F.lit(1)).alias("cells"))
    w = Window.partitionBy(*by).orderBy("place_count").rowsBetween(Window.unboundedPreceding, 0)
    wall = Window.partitionBy(*by)
    return (h.withColumn("cum_cells", F.sum("cells").over(w))
            .withColumn("cum_places", F.sum(F.col("cells") * F.col("place_count")).over(w))
            .withColumn("n", F.sum("cells").over(wall))
            .withColumn("total", F.sum(F.col("cells") * F.col("place_count")).over(wall)))


def gini(clusters: DataFrame, by=()) -> DataFrame:
    """1 - 2 * mean cumulative share, exact, rounded to 4 decimals half away from zero.

    share(cell) = (places in cells with count <= its own) / total, so ties
    share a value: equal counts give -1 and [1, 2, 3, 4] gives 0.
    """
    h = count_histogram(clusters, by)
    s = _group(h, by).agg(
        F.sum(F.col("cells").cast("decimal(38,0)") * F.col("cum_places").cast("decimal(38,0)")).alias("x"),
        F.first("n").cast("decimal(38,0)").alias("n"), F.first("total").cast("decimal(38,0)").alias("s"))
    if not by:
        s = s.select("x", "n", "s")
    num = "(s * n - 2 * x)"
    den = "(s * n)"
    mag = F.expr(f"(2 * abs({num}) * 10000 + {den}) div (2 * {den})")
    sign = F.when(F.expr(num) < 0, -1).otherwise(1)
    return s.select(*by, F.when(F.col("n") > 0, (sign * mag) / F.lit(10000.0)).alias("gini"))


def _decile_bounds(q, r, d):
    """First rank (0-based) after bucket d: buckets 1..r hold q+1 cells, the rest q."""
    return F.when(d <= r, d * (q + 1)).otherwise(r * (q + 1) + (d - r) * q)


def _decile_of(rank, q, r):
    big = r * (q + 1)
    return F.when(rank < big, F.floor(rank / (q + 1)) + 1).otherwise(
        r + F.floor((rank - big) / F.greatest(q, F.lit(1))) + 1).cast("int")


def stats_by_decile(clusters: DataFrame, by=(), buckets: int = 10) -> DataFrame:
    """Ten equal buckets of cells by ascending count; early buckets take the remainder.

    Each histogram row covers a rank range; intersecting it with the bucket
    rank ranges gives exact per-bucket figures without ranking every cell.
    """
    h = count_histogram(clusters, by)
    q = F.floor(F.col("n") / buckets).cast("long")
    r = (F.col("n") % buckets).cast("long")
    start = F.col("cum_cells") - F.col("cells")
    end = F.col("cum_cells")
    h = h.withColumns({"q": q, "r": r, "start": start, "end": end})
    h = h.withColumn("d", F.explode(F.sequence(_decile_of(F.col("start"), F.col("q"), F.col("r")),
                                              _decile_of(F.col("end") - 1, F.col("q"), F.col("r")))))
    lo = _decile_bounds(F.col("q"), F.col("r"), F.col("d") - 1)
    hi = _decile_bounds(F.col("q"), F.col("r"), F.col("d"))
    h = h.withColumn("k", F.least(F.col("end"), hi) - F.greatest(F.col("start"), lo)).where(F.col("k") > 0)
    s = (_group(h, by, F.col("d").alias("decile"))
         .agg(F.sum("k").cast("long").alias("cells"), F.min("place_count").alias("min_count"),
              F.max("place_count").alias("max_count"),
              F.sum(F.col("k") * F.col("place_count")).cast("long").alias("total_places")))
    return (s.withColumn("avg_count", rounded_mean("total_places", "cells"))
            .select(*by, F.col("decile").cast("int"), "cells", "min_count", "avg_count", "max_count",
                    "total_places")
            .orderBy(*by, "decile"))


def ranked(clusters: DataFrame, by=(), partitions: int | None = None) -> DataFrame:
    """Cells with a 0-based rank by (count, cell) within each group.

    A range-partitioned sort spreads even one huge tie over many tasks; ranks
    come from per-partition counts (one small row per partition) added to
    each row's position, like a distributed zipWithIndex.  The sorted frame
    is checkpointed so the ids and counts come from the same partitioning.
    """
    spark = clusters.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    s = (clusters.repartitionByRange(n, *by, "place_count", "cell")
         .sortWithinPartitions(*by, "place_count", "cell")
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_mid", F.monotonically_increasing_id())
         .checkpoint())
    counts = s.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_c"))
    order = Window.orderBy("_pid", *by).rowsBetween(Window.unboundedPreceding, -1)
    grp = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = (counts.withColumn("_offset", F.coalesce(F.sum("_c").over(grp), F.lit(0)))
              .withColumn("_first", F.coalesce(F.sum("_c").over(order), F.lit(0))))
    firsts = s.groupBy("_pid", *by).agg(F.min("_mid").alias("_gmid"))
    counts = counts.join(firsts, ["_pid", *by]).drop("_first")
    # One row per (partition, group): bounded by partitions times groups.
    out = s.join(F.broadcast(counts), ["_pid", *by])
    return out.withColumn("rank", F.col("_offset") + (F.col("_mid") - F.col("_gmid"))).drop(
        "_pid", "_mid", "_c", "_offset", "_gmid")


def cluster_deciles(clusters: DataFrame, by=(), buckets: int = 10) -> DataFrame:
    r = ranked(clusters, by)
    sizes = _group(clusters, by).agg(F.count(F.lit(1)).alias("n"))
    r = join_on_keys(r, F.broadcast(sizes), by)
    q = F.floor(F.col("n") / buckets).cast("long")
    rem = (F.col("n") % buckets).cast("long")
    return r.select(*by, "cell", "place_count", _decile_of(F.col("rank"), q, rem).alias("decile"))


def cumulative_share(clusters: DataFrame, by=()) -> DataFrame:
    """Running place total over cells with count <= own, and its share of all places."""
    h = count_histogram(clusters, by).select(*by, "place_count", "cum_places", "total")
    # The histogram is bounded by sqrt(2 * places) rows per group.
    j = clusters.join(F.broadcast(h), [*by, "place_count"])
    return j.select(*by, "cell", "place_count", F.col("cum_places").cast("long").alias("cumulative_count"),
                    (F.col("cum_places") / F.col("total")).alias("cumulative_share"))


def cell_ancestors(clusters: DataFrame, by=()) -> DataFrame:
    """Every strict ancestor from resolution 1 up; resolution 1 cells give none."""
    c = clusters.where(F.col("res") > 1)
    return (c.select(*by, "cell", F.explode(F.sequence(F.lit(1), F.col("res") - 1)).alias("ancestor_res"))
            .withColumn("ancestor", C.h3_parent(F.col("cell"), F.col("ancestor_res"))))


def overlapping_cells(clusters: DataFrame, by=()) -> DataFrame:
    """Number of (cell, ancestor resolution) pairs whose ancestor is also a cluster cell."""
    a = cell_ancestors(clusters, by)
    other = clusters.select(*by, F.col("cell").alias("ancestor"))
    hits = a.join(other, [*by, "ancestor"], "inner")
    return _group(hits, by).agg(F.count(F.lit(1)).cast("long").alias("overlapping_pairs"))


def threshold_violations(clusters: DataFrame, threshold: int, k: int = 10) -> DataFrame:
    """The k largest cells above the threshold (leaf cells included), largest first."""
    return (clusters.where(F.col("place_count") > F.lit(int(threshold)))
            .orderBy(F.desc("place_count"), F.asc("cell")).limit(k)
            .select("cell", "res", "place_count"))


def total_count_check(clusters: DataFrame, table_rows: DataFrame) -> DataFrame:
    """view_total (sum of cluster counts) against table_total (all place rows)."""
    v = clusters.agg(F.sum("place_count").cast("long").alias("view_total"))
    t = table_rows.agg(F.count(F.lit(1)).cast("long").alias("table_total"))
    return join_on_keys(v, t, ()).select("view_total", "table_total",
                            (F.col("view_total") == F.col("table_total")).alias("counts_match"))


def leaf_assignments(leaf_counts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Each leaf with the resolution and cluster cell it is emitted at."""
    anc = (leaf_counts.select(F.col("cell").alias("leaf"), F.col("place_count").alias("leaf_count"),
                              F.explode(F.sequence(F.lit(1), F.lit(10))).alias("r"))
           .withColumn("cell", C.h3_parent(F.col("leaf"), F.col("r"))))
    j = anc.join(clusters.select("cell", "res"), "cell")
    return j.where(F.col("res") == F.col("r")).select(
        "leaf", F.col("res").cast("int").alias("emit_res"), "cell", "leaf_count")
