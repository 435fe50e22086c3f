"""Adaptive clustering and its statistics against brute force and worked examples."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoweave.operators import clustering as K
from geoweave.operators import grid
from geoweave.plans import clustering_jobs as cj


def synthetic_leaves(n, seed=0):
    """Well-formed resolution 10 cells, clustered in a few base cells, with counts."""
    rng = np.random.default_rng(seed)
    base = rng.choice([25, 26, 27, 30], n)
    digits = np.where(rng.random((n, 10)) < 0.7, 0, rng.integers(0, 7, (n, 10)))
    cells = (1 << 59) | (10 << 52) | (base.astype(np.int64) << 45)
    for r in range(1, 11):
        cells |= digits[:, r - 1].astype(np.int64) << (3 * (15 - r))
    cells |= (1 << (3 * 5)) - 1
    counts = rng.integers(1, 40, n)
    uniq, idx = np.unique(cells, return_index=True)
    return [(int(c), int(counts[i])) for c, i in zip(uniq, idx)]


def parent(cell, res):
    """The cell's ancestor: its resolution set and all finer digits unused."""
    return cell & ~(15 << 52) | res << 52 | (1 << 3 * (15 - res)) - 1


def brute_clusters(leaves, t):
    pyr = {}
    for c, n in leaves:
        for r in range(1, 11):
            p = parent(c, r)
            pyr[p] = pyr.get(p, 0) + n
    out = {}
    for c, n in leaves:
        for r in range(1, 11):
            p = parent(c, r)
            if pyr[p] <= t or r == 10:
                out[p] = (r, pyr[p])
                break
    return out


@pytest.mark.parametrize("t", [1, 20, 50, 300, 1000, 100000])
def test_adaptive_matches_first_qualifying_ancestor(spark, t):
    leaves = synthetic_leaves(3000, seed=t)
    lc = spark.createDataFrame(leaves, "cell bigint, place_count bigint")
    got = {r["cell"]: (r["res"], r["place_count"]) for r in K.adaptive_clusters(grid.pyramid_with_parents(lc), t).collect()}
    assert got == brute_clusters(leaves, t)
    sweep = K.sweep_clusters(grid.pyramid_with_parents(lc), spark.createDataFrame([(t,), (t,)], "threshold int"))
    assert {r["cell"]: (r["res"], r["place_count"]) for r in sweep.collect()} == got


def test_laws_and_validations(spark):
    leaves = synthetic_leaves(2000, seed=5)
    lc = spark.createDataFrame(leaves, "cell bigint, place_count bigint")
    clusters = K.adaptive_clusters(grid.pyramid_with_parents(lc), 50)
    assert K.overlapping_cells(clusters).first()["overlapping_pairs"] == 0
    total = sum(n for _, n in leaves)
    assert clusters.agg(F.sum("place_count")).first()[0] == total
    assert clusters.where((F.col("res") < 10) & (F.col("place_count") > 50)).count() == 0
    planted = clusters.unionByName(clusters.where("res > 1").select(
        grid.C.h3_parent(F.col("cell"), F.col("res") - 1).alias("cell"), (F.col("res") - 1).alias("res"),
        "place_count").limit(1))
    assert K.overlapping_cells(planted).first()["overlapping_pairs"] >= 1
    la = K.leaf_assignments(lc, clusters)
    assert la.count() == len(leaves)


def counts_frame(spark, counts):
    return spark.createDataFrame([(i + 1, 1, c) for i, c in enumerate(counts)],
                                 "cell bigint, res int, place_count bigint")


@pytest.mark.parametrize("counts,expected", [([5, 5, 5, 5], -1.0), ([1, 2, 3, 4], 0.0), ([7], -1.0)])
def test_gini_examples(spark, counts, expected):
    assert K.gini(counts_frame(spark, counts)).first()["gini"] == expected


def test_gini_matches_formula(spark):
    rng = np.random.default_rng(3)
    counts = rng.integers(1, 30, 500).tolist()
    s, n = sum(counts), len(counts)
    share = sum(sum(c for c in counts if c <= v) for v in counts) / s
    want = 1 - 2 * share / n
    assert K.gini(counts_frame(spark, counts)).first()["gini"] == pytest.approx(round(want, 4), abs=1e-12)


def test_totals_rounding_and_nulls(spark):
    row = K.stats_totals(counts_frame(spark, [2, 3])).first()
    assert (row["avg"], row["total_places"], row["single_place_cells"]) == (3, 5, 0)
    one = K.stats_totals(counts_frame(spark, [1])).first()
    assert one["stddev"] is None and one["single_place_cells"] == 1
    empty = K.stats_totals(counts_frame(spark, []).where("false")).first()
    assert empty["total_cells"] == 0 and empty["avg"] is None and empty["single_place_cells"] == 0


def test_decile_bucket_sizes(spark):
    counts = [(i * 7919) % 50 + 1 for i in range(63795)]
    d = K.stats_by_decile(counts_frame(spark, counts)).collect()
    assert [r["cells"] for r in d] == [6380] * 5 + [6379] * 5
    srt = sorted(counts)
    bounds = np.cumsum([0] + [6380] * 5 + [6379] * 5)
    for r, lo, hi in zip(d, bounds[:-1], bounds[1:]):
        part = srt[lo:hi]
        assert (r["min_count"], r["max_count"], r["total_places"]) == (part[0], part[-1], sum(part))
    tagged = K.cluster_deciles(counts_frame(spark, counts)).collect()
    sizes = np.bincount([r["decile"] for r in tagged])[1:]
    assert sizes.tolist() == [6380] * 5 + [6379] * 5
    by_cell = sorted(tagged, key=lambda r: r["place_count"])
    assert all(a["decile"] <= b["decile"] for a, b in zip(by_cell, by_cell[1:]))


def test_fewer_than_ten_cells(spark):
    d = K.stats_by_decile(counts_frame(spark, [4, 1, 9])).collect()
    assert [(r["decile"], r["cells"], r["min_count"]) for r in d] == [(1, 1, 1), (2, 1, 4), (3, 1, 9)]


def test_cumulative_share_ties(spark):
    rows = {r["cell"]: r for r in K.cumulative_share(counts_frame(spark, [1, 2, 2, 5])).collect()}
    assert [rows[i]["cumulative_count"] for i in (1, 2, 3, 4)] == [1, 5, 5, 10]
    assert rows[4]["cumulative_share"] == 1.0


def test_threshold_violations_lists_leaves(spark):
    df = spark.createDataFrame([(1, 10, 90), (2, 10, 70), (3, 4, 10)], "cell bigint, res int, place_count bigint")
    assert [r["cell"] for r in K.threshold_violations(df, 50, k=10).collect()] == [1, 2]


def test_sweep_takes_any_number_of_thresholds(spark):
    pyramid = spark.createDataFrame([(1, 1, 7000, None), (2, 2, 3000, 7000)], "cell long, res int, place_count long, parent_count long")
    thresholds = spark.range(1, 5001).withColumnRenamed("id", "threshold")
    found = K.sweep_clusters(pyramid, thresholds).collect()
    assert {r["cell"] for r in found} == {2}
    assert sorted(r["threshold"] for r in found) == list(range(3000, 5001))


def test_reports_and_mismatch_rates_agree_with_single_threshold_jobs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rates = {r["res"]: r for r in cj.boundary_mismatch_rates(spark, root).where("threshold = 50").collect()}
    pairs = {r["res"]: r["count"] for r in cj.places_by_cell(spark, root, 50).groupBy("res").count().collect()}
    wrong = cj.boundary_mismatches(spark, root, 50, k=1_000_000).groupBy("res").count().collect()
    assert rates.keys() == pairs.keys()
    assert all(r["mismatches"] <= r["pairs"] <= pairs[res] for res, r in rates.items())
    assert all(rates[r["res"]]["mismatches"] <= r["count"] for r in wrong)
    assert sum(r["pairs"] for r in rates.values()) > 0.9 * sum(pairs.values())

    reports = cj.cluster_reports(spark, root).where("threshold = 50").collect()
    total = cj.stats_totals(spark, root, 50).first()
    for name in ("resolution", "decile", "totals"):
        own = [r for r in reports if r["report"] == name]
        assert sum(r["cells"] for r in own) == total["total_cells"]
        assert sum(r["places"] for r in own) == total["total_places"]
