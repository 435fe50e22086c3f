"""Containment: the band join against a brute-force ray test on hand-made shapes."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from geoweave.operators import containment as CT
from geoweave.operators.enclosure import enclosing_pairs


def ring(pts):
    pts = list(pts)
    return [{"x": float(x), "y": float(y)} for x, y in pts + [pts[0]]]


# A diamond of radius 6 with a square hole, an island inside the hole, a
# square, and a two-part area with parts either side of longitude 180.
DIAMOND = [ring([(6, 0), (0, 6), (-6, 0), (0, -6)]),
           ring([(-0.0625, -0.0625), (0.0625, -0.0625), (0.0625, 0.0625), (-0.0625, 0.0625)])]
ISLAND = [ring([(-0.03125, -0.03125), (0.03125, -0.03125), (0.03125, 0.03125), (-0.03125, 0.03125)])]
SQUARE = [ring([(-7, -7), (7, -7), (7, 7), (-7, 7)])]
WEST = [ring([(179, 10), (180, 10), (180, 12), (179, 12)])]
EAST = [ring([(-180, 10), (-179, 10), (-179, 12), (-180, 12)])]
AREAS = [(1, [DIAMOND, ISLAND]), (2, [SQUARE]), (3, [WEST, EAST])]


def brute(px, py, polygons, margin=0.0):
    covered = False
    for part in polygons:
        odd, edge = False, False
        for r in part:
            for a, b in zip(r, r[1:]):
                x1, y1, x2, y2 = a["x"], a["y"], b["x"], b["y"]
                if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                    odd = not odd
                cr = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
                if cr == 0 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2):
                    edge = True
                if margin > 0:
                    dx, dy = x2 - x1, y2 - y1
                    l2 = dx * dx + dy * dy
                    t = 0.0 if l2 == 0 else min(max(((px - x1) * dx + (py - y1) * dy) / l2, 0.0), 1.0)
                    if (px - x1 - t * dx) ** 2 + (py - y1 - t * dy) ** 2 <= margin * margin:
                        edge = True
        covered |= odd or edge
    return covered


def points():
    special = [(0, 0), (0.0625, 0), (0.0625, 0.0625), (0.05, 0.05), (0.03125, 0), (0.01, 0.01),
               (6, 0), (3, 3), (0, 6), (-6, 0), (7, 7), (7, 0), (-7, 3), (0, -7.001), (6.0001, 0),
               (179.5, 11), (-179.5, 11), (180, 11), (0, 3), (-3, 0)]
    rng = np.random.default_rng(0)
    grid = [(a / 16.0, b / 16.0) for a, b in rng.integers(-130, 130, (3000, 2))]
    return special + grid + [(179 + a / 8.0, 9 + b / 8.0) for a, b in rng.integers(0, 24, (200, 2))]


def frames(spark):
    pts = [(i, float(x), float(y)) for i, (x, y) in enumerate(points())]
    pdf = spark.createDataFrame(pts, "place_row long, lon double, lat double")
    rows = []
    for aid, polys in AREAS:
        xs = [v["x"] for p in polys for r in p for v in r]
        ys = [v["y"] for p in polys for r in p for v in r]
        rows.append((aid, polys, min(xs), min(ys), max(xs), max(ys)))
    adf = spark.createDataFrame(rows, "area_row long, polygons array<array<array<struct<x:double,y:double>>>>, "
                                      "xmin double, ymin double, xmax double, ymax double")
    return pts, pdf, adf


@pytest.mark.parametrize("margin", [0.0, 0.01, 0.5])
def test_band_join_matches_brute_force(spark, margin):
    pts, pdf, adf = frames(spark)
    got = {(r["place_row"], r["area_row"]) for r in CT.covered_pairs(pdf, adf, margin).collect()}
    want = {(i, aid) for i, x, y in pts for aid, polys in AREAS if brute(x, y, polys, margin)}
    assert got == want


def test_boundary_cases(spark):
    pts, pdf, adf = frames(spark)
    got = {(r["place_row"], r["area_row"]) for r in CT.covered_pairs(pdf, adf).collect()}
    assert (0, 1) in got          # inside the island inside the hole
    assert (1, 1) in got          # on the hole's edge
    assert (3, 1) not in got      # strictly inside the hole
    assert (6, 1) in got and (7, 1) in got   # on a vertex, on an edge
    assert (14, 1) not in got     # just outside
    assert (15, 3) in got and (16, 3) in got and (17, 3) in got


def test_bbox_pairs_superset(spark):
    pts, pdf, adf = frames(spark)
    boxes = {(r["place_row"], r["area_row"]) for r in CT.bbox_pairs(pdf, adf).collect()}
    covered = {(r["place_row"], r["area_row"]) for r in CT.covered_pairs(pdf, adf).collect()}
    assert covered <= boxes
    want = set()
    for i, x, y in pts:
        for aid, polys in AREAS:
            xs = [v["x"] for p in polys for r in p for v in r]
            ys = [v["y"] for p in polys for r in p for v in r]
            if min(xs) <= x <= max(xs) and min(ys) <= y <= max(ys):
                want.add((i, aid))
    assert boxes == want


def test_result_independent_of_partitioning(spark):
    pts, pdf, adf = frames(spark)
    a = {tuple(r) for r in CT.covered_pairs(pdf.repartition(7), adf.repartition(3)).collect()}
    b = {tuple(r) for r in CT.covered_pairs(pdf.coalesce(1), adf.coalesce(1)).collect()}
    assert a == b


def test_outlines_are_never_sent_whole_to_every_task(spark, store):
    _, pdf, adf = frames(spark)
    for name, rows in (("points", pdf), ("areas", adf.withColumn("rank", F.col("area_row")))):
        rows.write.parquet(f"{store}/{name}")  # files have a size, by which the planner chooses joins
    pdf, adf = (spark.read.parquet(f"{store}/{name}") for name in ("points", "areas"))
    for pairs in (CT.covered_pairs(pdf, adf), enclosing_pairs(adf, "rank")):
        assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_tested_pairs_stay_where_they_met_their_edges(spark):
    _, pdf, adf = frames(spark)
    plan = CT.covered_pairs(pdf, adf)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(area_row" in plan and "hashpartitioning(place_row" not in plan
