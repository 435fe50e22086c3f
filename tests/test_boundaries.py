"""Areas in areas and places in areas: against the geometry library that Spark brings along, and on made-up squares."""

from __future__ import annotations

import math
import random
import struct

import numpy as np
import pytest
from geoweave.plans import boundary_jobs as bj
from tests.test_ingest import RAW_AREA, RAW_PLACE, pt

RELEASE = "r1"


def star(draw, corners, x, y, radius, snap):
    """A ring around a point; with ``snap`` its corners lie on a grid, so that rings often touch."""
    ring = []
    for k in range(corners):
        angle, r = 2 * math.pi * k / corners, radius * (0.5 + draw.random() / 2)
        corner = (x + r * math.cos(angle), y + r * math.sin(angle))
        corner = tuple(round(c / snap) * snap for c in corner) if snap else corner
        if not ring or ring[-1] != corner:
            ring.append(corner)
    return [*ring, ring[0]] if ring[-1] != ring[0] else ring


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


def wkb_polygon(*rings):
    return b"\x01" + struct.pack("<II", 3, len(rings)) + b"".join(
        struct.pack("<I", len(r)) + b"".join(struct.pack("<dd", *v) for v in r) for r in rings)


def area(key, geometry, subtype, level, division=None, country="XA", region=None, kind="land"):
    return (key, geometry, None, kind, subtype, country, region, level, division or f"d-{key}", None, None, RELEASE)


AREAS = [
    area("land", wkb_polygon(box(0, 0, 10, 10), box(4, 4, 5, 5)), "country", 2, "xa"),
    area("sea", wkb_polygon(box(-1, -1, 12, 12)), "country", 2, "xa", kind="maritime"),
    area("touching", wkb_polygon(box(0, 0, 3, 10)), "region", 4),
    area("over the border", wkb_polygon(box(8, 8, 10 + 2 ** -40, 9)), "region", 4),
    area("over the hole", wkb_polygon(box(3, 3, 6, 6)), "county", 6),
    area("in the hole", wkb_polygon(box(4, 4, 5, 5)), "locality", 8),
    area("beside the hole", wkb_polygon(box(5, 4, 6, 5)), "locality", 8, "b"),
    area("beside the hole", wkb_polygon(box(5, 4, 6, 5)), "locality", 8, "a"),
    area("no level", wkb_polygon(box(1, 1, 2, 2)), "region", None),
    area("no outline", None, "region", 4),
]
POINTS = {"in the sea": (11, 11), "on the border": (10, 1), "touching": (1.5, 1.5), "in the hole": (4.5, 4.5), "beside": (5.5, 4.5),
          "far away": (50, 50), "no point": None}


@pytest.fixture()
def root(spark, store):
    places = [(k, p and pt(*p), None, None, "cafe" if "the" in k else None, None, None, None, None, None, None, RELEASE) for k, p in POINTS.items()]
    spark.createDataFrame([*places, places[4]], RAW_PLACE).repartition(2).write.parquet(f"{store}/place_raw.parquet")
    spark.createDataFrame(AREAS, RAW_AREA).repartition(3).write.parquet(f"{store}/division_area_raw.parquet")
    return store


def test_ancestry_of_touching_areas_and_holes(spark, root):
    assert sorted(map(tuple, bj.division_ancestry(spark, root).collect())) == sorted([
        ("touching", 4, "land", 2), ("touching", 4, "sea", 2), ("over the border", 4, "sea", 2), ("over the hole", 6, "sea", 2),
        ("in the hole", 8, "sea", 2), ("in the hole", 8, "over the hole", 6),
        ("beside the hole", 8, "land", 2), ("beside the hole", 8, "sea", 2), ("beside the hole", 8, "over the hole", 6)])


def test_each_place_has_its_smallest_areas(spark, root):
    got = sorted(map(tuple, bj.place_division_hierarchy(spark, root).collect()))
    assert got == sorted([
        ("in the sea", "xa", None, None, None, None), ("on the border", "xa", None, None, None, None),
        ("touching", "xa", "d-no level", None, None, None), ("in the hole", "xa", None, "d-over the hole", "d-in the hole", None),
        *[("beside", "xa", None, "d-over the hole", "a", None)] * 2, ("far away", *[None] * 5), ("no point", *[None] * 5)])


def test_addresses_that_disagree_with_the_location(spark, store):
    square = wkb_polygon(box(0, 0, 4, 4))
    areas = [area("a", square, "country", 2, country="xa"), area("b", wkb_polygon(box(3, 0, 9, 4)), "country", 2, country="XB"),
             area("c", square, "region", 4, region="XA-01"), area("d", square, "region", 4, region=None), area("e", square, "county", 6, country="XC")]
    lies = {"right": (1, 1, "Xa", "xa-01"), "wrong": (1, 1, "xb", "XA-02"), "either": (3.5, 1, "XB", None), "neither": (3.5, 1, "XC", "XA-01"),
            "spaced": (1, 1, "XA ", None), "outside": (20, 20, "XB", "XB-01"), "no region here": (8, 1, "XB", "XA-01"), None: (1, 1, "XB", None)}
    places = [(k, pt(x, y), None, [(c, r, None), ("XZ", "XZ-09", None)], None, None, None, None, None, None, None, RELEASE)
              for k, (x, y, c, r) in lies.items()]
    bare = [("no address", pt(1, 1), None, a, None, None, None, None, None, None, None, RELEASE) for a in (None, [])]
    spark.createDataFrame([*places, places[1], *bare], RAW_PLACE).repartition(2).write.parquet(f"{store}/place_raw.parquet")
    spark.createDataFrame(areas, RAW_AREA).write.parquet(f"{store}/division_area_raw.parquet")
    found = sorted(((r["place_id"], r["level"], r["stated"], *r["located"]) for r in bj.address_mismatches(spark, store).collect()), key=str)
    assert found == sorted([
        *[("wrong", "country", "XB", "XA"), ("wrong", "region", "XA-02", "XA-01")] * 2, ("neither", "country", "XC", "XA", "XB"),
        ("spaced", "country", "XA ", "XA"), (None, "country", "XB", "XA")], key=str)


def test_places_count_once_per_group_of_areas(spark, root):
    counts = {tuple(r)[:4]: r["place_count"] for r in bj.category_rollup(spark, root).collect()}
    assert counts == {
        ("XA", None, 2, "cafe"): 3, ("XA", None, 2, None): 3, ("XA", None, 4, None): 1, ("XA", None, None, None): 1,
        ("XA", None, 6, "cafe"): 1, ("XA", None, 6, None): 2, ("XA", None, 8, "cafe"): 1, ("XA", None, 8, None): 2}


def test_outline_accuracy_adds_up(spark, data_dir):
    from geoweave.plans import containment_jobs as ct
    root = f"{data_dir}/sf0.001"
    members = {}
    for r in ct.outline_pairs(spark, root, bj.O.OUTLINES).collect():
        members.setdefault((r["division_id"], r["outline"]), set()).add(r["place_row"])
    rows = bj.outline_accuracy(spark, root).collect()
    ids = {r["id"] for r in ct.area_rows(spark, root).collect()}
    assert len(rows) == 3 * len(ids) and any(r["extra"] for r in rows)
    for r in rows:
        exact, own = members.get((r["id"], "exact"), set()), members.get((r["id"], r["outline"]), set())
        assert (r["exact_count"], r["missed"], r["extra"]) == (len(exact), len(exact - own), len(own - exact))


def test_places_in_areas_that_share_an_id_count_once(spark, store):
    from geoweave.plans import containment_jobs as ct
    areas = [area(k, wkb_polygon(box(*b)), "county", 6) for k, b in
             (("twice", (0, 0, 4, 4)), ("twice", (2, 0, 9, 4)), ("once", (0, 0, 9, 4)), ("empty", (20, 20, 21, 21)), (None, (0, 0, 9, 4)))]
    places = [("p", pt(x, 1), None, None, None, None, None, None, None, None, None, RELEASE) for x in (1, 3, 3, 8, 15)]
    spark.createDataFrame(places, RAW_PLACE).write.parquet(f"{store}/place_raw.parquet")
    spark.createDataFrame(areas, RAW_AREA).write.parquet(f"{store}/division_area_raw.parquet")
    counts = {tuple(r) for r in ct.division_counts_by_outline(spark, store).collect()}
    assert counts == {(k, o, n) for k, n in (("twice", 4), ("once", 4), ("empty", 0)) for o in bj.O.OUTLINES}
    accuracy = {tuple(r) for r in bj.outline_accuracy(spark, store).collect()}
    assert accuracy == {(k, o, n, 0, 0) for k, n in (("twice", 4), ("once", 4), ("empty", 0)) for o in bj.O.OUTLINES[1:]}


def test_places_are_sought_in_areas_by_position_alone(spark, data_dir, monkeypatch):
    """Each place is sent once for every size of tile, so ids and names must not go with it."""
    from geoweave.plans import containment_jobs as ct
    sent, search = [], bj.CT.covered_pairs

    def seen(points, areas, *args, **more):
        sent.append([*points.columns, *more.get("point_cols", ())])
        return search(points, areas, *args, **more)

    monkeypatch.setattr(bj.CT, "covered_pairs", seen)
    for job in (ct.division_place_counts, ct.places_in_preserved, bj.outline_accuracy):
        job(spark, f"{data_dir}/sf0.001")
    assert sent == [["place_row", "lon", "lat"]] * 3
