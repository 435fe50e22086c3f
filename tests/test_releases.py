"""Published releases, clean loads, release profiles and stored results, on small made-up tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from geoweave.plans import containment_jobs as ct
from geoweave.plans import ingest_jobs as ij
from geoweave.sources import tables
from tests.test_ingest import RAW_AREA, RAW_PLACE, area_rows, place_rows, pt, square


def publish(spark, root, release, places=None, areas=None):
    for rows, schema, folder in ((places, RAW_PLACE, "theme=places/type=place"), (areas, RAW_AREA, "theme=divisions/type=division_area")):
        if rows is not None:
            spark.createDataFrame(rows, schema).drop("release").write.parquet(f"{root}/release/{release}/{folder}")


def test_newest_release_with_places_is_imported(spark, store):
    publish(spark, store, "2026-03-18.10", place_rows()[4:], area_rows()[2:])
    publish(spark, store, "2026-03-18.9", place_rows()[:4], area_rows()[:2])
    publish(spark, store, "2026-04-15.0", None, area_rows())
    got = sorted((tuple(r) for r in ij.import_published(spark, store).collect()), key=str)
    place, area = ("places", "place", "2026-03-18.9"), ("divisions", "division_area", "2026-03-18.9")
    assert got == sorted([
        (*place, "a", "Cafe", "XA", "XA-01", 1.0, 2.0, 1.0, 2.0), (*place, "b", None, None, None, 3.0, 4.0, 3.0, 4.0),
        (*place, "b", "Ωμέγα", None, None, 0.0, 0.0, 1.0, 1.0), (*place, None, None, None, None, None, None, None, None),
        (*area, "d1", "Land ", "XA", None, 0.0, 0.0, 1.0, 1.0), (*area, "d2", "Sea", "XA", None, 0.0, 0.0, 1.0, 1.0)], key=str)


def test_releases_without_places_fail(spark, store):
    publish(spark, store, "2026-04-15.0", None, area_rows())
    with pytest.raises(tables.NoReleaseError):
        ij.import_published(spark, store)


def place(key, geometry, name, confidence):
    return (key, geometry, {"primary": name}, None, "cafe", confidence, None, None, None, None, None, "r1")


def test_clean_places_and_those_set_aside(spark, store):
    rows = [place(None, pt(0, 0), "no id", 0.9), place(None, square(), "no id, area", 1.0),
            place("a", pt(1, 1), "low", 0.2), place("a", pt(1, 2), "high", 0.8), place("a", square(), "area", 0.9), place("a", None, "null", None),
            place("b", None, "no geometry", None), place("c", pt(2, 2), "tie", 0.5), place("c", pt(2, 2), "tie", 0.5), place("C", square(), "only area", 0.5)]
    spark.createDataFrame(rows, RAW_PLACE).repartition(3).write.parquet(f"{store}/place_raw.parquet")
    for _ in range(2):
        kept = ij.load_clean_places(spark, store, store + "/out")
        assert kept.columns == ij.flat_places(spark, store).columns
        assert sorted((r["id"], r["name"]) for r in kept.collect()) == [("a", "high"), ("b", "no geometry"), ("c", "tie")]
        aside = ij.places_set_aside(spark, store, store + "/out")
        assert Counter((r["name"], r["reason"]) for r in aside.collect()) == Counter({
            ("no id", "null_id"): 1, ("no id, area", "null_id"): 1, ("area", "not_point"): 1, ("only area", "not_point"): 1,
            ("low", "duplicate_id"): 1, ("null", "duplicate_id"): 1, ("tie", "duplicate_id"): 1})


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_release_profile(spark, data_dir, size):
    root = os.path.join(data_dir, size)
    places = spark.read.parquet(f"{root}/place_raw.parquet").withColumns({
        "name": F.col("names.primary"), **{f"primary_{c}": F.try_element_at("addresses", F.lit(1))[c] for c in ("country", "region", "locality")}}).collect()
    areas = spark.read.parquet(f"{root}/division_area_raw.parquet").withColumns({
        "name": F.col("names.primary"), "osm_id": F.try_element_at("sources", F.lit(1))["record_id"]}).collect()
    want = {}
    for table, rows, columns in (("places", places, ij.ingest.PLACE_COLUMNS[:-2]), ("divisions", areas, ij.ingest.DIVISION_COLUMNS[:-5])):
        for release, total in Counter(r["release"] for r in rows).items():
            own = [r for r in rows if r["release"] == release]
            for column in columns:
                n = sum(r[column] is None for r in own)
                want[release, table, "null", column] = (n, n / total)
            measure, column = ("category", "basic_category") if table == "places" else ("subtype", "subtype")
            for value, n in Counter(r[column] for r in own if r[column] is not None).items():
                want[release, table, measure, value] = (n, n / total)
            if table == "divisions":
                countries = {r["country"] for r in own if r["subtype"] == "country"}
                regions = {(r["country"], r["region"]) for r in own if r["subtype"] == "region" and r["region"] is not None}
                for subtype, n in Counter(r["subtype"] for r in own).items():
                    fine = sum(r["country"] in countries and (subtype == "country" or (r["country"], r["region"]) in regions)
                               for r in own if r["subtype"] == subtype)
                    want[release, table, "hierarchy", subtype] = (fine, fine / n)
    got = ij.release_profile(spark, root).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:4]: tuple(r)[4:] for r in got} == {k: (n, pytest.approx(s)) for k, (n, s) in want.items()}


def test_resumed_sweep_adds_to_the_same_results(spark, data_dir, store, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    calls = []

    def totals(spark, root, ids):
        """Stands for the containment work: a total that tells which run computed it."""
        calls.append({r["id"] for r in ids.collect()})
        return ids.select("id", F.lit("exact").alias("outline"), F.lit(len(calls)).cast("long").alias("total"))

    monkeypatch.setattr(ct, "case_totals", totals)
    pending = {r["id"] for r in ct.pending_cases(spark, root).collect()}
    assert {r["id"] for r in ct.resume_containment_sweep(spark, root, store).collect()} == pending == set().union(*calls)
    resumed = len(calls)
    swept = ct.containment_sweep(spark, root, store).collect()
    cases = {r["id"] for r in tables.read_table(spark, root, tables.CASE_REQUEST).collect()}
    assert len(swept) == len(cases) and {r["id"] for r in swept} == cases
    assert all((r["total"] <= resumed) == (r["id"] in pending) for r in swept)
    assert sum(map(len, calls)) == len(cases)
    lines = spark.read.text(ct._results_path(spark, store, "sweep_results", root))
    first_run = lines.where("value = '\"id\",\"outline\",\"total\"'").select(F.input_file_name()).distinct().count()
    assert 1 <= first_run <= 4  # only files of the first write have a header


def test_long_sweeps_meet_the_places_a_few_times_only(spark, store, monkeypatch):
    calls = []

    def totals(spark, root, ids):
        """Stands for the containment work."""
        calls.append(ids.count())
        return ids.select("id", F.lit("exact").alias("outline"), F.lit(0).cast("long").alias("total"))

    monkeypatch.setattr(ct, "case_totals", totals)
    ct.run_sweep(spark, "", spark.range(2000).select(F.col("id").cast("string")), f"{store}/results")
    assert sum(calls) == 2000 and 1 < len(calls) <= ct.MOST_GROUPS


def test_bounds_of_points_and_areas(spark):
    df = spark.createDataFrame([(pt(1, 2, little=False),), (square(),), (None,)], "g binary")
    assert [tuple(r["b"]) for r in df.select(ij.C.bounds_of(F.col("g")).alias("b")).collect()] == \
        [(1.0, 2.0, 1.0, 2.0), (0.0, 0.0, 1.0, 1.0), (None,) * 4]
