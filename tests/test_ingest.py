"""Ingest: flattening, release choice, constraint checks and stored loads."""

from __future__ import annotations

import json
import os
import struct

import pytest
from pyspark.sql import functions as F

from geoweave.operators import ingest
from geoweave.plans import ingest_jobs as ij
from geoweave.sources import tables

RAW_PLACE = ("id string, geometry binary, names struct<primary:string>, "
             "addresses array<struct<country:string,region:string,locality:string>>, basic_category string, "
             "confidence double, websites array<string>, emails array<string>, phones array<string>, "
             "sources array<struct<dataset:string,record_id:string>>, "
             "bbox struct<xmin:float,xmax:float,ymin:float,ymax:float>, release string")
RAW_AREA = ("id string, geometry binary, names struct<primary:string>, class string, subtype string, "
            "country string, region string, admin_level int, division_id string, "
            "sources array<struct<dataset:string,record_id:string>>, "
            "bbox struct<xmin:float,xmax:float,ymin:float,ymax:float>, release string")


def pt(x, y, little=True):
    bo = "<" if little else ">"
    return (b"\x01" if little else b"\x00") + struct.pack(bo + "Idd", 1, x, y)


def square(little=True):
    bo = "<" if little else ">"
    ring = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    return (b"\x01" if little else b"\x00") + struct.pack(bo + "III", 3, 1, 5) + b"".join(
        struct.pack(bo + "dd", *v) for v in ring)


def place_rows():
    # Made-up records covering null lists, several addresses, NUL and non-Latin text.
    return [
        ("a", pt(1, 2), {"primary": "Caf\u0000e"}, [{"country": "XA", "region": "XA-01", "locality": "X"},
                                                   {"country": "QM", "region": None, "locality": None}],
         "cafe", 0.5, ["w"], [], None, [{"dataset": "osm", "record_id": "n1@2"}],
         {"xmin": 0.1, "xmax": 0.2, "ymin": 0.3, "ymax": 0.4}, "2026-03-18.9"),
        ("b", pt(3, 4, little=False), None, [], "bar", None, None, None, None, None, None, "2026-03-18.9"),
        ("b", square(), {"primary": "Ωμέγα"}, None, "bar", 1.0, None, None, None, [], None, "2026-03-18.9"),
        (None, None, {"primary": None}, None, None, None, None, None, None, None, None, "2026-03-18.9"),
        ("c", pt(5, 6), {"primary": "new"}, None, "shop", 0.1, None, None, None, None, None, "2026-03-18.10"),
    ]


def area_rows():
    return [
        ("d1", square(), {"primary": "Land "}, "land", "country", "XA", None, 2, "div1",
         [{"dataset": "osm", "record_id": "r123@7"}], None, "2026-03-18.9"),
        ("d2", square(little=False), {"primary": "Sea"}, "maritime", "country", "XA", None, 2, "div1",
         [{"dataset": "other", "record_id": "w55"}], None, "2026-03-18.9"),
        ("d3", None, None, "land", "region", "XA", "XA-01", None, "div2", None, None, "2026-04-15.0"),
    ]


@pytest.fixture()
def root(spark, store):
    spark.createDataFrame(place_rows(), RAW_PLACE).write.parquet(os.path.join(store, "place_raw.parquet"))
    spark.createDataFrame(area_rows(), RAW_AREA).write.parquet(os.path.join(store, "division_area_raw.parquet"))
    return store


def test_latest_release_is_text_order(spark, root):
    assert ij.latest_release(spark, root).first()["release"] == "2026-03-18.9"


def test_no_release_fails(spark, store):
    spark.createDataFrame([], RAW_PLACE).write.parquet(os.path.join(store, "place_raw.parquet"))
    with pytest.raises(tables.NoReleaseError):
        ij.latest_release(spark, store)


def test_flatten_places(spark, root):
    rows = {r["id"]: r for r in ij.import_places(spark, root).collect()}
    a = rows["a"]
    assert a["name"] == "Cafe" and (a["primary_country"], a["primary_region"]) == ("XA", "XA-01")
    assert json.loads(a["websites"]) == ["w"] and json.loads(a["emails"]) == [] and a["phones"] is None
    assert json.loads(a["sources"]) == [{"dataset": "osm", "record_id": "n1@2"}]
    assert json.loads(a["bbox"])["xmin"] == pytest.approx(0.1, rel=1e-6)
    assert (a["lon"], a["lat"]) == (1.0, 2.0)
    assert ij.import_places(spark, root).count() == 4
    b = [r for r in ij.import_places(spark, root).collect() if r["id"] == "b"]
    assert sorted((r["lon"], r["primary_country"]) for r in b if r["lon"] is not None) == [(3.0, None)]


def test_flatten_divisions(spark, root):
    rows = {r["id"]: r for r in ij.import_divisions(spark, root).collect()}
    assert set(rows) == {"d1", "d2"}
    assert rows["d1"]["osm_id"] == "r123" and rows["d2"]["osm_id"] == "w55"
    assert rows["d2"]["xmax"] == 1.0 and len(rows["d2"]["polygons"][0][0]) == 5


def test_constraint_checks(spark, root):
    got = {(r["problem"], r["id"]): r["rows"] for r in ij.place_constraint_check(spark, root).collect()}
    assert got == {("null_id", None): 1, ("duplicate_id", "b"): 2, ("not_point", "b"): 1}
    assert ij.division_constraint_check(spark, root).count() == 0


def test_load_release_skips_and_fails(spark, root, store):
    out = {r["table"]: (r["action"], r["rows"]) for r in ij.load_release(spark, root, store=store).collect()}
    assert out == {"divisions": ("loaded", 2), "places": ("failed", None)}
    again = {r["table"]: r["action"] for r in ij.load_release(spark, root, store=store).collect()}
    assert again == {"divisions": "skipped", "places": "failed"}
    dropped = {r["table"]: r["action"] for r in ij.load_release(spark, root, ["divisions"], drop=True,
                                                                  store=store).collect()}
    assert dropped == {"divisions": "loaded"}


def test_point_decoding_all_releases(spark, root):
    rows = ij.place_coordinates(spark, root).collect()
    assert len(rows) == 5
    assert sorted(r["geometry_type"] or "-" for r in rows) == ["-", "Point", "Point", "Point", "Polygon"]


def test_strip_nul(spark):
    df = spark.createDataFrame([("a\u0000b",)], "s string")
    assert df.select(ingest.strip_nul(F.col("s"))).first()[0] == "ab"


def test_case_files_tell_empty_text_from_null(spark, store):
    from geoweave.sources import writers
    rows = [(1, ""), (2, None), (3, ' a "b" ')]
    writers.write_cases(spark.createDataFrame(rows, "id int, label string"), store + "/cases")
    assert sorted(map(tuple, writers.read_cases(spark, store + "/cases", "id int, label string").collect())) == rows


def test_clustered_files_cover_compact_areas(spark, root, store):
    stored = ij.clustered_place_store(spark, root, store, files=8)
    assert stored.count() == ij.import_places(spark, root).count()
    boxes = stored.groupBy(F.input_file_name()).agg(
        ((F.max("lon") - F.min("lon")) * (F.max("lat") - F.min("lat"))).alias("area"))
    assert boxes.count() > 1
    assert boxes.agg(F.sum("area")).first()[0] < 360 * 180
