"""Spark column functions for geometry and grid work.

Decoding and H3 indexing run as Arrow-batched UDFs (one NumPy call per batch);
everything else, such as parents, hex export framing, vertex counts and
areas, is expressed with built-in Spark SQL functions so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.functions import hexgrid, wkb

POINT_STRUCT = T.StructType([
    T.StructField("geometry_type", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])
VERTEX = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POLYGONS = T.ArrayType(T.ArrayType(T.ArrayType(VERTEX)))
OUTLINE_STRUCT = T.StructType([
    T.StructField("polygons", POLYGONS),
    T.StructField("parts", T.IntegerType()),
    T.StructField("rings", T.IntegerType()),
    T.StructField("xmin", T.DoubleType()),
    T.StructField("ymin", T.DoubleType()),
    T.StructField("xmax", T.DoubleType()),
    T.StructField("ymax", T.DoubleType()),
])


@F.arrow_udf(POINT_STRUCT)
def _point_udf(geometry: pa.Array) -> pa.Array:
    return wkb.point_columns(geometry)


@F.arrow_udf(OUTLINE_STRUCT)
def _outline_udf(geometry: pa.Array) -> pa.Array:
    return wkb.decode_polygons(geometry)


BOUNDS_STRUCT = T.StructType([T.StructField(c, T.DoubleType()) for c in ("xmin", "ymin", "xmax", "ymax")])


@F.arrow_udf(BOUNDS_STRUCT)
def _bounds_udf(geometry: pa.Array) -> pa.Array:
    points, outlines = wkb.point_columns(geometry), wkb.decode_polygons(geometry)
    return pa.StructArray.from_arrays([pc.coalesce(points.field(p), outlines.field(c))
                                       for p, c in zip(("lon", "lat") * 2, BOUNDS_STRUCT.names, strict=True)], BOUNDS_STRUCT.names)


@F.arrow_udf(T.BinaryType())
def _little_endian_udf(geometry: pa.Array) -> pa.Array:
    return wkb.to_little_endian(geometry)


@F.arrow_udf(T.BinaryType())
def _ewkb_4326_udf(geometry: pa.Array) -> pa.Array:
    return wkb.add_srid(geometry, 4326)


def _float_array(a: pa.Array) -> np.ndarray:
    return np.asarray(a.to_numpy(zero_copy_only=False), dtype=np.float64)


@F.arrow_udf(T.LongType())
def _cell_udf(lat: pa.Array, lng: pa.Array, res: pa.Array) -> pa.Array:
    la = _float_array(lat)
    lo = _float_array(lng)
    r = np.asarray(res.fill_null(-1).to_numpy(zero_copy_only=False), dtype=np.int64)
    ok = np.isfinite(la) & np.isfinite(lo) & (r >= 0) & (r <= 15)
    out = np.full(len(la), -1, dtype=np.int64)
    if ok.any():
        out[ok] = hexgrid.cells_at(la[ok], lo[ok], r[ok])
    return pa.array(out, mask=out < 0, type=pa.int64())


POINT_CELLS_STRUCT = T.StructType([
    T.StructField("geometry_type", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("cells", T.ArrayType(T.LongType())),
])


def point_and_cells(geometry: Column, resolutions: list[int]) -> Column:
    """Struct(geometry_type, lon, lat, cells): WKB decoded and H3-indexed at each resolution in one pass.

    ``cells`` is null without a finite point.
    """
    wanted = [int(r) for r in resolutions]

    @F.arrow_udf(POINT_CELLS_STRUCT)
    def _decode_and_index(geometry: pa.Array) -> pa.Array:
        points = wkb.point_columns(geometry)
        x, y = (_float_array(points.field(c)) for c in ("lon", "lat"))
        fine = np.isfinite(x) & np.isfinite(y)
        found = np.zeros((len(x), len(wanted)), np.int64)
        for k, cells in enumerate(hexgrid.cells_at_each(y[fine], x[fine], wanted)):
            found[fine, k] = cells
        offsets = pa.array(np.arange(len(x) + 1) * len(wanted), pa.int32())
        lists = pa.ListArray.from_arrays(offsets, pa.array(found.ravel()), mask=pa.array(~fine))
        return pa.StructArray.from_arrays([*(points.field(c) for c in ("geometry_type", "lon", "lat")), lists], POINT_CELLS_STRUCT.names)

    return _decode_and_index.asNondeterministic()(geometry)


CENTER_STRUCT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])


@F.arrow_udf(CENTER_STRUCT)
def _center_udf(cell: pa.Array) -> pa.Array:
    c = np.asarray(cell.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    valid = np.asarray(cell.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    lat = np.full(len(c), np.nan)
    lng = np.full(len(c), np.nan)
    if valid.any():
        lat[valid], lng[valid] = hexgrid.centers(c[valid])
    bad = ~valid
    return pa.StructArray.from_arrays(
        [pa.array(lng, mask=bad), pa.array(lat, mask=bad)], names=["lon", "lat"])


BOUNDARY = T.ArrayType(VERTEX)


@F.arrow_udf(BOUNDARY)
def _boundary_udf(cell: pa.Array) -> pa.Array:
    valid = np.asarray(cell.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    c = np.asarray(cell.fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    sizes, lat, lng = hexgrid.boundaries(c[valid])
    ends = np.cumsum(sizes)
    closed = np.insert(np.arange(len(lat)), ends, ends - sizes)  # each ring ends where it began
    lengths = np.zeros(len(c), np.int64)
    lengths[valid] = sizes + 1
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    pts = pa.StructArray.from_arrays([pa.array(lng[closed]), pa.array(lat[closed])], names=["x", "y"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pts, mask=pa.array(~valid))


# The decoders are deterministic, but marking them otherwise keeps the
# optimizer from copying them into pushed-down filters, where each copy
# would decode and index the geometry again.
_point_once = _point_udf.asNondeterministic()
_outline_once = _outline_udf.asNondeterministic()
_bounds_once = _bounds_udf.asNondeterministic()
_cell_once = _cell_udf.asNondeterministic()


def point_of(geometry: Column) -> Column:
    """Struct(geometry_type, lon, lat) decoded from a WKB column."""
    return _point_once(geometry)


def outline_of(geometry: Column) -> Column:
    """Struct(polygons, parts, rings, xmin, ymin, xmax, ymax) from WKB."""
    return _outline_once(geometry)


def bounds_of(geometry: Column) -> Column:
    """Struct(xmin, ymin, xmax, ymax) of a point's or outline's vertices, from WKB."""
    return _bounds_once(geometry)


def hex_wkb(geometry: Column) -> Column:
    """Upper-case hex of the geometry as little-endian WKB."""
    return F.upper(F.hex(_little_endian_udf(geometry)))


def hex_ewkb_4326(geometry: Column) -> Column:
    """Upper-case hex of little-endian EWKB with SRID 4326."""
    return F.upper(F.hex(_ewkb_4326_udf(geometry)))


def h3_cell(lat: Column, lng: Column, res) -> Column:
    """H3 cell (bigint) of a point in degrees at a fixed or per-row resolution."""
    res_col = res if isinstance(res, Column) else F.lit(int(res))
    return _cell_once(lat.cast("double"), lng.cast("double"), res_col.cast("int"))


# Low bits set to 1 below resolution r's digits: (1 << 3 * (15 - r)) - 1, r = 0..15.
_UNUSED_DIGIT_MASKS = [(1 << 3 * (15 - r)) - 1 for r in range(16)]


def h3_parent(cell: Column, res) -> Column:
    """H3 parent by bit arithmetic: keep the first res digits, fill the rest with 7."""
    r = res if isinstance(res, Column) else F.lit(int(res))
    masks = F.array(*[F.lit(m).cast("long") for m in _UNUSED_DIGIT_MASKS])
    unused = F.element_at(masks, r.cast("int") + 1)
    cleared = cell.bitwiseAND(F.lit(~(15 << 52)).cast("long"))
    return cleared.bitwiseOR(F.shiftleft(r.cast("long"), 52)).bitwiseOR(unused)


def h3_resolution(cell: Column) -> Column:
    return F.shiftright(cell, 52).bitwiseAND(F.lit(15)).cast("int")


def h3_center(cell: Column) -> Column:
    """Struct(lon, lat) of the cell centre in degrees."""
    return _center_udf(cell)


def h3_boundary(cell: Column) -> Column:
    """Closed planar ring of the cell outline: array<struct<x: lon, y: lat>>."""
    return _boundary_udf(cell)


def vertex_count(polygons: Column) -> Column:
    """All vertices of all rings of all parts, closing vertices included."""
    return F.size(F.flatten(F.flatten(polygons)))


def ring_area_expr(ring: Column) -> Column:
    """Absolute shoelace area of one ring."""
    n = F.size(ring)
    terms = F.aggregate(
        F.sequence(F.lit(0), n - 2),
        F.lit(0.0).cast("double"),
        lambda acc, i: acc + (F.element_at(ring, i + 1)["x"] * F.element_at(ring, i + 2)["y"]
                              - F.element_at(ring, i + 2)["x"] * F.element_at(ring, i + 1)["y"]))
    return F.when(n >= 2, F.abs(terms) / 2.0).otherwise(F.lit(0.0))


def polygons_area(polygons: Column) -> Column:
    """Planar area: per part, shell minus holes; parts summed."""
    def part_area(part):
        shell = ring_area_expr(F.element_at(part, 1))
        holes = F.aggregate(F.slice(part, 2, F.greatest(F.size(part) - 1, F.lit(0))),
                            F.lit(0.0).cast("double"), lambda acc, r: acc + ring_area_expr(r))
        return F.when(F.size(part) >= 1, shell - holes).otherwise(F.lit(0.0))
    return F.aggregate(polygons, F.lit(0.0).cast("double"), lambda acc, p: acc + part_area(p))


def point_in_ring(px: Column, py: Column, ring: Column) -> Column:
    """Planar point-in-ring with the boundary counting as inside."""
    n = F.size(ring)

    def v(i, c):
        return F.element_at(ring, i + 1)[c]

    idx = F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0)))

    def crosses(i):
        x1, y1, x2, y2 = v(i, "x"), v(i, "y"), v(i + 1, "x"), v(i + 1, "y")
        straddle = (y1 > py) != (y2 > py)
        xint = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
        return straddle & (px < xint)

    def on_edge(i):
        x1, y1, x2, y2 = v(i, "x"), v(i, "y"), v(i + 1, "x"), v(i + 1, "y")
        cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        return ((cross == 0) & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
                & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2)))

    odd = F.aggregate(idx, F.lit(False), lambda acc, i: acc != F.coalesce(crosses(i), F.lit(False)))
    edge = F.exists(idx, lambda i: F.coalesce(on_edge(i), F.lit(False)))
    return F.when(n >= 4, edge | odd).otherwise(F.lit(False))


SIMPLIFIED_STRUCT = T.StructType([
    T.StructField("polygons", POLYGONS),
    T.StructField("points", T.IntegerType()),
])


def simplified(polygons: Column, tolerance: float = 0.01, preserve: bool = False) -> Column:
    """Struct(polygons, points) of the outline simplified by Douglas-Peucker.

    With ``preserve`` every ring is kept with at least four vertices and no
    shortcut may cross another ring segment of the same geometry.
    """
    from geoweave.functions import simplify as S
    tol = float(tolerance)

    @F.arrow_udf(SIMPLIFIED_STRUCT)
    def _simplify(p: pa.Array) -> pa.Array:
        return S.simplify_array(p, tol, preserve)

    return _simplify(polygons)
