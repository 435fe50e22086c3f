"""Near-duplicate vectors by dual traversal of cover trees.

Equal vectors are merged first. The others are dealt to cells, each with a centre
and the largest distance of a member from it. Two cells can hold a close pair only
if their centres are no further apart than both distances and the threshold
together; other cell pairs are dropped. For each cell pair that is left a task grows
a cover tree of either side, with nested nodes of half the radius at each level, and
walks both trees at once under the same bound. Points that no few nodes of half the
radius cover stay one node and are compared as matrices: in many dimensions unrelated
vectors are all about equally far apart, and there no bound can save comparisons.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.common import materialize
from geoweave.llm.components import connected_components

MIN_COSINE = 0.95
#: Vectors in a block, and cells at most; a cell of more than a block is split.
BLOCK, MAX_CELLS = 4096, 1024
#: Vectors from which cell centres are drawn. The cells affect the cost, never the result.
CENTRE_SAMPLE = 8192
#: A node becomes a leaf when it is this small, or when this many smaller nodes do not cover it.
LEAF, MAX_CHILDREN = 64, 32
SLACK = 1e-9


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for v in batch.column("vec").to_pylist():
            x = np.array([np.nan] if not v else v, np.float64)
            out.append(x.tobytes() if np.isfinite(x).all() and x.any() else None)
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, pa.binary())], ["id", "vec"])


def _matrix(column) -> np.ndarray:
    """Unit vectors, scaled by their largest part first so that no square overflows."""
    x = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class Node:
    """Points within ``radius`` of the first of them; without children, a leaf."""

    def __init__(self, x: np.ndarray, points: np.ndarray, limit: float = 2.0):
        self.points, self.children = points, []
        away = distances(x[points], x[points[:1]])[:, 0]
        self.radius = float(away.max())
        if len(points) <= LEAF or self.radius == 0:
            return
        rest, groups = points, []
        while len(rest) and len(groups) < MAX_CHILDREN:
            near = distances(x[rest], x[rest[:1]])[:, 0] <= limit / 2
            groups.append(rest[near])
            rest = rest[~near]
        if not len(rest):
            self.children = [Node(x, g, limit / 2) for g in groups]


def linked(a: Node, b: Node, x: np.ndarray, y: np.ndarray, min_cosine: float, take: Callable) -> None:
    """Calls ``take(i, j)`` with the indices of all linked pairs between two trees."""
    reach = np.sqrt(2 - 2 * min_cosine) + SLACK
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        if distances(x[a.points[:1]], y[b.points[:1]])[0, 0] > a.radius + b.radius + reach:
            continue
        if a.children and (a.radius >= b.radius or not b.children):
            stack += [(c, b) for c in a.children]
        elif b.children:
            stack += [(a, c) for c in b.children]
        else:
            i, j = np.nonzero(x[a.points] @ y[b.points].T >= min_cosine)
            if len(i):
                take(a.points[i], b.points[j])


def _join_blocks(table: pa.Table) -> pa.Table:
    """Per vector of a pair of blocks its links there (copies counted) and a vector it is connected to."""
    first = np.asarray(table.column("side")) == 0
    ids, times = np.asarray(table.column("id")), np.asarray(table.column("times"))
    x = _matrix(table.column("vec"))
    whole = np.arange(len(ids))
    own, other = whole[first], whole[~first]
    counts, root = np.zeros(len(ids), np.int64), whole.copy()

    def take(i: np.ndarray, j: np.ndarray) -> None:
        np.add.at(counts, i, times[j])
        if len(other):
            np.add.at(counts, j, times[i])
        while True:  # labels fall to the least of each component
            low = np.minimum(root[i], root[j])
            before = root.copy()
            for k in (i, j):
                np.minimum.at(root, before[k], low)
                np.minimum.at(root, k, low)
            root[:] = root[root]
            if (root == before).all():
                return

    if len(own):
        tree = Node(x, own)
        linked(tree, Node(x, other) if len(other) else tree, x, x, MIN_COSINE, take)
    found = (counts > 0)
    return pa.table({"id": ids[found], "links": counts[found], "to": ids[root[found]]},
                    schema=pa.schema([("id", pa.int64()), ("links", pa.int64()), ("to", pa.int64())]))


def _cells(sample: list, rows: int) -> np.ndarray:
    """Centres spread over the sample, each furthest from those before it."""
    x = _matrix(pa.array([r[0] for r in sample]))
    picked = [0]
    away = distances(x, x[:1])[:, 0]
    while len(picked) < min(MAX_CELLS, -(-rows // BLOCK), len(x)):
        picked.append(int(away.argmax()))
        away = np.minimum(away, distances(x, x[picked[-1:]])[:, 0])
    return x[picked]


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors link when their cosine, in double precision, is at least 0.95. Null, empty
    and zero vectors, those with a null or non-finite part, and vectors of different
    lengths link with nothing. ``component_id`` is the smallest id reachable. Ids should
    be unique: rows that share one count as one vector in the components. Other
    columns are ignored; an empty table gives an empty result.
    """
    every = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("vec"))
    usable = materialize(every.mapInArrow(_usable, "id long, vec binary").where("vec is not null and id is not null"))
    same = materialize(usable.groupBy("vec").agg(F.min("id").alias("first"), F.count("*").alias("times")))
    plans = []
    for size, rows in same.groupBy(F.length("vec")).count().collect():  # one row per vector length
        own = same.where(F.length("vec") == size)
        centres = _cells(own.select("vec").sample(min(1.0, 2 * CENTRE_SAMPLE / rows), seed=1).limit(CENTRE_SAMPLE).collect()
                         or own.select("vec").limit(1).collect(), rows)

        def assign(batches: Iterator[pa.RecordBatch], centres=centres) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    away = distances(_matrix(batch.column("vec")), centres)
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(away.argmin(1), pa.int32()), pa.array(away.min(1))],
                                                     ["vec", "id", "times", "cell", "away"])

        dealt = materialize(own.select("vec", F.col("first").alias("id"), "times")
                            .mapInArrow(assign, "vec binary, id long, times long, cell int, away double"))
        cells = {r[0]: (r[1], -(-r[2] // BLOCK)) for r in
                 dealt.groupBy("cell").agg(F.max("away"), F.count("*")).collect()}  # at most MAX_CELLS rows
        apart, reach = distances(centres, centres), np.sqrt(2 - 2 * MIN_COSINE) + SLACK
        near = [(c, n, [(d, m) for d, (far, m) in cells.items() if apart[c, d] <= radius + far + reach])
                for c, (radius, n) in cells.items()]
        near = own.sparkSession.createDataFrame(near, "cell int, parts int, near array<struct<cell: int, parts: int>>")
        mine = F.named_struct(F.lit("cell"), F.col("cell"), F.lit("part"), F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        blocks = (dealt.join(near, "cell").select("id", "times", "vec", mine.alias("mine"), F.explode("near").alias("d"))
                  .select("id", "times", "vec", "mine", F.explode(F.transform(F.sequence(F.lit(0), F.col("d.parts") - 1), lambda p: F.named_struct(
                      F.lit("cell"), F.col("d.cell"), F.lit("part"), p))).alias("yours")))
        plans.append(blocks.select("id", "times", "vec", F.least("mine", "yours").alias("low"), F.greatest("mine", "yours").alias("high"),
                                   (F.col("mine") > F.col("yours")).cast("int").alias("side"))
                     .groupBy("low", "high").applyInArrow(_join_blocks, "id long, links long, to long"))
    found = every.sparkSession.createDataFrame([], "id long, links long, to long")
    for p in plans:
        found = found.union(p)
    found = materialize(found)
    copies = usable.join(same, "vec").select("id", "first", "times")
    group = connected_components(found.select("id", "to").union(copies.select("id", "first")), "id", "to") \
        .withColumnRenamed("node", "id")
    links = found.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    links = copies.join(links, "first", "left").groupBy("id").agg(F.max(F.coalesce("links", F.lit(1)) - 1).alias("links"))
    return (every.select("id").join(links, "id", "left").join(group, "id", "left")
            .select("id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))
