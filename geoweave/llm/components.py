"""Connected components of an edge table, by repeated contraction.

In each round every node moves to whichever of itself and its neighbours
ranks lowest in that round's random order, and edges follow their ends. Chains
and stars both shrink by a constant factor a round, so long redirect chains
need a number of rounds that grows with the logarithm of their length. Nothing
is gathered for a node but one minimum, so a hub with very many edges is
combined before the shuffle.

Most rounds have few edges left. Their steps are sent to every task, and edges and
labels keep to as many tasks as they fill, so that such a round moves and writes little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.common import materialize

#: Steps of up to so many edges are sent to every task; a task holds so many edges before more tasks are used.
EDGES_SENT, EDGES_PER_TASK = 100_000, 25_000
#: Rounds whose steps are joined lazily before the labels are written.
ROUNDS_PER_WRITE = 4


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node with an edge to another node.

    ``component`` is the smallest node reachable. Edges count in both
    directions; repeated edges, loops and edges with a null end add nothing. No
    edges give an empty table.
    """
    one = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a <> b")
    live = materialize(one.union(one.select("b", "a")).distinct())
    count, turn = live.count(), 0
    tasks = lambda: count // EDGES_PER_TASK + 1  # no more edges are left after a round than before
    labels = live.select(F.col("a").alias("node"), F.col("a").alias("at")).distinct().coalesce(tasks())
    while count:
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("rank"), F.col(c).alias("to"))
        step = (live.groupBy("a").agg(F.min(rank("b")).alias("near"))
                .select("a", F.least(F.col("near"), rank("a"))["to"].alias("to")))
        if count <= EDGES_SENT:
            step = F.broadcast(step)
        labels = (labels.join(step.withColumnRenamed("a", "at"), "at", "left")
                  .select("node", F.coalesce("to", "at").alias("at")))
        if turn % ROUNDS_PER_WRITE == 0:
            labels = materialize(labels)
        half = live.join(step, "a").select(F.col("b").alias("a"), F.col("to").alias("b"))
        live = materialize(half.join(step, "a").select(F.col("to").alias("a"), "b")
                           .where("a <> b").distinct().coalesce(tasks()))
        count = live.count()
    labels = materialize(labels)
    least = labels.groupBy("at").agg(F.min("node").alias("component"))
    return labels.join(least, "at").select("node", "component")
