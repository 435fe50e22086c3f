"""Mixing document sources to target weights by weighted fair queueing.

Every document of a source, in a shuffled order, gets a virtual finish time: the
words its source has sent so far, divided by the source's target. Served in the
order of finish times, all sources stay at their shares all the way through, so the
mix is cut where it reaches the total budget. A source whose target exceeds its
size sends its documents again, up to three times.

Running totals are taken in slices of the order: sums per slice first, then rows
within a slice. So a source with a third of all rows is shared out over thousands
of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.llm.common import materialize, word_count

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEED = 17
#: The top 12 bits of a shuffled position, or 1/4096 of the total, form a slice.
SLICE_BITS = 12


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code point order, null last, take the weights in turn and share the
    total of all sizes. No target exceeds ``repeats`` times its source's size; what
    a source cannot use goes to the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    fuller = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everyone = by_room.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight).withColumn("most", repeats * F.col("source_size"))
               .withColumn("room", F.col("most") / F.col("weight")))
    # Sources fill up in the order of room per weight; the level is set by the first that stays below its limit.
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(fuller), F.lit(0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))))
    return (sources.withColumn("level", level)
            .withColumn("level", F.first(F.when(F.col("level") <= F.col("room"), F.col("level")), ignorenulls=True).over(everyone))
            .select("source", "source_size",
                    F.least(F.col("most").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("most").cast("double"))).alias("target")))


def _running_total(rows: DataFrame, keys: list[str], order: list[str | Column], value: str) -> Column:
    """Sum of ``value`` up to each row, within its ``keys`` and ``slice``."""
    return F.sum(value).over(Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))


def _before_slice(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Sum of ``value`` over all earlier slices of the same ``keys``."""
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return (rows.groupBy(*keys, "slice").agg(F.sum(value).alias("in_slice"))
            .select(*keys, "slice", F.coalesce(F.sum("in_slice").over(earlier), F.lit(0)).alias("before")))


def fair_mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
             payload: tuple[str, ...] | None = None) -> DataFrame:
    """Per row of ``docs`` how often the mix takes it, and when.

    Returns ``doc`` (a struct of the ``payload`` columns, all by default), ``size``
    (words), ``source_size``, ``target``, ``copies`` (0 to 3) and ``finish`` (of
    the first copy, in units of the whole mix). A null source is a source of its
    own; a null text has no words; rows without an id, repeated rows and repeated
    ids are separate rows of the mix. A source without any words has target 0 and
    gives nothing. The order is drawn from ids and sizes alone, so reruns agree.
    """
    size = word_count(F.col(text_col))
    light = materialize(docs.select(F.col(source_col).alias("source"), size.alias("size"),
                                    F.xxhash64(F.col(id_col), F.lit(SEED)).alias("place")))
    slice_of = F.shiftright("place", 64 - SLICE_BITS).alias("slice")
    known = F.struct(F.col("source").isNull(), F.coalesce("source", F.lit(""))).alias("queue")
    targets = source_targets(light).select(known, "source_size", "target")
    offsets = materialize(_before_slice(light.select(known, slice_of, "size"), ["queue"], "size").join(targets, "queue"))

    def finished(rows: DataFrame) -> DataFrame:
        rows = rows.join(offsets, ["queue", "slice"])
        sent = F.col("before") + _running_total(rows, ["queue"], ["place", "size"], "size")
        return rows.withColumn("finish", F.when(F.col("target") > 0, sent / F.col("target")))

    repeat = lambda k: F.col("finish") + k * F.col("source_size") / F.col("target")
    served = (finished(light.select(known, slice_of, "place", "size"))
              .select("size", "place", F.explode(F.array(*[repeat(k) for k in range(MAX_REPEATS)])).alias("finish"))
              .where("finish is not null").withColumn("slice", F.floor(F.col("finish") * (1 << SLICE_BITS))))
    budget = light.agg(F.sum("size")).first()[0] or 0
    starts = materialize(_before_slice(served.withColumn("all", F.lit(0)), ["all"], "size"))
    last = starts.where(F.col("before") <= budget).agg(F.max(F.struct("slice", "before"))).first()[0]
    cut = None
    if last is not None:
        inside = served.where(F.col("slice") == last["slice"])
        total = F.lit(last["before"]) + _running_total(inside, [], ["finish", "place", "size"], "size")
        cut = inside.withColumn("total", total).where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
        cut = last["slice"] / (1 << SLICE_BITS) if cut is None else cut
    copies = sum((F.when(repeat(k) <= F.lit(cut).cast("double"), 1).otherwise(0) for k in range(MAX_REPEATS)), F.lit(0))
    rows = docs.select(F.struct(*(payload or docs.columns)).alias("doc"), F.col(source_col).alias("source"),
                       size.alias("size"), F.xxhash64(F.col(id_col), F.lit(SEED)).alias("place"))
    return (finished(rows.select("doc", known, slice_of, "place", "size"))
            .select("doc", "size", "source_size", "target", copies.alias("copies"), "finish"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with the columns of ``docs``, repeats included, in the order of finish times."""
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return (fair_mix(docs).where("copies > 0").select("doc", "finish", "source_size", "target", times.alias("time"))
            .orderBy(F.col("finish") + (F.col("time") - 1) * F.col("source_size") / F.col("target"))
            .select("doc.*"))
