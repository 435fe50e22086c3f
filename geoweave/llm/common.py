"""Helpers that the training-data operators share."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoweave.session import checkpoint_dir

#: White space that separates words; every other character belongs to a word.
SPACES = r"\x20\x09-\x0D"
SPACE_RUN = f"[{SPACES}]+"
WORD = f"[^{SPACES}]+"
#: Data that a step in Python unpacks at a time.
PART_BYTES = 1 << 20


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder, lineage cut."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows of ``batches`` in slices of about ``PART_BYTES``.

    A batch may hold thousands of long texts. Unpacked all at once, they leave a worker with memory
    that it keeps for as long as it lives, also while others run beside it.
    """
    for batch in batches:
        rows = max(1, len(batch) * PART_BYTES // max(1, batch.nbytes))
        for low in range(0, len(batch), rows):
            yield batch.slice(low, rows)


def in_order(df: DataFrame, order: list[Column], place: str) -> DataFrame:
    """``df`` with each row's place, from 1, in a total order.

    Rows are dealt out by ranges of the order and sorted there; what stands in earlier
    ranges is one number for each of them.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = materialize(df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                        .withColumn("_at", F.monotonically_increasing_id()))
    part, at = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (dealt.groupBy(part.alias("part")).agg(F.count("*").alias("rows"))
             .select("part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before")))
    return (dealt.join(F.broadcast(sizes), part == F.col("part"))  # at most one row per range
            .withColumn(place, F.col("before") + at + 1).drop("_at", "part", "before"))


def word_count(text: Column) -> Column:
    """Words of a text; null counts as empty."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
