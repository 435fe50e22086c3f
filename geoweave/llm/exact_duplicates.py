"""Exact duplicates among documents, found with counting quotient filters.

Every part of the table builds filters of its texts' fingerprints, one for each range of
fingerprints. Merged range by range, they tell which fingerprints occur more than once. Only texts
with such a fingerprint are moved, and they are grouped by their bytes, so texts that merely share
a fingerprint stay apart. Copies are combined where they lie before they move: a text
with millions of copies moves once for each part of the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.common import materialize
from geoweave.llm.quotient_filters import merged, packed
from geoweave.session import broadcast_if_small

#: Fingerprints that a merged filter holds on average, and those gathered before a filter is built.
PER_RANGE, PER_FILTER = 1 << 20, 1 << 22
#: Rows of fixed width (up to 60 bytes) that may be sent to every executor; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 500_000


@F.arrow_udf(T.StringType())
def _folded(text: pa.Array) -> pa.Array:
    return pc.ascii_lower(text.fill_null(""))


def fingerprint(text: Column, bits: int) -> Column:
    """The highest ``bits`` of a text's hash."""
    return F.shiftrightunsigned(F.xxhash64(text), 64 - bits)


def repeated_fingerprints(prints: DataFrame, ranges: int, bits: int) -> DataFrame:
    """``(print, times)`` for each value of the only column of ``prints`` that occurs more than once.

    ``ranges`` is a power of two; each range of fingerprints is merged in a task of its own.
    """
    low = np.uint64(bits - (ranges.bit_length() - 1))  # bits that tell the fingerprints of a range apart

    def filters(found: list[np.ndarray]) -> pa.RecordBatch:
        prints, times = np.unique(np.concatenate(found), return_counts=True)
        part = prints >> low if ranges > 1 else np.zeros(len(prints), np.uint64)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        blobs = [packed(prints[a:b] - (part[a] << low if ranges > 1 else np.uint64(0)), times[a:b], int(low))
                 for a, b in zip(first, np.append(first[1:], len(part)), strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(part[first].astype(np.int64)), pa.array(blobs, pa.binary())], ["part", "filter"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            found.append(batch.column(0).to_numpy().view(np.uint64))
            size += len(found[-1])
            if size >= PER_FILTER:
                yield filters(found)
                found, size = [], 0
        if size:
            yield filters(found)

    def merge(table: pa.Table) -> pa.Table:
        prints, times = merged(table.column("filter").to_pylist())
        more, part = times > 1, np.uint64(table.column("part")[0].as_py())
        start = part << low if ranges > 1 else np.uint64(0)
        return pa.table({"print": (prints[more] + start).view(np.int64), "times": times[more]})

    return (prints.mapInArrow(build, "part long, filter binary")
            .groupBy("part").applyInArrow(merge, "print long, times long"))


def exact_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bits: int = 64) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when their bytes are, A-Z counting as a-z; null counts as empty. Of
    equal texts the row with the largest id stays. Rows that share an id and a text are kept or
    dropped together. A row without an id goes if an equal text has one, and otherwise stays. Other
    columns are not read; an empty table gives an empty result. ``bits`` is the size of a
    fingerprint: fewer only make more texts move.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), _folded(F.col(text_col).cast("string")).alias("text"))
    known = materialize(texts.select("id", F.unhex(F.sha2("text", 256)).alias("digest"), fingerprint(F.col("text"), bits).alias("print")))
    ranges = 1 << min(bits, known.count() // PER_RANGE).bit_length()
    repeated = materialize(repeated_fingerprints(known.select("print"), ranges, bits)).select("print")
    groups = materialize(
        texts.withColumn("print", fingerprint(F.col("text"), bits))
        .join(broadcast_if_small(repeated, MAX_BROADCAST_ROWS), "print", "left_semi")
        .groupBy("text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
        .select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size"))
    size = F.coalesce("group_size", F.lit(1)).cast("long")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return (known.join(broadcast_if_small(groups, MAX_BROADCAST_ROWS), "digest", "left")
            .select("id", keep.alias("keep_id"), size.alias("group_size"),
                    (keep.isNull() | F.coalesce(F.col("id") == keep, F.lit(False))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
