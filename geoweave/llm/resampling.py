"""Drawing documents that resemble a target set, by importance resampling on hashed word runs.

Every run of words counts in the bucket that its CRC-32 falls into. Buckets that are
fuller in the target set than in the documents gain weight, the others lose it, and a
document's weight is the sum over its runs. A fixed random term added to each weight
turns "the highest scores" into a draw without replacement.

Only the bucket counts, a table of fixed size, pass through Spark's driver. The texts are
read twice, once to count and once to weigh, and nothing of them is stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.common import in_order, materialize
from geoweave.llm.ngram_checksums import run_checksums
from geoweave.llm.shingles import BLOCK_BYTES

BUCKETS = 10_000
LONGEST_RUN = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024


def _blocks(texts: list[bytes | None]) -> Iterator[list[bytes]]:
    """The texts in lists of about ``BLOCK_BYTES``; a longer text is a list of its own."""
    block, size = [], 0
    for text in texts:
        if block and size + len(text or b"") > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(text or b"")
        size += len(block[-1])
    if block:
        yield block


def bucket_counts(docs: DataFrame, text_col: str = "text", longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of up to ``longest`` words of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(buckets, np.int64)
        for batch in batches:
            for block in _blocks(batch.column(0).to_pylist()):
                for found, _ in run_checksums(block, longest):
                    held += np.bincount(found % np.uint32(buckets), minlength=buckets)
        full = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(held[full])], ["bucket", "runs"])

    counted = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "bucket long, runs long")
    total = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():  # one row per bucket
        total[row["bucket"]] = row["runs"]
    return total


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target set and in the documents."""
    rest, all_target = float(counts.sum() + len(counts)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * rest / ((s + 1) * all_target)))
                     for s, t in zip(counts.tolist(), target.tolist(), strict=True)], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text",
            longest: int = LONGEST_RUN) -> DataFrame:
    """``(id, n_words, n_features, weight)`` of every row of ``docs``."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for block in _blocks(batch.column("text").to_pylist()):
                sums = np.zeros((3, len(block)), np.int64)
                for words, (found, bounds) in enumerate(run_checksums(block, longest), 1):
                    if words == 1:
                        sums[0] = np.diff(bounds)
                    upto = np.append(0, np.cumsum(gains[found % np.uint32(len(gains))]))
                    sums[1] += np.diff(bounds)
                    sums[2] += upto[bounds[1:]] - upto[bounds[:-1]]
                parts.append(sums)
            sums = np.concatenate([np.zeros((3, 0), np.int64), *parts], axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, sums)], ["id", "n_words", "n_features", "weight"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
            .mapInArrow(weigh, "id long, n_words long, n_features long, weight long"))


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
              target_text_col: str = "text", longest: int = LONGEST_RUN, buckets: int = BUCKETS,
              percent: int = PERCENT, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``(id, n_features, weight, score, rank)`` of every row of ``docs``, ``rank`` only for drawn ones.

    Of the documents with at least ``min_words`` words, ``percent`` % are drawn, those
    with the highest scores; ties go to the smaller id. The random part of a score depends
    on the id alone, so reruns agree. A null or empty text has no runs and weight 0. Rows
    without an id share one draw and come last among ties; repeated rows are drawn
    one by one. No other columns are read. An empty target set only favours rare buckets;
    an empty ``docs`` gives an empty result.
    """
    gains = bucket_gains(bucket_counts(docs, text_col, longest, buckets), bucket_counts(target, target_text_col, longest, buckets))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = materialize(weighed(docs, gains, id_col, text_col, longest)
                         .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
                         .withColumn("large", F.col("n_words") >= min_words))
    wanted = scored.where("large").count() * percent // 100
    ranked = in_order(scored, [F.desc("large"), F.desc("score"), F.asc_nulls_last("id")], "place")
    return ranked.select("id", "n_features", "weight", "score", F.when(F.col("place") <= wanted, F.col("place")).alias("rank"))
