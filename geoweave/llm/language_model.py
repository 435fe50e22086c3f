"""Scores documents with a recurrent language model and a smoothed word-count model.

Both learn from all training documents. The recurrent model is fitted in passes: every
partition goes on from the shared weights over its own documents, and the weights that
come out are averaged by the number of tokens behind them. The recurrent model knows the most frequent
words; any other is read as "unknown", and its own share among the unknown words comes
from the counts, so that every text has a proper log chance. Counts of frequent words
go to every task: a word counts as frequent above one in 131,072 tokens, so there can be
no more than that many. All rarer words meet their counts in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm import recurrent
from geoweave.llm.common import materialize

#: A word is frequent if it makes up more than this part of all tokens.
FREQUENT = 1 / (1 << 17)
#: Times that the recurrent model reads the training documents, and parts in which its weights are averaged.
PASSES, PARTS = 3, 32
#: Distinct words a task gathers before it passes their counts on.
GATHERED = 500_000
HELD_OUT_OF, HELD_OUT = 7, 2
END, UNKNOWN = 0, 1


def _words(text: bytes | None) -> list[bytes]:
    """Words of a text in lower case, with an empty word for its end."""
    return [*(text or b"").lower().split(), b""]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter = Counter()
    flush = lambda: pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])
    for batch in batches:
        for text in batch.column("text").to_pylist():
            seen.update(_words(text))
            if len(seen) > GATHERED:
                yield flush()
                seen.clear()
    yield flush()


def _average(table: pa.Table) -> pa.Table:
    """The average of one part of all partitions' weights."""
    sizes = table.column("n").to_pylist()
    total = sum(np.frombuffer(w.as_py(), np.float32) * np.float64(n) for w, n in zip(table.column("weights"), sizes, strict=True))
    return pa.table({"part": table.column("part")[:1], "n": pa.array([sum(sizes)], pa.int64()),
                     "weights": pa.array([(total / sum(sizes)).astype(np.float32).tobytes()], pa.binary())})


def _one_pass(coded: DataFrame, model: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The average of the weights to which each partition's documents lead from ``model``."""
    start = coded.sparkSession.sparkContext.broadcast(model)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = recurrent.fitted(start.value, (np.frombuffer(t, np.int16) for b in batches for t in b.column("tokens").to_pylist()))
        if n:
            parts = np.array_split(np.concatenate([v.ravel() for v in found.values()]), PARTS)
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array([n] * PARTS, pa.int64()),
                                              pa.array([x.tobytes() for x in parts], pa.binary())], ["part", "n", "weights"])

    schema = "part int, n long, weights binary"
    means = sorted(coded.mapInArrow(fit, schema).groupBy("part").applyInArrow(_average, schema).collect())
    if not means:
        return model
    flat = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in means])
    cuts = np.cumsum([v.size for v in model.values()])[:-1]
    return {k: x.reshape(v.shape) for (k, v), x in zip(model.items(), np.split(flat, cuts), strict=True)}


def language_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its length in tokens and log10 chances under both models.

    Returns ``id, held_out, n_tokens, n_known, train_tokens, base_score, score``. One in
    seven documents, by the checksum of its id, is held out from all counting and
    training. A null text is empty and has only its end; rows without an id are used for
    training; repeated rows count repeatedly. Without training documents no token is
    known and all words are equally likely. Other columns are not read. An empty table
    gives an empty result.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % HELD_OUT_OF == HELD_OUT, F.lit(False))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), held_out.alias("held_out"), F.col(text_col).cast("binary").alias("text"))
    learned = texts.where("not held_out").select("text")
    counts = materialize(learned.mapInArrow(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    all_tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where((F.col("n") > all_tokens * FREQUENT) & (F.length("word") > 0)).orderBy(F.desc("n"), "word").collect()
    ends = counts.where(F.length("word") == 0).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    # Frequent words by rank; those the recurrent model knows have tokens from 2 on.
    rank = {bytes(r["word"]): k for k, r in enumerate(frequent, 1)} | {b"": 0}
    times = np.array([ends, *(r["n"] for r in frequent)], np.float64)
    known = min(len(times) - 1, recurrent.WORDS - 2)
    token = np.full(len(times) + 1, UNKNOWN)  # the last place is for words that are not frequent
    token[0], token[1:known + 1] = END, np.arange(2, known + 2)
    unknown_tokens = all_tokens - times[:known + 1].sum()
    unknown_words = max(distinct - known - 1, 0)  # without training documents not even the end is known
    shares = np.zeros(recurrent.WORDS)
    shares[:2], shares[2:known + 2] = (ends, unknown_tokens), times[1:known + 1]

    words = docs.sparkSession.sparkContext.broadcast((rank, times, token))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, times, token = words.value
        for batch in batches:
            coded = [token[list(map(rank.get, _words(t), repeat(len(times))))].astype(np.int16).tobytes()
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(coded, pa.binary())], ["tokens"])

    # Small partitions are read together: each needs enough text to lead the weights anywhere.
    coded = materialize(learned.mapInArrow(encode, "tokens binary")).coalesce(max(1, all_tokens // recurrent.BLOCK))
    model = recurrent.initial(shares)
    for _ in range(PASSES):
        model = _one_pass(coded, model)
    weights = docs.sparkSession.sparkContext.broadcast(model)
    base_total, unknown_total = np.log10(all_tokens + distinct + 1), np.log10(unknown_tokens + unknown_words + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (rank, times, token), model = words.value, weights.value
        log = np.append(np.log10(times + 1), 0.0)
        for batch in batches:
            if not len(batch):
                continue
            ranks, sizes, rare = [], [], []
            for text in batch.column("text").to_pylist():
                own = _words(text)
                found = np.array(list(map(rank.get, own, repeat(len(times)))))
                ranks.append(found.astype(np.int32))
                sizes.append(len(own))
                rare.append([own[k] for k in np.flatnonzero(found == len(times))])
            flat, sizes = np.concatenate(ranks), np.array(sizes)
            starts = np.cumsum(sizes) - sizes
            read = token[flat]
            total = lambda x: np.add.reduceat(x, starts)
            base = total(log[flat]) - sizes * base_total
            chance = recurrent.document_scores(model, read, starts, sizes) / np.log(10)
            chance += total(np.where(read == UNKNOWN, log[flat] - unknown_total, 0.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("held_out"), pa.array(sizes), pa.array(total((log[flat] > 0).astype(np.int64))),
                 pa.array(base), pa.array(chance), pa.array(rare, pa.list_(pa.binary()))],
                ["id", "held_out", "n_tokens", "n_known", "base", "chance", "rare"])

    scored = materialize(texts.mapInArrow(
        score, "id long, held_out boolean, n_tokens long, n_known long, base double, chance double, rare array<binary>")
        .withColumn("row", F.monotonically_increasing_id()))
    # Rare words add the logarithm of their count to either score.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("more"), F.count("*").alias("found")))
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"), (F.col("chance") + more).alias("score"))
