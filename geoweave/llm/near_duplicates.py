"""Near-duplicate documents by a multi-index Hamming join of minhash signatures.

A signature has 48 symbols of 16 bits, one per minhash of the document's word
shingles, in 12 chunks of four. Its distance to another is the number of symbols
that differ. Two signatures at distance 23 or less must have a chunk with at most
one differing symbol (12 chunks with two each would be 24), so every chunk is
indexed four times, each time with another symbol masked out, and all such pairs
meet in at least one bucket. Texts whose shingle sets share 75 % differ in 12
symbols on average; more than 23 have a chance of about 1 in 10,000.

Pairs that meet are confirmed on the complete shingle sets of both texts. What is
wanted are groups, so a pair whose ends are already in one group needs no test:
equal shingle sets are merged first, then every document is tested against one
leader of its buckets, and only then the pairs that would still join two groups,
in blocks. A bucket of thousands of copies so costs a row each, not a row per pair.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.common import in_parts, materialize
from geoweave.llm.components import connected_components
from geoweave.llm.shingles import mix, shingle_sets

SIMILARITY_PERCENT = 75
CHUNKS, PER_CHUNK = 12, 4
SYMBOLS = CHUNKS * PER_CHUNK
MAX_DISTANCE = 2 * CHUNKS - 1
#: Rounds in which documents are tested against one leader, before all pairs that are left.
LEADER_PASSES = 2
#: Members of a bucket block, and shared shingles compared at a time.
BLOCK, COLUMNS = 1000, 4096
#: The bits of each symbol in a chunk, as signed 64-bit numbers.
LANES = (0xFFFF, 0xFFFF << 16, 0xFFFF << 32, -1 << 48)

_SIGNED = "id long, n_shingles long, mark array<long>, chunks array<long>"


def _signature(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The 12 chunks of a shingle set's signature."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        least = np.minimum(least, (shingles[k:k + 4096] * seeds[:, None]).min(axis=1))
    return (mix(least) & np.uint64(0xFFFF)).astype("<u2").view("<i8")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in in_parts(batches):
        sizes, marks, chunks = [], [], []
        for s in shingle_sets(batch.column("text").to_pylist()):
            sizes.append(len(s))
            marks.append(np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).view("<i8"))
            chunks.append(_signature(s, seeds))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(marks, pa.list_(pa.int64())),
             pa.array(chunks, pa.list_(pa.int64()))], ["id", "n_shingles", "mark", "chunks"])


def signatures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its number of distinct shingles, a 128-bit mark of the set, and its signature."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")) \
               .mapInArrow(_sign, _SIGNED)


def index_keys(signed: DataFrame) -> DataFrame:
    """``(id, slot, value)``: each chunk with each of its symbols masked out in turn."""
    entries = [F.struct(F.lit(c * PER_CHUNK + k).cast("short").alias("slot"),
                        F.col("chunks")[c].bitwiseAND(F.lit(~lane)).alias("value"))
               for c in range(CHUNKS) for k, lane in enumerate(LANES)]
    return signed.select("id", F.explode(F.array(*entries)).alias("e")).select("id", "e.slot", "e.value")


def distance() -> Column:
    """Number of symbols in which the signatures ``s_a`` and ``s_b`` differ."""
    return reduce(operator.add, [
        (F.col("s_a")[c].bitwiseXOR(F.col("s_b")[c]).bitwiseAND(F.lit(lane)) != 0).cast("int")
        for c in range(CHUNKS) for lane in LANES])


def within_reach() -> Column:
    """Whether the signatures are near enough and the set sizes ``n_a`` and ``n_b`` allow the similarity."""
    return ((100 * F.least("n_a", "n_b") >= SIMILARITY_PERCENT * F.greatest("n_a", "n_b"))
            & (distance() <= MAX_DISTANCE))


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        left = batch.column("text_a").to_pylist()
        sets = shingle_sets(batch.column("text_b").to_pylist())
        linked, last, own = [], None, np.zeros(0, np.uint64)
        for a, other in zip(left, sets, strict=True):
            if a != last:
                last, own = a, next(shingle_sets([a]))
            common = len(np.intersect1d(own, other, assume_unique=True))
            linked.append(100 * common >= SIMILARITY_PERCENT * (len(own) + len(other) - common) > 0)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose complete shingle sets are similar enough."""
    text = lambda n: texts.select(F.col("id").alias(n), F.col("text").alias(f"text_{n}"))
    return pairs.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b") \
                .mapInArrow(_confirm, "a long, b long")


def _nearest_leaders(met: DataFrame, signed_as, turn: int) -> DataFrame:
    """For each document one pair ``(a, b)`` with the most similar leader of its buckets.

    Every bucket draws its own leader, so a document of a large family meets dozens
    of leaders and is tested only against the one whose signature is nearest.
    """
    lead = met.groupBy("slot", "value").agg(
        F.min(F.struct(F.xxhash64("id", "slot", F.lit(turn)).alias("draw"), "id", "grp")).alias("lead"))
    return (met.join(lead, ["slot", "value"]).where("grp <> lead.grp")
            .select(F.col("lead.id").alias("a"), F.col("id").alias("b")).distinct()
            .join(signed_as("a"), "a").join(signed_as("b"), "b").where(within_reach())
            .groupBy("b").agg(F.min_by("a", F.struct(distance(), "a")).alias("a")))


def _undecided(met: DataFrame, links: DataFrame | None) -> DataFrame:
    """The bucket members of ``met`` in buckets that more than one group still shares."""
    if links is not None:
        group = connected_components(links, "a", "b").withColumnRenamed("node", "id")
        met = met.join(group, "id", "left").withColumn("grp", F.coalesce("component", "grp")).drop("component")
    mixed = met.groupBy("slot", "value").agg(F.min("grp").alias("low"), F.max("grp").alias("high")) \
               .where("low < high").select("slot", "value")
    return materialize(met.join(mixed, ["slot", "value"]))


def _compare_block(table: pa.Table) -> pa.Table:
    """Links ``(a, b)`` between members of different groups in one block of a bucket, one per pair of groups."""
    rows = table.to_pydict()
    ids, groups = np.array(rows["id"]), np.array(rows["grp"])
    sets = list(shingle_sets(rows["text"]))
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[code] > 1
    code, owner = np.unique(code[shared], return_inverse=True)[1], owner[shared]
    common = np.zeros((len(ids), len(ids)), np.float32)
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, COLUMNS):
        part = slice(*np.searchsorted(code, [low, low + COLUMNS]))
        has = np.zeros((len(ids), COLUMNS), np.float32)
        has[owner[part], code[part] - low] = 1
        common += has @ has.T
    union = sizes[:, None] + sizes[None, :] - common
    a, b = np.nonzero((100 * common >= SIMILARITY_PERCENT * union) & (groups[:, None] < groups[None, :]))
    _, first = np.unique(np.stack([groups[a], groups[b]]), axis=1, return_index=True)
    return pa.table({"a": ids[a[first]], "b": ids[b[first]]}, schema=pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def _texts_sent(members: str) -> Column:
    """Texts that a comparison of ``members`` texts in blocks needs."""
    return F.col(members) * F.ceil(F.col(members) / BLOCK)


def _compared_together(near: DataFrame) -> DataFrame:
    """``(slot, value, id, grp)``: the members of ``near`` in sets that hold every pair of a bucket.

    Near-duplicates share many buckets. All buckets that have members in common are a
    family, compared as one set under slot -1, so that each text is sent and compared
    once. A family that loose links have made so large that its buckets need fewer texts
    stays in its buckets.
    """
    first = near.groupBy("slot", "value").agg(F.min("id").alias("first"))
    family = connected_components(near.join(first, ["slot", "value"]), "first", "id") \
        .select(F.col("node").alias("id"), F.col("component").alias("family"))
    members = materialize(near.join(family, "id"))
    whole = members.select("family", "id", "grp").distinct()
    apart = (members.groupBy("family", "slot", "value").agg(F.count("*").alias("n"))
             .groupBy("family").agg(F.sum(_texts_sent("n")).alias("apart")))
    joined = (whole.groupBy("family").agg(F.count("*").alias("n")).join(apart, "family")
              .select("family", (_texts_sent("n") <= F.col("apart")).alias("joined")))
    return (whole.join(joined.where("joined"), "family")
            .select(F.lit(-1).cast("short").alias("slot"), F.col("family").alias("value"), "id", "grp")
            .union(members.join(joined.where("not joined"), "family").select("slot", "value", "id", "grp")))


def _links_between_groups(left: DataFrame, same: DataFrame, texts: DataFrame) -> DataFrame:
    """Every pair of groups in ``left`` that has a link between members, with one such link.

    A member stays only if its bucket holds a member of another group within the
    signature distance. What is left is compared in blocks, each pair of blocks in a
    task of its own, so a bucket of any size fits, and no pair is written unless
    it is a link.
    """
    left = left.join(same.select("id", "n_shingles", "chunks"), "id")
    side = lambda n: left.select("slot", "value", F.col("id").alias(n), F.col("grp").alias(f"g_{n}"),
                                 F.col("n_shingles").alias(f"n_{n}"), F.col("chunks").alias(f"s_{n}"))
    near = materialize(side("a").alias("x").join(
        side("b").alias("y"), F.expr("x.slot = y.slot and x.value = y.value and g_a <> g_b") & within_reach(),
        "left_semi").select("slot", "value", F.col("a").alias("id"), F.col("g_a").alias("grp")))
    sets = materialize(_compared_together(near))
    blocks = sets.groupBy("slot", "value").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n"))
    dealt = (sets.join(blocks, ["slot", "value"])
             .withColumn("own", F.pmod(F.xxhash64("id"), "n").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
             .select("slot", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "grp"))
    return dealt.join(texts, "id").groupBy("slot", "value", "i", "j").applyInArrow(_compare_block, "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Documents are linked when their sets of five-word shingles share at least 75 %
    of their union; ``component_id`` is the smallest id reachable by links and
    ``kept`` marks the document that has it. A text that is null or has no words
    has no shingles and no links. Rows that share an id are one document for the
    links. A row without an id has no component and is kept. Other columns are not
    read, so their names cannot clash; an empty table gives an empty result.
    """
    signed = materialize(signatures(docs, id_col, text_col))
    usable = signed.where("id is not null and n_shingles > 0")
    same = materialize(usable.groupBy("n_shingles", "mark").agg(
        F.min("id").alias("id"), F.min_by("chunks", "id").alias("chunks")))
    copies = (usable.join(same.select(F.col("id").alias("first"), "n_shingles", "mark"), ["n_shingles", "mark"])
              .where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")))

    keys = index_keys(same)
    shared = keys.groupBy("slot", "value").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    met = materialize(keys.join(shared, ["slot", "value"]).withColumn("grp", F.col("id")))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    texts = materialize(texts.join(met.select("id").distinct(), "id", "left_semi"))
    signed_as = lambda n: same.select(F.col("id").alias(n), F.col("n_shingles").alias(f"n_{n}"),
                                      F.col("chunks").alias(f"s_{n}"))

    links, left = None, met
    for turn in range(LEADER_PASSES):
        found = materialize(confirmed(_nearest_leaders(left, signed_as, turn), texts))
        links = found if links is None else links.union(found)
        left = _undecided(met, links)
    links = links.union(_links_between_groups(left, same, texts)).union(copies)
    group = connected_components(links, "a", "b").withColumnRenamed("node", "id")
    return (signed.select("id", "n_shingles").join(group, "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))
