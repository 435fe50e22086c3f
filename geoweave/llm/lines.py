"""Removal of passages that repeat across documents, found at content-defined anchors.

Every run of 20 words has a rolling hash, and a run is an anchor where its hash is the lowest of
13 neighbouring ones. Anchors so depend on nearby words alone, survive shifts and
ignore where lines and sentences end: any 32 words in a row that two documents share
contain a whole anchor, and so do many shorter passages. An anchor that an earlier document has
is a passage to remove. The texts themselves are compared there, and the match grows word
by word as long as they agree. The first document that has a passage keeps it, with all
repeats in itself.

What later documents are compared with are excerpts, cut once from each earlier text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geoweave.llm.common import in_parts, materialize
from geoweave.llm.shingles import BLOCK_BYTES, mix, rolling, word_hashes, word_places

#: Words of an anchor, the least that a repeated passage must have to go.
MIN_WORDS = 20
#: Neighbouring runs of which the lowest is an anchor.
REACH = 13
#: Words compared on either side of an anchor; the next one in a shared passage is closer than that.
CONTEXT = 16
#: An anchor with more than 1 / BUSY of all rows, and so many in a sample, is shared out by document.
BUSY, MIN_BUSY, SHARES = 1000, 8, 64


def anchors(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All anchors of the texts: the text's number, the anchor's first word and its hash."""
    words, bounds = word_hashes(texts, fold=False)
    sizes = np.diff(bounds)
    at = np.arange(len(words)) - np.repeat(bounds[:-1], sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    n = len(words) - REACH + 1
    if n < 1:
        return owner[:0], at[:0], at[:0]
    run = mix(rolling(words, MIN_WORDS)) | np.uint64(1)
    # Runs that would end in the next text are zero, so that no neighbourhood reaches over them.
    run = np.where(at + MIN_WORDS <= sizes[owner], run, np.uint64(0))
    least = run[:n].copy()
    for k in range(1, REACH):
        np.minimum(least, run[k:n + k], out=least)
    chosen = np.zeros(len(words), np.uint64)
    for k in range(REACH):
        np.maximum(chosen[k:n + k], least, out=chosen[k:n + k])
    found = np.flatnonzero((run == chosen) & (run > 0))
    return owner[found], at[found], run[found].view(np.int64)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_parts(batches):
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        ends = np.cumsum([len(t) for t in texts])
        low = 0
        while low < len(texts):
            high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + BLOCK_BYTES, side="right")))
            owner, at, mark = anchors(texts[low:high])
            rows = pa.array(owner + low)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("mark").take(rows), pa.array(at.astype(np.int32)), pa.array(mark)],
                ["id", "mark", "at", "anchor"])
            low = high


def _excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of earlier texts around the anchors that later ones repeat."""
    for batch in in_parts(batches):
        rows, lows, firsts, lasts, excerpts = [], [], [], [], []
        for row, (text, spots) in enumerate(zip(batch.column("text").to_pylist(), batch.column("spots").to_pylist(), strict=True)):
            raw, spots = text.encode(), np.sort(spots)
            start = word_places(b"\n" + raw + b"\n", np.array([1]), fold=False)[2] - 1
            starts = np.append(start, len(raw))
            cuts = np.flatnonzero(np.diff(spots) > MIN_WORDS + 2 * CONTEXT) + 1
            for own in np.split(spots, cuts):
                low = max(0, own[0] - CONTEXT)
                rows.append(row)
                lows.append(low)
                firsts.append(own[0])
                lasts.append(own[-1])
                excerpts.append(raw[starts[low]:starts[min(len(start), own[-1] + MIN_WORDS + CONTEXT)]])
        keys = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("their_id").take(keys), batch.column("their_mark").take(keys),
             *(pa.array(c, pa.int32()) for c in (lows, firsts, lasts)), pa.array(excerpts, pa.string())],
            ["their_id", "their_mark", "low", "first", "last", "excerpt"])


def without_repeats(text: str, matches: list[dict]) -> str:
    """``text`` without the passages that the excerpts in ``matches`` confirm."""
    texts = [text.encode(), *(m["excerpt"].encode() for m in matches)]
    joined = b"\n".join([b"", *texts, b""])
    words, bounds, start, end = word_places(joined, np.cumsum([1, *(len(t) + 1 for t in texts)]), fold=False)
    own, between = words[:bounds[1]], lambda a, b: joined[start[a]:end[b - 1]]
    gone = np.zeros(len(own), bool)
    for match, a, b in zip(matches, bounds[1:-1], bounds[2:], strict=True):
        theirs = words[a:b]
        spots = np.array([(s["at"], s["at"] - s["theirs"] + match["low"]) for s in match["spots"]])
        for shift in np.unique(spots[:, 1]):
            at = spots[spots[:, 1] == shift, 0]
            low = max(0, shift, at.min() - CONTEXT)
            high = min(len(own), shift + len(theirs), at.max() + MIN_WORDS + CONTEXT)
            same = np.concatenate([[False], own[low:high] == theirs[low - shift:high - shift], [False]])
            turns = np.flatnonzero(same[1:] != same[:-1]) + low
            for first, last in zip(turns[::2], turns[1::2], strict=True):
                if last - first >= MIN_WORDS and not gone[first:last].all():
                    mine, other = between(first, last), between(a + first - shift, a + last - shift)
                    # Equal words may stand between other white space.
                    gone[first:last] |= mine == other or mine.split() == other.split()
    if not gone.any():
        return text
    starts = np.append(start[:len(own)], len(texts[0]) + 1)
    starts[0] = 1
    turns = np.flatnonzero(np.diff(np.concatenate([[True], ~gone, [False]]).astype(np.int8)))
    edges = [1, *starts[turns]]
    return b"".join(joined[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)).decode()


@F.arrow_udf(T.StringType())
def _rewritten(text: pa.Array, matches: pa.Array) -> pa.Array:
    parts = in_parts([pa.RecordBatch.from_arrays([text, matches], ["text", "matches"])])
    return pa.array([t and without_repeats(t, m) for part in parts for t, m in zip(*(c.to_pylist() for c in part.columns), strict=True)], pa.string())


def _anchors_of(marked: DataFrame) -> DataFrame:
    return marked.mapInArrow(_find, "id long not null, mark long not null, at int not null, anchor long not null")


def _busy_anchors(marked: DataFrame, sample: int) -> list[int]:
    """Anchors with at least 1 / ``BUSY`` of all rows in one of ``sample`` parts of the documents; so at most ``BUSY``.

    This only decides how rows are dealt out, never which passages are found.
    """
    counts = materialize(_anchors_of(marked.where(F.pmod(F.xxhash64("id", "mark"), F.lit(sample)) == 0)).groupBy("anchor").count())
    rows = counts.agg(F.sum("count")).first()[0] or 0
    return [r["anchor"] for r in counts.where(F.col("count") >= max(MIN_BUSY, rows / BUSY)).collect()]


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 64) -> DataFrame:
    """The rows of ``docs`` with passages taken out that an earlier document has.

    Documents count in the order of their ids, a missing id first. Passages of at
    least 20 words go with the white space after them; a copy of a whole document so
    ends up empty. Rows with the same id and text count as one document and are all
    treated alike. Null and empty texts stay as they are, as do all other columns. An
    empty table gives an empty result. Anchors that are frequent in one of ``sample``
    parts of the documents are shared out over many tasks.
    """
    text = F.col(f"`{text_col}`")
    own = [F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(-1 << 63)).alias("id"), F.xxhash64(text).alias("mark")]
    document, place = F.struct("id", "mark"), F.struct("id", "mark", "at")
    marked = docs.select(*own, text.cast("binary").alias("text"))
    busy = _busy_anchors(marked, sample)
    busy_firsts = materialize(_anchors_of(marked).where(F.col("anchor").isin(busy)).groupBy("anchor").agg(F.min(place).alias("known")))
    # Rows of busy anchors are dealt out by document as well, and have their first occurrence from the table above.
    found = (_anchors_of(marked).join(F.broadcast(busy_firsts), "anchor", "left")
             .withColumn("share", F.when(F.col("known").isNull(), 0).otherwise(F.pmod(F.xxhash64(document), F.lit(SHARES))).cast("int")))
    so_far = Window.partitionBy("anchor", "share").orderBy("id", "mark", "at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.struct(*[F.first(c).over(so_far).alias(c) for c in ("id", "mark", "at")])
    later = (found.withColumn("first", F.coalesce("known", first))
             .where("id <> first.id or mark <> first.mark")
             .groupBy("id", "mark", F.col("first.id").alias("their_id"), F.col("first.mark").alias("their_mark"))
             .agg(F.collect_list(F.struct("at", F.col("first.at").alias("theirs"))).alias("spots")))
    wanted = (later.select("their_id", "their_mark", F.explode("spots.theirs").alias("at"))
              .groupBy("their_id", "their_mark").agg(F.collect_set("at").alias("spots")))
    # Both joins below read the same columns, so that Spark deals out the texts once for the two.
    dealt = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("doc"), text.alias("text"), *own) \
                .repartition("id", "mark")
    theirs = dealt.dropDuplicates(["id", "mark"]).select(F.col("id").alias("their_id"), F.col("mark").alias("their_mark"), "text", "doc")
    excerpts = (theirs.join(wanted, ["their_id", "their_mark"]).select("their_id", "their_mark", "text", "spots", "doc")
                .mapInArrow(_excerpts, "their_id long, their_mark long, low int, first int, last int, excerpt string"))
    inside = F.filter("spots", lambda s: s["theirs"].between(F.col("first"), F.col("last")))
    matches = (later.join(excerpts, ["their_id", "their_mark"]).select("id", "mark", inside.alias("spots"), "low", "excerpt")
               .where(F.size("spots") > 0).groupBy("id", "mark").agg(F.collect_list(F.struct("spots", "low", "excerpt")).alias("matches")))
    # Texts without matches pass as null, so only those to be cut go through Python.
    cut = (dealt.join(matches, ["id", "mark"], "left")
           .withColumn("cut", _rewritten(F.when(F.col("matches").isNotNull(), F.col("text")), F.col("matches"))))
    return cut.select(*[F.coalesce("cut", "text").alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
