"""Encoding and decoding with a unigram piece vocabulary.

Pieces lie in a double-array trie over their UTF-8 bytes: from state ``s``, byte
``b`` leads to ``base[s] + b`` if that cell names ``s`` as its parent. From every
character of a unit the trie gives all pieces that start there, and a Viterbi pass
keeps the best way to each position. The distinct units of many texts go through both
at once, as arrays. Characters that no piece covers become byte
tokens. Decoding joins the bytes of the tokens and turns the marks back into spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.common import in_parts
from geoweave.llm.segments import best_matches, blocks, distinct_units
from geoweave.llm.vocabulary import MARK, Vocabulary

#: Ends a unit in the bytes of many; no UTF-8 text has it.
UNIT_END = 0xFF
#: A search that passes this many cells leaves the crowded part of the array behind.
CROWDED = 32


class Trie:
    """A double array; ``entry[s]`` is the index of the piece that ends in state ``s``, or -1."""

    def __init__(self, keys: list[bytes]):
        tree: dict = {}
        for index, key in enumerate(keys):
            node = tree
            for b in key:
                node = node.setdefault(b, {})
            node[-1] = index
        size = 1 << 12
        self.base, self.parent, self.entry = [0] * size, [-1] * size, [-1] * size
        self.parent[0] = 0
        waiting, free = [(0, tree)], 1
        while waiting:
            state, node = waiting.pop()
            self.entry[state] = node.pop(-1, -1)
            if not node:
                continue
            while self.parent[free] >= 0:
                free += 1
            # The first place where the cells of all children are free.
            low = min(node)
            base = begun = max(1, free - low)
            while True:
                if base + 256 >= len(self.parent):
                    grow = len(self.parent)
                    self.base += [0] * grow
                    self.parent += [-1] * grow
                    self.entry += [-1] * grow
                if self.parent[base + low] < 0 and all(self.parent[base + b] < 0 for b in node):
                    break
                base += 1
            if base - begun > CROWDED:
                free = base + low
            self.base[state] = base
            for b, child in node.items():
                self.parent[base + b] = state
                waiting.append((base + b, child))


class Encoder:
    """Finds the tokens of units, with a vocabulary's trie laid out as arrays."""

    def __init__(self, vocabulary: Vocabulary):
        trie = Trie([p.encode() for p in vocabulary.pieces])
        self.base, self.parent, self.entry = (np.array(x, np.int32) for x in (trie.base, trie.parent, trie.entry))
        # An unknown character is a match with the last "piece", which has the index -1.
        self.ids = np.array([*vocabulary.ids, -1], np.int32)
        self.scores = np.array([*vocabulary.scores, vocabulary.unknown_score])
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and piece of every match in UTF-8 text; all starts walk down the trie together."""
        first = np.flatnonzero((data & 0xC0 != 0x80) & (data != UNIT_END)).astype(np.int32)
        lead = data[first]
        after = first + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
        start, at, state, single = first, first, np.zeros(len(first), np.int32), np.zeros(len(data), bool)
        found = []
        while len(start):
            step = self.base[state] + data[at]
            on = self.parent[step] == state
            start, at, state = start[on], at[on] + 1, step[on]
            piece = self.entry[state]
            ends = piece >= 0
            found.append((start[ends], at[ends], piece[ends]))
        starts, ends, pieces = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (first, first, first)
        width = np.zeros(len(data), np.int32)
        width[first] = after - first
        single[starts[ends - starts == width[starts]]] = True
        unknown = ~single[first]
        return (np.concatenate([starts, first[unknown]]), np.concatenate([ends, after[unknown]]),
                np.concatenate([pieces, np.full(unknown.sum(), -1, np.int32)]))

    def __call__(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all units one after another, and the number of each unit's."""
        if not len(units):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        joined = bytes([UNIT_END]).join([*units.cast(pa.large_binary()).to_pylist(), b""])
        data = np.frombuffer(joined.replace(b" ", MARK.encode()), np.uint8)
        last = np.flatnonzero(data == UNIT_END)
        begins = np.append(0, last[:-1] + 1)
        start, end, piece = self.matches(data)
        came = np.zeros(len(data), np.int64)
        for best in best_matches(begins, len(data), start, end, self.scores[piece]):
            came[end[best]] = best
        # Walk back from all ends at once. Every byte stands for itself unless a piece ends there.
        token = np.append(0, self.byte_ids[data[:-1] % UNIT_END])
        chosen, inner = np.zeros(len(data), bool), np.ones(len(data), bool)
        inner[begins] = False
        node = last
        while len(node):
            match = came[node]
            chosen[node] = True
            whole = piece[match] >= 0
            token[node[whole]] = self.ids[piece[match[whole]]]
            node, low = start[match], node[~whole] - 1
            bytes_from = start[match[~whole]]
            while len(low := low[more := low > bytes_from]):
                bytes_from = bytes_from[more]
                chosen[low] = True
                low = low - 1
            node = node[inner[node]]
        return token[chosen].astype(np.int32), np.add.reduceat(chosen, begins, dtype=np.int64)


@lru_cache(maxsize=1)
def encoder(vocabulary: Vocabulary) -> Encoder:
    """A worker's own encoder, kept from task to task."""
    return Encoder(vocabulary)


def encoded(texts: list[str | None], encode: Encoder) -> pa.ListArray:
    """The tokens of each text."""
    found, codes, bounds = distinct_units(texts)
    tokens, sizes = encode(found)
    taken = sizes[codes]
    ends = np.append(0, np.cumsum(taken))
    from_unit = np.repeat((np.cumsum(sizes) - sizes)[codes] - ends[:-1], taken)
    return pa.ListArray.from_arrays(pa.array(ends[bounds].astype(np.int32)), pa.array(tokens[from_unit + np.arange(len(from_unit))]))


def token_bytes(vocabulary: Vocabulary) -> pa.LargeBinaryArray:
    """What each token stands for, by token id; control tokens stand for nothing."""
    known = {i: p.replace(MARK, " ").encode() for i, p in zip(vocabulary.ids, vocabulary.pieces, strict=True)}
    known |= {i: bytes([b]) for b, i in enumerate(vocabulary.byte_ids)}
    return pa.array([known.get(i, b"") for i in range(max(known) + 1)], pa.large_binary())


def joined_texts(tokens: pa.ListArray, stands_for: pa.LargeBinaryArray) -> list[str]:
    """The text of each token list. Taking all tokens' bytes at once lays the texts out one after another."""
    parts = stands_for.take(tokens.flatten())
    _, starts, data = parts.buffers()
    starts = np.frombuffer(starts, np.int64)[parts.offset:] if len(parts) else np.zeros(1, np.int64)
    cuts = starts[np.cumsum([0, *pc.fill_null(pc.list_value_length(tokens), 0).to_pylist()])].tolist()
    data = memoryview(data or b"")
    return [str(data[a + 1:b], "utf-8", "replace") for a, b in pairwise(cuts)]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, tokens)`` for every row of ``docs``.

    A null or empty text has no tokens. Rows without an id and repeated rows are
    encoded like any other, and other columns are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_units = encoder(vocabulary)
        for batch in in_parts(batches):
            texts = batch.column("text").to_pylist()
            for part in blocks(texts):
                ids = batch.column("id").slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([ids, encoded(texts[part], encode_units)], ["id", "tokens"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
               .mapInArrow(encode, "id long, tokens array<int>")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``(id, tokens, text)`` for every row of ``(id, tokens)``.

    The text is the one encoded, but that a literal mark character reads as a space.
    Null or empty tokens give an empty text; tokens that are no text, such as
    half a character's bytes, give replacement characters.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stands_for = token_bytes(vocabulary)
        for batch in batches:
            texts = joined_texts(batch.column("tokens"), stands_for)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "tokens", "text"])

    return encoded.select("id", "tokens").mapInArrow(decode, "id long, tokens array<int>, text string")
