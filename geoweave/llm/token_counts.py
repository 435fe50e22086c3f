"""Token counts without tokens: the best segmentation's length by Aho-Corasick and Viterbi.

One automaton over all pieces reports every piece that ends at each character, and
a pass over them carries the best score and its number of pieces. Longer pieces are
reported first and a later one must score higher to win, which is how the tokenizer
breaks ties. Words repeat, so each worker remembers the counts of units it has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweave.llm.vocabulary import MARK, Vocabulary, units

#: Units whose count a worker remembers before it starts over.
REMEMBERED = 1_000_000


class UnitCounts(dict):
    """Token counts by unit, worked out when first asked for."""

    def __init__(self, vocabulary: Vocabulary):
        import ahocorasick

        super().__init__()
        self.pieces = ahocorasick.Automaton()
        for piece, score in zip(vocabulary.pieces, vocabulary.scores, strict=True):
            self.pieces.add_word(piece, (len(piece), score))
        self.pieces.make_automaton()
        self.single = {p for p in vocabulary.pieces if len(p) == 1}
        self.unknown = vocabulary.unknown_score

    def __missing__(self, unit: str) -> int:
        text = unit.replace(" ", MARK)
        best, count = [0.0] + [float("-inf")] * len(text), [0] * (len(text) + 1)

        def settle(low: int, high: int) -> None:
            """An unknown character costs a token for each of its bytes."""
            for k in range(low, high):
                if text[k] not in self.single and best[k] + self.unknown > best[k + 1]:
                    best[k + 1] = best[k] + self.unknown
                    count[k + 1] = count[k] + len(text[k].encode())

        settled = 0
        for last, (length, score) in self.pieces.iter(text):
            if settled < last:
                settle(settled, last)
                settled = last
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1] = best[start] + score
                count[last + 1] = count[start] + 1
        settle(settled, len(text))
        if len(self) >= REMEMBERED:
            self.clear()
        self[unit] = count[-1]
        return count[-1]


@lru_cache(maxsize=1)
def unit_counts(vocabulary: Vocabulary) -> UnitCounts:
    """A worker's own table, kept from task to task."""
    return UnitCounts(vocabulary)


def token_counts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_tokens)`` for every row of ``docs``.

    A null or empty text has no tokens. Rows without an id and repeated rows are counted
    like any other, and other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = unit_counts(vocabulary)
        for batch in batches:
            found = [sum(map(known.__getitem__, units(t or ""))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
               .mapInArrow(count, "id long, n_tokens long")
