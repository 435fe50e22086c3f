"""Best ways through many short units of text at once.

All distinct units of a block of texts lie one after another, with a node before each
character and one at each unit's end. A vocabulary match leads from one node to a later
one of the same unit. Units are worked through side by side, position by position, so
the number of steps is that of the longest unit, not of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

from geoweave.llm.vocabulary import units

#: Characters in a block of texts; a longer text is a block of its own.
BLOCK_CHARS = 1 << 20


def blocks(texts: list[str | None]) -> Iterator[slice]:
    """Consecutive slices of ``texts`` that hold about ``BLOCK_CHARS`` characters each."""
    begin, held = 0, 0
    for k, text in enumerate(texts):
        size = len(text or "")
        if k > begin and held + size > BLOCK_CHARS:
            yield slice(begin, k)
            begin, held = k, 0
        held += size
    if texts:
        yield slice(begin, len(texts))


def distinct_units(texts: list[str | None]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct units of all texts, the index of every unit in turn, and where each text's units begin and end."""
    found = [units(t or "") for t in texts]
    every = pa.array(list(chain.from_iterable(found)), pa.large_string()).dictionary_encode()
    return every.dictionary, np.asarray(every.indices), np.cumsum([0, *map(len, found)])


def best_matches(begins: np.ndarray, size: int, start: np.ndarray, end: np.ndarray, score: np.ndarray) -> Iterator[np.ndarray]:
    """Indices of the matches that are the best way to their end so far, in the order of their place in a unit.

    ``begins`` holds the first node of each unit, in order, of ``size`` nodes in all. When
    two ways score the same, the one whose last match starts first stays. What a
    match starts from is final when the match is given.
    """
    if not len(start):
        return
    lengths = np.diff(np.append(begins, size))
    place = (np.arange(size) - np.repeat(begins, lengths))[start]
    place = place.astype(np.min_scalar_type(int(place.max())))  # small numbers sort faster
    order = np.argsort(place, kind="stable")
    best = np.full(size, -np.inf)
    best[begins] = 0.0
    cuts = np.append(0, np.cumsum(np.bincount(place))).tolist()
    for low, high in pairwise(cuts):
        group = order[low:high]
        total, to = best[start[group]] + score[group], end[group]
        better = total > best[to]
        best[to[better]] = total[better]
        yield group[better]
