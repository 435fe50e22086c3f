"""Word shingles of texts as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

WIDTH = 5
BLOCK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    def up(base):
        return np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64).cumprod(dtype=np.uint64)])
    return up(np.uint64(BASE)), up(np.uint64(pow(BASE, -1, 1 << 64)))


def word_hashes(texts: list[bytes], fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words begin and end.

    Words are separated by ASCII white space; with ``fold``, A-Z count as a-z.
    """
    return word_places(b"\n".join([b"", *texts, b""]), np.cumsum([1, *(len(t) + 1 for t in texts)]), fold)[:2]


def word_places(joined: bytes, begins: np.ndarray, fold: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_hashes`` for texts that ``begins`` marks in ``joined``, with the first byte of each word and the one after it."""
    data = np.frombuffer(joined.lower() if fold else joined, np.uint8)
    size = max(BLOCK_BYTES, 1 << int(len(data) + 1).bit_length())
    power, inverse = _powers(size)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    turns = np.flatnonzero(space[1:] != space[:-1]) + 1
    start, end = turns[::2], turns[1::2]
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    found = mix((total[end] - total[start]) * inverse[start])
    return found, np.searchsorted(start, begins), start, end


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` words from each word on, from running sums; the last ones hold fewer words."""
    power, inverse = _powers(max(BLOCK_BYTES, 1 << int(len(words) + 1).bit_length()))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[:len(words)], dtype=np.uint64)])
    ends = np.minimum(np.arange(len(words)) + width, len(words))
    return (total[ends] - total[:-1]) * inverse[:len(words)]


def shingle_sets(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its five-word shingles.

    A text of fewer words has its whole word sequence as one shingle; a null text
    or one without words has none.
    """
    at = 0
    while at < len(texts):
        block, size = [], 0
        while at < len(texts) and (not block or size + len(texts[at] or b"") < BLOCK_BYTES):
            block.append(texts[at] or b"")
            size += len(block[-1])
            at += 1
        words, bounds = word_hashes(block)
        rolled = np.zeros(len(words), np.uint64)
        for k in range(min(WIDTH, len(words))):
            rolled[:len(words) - k] = mix(rolled[:len(words) - k] + words[k:] + np.uint64(1))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            if b - a >= WIDTH:
                yield np.unique(rolled[a:b - WIDTH + 1])
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for w in words[a:b]:
                    whole = mix(whole + w)
                yield whole
            else:
                yield np.zeros(0, np.uint64)
