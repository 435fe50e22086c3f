"""Counting quotient filters: compact multisets of 64-bit fingerprints.

A fingerprint's high bits, the quotient, name a run; the rest, the remainder, is stored
in the run, in order. Runs are told apart by one bit for each quotient and one for each
remainder, so the high bits cost no space of their own. A fingerprint that was added more
than once has one remainder and a counter. Nothing is lost: the fingerprints can be read
back in order, and filters of any sizes merge like sorted lists.
"""

from __future__ import annotations

import struct

import numpy as np

_HEAD = struct.Struct("<BBQQ")


def packed(prints: np.ndarray, times: np.ndarray, bits: int = 64) -> bytes:
    """A filter of the distinct, ascending ``prints`` below ``2**bits``, each counted so many ``times``."""
    high = min(bits, max(0, len(prints).bit_length() - 1))
    low = np.uint64(bits - high)
    width = -(-(bits - high) // 8)
    quotients = (prints >> low if high else np.zeros(len(prints), np.uint64)).astype(np.int64)
    ends = np.ones((1 << high) + len(prints), np.uint8)  # a one ends a quotient's run, a zero stands for a remainder
    ends[quotients + np.arange(len(prints))] = 0
    remainders = prints & np.uint64((1 << (bits - high)) - 1)
    more = times > 1
    return b"".join([_HEAD.pack(high, bits, len(prints), int(more.sum())), np.packbits(ends).tobytes(),
                     remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
                     np.packbits(more).tobytes(), times[more].astype("<u8").tobytes()])


def unpacked(held: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter in order, and how often each was added."""
    high, bits, size, repeated = _HEAD.unpack_from(held)
    at = _HEAD.size
    width = -(-(bits - high) // 8)

    def take(count: int, kind: type | str = np.uint8) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(held, kind, count, at)
        at += part.nbytes
        return part

    ends = np.unpackbits(take(-(-((1 << high) + size) // 8)), count=(1 << high) + size)
    quotients = (np.flatnonzero(ends == 0) - np.arange(size)).astype(np.uint64)
    remainders = np.zeros((size, 8), np.uint8)
    remainders[:, :width] = take(size * width).reshape(size, width)
    prints = remainders.view("<u8").ravel().astype(np.uint64)
    if high:
        prints |= quotients << np.uint64(bits - high)
    times = np.ones(size, np.int64)
    more = np.unpackbits(take(-(-size // 8)), count=size) > 0
    times[more] = take(repeated, "<u8")
    return prints, times


def merged(filters: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All fingerprints of the filters in order, and how often each was added to any of them."""
    parts = [unpacked(f) for f in filters]
    prints, place = np.unique(np.concatenate([np.zeros(0, np.uint64), *(p for p, _ in parts)]), return_inverse=True)
    times = np.zeros(len(prints), np.int64)
    np.add.at(times, place, np.concatenate([np.zeros(0, np.int64), *(t for _, t in parts)]))
    return prints, times
