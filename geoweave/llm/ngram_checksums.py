"""CRC-32 of every run of words in many texts, from one scan of their bytes.

The scan keeps the running CRC of everything before each word end. CRCs are linear over
single bits: what stands before a run changes the running CRC behind it by a known
shift, so the run's own CRC follows from the running ones at its two ends. Runs of any
number of words so cost the same, and no byte is read twice.

Bytes are scanned in pieces side by side. In a piece each byte is first moved back to
the piece's start, where contributions simply add up (XOR), and sums are moved forward
again only at word ends.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes of a piece, and the farthest that one table lookup can move a CRC.
PIECE = 256
#: Reversed generator polynomial of CRC-32.
POLYNOMIAL = 0xEDB88320
ONES = np.uint32(0xFFFFFFFF)

_CODES = np.arange(256, dtype=np.uint8)
_IN_WORD = ((_CODES >= ord("0")) & (_CODES <= ord("9"))) | ((_CODES >= ord("a")) & (_CODES <= ord("z"))) | (_CODES >= 128)
_LOWER = np.frombuffer(_CODES.tobytes().lower(), np.uint8)
#: Lower-cases A-Z and turns every character that separates words into a space.
NORMAL = np.where(_IN_WORD[_LOWER], _LOWER, ord(" ")).astype(np.uint8).tobytes()


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC parts moved forward by 0 to ``PIECE`` bytes, and single bytes moved back by 0 to ``PIECE`` - 1."""
    byte = np.arange(256, dtype=np.uint32)
    step = byte.copy()
    for _ in range(8):
        step = np.where(step & 1, (step >> 1) ^ np.uint32(POLYNOMIAL), step >> 1)
    last = np.argsort(step >> 24).astype(np.uint32)  # which byte was shifted out, by the highest byte left
    forward = np.empty((PIECE + 1, 4, 256), np.uint32)
    forward[0] = byte << (8 * np.arange(4, dtype=np.uint32)[:, None])
    back = np.empty((PIECE, 256), np.uint32)
    back[0] = byte
    for k in range(PIECE):
        forward[k + 1] = step[forward[k] & 255] ^ (forward[k] >> 8)
        if k:
            gone = last[back[k - 1] >> 24]
            back[k] = ((back[k - 1] ^ step[gone]) << 8) | gone
    return forward, back


def _moved(crc: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRCs as they count ``size`` bytes later."""
    forward = _tables()[0].ravel()
    row = np.minimum(size, PIECE).astype(np.uint32) << np.uint32(10)
    out = forward.take(row + (crc & np.uint32(255)), mode="wrap")
    for k in (1, 2, 3):
        out ^= forward.take(row + (((crc >> np.uint32(8 * k)) & np.uint32(255)) + np.uint32(256 * k)), mode="wrap")
    far = np.flatnonzero(size > PIECE)
    if len(far):
        out[far] = _moved(out[far], size[far] - PIECE)
    return out


def _running(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The CRC, started from zero, of ``data`` up to each of the places ``at``."""
    forward, back = _tables()
    padded = np.zeros(-(-(len(data) + 1) // PIECE) * PIECE, np.uint8)
    padded[:len(data)] = data
    parts = back.ravel().take(padded.reshape(-1, PIECE) + np.arange(0, PIECE * 256, 256, dtype=np.int32), mode="wrap")
    np.bitwise_xor.accumulate(parts, axis=1, out=parts)
    a, b, c, d = forward[PIECE].tolist()
    starts, state = [], 0
    for total in parts[:, -1].tolist():
        starts.append(state)
        state ^= total
        state = a[state & 255] ^ b[state >> 8 & 255] ^ c[state >> 16 & 255] ^ d[state >> 24]
    piece, place = at // PIECE, at % PIECE
    before = np.where(place > 0, parts.ravel().take(at - 1, mode="wrap"), np.uint32(0))
    return _moved(np.array(starts, np.uint32)[piece] ^ before, place)


def run_checksums(texts: list[bytes], longest: int = 1) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... ``longest`` words: the CRC-32 of each, and where each text's runs begin and end.

    Words are what stands between characters other than digits, letters and those beyond
    ASCII; A-Z count as a-z, and the words of a run are joined by one space.
    """
    joined = b" ".join([b"", *texts, b""]).translate(NORMAL)
    data = np.frombuffer(joined, np.uint8)
    space = data == ord(" ")
    begins = np.searchsorted(np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.cumsum([1, *(len(t) + 1 for t in texts)]))
    data = data[np.append(True, ~(space[1:] & space[:-1]))]  # one space before and after every word
    ends = np.flatnonzero(data == ord(" "))
    running = _running(data, np.concatenate([ends, ends[:-1] + 1]))
    behind, before = running[1:len(ends)], running[len(ends):]
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))
    found = []
    for words in range(1, longest + 1):
        n = max(0, len(behind) - words + 1)
        size = ends[words:] - ends[:n] - 1 if n else ends[:0]
        crc = behind[words - 1:] ^ _moved(before[:n] ^ ONES, size) ^ ONES
        whole = owner[:n] == owner[words - 1:]
        found.append((crc[whole], np.append(0, np.cumsum(np.maximum(np.diff(begins) - words + 1, 0)))))
    return found
