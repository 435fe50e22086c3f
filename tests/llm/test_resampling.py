"""Importance resampling against a plain version, and run checksums against zlib."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from geoweave.llm import resampling
from geoweave.llm.ngram_checksums import run_checksums

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TEXTS = [None, "", " \n", "one", "One two, two-three", "ÄÖ äö 12a", "z" * 700 + " end " + "y" * 256 + " " + "x" * 257, "a b c d " * 300]


def runs(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return [[zlib.crc32(" ".join(words[k:k + n]).encode()) for k in range(len(words) - n + 1)] for n in range(1, longest + 1)]


def test_run_checksums():
    found = run_checksums([(t or "").encode() for t in TEXTS], 4)
    for k, text in enumerate(TEXTS):
        assert [crc[bounds[k]:bounds[k + 1]].tolist() for crc, bounds in found] == runs(text, 4)
    assert [len(crc) for crc, _ in run_checksums([], 2)] == [0, 0]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampled(spark, longest):
    texts = [*TEXTS, *(f"alpha {k % 7} beta {k % 11} gamma and other words" for k in range(60))]
    target = ["beta 3 gamma", None, "gamma and more"]
    rows = [(k, t) for k, t in enumerate(texts)] + [(12, texts[12]), (None, texts[13])]
    buckets = 50
    hashed = lambda t: [c % buckets for part in runs(t, longest) for c in part]
    own, theirs = Counter(b for _, t in rows for b in hashed(t)), Counter(b for t in target for b in hashed(t))
    gain = [math.floor(1000 * math.log((theirs[b] + 1) * (own.total() + buckets) / ((own[b] + 1) * (theirs.total() + buckets))))
            for b in range(buckets)]
    expected = []
    for key, text in rows:
        h = int(hashlib.sha256(f"5:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in hashed(text))
        expected.append([key, len(hashed(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None])
    large = [r for r, (_, t) in zip(expected, rows, strict=True) if len(runs(t, 1)[0]) >= 4]
    for rank, row in enumerate(sorted(large, key=lambda r: (-r[3], r[0] is None, r[0]))[:len(large) * 30 // 100], 1):
        row[4] = rank
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, weight string").repartition(5)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    options = {"longest": longest, "buckets": buckets, "percent": 30, "min_words": 4, "seed": 5}
    found = resampling.resampled(docs, wanted, **options).collect()
    assert sorted(map(str, map(list, found))) == sorted(map(str, expected))
    assert resampling.resampled(docs.limit(0), wanted, **options).collect() == []
    assert len(resampling.resampled(docs, wanted.limit(0), **options).collect()) == len(rows)
