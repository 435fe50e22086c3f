"""Exact duplicates against a dictionary of texts, and quotient filters against plain counts."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from geoweave.llm import exact_duplicates
from geoweave.llm.quotient_filters import merged, packed, unpacked

TEXTS = ["Same text", "same TEXT", "same text ", "same\ntext", "ÄPFEL", "äPFEL", "äpfel", "", None, " ", "x" * 200_000, "X" * 200_000, "alone"]


@pytest.mark.parametrize("bits", [64, 20, 3])
@pytest.mark.parametrize("size", [0, 1, 2, 1000])
def test_filters_lose_nothing(bits, size):
    draw = np.random.default_rng(size)
    parts = [Counter(draw.integers(0, min(2 ** bits, 2 ** 63), size).tolist() * copies) for copies in (1, 3)]
    filters = []
    for part in parts:
        prints = np.array(sorted(part), np.uint64)
        filters.append(packed(prints, np.array([part[int(p)] for p in prints], np.int64), bits))
        assert dict(zip(*map(np.ndarray.tolist, unpacked(filters[-1])), strict=True)) == part
    prints, times = merged(filters)
    assert dict(zip(prints.tolist(), times.tolist(), strict=True)) == parts[0] + parts[1]
    assert (np.diff(prints.astype(object)) > 0).all()


def expected(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = {}
    for key, text in rows:
        groups.setdefault((text or "").translate(lower), []).append(key)
    out = []
    for text, keys in groups.items():
        best = max((k for k in keys if k is not None), default=None)
        digest = hashlib.sha256(text.encode()).hexdigest()
        out += [(k, best, len(keys), best is None or k == best, digest) for k in keys]
    return sorted(out, key=str)


@pytest.mark.parametrize("bits", [64, 2])
def test_groups(spark, bits):
    """With two bits nearly all texts share a fingerprint, and only their bytes tell them apart."""
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(100 + k, "hot") for k in range(500)] + [(3, "same\ntext"), (None, "Hot"), (None, "no id")]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in rows], "doc_id long, text string, digest string, print string").repartition(7)
    found = exact_duplicates.exact_duplicate_groups(docs, bits=bits)
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)
    assert exact_duplicates.exact_duplicate_groups(docs.limit(0)).collect() == []


def test_fingerprint_ranges(spark):
    """Counts are the same however many ranges the fingerprints are merged in."""
    values = np.random.default_rng(1).integers(0, 2 ** 12, 6000)
    counts = {k: n for k, n in Counter(values.tolist()).items() if n > 1}
    prints = spark.createDataFrame([(v,) for v in values.tolist()], "print long").repartition(5)
    for ranges in (1, 2, 64):
        found = exact_duplicates.repeated_fingerprints(prints, ranges, 12).collect()
        assert {r["print"]: r["times"] for r in found} == counts
