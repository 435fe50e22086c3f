"""Rearranged texts against plain string work, and the way back."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from geoweave.llm import fill_in_middle as fim

#: Made-up texts, some with marks or parts of marks in them.
TEXTS = [None, "", "\n", "one line", "a\nb\nc", "ä\r\nöö\n\nü\n", "<P", "x<S>y\nz", "<<\nP>\n<", "é" * 50_000 + "\n" + "tail", *(f"{k}\nmiddle\nend {k}\n" for k in range(40))]


def rearranged(key, text, seed, rate, suffix_first):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    a, b, chance, order = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or chance % 100 >= rate:
        return len(lines), "plain", None, None, text
    a, b = sorted((a % (len(lines) + 1), b % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if order % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_and_restored(spark):
    rows = [(k, t) for k, t in enumerate(TEXTS)] + [(4, TEXTS[4]), (None, "no\nid\n")]
    docs = spark.createDataFrame([(k, t, "kept", 7) for k, t in rows], "doc_id long, text string, `a.b` string, form int")
    for options in ({}, {"rate": 60, "suffix_first": 20, "seed": 3}):
        found = (fim.fill_in_middle(docs, **options)
                 .withColumn("back", fim.restored_text(F.col("text"), F.col("form"))).collect())
        assert len(found) == len(rows)
        for r in found:
            text = r["doc"]["text"] or ""
            assert tuple(r[c] for c in ("n", "form", "prefix_chars", "middle_chars", "text")) == \
                rearranged(r["doc"]["doc_id"], text, **{"seed": 7, "rate": 100, "suffix_first": 50} | options)
            assert r["sha256"] == hashlib.sha256(r["text"].encode()).hexdigest()
            assert r["back"]["text"] == text and r["back"]["sha256"] == hashlib.sha256(text.encode()).hexdigest()
            assert r["doc"]["a.b"] == "kept" and r["doc"]["form"] == 7
        assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.limit(0)).collect() == []
