"""Repeated passages against a plain version on made-up texts, with odd rows and columns."""

from __future__ import annotations

import random

from geoweave.llm import lines


def words(draw, n):
    return [f"w{draw.randrange(10 ** 9)}" for _ in range(n)]


def test_partial_first_occurrences_hide_nothing(spark):
    """A document that has only part of a passage must not keep others from losing it."""
    draw, rows, expected = random.Random(2), [], {}
    for k in range(60):
        passage = words(draw, 40)
        for copy, part in enumerate((passage[:8], passage[5:19], passage, passage, passage)):
            before, after = words(draw, 7), words(draw, 7)
            key = len(rows)
            rows.append((key, " ".join([*before, *part, *after])))
            expected[key] = " ".join([*before, *after]) if copy > 2 else rows[-1][1]
    found = lines.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    assert dict(map(tuple, found.collect())) == expected


def test_busy_passages_are_removed_alike(spark):
    """One passage in nearly all documents, dealt out over many tasks or not."""
    draw = random.Random(3)
    passage = words(draw, 45)
    rows = [(k, " ".join([*words(draw, 9), *passage, *words(draw, k % 5)])) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    expected = {k: t if k == 0 else " ".join(w for w in t.split() if w not in set(passage)) for k, t in rows}
    for sample in (1, 10 ** 6):
        found = lines.without_repeated_passages(docs, sample=sample).collect()
        assert {r["doc_id"]: r["text"].strip() for r in found} == expected


def test_repeats_within_one_document_stay(spark):
    text = "again and " * 40
    rows = [(1, text), (2, "something else entirely " + " ".join(map(str, range(50))))]
    assert sorted(map(tuple, lines.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == rows


def test_odd_rows_and_columns(spark):
    passage = " ".join(f"p{k}" for k in range(50))
    rows = [(None, f"no id {passage}"), (1, f"one {passage}"), (1, f"one {passage}"), (1, "one, another text"), (2, None), (3, ""), (4, " \n"), (5, passage)]
    docs = spark.createDataFrame([(k, t, k, "x", t) for k, t in rows], "doc_id long, `te.xt` string, id long, `a.b` string, text string")
    found = lines.without_repeated_passages(docs, text_col="te.xt")
    assert found.columns == docs.columns
    cut = [(None, rows[0][1]), (1, "one "), (1, "one "), *rows[3:7], (5, "")]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((k, c, k, "x", t)) for (k, c), (_, t) in zip(cut, rows, strict=True))
    assert lines.without_repeated_passages(docs.limit(0)).collect() == []
