"""Document operators against brute-force versions on small tables, odd rows included."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from geoweave.llm import language_model, lines, mixing, near_duplicates, quality, recurrent, token_counts, tokenizer
from geoweave.llm.vocabulary import load_vocabulary, units

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, id string, doc string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: families of edited copies, and null, empty, short, repeated and long rows."""
    draw = np.random.default_rng(5)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for family in range(6):
        text = list(draw.choice(words, 120))
        for copy in range(8):
            edited = text.copy()
            for k in draw.integers(0, 120, copy // 2):
                edited[k] = "changed"
            rows.append((len(rows), " ".join(edited).replace("w7 ", "W7.\n"), f"s{family % 3}", "x", "y"))
    odd = [None, "", " \n", "one two", "One  two", "a b c d e", "again. again. " * 30, "#" * 5000, " ".join(words * 20)]
    rows += [(len(rows) + k, t, None, None, None) for k, t in enumerate(odd)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here at all", "s1", "x", "y")], SCHEMA)


def shingles(text):
    w = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = WORD.findall(w)
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 3])
def test_near_duplicate_groups(docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = {r["doc_id"]: shingles(r["text"]) for r in docs.collect() if r["doc_id"] is not None}
    group = {k: k for k in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if rows[a] and rows[b] and 100 * len(rows[a] & rows[b]) >= 75 * len(rows[a] | rows[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(found) == docs.count()
    assert {r["id"]: (r["n_shingles"], r["component_id"]) for r in found if r["id"] is not None} == \
        {k: (len(s), group[k]) for k, s in rows.items()}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).collect() == []


def test_quality_counts(docs):
    for r in quality.quality_verdicts(docs).collect():
        text = r["doc"]["text"] or ""
        words, seen, covered = WORD.findall(text), {}, set()
        for k in range(len(words) - 4):
            seen.setdefault(tuple(words[k:k + 5]), []).append(k)
        for places in seen.values():
            if len(places) > 1:
                covered |= {k + j for k in places for j in range(5)}
        full = Counter(x for x in text.split("\n") if WORD.search(x))
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == \
            (len(words), sum(map(len, words)), len(covered), sum(full.values()) - len(full))
        assert not (r["base_failed"] and r["kept"])


def test_mix_keeps_to_targets(docs):
    rows = mixing.fair_mix(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r["copies"] <= 3 for r in rows)
    largest = max(r["size"] for r in rows)
    for source in {r["doc"]["source"] for r in rows}:
        own = [r for r in rows if r["doc"]["source"] == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= largest
    assert mixing.mixed_documents(docs.limit(0)).collect() == []


def test_repeated_passages_go_from_later_documents(spark):
    passage = " ".join(f"Sentence {k} of the shared passage." for k in range(9))
    given = spark.createDataFrame([(1, f"Mine. {passage} Ends."), (2, f"Other start.\n{passage}\nTail"), (3, passage), (4, None), (5, "")],
                                  "doc_id long, text string")
    found = dict(map(tuple, lines.without_repeated_passages(given).collect()))
    assert found == {1: f"Mine. {passage} Ends.", 2: "Other start.\nTail", 3: "", 4: None, 5: ""}


def test_passages_of_any_sentence_length_are_found(spark):
    """Shared passages of 50 made-up words, in one to five sentences, that begin and end within lines."""
    rows, expected = [], {}
    for k in range(100):
        passage = " ".join(f"p{k}x{j}" + "." * ((j + 7) % (50 // (k % 5 + 1)) == 0) for j in range(50))
        for copy in range(2):
            mine = [" ".join(f"{side}{k}x{copy}x{j}" for j in range(9)) for side in "ab"]
            rows.append((len(rows), f"{mine[0]} {passage} {mine[1]}"))
            expected[rows[-1][0]] = f"{mine[0]} {mine[1]}" if copy else rows[-1][1]
    found = lines.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert dict(map(tuple, found.collect())) == expected


def test_tokens_agree_with_the_library_and_decode(docs):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as model_pb2

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = model_pb2.ModelProto()
    with open(path, "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1  # read the same pieces as a unigram model
    for p in model.pieces:
        p.score = max(p.score, -40000)  # small enough for the library's single precision
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    pieces = load_vocabulary(path)
    pieces = pieces._replace(scores=tuple(max(s, -40000.0) for s in pieces.scores))
    counts = token_counts.UnitCounts(pieces)
    texts = ["Hello  world", " a\nb\tc ", "é∂ƒ 😀 x", "thanedble ofthstthor", "", "Hello  world", "x" * 500 + "\uffff  \n "]
    for text, tokens in zip(texts, tokenizer.encoded(texts, tokenizer.Encoder(pieces)).to_pylist(), strict=True):
        assert tokens == library.encode(text) and len(tokens) == sum(counts[u] for u in units(text))
    decoded = tokenizer.decode_documents(tokenizer.encode_documents(docs, pieces), pieces).collect()
    assert Counter((r["id"], r["text"]) for r in decoded) == Counter((r["doc_id"], r["text"] or "") for r in docs.collect())


def test_language_model(docs):
    rows = language_model.language_scores(docs).collect()
    assert len(rows) == docs.count() and all(math.isfinite(r["score"]) for r in rows)
    p = {k: v.astype(float) for k, v in recurrent.initial(np.arange(recurrent.WORDS)).items()}
    tokens, h = np.random.default_rng(0).integers(0, 5, (2, 6)), np.zeros((2, recurrent.STATE))

    def loss(state):
        at, total = h, 0.0
        for t in range(5):
            at = recurrent.step(p | {"state": state}, tokens[:, t], at * (tokens[:, t] != 0)[:, None])[0]
            total -= recurrent.word_scores(p, at, tokens[:, t + 1]).sum()
        return total

    p["words"] += np.random.default_rng(1).normal(0, 0.3, p["words"].shape)
    slope = recurrent._window_gradients(p, tokens, h)[0]["state"]
    nudge = np.zeros_like(slope)
    nudge[3, 40] = 1e-5
    assert slope[3, 40] == pytest.approx((loss(p["state"] + nudge) - loss(p["state"] - nudge)) / 2e-5, abs=1e-5)


def test_word_counts_of_the_language_model(spark):
    """Counts and base scores against a plain version, with and without documents to learn from."""
    texts = {k: t for k, t in enumerate(["a b a", "B c", None, "", "c c d", "a zz", "b", "q a"] * 4)}
    held_out = lambda k: zlib.crc32(str(k).encode()) % 7 == 2
    tokens = lambda t: [*WORD.findall((t or "").lower()), ""]
    for rows in (texts, {k: t for k, t in texts.items() if held_out(k)}):
        seen = Counter(w for k, t in rows.items() if not held_out(k) for w in tokens(t))
        total = sum(seen.values())
        found = language_model.language_scores(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
        assert len(found) == len(rows)
        for r in found:
            own = tokens(rows[r["id"]])
            base = sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own)
            assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == \
                (held_out(r["id"]), len(own), sum(seen[w] > 0 for w in own), total)
            assert r["base_score"] == pytest.approx(base) and math.isfinite(r["score"])


def test_every_partition_shapes_the_language_model(spark):
    draw = np.random.default_rng(4)
    given = [np.append(draw.integers(1, 9, draw.integers(0, 6)), 0).astype(np.int16) for _ in range(3000)]
    coded = spark.createDataFrame([(bytearray(t.tobytes()),) for t in given], "tokens binary")
    start = recurrent.initial(np.ones(recurrent.WORDS))
    parts = [recurrent.fitted(start, [np.frombuffer(r["tokens"], np.int16) for r in rows]) for rows in coded.rdd.glom().collect()]
    assert len(parts) > 1 and sum(n for _, n in parts) == sum(map(len, given))
    found = language_model._one_pass(coded, start)
    for name, value in found.items():
        assert np.allclose(value, sum(p[name] * n for p, n in parts) / sum(n for _, n in parts), atol=1e-3)
