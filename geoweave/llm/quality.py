"""Quality rules for documents, run as a short-circuit cascade.

Each rule is a condition on the text under which a document is rejected. Rules are
timed on a sample of documents, which also shows how many each rejects, and run in
the order of rejections per second: a cheap rule that catches much junk spares the
expensive ones most of their work. The order changes the cost alone; a document is
kept if no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.llm.common import SPACE_RUN, WORD, let, materialize, word_count

SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Documents on which costs and rejections are estimated.
SAMPLE_ROWS = 1000


class Rule(NamedTuple):
    """A name and the condition on a text column under which a document goes."""

    name: str
    rejects: Callable[[Column], Column]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE_RUN), "")


def symbol_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(SYMBOLS)).cast("long")


def duplicate_line_count(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_word_count(words: Column) -> Column:
    """Words inside five-word windows that occur twice or more, the first time included."""
    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ranked, lambda r: F.filter(r, lambda e, k: F.coalesce(
            (e["h"] == F.get(r, k - 1)["h"]) | (e["h"] == F.get(r, k + 1)["h"]),
            e["h"] == F.get(r, k - 1)["h"], e["h"] == F.get(r, k + 1)["h"], F.lit(False))))
        starts = F.sort_array(F.transform(twice, lambda e: e["i"]))
        # Windows overlap, so each adds only what lies beyond the end of the one before.
        return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda a, i: F.struct(
            (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")))["n"]

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                           lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    some = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0)
    return let(words, lambda w: F.when(F.size(w) > WINDOW, let(windows(w), some)).otherwise(0)).cast("long")


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` as a struct ``doc``, with the counts of its text; a null text is empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (docs.select(F.struct("*").alias("doc"), text.alias("text"), words_of(text).alias("words"))
            .select("doc", "text", F.size("words").cast("long").alias("n_words"),
                    F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
                    symbol_count(F.col("text")).alias("n_symbols"),
                    duplicate_line_count(F.col("text")).alias("n_dup_lines"),
                    repeated_word_count(F.col("words")).alias("n_repeat_words")))


#: What every document must pass.
BASE_RULES = (
    Rule("few words", lambda t: word_count(t) < MIN_WORDS),
    Rule("repeated passages", lambda t: let(words_of(t), lambda w:
         100 * repeated_word_count(w) > MAX_REPEATED_PERCENT * F.size(w))),
)
#: What marks markup debris, tables, shouting and lists of lines as junk.
RULES = (
    Rule("symbols", lambda t: 10 * symbol_count(t) > word_count(t)),
    Rule("capitals", lambda t: 2 * F.regexp_count(t, F.lit("[A-Z]")) > F.char_length(t)),
    Rule("duplicate lines", lambda t: 2 * duplicate_line_count(t) > F.size(F.split(t, "\n"))),
    Rule("long words", lambda t: F.char_length(t) > 40 * word_count(t)),
)


def ordered_rules(docs: DataFrame, rules: tuple[Rule, ...], text_col: str = "text") -> list[Rule]:
    """The rules by rejections per second on a sample of documents, best first."""
    rows = docs.count()
    share = min(1.0, 5 * SAMPLE_ROWS / max(rows, 1))
    sample = materialize(docs.sample(share, seed=1).limit(SAMPLE_ROWS)
                         .select(F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    worth = {}
    for rule in rules:
        count = sample.agg(F.count_if(rule.rejects(F.col("text"))))
        count.first()  # compiles the rule, which is no part of its cost
        began = time.perf_counter()
        rejected = count.first()[0]
        worth[rule.name] = rejected / (time.perf_counter() - began)
    return sorted(rules, key=lambda r: -worth[r.name])


def passes(rules: list[Rule], text: Column) -> Column:
    """Whether no rule rejects the text; a rule runs only on what all before it let through."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(F.coalesce(rule.rejects(text), F.lit(False)), False).otherwise(verdict)
    return verdict


def good_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, unchanged.

    A null or empty text has too few words and goes. Repeated rows are judged alike;
    an empty table stays empty; other columns pass through, whatever their names.
    """
    order = ordered_rules(docs, BASE_RULES + RULES, text_col)
    return docs.where(passes(order, F.coalesce(docs[text_col], F.lit(""))))


def quality_verdicts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``doc`` (the row), its counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``base_failed`` marks fewer than ten words or over 20 % of words in repeated
    passages; ``kept`` also needs every other rule passed.
    """
    order = ordered_rules(docs, RULES, text_col)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (measured(docs, text_col).withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes(order, F.col("text"))))
            .drop("text"))
