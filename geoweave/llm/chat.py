"""Chat formatting: typed content parts flattened into one marked-up text per conversation.

A turn becomes ``<|turn|>role<|says|>content<|end|>``. Markers all begin with
``<|``; wherever a role or text has ``<``, any number of backslashes and ``|``, one
more backslash goes between, so no marker can come from a text, and taking one
backslash away restores it. Image, audio and document parts become placeholders
in their place among the texts, with their references and token counts recorded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
ATTACHMENTS = ("image", "audio", "document")
TRAINED_ROLE = "assistant"
#: Type of the ``parts`` column: ``ref`` and ``tokens`` matter for attachments, ``text`` for texts.
PARTS = "array<struct<type: string, text: string, ref: string, tokens: int>>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A ``parts`` value that holds one text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("tokens"))).cast(PARTS)


def _content(parts: Column) -> Column:
    """The parts in order as one text. Neighbouring texts are joined before they are
    escaped, so that no marker can come from the pieces of several."""
    def add(done: Column, part: Column) -> Column:
        attachment = part["type"].isin(*ATTACHMENTS) & part["type"].isNotNull()
        text = F.coalesce(part["text"], F.lit(""))
        return F.when(attachment, F.struct(
            F.concat(done["out"], escape(done["said"]), F.lit("<|"), part["type"], F.lit("|>")).alias("out"), F.lit("").alias("said"))) \
            .otherwise(F.struct(done["out"].alias("out"), F.concat(done["said"], text).alias("said")))
    start = F.struct(F.lit("").alias("out"), F.lit("").alias("said"))
    return F.aggregate(parts, start, add, lambda done: F.concat(done["out"], escape(done["said"])))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, attachments, attachment_tokens)``, one row per conversation.

    ``turns`` has ``conv_id, turn, role, parts``; other columns are ignored. Rows are
    ordered by turn, rows of one turn by their content, and repeated rows are
    repeated turns. A null role, text or list of parts is empty, a part of unknown
    type counts as text, and rows without a conversation id form one conversation.
    An attachment without a token count adds none. Each row is formatted before
    rows of a conversation meet, where they are only put in order and joined.
    """
    parts = F.coalesce("parts", F.array().cast(PARTS))
    said = F.concat(F.lit(TURN), escape(F.coalesce("role", F.lit(""))), F.lit(SAYS),
                    _content(parts), F.lit(END))
    attached = F.transform(F.filter(parts, lambda p: p["type"].isin(*ATTACHMENTS)), lambda p: F.struct(
        p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens")))
    rows = turns.select("conv_id", F.struct("turn", said.alias("said"), attached.alias("attached")).alias("row"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
            .select("conv_id", F.array_join("rows.said", "").alias("formatted"),
                    F.flatten("rows.attached").alias("attachments"))
            .withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``(role, text)``."""
    def turn(part: Column) -> Column:
        at = F.instr(part, SAYS)
        role = F.substring(part, F.lit(1), at - 1)
        text = F.substring(part, at + len(SAYS), F.char_length(part) - at - len(SAYS) + 1 - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
    return F.transform(F.filter(F.split(formatted, r"<\|turn\|>"), lambda part: part != ""), turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What a reader finds in each formatted conversation: turns, trained text and their digests."""
    found = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == TRAINED_ROLE), lambda t: t["text"]), "")
    return (found.select("conv_id", F.size("turns").cast("long").alias("n_turns"), every.alias("every"),
                         trained.alias("trained"), F.char_length("formatted").cast("long").alias("formatted_chars"))
            .select("conv_id", "n_turns", F.sha2("every", 256).alias("turns_sha256"),
                    F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    "formatted_chars"))
