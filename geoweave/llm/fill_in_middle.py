"""Rearranging documents so that a model learns to fill in their middle.

A document is a piece table: descriptors of ranges in buffers that never change, the text
itself and the marks. Cutting splits a descriptor in two, an arrangement puts the pieces in
another order with a mark before each, and the inverse order restores the text. Text
is copied once, when a table is written out; digests are taken piece by piece.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

PREFIX, SUFFIX, MIDDLE = MARKS = (b"<P>", b"<S>", b"<M>")
#: For each form the marks in their order, and which piece of the text follows each.
FORMS = {"psm": (MARKS, (0, 2, 1)), "spm": ((SUFFIX, PREFIX, MIDDLE), (2, 0, 1))}
PLAIN = "plain"
SEED = 7
#: Documents that are rearranged, and those of them that start with the suffix, in percent.
RATE, SUFFIX_FIRST = 100, 50

Piece = tuple[bytes, int, int]  # a buffer, and where the piece begins and ends in it

RESTORED = T.StructType().add("text", T.StringType()).add("sha256", T.StringType())
REARRANGED = T.StructType([T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
                           T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()), *RESTORED])


def split(pieces: list[Piece], at: int) -> list[Piece]:
    """The pieces with a cut ``at`` so many bytes from the start of the last one."""
    buffer, begin, end = pieces[-1]
    return [*pieces[:-1], (buffer, begin, begin + at), (buffer, begin + at, end)]


def line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, its line feed included; the last one may have none."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def arranged(pieces: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its mark."""
    marks, order = FORMS[form]
    return [part for mark, k in zip(marks, order, strict=True) for part in ((mark, 0, len(mark)), pieces[k])]


def restored(text: bytes, form: str) -> list[Piece]:
    """The pieces of a rearranged text in their first order."""
    if form not in FORMS:
        return [(text, 0, len(text))]
    marks, order = FORMS[form]
    starts = []
    for mark in marks:
        starts.append(text.index(mark, starts[-1] if starts else 0) + len(mark))
    ends = [start - len(mark) for start, mark in zip(starts[1:], marks[1:], strict=True)]
    found = list(zip([text] * len(marks), starts, [*ends, len(text)], strict=True))
    return [found[order.index(k)] for k in range(len(order))]


def written(pieces: list[Piece]) -> tuple[bytes, str]:
    """The text of all pieces, and its SHA-256."""
    views = [memoryview(buffer)[begin:end] for buffer, begin, end in pieces]
    digest = hashlib.sha256()
    for view in views:
        digest.update(view)
    return b"".join(views), digest.hexdigest()


def _length(piece: Piece) -> int:
    buffer, begin, end = piece
    return int(np.count_nonzero(np.frombuffer(buffer, np.uint8, end - begin, begin) & 0xC0 != 0x80))


def _structs(rows: Iterable[tuple], kind: T.StructType) -> pa.Array:
    """An array of structs; texts may come as UTF-8 bytes."""
    columns = list(zip(*rows, strict=True)) or [()] * len(kind)
    return pa.StructArray.from_arrays([pa.array(c, to_arrow_type(f.dataType)) for c, f in zip(columns, kind, strict=True)], kind.names)


def rearrangement(seed: int = SEED, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> Callable[[Column, Column], Column]:
    """A column function of id and text that gives the rearranged text and what was done."""
    def one(key: str | None, text: bytes | None) -> tuple:
        text = text or b""
        ends = line_ends(text)
        a, b, chance, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{key or ''}".encode()).digest()[:16])
        if not text or any(mark in text for mark in MARKS) or chance % 100 >= rate:
            return len(ends), PLAIN, None, None, *written([(text, 0, len(text))])
        cuts = np.append(0, ends)[sorted((a % (len(ends) + 1), b % (len(ends) + 1)))].tolist()
        pieces = split(split([(text, 0, len(text))], cuts[0]), cuts[1] - cuts[0])
        form = "spm" if order % 100 < suffix_first else "psm"
        return len(ends), form, _length(pieces[0]), _length(pieces[1]), *written(arranged(pieces, form))

    @F.arrow_udf(REARRANGED)
    def rearrange(key: pa.Array, text: pa.Array) -> pa.Array:
        return _structs(map(one, key.to_pylist(), text.to_pylist()), REARRANGED)

    return lambda key, text: rearrange(key.cast("string"), text.cast("binary"))


@F.arrow_udf(RESTORED)
def _restore(text: pa.Array, form: pa.Array) -> pa.Array:
    return _structs((written(restored(t or b"", f)) for t, f in zip(text.to_pylist(), form.to_pylist(), strict=True)), RESTORED)


def restored_text(text: Column, form: Column) -> Column:
    """The text that was rearranged to ``text`` in the given form, and its SHA-256; other forms leave it as it is."""
    return _restore(text.cast("binary"), form)


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """Per row of ``docs`` the struct ``doc`` of its columns, and those of ``rearranged``.

    ``n`` counts lines. Two cuts between lines, drawn from the id, divide a text into prefix,
    middle and suffix, each of which may be empty; ``form`` says which order was drawn. An
    empty or null text, and one that holds a mark, stays as it is (``plain``). Rows without
    an id share one draw, and repeated rows are treated alike. An empty table gives an empty result.
    """
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       rearrangement(**options)(F.col(id_col), F.col(text_col)).alias("rearranged")).select("doc", "rearranged.*")
