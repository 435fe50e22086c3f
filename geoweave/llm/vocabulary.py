"""Piece vocabularies of unigram tokenizers."""

from __future__ import annotations

import re
from typing import NamedTuple

#: Stands for a space inside pieces.
MARK = "▁"
#: How far below the least piece an unknown character scores.
UNKNOWN_PENALTY = 10.0
#: A text is encoded unit by unit: spaces or a line end, with the word after. No piece crosses into the next unit.
UNIT = re.compile(" +[^ \n]*|\n[^ \n]*")


class Vocabulary(NamedTuple):
    """Pieces with ids and log scores, and the ids of the 256 single bytes."""

    pieces: tuple[str, ...]
    ids: tuple[int, ...]
    scores: tuple[float, ...]
    byte_ids: tuple[int, ...]

    @property
    def unknown_score(self) -> float:
        return min(self.scores) - UNKNOWN_PENALTY


def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a model file with byte fallback, with the scores it stores."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    every = range(model.get_piece_size())
    byte_ids = [i for i in every if model.is_byte(i)]
    if len(byte_ids) != 256:
        raise ValueError("the vocabulary has no byte fallback")
    plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    pieces = tuple(model.id_to_piece(i) for i in plain)
    if any(re.search(f"[^{MARK}]{MARK}|.\n", p, re.DOTALL) for p in pieces):
        raise ValueError("a piece continues from a word into a space or line end")
    return Vocabulary(pieces, tuple(plain), tuple(model.get_score(i) for i in plain), tuple(byte_ids))


def units(text: str) -> list[str]:
    """The units of a text, which gets a space in front."""
    return UNIT.findall(" " + text) if text else []
