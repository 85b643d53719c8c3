"""A public vocabulary of text pieces, read as a unigram model.

A vocabulary file lists its pieces from frequent to rare. The score of a piece
is the logarithm of its frequency under Zipf's law, one over its rank. Spaces are
kept as spaces, and a text is encoded with one space before it. A character that
is in no piece is spelled in bytes, each a token, at a score below every piece.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

#: Added to the lowest piece score for each character spelled in bytes.
UNKNOWN_PENALTY = -10.0
#: Parts of a text that no piece reaches across: words or signs with the spaces before them, line ends, trailing spaces.
_PARTS = re.compile(r"\n| *(?:[^\W_¹²³]+|(?:[^\w \n]|[_¹²³])+)| +")


@dataclass(frozen=True)
class Pieces:
    """``score`` and ``number`` by piece, the numbers of the 256 bytes, and each number's bytes."""

    score: dict[str, float]
    number: dict[str, int]
    byte: list[int]
    spelled: list[bytes]
    longest: int
    unknown: float


def vocabulary_bytes(path: str) -> bytes:
    """A SentencePiece model file, to be sent to every executor."""
    with open(path, "rb") as file:
        return file.read()


def read_pieces(vocabulary: bytes) -> Pieces:
    """The pieces of a SentencePiece model that can spell every byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=vocabulary)
    score, number, byte, spelled = {}, {}, [0] * 256, []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i).replace("▁", " ")
        if model.is_byte(i):
            byte[int(piece[3:-1], 16)] = i
            spelled.append(bytes([int(piece[3:-1], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            spelled.append(b"")
        else:
            if len(_PARTS.findall(piece)) != 1:
                raise ValueError(f"piece {piece!r} reaches across words")
            spelled.append(piece.encode())
            number[piece] = i
            score[piece] = -math.log(len(score) + 1)
    if not all(byte):
        raise ValueError("the vocabulary has no pieces for single bytes")
    return Pieces(score, number, byte, spelled, max(map(len, score)), min(score.values()) + UNKNOWN_PENALTY)


def parts(text: str) -> list[str]:
    """The parts of a text, with its leading space; none for an empty text."""
    return _PARTS.findall(" " + text) if text else []
