"""Parse the vocabulary and normalisation settings from a SentencePiece model file."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum

import numpy as np

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "

# Protobuf field numbers used in the model file.
PIECES = 1
TRAINER = 2
NORMALIZER = 3
DENORMALIZER = 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
ALGORITHM, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
COLLAPSE_SPACES = 4
ESCAPE_SPACES = 5
UNIGRAM, BYTE_PAIR = 1, 2


class PieceKind(IntEnum):
    """Piece types, with the same enum values as the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """Surface bytes, score and kind for each piece id, plus the normalisation and segmentation settings."""

    surfaces: list[bytes]
    scores: np.ndarray
    kinds: np.ndarray
    merges_pairs: bool
    dummy_prefix: bool
    collapses_spaces: bool
    character_map: bytes

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file on the driver. Defaults to ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            return cls.parse(file.read())

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model with byte fallback. Raise ``ValueError`` if it would encode incorrectly."""
        sections = list(_fields(content))
        pieces = [
            dict(_fields(section))
            for field_number, section in sections
            if field_number == PIECES
        ]
        trainer, normalizer = (
            dict(_fields(dict(sections).get(field_number, b"")))
            for field_number in (TRAINER, NORMALIZER)
        )
        kinds = np.array([piece.get(PIECE_KIND, PieceKind.NORMAL) for piece in pieces])
        model = cls(
            surfaces=[
                _surface_bytes(piece[PIECE_TEXT].decode(), kind)
                for piece, kind in zip(pieces, kinds.tolist())
            ],
            scores=np.array(
                [
                    struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0]
                    for piece in pieces
                ]
            ),
            kinds=kinds,
            merges_pairs=trainer.get(ALGORITHM) == BYTE_PAIR,
            dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, True)),
            collapses_spaces=bool(normalizer.get(COLLAPSE_SPACES, True)),
            character_map=normalizer.get(CHARACTER_MAP, b""),
        )
        unsupported = {
            "a word or character vocabulary": trainer.get(ALGORITHM, UNIGRAM)
            not in (UNIGRAM, BYTE_PAIR),
            "no byte fallback": np.count_nonzero(kinds == PieceKind.BYTE) != 256,
            "user-defined or unused pieces": np.isin(
                kinds, [PieceKind.USER_DEFINED, PieceKind.UNUSED]
            ).any(),
            "rules for decoding": dict(
                _fields(dict(sections).get(DENORMALIZER, b""))
            ).get(CHARACTER_MAP),
            "unusual space marks": trainer.get(SPACE_AS_SUFFIX)
            or not normalizer.get(ESCAPE_SPACES, True),
            "collapsed spaces but no dummy prefix": model.collapses_spaces
            and not model.dummy_prefix,
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise ValueError(
                f"The model is not supported, since it has {' and '.join(reasons)}"
            )
        return model

    def ids(self, kind: PieceKind) -> np.ndarray:
        """Return the ids of all pieces of the given kind."""
        return np.flatnonzero(self.kinds == kind)

    def log_probabilities(self) -> np.ndarray:
        """Return each piece's unigram log probability. Fallback bytes get the score of the rarest piece.

        BPE models store only the merge order, so their probabilities are derived from merge rank using Zipf's law.
        """
        normal_ids = self.ids(PieceKind.NORMAL)
        scores = self.scores[normal_ids]
        if self.merges_pairs:
            zipf_weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
            scores = np.log(zipf_weights / zipf_weights.sum())
        result = np.full(len(self.kinds), scores.min())
        result[normal_ids] = scores
        return result


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == PieceKind.BYTE:
        return bytes([int(text.strip("<>"), 16)])
    if kind == PieceKind.CONTROL:
        return b""
    return (
        UNKNOWN_SURFACE if kind == PieceKind.UNKNOWN else text.replace(SPACE_MARK, " ")
    ).encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a protobuf message: varints as ints, everything else as bytes."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
