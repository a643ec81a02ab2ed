"""Tokenizers for the text operators: whitespace-delimited words and normalized terms for lookups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import PackedStrings, Tokens

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Final UTF-8 byte of the quotation marks in the Latin-1 Supplement and General Punctuation blocks.
_LATIN_QUOTES = [mark.encode()[-1] for mark in "«»"]
_TYPOGRAPHIC_QUOTES = [mark.encode()[-1] for mark in "“”„"]


def is_space(texts: PackedStrings) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace."""
    return texts.among(" ") | texts.within("\t", "\r")


def words(texts: PackedStrings) -> Tokens:
    """Tokenize on ASCII whitespace, equivalent to matching ``WORD_PATTERN``."""
    return texts.runs(~is_space(texts))


def terms(texts: PackedStrings, punctuation: str = "") -> Tokens:
    """Tokenize into lowercase alphanumeric runs in any script. Each ASCII ``punctuation`` character is also a token."""
    normalized = _with_ascii_punctuation(
        PackedStrings.of(pc.utf8_lower(texts.to_arrow().view(pa.large_string())))
    )
    return normalized.runs(
        normalized.within("a", "z")
        | normalized.within("0", "9")
        | (normalized.data >= 0x80),
        normalized.among(punctuation),
    )


def _with_ascii_punctuation(texts: PackedStrings) -> PackedStrings:
    """Replace U+0080 to U+00BF and U+2000 to U+203F with spaces, writing ``"`` in place of quotation marks."""
    data = texts.data.copy()
    latin_starts = np.flatnonzero(data == 0xC2)
    punctuation_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    for starts, width, quotes in (
        (latin_starts, 2, _LATIN_QUOTES),
        (punctuation_starts, 3, _TYPOGRAPHIC_QUOTES),
    ):
        is_quote = np.isin(data[starts + width - 1], quotes)
        data[starts[:, None] + np.arange(width)] = ord(" ")
        data[starts[is_quote]] = ord('"')
    return PackedStrings(data, texts.offsets)
