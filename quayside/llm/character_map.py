"""SentencePiece normalization rules, such as NFKC, applied as a byte-level transducer.

The model file stores them precompiled: the size of a double-array trie (Aoe 1989), its 32-bit units, and the
null-terminated replacement strings of its final states. The transition on a byte is the unit at ``state XOR byte``.
"""

from __future__ import annotations

import numpy as np

from quayside.llm.arrays import (
    PackedStrings,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

# Bit fields of a unit. A final state's leaf unit has the high bit set and stores its output offset in the lower bits.
LABEL = 0x800000FF
IS_FINAL = 0x100
IS_FAR = 0x200
JUMP_SHIFT = 10
OUTPUT = 0x7FFFFFFF


class CharacterMap:
    """Normalizes text using leftmost-longest rule matching. Unmatched characters are copied unchanged."""

    def __init__(self, charsmap: bytes) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        self.units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        jump_offsets = self.units >> JUMP_SHIFT << np.where(self.units & IS_FAR, 8, 0)
        self.next_state = np.arange(len(self.units)) ^ jump_offsets
        self.outputs = np.frombuffer(charsmap, np.uint8, offset=4 + trie_size)
        self.output_ends = np.flatnonzero(self.outputs == 0)

    def apply(self, texts: PackedStrings) -> PackedStrings:
        """Normalize each text. Matches never cross text boundaries."""
        starts, lengths, output_offsets = self._longest_matches(texts)
        selected = _non_overlapping_mask(starts, starts + lengths)
        starts = starts[selected]
        lengths = lengths[selected]
        output_offsets = output_offsets[selected]
        copy_starts = np.arange(len(texts.data))
        copy_lengths = np.ones(len(texts.data), np.int64)
        copy_lengths[concat_ranges(starts, lengths)] = 0
        copy_lengths[starts] = (
            self.output_ends[np.searchsorted(self.output_ends, output_offsets)]
            - output_offsets
        )
        copy_starts[starts] = len(texts.data) + output_offsets
        data = np.concatenate([texts.data, self.outputs])[
            concat_ranges(copy_starts, copy_lengths)
        ]
        return PackedStrings(
            data, lengths_to_offsets(segment_sums(copy_lengths, texts.offsets))
        )

    def _longest_matches(
        self, texts: PackedStrings
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the longest match at all characters in parallel. Returns starts, byte lengths and output offsets."""
        starts = np.flatnonzero(~texts.within("\x80", "\xbf"))
        max_lengths = (
            texts.offsets[np.searchsorted(texts.offsets, starts, "right")] - starts
        )
        lengths, output_offsets = np.zeros((2, len(starts)), np.int64)
        active = np.arange(len(starts))
        states = np.full(len(starts), self.next_state[0])
        depth = 0
        while len(active):
            labels = texts.data[starts[active] + depth]
            has_arc = self.units[states ^ labels] & LABEL == labels
            active = active[has_arc]
            arcs = (states ^ labels)[has_arc]
            depth = depth + 1
            states = self.next_state[arcs]
            is_final = self.units[arcs] & IS_FINAL > 0
            lengths[active[is_final]], output_offsets[active[is_final]] = (
                depth,
                self.units[states[is_final]] & OUTPUT,
            )
            active, states = (
                active[depth < max_lengths[active]],
                states[depth < max_lengths[active]],
            )
        return starts[lengths > 0], lengths[lengths > 0], output_offsets[lengths > 0]


def _non_overlapping_mask(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask that greedily selects non-overlapping matches from left to right."""
    selected = np.zeros(len(starts), bool)
    last_end = 0
    for index, (start, end) in enumerate(zip(memoryview(starts), memoryview(ends))):
        if start >= last_end:
            selected[index], last_end = True, end
    return selected
