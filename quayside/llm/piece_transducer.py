"""A SentencePiece model compiled into a cascade of weighted finite-state transducers.

1. The normaliser applies the model's character map, if it has one, and rewrites spaces.
2. The lexicon consumes a piece's bytes and emits its id, with its negative log probability as the cost. Fallback arcs
   emit any byte as its byte piece, at a higher cost than any other path.
3. For BPE models, a filter whose state is the previous piece accepts only adjacent pieces that BPE would leave
   unmerged. It accepts exactly one segmentation of a text: the one BPE produces (Berglund and van der Merwe,
   "Formalizing BPE tokenization", 2023).

Composing an input with these gives a lattice, whose shortest path in the tropical semiring (min, +) is the encoding.
"""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    PackedStrings,
    Tokens,
    numbered,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from quayside.llm.character_map import CharacterMap
from quayside.llm.piece_model import SPACE_MARK, PieceKind, PieceModel
from quayside.llm.tries import Trie

FALLBACK_COST = float(2**24)

# Lattice levels with fewer arcs are cheaper to relax in a scalar loop. Such levels occur deep inside very long words.
MIN_VECTORIZED_ARCS = 64

# The merge filter computes arc costs lazily and clears its cache on reaching this size.
MAX_CACHED_ARCS = 500_000


class Normalizer:
    """A sequential transducer over bytes, with states for start of text, after a space, and after any other byte."""

    START, SPACE, OTHER = range(3)
    NOTHING, ITSELF, SPACE_AND_ITSELF = range(3)

    def __init__(self, model: PieceModel) -> None:
        self.characters = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self.keeps_bare_prefix = model.dummy_prefix and not model.collapses_spaces
        # Output of each transition, indexed by (previous state, next state).
        self.writes = np.full((3, 3), self.ITSELF, np.uint8)
        if model.dummy_prefix:
            self.writes[self.START] = self.SPACE_AND_ITSELF
        if model.collapses_spaces:
            self.writes[:, self.SPACE] = self.NOTHING
            self.writes[self.SPACE, self.OTHER] = self.SPACE_AND_ITSELF

    def apply(self, texts: PackedStrings) -> PackedStrings:
        """Normalise texts for the lexicon. The space marker and a literal space are treated as the same symbol."""
        if not self.characters:
            return self._rewrite_spaces(texts)
        normalized = self._rewrite_spaces(self.characters.apply(texts))
        # A text whose characters are all deleted keeps its dummy prefix, unless trailing spaces are stripped.
        prefix_only = (
            (texts.lengths > 0) & (normalized.lengths == 0) & self.keeps_bare_prefix
        )
        return PackedStrings(
            np.insert(normalized.data, normalized.offsets[:-1][prefix_only], ord(" ")),
            lengths_to_offsets(normalized.lengths + prefix_only),
        )

    def _rewrite_spaces(self, texts: PackedStrings) -> PackedStrings:
        texts = PackedStrings.of(
            pc.replace_substring(texts.to_arrow(), SPACE_MARK, " ")
        )
        next_states = self.OTHER - texts.among(" ").view(np.uint8)
        prev_states = np.roll(next_states, 1)
        prev_states[texts.offsets[:-1][texts.lengths > 0]] = self.START
        emit_counts = self.writes.take(3 * prev_states + next_states)
        data = np.repeat(texts.data, emit_counts)
        doubled = np.flatnonzero(emit_counts == self.SPACE_AND_ITSELF)
        dropped = np.flatnonzero(emit_counts == self.NOTHING)
        data[doubled + np.arange(len(doubled)) - np.searchsorted(dropped, doubled)] = (
            ord(" ")
        )
        return PackedStrings(
            data, lengths_to_offsets(segment_sums(emit_counts, texts.offsets))
        )


class Lattice(NamedTuple):
    """Piece-emitting arcs between trie nodes, sorted by target, with the start offset of the arcs at each depth."""

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    levels: np.ndarray
    n_states: int


class Lexicon:
    """Transducer from bytes to pieces. Pieces are matched in reverse, since each input node has only one parent."""

    def __init__(self, model: PieceModel) -> None:
        normal_ids = model.ids(PieceKind.NORMAL)
        reversed_pieces = PackedStrings.of(
            pa.array([model.surfaces[piece][::-1] for piece in normal_ids])
        )
        trie = Trie.of(reversed_pieces)
        self.arcs = pd.Index(
            np.concatenate([[-1], (trie.parent * 256 + trie.label)[1:]])
        )
        self.writes = np.full(len(trie.parent), -1, np.int32)
        self.writes[trie.terminals] = normal_ids

        self.fallback = np.full(256, -1, np.int32)
        self.fallback[
            [model.surfaces[piece][0] for piece in model.ids(PieceKind.BYTE)]
        ] = model.ids(PieceKind.BYTE)
        self.fallback[
            reversed_pieces.data[
                reversed_pieces.offsets[:-1][reversed_pieces.lengths == 1]
            ]
        ] = -1

        self.inseparable = np.zeros((256, 256), bool)
        pair_starts = np.flatnonzero(
            np.diff(offsets_to_segment_ids(reversed_pieces.offsets)) == 0
        )
        self.inseparable[
            reversed_pieces.data[pair_starts + 1], reversed_pieces.data[pair_starts]
        ] = True
        self.inseparable[:, 0x80:0xC0] = True

    def pre_tokens(self, texts: PackedStrings) -> Tokens:
        """Split texts between characters that are never adjacent in a piece. Every path crosses these boundaries."""
        is_start = np.ones(len(texts.data) + 1, bool)
        is_start[1:-1] = ~self.inseparable.take(
            texts.data[:-1].astype(np.uint16) << 8 | texts.data[1:]
        )
        is_start[texts.offsets] = True
        offsets = np.flatnonzero(is_start)
        return Tokens(
            PackedStrings(texts.data, offsets), np.searchsorted(offsets, texts.offsets)
        )

    def compose(self, acceptor: Trie) -> Lattice:
        """Compose an input acceptor with the lexicon by traversing both in lockstep from every input node."""
        target = np.arange(1, len(acceptor.parent))
        source, state = target, np.zeros_like(target)
        arc_batches = [
            _filter_emitting_arcs(
                acceptor.parent[target], target, self.fallback[acceptor.label[target]]
            )
        ]
        while len(target):
            state = self.arcs.get_indexer(state * 256 + acceptor.label[source])
            active = np.flatnonzero((state > 0) & (source > 0))
            source = acceptor.parent[source[active]]
            target = target[active]
            state = state[active]
            arc_batches.append(
                _filter_emitting_arcs(source, target, self.writes[state])
            )
        source, target, piece = map(np.concatenate, zip(*reversed(arc_batches)))
        order = np.argsort(target, kind="stable")
        levels = lengths_to_offsets(np.bincount(acceptor.depth[target])[1:])
        return Lattice(
            source[order], target[order], piece[order], levels, len(acceptor.parent)
        )


def _filter_emitting_arcs(
    source: np.ndarray, target: np.ndarray, piece: np.ndarray
) -> tuple[np.ndarray, ...]:
    emitting = np.flatnonzero(piece >= 0)
    return source[emitting], target[emitting], piece[emitting]


class MergeFilter:
    """Acceptor for the piece sequences that BPE can produce."""

    def __init__(self, model: PieceModel) -> None:
        self.spellings = {
            piece: model.surfaces[piece].decode()
            for piece in model.ids(PieceKind.NORMAL).tolist()
        }
        self.priorities = {
            surface: float(model.scores[piece])
            for piece, surface in self.spellings.items()
        }
        self._histories: dict[int, list[tuple[float, str, str]]] = {}
        self._costs: dict[int, float] = {}

    def costs(self, prev_piece: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Return the ``cost`` of each arc in a batch."""
        codes, arcs = numbered(prev_piece << 32 | piece)
        return np.array([self.cost(arc) for arc in arcs.tolist()])[codes]

    def cost(self, arc: int) -> float:
        """Return 0 if the piece in the low 32 bits of ``arc`` may follow the one in the high 32 bits, else infinity."""
        if (cost := self._costs.get(arc)) is None:
            if len(self._costs) >= MAX_CACHED_ARCS:
                self._costs.clear()
            cost = self._costs[arc] = (
                0.0 if self._may_follow(arc >> 32, arc & 0xFFFFFFFF) else math.inf
            )
        return cost

    def _may_follow(self, prev_piece: int, piece: int) -> bool:
        """Replay the merges that form both pieces, and check that no merge across their boundary takes priority."""
        if piece not in self.spellings:
            return True
        right = self._history(piece)
        if right[-1][1] != self.spellings[piece]:
            return False
        if prev_piece not in self.spellings:
            return True
        left = self._history(prev_piece)
        left_step = right_step = 0
        while True:
            (left_priority, _, left_symbol), (right_priority, right_symbol, _) = (
                left[left_step],
                right[right_step],
            )
            boundary_priority = self.priorities.get(
                left_symbol + right_symbol, -math.inf
            )
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -math.inf:
                return True
            if left_priority >= right_priority:
                left_step += 1
            else:
                right_step += 1

    def _history(self, piece: int) -> list[tuple[float, str, str]]:
        """Return a piece's merge steps, each as (next merge priority, first symbol, last symbol)."""
        if piece not in self._histories:
            symbols, steps = list(self.spellings[piece]), []
            while True:
                priorities = [
                    self.priorities.get(left + right, -math.inf)
                    for left, right in pairwise(symbols)
                ]
                steps.append(
                    (
                        best := max(priorities, default=-math.inf),
                        symbols[0],
                        symbols[-1],
                    )
                )
                if best == -math.inf:
                    break
                index = priorities.index(best)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._histories[piece] = steps
        return self._histories[piece]


class ShortestPaths(NamedTuple):
    """For each state, the ``last`` piece on its shortest path and a backpointer to the previous state."""

    last: np.ndarray
    back: np.ndarray


class PieceTransducer:
    """The compiled transducer cascade. Its size depends only on the vocabulary: a few megabytes for 32,000 pieces."""

    def __init__(self, model: PieceModel) -> None:
        self.normalizer = Normalizer(model)
        self.lexicon = Lexicon(model)
        self.filter = MergeFilter(model) if model.merges_pairs else None
        self.log_probabilities = model.log_probabilities()
        self.is_byte = model.kinds == PieceKind.BYTE
        self.costs = np.where(self.is_byte, FALLBACK_COST, -self.log_probabilities)

    def pre_tokens(self, texts: PackedStrings) -> Tokens:
        """Normalise texts and split them into pre-tokens that can be encoded independently."""
        return self.lexicon.pre_tokens(self.normalizer.apply(texts))

    def shortest_paths(
        self, lattice: Lattice, *, filtered: bool = True
    ) -> ShortestPaths:
        """Relax every arc once, in order of increasing depth. Ties go to the path with the longest last piece.

        Only one filter state is reachable at each node without unnecessary byte fallback, so only that one is tracked.
        """
        merge_filter = self.filter if filtered else None
        distances = np.full(lattice.n_states, math.inf)
        distances[0] = 0
        last_piece = np.full(lattice.n_states, np.argmax(self.is_byte))
        backpointers = np.zeros(lattice.n_states, np.int64)
        vectorized_depth = (
            np.flatnonzero(np.diff(lattice.levels) >= MIN_VECTORIZED_ARCS).max(
                initial=-1
            )
            + 1
        )

        for begin, end in pairwise(lattice.levels[: vectorized_depth + 1]):
            source, target, piece = (column[begin:end] for column in lattice[:3])
            path_costs = (
                distances[source]
                + self.costs[piece]
                + (merge_filter.costs(last_piece[source], piece) if merge_filter else 0)
            )
            np.minimum.at(distances, target, path_costs)
            best_arcs = np.flatnonzero(path_costs == distances[target])[::-1]
            last_piece[target[best_arcs]], backpointers[target[best_arcs]] = (
                piece[best_arcs],
                source[best_arcs],
            )

        for source, target, piece in zip(
            *(
                memoryview(column[lattice.levels[vectorized_depth] :])
                for column in lattice[:3]
            )
        ):
            if merge_filter and merge_filter.cost(
                last_piece.item(source) << 32 | piece
            ):
                continue
            if (
                path_cost := distances.item(source) + self.costs.item(piece)
            ) < distances.item(target):
                distances[target], last_piece[target], backpointers[target] = (
                    path_cost,
                    piece,
                    source,
                )
        return ShortestPaths(last_piece, backpointers)
