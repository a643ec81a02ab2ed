"""A trie of byte strings, stored as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from quayside.llm.arrays import PackedStrings, concat_ranges


class Trie(NamedTuple):
    """A trie with one node per distinct prefix, numbered in breadth-first order from the root (node 0).

    ``label`` is the byte on the edge from a node's ``parent``, and ``terminals`` holds the node where each string ends.
    """

    parent: np.ndarray
    label: np.ndarray
    depth: np.ndarray
    terminals: np.ndarray

    @classmethod
    def of(cls, strings: PackedStrings) -> Trie:
        """Build a trie from distinct, non-empty strings.

        In sorted order, each string adds one node per byte after its common prefix with the previous string.
        """
        order = pc.sort_indices(strings.to_arrow())
        sorted_strings = PackedStrings.of(strings.to_arrow().take(order))
        data = sorted_strings.data
        lengths = sorted_strings.lengths
        depth = concat_ranges(1, lengths)
        previous_length = np.repeat(np.concatenate([[0], lengths])[:-1], lengths)
        is_mismatch = (depth > previous_length) | (
            data != data[np.arange(len(data)) - previous_length]
        )
        mismatch_counts = np.cumsum(is_mismatch)
        is_new = mismatch_counts > np.repeat(
            (mismatch_counts - is_mismatch)[sorted_strings.offsets[:-1]], lengths
        )

        # Nodes are created in depth-first order, so a node's parent is the closest preceding node one level up.
        new_positions = np.flatnonzero(is_new)
        depth = np.concatenate([[0], depth[new_positions]])
        label = np.concatenate([[0], data[new_positions]])
        sort_keys = np.sort(depth << 32 | np.arange(len(depth)))
        dfs_indices = sort_keys & 0xFFFFFFFF
        parent = np.maximum(np.searchsorted(sort_keys, sort_keys - (1 << 32)) - 1, 0)
        node_ids = np.empty_like(dfs_indices)
        node_ids[dfs_indices] = np.arange(len(dfs_indices))
        terminals = np.empty(len(strings), np.int64)
        terminals[order.to_numpy()] = node_ids[
            np.searchsorted(new_positions, sorted_strings.offsets[1:])
        ]
        return cls(parent, label[dfs_indices], sort_keys >> 32, terminals)


def sums_from_root(parent: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum ``values`` along the path from the root (node 0) to each node, excluding the root's value."""
    totals = values.copy()
    totals[0] = 0
    while parent.any():
        totals += totals[parent]
        parent = parent[parent]
    return totals
