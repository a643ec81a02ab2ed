"""Split text into shards and extract the excerpts used to compare suffixes across shards.

Shuffling every suffix would multiply the corpus size by the window length. Instead, each window is represented by its
anchor: its substring of ``ANCHOR_BYTES`` with the minimum hash (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
Equal windows have equal anchors regardless of position, so a window whose anchor is unique in the corpus is never
shuffled, and all copies of any other window go to their anchor's bucket. Adjacent windows usually share an anchor and
are shuffled together as one excerpt: a prefix of the first window's suffix.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quayside.llm.arrays import (
    PackedStrings,
    run_start_mask,
    hash_sequences,
    hash_integers,
    lengths_to_offsets,
    concat_ranges,
)
from quayside.llm.suffix_arrays import (
    read_uint64_windows,
    duplicate_window_mask,
    build_suffix_array,
)

ANCHOR_BYTES = 24

# An excerpt's window count must fit in one byte.
MAX_WINDOW_BYTES = ANCHOR_BYTES + 254

# Anchors are computed in blocks that fit in the CPU cache.
BLOCK_WINDOWS = 2**14


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that have the same anchor."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def take(self, selection: np.ndarray) -> AnchorRuns:
        """Return the runs selected by an index array or boolean mask."""
        return AnchorRuns(*(column[selection] for column in self))


class Shard(NamedTuple):
    """A contiguous byte range of a bundle, starting at offset ``base`` and split at document boundaries."""

    base: int
    texts: PackedStrings
    doc_ids: np.ndarray

    def anchored(self, window: int, n_buckets: int) -> AnchorRuns:
        """Group windows into anchor runs that each fit in an excerpt, skipping those that cross a document boundary.

        An anchor id is its bucket plus 32 more hash bits. A collision only costs an unnecessary comparison.
        """
        data = self.texts.data
        offsets = self.texts.offsets
        anchors_per_window = window - ANCHOR_BYTES + 1
        block_starts = range(0, max(1, len(data) - window + 1), BLOCK_WINDOWS)
        anchors = np.concatenate(
            [
                _min_anchor_hashes(
                    data[start : start + BLOCK_WINDOWS + window - 1], anchors_per_window
                )
                for start in block_starts
            ]
        )
        is_run_start = run_start_mask(anchors)
        boundaries = np.concatenate([offsets, offsets - window + 1])
        is_run_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
        ] = True
        starts = np.flatnonzero(is_run_start)
        ends = np.append(starts, len(is_run_start))[1:]
        in_bounds = (
            starts + window <= offsets[np.searchsorted(offsets, starts, "right")]
        )
        n_chunks = -((starts - ends) // anchors_per_window) * in_bounds
        starts = np.repeat(starts, n_chunks) + anchors_per_window * concat_ranges(
            0, n_chunks
        )
        anchor_ids = (hash_integers(anchors[starts]) % (n_buckets << 32)).view(np.int64)
        return AnchorRuns(
            starts,
            np.minimum(np.repeat(ends, n_chunks) - starts, anchors_per_window),
            anchor_ids,
        )

    def excerpts(self, runs: AnchorRuns, window: int) -> np.ndarray:
        """Build one excerpt record for each anchor run."""
        excerpts = np.zeros(len(runs.starts), excerpt_dtype(window))
        excerpts["key"] = _build_excerpt_keys(
            self.texts.data, runs.starts, runs.windows, window
        )
        excerpts["doc_id"] = self.doc_ids[
            np.searchsorted(self.texts.offsets, runs.starts, "right") - 1
        ]
        excerpts["start"] = self.base + runs.starts
        excerpts["anchor"] = runs.anchors
        return excerpts


def split_into_shards(
    texts: PackedStrings, doc_ids: np.ndarray, shard_size: int, window: int
) -> Iterator[Shard]:
    """Yield overlapping shards of up to ``shard_size`` windows each. A long text may span several shards."""
    for base in range(0, len(texts.data) - window + 1, shard_size):
        end = min(base + shard_size + window - 1, len(texts.data))
        first = np.searchsorted(texts.offsets, base, "right") - 1
        last = np.searchsorted(texts.offsets, end)
        offsets = np.clip(texts.offsets[first : last + 1], base, end) - base
        yield Shard(
            base, PackedStrings(texts.data[base:end], offsets), doc_ids[first:last]
        )


def excerpt_dtype(window: int) -> np.dtype:
    """Return the excerpt record dtype: a ``key`` (padded bytes followed by the window count) and source metadata."""
    key_dtype = f"S{2 * window - ANCHOR_BYTES + 1}"
    # This field order keeps the bytes shared by excerpts in a shuffled batch contiguous, so they compress well.
    metadata_fields = [
        ("start", "<u4"),
        ("anchor", "<i8"),
        ("bundle", "<i4"),
        ("crowded", "?"),
        ("doc_id", "<i8"),
    ]
    return np.dtype([("key", key_dtype), *metadata_fields])


def key_bytes(excerpts: np.ndarray) -> np.ndarray:
    """Return the keys as a byte matrix with one row per excerpt."""
    return (
        np.ascontiguousarray(excerpts["key"])
        .view(np.uint8)
        .reshape(-1, excerpts.dtype["key"].itemsize)
    )


def window_counts(excerpts: np.ndarray) -> np.ndarray:
    """Return the number of windows in each excerpt."""
    return key_bytes(excerpts)[:, -1].astype(np.int64)


def content_hashes(excerpts: np.ndarray) -> np.ndarray:
    """Return a hash of each excerpt's full key."""
    keys = key_bytes(excerpts)
    return hash_sequences(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])


def explode_windows(excerpts: np.ndarray, window: int) -> np.ndarray:
    """Explode the excerpts into one excerpt per window."""
    keys = key_bytes(excerpts)
    counts = window_counts(excerpts)
    exploded = np.repeat(excerpts, counts)
    starts = concat_ranges(np.arange(len(keys)) * keys.shape[1], counts)
    exploded["key"] = _build_excerpt_keys(
        keys.ravel(), starts, np.ones(len(exploded), np.int64), window
    )
    exploded["start"] += concat_ranges(0, counts).astype(np.uint32)
    return exploded


def find_duplicate_excerpt_windows(
    excerpts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Use a suffix array to find windows that also occur in an excerpt with a smaller document id.

    Returns each duplicate window's excerpt index and its offset within that excerpt.
    """
    keys = key_bytes(excerpts)
    lengths = window_counts(excerpts) + window - 1
    data = keys[np.arange(keys.shape[1]) < lengths[:, None]]
    offsets = lengths_to_offsets(lengths)
    duplicate_starts = np.flatnonzero(
        duplicate_window_mask(
            data, *build_suffix_array(data), offsets, excerpts["doc_id"], window
        )
    )
    excerpt_indices = np.searchsorted(offsets, duplicate_starts, "right") - 1
    return excerpt_indices, duplicate_starts - offsets[excerpt_indices]


def _build_excerpt_keys(
    data: np.ndarray, starts: np.ndarray, n_windows: np.ndarray, window: int
) -> np.ndarray:
    key_dtype = excerpt_dtype(window)["key"]
    keys = sliding_window_view(
        np.append(data, np.zeros(key_dtype.itemsize, np.uint8)), key_dtype.itemsize
    )[starts]
    keys *= (
        np.arange(key_dtype.itemsize, dtype=np.int16)
        < (n_windows + window - 1).astype(np.int16)[:, None]
    )
    keys[:, -1] = n_windows
    return keys.view(key_dtype).ravel()


def _min_anchor_hashes(data: np.ndarray, anchors_per_window: int) -> np.ndarray:
    """Return the minimum hash among each window's candidate anchors."""
    chunk_hashes = hash_integers(read_uint64_windows(data))
    n_anchors = max(0, len(data) - ANCHOR_BYTES + 1)
    min_hashes = chunk_hashes[:n_anchors].copy()
    for offset in range(8, ANCHOR_BYTES, 8):
        min_hashes *= 31
        min_hashes += chunk_hashes[offset : offset + n_anchors]
    span = 1
    while span < anchors_per_window:
        step = min(span, anchors_per_window - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes
