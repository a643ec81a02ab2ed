"""Build per-shard suffix arrays and merge sorted suffixes across shards."""

from __future__ import annotations

import numpy as np

from quayside.llm.arrays import run_start_mask, offsets_to_segment_ids

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
POSITION_BITS = 21
MAX_SHARD_BYTES = 2**POSITION_BITS - 1

# The longest common prefix (LCP) scan is vectorized across blocks of this many positions.
STRETCH = 64

NO_DOCUMENT = np.iinfo(np.int64).max


def read_uint64_windows(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian integer, zero-padded for ``beyond`` extra positions."""
    padded = np.concatenate([data, np.zeros(beyond + 8, np.uint8)])
    return np.ndarray(len(data) + beyond, "<u8", padded, strides=(1,))


def build_suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array (start positions in sorted suffix order) and its inverse, the rank of each position.

    Uses the prefix doubling of Larsson and Sadakane ("Faster suffix sorting", 2007). Suffixes are first grouped by as
    many leading symbols as fit in a key. Each pass then sorts only the groups that still have several members, by the
    group of the suffix that starts where their known common prefix ends, which doubles the sorted prefix length.
    """
    size = len(data)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"A shard has at most {MAX_SHARD_BYTES} bytes")
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(1, int(alphabet[-1]).bit_length())
    prefix_length = 2 * POSITION_BITS // symbol_bits
    symbols = np.concatenate(
        [alphabet.astype(np.uint16).take(data), np.zeros(prefix_length, np.uint16)]
    )
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + size]

    # A group's id is its first 1-based position in the suffix array. The empty suffix has id 0.
    group_ids = np.zeros(size + 1, np.int32)
    suffixes = np.arange(size)
    positions = np.arange(1, size + 1, dtype=np.int32)
    while len(suffixes):
        keys <<= POSITION_BITS
        keys |= suffixes
        keys.sort()
        suffixes = keys & MAX_SHARD_BYTES
        keys >>= POSITION_BITS
        is_group_start = run_start_mask(keys)
        group_ids[suffixes] = new_group_ids = np.maximum.accumulate(
            positions * is_group_start
        )
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        suffixes = suffixes[unsorted]
        positions = positions[unsorted]
        keys = new_group_ids[unsorted].astype(np.int64) << POSITION_BITS
        keys |= group_ids[prefix_length:].take(suffixes)
        prefix_length *= 2
    rank = group_ids[:-1].astype(np.int64) - 1
    order = np.empty(size, np.int32)
    order[rank] = np.arange(size, dtype=np.int32)
    return order, rank


def compute_lcp(
    data: np.ndarray, order: np.ndarray, rank: np.ndarray, limit: int
) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in the suffix array, capped at ``limit``.

    Uses the algorithm of Kasai et al. (2001): advancing one position shortens the LCP by at most one byte, so the
    comparison resumes from there. Compares eight bytes at a time.
    """
    size = len(data)
    windows = read_uint64_windows(data, beyond=1)
    predecessors = np.append(np.int32(size), order[:-1]).take(rank)
    lcp = np.zeros(size, np.int32)
    matched = np.zeros(-(-size // STRETCH), np.int64)
    for step in range(min(STRETCH, size)):
        current = np.arange(step, size, STRETCH)
        previous = predecessors[step::STRETCH].astype(np.int64)
        max_lcp = np.minimum(size - np.maximum(current, previous), limit)
        matched = np.clip(matched[: len(current)] - 1, 0, max_lcp)
        n_equal = _count_equal_low_bytes(
            windows[current + matched], windows[previous + matched]
        )
        matched += n_equal
        active = np.flatnonzero((n_equal == 8) & (matched < max_lcp))
        while len(active):
            lengths = matched[active]
            n_equal = _count_equal_low_bytes(
                windows[current[active] + lengths], windows[previous[active] + lengths]
            )
            matched[active] = lengths = lengths + n_equal
            active = active[(n_equal == 8) & (lengths < max_lcp[active])]
        lcp[step::STRETCH] = matched = np.minimum(matched, max_lcp)
    return lcp


def _count_equal_low_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the consecutive low-order bytes that match in each pair of integers."""
    diff_bits = left ^ right
    return np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3


def duplicate_window_mask(
    data: np.ndarray,
    order: np.ndarray,
    rank: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    window: int,
) -> np.ndarray:
    """Return a mask of the positions whose next ``window`` bytes also occur in a document with a smaller id.

    Suffixes that start with the same window are adjacent in the suffix array. Windows that cross a document boundary
    are ignored.
    """
    is_duplicate = np.zeros(len(data), bool)
    matches_prev = np.zeros(len(data) + 1, bool)
    matches_prev[rank[compute_lcp(data, order, rank, window) == window]] = True
    match_ranks = np.flatnonzero(matches_prev[:-1] | matches_prev[1:])
    starts = order[match_ranks]
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + window <= offsets[text_indices + 1]
    is_duplicate[starts] = in_bounds & exceeds_group_min(
        np.where(in_bounds, doc_ids[text_indices], NO_DOCUMENT),
        ~matches_prev[match_ranks],
    )
    return is_duplicate


def exceeds_group_min(doc_ids: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return whether each id exceeds its group's minimum. ``is_group_start`` marks the first element of each group."""
    bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
    return (
        doc_ids
        > np.minimum.reduceat(doc_ids, bounds[:-1])[offsets_to_segment_ids(bounds)]
    )


def merge_sorted(keys: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the permutation that merges sorted runs of fixed-width byte strings.

    Runs are merged pairwise, locating each key of the right run in the left run by binary search. Keys are prefixed
    with their pair id, so a single search handles all pairs in a merge pass.
    """
    order, run_ids = np.arange(len(keys)), offsets_to_segment_ids(offsets)
    prefixed_dtype = np.dtype([("pair", ">u4"), ("key", keys.dtype)])

    def build_search_keys(indices: np.ndarray) -> np.ndarray:
        prefixed = np.empty(len(indices), prefixed_dtype)
        prefixed["pair"], prefixed["key"] = run_ids[indices] >> 1, keys[order[indices]]
        return prefixed.view(f"S{prefixed_dtype.itemsize}")

    while run_ids.any():
        left = np.flatnonzero(run_ids & 1 == 0)
        right = np.flatnonzero(run_ids & 1)
        from_right = np.zeros(len(keys), bool)
        from_right[
            np.searchsorted(build_search_keys(left), build_search_keys(right), "right")
            + np.arange(len(right))
        ] = True
        merged = np.empty_like(order)
        merged[from_right], merged[~from_right] = order[right], order[left]
        order, run_ids = merged, run_ids >> 1
    return order
