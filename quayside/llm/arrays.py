"""Ragged arrays stored as flat values plus offsets, for vectorized processing of text batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    totals = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return totals


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs from two parallel index arrays, in ascending order."""
    packed = np.sort(first.astype(np.int64) << 32 | second)
    packed = packed[run_start_mask(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning the zero-based indices and the dictionary of distinct values."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary.to_numpy()


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Return a collision-free 64-bit hash of each integer."""
    hashes = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    return hashes ^ (hashes >> 31)


def hash_sequences(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each integer sequence. Empty sequences hash to 0."""
    positions = concat_ranges(0, np.diff(offsets)).view(np.uint64)
    return segment_sums(
        hash_integers(values.astype(np.uint64) + positions * _GOLDEN_GAMMA),
        offsets,
        np.uint64,
    ).view(np.int64)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class PackedStrings:
    """Byte strings stored as a contiguous buffer plus offsets."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | pa.ChunkedArray) -> PackedStrings:
        """Build from an Arrow string or binary array. Nulls become empty strings."""
        if not len(values):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        values = pc.fill_null(values.cast(pa.large_binary()), b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, rows: slice) -> PackedStrings:
        offsets = self.offsets[rows.start : rows.stop + 1]
        return PackedStrings(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The length of each string in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self, arrow_type: pa.DataType | None = None) -> pa.Array:
        """Convert to an Arrow array of ``arrow_type``, or by default to a zero-copy ``large_binary`` array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        values = pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
        return values if arrow_type is None else values.cast(arrow_type)

    def portions(self, chunk_bytes: int) -> Iterator[slice]:
        """Return one or more row slices of about ``chunk_bytes`` bytes each, without splitting any string."""
        num_chunks = max(1, round(len(self.data) / chunk_bytes))
        splits = np.unique(
            np.searchsorted(
                self.offsets, np.arange(1, num_chunks) * (len(self.data) / num_chunks)
            )
        )
        return (
            slice(*bounds)
            for bounds in pairwise([0, *splits[splits < len(self)].tolist(), len(self)])
        )

    def numbered(self) -> tuple[np.ndarray, PackedStrings]:
        """Dictionary-encode the strings, returning the zero-based indices and the dictionary of distinct strings."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), PackedStrings.of(
            encoded.dictionary
        )

    def within(self, low: str, high: str) -> np.ndarray:
        """Return a mask of the bytes between ``ord(low)`` and ``ord(high)``, inclusive."""
        return self.data - np.uint8(ord(low)) <= ord(high) - ord(low)

    def among(self, characters: str) -> np.ndarray:
        """Return a mask of the bytes that match any of a small set of ASCII characters."""
        mask = np.zeros(len(self.data), bool)
        for code in characters.encode("ascii"):
            mask |= self.data == code
        return mask

    def runs(
        self, run_mask: np.ndarray, single_byte_mask: np.ndarray | None = None
    ) -> Tokens:
        """Tokenize each string into maximal runs of ``run_mask`` bytes and individual ``single_byte_mask`` bytes."""
        continues_run = np.zeros(len(self.data) + 1, bool)
        continues_run[1:-1] = run_mask[1:] & run_mask[:-1]
        continues_run[self.offsets] = False
        in_token = run_mask if single_byte_mask is None else run_mask | single_byte_mask
        starts = np.flatnonzero(in_token & ~continues_run[:-1])
        ends = np.flatnonzero(in_token & ~continues_run[1:]) + 1
        return Tokens(
            PackedStrings(self.data[in_token], lengths_to_offsets(ends - starts)),
            np.searchsorted(starts, self.offsets),
        )


class Tokens(NamedTuple):
    """The flattened tokens of a batch of texts, in order, with each text's token offsets."""

    strings: PackedStrings
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return offsets_to_segment_ids(self.bounds)
