"""Batch small fixed-width records into messages between tasks, shuffling one row per destination instead of per record."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from quayside.llm.arrays import PackedStrings, run_start_mask, offsets_to_segment_ids

MESSAGE_SCHEMA = (
    "destination int, sender int, kind string, compressed boolean, records binary"
)

# The default shuffle codec only compresses repeated sequences. Entropy coding pays off from this payload size upward.
MIN_COMPRESSION_BYTES = 512


class UnpackedMessages(NamedTuple):
    """Concatenated records from several messages, with each message's start offset and sender."""

    records: np.ndarray
    offsets: np.ndarray
    parcel_senders: np.ndarray

    @property
    def senders(self) -> np.ndarray:
        """The sender of each record."""
        return self.parcel_senders[offsets_to_segment_ids(self.offsets)]


def pack_messages(
    kind: str, records: np.ndarray, destinations: np.ndarray, sender: int
) -> pa.Table:
    """Pack records into ``MESSAGE_SCHEMA`` rows, preserving record order within each destination."""
    sort_keys = np.sort(destinations.astype(np.int64) << 32 | np.arange(len(records)))
    starts = np.flatnonzero(run_start_mask(sort_keys >> 32))
    sorted_records = records.take(sort_keys & 0xFFFFFFFF)
    payloads = PackedStrings(
        sorted_records.view(np.uint8),
        np.append(starts, len(sort_keys)) * records.itemsize,
    )
    column = payloads.to_arrow(pa.binary())
    if compressed := sorted_records.nbytes >= MIN_COMPRESSION_BYTES * len(starts):
        column = pa.array(
            map(zstandard.ZstdCompressor(level=1).compress, column.to_pylist()),
            pa.binary(),
        )
    return pa.table(
        {
            "destination": pa.array(sort_keys[starts] >> 32, pa.int32()),
            "sender": np.full(len(starts), sender, np.int32),
            "kind": pa.repeat(kind, len(starts)),
            "compressed": np.full(len(starts), compressed),
            "records": column,
        }
    )


def filter_by_kind(kind: str, messages: pa.Table) -> pa.Table:
    """Return the messages of the given kind without unpacking them."""
    return messages.filter(pc.equal(messages["kind"], kind))


def unpack_messages(
    kind: str, messages: pa.Table, record_dtype: np.dtype
) -> UnpackedMessages:
    """Unpack the messages of the given kind into records, decompressing where needed."""
    matching = filter_by_kind(kind, messages)
    compressed = matching.filter(matching["compressed"])
    uncompressed = matching.filter(pc.invert(matching["compressed"]))
    decompressed = pa.array(
        map(zstandard.ZstdDecompressor().decompress, compressed["records"].to_pylist()),
        pa.binary(),
    )
    payloads = PackedStrings.of(
        pa.chunked_array([decompressed, *uncompressed["records"].chunks])
    )
    senders = np.concatenate([compressed["sender"], uncompressed["sender"]]).astype(
        np.int64
    )
    return UnpackedMessages(
        payloads.data.view(record_dtype),
        payloads.offsets // record_dtype.itemsize,
        senders,
    )
