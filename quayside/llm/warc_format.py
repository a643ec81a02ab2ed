"""WARC 1.1 records and the ``.warc.zst`` format: a dictionary in a skippable frame, then one frame per record."""

from __future__ import annotations

import base64
import hashlib
import io
import string
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import zstandard

# Magic number of the skippable frame that holds the dictionary. It is followed by a 4-byte length.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Dictionary training fails with too few samples, so a small archive's records are repeated to reach this count.
MIN_DICTIONARY_SAMPLES = 16


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes


def digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def percent_encode_uri(uri: str) -> str:
    """Percent-encode whitespace, control and non-ASCII characters so the URI cannot break its header line."""
    return quote(uri, safe=string.punctuation)


def format_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line. Fields set to ``None`` are omitted."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's length and digest to the header."""
    header_fields = {
        **fields,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    return b"".join([format_header("WARC/1.1", header_fields), block, b"\r\n\r\n"])


def read_fields(stream: BinaryIO) -> dict[str, str]:
    """Read header fields up to and including the blank line."""
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream, raising on a malformed or truncated record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot start with {version[:40]!r}")
        fields = read_fields(stream)
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"The record {fields.get('warc-record-id')} is cut off")
        yield Record(fields, block)


def train_dictionary(
    records: Sequence[bytes], max_bytes: int
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary of at most ``max_bytes`` on the given records."""
    samples = list(records) * -(-MIN_DICTIONARY_SAMPLES // len(records))
    target_bytes = max(1024, sum(map(len, records)) // 16)
    return zstandard.train_dictionary(
        min(max_bytes, target_bytes), samples, k=256, d=8, split_point=1.0
    )


def dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the archive's leading skippable frame, which holds the compressed dictionary."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return DICTIONARY_MAGIC + struct.pack("<I", len(content)) + content


def read_dictionary(archive: BinaryIO) -> zstandard.ZstdDecompressor:
    """Consume the dictionary frame, if present, and return a decompressor for the archive's records."""
    if archive.read(4) != DICTIONARY_MAGIC:
        archive.seek(0)
        return zstandard.ZstdDecompressor()
    content = archive.read(*struct.unpack("<I", archive.read(4)))
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def read_archive(archive: BinaryIO) -> Iterator[Record]:
    """Stream the records of a ``.warc.zst`` file, holding one in memory at a time."""
    reader = read_dictionary(archive).stream_reader(
        archive, read_across_frames=True, closefd=False
    )
    return read_records(io.BufferedReader(reader))
