"""Read and write WARC archives whose records are compressed individually with a Zstandard dictionary.

One frame per record allows random access but compresses poorly, because headers and page templates repeat across
records rather than within one. A dictionary trained on the archive's own records recovers the compression ratio.

Each task attempt writes uniquely named archives and emits the location of every record. Spark commits those locations
as the folder's index. Readers only open indexed archives, so orphaned files from a lost executor are never read.
I/O goes through Arrow file systems, which support shared mounts, HDFS and object stores.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside import folders
from quayside.llm import warc_format
from quayside.llm.tasks import TEXT_BATCH_BYTES, initialize_workers
from quayside.operators.joins import join_lookup

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

# Every response record requires a target URI. This is the placeholder for pages without a URL.
DEFAULT_TARGET_URI = "about:blank"

# Estimated size of a row in a batch, excluding its payload.
ROW_BYTES = 512


@dataclass(frozen=True)
class ArchiveConfig:
    """Archive writer settings. Each archive's dictionary is trained on its first ``sample_bytes`` of records."""

    archive_bytes: int = 1024**3
    dictionary_bytes: int = 112 * 1024
    sample_bytes: int = 4 * 1024**2
    level: int = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    *,
    revisit_from_bytes: int = 0,
    layout: ArchiveConfig = ArchiveConfig(),
) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row to ``folder``, which must not already have an index.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``revisit_from_bytes`` are
    deduplicated: the page with the largest ``(page_id, url)`` is stored as a response and the rest as revisits of it.
    Null IDs and URLs sort lowest. Duplicate input rows produce identical records.
    """
    spark = pages.sparkSession
    initialize_workers(spark)
    folder = folders.qualify_path(spark, folder)
    warc_date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        records = (
            (row["page"]["page_id"], _format_page_record(warc_date, **row))
            for row in rows
        )
        while sample := _take_bytes(records, layout.sample_bytes):
            yield from _to_record_batches(
                _write_archive(folder, sample, records, layout), INDEX_SCHEMA
            )

    _with_originals(pages, revisit_from_bytes).mapInArrow(
        write_partition, from_arrow_schema(INDEX_SCHEMA)
    ).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of record frames: ``(page_id, archive, offset, length)``, with paths relative to ``folder``."""
    return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in the folder's archives, one archive per task. Fails if an archive is missing records.

    A response's length and digest are computed from its payload. A revisit has a null ``payload`` and reports the
    length and digest of the original response, whose page ID is in ``refers_to``.
    """
    initialize_workers(spark)
    folder = folders.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _to_record_batches(
                    _read_archive(folder, **entry), RECORD_SCHEMA
                )

    archives = folders.materialize(read_index(spark, folder).groupBy("archive").count())
    return archives.repartitionByRange(max(1, archives.count()), "archive").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def _with_originals(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Return ``page``, ``payload`` and, for revisits, the ``original`` page. Only duplicate payloads are looked up."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        _page_struct().alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    by_hash = hashed.where(F.length("payload") >= revisit_from_bytes).groupBy("content")
    duplicates = by_hash.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    joined = join_lookup(
        hashed, folders.materialize(duplicates.drop("copies")), "content"
    )
    return joined.selectExpr("page", "payload", "nullif(original, page) AS original")


def _page_struct() -> Column:
    return F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
    )


def _target_uri(page: dict) -> str:
    return warc_format.percent_encode_uri(page["url"] or DEFAULT_TARGET_URI)


def _record_id(page: dict, warc_date: str, payload_digest: str) -> str:
    """Build a deterministic record ID, so a revisit can reference a response written by another task."""
    name = f"{page['page_id']} {_target_uri(page)} {warc_date} {payload_digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_page_record(
    warc_date: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    digest = warc_format.digest(payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, warc_date, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": warc_format.IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, warc_date, digest),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "WARC-Refers-To-Page-ID": original["page_id"],
            "WARC-Truncated": "length",
        }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = warc_format.format_header("HTTP/1.1 200 OK", http_fields)
    return warc_format.format_record(
        fields, http_header if original else http_header + payload
    )


def _parse_page_record(record: warc_format.Record) -> dict:
    fields = record.fields
    message = io.BytesIO(record.block)
    message.readline()
    http_fields = warc_format.read_fields(message)
    if fields["warc-type"] == "revisit":
        payload = None
        size = int(http_fields["content-length"])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
    else:
        payload = message.read()
        size = len(payload)
        digest = warc_format.digest(payload)
    page_id, refers_to = (
        fields.get(name) for name in ("warc-page-id", "warc-refers-to-page-id")
    )
    return {
        "page_id": page_id and int(page_id),
        "url": fields["warc-target-uri"],
        "record_type": fields["warc-type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(folder.replace("s3a://", "s3://", 1), safe=":/@"))


def _take_bytes(
    records: Iterator[tuple[int, bytes]], num_bytes: int
) -> list[tuple[int, bytes]]:
    """Take records until their total size reaches ``num_bytes`` or the iterator is exhausted."""
    batch = []
    for page_id, record in records:
        batch.append((page_id, record))
        num_bytes -= len(record)
        if num_bytes <= 0:
            break
    return batch


def _write_archive(
    folder: str,
    sample: list[tuple[int, bytes]],
    records: Iterator[tuple[int, bytes]],
    layout: ArchiveConfig,
) -> Iterator[dict]:
    """Write the sample, then more records until the archive is full, yielding an index entry for each."""
    dictionary = warc_format.train_dictionary(
        [record for _, record in sample], layout.dictionary_bytes
    )
    compressor = zstandard.ZstdCompressor(
        level=layout.level, dict_data=dictionary, write_checksum=True
    )
    file_system, path = _resolve_file_system(folder)
    file_system.create_dir(f"{path}/archives")
    archive = (
        f"archives/{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.zst"
    )
    with file_system.open_output_stream(
        f"{path}/{archive}", compression=None, buffer_size=TEXT_BATCH_BYTES
    ) as stream:
        offset = stream.write(warc_format.dictionary_frame(dictionary))
        for num_written, (page_id, record) in enumerate(
            chain(sample, records), start=1
        ):
            length = stream.write(compressor.compress(record))
            yield {
                "page_id": page_id,
                "archive": archive,
                "offset": offset,
                "length": length,
            }
            offset += length
            if offset >= layout.archive_bytes and num_written >= len(sample):
                return


def _read_archive(folder: str, archive: str, count: int) -> Iterator[dict]:
    file_system, path = _resolve_file_system(folder)
    with file_system.open_input_file(f"{path}/{archive}") as stream:
        for record in warc_format.read_archive(stream):
            count -= 1
            yield _parse_page_record(record)
    if count:
        raise ValueError(f"{archive} lacks {count} of the records that the index lists")


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += ROW_BYTES + len(row.get("payload") or b"")
        if batch_bytes >= TEXT_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
