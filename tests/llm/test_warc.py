"""Tests for dictionary-compressed WARC archives. The pages and URLs are synthetic test data."""

import base64
import hashlib
import io
import struct
from datetime import datetime, timezone

import pytest
import zstandard

from quayside.llm import sql, warc, warc_format
from quayside.llm.queries import archived_pages
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support import assert_matches_sql, get_data_folder, collect_sorted_rows

CAPTURE_TIME = datetime(2024, 5, 6, 7, 8, 9, tzinfo=timezone.utc)


def page(page_id, html):
    return page_id, f"https://example.org/{page_id}", html


def archive(spark, folder, rows, **options):
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    )
    warc.write_archives(pages, str(folder), CAPTURE_TIME, **options)
    return warc.read_archives(spark, str(folder))


def test_edge_case_pages_round_trip_byte_for_byte(spark, tmp_path):
    html_bodies = [
        *EDGE_CASE_TEXTS[1:],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        generate_prose(0, 300_000),
    ]
    rows = [page(*id_and_html) for id_and_html in enumerate(html_bodies)]
    rows += [
        (None, None, "no id"),
        (
            -1,
            "http://é.example/a b\r\nWARC-Type: revisit",
            "an address with a line end",
        ),
    ]
    records = archive(spark, tmp_path / "a folder", rows)
    expected = {
        (
            page_id,
            "response",
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            payload,
        )
        for page_id, payload in ((page_id, html.encode()) for page_id, _, html in rows)
    }
    assert (
        set(
            collect_sorted_rows(
                records,
                "page_id",
                "record_type",
                "payload_bytes",
                "payload_digest",
                "payload",
            )
        )
        == expected
    )


def test_duplicates_become_revisit_records_referring_to_max_page_id(
    spark, tmp_path, as_if_large
):
    rows = [
        *(page(page_id, "<p>hot</p>") for page_id in [10, *range(10, 40)]),
        page(1, None),
        page(2, ""),
    ]
    columns = "page_id", "record_type", "refers_to", "payload_bytes"
    hot_key_records = [
        *((page_id, "revisit", 39, 10) for page_id in [10, *range(10, 39)]),
        (39, "response", None, 10),
    ]
    no_threshold_df = archive(spark, tmp_path / "all", rows)
    assert collect_sorted_rows(no_threshold_df, *columns) == [
        (1, "revisit", 2, 0),
        (2, "response", None, 0),
        *hot_key_records,
    ]
    with_threshold_df = archive(spark, tmp_path / "large", rows, revisit_from_bytes=1)
    assert collect_sorted_rows(with_threshold_df, *columns) == [
        (1, "response", None, 0),
        (2, "response", None, 0),
        *hot_key_records,
    ]


def test_each_record_frame_decompresses_with_only_the_embedded_dictionary(
    spark, tmp_path
):
    rows = [
        page(
            page_id,
            f"<html><nav>{generate_prose(0, 80)}</nav>{generate_prose(page_id, 40)}</html>",
        )
        for page_id in range(300)
    ]
    archive(
        spark,
        tmp_path,
        rows,
        layout=warc.ArchiveConfig(archive_bytes=30_000, sample_bytes=100_000),
    )
    index = warc.read_index(spark, str(tmp_path)).collect()
    assert len(index) == len(rows) and len({entry.archive for entry in index}) > 2

    size_without_dictionary = 0
    for entry in index:
        content = (tmp_path / entry.archive).read_bytes()
        magic, length = struct.unpack_from("<II", content)
        assert magic == 0x184D2A5D
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(content[8 : 8 + length])
        )
        frame = content[entry.offset : entry.offset + entry.length]
        assert (
            zstandard.get_frame_parameters(frame).dict_id == dictionary.dict_id() != 0
        )
        decompressed = zstandard.ZstdDecompressor(dict_data=dictionary).decompress(
            frame
        )
        (record,) = warc_format.read_records(io.BytesIO(decompressed))
        assert record.fields["warc-date"] == "2024-05-06T07:08:09Z"
        assert record.block.endswith(rows[entry.page_id][2].encode())
        size_without_dictionary += len(zstandard.compress(decompressed))
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("archives/*"))
        < 0.7 * size_without_dictionary
    )


def test_ignores_orphaned_files_and_rejects_truncated_archives(spark, tmp_path):
    records = archive(
        spark,
        tmp_path,
        [page(page_id, generate_prose(page_id, 30)) for page_id in range(6)],
    )
    (tmp_path / "archives" / "00000-lost.warc.zst").write_bytes(
        b"half an archive, made up for the test"
    )
    assert len(records.collect()) == 6
    last_entry = (
        warc.read_index(spark, str(tmp_path)).orderBy("offset", ascending=False).first()
    )
    archive_path = tmp_path / last_entry.archive
    archive_path.write_bytes(archive_path.read_bytes()[: last_entry.offset])
    with pytest.raises(Exception, match="lacks 1 of the records"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_handles_empty_input_and_single_empty_page(spark, tmp_path):
    assert archive(spark, tmp_path / "none", []).collect() == []
    assert collect_sorted_rows(
        archive(spark, tmp_path / "one", [page(0, None)]), "page_id", "payload"
    ) == [(0, b"")]


def test_job_matches_sql(spark):
    folder = get_data_folder("sf0.001")
    assert_matches_sql(
        archived_pages(spark, folder).drop("payload_digest"),
        folder,
        sql.PAGE_RECORD_TYPES,
    )
