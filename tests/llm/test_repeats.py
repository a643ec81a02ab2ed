"""Tests for exact substring deduplication against a brute-force sliding-window reference."""

import hashlib
import os
import random
import re

import numpy as np
import pytest

from quayside.llm import repeats, suffix_arrays
from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.queries import read_table, repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_data_folder, get_physical_plan, collect_sorted_rows

PASSAGE = "This passage stands in many documents, and has over fifty bytes."


def reference_span_removal(rows, window=50):
    """Yield the document ID, byte length, removed spans and retained bytes for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(rows, reverse=True):
        min_id_by_window.update(
            (data[start : start + window], doc_id)
            for start in range(len(data) - window + 1)
        )
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if min_id_by_window[data[start : start + window]] < doc_id:
                removal_mask[start : start + window] = b"x" * window
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], retained_bytes


def generate_overlapping_texts():
    """Generate rows whose texts combine roughly window-sized substrings of a shared source text."""
    rng = random.Random(0)
    source_text = generate_prose(0, 400)
    spans_per_text = (
        [(rng.randrange(len(source_text)), rng.randrange(30, 90)) for _ in range(6)]
        for _ in range(40)
    )
    texts = [
        "".join(source_text[start : start + length] for start, length in spans)
        for spans in spans_per_text
    ]
    texts += [
        f"{generate_prose(seed, 5)}{PASSAGE}{generate_prose(seed + 100, 5)}"
        for seed in range(1, 60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 49,
        "a" * 50,
        "\x00" * 120,
        "\x00" * 60,
        "ab" * 200,
        "ba" * 100,
    ]
    texts += [
        PASSAGE[:30],
        PASSAGE[30:],
        generate_prose(7, 3000),
        generate_prose(7, 2000),
        generate_prose(8, 30) * 3,
    ]
    rng.shuffle(texts)
    return [
        *((1009 * i, text) for i, text in enumerate(texts, start=-20)),
        *[(500, generate_prose(500, 40))] * 2,
    ]


@pytest.mark.parametrize(
    "data",
    [
        b"",
        b"a",
        b"\x00" * 70,
        b"banana" * 40,
        bytes(range(256)) * 2,
        generate_prose(0, 300).encode(),
    ],
    ids=len,
)
def test_suffix_array_and_lcp_match_brute_force(data):
    array = np.frombuffer(data, np.uint8)
    order, rank = suffix_arrays.build_suffix_array(array)
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    suffixes = [b"", *(data[start:] for start in order)]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    for limit in (50, len(data)):
        actual_lcp = suffix_arrays.compute_lcp(array, order, rank, limit)
        assert actual_lcp[order].tolist() == np.minimum(expected_lcp, limit).tolist()


def test_merges_sorted_runs():
    rng = random.Random(0)
    runs = [
        sorted(bytes(rng.choices(b"\x00a\xff", k=3)) for _ in range(size))
        for size in (5, 0, 40, 1, 1, 9, 0)
    ]
    keys = [key for run in runs for key in run]
    order = suffix_arrays.merge_sorted(
        np.array(keys, "S3"), lengths_to_offsets([len(run) for run in runs])
    )
    assert [keys[i] for i in order] == sorted(keys)


@pytest.mark.parametrize(
    ("window", "sizing"),
    [
        (50, repeats.PartitionConfig()),
        (50, repeats.PartitionConfig(6000, 500, fan_in=3)),
        (50, repeats.PartitionConfig(2000, 1000, most_tasks=8)),
        (24, repeats.PartitionConfig(20_000, 2000)),
    ],
)
def test_result_is_independent_of_partitioning(spark, window, sizing):
    rows = generate_overlapping_texts()
    repeats_df = repeats.find_repeats(
        with_conflicting_columns(documents(spark, rows)), window, sizing
    )
    assert collect_sorted_rows(
        repeats_df, "doc_id", "n_bytes", "removed", "kept"
    ) == sorted(reference_span_removal(rows, window))


def test_long_text_is_matched_across_shards(spark):
    text = generate_prose(0, 150_000)
    repeats_df = repeats.find_repeats(documents(spark, [(1, text), (2, f"<{text}>")]))
    assert collect_sorted_rows(repeats_df, "doc_id", "removed") == [
        (1, []),
        (2, [(1, len(text.encode()) + 1)]),
    ]


def test_removal_respects_utf8_boundaries_and_drops_documents_left_blank(spark):
    rows = [
        (1, f"é{PASSAGE}é"),
        (2, f"aĩ{PASSAGE}èb"),
        (3, f" {PASSAGE}\n"),
        (4, None),
        (5, ""),
        (None, f"{PASSAGE}!"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = repeats.remove_repeats(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [rows[0], (2, "ab"), (4, None), (5, ""), (None, "!")]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "kept") == [
        (*row, "mine") for row in expected
    ]


def test_empty_input_produces_no_rows(spark):
    assert repeats.find_repeats(documents(spark, [])).collect() == []


def test_job_matches_reference_and_scans_documents_once(spark):
    folder = get_data_folder("sf0.001")
    report = repeated_passages(spark, folder)
    assert collect_sorted_rows(report) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_span_removal(
            collect_sorted_rows(
                read_table(spark, folder, "documents"), "doc_id", "text"
            )
        )
    ]
    assert (
        get_physical_plan(report)
        .partition("== Initial Plan ==")[0]
        .count("Scan parquet")
        == 1
    )
