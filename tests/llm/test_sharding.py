"""Tests for sharding with extendible hashing."""

import re

import pytest
import xxhash

from quayside.llm import queries, sharding
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows

LIMIT = 1000
TEXTS = [
    *EDGE_CASE_TEXTS,
    "x" * 100_000,
    *("y" * (size * 37 % 300) for size in range(150)),
]
ROWS = [*enumerate(TEXTS), *[(999, "z" * 90)] * 20]


def reference_prefix_split(rows, prefix=""):
    """Recursively split oversized buckets and return the rows grouped by final hash prefix."""
    if (
        sum(len((text or "").encode()) for _, text in rows) <= LIMIT
        or len({doc_id for doc_id, _ in rows}) == 1
    ):
        return {prefix: rows}
    rows_by_bit = {"0": [], "1": []}
    for doc_id, text in rows:
        rows_by_bit[
            f"{xxhash.xxh64_intdigest(doc_id.to_bytes(8, 'little'), 42):064b}"[
                len(prefix)
            ]
        ].append((doc_id, text))
    return reference_prefix_split(
        rows_by_bit["0"], prefix + "0"
    ) | reference_prefix_split(rows_by_bit["1"], prefix + "1")


@pytest.mark.parametrize(("bits_per_pass", "broadcast_bytes"), [(12, 2**20), (5, 0)])
def test_splits_only_buckets_over_size_limit(
    spark, monkeypatch, bits_per_pass, broadcast_bytes
):
    monkeypatch.setattr(sharding, "DIMENSION_BYTES", broadcast_bytes)
    docs = with_conflicting_columns(documents(spark, ROWS))
    directory_df = sharding.build_shard_directory(
        docs, LIMIT, bits_per_pass=bits_per_pass
    )
    buckets = reference_prefix_split(ROWS)
    assert collect_sorted_rows(
        directory_df, "prefix", "shard", "local_depth", "shard_bytes"
    ) == [
        (
            prefix,
            int("1" + prefix, 2),
            len(prefix),
            sum(len((text or "").encode()) for _, text in rows),
        )
        for prefix, rows in sorted(buckets.items())
    ]
    assigned_df = sharding.assign_shards(docs, directory_df)
    expected = sorted(
        (doc_id, prefix, "mine")
        for prefix, rows in buckets.items()
        for doc_id, _ in rows
    )
    assert collect_sorted_rows(assigned_df, "doc_id", "prefix", "address") == expected
    assert collect_sorted_rows(
        assigned_df.where("oversized").select("doc_id").distinct()
    ) == [(len(EDGE_CASE_TEXTS),), (999,)]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(assigned_df))


def test_writes_one_file_per_shard_and_round_trips_all_rows(spark, tmp_path):
    docs = documents(spark, [*ROWS[20:60], (None, "no id")])
    directory_df = sharding.write_shards(docs, str(tmp_path), LIMIT)
    file_shard_ids = [
        int(file.parent.name.removeprefix("shard="))
        for file in tmp_path.glob("shards/*/*.parquet")
    ]
    assert sorted(file_shard_ids) == [
        shard
        for (shard,) in collect_sorted_rows(
            directory_df.where("shard_bytes > 0"), "shard"
        )
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards")).drop("shard")
    ) == collect_sorted_rows(docs)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "directory"))
    ) == collect_sorted_rows(directory_df)


@pytest.mark.parametrize(
    "rows", [[*ROWS, (None, "no id")], []], ids=["odd rows", "empty"]
)
def test_job_writes_shards_and_returns_stored_assignments(
    spark, tmp_path, monkeypatch, rows
):
    docs = documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(queries, "scratch_folder", lambda _: f"{tmp_path}/scratch")
    actual_df = queries.document_shards(spark, str(tmp_path))
    assert collect_sorted_rows(
        spark.read.schema(docs.schema).parquet(f"{tmp_path}/scratch/shards"),
        *docs.columns,
    ) == collect_sorted_rows(docs)
    sizes_df = docs.select("doc_id", sharding.text_bytes().alias("n_bytes"))
    expected_df = sharding.assign_shards(sizes_df, sharding.build_shard_directory(docs))
    assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)
    assert not any("documents.parquet" in file for file in actual_df.inputFiles())


def test_empty_input_produces_one_empty_bucket(spark):
    docs = documents(spark, [])
    directory_df = sharding.build_shard_directory(docs)
    assert collect_sorted_rows(directory_df) == [(1, 0, "", 0, False)]
    assert sharding.assign_shards(docs, directory_df).collect() == []
