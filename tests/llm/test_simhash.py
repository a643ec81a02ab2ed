"""Tests for SimHash near-duplicate clustering against a brute-force all-pairs reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash

from quayside.folders import materialize
from quayside.llm import simhash
from quayside.llm.popcount_grid import GridConfig, cluster_fingerprints
from quayside.llm.queries import near_duplicates, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import (
    get_data_folder,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(fingerprints, max_distance=4):
    components = {value: frozenset([value]) for value in fingerprints}
    for left, right in combinations(components, 2):
        if (
            (left ^ right) % 2**64
        ).bit_count() <= max_distance and right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_clusters(rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = find_connected_components(value for _, value in doc_fingerprints)
    return sorted(
        (
            doc_id,
            value,
            min(
                other_id
                for other_id, other_value in doc_fingerprints
                if other_value in components[value]
            ),
        )
        for doc_id, value in doc_fingerprints
    )


def generate_fingerprint_chains():
    """Generate fingerprint chains with steps above and below the Hamming distance threshold, plus a dense cluster."""
    rng = random.Random(0)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    fingerprints = [rng.getrandbits(64)]
    for _ in range(400):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([1, 3, 4, 4, 4, 5, 20]))
        )
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randrange(5)) for _ in range(200)
    ]
    return {value - 2**63 for value in fingerprints}


@pytest.mark.parametrize(
    ("distance", "grids"),
    [
        (4, GridConfig()),
        (4, GridConfig(4, slice_points=7, finish_links=100)),
        (3, GridConfig(segment_bits=8)),
    ],
)
def test_grid_clustering_matches_brute_force_components(spark, distance, grids):
    fingerprints = generate_fingerprint_chains()
    clusters = defaultdict(set)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    for value, component in cluster_fingerprints(
        fingerprints_df, distance, grids
    ).collect():
        clusters[component].add(value)
    expected = {
        group
        for group in find_connected_components(fingerprints, distance).values()
        if len(group) > 1
    }
    assert set(map(frozenset, clusters.values())) == expected


@pytest.mark.parametrize("n_points", [0, 10**8, 10**11])
def test_changing_any_four_segments_leaves_a_projection_unchanged(n_points):
    masks = GridConfig().projections(n_points, 4)
    for changed_offsets in combinations(range(0, 64, 2), 4):
        assert any(
            not mask & sum(3 << offset for offset in changed_offsets) for mask in masks
        )


def test_handles_edge_cases_and_many_duplicates(spark, as_if_large):
    similar_texts = [
        f"{generate_prose(1, 600)} {generate_prose(seed, 2)}" for seed in range(12)
    ]
    duplicate_texts = [
        *["The same text again and again"] * 30,
        "the SAME text\nagain and again",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *similar_texts,
        *duplicate_texts,
        generate_prose(2, 30_000),
    ]
    rows = [*enumerate(texts), (4, "one")]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = reference_clusters(rows)
    groups = collect_sorted_rows(simhash.near_duplicate_groups(docs))
    assert [
        (doc_id, value % 2**64, component) for doc_id, value, component in groups
    ] == expected

    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(documents(spark, [*rows, (None, "one")]))
    )
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        *sorted({row[2] for row in expected}),
        None,
    ]


def test_duplicate_texts_do_not_cause_partition_skew(spark, as_if_large):
    rows = [
        (doc_id, generate_prose(doc_id if doc_id % 3 else 0, 12))
        for doc_id in range(600)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        groups_df = simhash.near_duplicate_groups(documents(spark, rows, partitions=16))
        assignments = collect_sorted_rows(
            groups_df.selectExpr("component_id", "spark_partition_id()")
        )
    duplicates_per_partition = Counter(
        partition_id for component, partition_id in assignments if component == 0
    )
    assert (
        duplicates_per_partition.total() == 200
        and max(duplicates_per_partition.values()) < 100
    )


def test_dropping_few_duplicates_does_not_shuffle_documents(spark):
    docs = materialize(
        documents(
            spark, [(doc_id, generate_prose(doc_id % 8, 40)) for doc_id in range(10)]
        )
    )
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        docs.filter("doc_id < 8")
    )


def test_empty_input_produces_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_all_pairs_reference(spark):
    folder = get_data_folder("sf0.001")
    expected = reference_clusters(
        collect_sorted_rows(read_table(spark, folder, "documents"), "doc_id", "text")
    )
    expected_hex = [
        (doc_id, f"{value:016x}", component) for doc_id, value, component in expected
    ]
    assert collect_sorted_rows(near_duplicates(spark, folder)) == expected_hex
