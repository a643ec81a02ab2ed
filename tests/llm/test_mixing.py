"""Tests for source mixing by highest-quotient (Sainte-Lague) apportionment."""

import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quayside.llm import mixing
from quayside.llm.queries import plan_mix
from quayside.llm.words import WORD_PATTERN
from quayside.operators.skew import SALT_COLUMN
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, settings

# Sorted by code point, these sources get weights 5, 2, 1, 5, 2.
DOC_COUNTS_BY_SOURCE = {"Zed": 3, "alpha": 12, "hot": 90, "é": 40, None: 25}
ROWS = [
    (doc_id, generate_prose(doc_id, 5 + doc_id * 7 % 90), source)
    for doc_id, source in enumerate(
        source for source, count in DOC_COUNTS_BY_SOURCE.items() for _ in range(count)
    )
]


def reference_allocation(sizes, weights):
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        words_per_weight = remaining_budget / sum(
            weight for source, weight in weights.items() if source not in capped
        )
        over_cap = {
            source
            for source in sizes
            if weights[source] * words_per_weight > 2 * sizes[source]
        }
        if over_cap <= capped:
            return {
                source: min(2 * sizes[source], weights[source] * words_per_weight)
                for source in sizes
            }
        capped |= over_cap


def reference_sample_counts(mix):
    """Count samples per document ID by cycling through each source's documents until its word target is met."""
    rows_by_source = defaultdict(list)
    sample_counts = Counter()
    for row in (
        mix.usage()
        .where("size > 0")
        .orderBy(F.xxhash64(F.lit(mix.seed), "document"))
        .collect()
    ):
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        remaining_words = sum(row.taken for row in source_rows)
        row_cycle = cycle(source_rows)
        while remaining_words > 0:
            row = next(row_cycle)
            sample_counts[row.doc_id] += 1
            remaining_words -= row.size
    return sample_counts


def test_blocks_are_allocated_by_highest_quotient_and_filled_to_target(spark):
    sizes = mixing.compute_document_sizes(documents(spark, ROWS))
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1)), budget=1.5, max_epochs=2
    )
    word_counts = Counter(source for _, text, source in ROWS for _ in text.split())
    expected = reference_allocation(
        word_counts, dict(zip(DOC_COUNTS_BY_SOURCE, (5, 2, 1, 5, 2)))
    )
    assert dict(
        collect_sorted_rows(targets, "origin.source", "target")
    ) == pytest.approx(expected)

    mix = mixing.allocate_blocks(sizes, targets, block_words=64, shard_blocks=20)
    remaining_words = {
        source: int(expected[source] + 0.5) for source in DOC_COUNTS_BY_SOURCE
    }
    block_counts = Counter()
    quotas = Counter()
    block_lengths = []
    while candidates := [
        source for source in [None, *DOC_COUNTS_BY_SOURCE] if remaining_words[source]
    ]:
        selected = max(
            candidates,
            key=lambda source: expected[source] / (2 * block_counts[source] + 1),
        )
        block_counts[selected] += 1
        quotas[len(block_lengths) // 20, selected] += 1
        block_lengths.append(min(64, remaining_words[selected]))
        remaining_words[selected] -= block_lengths[-1]
    assert {
        (shard, source): blocks for shard, source, blocks in mix.quotas().collect()
    } == quotas

    offsets_by_block = defaultdict(list)
    word_usage = Counter()
    for row in mix.placements().collect():
        offsets_by_block[row.position] += range(row.offset, row.offset + row.words)
        word_usage.update(
            (row.document.doc_id, row.first_word + i) for i in range(row.words)
        )
    assert [
        sorted(offsets_by_block[position]) for position in range(len(offsets_by_block))
    ] == [list(range(length)) for length in block_lengths]
    assert max(word_usage.values()) == 2 and all(
        word_index < len(ROWS[doc_id][1].split()) for doc_id, word_index in word_usage
    )

    reseeded = mixing.allocate_blocks(
        sizes, targets, block_words=64, shard_blocks=20, seed=1
    )
    assert collect_sorted_rows(
        reseeded.usage(), "doc_id", "taken"
    ) != collect_sorted_rows(mix.usage(), "doc_id", "taken")


def test_sources_near_or_below_block_size_meet_targets(spark):
    word_counts = {
        "a": 30_000,
        "b": 2000,
        "c": 40_000,
        "d": 4000,
        "e": 3000,
        "f": 9000,
        "g": 25_000,
        "h": 4096,
        None: 1,
    }
    texts = [
        ("word " * min(250, size - offset), source)
        for source, size in word_counts.items()
        for offset in range(0, size, 250)
    ]
    docs = documents(spark, [(doc_id, *text) for doc_id, text in enumerate(texts)])
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, (5, 2, 1)), budget=1.5, max_epochs=2
    )
    mix = mixing.allocate_blocks(sizes, targets, block_words=4096)

    sampled_words, word_usage = Counter(), Counter()
    for row in mix.placements().collect():
        sampled_words[texts[row.document.doc_id][1]] += row.words
        word_usage.update(
            (row.document.doc_id, row.first_word + i) for i in range(row.words)
        )
    expected = reference_allocation(
        word_counts, dict(zip(word_counts, cycle((5, 2, 1))))
    )
    assert {source: sampled_words[source] for source in word_counts} == pytest.approx(
        expected, abs=0.5
    )
    assert max(word_usage.values()) == 2
    assert {row.source for row in mix.whole_documents(docs).collect()} == set(
        word_counts
    )


def test_mix_with_edge_cases_is_independent_of_partitioning(spark, as_if_large):
    edge_case_rows = [(500 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows = [
        *ROWS,
        *edge_case_rows,
        (600, None, "wordless"),
        (601, generate_prose(0, 50_000), "long"),
    ]
    rows += [(None, "a", "hot"), (None, "b", "hot")]
    docs = with_conflicting_columns(documents(spark, [*rows, *ROWS[:5]]))
    mix = plan_mix(docs)
    usage = mix.usage().collect()
    assert Counter(usage) == Counter(
        plan_mix(documents(spark, reversed(rows), partitions=1)).usage().collect()
    )
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(re.findall(WORD_PATTERN, text or ""))) for doc_id, text, _ in rows
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    for source, target in {row.source: row.target for row in usage}.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 0.5
        )

    sampled_docs = mix.whole_documents(docs)
    assert sampled_docs.columns == docs.columns and not re.search(
        "Python|Arrow|Pandas", get_physical_plan(sampled_docs)
    )
    assert Counter(
        row.doc_id for row in sampled_docs.collect()
    ) == reference_sample_counts(mix)


def test_whole_documents_meet_target_for_low_weight_source_with_long_documents(spark):
    source_specs = {
        "a": (250, 100),
        "b": (100, 100),
        "c": (15, 2000),
        "d": (260, 100),
        "e": (110, 100),
    }
    sources = [
        source for source, (count, _) in source_specs.items() for _ in range(count)
    ]
    docs = documents(
        spark,
        [
            (doc_id, "word " * source_specs[source][1], source)
            for doc_id, source in enumerate(sources)
        ],
    )
    word_counts = {
        source: count * size for source, (count, size) in source_specs.items()
    }
    sample_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.mixed_to_weights(spark, docs, "").collect()
    )
    for source, target in reference_allocation(
        word_counts, dict(zip(source_specs, (5, 2, 1, 5, 2)))
    ).items():
        repeats = [
            sample_counts[doc_id]
            for doc_id, doc_source in enumerate(sources)
            if doc_source == source
        ]
        size = source_specs[source][1]
        assert abs(sum(repeats) * size - target) < size
        assert max(repeats) - min(repeats) <= 1


def test_many_sources_are_ranked_across_range_partitions_and_skewed_source_is_salted(
    spark, as_if_large, monkeypatch
):
    hosts = [*sorted(f"host{number}" for number in range(300)), None]
    rows = [
        (doc_id, "word " * (1 + doc_id * 37 % 60), host)
        for doc_id, host in enumerate([*hosts, *["host7"] * 150])
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        broadcast_df = plan_mix(documents(spark, rows)).usage()
    word_counts = Counter(host for _, text, host in rows for _ in text.split())
    expected = reference_allocation(
        word_counts, {host: (5, 2, 1)[i % 3] for i, host in enumerate(hosts)}
    )
    assert dict(collect_sorted_rows(broadcast_df, "source", "target")) == pytest.approx(
        expected
    )

    monkeypatch.setattr(mixing, "DIMENSION_BYTES", 0)
    salted_df = plan_mix(documents(spark, rows)).usage()
    assert SALT_COLUMN in get_physical_plan(
        salted_df
    ) and SALT_COLUMN not in get_physical_plan(broadcast_df)
    assert Counter(salted_df.collect()) == Counter(broadcast_df.collect())


def test_custom_weights_exclude_unlisted_sources_and_respect_max_epochs(spark):
    sizes = mixing.compute_document_sizes(
        documents(
            spark, [(1, "a " * 100, "x"), (2, "b " * 10, "y"), (3, "c " * 50, "z")]
        )
    )
    weights = spark.createDataFrame(
        [("x", 1), ("x", 0), ("y", 9), ("absent", 3)], "source string, weight int"
    )
    mix = mixing.allocate_blocks(
        sizes, mixing.compute_source_targets(sizes, weights, budget=10, max_epochs=1.5)
    )
    assert collect_sorted_rows(mix.usage(), "doc_id", "target", "taken") == [
        (1, 150, 150),
        (2, 15, 15),
        (3, 0, 0),
    ]


def test_empty_input_produces_empty_mix(spark):
    docs = documents(spark, [])
    assert plan_mix(docs).whole_documents(docs).collect() == []
