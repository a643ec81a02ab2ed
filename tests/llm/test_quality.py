"""Tests for quality metrics, rules and policies. The low-quality texts are synthetic test data."""

import random
import re
from collections import Counter
from functools import reduce
from operator import and_

from quayside.llm import quality, sql
from quayside.llm.queries import quality_ablations, quality_verdicts, read_table
from quayside.llm.words import WORD_PATTERN
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, get_data_folder, collect_sorted_rows

CLEAN_TEXT = generate_prose(0, 200)
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_prose(0, 49),
    "repeated_phrases": "buy it now, " * 40,
    "many_symbols": CLEAN_TEXT.replace(" ", "### "),
    "repeated_lines": CLEAN_TEXT + "\nShare" * 30,
    "few_lettered_words": CLEAN_TEXT.replace(" ", " - "),
    "implausible_word_length": re.sub(r"(\w+)", r"\1" * 5, CLEAN_TEXT),
    "mostly_capitals": CLEAN_TEXT.upper(),
    "many_digits": CLEAN_TEXT.replace(" ", "20240506 "),
}


def reference_quality_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab é#\n\n  \r", k=rng.randrange(60))) for _ in range(300)
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *LOW_QUALITY_TEXTS.values(),
                *random_texts,
                generate_prose(0, 700_000),
            ]
        ),
        (4, "one"),
    ]
    metrics_df = quality.write_quality_metrics(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = sorted(
        (doc_id, *reference_quality_metrics(text or "")) for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(metrics_df, "doc_id", *quality.METRIC_COLUMNS[:5])
        == expected
    )


def test_policies_and_ablations_use_stored_failure_bits(spark, tmp_path):
    rows = [
        *enumerate(
            [*LOW_QUALITY_TEXTS.values(), None, CLEAN_TEXT, CLEAN_TEXT.replace(".", "")]
        ),
        (None, CLEAN_TEXT),
    ]
    metrics_df = quality.write_quality_metrics(
        documents(spark, rows), str(tmp_path / "ledger")
    )
    failure_bits = [
        row_bits
        for _, row_bits in collect_sorted_rows(metrics_df, "doc_id", "failure_bits")
    ]
    assert all(
        row_bits & quality.rule_mask([rule])
        for row_bits, rule in zip(failure_bits, LOW_QUALITY_TEXTS)
    )
    assert failure_bits[-4:] == [
        quality.rule_mask(["too_few_words"]),
        0,
        quality.rule_mask(["no_sentences"]),
        0,
    ]

    policies = quality.BASE_POLICY, quality.JUNK_POLICY, quality.STRICT_POLICY
    assert [
        quality.apply_policy(metrics_df, policy).filter("kept").count()
        for policy in policies
    ] == [9, 3, 2]

    report = quality_ablations(
        spark, "no tables are read", ledger=str(tmp_path / "ledger")
    ).collect()
    assert [row.rule for row in report] == list(quality.RULES)
    for row in report:
        toggled_mask = quality.rule_mask(set(quality.JUNK_POLICY.rules) ^ {row.rule})
        failing = [row_bits for row_bits in failure_bits if row_bits >> row.bit & 1]
        assert row.documents_if_switched == sum(
            not row_bits & toggled_mask for row_bits in failure_bits
        )
        assert (row.failing, row.decided) == (
            len(failing),
            abs(row.documents_if_switched - 3),
        )
        assert row.implied_bits == (reduce(and_, failing) if failing else None)


def test_empty_input_produces_empty_metrics(spark):
    metrics_df = quality.write_quality_metrics(documents(spark, []))
    assert (
        quality.apply_policy(metrics_df).collect()
        == quality.compute_rule_ablations(metrics_df).collect()
        == []
    )


def test_job_matches_sql_and_keeps_high_quality_documents(spark):
    folder = get_data_folder("sf0.01")
    verdicts_df = quality_verdicts(spark, folder)
    assert_matches_sql(
        verdicts_df.select(verdicts_df.columns[:7]),
        folder,
        sql.BASE_QUALITY_MEASUREMENTS,
    )
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    retention_rates = dict(
        collect_sorted_rows(
            labelled_df.selectExpr("quality", "CAST(kept AS INT)")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.1
