"""Per-document quality metrics and rule-based filtering.

Scanning the text dominates the cost, so metrics and rules are evaluated once per document and stored in a metrics
table, with one failure bit per rule. A policy is a bitmask over those bits, and the effect of adding or removing a rule
is computed from the counts of the distinct bit patterns.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.folders import scratch_folder
from quayside.llm.arrays import (
    PackedStrings,
    Tokens,
    distinct_pairs,
    numbered,
    to_struct_array,
    segment_sums,
)
from quayside.llm.tasks import make_text_udf
from quayside.llm.words import is_space, words

SYMBOLS = "#*$%&|<>"

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_lettered_words",
    "n_capitals",
    "n_digits",
    "n_sentence_marks",
)

# Failure condition for each rule. A rule's position is its bit index in stored metrics tables, so append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_lettered_words": "100 * n_lettered_words < 60 * n_words",
    "implausible_word_length": "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words",
    "mostly_capitals": "100 * n_capitals > 50 * word_chars",
    "many_digits": "100 * n_digits > 30 * word_chars",
    "some_symbols": "100 * n_symbols > 10 * n_words",
    "some_repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "unusual_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "no_sentences": "200 * n_sentence_marks < n_words",
    "too_many_words": "n_words > 100000",
}


def rule_mask(rules: Iterable[str]) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """The rules a document must pass to be kept. Versions are immutable so that a corpus is reproducible."""

    version: int
    rules: tuple[str, ...]

    def followed_by(self, *extra_rules: str) -> QualityPolicy:
        """Return the next policy version, which also enforces ``extra_rules``."""
        return QualityPolicy(self.version + 1, (*self.rules, *extra_rules))

    @property
    def violations(self) -> Column:
        """The ``failure_bits`` column, masked to the rules this policy enforces."""
        return F.col("failure_bits").bitwiseAND(rule_mask(self.rules))


BASE_POLICY = QualityPolicy(1, ("too_few_words", "repeated_phrases"))
JUNK_POLICY = BASE_POLICY.followed_by(
    "many_symbols",
    "repeated_lines",
    "few_lettered_words",
    "implausible_word_length",
    "mostly_capitals",
    "many_digits",
)
STRICT_POLICY = JUNK_POLICY.followed_by(
    "some_symbols",
    "some_repeated_lines",
    "unusual_word_length",
    "no_sentences",
    "too_many_words",
)


def write_quality_metrics(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Compute quality metrics without a shuffle, write them to a new ``path`` or scratch space, and read them back.

    The result has one row per row of ``docs``, with ``doc_id``, the ``METRIC_COLUMNS`` and ``failure_bits``. Words are
    delimited by ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are ignored, and
    ``n_dup_lines`` counts lines that duplicate an earlier one. ``n_repeat_words`` counts words in a trigram that occurs
    more than once in the text. A null or empty text has 0 for every metric and fails only ``too_few_words``.
    """
    spark = docs.sparkSession
    metrics_udf = make_text_udf(
        spark,
        _compute_text_metrics,
        ", ".join(f"{name} long" for name in METRIC_COLUMNS),
    )
    text_metrics = docs.select("doc_id", metrics_udf("text").alias("measured")).select(
        "doc_id", "measured.*"
    )
    failure_bits = [
        F.expr(condition).cast("long") * rule_mask([rule])
        for rule, condition in RULES.items()
    ]
    metrics = text_metrics.withColumn(
        "failure_bits", reduce(lambda acc, bit: acc.bitwiseOR(bit), failure_bits)
    )
    path = path or f"{scratch_folder(spark)}/ledger"
    metrics.write.parquet(path)
    return spark.read.schema(metrics.schema).parquet(path)


def apply_policy(metrics: DataFrame, policy: QualityPolicy = JUNK_POLICY) -> DataFrame:
    """Add ``kept`` (whether the row passes the policy) and ``policy_version`` to a metrics table."""
    return metrics.withColumns(
        {"kept": policy.violations == 0, "policy_version": F.lit(policy.version)}
    )


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = JUNK_POLICY
) -> DataFrame:
    """For each rule, compute what the policy would keep with only that rule toggled: off if ``enforced``, else on.

    ``failing`` counts the documents that fail the rule, and ``decided`` those whose outcome would change.
    ``implied_bits`` is the bitmask of rules that every failing document fails, which reveals redundant rules; it is
    null if no document fails.
    """
    pattern_counts = metrics.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    by_rule = pattern_counts.select(
        "*", F.posexplode(F.lit(list(RULES))).alias("bit", "rule")
    )
    rule_bit = F.expr("shiftleft(1L, bit)")
    policy_mask = rule_mask(policy.rules)
    fails_rule = rule_bit.bitwiseAND(F.col("failure_bits")) != 0
    kept_if_toggled = (
        rule_bit.bitwiseXOR(policy_mask).bitwiseAND(F.col("failure_bits")) == 0
    )

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return by_rule.groupBy(
        "rule", "bit", (rule_bit.bitwiseAND(policy_mask) != 0).alias("enforced")
    ).agg(
        sum_if("documents", fails_rule).alias("failing"),
        sum_if("documents", kept_if_toggled != (policy.violations == 0)).alias(
            "decided"
        ),
        sum_if("documents", kept_if_toggled).alias("documents_if_switched"),
        sum_if("words", kept_if_toggled).alias("words_if_switched"),
        F.bit_and(F.when(fails_rule, F.col("failure_bits"))).alias("implied_bits"),
    )


def _compute_text_metrics(texts: PackedStrings) -> pa.Array:
    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))

    tokens = words(texts)
    is_letter = (
        tokens.strings.within("a", "z")
        | tokens.strings.within("A", "Z")
        | (tokens.strings.data >= 0x80)
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return to_struct_array(
        n_words=np.diff(tokens.bounds),
        word_chars=np.diff(tokens.strings.offsets[tokens.bounds])
        - count_bytes(texts.within("\x80", "\xbf")),
        n_symbols=count_bytes(texts.among(SYMBOLS)),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=segment_sums(_repeated_trigram_mask(tokens), tokens.bounds),
        n_lines=n_lines,
        n_lettered_words=segment_sums(
            segment_sums(is_letter, tokens.strings.offsets, bool), tokens.bounds
        ),
        n_capitals=count_bytes(texts.within("A", "Z")),
        n_digits=count_bytes(texts.within("0", "9")),
        n_sentence_marks=count_bytes(texts.among(".!?")),
    )


def _count_lines(texts: PackedStrings) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = texts.runs(~texts.among("\n"))
    has_word = segment_sums(~is_space(lines.strings), lines.strings.offsets, bool)
    text_indices = lines.owners[has_word]
    line_codes = lines.strings.numbered()[0][has_word]
    deduped_text_indices, _ = distinct_pairs(text_indices, line_codes)
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        deduped_text_indices, minlength=len(texts)
    )


def _repeated_trigram_mask(tokens: Tokens) -> np.ndarray:
    """Flag words in a trigram that repeats within its text. Unique n-gram prefixes are pruned at each step."""
    word_codes = tokens.strings.numbered()[0]
    text_indices = tokens.owners
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_codes = text_indices[starts]
    for offset in range(3):
        ngram_codes = numbered(ngram_codes << 32 | word_codes[starts + offset])[0]
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_repeated]
        ngram_codes = ngram_codes[is_repeated]
    mask = np.zeros(len(word_codes), bool)
    mask[starts[:, None] + np.arange(3)] = True
    return mask
