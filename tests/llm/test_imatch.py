"""Tests for I-Match fingerprints."""

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from quayside.llm import imatch
from quayside.llm.queries import document_fingerprints
from quayside.llm.words import terms
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    strings,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows

TEXTS = [generate_prose(seed, 150) for seed in range(60)]
DOCUMENT_FREQUENCIES = Counter(
    term for text in TEXTS for term in set(re.findall(r"\w+", text))
)
IDF_RANGE = (1.5, 3.5)
TERMS_IN_IDF_RANGE = sorted(
    term
    for term, count in DOCUMENT_FREQUENCIES.items()
    if IDF_RANGE[0] <= math.log(len(TEXTS) / count) <= IDF_RANGE[1]
)


def test_terms_are_lowercase_alphanumeric_tokens():
    result = terms(strings(["Don’t SAY «Été», 2x\xa0no", None, "end"]), '",')
    decoded_terms = [term.decode() for term in result.strings.to_arrow().to_pylist()]
    assert decoded_terms == ["don", "t", "say", '"', "été", '"', ",", "2x", "no", "end"]
    assert result.bounds.tolist() == [0, 9, 9, 10]


def test_fingerprint_uses_only_distinct_terms_in_idf_range(spark):
    lexicon = imatch.build_lexicon(documents(spark, enumerate(TEXTS)), IDF_RANGE)
    assert collect_sorted_rows(lexicon, "n_documents") == sorted(
        (DOCUMENT_FREQUENCIES[term],) for term in TERMS_IN_IDF_RANGE
    )

    lexicon_terms = TERMS_IN_IDF_RANGE[:30]
    common_term = DOCUMENT_FREQUENCIES.most_common(1)[0][0]
    variants = [
        " ".join(lexicon_terms),
        ", ".join(
            [*reversed(lexicon_terms), *lexicon_terms, common_term, "unheard"]
        ).upper(),
        " ".join(lexicon_terms[1:]),
    ]
    signature_rows = collect_sorted_rows(
        imatch.with_signatures(documents(spark, enumerate(variants)), lexicon),
        "doc_id",
        "signatures",
    )
    original, reworded, shortened = (signatures for _, signatures in signature_rows)
    assert reworded == original
    assert shortened[0] != original[0]
    assert sum(left == right != 0 for left, right in zip(shortened, original)) >= 5


def test_similarity_decreases_with_edit_size(spark):
    lexicon = imatch.build_lexicon(documents(spark, enumerate(TEXTS)))
    adjacent_texts = list(zip(TEXTS, TEXTS[1:]))
    pairs = [
        (edit_size, text, text[: len(text) - edit_size] + other[:edit_size])
        for edit_size in (0, 30, 300)
        for text, other in adjacent_texts
    ]
    pairs += [(1000, text, other) for text, other in adjacent_texts]
    signatures_df = imatch.with_signatures(
        documents(spark, pairs), lexicon, {"one": "text", "other": "source"}
    )
    means = [
        mean
        for _, mean in collect_sorted_rows(
            signatures_df.groupBy("doc_id").agg(
                F.avg(imatch.signature_similarity("one", "other"))
            )
        )
    ]
    assert means[0] == 1 and means[1] > 0.6 and 0.1 < means[2] < 0.5 and means[3] < 0.02


def test_broadcast_and_join_signatures_match_on_edge_cases(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *TEXTS, generate_prose(1, 100_000)]),
        (None, TEXTS[0]),
        (4, "one"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    lexicon = imatch.build_lexicon(docs, IDF_RANGE)
    broadcast_df = imatch.with_signatures(docs, lexicon)
    joined_df = imatch.with_signatures(docs, lexicon, broadcast_terms=0)
    signature_rows = collect_sorted_rows(broadcast_df, "doc_id", "signatures", "term")
    assert signature_rows == collect_sorted_rows(
        joined_df, "doc_id", "signatures", "term"
    ) and len(signature_rows) == len(rows)
    assert [any(signatures) for _, signatures, _ in signature_rows[:6]] == [
        False
    ] * 4 + [True] * 2
    assert collect_sorted_rows(
        broadcast_df.select(
            imatch.signature_similarity("signatures", "signatures")
        ).distinct()
    ) == [(1.0,)]


def test_empty_input_produces_no_fingerprints(spark):
    docs = documents(spark, [])
    assert imatch.with_signatures(docs, imatch.build_lexicon(docs)).collect() == []


def test_document_fingerprints_are_mostly_unique(spark):
    fingerprints = collect_sorted_rows(
        document_fingerprints(spark, get_data_folder("sf0.001")), "fingerprint"
    )
    assert 0.8 * len(fingerprints) < len(set(fingerprints)) < len(fingerprints)
