"""Tests for the clause grammar and toxicity model. The insults and threats are synthetic test data."""

import random

import numpy as np
import pytest

from quayside.llm import clause_grammar, toxicity
from quayside.llm.clause_grammar import Symbol, Transducer
from quayside.llm.queries import is_held_out, read_table, toxicity_scores
from quayside.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    strings,
    with_conflicting_columns,
)
from tests.support import get_data_folder, collect_sorted_rows

TOXIC_TEXTS = [
    "You are an idiot.",
    "What a stupid moron!",
    "I will kill you",
    "That is not funny, you idiot",
    "She said nothing. You are scum.",
    "Eres un IMBÉCIL",
]
NON_TOXIC_TEXTS = [
    "You are not an idiot.",
    "He called her an idiot.",
    "The word “idiot” comes from Greek.",
    "You can kill the process from your terminal.",
    "I would never hurt you.",
    "Will you take out the trash?",
]


def scores(model, texts):
    return model.score(strings(texts)).field("toxicity").to_pylist()


def test_composed_transducer_matches_sequential_cascade():
    symbols = np.array(random.Random(0).choices(range(Symbol.ABUSE), k=5000))
    cascade_output, cascade_weights = symbols, 1
    for start, arc in clause_grammar.CASCADE:
        cascade_output, weight = Transducer.explore(start, arc).run(cascade_output)
        cascade_weights = cascade_weights * weight
    grammar = clause_grammar.compile_grammar()
    output, weight = grammar.run(symbols)
    assert output.tolist() == cascade_output.tolist() and weight == pytest.approx(
        cascade_weights
    )
    assert not grammar.next_state[:, Symbol.STOP].any()


def test_scores_depend_on_clause_context():
    model = ToxicityModel.untrained()
    flagged = [
        text
        for text, score in zip(
            TOXIC_TEXTS + NON_TOXIC_TEXTS, scores(model, TOXIC_TEXTS + NON_TOXIC_TEXTS)
        )
        if score >= 0.5
    ]
    assert flagged == TOXIC_TEXTS
    targeted_score, untargeted_score, _, score_after_other_text = scores(
        model, ["idiot you", "idiot", 'he said "not', "idiot"]
    )
    assert targeted_score > untargeted_score == score_after_other_text


def test_fit_learns_new_insults_and_downweights_benign_words(spark):
    rows = [
        (
            doc_id,
            f"{generate_prose(doc_id, 60)} {'grobble snark. grobble' if doc_id % 5 == 0 else 'pond scum'}",
        )
        for doc_id in range(100)
    ]
    label_rows = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)),
        (0, 1),
        (1, None),
        (None, 1),
        (777, 1),
    ]
    labels = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    model = ToxicityModel.fit(
        with_conflicting_columns(documents(spark, [*rows, (3, None)])), labels
    )
    unseen_texts = [
        f"{generate_prose(500, 60)} {suffix}"
        for suffix in ("grobble. snark. grobble", "not grobble", "scum. scum. scum")
    ]
    assert [score >= 0.5 for score in scores(model, unseen_texts)] == [
        True,
        False,
        False,
    ]


def test_keeps_clean_texts_when_most_labels_are_toxic(spark):
    docs = documents(spark, [(doc_id, f"{doc_id} is a number") for doc_id in range(10)])
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id > 0)) for doc_id in range(10)], "doc_id long, toxic int"
    )
    assert toxicity.drop_toxic(docs, ToxicityModel.fit(docs, labels)).count() == 10


def test_handles_edge_cases_and_empty_input(spark):
    empty_df = documents(spark, [])
    model = ToxicityModel.fit(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert toxicity.with_toxicity(empty_df, model).collect() == []

    long_toxic_text = generate_prose(0, 100_000) + " You idiot." * 2000
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 100_000)]),
        (4, "one"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, (50, long_toxic_text), (51, TOXIC_TEXTS[0])])
    )
    scored_rows = collect_sorted_rows(
        toxicity.with_toxicity(docs, model), "toxic_clauses", "toxicity"
    )
    assert [n_clauses for n_clauses, _ in scored_rows] == [0] * len(clean_rows) + [
        1,
        2000,
    ]
    assert all(0 <= score <= 1 for _, score in scored_rows)
    assert collect_sorted_rows(toxicity.drop_toxic(docs, model)) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, clean_rows))
    )


def test_classifies_held_out_documents_accurately(spark):
    folder = get_data_folder("sf0.1")
    held_out_df = (
        toxicity_scores(spark, folder)
        .filter("held_out")
        .join(read_table(spark, folder, "labels"), "doc_id")
    )
    positive_rates = dict(
        collect_sorted_rows(held_out_df.groupBy("toxic").avg("predicted"))
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    folder = get_data_folder("sf0.001")
    read_table(spark, folder, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = read_table(spark, folder, "labels")
    flipped_labels = labels.withColumn(
        "toxic", labels.toxic.bitwiseXOR(is_held_out().cast("int"))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_rows(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(toxicity_scores(spark, folder))
