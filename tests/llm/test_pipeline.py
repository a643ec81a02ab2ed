"""End-to-end tests for the corpus pipeline stages. The toxic text is synthetic test data."""

import posixpath
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from quayside import folders
from quayside.folders import materialize
from quayside.llm.piece_codec import decode
from quayside.llm.piece_model import PieceModel
from quayside.llm.tasks import initialize_workers
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

PASSAGE = generate_prose(999, 60)


def write_corpus(spark, folder, rows):
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return spark.read.parquet(f"{folder}/documents.parquet")


def test_each_stage_applies_and_preserves_clean_documents(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_prose(doc_id, 800), "abc"[min(doc_id // 4, 2)])
        for doc_id in range(30)
    ]
    injected_rows = [
        (100, "You idiot. I will hurt you. " * 5, "a"),
        (101, clean_rows[1][1], "b"),
        (102, clean_rows[2][1].replace(" ", "  ") + " more", "b"),
        (103, f"{generate_prose(103, 200)}[{PASSAGE}]", "a"),
        (104, f"{generate_prose(104, 200)}({PASSAGE})", None),
        (105, generate_prose(105, 30_000), "c"),
        clean_rows[0],
    ]
    edge_case_rows = [(200 + i, text, "a") for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = write_corpus(spark, tmp_path, [*clean_rows, *injected_rows, *edge_case_rows])

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    original, non_toxic, deduplicated, trimmed, mixed = (
        Counter(collect_sorted_rows(result, "doc_id", "text"))
        for result in results[:-1]
    )

    assert [doc_id for doc_id, _ in original - non_toxic] == [100]
    assert [doc_id for doc_id, _ in non_toxic - deduplicated] == [
        0,
        101,
        102,
        201,
        202,
        203,
    ]
    assert list(trimmed - deduplicated) == [
        (104, f"{generate_prose(104, 200)}()")
    ] and len(trimmed) == len(deduplicated)
    assert results[3].filter("n_chars != length(text)").isEmpty()
    assert set(mixed) < set(trimmed) and set(mixed.values()) == {1, 2}
    assert (
        Counter(
            collect_sorted_rows(
                decode(results[-1], PieceModel.load()), "doc_id", "decoded"
            )
        )
        == mixed
    )


def test_pipeline_handles_empty_corpus_and_cleans_up_intermediate_output(
    spark, tmp_path
):
    write_corpus(spark, tmp_path, [])
    initialize_workers(spark)
    scratch_root = posixpath.dirname(folders.scratch_folder(spark))
    entries_before = set(folders.list_entry_names(spark, scratch_root))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "token_ids" in result.columns and result.collect() == []
    assert len(set(folders.list_entry_names(spark, scratch_root)) - entries_before) == 1
    assert (tmp_path / "documents.parquet").exists()
