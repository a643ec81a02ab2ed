"""Build tokenized training data from raw documents: filter, deduplicate, mix and encode.

Each stage consumes the previous stage's output, and all but the last preserve the schema. Each output is checkpointed
as Parquet in the cluster's shared directory, so losing an executor never recomputes more than one stage.

Null and empty texts pass the toxicity filter, count as duplicates of each other, and contribute no words to the mix.
Duplicate rows are removed in the second stage. Extra columns are passed through, and empty input gives empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.folders import delete_materialized, materialize_step
from quayside.llm.piece_model import PieceModel
from quayside.llm.queries import plan_mix, read_table, train_toxicity, with_round_trip
from quayside.llm.repeats import remove_repeats
from quayside.llm.simhash import drop_near_duplicates
from quayside.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the clause grammar to the labels in ``sf_dir`` and drop documents with a toxicity score of 0.5 or more."""
    return drop_toxic(docs, train_toxicity(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in an earlier document, drop documents left blank, and recompute ``n_chars``."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero, one or two times to meet the word budget of its source."""
    return plan_mix(docs).whole_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and flag whether they decode to the original."""
    return with_round_trip(docs, PieceModel.load()).drop("text")


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("source_mixing", mixed_to_weights),
    ("sentencepiece_encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also contain ``labels``.

    Once a stage's output is written, its intermediate tables and the previous stage's output are deleted, so the shared
    directory never holds the output of more than two stages.
    """
    docs = raw_docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
        if previous_docs is not raw_docs:
            delete_materialized(previous_docs)
    return docs
