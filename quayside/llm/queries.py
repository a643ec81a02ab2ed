"""Jobs that run the operators on a folder of tables with production settings.

The folder must contain ``documents.parquet``. Some jobs also use ``labels.parquet`` or ``pages.parquet``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.folders import scratch_folder
from quayside.llm import (
    imatch,
    mixing,
    piece_codec,
    quality,
    repeats,
    sharding,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from quayside.llm.piece_model import PieceModel
from quayside.operators.joins import join_dimension
from quayside.session import apply_job_settings

# Weights are assigned to sources round-robin. The total budget is 1.5x the corpus, capped at two epochs per source.
WEIGHT_CYCLE = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Apply the job settings and read a corpus table from Parquet."""
    apply_job_settings(spark)
    return spark.read.parquet(f"{source}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity(spark: SparkSession, source: str) -> toxicity.ToxicityModel:
    """Fit the toxicity model on the training split."""
    train_labels = read_table(spark, source, "labels").filter(~is_held_out())
    return toxicity.ToxicityModel.fit(
        read_table(spark, source, "documents"), train_labels
    )


def plan_mix(docs: DataFrame) -> mixing.MixPlan:
    """Build a source mixing plan with the default weights, budget and epoch limit."""
    sizes = mixing.compute_document_sizes(docs)
    weights = mixing.assign_cyclic_weights(sizes, WEIGHT_CYCLE)
    return mixing.allocate_blocks(
        sizes,
        mixing.compute_source_targets(
            sizes, weights, budget=MIX_BUDGET, max_epochs=MAX_EPOCHS
        ),
    )


def document_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's I-Match fingerprint, using a lexicon built from the corpus."""
    docs = read_table(spark, source, "documents")
    signatures = imatch.with_signatures(docs, imatch.build_lexicon(docs))
    return signatures.select(
        "doc_id", imatch.fingerprint("signatures").alias("fingerprint"), "signatures"
    )


def archived_pages(
    spark: SparkSession, source: str, *, folder: str | None = None
) -> DataFrame:
    """Write all pages to dictionary-compressed WARC files, then read back the record metadata."""
    folder = folder or scratch_folder(spark)
    warc.write_archives(
        read_table(spark, source, "pages"), folder, datetime.now(timezone.utc)
    )
    records = warc.read_archives(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(
    spark: SparkSession, source: str, *, ledger: str | None = None
) -> DataFrame:
    """Write each document's quality metrics and rule failures, and report whether it passes ``JUNK_POLICY``."""
    evaluated = quality.apply_policy(
        quality.write_quality_metrics(read_table(spark, source, "documents"), ledger)
    )
    base_failed = (quality.BASE_POLICY.violations != 0).alias("base_failed")
    base_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        *base_columns, base_failed, "kept", "failure_bits", "policy_version"
    )


def quality_ablations(
    spark: SparkSession, source: str, *, ledger: str | None = None
) -> DataFrame:
    """Compute per-rule ablations of ``JUNK_POLICY``, reusing the metrics stored at ``ledger`` if given."""
    metrics = (
        spark.read.parquet(ledger)
        if ledger
        else quality.write_quality_metrics(read_table(spark, source, "documents"))
    )
    return quality.compute_rule_ablations(metrics).orderBy("bit")


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Mix the sources to their target weights and report the number of words used from each document."""
    return plan_mix(read_table(spark, source, "documents")).usage().drop("document")


def document_token_counts(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Count each document's tokens with a SentencePiece model."""
    counts = token_counts.with_token_counts(
        read_table(spark, source, "documents"), PieceModel.load(model)
    )
    return counts.select("doc_id", *token_counts.COUNT_COLUMN_TYPES)


def document_shards(
    spark: SparkSession, source: str, *, folder: str | None = None
) -> DataFrame:
    """Write all documents to size-limited shards using extendible hashing, then read back the shard assignments."""
    folder = folder or scratch_folder(spark)
    docs = read_table(spark, source, "documents")
    directory = sharding.write_shards(docs, folder)
    # An empty corpus writes no files to infer the schema from.
    schema = StructType(
        [*docs.select("doc_id", "text").schema, directory.schema["shard"]]
    )
    sharded_docs = spark.read.schema(schema).parquet(f"{folder}/shards")
    doc_sizes = sharded_docs.select(
        "doc_id", sharding.text_bytes().alias("n_bytes"), "shard"
    )
    return join_dimension(doc_sizes, directory, "shard").select(
        "doc_id", "n_bytes", *sharding.DIRECTORY_COLUMNS
    )


def encoded_documents(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether decoding them restores its text."""
    encoded = with_round_trip(
        read_table(spark, source, "documents"), PieceModel.load(model)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def with_round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip`` (whether the ids decode to the original text)."""
    decoded = piece_codec.decode(
        piece_codec.encode(docs, model), model, into="round_trip"
    )
    matches_original = F.col("round_trip") == F.coalesce("text", F.lit(""))
    return decoded.withColumns(
        {"round_trip": matches_original, "n_tokens": F.size("token_ids").cast("long")}
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Report how much of each document is removed as a duplicate of an earlier one, and a digest of what remains."""
    return repeats.find_repeats(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(removed) AS LONG) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, source, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity and flag the holdout split. ``held_out`` is null when ``doc_id`` is null."""
    scored = toxicity.with_toxicity(
        read_table(spark, source, "documents"), train_toxicity(spark, source)
    )
    predicted = (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
        "toxic_clauses",
    )


JOBS = (
    document_fingerprints,
    archived_pages,
    quality_verdicts,
    quality_ablations,
    source_mix,
    document_token_counts,
    document_shards,
    encoded_documents,
    repeated_passages,
    near_duplicates,
    toxicity_scores,
)
