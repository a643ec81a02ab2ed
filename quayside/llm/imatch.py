"""I-Match fingerprints with lexicon randomisation (Chowdhury et al. 2002; Kołcz, Chowdhury and Alspector 2004).

Very common terms carry no signal, and very rare ones are mostly typos and serial numbers. Each text is therefore
reduced to its distinct terms with mid-range inverse document frequency (IDF), which are sorted and hashed. A single
changed term would change that hash, so signatures are also computed over random subsets of the lexicon: an edit leaves
the signature unchanged for every subset that excludes the edited terms.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.folders import materialize
from quayside.llm.arrays import (
    PackedStrings,
    distinct_pairs,
    hash_sequences,
    to_list_array,
    hash_integers,
    lengths_to_offsets,
    offsets_to_segment_ids,
)
from quayside.llm.rows import pack_columns, unpack_columns
from quayside.llm.tasks import map_text_batches, make_text_udf
from quayside.llm.words import terms
from quayside.operators.joins import join_lookup

# IDF is ln(total documents / documents containing the term). This range keeps terms in 1/10 to 1/8,100 of documents.
IDF_BAND = (2.3, 9.0)

# Fraction of the lexicon in each subset. Large subsets distinguish short texts; small ones tolerate edits to long texts.
SUBSET_FRACTIONS = (
    1.0,
    *[2 / 3] * 3,
    *[1 / 4] * 4,
    *[1 / 16] * 8,
    *[1 / 64] * 8,
    *[1 / 256] * 4,
    *[1 / 1024] * 4,
)

# Lexicons of up to this many terms (8 bytes each) are broadcast. Larger ones use a join, with the same result.
MAX_BROADCAST_TERMS = 4_000_000


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> DataFrame:
    """Return the hashed terms whose IDF falls within ``idf_band``, as ``(term, n_documents)``.

    All rows are counted, including duplicates and rows without text. The lexicon size is bounded regardless of corpus
    size: it has at most ``exp(idf_band[1])`` times as many terms as the average document.
    """
    batch_counts = map_text_batches(
        docs, _document_frequencies, "term long, n_documents long"
    )
    frequencies = batch_counts.groupBy("term").agg(
        F.sum("n_documents").alias("n_documents")
    )
    return materialize(
        frequencies.filter(
            F.log(docs.count() / F.col("n_documents")).between(*idf_band)
        )
    )


def with_signatures(
    docs: DataFrame,
    lexicon: DataFrame,
    columns: dict[str, str] | None = None,
    *,
    fractions: Sequence[float] = SUBSET_FRACTIONS,
    seed: int = 0,
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add a ``signatures`` column with one hash per subset; ``columns`` optionally maps output names to text columns.

    A subset containing none of a text's terms yields 0. A text with no lexicon terms falls back to hashing all of its
    terms, so that such texts do not all collide; null and empty texts yield all zeros. Identical texts have identical
    signatures, and no rows are dropped.
    """
    columns = columns or {"signatures": "text"}
    if lexicon.count() > broadcast_terms:
        for output_col, text_col in columns.items():
            docs = _compute_signatures_by_join(
                docs, lexicon, output_col, text_col, fractions, seed
            )
        return docs
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(
        np.sort(lexicon.select("term").toArrow()["term"].to_numpy())
    )

    def compute_batch_signatures(texts: PackedStrings) -> pa.Array:
        text_ids, codes, vocabulary = _distinct_terms(texts)
        in_lexicon = (
            lexicon_bc.value.searchsorted(vocabulary, "right")
            > lexicon_bc.value.searchsorted(vocabulary)
        )[codes]
        mask = (
            in_lexicon
            | (np.bincount(text_ids[in_lexicon], minlength=len(texts)) == 0)[text_ids]
        )
        return _compute_signatures(
            len(texts), text_ids[mask], codes[mask], vocabulary, fractions, seed
        )

    signatures_udf = make_text_udf(
        docs.sparkSession, compute_batch_signatures, "array<long>"
    )
    return docs.withColumns(
        {
            output_col: signatures_udf(text_col)
            for output_col, text_col in columns.items()
        }
    )


def fingerprint(signatures: Column | str) -> Column:
    """Format signatures as a single hyphen-separated hex string."""
    return F.array_join(
        F.transform(signatures, lambda signature: F.hex(signature)), "-"
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures, ignoring subsets empty for both texts. Equal fingerprints score 1."""
    matches = F.zip_with(left, right, lambda x, y: F.when(x.bitwiseOR(y) != 0, x == y))
    comparisons = F.array_compact(matches)
    return F.coalesce(
        F.try_divide(F.size(F.array_remove(comparisons, False)), F.size(comparisons)),
        F.lit(1.0),
    )


def _distinct_terms(texts: PackedStrings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms, sorted by hash, as (text indices, vocabulary indices, vocabulary)."""
    tokens = terms(texts)
    codes, unique_terms = tokens.strings.numbered()
    vocabulary, vocab_indices = np.unique(
        hash_sequences(unique_terms.data, unique_terms.offsets), return_inverse=True
    )
    return *distinct_pairs(tokens.owners, vocab_indices[codes]), vocabulary


def _document_frequencies(texts: PackedStrings) -> pa.RecordBatch:
    _, codes, vocabulary = _distinct_terms(texts)
    return pa.record_batch({"term": vocabulary, "n_documents": np.bincount(codes)})


def _compute_signatures(
    n_texts: int,
    text_ids: np.ndarray,
    codes: np.ndarray,
    vocabulary: np.ndarray,
    fractions: Sequence[float],
    seed: int,
) -> pa.Array:
    """Hash each text's sorted terms within each subset. Subset membership is determined by a seeded hash of the term."""
    signatures = np.zeros((n_texts, len(fractions)), np.int64)
    salts = hash_integers(
        hash_integers(np.full(len(fractions), seed))
        + np.arange(len(fractions), dtype=np.uint64)
    )
    for subset, (fraction, salt) in enumerate(zip(fractions, salts)):
        is_member = (
            hash_integers(vocabulary.view(np.uint64) ^ salt) >> 32 < fraction * 2**32
        )
        member_indices = np.flatnonzero(is_member[codes])
        offsets = np.searchsorted(text_ids[member_indices], np.arange(n_texts + 1))
        signatures[:, subset] = hash_sequences(
            vocabulary[codes[member_indices]], offsets
        )
    return to_list_array(signatures.ravel(), np.arange(n_texts + 1) * len(fractions))


def _compute_signatures_by_join(
    docs: DataFrame,
    lexicon: DataFrame,
    output_col: str,
    text_col: str,
    fractions: Sequence[float],
    seed: int,
) -> DataFrame:
    """Compute signatures once per distinct text by joining to the lexicon. Each group holds only one text's terms."""

    def extract_terms(texts: PackedStrings) -> pa.Array:
        text_ids, codes, vocabulary = _distinct_terms(texts)
        return to_list_array(
            vocabulary[codes], np.searchsorted(text_ids, np.arange(len(texts) + 1))
        )

    terms_udf = make_text_udf(docs.sparkSession, extract_terms, "array<long>")

    @F.arrow_udf("array<long>")
    def signatures_udf(term_lists: pa.Array) -> pa.Array:
        text_ids = offsets_to_segment_ids(
            lengths_to_offsets(term_lists.value_lengths().to_numpy())
        )
        return _compute_signatures(
            len(term_lists),
            text_ids,
            np.arange(len(text_ids)),
            term_lists.flatten().to_numpy(),
            fractions,
            seed,
        )

    digest = F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256))
    distinct_texts = docs.select(
        digest.alias("digest"), F.col(text_col).alias("text")
    ).dropDuplicates(["digest"])
    exploded_terms = distinct_texts.select(
        "digest", F.explode_outer(terms_udf("text")).alias("term")
    )
    joined_terms = join_lookup(
        exploded_terms, lexicon.select("term", F.col("term").alias("known")), "term"
    )
    selected_terms = F.when(F.count("known") > 0, F.collect_list("known")).otherwise(
        F.collect_list("term")
    )
    terms_by_digest = joined_terms.groupBy("digest").agg(
        F.sort_array(selected_terms).alias("terms")
    )
    signatures = materialize(
        terms_by_digest.select("digest", signatures_udf("terms").alias(output_col))
    )
    return unpack_columns(
        join_lookup(pack_columns(docs, digest=digest), signatures, "digest"), output_col
    )
