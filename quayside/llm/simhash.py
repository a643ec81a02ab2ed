"""Near-duplicate detection with SimHash (Charikar 2002): cluster documents by fingerprint Hamming distance."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.folders import materialize
from quayside.llm.arrays import PackedStrings, concat_ranges
from quayside.llm.popcount_grid import GridConfig, cluster_fingerprints
from quayside.llm.rows import pack_columns, unpack_columns
from quayside.llm.tasks import make_text_udf
from quayside.llm.words import words
from quayside.operators.joins import join_lookup
from quayside.operators.skew import SALTS_PER_PARTITION

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit ``fingerprint`` column. Each bit is set if it is set in over half of the text's shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A shingle is ``shingle_words`` consecutive words
    (or all words of a shorter text), joined by spaces and hashed with XXH64. Repeated shingles count every time. A text
    with no words has fingerprint 0.
    """
    fingerprint_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: _compute_fingerprints(texts, shingle_words),
        "long",
    )
    return docs.withColumn("fingerprint", fingerprint_udf("text"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    grid_config: GridConfig = GridConfig(),
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` per row, where ``component_id`` is the smallest id in its group.

    Groups are connected components of fingerprints that differ in at most ``max_distance`` bits, so all texts with no
    words fall in one group. Fingerprints are deduplicated before clustering.
    """
    fingerprinted = _materialize_with_salt(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop("text")
    )
    fingerprints = materialize(_min_per_key(fingerprinted, "fingerprint", "doc_id"))
    components = cluster_fingerprints(
        fingerprints.select("fingerprint"), max_distance, grid_config
    )
    clustered = _materialize_with_salt(
        fingerprints.select("fingerprint", F.col("doc_id").alias("leader")).join(
            components, "fingerprint"
        )
    )
    with_leaders = _salted_join(
        clustered.drop("leader"),
        _min_per_key(clustered, "component", "leader"),
        "component",
    )
    groups = fingerprints.join(with_leaders, "fingerprint", "left").selectExpr(
        "fingerprint", "slices", "nvl(leader, doc_id) AS component_id"
    )
    return _salted_join(fingerprinted, groups, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows that share an id are treated as one document and deduplicated to one row. Rows with a null id cannot be ranked
    and are all kept. Only ids with rows to drop are joined back to the texts, which avoids shuffling the texts as long
    as the measured size of that lookup is small.
    """
    groups = near_duplicate_groups(
        docs.filter(F.isnotnull("doc_id")), shingle_words, max_distance
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.expr("any(doc_id = component_id) AS leads"), F.count("*").alias("n_rows")
    )
    duplicate_ids = materialize(id_stats.filter("NOT leads OR n_rows > 1"))
    packed = pack_columns(docs, doc_id=F.col("doc_id"))
    deduped = join_lookup(packed, duplicate_ids.select("doc_id"), "doc_id", "left_anti")
    repeated_leaders = duplicate_ids.filter("leads").select("doc_id")
    if not repeated_leaders.isEmpty():
        deduped = deduped.unionByName(
            join_lookup(packed, repeated_leaders, "doc_id", "left_semi").dropDuplicates(
                ["doc_id"]
            )
        )
    return unpack_columns(deduped)


def _materialize_with_salt(df: DataFrame) -> DataFrame:
    """Materialize with a ``slice`` salt derived from the partition id, so hot keys stay spread out as in the input."""
    n_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return materialize(df.withColumn("slice", F.spark_partition_id() % n_salts))


def _min_per_key(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return each key's minimum ``value_col`` and its salts as ``slices``. Each task shuffles one row per key."""
    return df.groupBy(key_col).agg(
        F.min(value_col).alias(value_col), F.collect_set("slice").alias("slices")
    )


def _salted_join(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Join on key and salt to avoid skew, replicating each lookup row only to the salts that its key occurs with."""
    return df.join(
        lookup.withColumn("slice", F.explode("slices")), [join_key, "slice"]
    ).drop("slice", "slices")


def _compute_fingerprints(texts: PackedStrings, shingle_words: int) -> pa.Array:
    tokens = words(
        PackedStrings(
            texts.data + 32 * texts.within("A", "Z").view(np.uint8), texts.offsets
        )
    )
    joined = np.insert(
        tokens.strings.data, tokens.strings.offsets[1:], ord(" ")
    ).tobytes()
    word_starts = tokens.strings.offsets + np.arange(len(tokens.strings) + 1)
    n_words = np.diff(tokens.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_words = concat_ranges(tokens.bounds[:-1], n_shingles)
    ends = (
        word_starts[
            first_words + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
        ]
        - 1
    )
    shingles = (
        joined[start:end]
        for start, end in zip(memoryview(word_starts[first_words]), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        "<u8",
        len(first_words),
    )

    # Deriving bit counts from a per-text histogram of byte values takes 8 passes over the hashes instead of 64.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), n_shingles)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )
