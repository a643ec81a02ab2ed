"""Shard documents by extendible hashing (Fagin et al. 1979), using only DataFrame operations.

A document belongs to the bucket whose prefix matches the hash of its id. All documents start in one bucket with an
empty prefix, and a bucket that exceeds the byte limit splits on the next bit. As a corpus grows, only the shards that
overflow change, and any document can be located from its id and the directory alone.

A bucket's id is a leading 1 bit followed by its prefix, so bucket ``n`` splits into ``2n`` and ``2n + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.folders import materialize
from quayside.llm.rows import pack_columns, unpack_columns
from quayside.operators.columns import union_all
from quayside.operators.joins import DIMENSION_BYTES, join_lookup, join_dimension
from quayside.operators.sizes import scanned_bytes

SHARD_BYTES = 32 * 1024 * 1024
HASH_BITS = 60

# Number of split levels resolved in each pass over the document sizes.
BITS_PER_PASS = 12

DIRECTORY_COLUMNS = ("shard", "local_depth", "prefix", "shard_bytes", "oversized")


def text_bytes() -> Column:
    """Return the size of a document's text in UTF-8 bytes, or 0 if it is null."""
    return F.zeroifnull(F.octet_length("text")).cast("long")


def build_shard_directory(
    docs: DataFrame,
    max_shard_bytes: int = SHARD_BYTES,
    *,
    bits_per_pass: int = BITS_PER_PASS,
) -> DataFrame:
    """Split buckets until each holds at most ``max_shard_bytes``, and return their ``DIRECTORY_COLUMNS``.

    The prefixes cover every hash exactly once, so some buckets may be empty, and an empty table has one bucket. Rows
    with the same id, including null, cannot be separated: if they or a single text exceed the limit, they get their own
    bucket, which is marked as ``oversized``.
    """
    pending = materialize(
        docs.select(
            _max_depth_bucket_id().alias("address"), text_bytes().alias("bytes")
        )
    )
    leaf_buckets = []
    for min_depth in range(0, HASH_BITS, bits_per_pass):
        max_depth = min(min_depth + bits_per_pass, HASH_BITS)
        buckets = materialize(
            _compute_prefix_sizes(pending, min_depth, max_depth, max_shard_bytes)
        )
        parents = buckets.filter(f"splits AND depth < {max_depth}")
        children = parents.selectExpr(
            "explode(array(2 * shard, 2 * shard + 1)) AS shard"
        )
        candidates = (
            children
            if min_depth
            else children.union(docs.sparkSession.range(1, 2, numPartitions=1))
        )
        leaf_buckets.append(
            candidates.join(buckets, "shard", "left").filter("splits IS NOT TRUE")
        )
        unresolved = buckets.filter(f"splits AND depth = {max_depth}").select("shard")
        if unresolved.isEmpty():
            break
        assigned = pending.withColumn(
            "shard", _bucket_at_depth(F.col("address"), max_depth)
        )
        pending = materialize(
            join_lookup(assigned, unresolved, "shard", "left_semi").drop("shard")
        )
    directory = union_all(leaf_buckets).selectExpr(
        "shard",
        "length(bin(shard)) - 1 AS local_depth",
        "substring(bin(shard), 2) AS prefix",
        "coalesce(bytes, 0) AS shard_bytes",
        f"coalesce(bytes, 0) > {max_shard_bytes} AS oversized",
    )
    return materialize(directory)


def assign_shards(docs: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each row's ``DIRECTORY_COLUMNS`` by looking up its hash prefix at every depth in the directory."""
    depths = [
        row.local_depth for row in directory.select("local_depth").distinct().collect()
    ]
    candidates = F.explode(
        F.array(*(_bucket_at_depth(F.col("address"), depth) for depth in depths))
    )
    packed = pack_columns(docs, address=_max_depth_bucket_id())
    if scanned_bytes(directory) <= DIMENSION_BYTES:
        assigned = join_dimension(
            packed.withColumn("shard", candidates), directory, "shard", "inner"
        )
        return unpack_columns(assigned, *DIRECTORY_COLUMNS)
    # The directory is too large to broadcast, so shuffle only the addresses, not the full rows, once per depth.
    addresses = packed.select("address").distinct().withColumn("shard", candidates)
    return unpack_columns(
        join_lookup(packed, addresses.join(directory, "shard"), "address"),
        *DIRECTORY_COLUMNS,
    )


def write_shards(
    docs: DataFrame, folder: str, max_shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Write one Parquet file per bucket to ``folder/shards``, which must not exist, then write ``folder/directory``."""
    directory = build_shard_directory(docs, max_shard_bytes)
    assigned = assign_shards(pack_columns(docs, doc_id=F.col("doc_id")), directory)
    unpack_columns(assigned, "shard").repartition("shard").write.partitionBy(
        "shard"
    ).parquet(f"{folder}/shards")
    directory.write.parquet(f"{folder}/directory")
    return directory


def _max_depth_bucket_id() -> Column:
    """Return a document's bucket id at the maximum split depth."""
    doc_id_hash = F.xxhash64(F.col("doc_id").cast("long"))
    return F.shiftrightunsigned(doc_id_hash, 64 - HASH_BITS).bitwiseOR(1 << HASH_BITS)


def _bucket_at_depth(address: Column, depth: int) -> Column:
    return F.shiftright(address, HASH_BITS - depth)


def _compute_prefix_sizes(
    doc_sizes: DataFrame, min_depth: int, max_depth: int, max_shard_bytes: int
) -> DataFrame:
    """Sum the bytes under each prefix of ``min_depth`` to ``max_depth`` bits, and flag the buckets that must split."""
    agg_exprs = [
        F.sum("bytes").alias("bytes"),
        F.min("lowest").alias("lowest"),
        F.max("highest").alias("highest"),
    ]
    with_bounds = doc_sizes.withColumns(
        {"lowest": F.col("address"), "highest": F.col("address")}
    )
    cells = with_bounds.groupBy(
        _bucket_at_depth(F.col("address"), max_depth).alias("cell")
    ).agg(*agg_exprs)
    cells_by_depth = cells.selectExpr(
        "*", f"explode(sequence({min_depth}, {max_depth})) AS depth"
    )
    buckets = cells_by_depth.groupBy(
        "depth", F.expr(f"shiftright(cell, {max_depth} - depth)").alias("shard")
    ).agg(*agg_exprs)
    return buckets.selectExpr(
        "depth",
        "shard",
        "bytes",
        f"bytes > {max_shard_bytes} AND lowest < highest AS splits",
    )
