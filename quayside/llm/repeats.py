"""Exact substring deduplication across documents, using suffix arrays (based on Lee et al. 2022).

Texts are shuffled once into bundles of a few megabytes, and each bundle is split into shards. Then:

1. Anchor counts from each bundle are aggregated to find the anchors that occur more than once in the corpus.
2. Each shard builds its suffix array and common prefixes to resolve local duplicates. For the remaining windows with a
   repeated anchor, it emits excerpts in suffix array order.
3. These sorted runs are merged by binary search, first within the bundle and then in their anchor's bucket. Identical
   excerpts become adjacent, and all but the earliest document's are marked for removal. Excerpts that share an anchor
   but differ in the surrounding bytes are compared in a separate suffix array.
4. The duplicate spans are sent back to their bundles and removed from the texts.

Hashes are used only for partitioning; every removal is based on an exact byte comparison.

To limit skew, no bucket receives every copy of a frequent passage. Each bundle emits it only for its earliest document.
Excerpts of a hot anchor are partitioned by content hash and a salt, and those that remain are deduplicated window by
window in further merge rounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from quayside.llm.arrays import (
    PackedStrings,
    run_start_mask,
    to_list_array,
    hash_integers,
    numbered,
    lengths_to_offsets,
    to_struct_array,
    segment_sums,
)
from quayside.llm.parcels import (
    MESSAGE_SCHEMA,
    filter_by_kind,
    unpack_messages,
    pack_messages,
)
from quayside.llm.rows import unpack_columns
from quayside.llm.suffix_arrays import (
    MAX_SHARD_BYTES,
    NO_DOCUMENT,
    exceeds_group_min,
    duplicate_window_mask,
    merge_sorted,
    build_suffix_array,
)
from quayside.llm.suffix_shards import (
    ANCHOR_BYTES,
    MAX_WINDOW_BYTES,
    Shard,
    content_hashes,
    split_into_shards,
    excerpt_dtype,
    find_duplicate_excerpt_windows,
    explode_windows,
    window_counts,
)
from quayside.llm.tasks import initialize_workers
from quayside.operators.columns import quoted

WINDOW_BYTES = 50
CUT_RESULT_SCHEMA = "has_text boolean, n_bytes long, removed array<struct<start long, end long>>, kept binary"

ANCHOR_DTYPE = np.dtype("<u4")
ANCHOR_COUNT_DTYPE = np.dtype([("anchor", ANCHOR_DTYPE), ("count", "<u4")])
REPEATED_ANCHOR_DTYPE = np.dtype([("anchor", ANCHOR_DTYPE), ("crowded", "?")])
SPAN_DTYPE = np.dtype([("start", "<u4"), ("windows", "<u4")])


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings for deduplication. They do not affect the result.

    An anchor is hot (``crowded``) if its excerpts do not fit in one shard. At most ``fan_in`` senders share a salt.
    Spark tracks a shuffle block per pair of map and reduce tasks, so with more than ``most_tasks`` bundles, each task
    processes several bundles sequentially.
    """

    bundle_bytes: int = 8 * 1024**2
    shard_bytes: int = 512 * 1024
    fan_in: int = 4096
    most_tasks: int = 50_000


def find_repeats(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove every byte covered by a ``window_bytes``-byte substring that also occurs in a document with a smaller id.

    ``text`` is replaced by ``n_bytes`` (its UTF-8 length), ``removed`` (the maximal removed spans) and ``kept`` (the
    remaining bytes). Matches are computed on the original input and never cross document boundaries. Null text is
    treated as empty. Duplicates within a document, or between rows with the same id, are kept. Null ids sort last.
    """
    return unpack_columns(
        _cut_repeats(docs, window_bytes, config, whole_characters=False),
        "n_bytes",
        "removed",
        "kept",
    )


def remove_repeats(
    docs: DataFrame,
    window_bytes: int = WINDOW_BYTES,
    config: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Return the documents with the spans found by ``find_repeats`` removed from ``text``.

    Spans are expanded to character boundaries, and a document is dropped if removal leaves only whitespace. Documents
    with nothing to remove are returned unchanged, even if their text is null or empty.
    """
    results = _cut_repeats(docs, window_bytes, config, whole_characters=True)
    deduped = results.withColumn(
        "text", F.when(F.col("has_text"), F.col("kept").cast("string"))
    )
    remaining = deduped.where((F.size("removed") == 0) | F.col("text").rlike(r"\S"))
    return unpack_columns(remaining, "text").select(*map(quoted, docs.columns))


def _cut_repeats(
    docs: DataFrame, window_bytes: int, config: PartitionConfig, whole_characters: bool
) -> DataFrame:
    if not ANCHOR_BYTES <= window_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"A window has from {ANCHOR_BYTES} to {MAX_WINDOW_BYTES} bytes"
        )
    if config.shard_bytes > MAX_SHARD_BYTES // 2:
        raise ValueError(f"A shard has at most {MAX_SHARD_BYTES // 2} bytes")
    spark = docs.sparkSession
    initialize_workers(spark)
    total_bytes = (
        docs.agg(
            F.sum(F.zeroifnull(F.octet_length("text")).cast("long") + window_bytes)
        ).first()[0]
        or 0
    )
    n_bundles = max(
        math.ceil(total_bytes / config.bundle_bytes),
        spark.sparkContext.defaultParallelism,
    )
    steps = _DedupSteps(
        window_bytes,
        config.shard_bytes,
        n_bundles,
        salts=math.ceil(n_bundles / config.fan_in),
    )

    # The three steps that read the texts use identical columns so that Spark reuses this shuffle.
    bundled = docs.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_bundles))
        .cast("int")
        .alias("bundle"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOCUMENT)).alias("doc_id"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        F.isnotnull("text").alias("has_text"),
        F.struct(*(quoted(name) for name in docs.columns if name != "text")).alias(
            "row"
        ),
    )
    n_partitions = max(
        min(n_bundles, config.most_tasks),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    bundles = bundled.repartition(n_partitions, "bundle").groupBy("bundle")

    def group_by_destination(messages: DataFrame) -> GroupedData:
        return messages.repartition(n_partitions, "destination").groupBy("destination")

    anchor_counts = bundles.applyInArrow(
        lambda bundle: steps.tally_anchors(bundle), MESSAGE_SCHEMA
    )
    repeated_anchors = group_by_destination(anchor_counts).applyInArrow(
        lambda bucket: steps.find_repeated(bucket), MESSAGE_SCHEMA
    )
    search_results = bundles.cogroup(
        group_by_destination(repeated_anchors)
    ).applyInArrow(
        lambda bundle, anchors: steps.search_shards(bundle, anchors), MESSAGE_SCHEMA
    )
    for n_salts in sorted({steps.salts, 1, 0}, reverse=True):
        search_results = _merge_buckets(
            group_by_destination(search_results), replace(steps, salts=n_salts)
        )
    result_schema = StructType(
        [bundled.schema["row"], *DataType.fromDDL(CUT_RESULT_SCHEMA)]
    )
    return bundles.cogroup(group_by_destination(search_results)).applyInArrow(
        lambda bundle, spans: steps.cut(bundle, spans, whole_characters), result_schema
    )


def _merge_buckets(buckets: GroupedData, steps: _DedupSteps) -> DataFrame:
    return buckets.applyInArrow(lambda bucket: steps.merge(bucket), MESSAGE_SCHEMA)


@dataclass(frozen=True)
class _DedupSteps:
    """Executor-side steps. Hot anchors' excerpts are forwarded using ``salts`` salt values; 0 disables forwarding."""

    window: int
    shard_bytes: int
    n_buckets: int
    salts: int

    @property
    def crowd(self) -> int:
        """The excerpt count above which an anchor is considered hot."""
        return max(1, self.shard_bytes // excerpt_dtype(self.window)["key"].itemsize)

    def tally_anchors(self, bundle: pa.Table) -> pa.Table:
        """Count the anchors in a bundle and send each count to the anchor's bucket."""
        shard_anchors = [
            shard.anchored(self.window, self.n_buckets).anchors
            for shard in self._shards(bundle)
        ]
        anchors, counts = np.unique(
            np.concatenate([np.zeros(0, np.int64), *shard_anchors]), return_counts=True
        )
        singletons = anchors[counts == 1]
        repeated = anchors[counts > 1]
        repeated_counts = _to_record_array(
            ANCHOR_COUNT_DTYPE, anchor=repeated, count=counts[counts > 1]
        )
        bundle_id = bundle["bundle"][0].as_py()
        return pa.concat_tables(
            [
                pack_messages(
                    "once", singletons.astype(ANCHOR_DTYPE), singletons >> 32, bundle_id
                ),
                pack_messages("often", repeated_counts, repeated >> 32, bundle_id),
            ]
        )

    def find_repeated(self, bucket: pa.Table) -> pa.Table:
        """Sum a bucket's anchor counts and send each bundle its repeated anchors, flagging the hot ones."""
        singletons = unpack_messages("once", bucket, ANCHOR_DTYPE)
        repeated = unpack_messages("often", bucket, ANCHOR_COUNT_DTYPE)
        anchors = np.concatenate([singletons.records, repeated.records["anchor"]])
        codes = numbered(anchors)[0]
        totals = np.bincount(
            codes,
            np.concatenate(
                [np.ones(len(singletons.records)), repeated.records["count"]]
            ),
        )[codes]
        repeated_indices = np.flatnonzero(totals > 1)
        records = _to_record_array(
            REPEATED_ANCHOR_DTYPE,
            anchor=anchors[repeated_indices],
            crowded=totals[repeated_indices] > self.crowd,
        )
        bundle_ids = np.concatenate([singletons.senders, repeated.senders])[
            repeated_indices
        ]
        return pack_messages(
            "repeated", records, bundle_ids, bucket["destination"][0].as_py()
        )

    def search_shards(self, bundle: pa.Table, anchors: pa.Table) -> pa.Table:
        """Find duplicates within and across a bundle's shards, and forward unresolved excerpts to their buckets."""
        bundle_id = bundle["bundle"][0].as_py()
        repeated = unpack_messages("repeated", anchors, REPEATED_ANCHOR_DTYPE)
        anchor_index = pd.Index(repeated.senders << 32 | repeated.records["anchor"])
        messages = []
        runs = [np.zeros(0, excerpt_dtype(self.window))]
        for shard in self._shards(bundle):
            suffix_array, rank = build_suffix_array(shard.texts.data)
            is_duplicate = duplicate_window_mask(
                shard.texts.data,
                suffix_array,
                rank,
                shard.texts.offsets,
                shard.doc_ids,
                self.window,
            )
            starts, ends = (
                np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
                .reshape(-1, 2)
                .T
            )
            messages.append(
                _pack_removal_spans(
                    shard.base + starts, ends - starts, np.full(len(starts), bundle_id)
                )
            )

            anchored = shard.anchored(self.window, self.n_buckets)
            match_indices = anchor_index.get_indexer(anchored.anchors)
            duplicate_cumsum = lengths_to_offsets(is_duplicate)
            is_unresolved = (
                duplicate_cumsum[anchored.starts + anchored.windows]
                - duplicate_cumsum[anchored.starts]
                < anchored.windows
            )
            candidates = np.flatnonzero((match_indices >= 0) & is_unresolved)
            candidates = candidates[np.argsort(rank[anchored.starts[candidates]])]
            excerpts = shard.excerpts(anchored.take(candidates), self.window)
            excerpts["bundle"], excerpts["crowded"] = (
                bundle_id,
                repeated.records["crowded"][match_indices[candidates]],
            )
            # Suffix order already matches key order, except where one excerpt is a prefix of another.
            runs.append(_sort_excerpts(excerpts))
        spans, remaining = _split_duplicate_excerpts(
            _merge_excerpt_runs(
                np.concatenate(runs), lengths_to_offsets([len(run) for run in runs[1:]])
            )
        )
        bucket_ids = remaining["anchor"] >> 32
        bucket_ids[remaining["crowded"]] = self._salted_buckets(
            remaining[remaining["crowded"]], bundle_id
        )
        return pa.concat_tables(
            [
                *messages,
                spans,
                pack_messages("excerpts", remaining, bucket_ids, bundle_id),
            ]
        )

    def merge(self, bucket: pa.Table) -> pa.Table:
        """Merge and deduplicate a bucket's sorted runs. Removal spans from earlier steps pass through unchanged."""
        received = unpack_messages("excerpts", bucket, excerpt_dtype(self.window))
        spans, remaining = _split_duplicate_excerpts(
            _merge_excerpt_runs(received.records, received.offsets)
        )
        messages = [
            filter_by_kind("spans", bucket),
            spans,
            *self._compare_variants(remaining[~remaining["crowded"]]),
        ]
        if self.salts:
            bucket_id = bucket["destination"][0].as_py()
            spans, hot_windows = _split_duplicate_excerpts(
                _sort_excerpts(
                    explode_windows(remaining[remaining["crowded"]], self.window)
                )
            )
            messages += [
                spans,
                pack_messages(
                    "excerpts",
                    hot_windows,
                    self._salted_buckets(hot_windows, bucket_id),
                    bucket_id,
                ),
            ]
        return pa.concat_tables(messages)

    def cut(
        self, bundle: pa.Table, messages: pa.Table, whole_characters: bool
    ) -> pa.Table:
        """Merge overlapping or adjacent spans within each text and remove them."""
        bundle = _sort_bundle(bundle)
        texts = PackedStrings.of(bundle["text"])
        spans = unpack_messages("spans", messages, SPAN_DTYPE).records
        spans = spans[np.argsort(spans["start"])]
        starts = spans["start"].astype(np.int64)
        ends = np.maximum.accumulate(starts + spans["windows"] + self.window - 1)
        text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        if whole_characters:
            is_continuation = np.append(texts.within("\x80", "\xbf"), False)
            is_continuation[texts.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        is_new_span = run_start_mask(text_indices) | (starts > np.roll(ends, 1))
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]
        span_offsets = np.searchsorted(starts, texts.offsets)
        text_starts = texts.offsets[text_indices[is_new_span]]
        segment_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
        )
        keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        deduped_texts = PackedStrings(
            texts.data[keep_mask],
            lengths_to_offsets(
                texts.lengths - segment_sums(ends - starts, span_offsets)
            ),
        )
        return pa.table(
            {
                "row": bundle["row"],
                "has_text": bundle["has_text"],
                "n_bytes": texts.lengths,
                "removed": to_list_array(
                    to_struct_array(start=starts - text_starts, end=ends - text_starts),
                    span_offsets,
                ),
                "kept": deduped_texts.to_arrow(pa.binary()),
            }
        )

    def _shards(self, bundle: pa.Table) -> Iterator[Shard]:
        bundle = _sort_bundle(bundle.select(["doc_id", "text"]))
        return split_into_shards(
            PackedStrings.of(bundle["text"]),
            bundle["doc_id"].to_numpy(),
            self.shard_bytes,
            self.window,
        )

    def _salted_buckets(self, excerpts: np.ndarray, sender: int) -> np.ndarray:
        return (
            hash_integers(content_hashes(excerpts) + sender % self.salts)
            % self.n_buckets
        )

    def _compare_variants(self, excerpts: np.ndarray) -> Iterator[pa.Table]:
        """Find duplicate windows among distinct excerpts with the same anchor, in batches of about one shard."""
        codes = numbered(np.ascontiguousarray(excerpts["anchor"]))[0]
        variant_indices = np.flatnonzero(
            np.bincount(codes, run_start_mask(excerpts["key"]))[codes] > 1
        )
        variant_indices = variant_indices[np.argsort(codes[variant_indices])]
        batch_ids = (
            np.searchsorted(codes[variant_indices], codes[variant_indices])
            // self.crowd
        )
        for batch_indices in np.split(
            variant_indices, np.flatnonzero(run_start_mask(batch_ids))
        )[1:]:
            variants = excerpts.take(batch_indices)
            excerpt_indices, window_offsets = find_duplicate_excerpt_windows(
                variants, self.window
            )
            run_starts = np.flatnonzero(
                run_start_mask(excerpt_indices)
                | run_start_mask(window_offsets - np.arange(len(window_offsets)))
            )
            duplicates = variants.take(excerpt_indices[run_starts])
            yield _pack_removal_spans(
                duplicates["start"] + window_offsets[run_starts],
                np.diff(run_starts, append=len(excerpt_indices)),
                duplicates["bundle"],
            )


def _sort_bundle(bundle: pa.Table) -> pa.Table:
    """Sort a bundle deterministically so that byte offsets match across steps, regardless of input row order."""
    return bundle.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _to_record_array(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays([fields[name] for name in dtype.names], dtype=dtype).view(
        np.ndarray
    )


def _pack_removal_spans(
    starts: np.ndarray, n_windows: np.ndarray, bundle_ids: np.ndarray
) -> pa.Table:
    """Pack spans of consecutive duplicate windows into messages addressed to their bundles."""
    return pack_messages(
        "spans",
        _to_record_array(SPAN_DTYPE, start=starts, windows=n_windows),
        bundle_ids,
        sender=0,
    )


def _sort_excerpts(excerpts: np.ndarray) -> np.ndarray:
    return excerpts.take(np.argsort(excerpts["key"], kind="stable"))


def _merge_excerpt_runs(excerpts: np.ndarray, run_offsets: np.ndarray) -> np.ndarray:
    return excerpts.take(merge_sorted(excerpts["key"], run_offsets))


def _split_duplicate_excerpts(excerpts: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    """Split sorted excerpts into removal spans (for those also in an earlier document) and the remaining excerpts."""
    is_duplicate = exceeds_group_min(
        excerpts["doc_id"], run_start_mask(excerpts["key"])
    )
    duplicates = excerpts.compress(is_duplicate)
    return _pack_removal_spans(
        duplicates["start"], window_counts(duplicates), duplicates["bundle"]
    ), excerpts.compress(~is_duplicate)
