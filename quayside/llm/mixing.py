"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

Each source's documents are put in seeded order and repeated up to the epoch limit, forming a word stream that is split
into fixed-size blocks. Every block in the mix occupies a slot (the ``seat`` column). Each source's target is divided by
1, 3, 5, ... and slots are allocated in descending quotient order. Adding slots never changes earlier allocations, so
consecutive slots form a shard with a whole number of blocks from each source, and training on only the first shards
still preserves the proportions. A seeded permutation then selects which of a source's blocks fill its slots.

Slots are allocated until every target is met, and a source's last slot holds only its remaining words. Each source
therefore gets its exact target word count, even if that is much smaller than a block.

Sources, documents and slots are all ranked in two stages, so that no single task has to hold an entire source or the
full list of sources, which may be as long as the list of hosts on the web.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.folders import materialize
from quayside.llm.rows import pack_columns, unpack_columns
from quayside.llm.words import WORD_PATTERN
from quayside.operators.joins import (
    DIMENSION_BYTES,
    Lookup,
    join_lookups,
    join_dimension,
)
from quayside.operators.sizes import scanned_bytes

# Blocks are one training sequence long. Small corpora use shorter blocks to keep quotas close to their targets.
LONGEST_BLOCK = 4096
BLOCKS_PER_SOURCE = 1024

# A prime larger than any block count, so that striding by it visits each of a source's blocks exactly once.
STRIDE = 2**61 - 1


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Scan the texts once and return ``document``, ``origin`` and ``size`` (the word count).

    The first two wrap ``doc_id`` and ``source`` in structs to make joins null-safe, so null is a valid source. Rows
    with the same id, source and text are deduplicated into one document and counted in ``n_rows``. Null or empty texts
    have size 0 and are never sampled.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    row_sizes = docs.select(
        _document_key().alias("document"),
        F.struct("source").alias("origin"),
        size.alias("size"),
    )
    return materialize(
        row_sizes.groupBy(row_sizes.columns).agg(F.count("*").alias("n_rows"))
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to sources in code point order, nulls last. Return ``(source, weight)``."""
    sources = sizes.select(
        F.isnull("origin.source").alias("unnamed"), "origin.source"
    ).distinct()
    partitioned = materialize(
        sources.repartitionByRange(*sources.columns).withColumn(
            "part", F.spark_partition_id()
        )
    )
    ranked = _with_exclusive_prefix_sum(
        partitioned, F.lit(1), [], F.col("part"), sources.columns
    )
    weight_index = (F.col("before") % len(weights)).cast("int")
    return ranked.select(
        "source", F.lit([*map(float, weights)])[weight_index].alias("weight")
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, *, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate ``budget`` times the total word count by weight. Return ``(origin, source_size, most, target)``.

    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed by weight. Sources
    without a positive weight get nothing. If a source appears more than once in ``weights``, its largest weight is used.
    """
    totals = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(F.struct("source").alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    weighted_sources = totals.join(source_weights, "origin", "left").withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "most": F.col("source_size") * float(max_epochs),
        }
    )
    sources = materialize(weighted_sources)
    target = F.least("most", F.col("weight") * _words_per_weight(sources, budget))
    return sources.select("origin", "source_size", "most", target.alias("target"))


@dataclass(frozen=True)
class MixPlan:
    """Block allocation for a mix. ``seats`` has one row per slot: ``(origin, seat, length, position, shard, block)``.

    ``seat`` is the slot index within a source. ``length`` is ``block_words``, but a source's last slot may be shorter.
    """

    sizes: DataFrame
    targets: DataFrame
    seats: DataFrame
    block_words: int
    seed: int

    def quotas(self) -> DataFrame:
        """Count the ``blocks`` per ``shard`` and ``source``."""
        return self.seats.groupBy("shard", "origin.source").agg(
            F.count("*").alias("blocks")
        )

    def placements(self) -> DataFrame:
        """Return each block's spans: ``words`` words of ``document`` starting at ``first_word``, placed at ``offset``."""
        block_size = self.block_words
        epochs = _join_source_stats(
            self._lined_up(), self.targets, self.sizes
        ).selectExpr(
            "origin",
            "document",
            "size",
            "explode(sequence(before, greatest(before, ceil(most) - 1), source_size)) AS start",
        )
        block_ids = F.expr(
            f"sequence(start DIV {block_size}, (start + size - 1) DIV {block_size})"
        )
        overlaps = epochs.withColumn("block", F.explode(block_ids))
        span_start = f"greatest(start, block * {block_size})"
        spans = overlaps.join(self.seats, ["origin", "block"]).selectExpr(
            "shard",
            "position",
            f"{span_start} - block * {block_size} AS offset",
            "document",
            f"{span_start} - start AS first_word",
            f"least(start + size, block * {block_size} + length) - {span_start} AS words",
        )
        return spans.filter("words > 0")

    def usage(self) -> DataFrame:
        """Return each document's sampled word count (``taken``, including repeats) with its source size and target."""
        sampled_words = (
            self.placements().groupBy("document").agg(F.sum("words").alias("taken"))
        )
        doc_usage = _join_source_stats(
            self.sizes.join(sampled_words, "document", "left"), self.targets, self.sizes
        )
        return doc_usage.selectExpr(
            "document.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "origin.source",
            "document",
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Fill each source's word quota with whole rows of ``docs``, for consumers that cannot use partial documents.

        Every document is repeated once per full epoch in its source's quota. Documents are then added once more, in
        seeded order, until the quota is met. No source falls short of its quota, and any overshoot is smaller than the
        last document added.

        The texts are shuffled at most once, and only if there are duplicate rows or the sample is too large to broadcast.
        """
        quotas = self.seats.groupBy("origin").agg(F.sum("length").alias("quota"))
        source_stats = materialize(
            quotas.join(self.targets, "origin").select("origin", "quota", "source_size")
        )
        copy_counts = _join_source_stats(
            self._lined_up(), source_stats, self.sizes
        ).selectExpr(
            "document",
            "quota DIV source_size + IF(before < quota % source_size, 1, 0) AS copies",
        )
        sampled_docs = materialize(copy_counts.filter("copies > 0"))
        # Match the stored key type exactly, so the join needs no cast and can reuse the preceding shuffle.
        document_key = _document_key().cast(sampled_docs.schema["document"].dataType)
        rows = pack_columns(docs, document=document_key)
        if not self.sizes.filter("n_rows > 1").isEmpty():
            rows = rows.dropDuplicates(["document"])
        sampled_rows = join_dimension(rows, sampled_docs, "document", "inner")
        return unpack_columns(
            sampled_rows.selectExpr("row", "explode(sequence(1, copies))")
        )

    def _lined_up(self) -> DataFrame:
        """Return non-empty documents with their word offset (``before``) in the source's seeded order."""
        hashed_docs = self.sizes.filter("size > 0").withColumn(
            "lot", F.xxhash64(F.lit(self.seed), "document")
        )
        band = F.shiftright("lot", 63 - self.sizes.count().bit_length() // 2)
        return _with_exclusive_prefix_sum(
            hashed_docs, F.col("size"), ["origin"], band, ["lot", "document"]
        )


def allocate_blocks(
    sizes: DataFrame,
    targets: DataFrame,
    *,
    block_words: int | None = None,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Allocate slots by highest quotient, group them into shards of ``shard_blocks``, and select a block for each.

    Ties are broken by source sort order, nulls first. The plan depends on the seed, but not on row order or
    partitioning. A positive target is rounded to a whole number of words, with a minimum of one, and then capped at the
    source's epoch limit.
    """
    total_words, n_sources = targets.agg(
        F.zeroifnull(F.sum(F.ceil("target"))), F.count("*")
    ).first()
    block_size = block_words or min(
        LONGEST_BLOCK, max(1, total_words // (BLOCKS_PER_SOURCE * max(1, n_sources)))
    )
    rounded_targets = targets.filter("target > 0").selectExpr(
        "*", "least(greatest(floor(target + 0.5), 1), floor(most)) AS due"
    )
    active_sources = rounded_targets.filter("due > 0").selectExpr(
        "*", f"(due + {block_size} - 1) DIV {block_size} AS capacity"
    )
    total_slots = active_sources.agg(F.zeroifnull(F.sum("capacity"))).first()[0]
    slots_per_band = max(16, math.isqrt(total_slots))

    candidates = _build_candidate_slots(active_sources, block_size, slots_per_band)
    band = F.floor(F.col("price") * (total_words / 2 / slots_per_band))
    ranked = _with_exclusive_prefix_sum(
        candidates, F.lit(1), [], band, ["price", "origin"]
    )
    slots = ranked.select(
        "origin",
        "seat",
        "length",
        F.col("before").alias("position"),
        F.expr(f"before DIV {shard_blocks}").alias("shard"),
    )
    return MixPlan(
        sizes,
        targets,
        _select_blocks(materialize(slots), targets, block_size, seed),
        block_size,
        seed,
    )


def _document_key() -> Column:
    return F.struct(
        "doc_id", F.xxhash64("text", F.isnull("source"), "source").alias("content")
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute the words allocated per unit of weight to sources below their epoch cap.

    Each iteration redistributes the budget left by capped sources among the rest, until no more reach their cap. Sums
    use decimals so that the result does not depend on row order.
    """

    def sum_where(column: str, condition: Column) -> Column:
        return F.zeroifnull(
            F.sum(F.when(condition, F.col(column).cast("decimal(38, 18)"))).cast(
                "double"
            )
        )

    rate = 0.0
    while True:
        is_capped = F.col("most") <= F.col("weight") * rate
        sums = sources.agg(
            F.sum("source_size"),
            sum_where("most", is_capped),
            sum_where("weight", ~is_capped),
        )
        total_words, capped_words, uncapped_weight = sums.first()
        next_rate = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _join_source_stats(
    rows: DataFrame, source_stats: DataFrame, keys_like: DataFrame
) -> DataFrame:
    """Join one row of stats per ``origin``. If too large to broadcast, salt the keys that are skewed in ``keys_like``."""
    if scanned_bytes(source_stats) <= DIMENSION_BYTES:
        return join_dimension(rows, source_stats, "origin")
    rows, source_stats, keys_like = (
        df.withColumn("hashed", F.xxhash64("origin"))
        for df in (rows, source_stats, keys_like)
    )
    return join_lookups(
        rows, [Lookup(source_stats, ["hashed", "origin"])], keys_like=keys_like
    ).drop("hashed")


def _build_candidate_slots(
    sources: DataFrame, block_size: int, slots_per_batch: int
) -> DataFrame:
    """Return one row per source slot, with its ``length`` in words and the reciprocal of its quotient as ``price``.

    Each source gets enough slots to cover its word quota. Slots are generated in batches to spread the work across tasks.
    """
    batches = sources.selectExpr(
        "*", f"explode(sequence(0L, capacity - 1, {slots_per_batch}L)) AS run"
    )
    n_partitions = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = batches.repartition(n_partitions, "origin", "run").selectExpr(
        "origin",
        "target",
        "due",
        f"explode(sequence(run, least(run + {slots_per_batch}, capacity) - 1)) AS seat",
    )
    length_expr = f"least({block_size}, due - seat * {block_size}) AS length"
    return slots.selectExpr(
        "origin", "seat", length_expr, "(2 * seat + 1) / target AS price"
    )


def _select_blocks(
    slots: DataFrame, targets: DataFrame, block_size: int, seed: int
) -> DataFrame:
    """Assign each slot a ``block`` from its source's word stream.

    Epochs fully covered by the quota are included whole. The remainder is sampled from the blocks within the next epoch.
    If those are exhausted, the final partial slot takes the words that follow them.
    """
    quotas = (
        slots.groupBy("origin")
        .agg(F.sum("length").alias("quota"))
        .join(targets, "origin")
    )
    epochs = quotas.selectExpr(
        "*", "quota DIV source_size * source_size AS whole_words"
    )
    sampling_params = epochs.selectExpr(
        "origin",
        f"(whole_words + {block_size} - 1) DIV {block_size} AS certain",
        f"least(whole_words + source_size, floor(most)) DIV {block_size} - certain AS choices",
        f"xxhash64({seed}L, origin) AS rotation",
    )
    sampled_offset = f"CAST(pmod(CAST(seat AS DECIMAL(18, 0)) * {STRIDE} + rotation, choices) AS LONG)"
    return _join_source_stats(slots, materialize(sampling_params), slots).selectExpr(
        *slots.columns,
        f"IF(seat < certain OR seat >= certain + choices, seat, certain + {sampled_offset}) AS block",
    )


def _with_exclusive_prefix_sum(
    rows: DataFrame,
    amount: Column,
    group_cols: list[str],
    band: Column,
    order: list[str],
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over a group's preceding rows. ``band`` must be non-decreasing in ``order``.

    One window runs within each band and another over the band totals, so no window partition holds an entire group.
    """
    banded = rows.withColumns({"band": band, "amount": amount})
    band_totals = banded.groupBy(*group_cols, "band").agg(
        F.sum("amount").alias("amount")
    )

    def sum_preceding(partition_cols: list[str], order_cols: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum("amount").over(window) - F.col("amount")

    band_offsets = band_totals.select(
        *group_cols, "band", sum_preceding(group_cols, ["band"]).alias("band_start")
    )
    prefix_sum = F.col("band_start") + sum_preceding([*group_cols, "band"], order)
    return banded.join(band_offsets, [*group_cols, "band"]).select(
        *rows.columns, prefix_sum.alias("before")
    )
