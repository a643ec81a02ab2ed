"""Cluster 64-bit fingerprints within a Hamming distance, using a grid range join on segment popcounts.

Each fingerprint is split into segments and embedded as a point whose coordinates are the segment popcounts. Flipping a
bit changes one coordinate by one, so the Manhattan distance between points is a lower bound on the Hamming distance.

Popcounts concentrate around the mean and each point has thousands of neighbouring cells, so a single grid over all
coordinates would prune few candidates. However, points within Manhattan distance ``d`` differ in at most ``d``
coordinates. If the coordinates are partitioned into ``d + k`` blocks, such points share a unit cell in at least one
grid spanned by ``k`` blocks. Candidate pairs in a cell are filtered by the Manhattan bound, then verified by exact
Hamming distance.

Candidate pairs are never shuffled: each task emits only a spanning forest of its verified edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.folders import materialize
from quayside.llm.arrays import numbered
from quayside.llm.tasks import initialize_workers
from quayside.operators.graphs import connected_components
from quayside.operators.joins import join_dimension

# Shuffling a point to one more grid costs about as much as this many comparisons.
COMPARISONS_PER_SHUFFLE = 100


@dataclass(frozen=True)
class GridConfig:
    """Partitioning settings for the search. They do not affect the result.

    A cell with more than ``slice_points`` points is split into slices, and each pair of slices is compared in its own
    tile. The graph is contracted in parallel until it has at most ``finish_links`` edges, then labelled in one task.
    """

    segment_bits: int = 2
    slice_points: int = 512
    finish_links: int = 250_000

    def embedding(self, fingerprint_col: str) -> Column:
        """Embed a fingerprint as a point, with each popcount unary-encoded within its segment.

        With this encoding, the Manhattan distance between two points is the number of bits in which they differ.
        """
        mask = 2**self.segment_bits - 1
        popcounts = {
            offset: f"bit_count(shiftright({fingerprint_col}, {offset}) & {mask})"
            for offset in range(0, 64, self.segment_bits)
        }
        return F.expr(
            " | ".join(
                f"shiftleft(shiftleft(1L, {popcount}) - 1, {offset})"
                for offset, popcount in popcounts.items()
            )
        )

    def projections(self, n_points: int, max_distance: int) -> list[int]:
        """Return one bitmask over the embedding per grid. The cost model picks more, finer grids for larger corpora."""
        width = self.segment_bits
        n_segments = 64 // self.segment_bits
        if 64 % width or not 0 <= max_distance <= n_segments - 2:
            raise ValueError(
                f"Segments of {width} bits cannot serve a distance of {max_distance}"
            )
        collision_prob = math.comb(2 * width, width) / 4**width

        def estimate_cost(block_count: int) -> float:
            expected_neighbours = n_points * collision_prob ** (
                n_segments * (1 - max_distance / block_count)
            )
            return math.comb(block_count, max_distance) * (
                COMPARISONS_PER_SHUFFLE + expected_neighbours / 2
            )

        n_blocks = min(range(max_distance + 2, n_segments + 1), key=estimate_cost)
        segment_masks = [(2**width - 1) << offset for offset in range(0, 64, width)]
        block_masks = [sum(segment_masks[block::n_blocks]) for block in range(n_blocks)]
        grid_masks = [
            sum(subset) for subset in combinations(block_masks, n_blocks - max_distance)
        ]
        return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, config: GridConfig = GridConfig()
) -> DataFrame:
    """Cluster distinct fingerprints, returning ``(fingerprint, component)`` for those with at least one match."""
    initialize_workers(fingerprints.sparkSession)
    tiles = (
        _assign_tiles(fingerprints, max_distance, config)
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    embedded = tiles.withColumn("point", config.embedding("fingerprint"))
    edges = embedded.mapInArrow(
        lambda batches: _link_tiles(batches, max_distance), "first long, second long"
    )
    components = connected_components(
        edges, finish=_label_components_in_one_task, finish_links=config.finish_links
    )
    return components.toDF("fingerprint", "component")


def _assign_tiles(
    fingerprints: DataFrame, max_distance: int, config: GridConfig
) -> DataFrame:
    """Assign each fingerprint to one tile per grid or, in an oversized cell, to every tile that includes its slice."""
    masks_sql = ", ".join(
        f"{mask}L" for mask in config.projections(fingerprints.count(), max_distance)
    )
    embedded = fingerprints.withColumn("point", config.embedding("fingerprint"))
    projected = embedded.selectExpr("*", f"explode(array({masks_sql})) AS mask")
    cell_members = projected.selectExpr(
        "fingerprint", "xxhash64(mask, point & mask) AS cell"
    )
    slice_counts = cell_members.groupBy("cell").agg(
        F.ceil(F.count("*") / config.slice_points).alias("slices")
    )
    sliced = join_dimension(
        cell_members, materialize(slice_counts.filter("slices > 1")), "cell"
    ).selectExpr(
        "fingerprint",
        "cell",
        "pmod(xxhash64(fingerprint), nvl(slices, 1)) AS own",
        "explode(sequence(0L, nvl(slices, 1) - 1)) AS other",
    )
    return sliced.selectExpr(
        "xxhash64(cell, least(own, other), greatest(own, other)) AS tile", "fingerprint"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by tile. Each batch's last tile is buffered, as it may continue in the next."""
    buffered = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [
                buffered,
                [batch[name].to_numpy() for name in ("tile", "fingerprint", "point")],
            ]
        )
        complete, buffered = np.hsplit(rows, np.searchsorted(rows[0], rows[0, -1:]))
        yield _link_within_tiles(*complete, max_distance)
    yield _link_within_tiles(*buffered, max_distance)


def _link_within_tiles(
    tiles: np.ndarray, fingerprints: np.ndarray, points: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs within each tile, one row offset at a time, and return a spanning forest of the matches."""
    nodes, unique_fingerprints = numbered(fingerprints)
    roots = np.arange(len(unique_fingerprints))
    fingerprints = fingerprints.view(np.uint64)
    points = points.view(np.uint64)
    rows = np.arange(len(tiles))
    remaining_in_tile = np.searchsorted(tiles, tiles, "right") - rows - 1
    for offset in range(1, remaining_in_tile.max(initial=0) + 1):
        rows = rows[remaining_in_tile[rows] >= offset]
        candidates = rows[
            np.bitwise_count(points[rows] ^ points[rows + offset]) <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.record_batch(
        {
            "first": unique_fingerprints[non_roots],
            "second": unique_fingerprints[roots[non_roots]],
        }
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Add edges to a fully path-compressed union-find forest, where every node points directly at its root."""
    while (disconnected := roots[src] != roots[dst]).any():
        src = roots[src[disconnected]]
        dst = roots[dst[disconnected]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _label_components_in_one_task(links: DataFrame) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [np.column_stack(batch.columns).ravel() for batch in batches]
        nodes, node_ids = numbered(np.concatenate([np.zeros(0, np.int64), *endpoints]))
        roots = _union_components(np.arange(len(node_ids)), nodes[::2], nodes[1::2])
        yield pa.record_batch({"node": node_ids, "component": node_ids[roots]})

    return links.coalesce(1).mapInArrow(label_components, "node long, component long")
