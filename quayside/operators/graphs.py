"""Graph algorithms implemented with iterative joins.

Both operators converge in a number of iterations logarithmic in the longest path length. Each iteration is materialized
to shared scratch storage, which truncates the lineage and limits the cost of a lost executor to one iteration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.folders import delete_materialized, materialize
from quayside.operators.joins import join_lookup


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node to its root, the ancestor that is its own parent. Returns ``(node, root, depth)``.

    ``edges`` has two columns: a unique node and its parent. Nodes that lead to a missing parent or a multi-node cycle
    are dropped. Uses pointer jumping: each iteration moves to the ancestor's ancestor, doubling the distance covered.
    """
    paths = edges.toDF("node", "root").selectExpr(
        "node", "root", "CAST(node != root AS INT) AS depth", "node = root AS arrived"
    )
    max_depth = 0
    while True:
        next_hops = paths.toDF("root", "next_root", "next_depth", "next_arrived")
        extended = join_lookup(paths, next_hops, "root", "inner")
        previous_paths = paths
        paths = materialize(
            extended.selectExpr(
                "node",
                "next_root AS root",
                "depth + next_depth AS depth",
                "next_arrived AS arrived",
            )
        )
        if max_depth:
            delete_materialized(previous_paths)
        max_depth = 2 * max_depth + 1
        resolved = paths.filter("arrived").drop("arrived")
        # Depths are contiguous: if no node is at this iteration's maximum depth, there are no deeper nodes.
        if resolved.filter(F.col("depth") == max_depth).isEmpty():
            return resolved


def connected_components(
    input_edges: DataFrame,
    *,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    finish_links: int = 0,
) -> DataFrame:
    """Label each node with its connected component. Returns ``(node, component)``.

    ``input_edges`` has two node columns. Each component is labelled with one of its nodes; nodes with only self-loops
    are dropped. Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): each iteration merges every node into its lowest-hash neighbour. The graph shrinks by a constant factor
    regardless of topology, and the edge count never increases.

    The final iterations do little work. To skip them, pass ``finish``, which labels the remaining graph once it has at
    most ``finish_links`` edges.
    """
    edges = materialize(_deduplicate_edges(input_edges.toDF("first", "second")))
    leader_maps = []
    while edges.count() > finish_links:
        leaders = materialize(_choose_leaders(edges, seed=len(leader_maps)))
        leader_maps.append(leaders)
        contracted = materialize(
            _deduplicate_edges(
                _moved(_moved(edges, "first", leaders), "second", leaders)
            )
        )
        delete_materialized(edges)
        edges = contracted
    if finish:
        leader_maps.append(materialize(finish(edges).toDF("node", "leader")))
    labels = leader_maps.pop() if leader_maps else edges.toDF("node", "leader")
    for leaders in reversed(leader_maps):
        labels = _moved(leaders, "leader", labels)
    return labels.selectExpr("node", "leader AS component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    non_loop_edges = edges.filter("first != second")
    return non_loop_edges.selectExpr(
        "least(first, second) AS first", "greatest(first, second) AS second"
    ).distinct()


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the lowest-hash node among itself and its neighbours."""
    ranked = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("rank"), F.col(name).alias("node"))
        for name in edges.columns
    ]
    candidates = edges.select(
        F.explode(F.array(edges.columns)).alias("node"), F.least(*ranked).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _moved(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader. Nodes without a leader are unchanged."""
    mapping = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("_moved")
    )
    return (
        join_lookup(df, mapping, column)
        .withColumn(column, F.coalesce("_moved", column))
        .drop("_moved")
    )
