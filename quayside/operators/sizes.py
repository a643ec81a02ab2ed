"""Estimate input sizes from file statistics without reading any data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.folders import materialize


def scanned_bytes(df: DataFrame) -> int:
    """Return the total stored size of the inputs of ``df``. Sources of unknown size count as very large.

    This bounds the size of a plan with only filters, aggregations and lookups. Spark's own estimate is unsuitable
    because it multiplies the sizes of the two sides of a join.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return scanned_bytes(df) <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize an expensive DataFrame for reuse, unless its inputs are small enough that recomputing is cheaper."""
    return df if is_broadcastable(df) else materialize(df)
