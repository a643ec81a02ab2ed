"""Aggregations for deduplicating by key and concatenating strings in a deterministic order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order`` ascending with nulls last.

    Uses an aggregate rather than a window, so each task shuffles only one candidate per key, even for skewed keys.
    Include enough columns in ``order`` to break any ties that matter.
    """
    sort_key = F.struct(
        *(expr for column in order for expr in (F.isnull(column), column))
    )
    values = F.struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(F.min_by(values, sort_key).alias("_first"))
        .select(*keys, "_first.*")
    )


def concat_distinct(column: Column | str, separator: str) -> Column:
    """Concatenate a group's distinct non-null strings in ascending order. Intended for low-cardinality columns."""
    return F.array_join(F.sort_array(F.collect_set(column)), separator)
