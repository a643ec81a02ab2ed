"""Range predicates that prune a large table to the keys a join needs before any shuffle."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayside.operators.joins import prefilter_by_keys
from quayside.operators.sizes import is_broadcastable

# Limits on the number of range predicates added to the query plan.
MAX_RANGES = 16
MAX_TIGHT_RANGES = 64

# IDs that differ only in a suffix of this length share a tight range. The first length within MAX_TIGHT_RANGES is used.
IGNORED_SUFFIX_LENGTHS = (3, 5, 8)


def key_range(rows: DataFrame, key: str) -> Column:
    """Build a range predicate covering every non-null ``key`` in ``rows``. Scans ``rows`` once.

    When IDs increase over time, a few days of data span a narrow range, so the predicate skips most row groups.
    Unlike a broadcast or Bloom filter, it scales to any number of keys. With unordered IDs it is still correct but
    prunes nothing. String IDs get one range per first character, because each source system has its own sequence.
    """
    prefix_cols = (
        [F.pmod(F.ascii(key), F.lit(MAX_RANGES))]
        if dict(rows.dtypes)[key] == "string"
        else []
    )
    return _build_range_predicate(
        _compute_key_bounds(rows, key, prefix_cols).collect(), key
    )


def key_ranges_by(rows: DataFrame, key: str, group_col: str) -> dict[object, Column]:
    """Build a ``key_range`` for each value of the low-cardinality ``group_col`` in a single scan of ``rows``."""
    prefix_cols = (
        [F.pmod(F.ascii(key), F.lit(MAX_RANGES))]
        if dict(rows.dtypes)[key] == "string"
        else []
    )
    bounds = _compute_key_bounds(rows, key, [F.col(group_col), *prefix_cols]).collect()
    values = dict.fromkeys(row[group_col] for row in bounds)
    return {
        value: _build_range_predicate(
            [row for row in bounds if row[group_col] == value], key
        )
        for value in values
    }


def tight_key_range(rows: DataFrame, key: str) -> Column:
    """Like ``key_range``, but with one range per ID prefix, so one old ID does not force scanning years of data."""
    key_str = F.col(key).cast("string")
    for suffix_length in IGNORED_SUFFIX_LENGTHS:
        bounds = _compute_key_bounds(
            rows, key, [F.left(key_str, F.length(key_str) - suffix_length)]
        ).take(MAX_TIGHT_RANGES + 1)
        if len(bounds) <= MAX_TIGHT_RANGES:
            return _build_range_predicate(bounds, key)
    return key_range(rows, key)


def prefilter_by_key_ranges(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prune a large table before a join on sparse keys. All rows whose ``key`` is in ``keys_df`` are kept."""
    return (
        rows
        if is_broadcastable(rows)
        else prefilter_by_keys(rows.filter(tight_key_range(keys_df, key)), keys_df, key)
    )


def _compute_key_bounds(
    rows: DataFrame, key: str, group_cols: list[Column]
) -> DataFrame:
    return rows.groupBy(group_cols).agg(
        F.min(key).alias("lowest"), F.max(key).alias("highest")
    )


def _build_range_predicate(bounds: list[Row], key: str) -> Column:
    predicates = [
        F.col(key).between(row.lowest, row.highest)
        for row in bounds
        if row.lowest is not None
    ]
    return reduce(or_, predicates, F.lit(False))
