"""Joins that handle skewed keys.

Adaptive query execution (AQE) only splits a hot key when both sides come directly from a shuffle: not after an
aggregation or another join on the same key, and never on the nullable side of an outer join. These joins therefore salt
hot keys explicitly.

A side is broadcast only after its input size has been checked. Above the size limit, every broadcast join falls back to
an equivalent shuffle join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.columns import blank, quoted
from quayside.operators.sizes import is_broadcastable, scanned_bytes
from quayside.operators.skew import SALT_COLUMN, HotKeys

# Dimensions such as warehouses, accounts and code maps are normally kilobytes. Larger ones get no broadcast hint.
DIMENSION_BYTES = 8 * 1024 * 1024


class Lookup(NamedTuple):
    """A lookup table and its join keys."""

    facts: DataFrame
    on: list[str]


def join_dimension(
    rows: DataFrame, dimension: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a fixed-size dimension table, broadcasting it when small enough to avoid shuffling ``rows``."""
    can_broadcast = scanned_bytes(dimension) <= DIMENSION_BYTES
    return rows.join(F.broadcast(dimension) if can_broadcast else dimension, on, how)


def map_code_to_label(
    rows: DataFrame,
    code: Column,
    code_map: DataFrame,
    into: str,
    default: Column | None = None,
) -> DataFrame:
    """Look up ``code`` in ``code_map`` and write its ``label`` to column ``into``, falling back to ``default``."""
    mapping = code_map.selectExpr("code AS _code", "label AS _label")
    labelled = join_dimension(rows.withColumn("_code", code), mapping, "_code")
    label = F.col("_label") if default is None else F.coalesce("_label", default)
    return labelled.withColumn(into, label).drop("_code", "_label")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the keys in a small ``keys_df`` with a broadcast semi-join.

    This is only an optimization ahead of a join with ``keys_df``. If it would require a shuffle, all rows are kept.
    """
    if is_broadcastable(rows) or not is_broadcastable(keys_df):
        return rows
    return rows.join(F.broadcast(keys_df.select(key).distinct()), key, "left_semi")


def keep_listed(
    rows: DataFrame, listed: DataFrame, *, keys_like: DataFrame | None = None
) -> DataFrame:
    """Keep the rows that match a row of ``listed`` on all of its columns. ``listed`` can be any size."""
    # Catalyst pushes semi-joins down to the scan. That helps with a small list, but a large one would shuffle all rows.
    how = "left_semi" if is_broadcastable(listed) else "inner"
    return join_lookups(
        rows, [Lookup(listed.distinct(), listed.columns)], how, keys_like=keys_like
    ).select(rows.columns)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table to ``rows``, whose join keys may be skewed. ``how`` is left, inner, semi or anti."""
    return join_lookups(
        rows, [Lookup(lookup_df, [on] if isinstance(on, str) else on)], how
    )


def join_lookups(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    how: str = "left",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Like ``join_lookup``, for several lookups that share the same first join key.

    Small lookups are broadcast. For the rest, hot keys in ``rows`` are detected and salted once for all joins.
    If ``rows`` is expensive to compute, pass the source table of its keys as ``keys_like`` to sample that instead.
    """
    small_lookups, large_lookups = [], []
    for lookup in lookups:
        (small_lookups if is_broadcastable(lookup.facts) else large_lookups).append(
            lookup
        )
    hot = (
        HotKeys.find(rows if keys_like is None else keys_like, large_lookups[0].on[0])
        if large_lookups
        else None
    )
    if hot:
        rows = hot.spread(rows)
        large_lookups = [
            Lookup(hot.copy(lookup_df), [*on, SALT_COLUMN])
            for lookup_df, on in large_lookups
        ]
    # Consecutive joins on the same keys reuse a single shuffle of the rows.
    for lookup_df, on in sorted(
        large_lookups, key=lambda lookup: lookup.on, reverse=True
    ):
        rows = rows.join(lookup_df, on, how)
    for lookup_df, on in small_lookups:
        rows = rows.join(F.broadcast(lookup_df), on, how)
    return rows.drop(SALT_COLUMN) if hot else rows


def join_children(
    parents: DataFrame, children: DataFrame, *keys: str, hot: HotKeys | None = None
) -> DataFrame:
    """Inner-join parents to their children (one-to-many), salting hot keys.

    Unless ``hot`` is provided, hot keys are detected on the first join key of ``children``. For heavily duplicated
    parents, see ``skew.join_once_per_distinct_row``.
    """
    if hot := HotKeys.find(children, keys[0]) if hot is None else hot:
        return (
            hot.copy(parents)
            .join(hot.spread(children), [*keys, SALT_COLUMN])
            .drop(SALT_COLUMN)
        )
    return parents.join(children, list(keys))


def join_children_or_defaults(
    parents: DataFrame,
    children: DataFrame,
    *keys: str,
    stay_null: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Like ``join_children``, but keep each unmatched parent as one row with default child values.

    Defaults are ``''``, 0 and 1970-01-01, except for columns in ``stay_null``. Nulls in matched children are preserved,
    so a missing row remains distinguishable from a missing value.
    """
    flagged = children.filter(F.isnotnull(keys[0])).selectExpr("*", "true AS _matched")
    if hot := HotKeys.find(flagged, keys[0]) if hot is None else hot:
        # A hot key always has children, so drop its unmatched parent replicas instead of treating them as childless.
        salted_join = hot.copy(parents).join(
            hot.spread(flagged), [*keys, SALT_COLUMN], "left"
        )
        joined = salted_join.filter(F.col("_matched") | ~hot.is_hot)
    else:
        joined = parents.join(flagged, list(keys), "left")
    fill_exprs = {
        field.name: F.expr(
            f"IF(_matched, {quoted(field.name)}, {blank(field.dataType)})"
        )
        for field in children.schema
        if field.name not in keys and field.name not in stay_null
    }
    return joined.withColumns(fill_exprs).drop("_matched", SALT_COLUMN)
