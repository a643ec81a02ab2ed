"""Numeric aggregates and parsers for numbers that source systems store as strings."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept 'NaN', 'Infinity', '1d' and hexadecimal numbers.
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def to_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces. Returns null if invalid."""
    value = text.try_cast("double")
    return F.when((F.abs(value) < math.inf) & text.rlike(_DECIMAL_PATTERN), value)


def number_or_zero(text: Column) -> Column:
    """Like ``to_number``, but return 0 for non-numeric strings. Nulls are preserved: they mean missing, not blank."""
    return F.when(text.isNotNull(), F.coalesce(to_number(text), F.lit(0.0)))


def to_whole_number(text: Column) -> Column:
    """Parse an integer in decimal or scientific notation as ``bigint``. Returns null for fractional or invalid input.

    The decimal cast preserves all digits of large numbers, and the double check catches fractions below its scale.
    """
    decimal_value = text.try_cast("decimal(38, 18)")
    return F.when(
        (to_number(text) % 1 == 0) & (decimal_value % 1 == 0),
        decimal_value.try_cast("bigint"),
    )


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def estimate_distinct_count(value: Column | str) -> Column:
    """Estimate the distinct count of non-null values to about 1%, using a HyperLogLog sketch of at most 8 KB."""
    # Hash the values first because the sketch ignores empty strings.
    hashed = F.when(F.isnotnull(value), F.xxhash64(value))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, 13))
