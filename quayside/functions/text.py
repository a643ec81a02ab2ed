"""Clean and parse SKUs, account names and identifiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal substring replacements in order."""
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def clean_sku(typed: Column | str) -> Column:
    """Remove comments and all whitespace, including full-width and non-breaking spaces, from a manually entered SKU.

    A comment runs from an ASCII ``(`` to the end of the line.
    """
    return F.regexp_replace(typed, r"\([^\n]*|\p{IsWhite_Space}+", "")


def chinese_characters(text: Column | str) -> Column:
    """Keep only common Chinese characters (CJK Unified Ideographs), preserving their order."""
    return F.regexp_replace(text, r"[^一-鿿]+", "")


def get_split_part(text: Column, separator: str, index: int) -> Column:
    """Split on a literal separator and return the part at the zero-based ``index``, or null if out of range."""
    return F.get(F.split(text, rf"\Q{separator}\E"), index)


def parse_listing_identifier(identifier: Column) -> dict[str, Column]:
    """Parse an ``account$seller_sku$x-asin@sku`` identifier. A missing field is null and does not affect the others."""
    return {
        "listing_key": get_split_part(identifier, "@", 0),
        "account_name": get_split_part(identifier, "$", 0),
        "seller_sku": get_split_part(identifier, "$", 1),
        "asin": get_split_part(
            get_split_part(get_split_part(identifier, "$", 2), "@", 0), "-", 1
        ),
        "sku": get_split_part(identifier, "@", 1),
    }


def is_whole_json(text: Column) -> Column:
    """Check whether the entire string is a single valid JSON value. Duplicate object keys are allowed.

    Spark's parser ignores trailing content after the first value. The string is therefore parsed twice, wrapped in an
    object and in an array: any trailing content that is valid in one is a syntax error in the other.
    """
    options = {
        "allowSingleQuotes": "false",
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": "broken",
    }

    def parses_when_wrapped(prefix: str, suffix: str) -> Column:
        return F.from_json(
            F.concat(F.lit(prefix), text, F.lit(suffix)), "broken string", options
        )["broken"].isNull()

    return (
        text.isNotNull()
        & parses_when_wrapped('{"value":', "}")
        & parses_when_wrapped('{"value":[', "]}")
    )
