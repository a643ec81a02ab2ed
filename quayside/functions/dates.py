"""Lenient date parsing and date formatting, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Manually entered year-month-day: leading zeros are optional and spaces are ignored.
DATE_PATTERN = " *([0-9]+) *- *([0-9]+) *- *([0-9]+) *"


def repair_date(text: Column | str) -> Column:
    """Parse a manually entered date, rolling months above 12 into later years: ``2023-13-01`` becomes 2024-01-01.

    Days never roll over. Returns null unless the result is a valid date in the years 1 to 9999.
    """
    year, month, day = (
        F.regexp_extract(text, rf"\A{DATE_PATTERN}\z", group).try_cast("int")
        for group in (1, 2, 3)
    )
    month_overflows = month > 12
    year = F.when(month_overflows, year + F.floor(month / 12)).otherwise(year)
    month = F.when(month_overflows, month % 12).otherwise(month)
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(
        year.try_cast("int"), month, day, zero, zero, zero
    )
    return F.when(year.between(1, 9999), F.to_date(midnight))


def leading_date(text: Column | str) -> Column:
    """Parse a string's ``YYYY-MM-DD`` prefix, ignoring the rest. Returns null if there is no valid date prefix."""
    return F.regexp_extract(text, r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast("date")


def day_text(moment: Column | str) -> Column:
    """Format a date or timestamp as ``YYYY-MM-DD``."""
    return F.to_date(moment).cast("string")


def month_text(moment: Column | str) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return F.substring_index(day_text(moment), "-", 2)


def iso_week_text(moment: Column | str, template: str = "%d-%02d周") -> Column:
    """Format the ISO week-year and week with ``template``: 2024-12-30 becomes ``2025-01周``. Preserves nulls."""
    day = F.to_date(moment)
    return F.when(
        day.isNotNull(),
        F.format_string(
            template, F.extract(F.lit("YEAROFWEEK"), day), F.weekofyear(day)
        ),
    )


def descending_timestamp_key(moment: str) -> Column:
    """Return an ascending sort key that orders a ``TIMESTAMP_NTZ`` column from latest to earliest."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") - F.col(moment)
