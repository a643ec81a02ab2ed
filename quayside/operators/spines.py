"""Date spines: expand date ranges into one row per day or month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.periods import DateWindow


def expand_days(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per day in ``[start, end)``. An empty range produces no rows."""
    offsets = F.when(start < end, F.sequence(F.lit(0), F.datediff(end, start) - 1))
    return df.withColumn(output_col, F.explode(offsets)).withColumn(
        output_col, F.date_add(start, output_col)
    )


def expand_months(
    df: DataFrame, start: Column, end: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per month start, from the month of ``start`` to that of ``end`` (exclusive).

    The start month is always included. A null date produces no rows.
    """
    months_apart = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    offsets = F.when(
        months_apart.isNotNull(),
        F.sequence(F.lit(0), F.greatest(months_apart - 1, F.lit(0))),
    )
    return df.withColumn(output_col, F.explode(offsets)).withColumn(
        output_col, F.add_months(F.trunc(start, "month"), output_col)
    )


def fill_day_gaps(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_col: str,
    window: DateWindow,
) -> DataFrame:
    """Return one row per key and day in ``window``, with a null ``value_col`` on missing days.

    ``df`` must have at most one row per key and day, which bounds each key's series to the window length.
    """
    values_by_day = F.map_from_entries(F.collect_list(F.struct(date_col, value_col)))
    series = (
        df.filter(window.covers(date_col))
        .groupBy(*keys)
        .agg(values_by_day.alias("_by_day"))
    )
    spine = expand_days(series, F.lit(window.start), F.lit(window.end), date_col)
    return spine.select(
        *keys, date_col, F.try_element_at("_by_day", date_col).alias(value_col)
    )
