"""Parse the date windows that analysts enter in the watch sheet and expand them into day and month spines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import day_text, repair_date
from quayside.operators.spines import expand_days, expand_months
from quayside.sources.tables import Source, SourceTables


def parse_requested_windows(tables: SourceTables) -> DataFrame:
    """Return ``window_start`` and ``window_end`` for each watch sheet row. Unparseable dates become null."""
    bounds = [
        repair_date("start_date").alias("window_start"),
        repair_date("end_date").alias("window_end"),
    ]
    return tables.sheet("watch").select("row_id", *bounds)


def date_text_repair(spark: SparkSession, source: Source) -> DataFrame:
    """Parse manually entered window dates, carrying months above 12 into later years, and validate each window."""
    windows = parse_requested_windows(SourceTables.of(spark, source))
    return windows.withColumn("is_valid", F.expr("(window_start < window_end) IS TRUE"))


def window_day_spine(spark: SparkSession, source: Source) -> DataFrame:
    """Expand each requested date window into one row per day."""
    windows = parse_requested_windows(SourceTables.of(spark, source))
    days = expand_days(
        windows, F.col("window_start"), F.col("window_end"), "spine_date"
    )
    return days.select(
        "row_id", "spine_date", day_text("spine_date").alias("date_text")
    )


def window_month_spine(spark: SparkSession, source: Source) -> DataFrame:
    """Expand each requested date window into one row per calendar month that a backfill would load."""
    windows = parse_requested_windows(SourceTables.of(spark, source))
    months = expand_months(
        windows, F.col("window_start"), F.col("window_end"), "month_start"
    )
    return months.select(
        "row_id", "month_start", F.add_months("month_start", 1).alias("month_end")
    )
