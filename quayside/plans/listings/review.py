"""Monthly performance review of watched listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import sum_or_zero
from quayside.periods import DateWindow
from quayside.plans.listings import clearance, traffic
from quayside.plans.listings.profit import LOSS_CLASS, PROFIT_CLASS, with_profit_class
from quayside.plans.listings.sales import get_fba_sales, get_watched_listings
from quayside.sources.tables import Source, SourceTables


def _sum_units_for_class(order_class: str) -> Column:
    return sum_or_zero(
        F.when(F.col("order_class").endswith(order_class), F.col("quantity"))
    )


def listing_month_review(
    spark: SparkSession, source: Source, *, month: str = "2024-12"
) -> DataFrame:
    """Report units by profit class, sessions and clearance days for watched listings with FBA sales in a month."""
    tables = SourceTables.of(spark, source)
    window = DateWindow.month(month)
    sales = with_profit_class(
        get_fba_sales(tables, window, get_watched_listings(tables)), tables
    )
    totals = sales.groupBy(traffic.TRAFFIC_KEYS).agg(
        F.count("order_id").alias("orders"),
        F.sum("quantity").alias("units"),
        _sum_units_for_class(PROFIT_CLASS).alias("profit_units"),
        _sum_units_for_class(LOSS_CLASS).alias("loss_units"),
    )
    sessions = traffic.aggregate_sessions_by_group(
        traffic.get_monthly_traffic(tables, window), tables
    )
    clearance_days = clearance.count_clearance_days_by_group(
        clearance.count_clearance_days_by_account(tables, window), tables
    )
    return (
        totals.join(sessions, traffic.TRAFFIC_KEYS, "left")
        .join(clearance_days, clearance.GROUP_LISTING_KEYS, "left")
        .select(
            *totals.columns,
            "sessions",
            F.coalesce("clearance_days", F.lit(0)).alias("clearance_days"),
        )
    )
