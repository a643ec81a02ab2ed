"""High-margin sales velocity per SKU and region, used for restock planning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.numbers import sum_or_zero
from quayside.functions.text import replace_all
from quayside.operators.spines import fill_day_gaps
from quayside.periods import Day
from quayside.plans.dimensions.countries import DEPOT_COUNTRIES, with_region
from quayside.plans.orders.datasets import OrderSelection, get_order_lines
from quayside.sinks.reports import save_report
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

SKU_REGION_KEYS = ["sku", "country"]

# Minimum profit rate for a sale to be included. Lower-margin sales do not justify restocking.
HIGH_MARGIN_THRESHOLD = 0.28

# Days before the as-of date to read, and to count as recent. Velocity is averaged over seven selling days.
LOOKBACK_DAYS = 31
RECENT_DAYS = 30
DAYS_PER_WEEK = 7


def daily_sales(
    tables: SourceTables,
    store: Store | None,
    selection: OrderSelection,
    min_rate: float,
) -> DataFrame:
    """Sum units sold at or above ``min_rate`` per SKU, region and payment date, across all business units."""
    lines = get_order_lines(tables, store, selection).filter(
        F.col("profit_rate") >= min_rate
    )
    lines_with_region = with_region(
        lines, tables, replace_all(F.upper("ship_country"), DEPOT_COUNTRIES)
    )
    return lines_with_region.groupBy(*SKU_REGION_KEYS, "update_time").agg(
        F.sum("units").alias("quantity")
    )


def with_recency_rank(daily_totals: DataFrame) -> DataFrame:
    """Rank selling days per SKU and region, most recent first. Assumes at most one row per group and day."""
    return daily_totals.withColumn(
        "sort_id",
        F.row_number().over(
            Window.partitionBy(SKU_REGION_KEYS).orderBy(F.desc("update_time"))
        ),
    )


def aggregate_velocity(ranked_sales: DataFrame, as_of: date) -> DataFrame:
    """Compute total recent sales per SKU and region, and the average over the last seven selling days in that period.

    Days without sales are skipped so that a stockout is not mistaken for low demand.
    """
    recent_quantity = F.when(
        F.col("update_time") >= as_of - timedelta(RECENT_DAYS), F.col("quantity")
    )
    return ranked_sales.groupBy(SKU_REGION_KEYS).agg(
        (
            sum_or_zero(F.when(F.col("sort_id") <= DAYS_PER_WEEK, recent_quantity))
            / DAYS_PER_WEEK
        ).alias("daily_sales_7d"),
        sum_or_zero(recent_quantity).alias("sales_30d"),
    )


def compute_sales_velocity(
    tables: SourceTables,
    store: Store | None,
    selection: OrderSelection,
    min_rate: float,
) -> DataFrame:
    """Compute sales velocity as of the end of the payment window, without writing intermediate tables."""
    return aggregate_velocity(
        with_recency_rank(daily_sales(tables, store, selection, min_rate)),
        selection.paid.end,
    )


def _write_ranked_sales(
    daily_totals: DataFrame, store: Store, as_of: date
) -> DataFrame:
    # Include the keys in the sort order to avoid skew: a high-volume day is split across several tasks.
    stored_totals = store.replace(
        "daily_sales", daily_totals.orderBy(F.desc("update_time"), *SKU_REGION_KEYS)
    )
    return store.replace(
        f"daily_sales_ranked_{as_of:%Y%m%d}", with_recency_rank(stored_totals)
    )


def daily_sales_recency(
    spark: SparkSession,
    source: Source,
    *,
    as_of: Day | None = None,
    load_window: Sequence[str] | None = None,
    min_rate: float = HIGH_MARGIN_THRESHOLD,
    store: Store | None = None,
) -> DataFrame:
    """Aggregate daily high-margin sales per SKU and region, rank the days by recency, and write both tables."""
    selection = OrderSelection.before(as_of, LOOKBACK_DAYS, load_window)
    daily_totals = daily_sales(
        SourceTables.of(spark, source), store, selection, min_rate
    )
    return _write_ranked_sales(
        daily_totals, store or Store.scratch(spark), selection.paid.end
    )


def sales_velocity(
    spark: SparkSession,
    source: Source,
    *,
    as_of: Day | None = None,
    load_window: Sequence[str] | None = None,
    min_rate: float = HIGH_MARGIN_THRESHOLD,
    store: Store | None = None,
    output: str | None = None,
) -> DataFrame:
    """Report high-margin sales velocity per SKU and region, from the stored order datasets of all business units."""
    store = store or Store.scratch(spark)
    selection = OrderSelection.before(as_of, LOOKBACK_DAYS, load_window)
    daily_totals = daily_sales(
        SourceTables.of(spark, source), store, selection, min_rate
    )
    ranked_sales = _write_ranked_sales(daily_totals, store, selection.paid.end)
    return save_report(aggregate_velocity(ranked_sales, selection.paid.end), output)


def daily_sales_gap_fill(
    spark: SparkSession,
    source: Source,
    *,
    as_of: Day | None = None,
    load_window: Sequence[str] | None = None,
    min_rate: float = HIGH_MARGIN_THRESHOLD,
    store: Store | None = None,
) -> DataFrame:
    """Fill date gaps in daily high-margin sales per SKU and region, and add a seven-calendar-day moving average."""
    selection = OrderSelection.before(as_of, LOOKBACK_DAYS, load_window)
    daily_totals = daily_sales(
        SourceTables.of(spark, source), store, selection, min_rate
    )
    rolling_window = (
        Window.partitionBy(SKU_REGION_KEYS)
        .orderBy("update_time")
        .rowsBetween(1 - DAYS_PER_WEEK, 0)
    )
    quantity = F.coalesce("quantity", F.lit(0))
    return fill_day_gaps(
        daily_totals, SKU_REGION_KEYS, "update_time", "quantity", selection.paid
    ).select(
        *SKU_REGION_KEYS,
        "update_time",
        quantity.alias("quantity"),
        F.isnotnull("quantity").alias("had_sales"),
        (F.sum(quantity).over(rolling_window) / DAYS_PER_WEEK).alias("average_7d"),
    )
