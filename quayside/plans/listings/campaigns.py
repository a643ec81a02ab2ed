"""Sales and profit metrics for clearance campaigns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.numbers import sum_or_zero
from quayside.operators.columns import drop_rows_with_nulls
from quayside.operators.joins import Lookup, join_lookups
from quayside.periods import Day, parse_day
from quayside.plans.listings import profit
from quayside.plans.listings.clearance import get_clearance_periods
from quayside.plans.orders.rules import is_marketplace_order, is_valid_sale
from quayside.sources.tables import Source, SourceTables

LISTING_KEYS = ["account_id", "seller_sku"]


def merge_clearance_periods(tables: SourceTables, as_of: date) -> DataFrame:
    """Merge each listing's overlapping or adjacent clearance periods, truncated at ``as_of``.

    Periods are pre-aggregated so that each window partition holds one row per start date.
    """
    periods = drop_rows_with_nulls(get_clearance_periods(tables), LISTING_KEYS)
    truncated_periods = periods.withColumn(
        "end_date", F.least("end_date", F.lit(as_of))
    ).filter("start_date < end_date")
    longest_periods = truncated_periods.groupBy(*LISTING_KEYS, "start_date").agg(
        F.max("end_date").alias("end_date")
    )
    listing_window = Window.partitionBy(LISTING_KEYS).orderBy("start_date")
    previous_max_end = F.max("end_date").over(
        listing_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_periods = longest_periods.withColumn(
        "after_gap", F.col("start_date") > previous_max_end
    )
    campaign_periods = flagged_periods.withColumn(
        "campaign", F.count_if("after_gap").over(listing_window)
    )
    bounds = [
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
    ]
    return (
        campaign_periods.groupBy(*LISTING_KEYS, "campaign")
        .agg(*bounds)
        .drop("campaign")
    )


def aggregate_daily_listing_sales(tables: SourceTables, as_of: date) -> DataFrame:
    """Aggregate valid orders, units and monitored profit by account, listing and purchase ``day``."""
    headers = tables.read("order_header").filter(
        is_valid_sale() & (F.col("purchase_time") < as_of)
    )
    day = F.to_date("purchase_time").alias("day")
    is_monitored = is_marketplace_order().alias("is_monitored")
    orders = headers.select("order_id", "account_id", day, is_monitored).distinct()
    details = (
        tables.read("order_detail")
        .filter("quantity > 0")
        .select("id", *profit.ORDER_LINE_KEYS, "quantity")
        .distinct()
    )
    line_units = details.groupBy(profit.ORDER_LINE_KEYS).agg(
        F.sum("quantity").alias("units")
    )
    lines_with_profit = line_units.join(
        profit.get_monitored_profit(tables), profit.ORDER_LINE_KEYS, "left"
    )
    lines = join_lookups(
        lines_with_profit,
        [Lookup(orders, ["order_id"])],
        "inner",
        keys_like=tables.read("order_detail"),
    )
    return lines.groupBy(*LISTING_KEYS, "day").agg(
        F.count("*").alias("orders"),
        F.sum("units").alias("units"),
        F.sum(F.when(F.col("is_monitored"), F.col("net_profit"))).alias("net_profit"),
    )


def clearance_campaign_results(
    spark: SparkSession, source: Source, *, as_of: Day = "2025-01-10"
) -> DataFrame:
    """Merge each listing's clearance periods into campaigns and report sales and profit per campaign.

    ``units_before`` covers a period of equal length immediately before the campaign. ``net_profit`` is null if no order
    has a known profit. Sales are pre-aggregated before the join to limit skew, so even a best seller contributes at
    most one row per day.
    """
    tables = SourceTables.of(spark, source)
    as_of = parse_day(as_of)
    campaigns = merge_clearance_periods(tables, as_of)
    daily_sales = aggregate_daily_listing_sales(tables, as_of).withColumnsRenamed(
        {key: f"sold_{key}" for key in LISTING_KEYS}
    )
    join_condition = F.expr(
        "account_id = sold_account_id AND seller_sku = sold_seller_sku"
        " AND day < end_date AND datediff(start_date, day) <= datediff(end_date, start_date)"
    )
    is_in_campaign = F.col("day") >= F.col("start_date")
    return (
        campaigns.join(daily_sales, join_condition, "left")
        .groupBy(campaigns.columns)
        .agg(
            sum_or_zero(F.when(is_in_campaign, F.col("orders"))).alias("orders"),
            sum_or_zero(F.when(is_in_campaign, F.col("units"))).alias("units"),
            sum_or_zero(F.when(~is_in_campaign, F.col("units"))).alias("units_before"),
            F.sum(F.when(is_in_campaign, F.col("net_profit"))).alias("net_profit"),
        )
    )
