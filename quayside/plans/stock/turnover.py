"""Stock turnover by product source and region, and dormant stock detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import sum_or_zero
from quayside.periods import DateWindow, Day, parse_day
from quayside.plans.dimensions.countries import destination_code, with_region
from quayside.plans.orders.parts import OrderParts, join_stock_lines
from quayside.plans.orders.rules import is_valid_sale
from quayside.plans.stock.value import VALUE_UNIT, get_stock_by_region
from quayside.sources.tables import Source, SourceTables

SKU_REGION_KEYS = ["sku", "country"]


def _get_sold_lines(
    tables: SourceTables, headers: DataFrame, stock_lines: DataFrame
) -> DataFrame:
    """Return positive-quantity stock lines for the valid orders in ``headers``, with region and payment date."""
    headers_with_region = with_region(
        headers.filter(is_valid_sale()), tables, destination_code()
    )
    orders = headers_with_region.select(
        "order_id", "country", F.to_date("payment_time").alias("day")
    )
    return join_stock_lines(orders, stock_lines.filter("quantity > 0"))


def stock_turnover_by_source(
    spark: SparkSession,
    source: Source,
    *,
    start: Day = "2024-11-10",
    end: Day = "2024-12-10",
) -> DataFrame:
    """Compare stock value and turnover of in-house and partner-developed products per region.

    ``sold_value`` is the regional sales of stocked SKUs in the payment window, at purchase price and in units of 10,000
    like ``stock_value``. ``turnover_days`` is the days of supply at that sales rate, or null if there were no sales.
    """
    tables = SourceTables.of(spark, source)
    payment_window = DateWindow.parse(start, end)
    headers = tables.read("order_header").filter(payment_window.covers("payment_time"))
    lines = _get_sold_lines(tables, headers, OrderParts(tables, headers).stock_lines())
    sales = lines.groupBy(SKU_REGION_KEYS).agg(F.sum("quantity").alias("units"))
    stock = (
        get_stock_by_region(tables)
        .groupBy(*SKU_REGION_KEYS, "source", "last_price")
        .agg(F.sum("total_value").alias("value"))
    )
    totals = (
        stock.join(sales, SKU_REGION_KEYS, "left")
        .groupBy("source", "country")
        .agg(
            F.count("*").alias("stocked_skus"),
            F.count("units").alias("selling_skus"),
            F.sum("value").alias("stock_value"),
            (sum_or_zero(F.col("units") * F.col("last_price")) / VALUE_UNIT).alias(
                "sold_value"
            ),
        )
    )
    return totals.withColumn(
        "turnover_days",
        F.try_divide(F.col("stock_value") * payment_window.length, "sold_value"),
    )


def dormant_stock(
    spark: SparkSession, source: Source, *, as_of: Day = "2025-01-10", days: int = 60
) -> DataFrame:
    """List clearance candidates: overseas stock that has not sold in its region for more than ``days`` days.

    ``last_sale`` and ``idle_days`` are null for SKUs that have never sold in the region.
    """
    tables = SourceTables.of(spark, source)
    as_of_date = parse_day(as_of)
    headers = tables.read("order_header").filter(F.col("payment_time") < as_of_date)
    lines = _get_sold_lines(tables, headers, tables.read("order_sku"))
    last_sales = lines.groupBy(SKU_REGION_KEYS).agg(F.max("day").alias("last_sale"))
    overseas_stock = (
        get_stock_by_region(tables)
        .filter("overseas_qty > 0")
        .join(last_sales, SKU_REGION_KEYS, "left")
    )
    idle_days = F.datediff(F.lit(as_of_date), "last_sale")
    return overseas_stock.filter(idle_days.isNull() | (idle_days > days)).select(
        "source",
        "sku",
        "area",
        "country",
        "overseas_qty",
        "overseas_value",
        "last_sale",
        idle_days.alias("idle_days"),
    )
