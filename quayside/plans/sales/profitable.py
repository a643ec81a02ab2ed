"""Profitable sales by SKU and region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import sum_or_zero, to_number
from quayside.periods import DateWindow, Day
from quayside.plans.dimensions.countries import destination_code, with_region
from quayside.plans.dimensions.products import ASSUMED_PRICE, with_product
from quayside.plans.orders.datasets import OrderSelection, get_order_lines
from quayside.plans.orders.parts import OrderParts, join_stock_lines
from quayside.plans.orders.rules import settled_or_estimated_rate
from quayside.sinks.reports import save_report
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

# Profit reports list Estonia separately, although planning groups it with Europe.
SEPARATELY_REPORTED_COUNTRIES = ("爱沙尼亚",)


def aggregate_profitable_units(
    tables: SourceTables, purchase_window: DateWindow
) -> DataFrame:
    """Sum ``quantity`` by region and SKU for overseas orders with a positive profit rate."""
    is_profitable_overseas = (F.col("is_oversea") == 1) & (
        to_number(settled_or_estimated_rate()) > 0
    )
    headers = tables.read("order_header").filter(
        purchase_window.covers("purchase_time")
    )
    orders = with_region(
        headers, tables, F.upper("ship_country"), SEPARATELY_REPORTED_COUNTRIES
    ).select("order_id", "country")
    child_tables = OrderParts(tables, headers)
    lines = join_stock_lines(
        orders,
        child_tables.stock_lines().filter("sku IS NOT NULL"),
        child_tables.profits().filter(is_profitable_overseas),
    )
    return lines.groupBy("country", "sku").agg(
        sum_or_zero("quantity").alias("quantity")
    )


def positive_profit_sales(
    spark: SparkSession,
    source: Source,
    *,
    start: Day = "2024-11-10",
    end: Day = "2024-12-10",
) -> DataFrame:
    """Aggregate units and purchase cost by SKU and region for profitable overseas sales in a purchase window."""
    tables = SourceTables.of(spark, source)
    sales = with_product(
        aggregate_profitable_units(tables, DateWindow.parse(start, end)),
        tables,
        "last_price",
        "source",
    )
    price = F.coalesce("last_price", F.lit(ASSUMED_PRICE))
    amount = F.col("quantity") * price
    return sales.select(
        "country",
        "sku",
        "quantity",
        price.alias("last_price"),
        amount.alias("amount"),
        "source",
    )


def total_vs_profitable_sales(
    spark: SparkSession,
    source: Source,
    *,
    start: Day | None = None,
    end: Day | None = None,
    load_window: Sequence[str] | None = None,
    above_rate: float = 0.16,
    store: Store | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compare total units with units sold above a profit rate by SKU and region, then store and export the result."""
    tables = SourceTables.of(spark, source)
    selection = OrderSelection.between(start, end, load_window)
    lines = with_region(
        get_order_lines(tables, store, selection),
        tables,
        destination_code(),
        SEPARATELY_REPORTED_COUNTRIES,
    )
    totals = lines.groupBy("country", "sku").agg(
        F.sum("units").alias("quantity"),
        sum_or_zero(F.when(F.col("profit_rate") > above_rate, F.col("units"))).alias(
            "profitable_quantity"
        ),
    )
    totals_with_prices = with_product(totals, tables, "last_price", "source")
    return save_report(
        (store or Store.scratch(spark)).replace("profitable_sales", totals_with_prices),
        output,
    )
