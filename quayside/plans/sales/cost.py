"""Sales reports valued at purchase cost."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import month_text
from quayside.periods import DateWindow, Day, parse_day
from quayside.plans.dimensions.accounts import with_account_group
from quayside.plans.dimensions.products import with_product
from quayside.plans.orders.fba import build_fba_lines
from quayside.plans.orders.overseas import get_stored_overseas_lines
from quayside.plans.orders.parts import OrderParts, join_stock_lines
from quayside.sinks.reports import save_report
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

BUSINESS_UNITS = ("main", "partner", "reseller")


def sales_at_cost(
    spark: SparkSession, source: Source, *, after: Day = "2024-11-10"
) -> DataFrame:
    """Compute the purchase cost per SKU of overseas sales since a given date, across all business units.

    The reseller unit has its own purchase price. Quantities are aggregated first so each price is applied once per SKU.
    """
    tables = SourceTables.of(spark, source)
    is_in_scope = F.col("unit").isin(*BUSINESS_UNITS) & (
        F.col("purchase_time") > parse_day(after)
    )
    orders = (
        tables.read("order_header")
        .filter(is_in_scope)
        .selectExpr("order_id", "unit = 'reseller' AS is_resold")
    )
    child_tables = OrderParts(tables, orders)
    lines = join_stock_lines(
        orders,
        child_tables.stock_lines(),
        among=child_tables.profits().filter("is_oversea = 1"),
    )
    sales = lines.groupBy("sku", "is_resold").agg(F.sum("quantity").alias("units"))
    cost = F.expr("units * coalesce(IF(is_resold, new_price, last_price), 0)")
    return (
        with_product(sales, tables, "last_price", "new_price", "source")
        .groupBy("sku", "source")
        .agg(F.sum(cost).alias("cost_amount"))
        .selectExpr("sku", "cost_amount", "coalesce(source, 'own') AS source")
    )


def yearly_sku_day_sales(
    spark: SparkSession,
    source: Source,
    *,
    year: int = 2023,
    store: Store | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export a year of the main unit's stored overseas sales per SKU, day and destination, with purchase price."""
    tables = SourceTables.of(spark, source)
    payment_window = DateWindow(date(year, 1, 1), date(year + 1, 1, 1))
    lines = get_stored_overseas_lines(
        tables, store or Store.scratch(spark), payment_window
    )
    group_keys = ["sku", "ship_country", "update_time"]
    sales = lines.groupBy(group_keys).agg(
        month_text("update_time").alias("month"),
        F.sum("sku_quantity").alias("quantity"),
    )
    return save_report(with_product(sales, tables, "last_price"), output)


def fba_monthly_sales_at_cost(
    spark: SparkSession,
    source: Source,
    *,
    start: Day = "2020-01-01",
    end: Day = "2025-01-10",
) -> DataFrame:
    """Aggregate monthly FBA units and purchase cost by account group, listing and stock SKU."""
    tables = SourceTables.of(spark, source)
    lines = with_account_group(
        build_fba_lines(tables, DateWindow.parse(start, end)), tables, required=True
    )
    group_keys = [
        "account_name_eu",
        "seller_sku",
        "asin",
        "sku",
        month_text("update_time").alias("month"),
    ]
    sales = lines.groupBy(*group_keys).agg(
        F.sum("sku_quantity").alias("order_quantity")
    )
    return with_product(sales, tables, "last_price").withColumn(
        "cost_amount", F.expr("order_quantity * last_price")
    )
