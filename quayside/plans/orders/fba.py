"""The main unit's marketplace-fulfilled (FBA) orders, at stock SKU grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.columns import drop_rows_with_nulls
from quayside.operators.joins import join_children
from quayside.operators.skew import join_once_per_distinct_row
from quayside.periods import DateWindow, Day
from quayside.plans.dimensions.warehouses import with_warehouse_attributes
from quayside.plans.orders.parts import OrderParts
from quayside.plans.orders.rules import (
    is_marketplace_order,
    is_shipped_by_marketplace,
    is_valid_sale,
)
from quayside.sources.tables import Source, SourceTables


def build_fba_lines(tables: SourceTables, purchase_window: DateWindow) -> DataFrame:
    """Build one row per FBA order, listing line and stock line.

    Resends and zero-price orders are included because they also consume stock. Rows containing nulls are dropped.
    """
    is_fba_sale = (
        is_marketplace_order()
        & is_shipped_by_marketplace()
        & is_valid_sale(waived=("zero_price", "resend"))
    )
    orders = tables.read("order_header").filter(
        is_fba_sale & purchase_window.covers("purchase_time")
    )
    child_tables = OrderParts(tables, orders)
    listings = (
        child_tables.listing_lines()
        .filter("quantity > 0")
        .withColumnRenamed("quantity", "seller_sku_quantity")
    )
    stock = child_tables.stock_lines_of_listings().selectExpr(
        "order_detail_id", "sku", "quantity AS sku_quantity"
    )

    def join_lines(headers: DataFrame) -> DataFrame:
        return join_children(
            join_children(headers, listings, "order_id"), stock, "order_detail_id"
        )

    return drop_rows_with_nulls(
        join_once_per_distinct_row(orders, "order_id", join_lines).selectExpr(
            "order_id",
            "account_id",
            "to_date(purchase_time) AS update_time",
            "purchase_time",
            "seller_sku",
            "asin",
            "seller_sku_quantity",
            "sku",
            "sku_quantity",
            "warehouse_id",
        )
    )


def fba_order_fact(
    spark: SparkSession,
    source: Source,
    *,
    start: Day = "2020-01-01",
    end: Day = "2025-01-10",
) -> DataFrame:
    """Build the valid FBA order lines for a purchase window across all order shards, with warehouse attributes."""
    tables = SourceTables.of(spark, source)
    return with_warehouse_attributes(
        build_fba_lines(tables, DateWindow.parse(start, end)), tables
    )
