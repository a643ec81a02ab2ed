"""Load validation: row counts, referential integrity of the order tables, and drill-down to order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import estimate_distinct_count
from quayside.operators.columns import union_all
from quayside.operators.joins import join_children
from quayside.periods import DateWindow, Day
from quayside.plans.orders.parts import OrderParts
from quayside.sources.tables import Source, SourceTables

ORDER_TABLES = ("order_header", "order_detail", "order_sku", "order_profit")


def compute_control_totals(
    df: DataFrame, group_by: Sequence[Column | str], *sum_columns: str
) -> DataFrame:
    """Compute control totals per group: ``row_count``, distinct ``orders`` and the sum of each of ``sum_columns``."""
    counts = [
        F.count("*").alias("row_count"),
        F.count_distinct("order_id").alias("orders"),
    ]
    return df.groupBy(*group_by).agg(
        *counts, *(F.sum(name).alias(name) for name in sum_columns)
    )


def order_link_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders with a missing header, listing line, stock line or profit row.

    The order facts would drop these or fill in defaults. ``bare_details`` counts listing lines without stock lines, and
    ``stray_sku_lines`` counts orphaned stock lines. The tables are unioned and aggregated instead of joined, so even
    the largest order is partially aggregated in each task before the shuffle.
    """
    tables = SourceTables.of(spark, source)
    listings = tables.read("order_detail").selectExpr(
        "order_id", "id AS order_detail_id", "true AS is_listing"
    )
    stock = (
        tables.read("order_sku")
        .distinct()
        .selectExpr("order_id", "order_detail_id", "false AS is_listing")
    )
    line_stats = (
        listings.union(stock)
        .groupBy("order_id", "order_detail_id")
        .agg(
            F.bool_or("is_listing").alias("has_listing"),
            F.count_if(~F.col("is_listing")).alias("stock_lines"),
        )
    )
    headers = tables.read("order_header").selectExpr("order_id", "true AS is_header")
    profits = tables.read("order_profit").selectExpr("order_id", "true AS is_profit")
    agg_exprs = (
        "count(is_header) > 0 AS has_header",
        "count(is_profit) > 0 AS has_profit",
        "count_if(has_listing) AS details",
        "coalesce(sum(stock_lines), 0) AS sku_lines",
        "count_if(stock_lines = 0) AS bare_details",
        "coalesce(sum(IF(has_listing, 0, stock_lines)), 0) AS stray_sku_lines",
    )
    order_stats = (
        union_all([line_stats, headers, profits])
        .groupBy("order_id")
        .agg(*map(F.expr, agg_exprs))
    )
    return order_stats.filter(
        "NOT (has_header AND has_profit AND details > 0 AND bare_details = 0 AND stray_sku_lines = 0)"
    )


def approx_table_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Return the row count and approximate distinct order count of each order table, as a quick load check.

    Reads a single column and shuffles only one small sketch per task.
    """
    tables = SourceTables.of(spark, source)
    return union_all(
        tables.read(name).select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("estimated_rows"),
            estimate_distinct_count("order_id").alias("estimated_orders"),
        )
        for name in ORDER_TABLES
    )


def sku_sales_lookup(
    spark: SparkSession,
    source: Source,
    *,
    sku: str = "7240417263",
    start: Day = "2024-11-19",
    end: Day = "2024-12-20",
) -> DataFrame:
    """Return all order lines for one SKU paid in a date window, to trace a reported figure back to its source."""
    tables = SourceTables.of(spark, source)
    paid_headers = tables.read("order_header").filter(
        DateWindow.parse(start, end).covers("payment_time")
    )
    orders = paid_headers.selectExpr(
        "order_id",
        "unit",
        "to_date(payment_time) AS update_time",
        "ship_country",
        "warehouse_id",
    )
    lines = OrderParts(tables, orders).stock_lines().filter(F.col("sku") == sku)
    return join_children(orders.distinct(), lines, "order_id").select(
        "sku",
        "order_id",
        "order_detail_id",
        "unit",
        "update_time",
        "ship_country",
        "warehouse_id",
        "quantity",
    )
