"""Marketplace sales of selected listings and ASINs by fulfillment channel: marketplace (FBA) or seller (FBM)."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import month_text
from quayside.functions.numbers import sum_or_zero
from quayside.operators.columns import drop_rows_with_nulls, union_all
from quayside.operators.joins import join_children, keep_listed
from quayside.operators.skew import join_once_per_distinct_row
from quayside.periods import DateWindow, Day
from quayside.plans.dimensions.accounts import with_account_group
from quayside.plans.orders.parts import OrderParts
from quayside.plans.orders.rules import (
    FBA_WAREHOUSE_ID,
    is_marketplace_order,
    is_shipped_by_marketplace,
    is_valid_sale,
)
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables


def get_watched_listings(tables: SourceTables) -> DataFrame:
    """Return the seller SKUs in the 'watch' planning sheet."""
    return drop_rows_with_nulls(tables.sheet("watch").select("seller_sku"))


def get_watched_asins(tables: SourceTables) -> DataFrame:
    """Return the ASINs in the 'asins' planning sheet."""
    return drop_rows_with_nulls(tables.sheet("asins").select("asin"))


def _get_channel_orders(
    tables: SourceTables, channel_filter: Column, purchase_window: DateWindow
) -> DataFrame:
    """Return the headers of a channel's valid marketplace orders, including unpaid orders."""
    order_filter = (
        is_marketplace_order()
        & channel_filter
        & is_valid_sale(waived=("unpaid",))
        & purchase_window.covers("purchase_time")
    )
    orders = tables.read("order_header").filter(
        order_filter & F.isnotnull("account_id")
    )
    return orders.selectExpr(
        "order_id",
        "account_id",
        "to_date(purchase_time) AS purchase_date",
        "purchase_time",
    )


def _join_listing_lines(
    orders: DataFrame, parts: OrderParts, *allowlists: DataFrame
) -> DataFrame:
    """Join orders to their listing lines, keeping lines that have a positive quantity and match all ``allowlists``."""
    listings = parts.listing_lines().select(
        "order_id", "order_detail_id", "seller_sku", "asin", "quantity"
    )
    valid_lines = drop_rows_with_nulls(listings.filter("quantity > 0"))
    lines = join_once_per_distinct_row(
        orders,
        "order_id",
        lambda parents: join_children(parents, valid_lines, "order_id"),
    )
    return reduce(partial(keep_listed, keys_like=listings), allowlists, lines)


def _get_fba_orders(tables: SourceTables, purchase_window: DateWindow) -> DataFrame:
    orders = _get_channel_orders(
        tables, F.col("warehouse_id") == FBA_WAREHOUSE_ID, purchase_window
    )
    return with_account_group(orders, tables, required=True)


def _get_complete_stock_lines(parts: OrderParts) -> DataFrame:
    stock_lines = parts.stock_lines_of_listings()
    return drop_rows_with_nulls(
        stock_lines.selectExpr("order_detail_id", "sku", "quantity AS sku_quantity")
    )


def get_fba_stock_lines(
    tables: SourceTables, purchase_window: DateWindow, listings: DataFrame
) -> DataFrame:
    """Return FBA sales for ``listings`` without deduplication: one row per header, listing line and stock line."""
    orders = _get_fba_orders(tables, purchase_window)
    parts = OrderParts(tables, orders)
    lines = _join_listing_lines(orders, parts, listings)
    return join_children(lines, _get_complete_stock_lines(parts), "order_detail_id")


def _deduplicate_order_listings(lines: DataFrame) -> DataFrame:
    """Keep the maximum quantity per order and listing, since bundles and duplicate rows repeat the quantity."""
    group_keys = ["order_id", "account_name_eu", "seller_sku", "asin", "purchase_date"]
    return lines.groupBy(group_keys).agg(F.max("quantity").alias("quantity"))


def get_fba_sales(
    tables: SourceTables, purchase_window: DateWindow, *allowlists: DataFrame
) -> DataFrame:
    """Return FBA sales matching all ``allowlists``: one row per order and listing that has a stock line.

    Inputs are deduplicated between joins so that duplicates in one table never multiply those in another.
    """
    orders = _get_fba_orders(tables, purchase_window)
    parts = OrderParts(tables, orders)
    lines = _join_listing_lines(orders.distinct(), parts, *allowlists).distinct()
    stock_line_keys = (
        _get_complete_stock_lines(parts).select("order_detail_id").distinct()
    )
    return _deduplicate_order_listings(lines.join(stock_line_keys, "order_detail_id"))


def get_fbm_sales(
    tables: SourceTables, purchase_window: DateWindow, asins: DataFrame
) -> DataFrame:
    """Return the seller-fulfilled listing lines for ``asins``."""
    orders = _get_channel_orders(tables, ~is_shipped_by_marketplace(), purchase_window)
    return _join_listing_lines(orders, OrderParts(tables, orders), asins).drop(
        "order_detail_id"
    )


def fba_orders_for_listings(
    spark: SparkSession,
    source: Source,
    *,
    start: Day = "2023-01-01",
    end: Day = "2025-01-10",
    listings: DataFrame | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Extract FBA sales for the given seller SKUs, one row per order and listing, with the account group name.

    ``listings`` requires a ``seller_sku`` column and defaults to the 'watch' sheet. If ``store`` is given, the
    underlying stock lines are also written to it, in a table named after the date window.
    """
    tables = SourceTables.of(spark, source)
    purchase_window = DateWindow.parse(start, end)
    seller_skus = (
        get_watched_listings(tables)
        if listings is None
        else drop_rows_with_nulls(listings.select("seller_sku"))
    )
    if seller_skus.isEmpty():
        raise ValueError("The list of seller SKUs is empty")
    if store is None:
        return get_fba_sales(tables, purchase_window, seller_skus)
    return _deduplicate_order_listings(
        store.replace(
            f"fba_listing_lines_{purchase_window.tag}",
            get_fba_stock_lines(tables, purchase_window, seller_skus),
        )
    )


def fbm_orders_for_asins(
    spark: SparkSession,
    source: Source,
    *,
    start: Day = "2023-01-01",
    end: Day = "2025-01-10",
    asins: DataFrame | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Extract seller-fulfilled (FBM) sales for the given ASINs and write them to a table named after the date window.

    ``asins`` requires an ``asin`` column and defaults to the 'asins' sheet.
    """
    tables = SourceTables.of(spark, source)
    purchase_window = DateWindow.parse(start, end)
    lines = get_fbm_sales(
        tables,
        purchase_window,
        get_watched_asins(tables) if asins is None else asins.select("asin"),
    )
    return (store or Store.scratch(spark)).replace(
        f"fbm_asin_lines_{purchase_window.tag}", with_account_group(lines, tables)
    )


def asin_channel_split(
    spark: SparkSession,
    source: Source,
    *,
    start: Day = "2023-01-01",
    end: Day = "2025-01-10",
) -> DataFrame:
    """Compare monthly FBA and FBM sales for each watched ASIN, limiting FBA sales to the watched listings."""
    tables = SourceTables.of(spark, source)
    purchase_window = DateWindow.parse(start, end)
    asins = get_watched_asins(tables)
    sales_by_channel = {
        "fba": get_fba_sales(
            tables, purchase_window, asins, get_watched_listings(tables)
        ),
        "fbm": get_fbm_sales(tables, purchase_window, asins),
    }
    month = month_text("purchase_date").alias("month")
    lines = union_all(
        sales.select("asin", month, "order_id", F.col("quantity").alias(channel))
        for channel, sales in sales_by_channel.items()
    )
    order_totals = lines.groupBy("asin", "month", "order_id").agg(
        *(F.sum(channel).alias(channel) for channel in sales_by_channel)
    )
    return order_totals.groupBy("asin", "month").agg(
        *(
            sum_or_zero(channel).alias(f"{channel}_units")
            for channel in sales_by_channel
        ),
        *(F.count(channel).alias(f"{channel}_orders") for channel in sales_by_channel),
    )
