"""The main unit's orders shipped from overseas warehouses, including profit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import number_or_zero, to_number
from quayside.operators.columns import drop_rows_with_nulls
from quayside.operators.joins import join_children_or_defaults, join_dimension
from quayside.periods import DateWindow, Day
from quayside.plans.dimensions.warehouses import (
    OVERSEAS_TYPES,
    with_warehouse_attributes,
)
from quayside.plans.orders.parts import OrderParts, with_run_id, get_unit_headers
from quayside.plans.orders.rules import (
    ORDER_STATUS_CANCELLED,
    REFUND_STATUS_FULL,
    status_label,
)
from quayside.sinks.partitioned import DayTable
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

DATASET = "overseas_order"

_HEADER_COLUMNS = (
    "update_time",
    "order_id",
    "ship_country",
    "warehouse_id",
    "platform_code",
    "account_id",
    "payment_time",
)
_LINE_COLUMNS = (
    *_HEADER_COLUMNS,
    "complete_status",
    "seller_sku",
    "seller_sku_quantity",
    "total_price",
    "true_shipping_fee",
    "profit",
    "profit_rate",
    "sku",
    "sku_quantity",
    "sales_status",
)
COLUMNS = (*_LINE_COLUMNS, "warehouse_name", "warehouse_code", "warehouse_type", "area")


def overseas_lines(
    tables: SourceTables,
    paid: DateWindow | None = None,
    parts: OrderParts | None = None,
) -> DataFrame:
    """Build one row per order, listing line and stock line, optionally filtered to a payment window.

    Orders without lines or profit are kept with default values. Order-level price and profit repeat on every line.
    Rows synced twice are deduplicated after each join, where it needs no extra shuffle and happens before the next
    join can multiply the duplicates.
    """
    headers = _get_overseas_headers(tables, paid)
    parts = parts or OrderParts(tables, headers)
    profits = parts.profits().select(
        "order_id", "total_price", "true_shipping_fee", _settled_or_estimated_profit()
    )
    listings = parts.listing_lines().selectExpr(
        "order_id", "order_detail_id", "seller_sku", "quantity AS seller_sku_quantity"
    )
    stock = parts.stock_lines_of_listings().withColumnsRenamed(
        {"order_id": "sku_order_id", "quantity": "sku_quantity"}
    )
    orders = join_children_or_defaults(
        headers.distinct(), profits, "order_id", hot=parts.hot_profits()
    ).distinct()
    lines = join_children_or_defaults(
        orders,
        listings,
        "order_id",
        stay_null=["order_detail_id"],
        hot=parts.hot_listing_lines(),
    ).distinct()
    # Salt null join keys so that orders without lines are not all shuffled to a single task.
    salted_dfs = [
        df.selectExpr("*", "IF(order_detail_id IS NULL, hash(*), 0) AS apart")
        for df in (lines, stock)
    ]
    lines = join_children_or_defaults(
        *salted_dfs, "order_detail_id", "apart", hot=parts.hot_stock_lines()
    ).distinct()
    non_null_lines = drop_rows_with_nulls(
        lines.drop("order_detail_id", "sku_order_id", "apart")
    )
    parsed_lines = non_null_lines.withColumns(
        {name: number_or_zero(F.col(name)) for name in ("total_price", "profit")}
    )
    lines_with_rate = parsed_lines.withColumn(
        "profit_rate", F.expr("IF(total_price = 0, 0, profit / total_price)")
    )
    return with_warehouse_attributes(
        lines_with_rate.withColumn("complete_status", status_label()).select(
            *_LINE_COLUMNS
        ),
        tables,
    )


def _get_overseas_headers(tables: SourceTables, paid: DateWindow | None) -> DataFrame:
    """Return the headers of overseas warehouse orders, excluding cancelled and fully refunded orders."""
    orders = get_unit_headers(tables, "main").filter(
        f"order_status != {ORDER_STATUS_CANCELLED} AND refund_status != {REFUND_STATUS_FULL}"
    )
    if paid is not None:
        orders = orders.filter(paid.covers("payment_time"))
    overseas_warehouses = warehouses_abroad(tables)
    return join_dimension(
        orders, overseas_warehouses, "warehouse_id", "left_semi"
    ).select(*_HEADER_COLUMNS, "order_status")


def warehouses_abroad(tables: SourceTables) -> DataFrame:
    """Return the IDs of the overseas warehouses covered by this dataset."""
    return (
        tables.read("warehouses")
        .filter(F.col("type").isin(*OVERSEAS_TYPES))
        .selectExpr("id AS warehouse_id")
    )


def _settled_or_estimated_profit() -> Column:
    """Return ``profit`` as a string: the settled value once a shipping fee has been billed, otherwise the estimate."""
    is_settled = to_number(F.col("true_shipping_fee")) > 0
    estimate = F.coalesce("profit_new1", F.lit("0"))
    return (
        F.when(is_settled, F.col("true_profit_new1"))
        .otherwise(estimate)
        .alias("profit")
    )


def load_overseas_orders(
    tables: SourceTables, store: Store, paid: DateWindow, run: int | None = None
) -> DayTable:
    """Overwrite the stored partitions for a payment window. Partitions that no longer have orders are cleared."""
    dataset = DayTable(store, DATASET)
    dataset.replace_days(paid, with_run_id(overseas_lines(tables, paid), run))
    return dataset


def get_stored_overseas_lines(
    tables: SourceTables, store: Store, paid: DateWindow
) -> DataFrame:
    """Read a payment window from the stored dataset, first backfilling any days that were never loaded."""
    dataset = DayTable(store, DATASET)
    for missing_window in dataset.unloaded(paid) if dataset.exists() else [paid]:
        load_overseas_orders(tables, store, missing_window)
    return dataset.read_days(paid).select(*COLUMNS)


def overseas_order_fact(
    spark: SparkSession,
    source: Source,
    *,
    start: Day = "2024-12-20",
    end: Day = "2025-01-10",
    store: Store | None = None,
    run: int | None = None,
) -> DataFrame:
    """Build the main unit's overseas order lines for a payment window and overwrite those partitions in the store."""
    paid = DateWindow.parse(start, end)
    dataset = load_overseas_orders(
        SourceTables.of(spark, source), store or Store.scratch(spark), paid, run
    )
    return dataset.read_days(paid).select(*COLUMNS)
