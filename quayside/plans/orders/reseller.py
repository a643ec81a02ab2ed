"""Build and backfill the reseller unit's overseas order dataset."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import month_text
from quayside.operators.columns import drop_rows_with_nulls
from quayside.operators.joins import (
    join_children,
    join_children_or_defaults,
    join_dimension,
)
from quayside.operators.sizes import materialize_if_large
from quayside.operators.skew import join_once_per_distinct_row
from quayside.periods import DateWindow, Day, parse_day
from quayside.plans.dimensions.warehouses import OVERSEAS_TYPES
from quayside.plans.orders.checks import compute_control_totals
from quayside.plans.orders.parts import OrderParts, with_run_id, get_unit_headers
from quayside.plans.orders.rules import is_valid_sale
from quayside.sinks.partitioned import DayTable
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

_log = logging.getLogger(__name__)

DATASET = "reseller_order"

# Warehouses treated as overseas regardless of type, enabled status and country.
ALWAYS_OVERSEAS_WAREHOUSE_IDS = (481, 854)

# Sentinel value written by the order system when profit cannot be calculated.
UNKNOWN_PROFIT = "999999.9999"

_LINE_COLUMNS = (
    "order_id",
    "platform_order_id",
    "account_id",
    "seller_sku",
    "sku",
    "platform_code",
    "quantity",
    "purchase_time",
    "update_time",
    "payment_time",
    "ship_country",
    "ship_country_name",
    "warehouse_id",
    "is_ship_process",
    "platform_status",
    "total_price",
    "warehouse_country",
    "warehouse_name",
    "warehouse_type",
    "warehouse_code",
    "real_warehouse_name",
)
_PROFIT_COLUMNS = ("profit", "profit_rate")
COLUMNS = (*_LINE_COLUMNS, *_PROFIT_COLUMNS)


def reseller_lines(
    tables: SourceTables,
    bought: DateWindow | None = None,
    parts: OrderParts | None = None,
    *,
    fillers: bool = True,
) -> DataFrame:
    """Return one row per valid order, listing line, stock line and profit row in a purchase window.

    With ``fillers``, an order with profit but no lines produces a placeholder row with its profit and default values,
    so profit totals are preserved. ``source_order_id`` and ``source_purchase_time`` identify each row's source order.
    """
    orders = get_unit_headers(tables, "reseller").filter(is_valid_sale())
    if bought is not None:
        orders = orders.filter(bought.covers("purchase_time"))
    orders = join_dimension(
        orders.drop("platform_code"),
        _get_overseas_warehouses(tables),
        "warehouse_id",
        "inner",
    )
    parts = parts or OrderParts(tables, orders)
    listings = parts.listing_lines().select(
        "order_id", "order_detail_id", "seller_sku", "platform_code"
    )
    profits = parts.reported_profits().filter(F.col("profit") != UNKNOWN_PROFIT)
    lineage_columns = {
        "source_order_id": F.col("order_id"),
        "source_purchase_time": F.col("purchase_time"),
    }

    def with_lines(df: DataFrame) -> DataFrame:
        listing_lines = join_children(
            df, listings, "order_id", hot=parts.hot_listing_lines()
        )
        stock_lines = join_children(
            listing_lines,
            parts.stock_lines(),
            "order_detail_id",
            "order_id",
            hot=parts.hot_stock_lines(),
        )
        return stock_lines.withColumns(lineage_columns)

    def with_profits(df: DataFrame) -> DataFrame:
        return join_children(df, profits, "order_id", hot=parts.hot_profits())

    if fillers:
        order_profits = with_profits(
            orders.select("order_id", "purchase_time").distinct()
        )
        profit_rows = order_profits.withColumns(lineage_columns).select(
            *lineage_columns, *_PROFIT_COLUMNS
        )
        lines = join_once_per_distinct_row(orders, "order_id", with_lines).select(
            "source_order_id", *_LINE_COLUMNS
        )
        joined = join_children_or_defaults(
            profit_rows, materialize_if_large(lines), "source_order_id"
        )
    else:
        joined = join_once_per_distinct_row(
            orders, "order_id", lambda df: with_lines(with_profits(df))
        )
    return drop_rows_with_nulls(joined.select(*COLUMNS, *lineage_columns))


def warehouses_abroad(tables: SourceTables) -> DataFrame:
    """Return the overseas warehouses whose orders are included in the dataset."""
    warehouses = tables.read("warehouses")
    is_overseas = F.col("type").isin(*OVERSEAS_TYPES) & F.expr(
        "enabled = 1 AND country != 'CN'"
    )
    return warehouses.filter(
        is_overseas | F.col("id").isin(*ALWAYS_OVERSEAS_WAREHOUSE_IDS)
    ).selectExpr(
        "id AS warehouse_id",
        "country AS warehouse_country",
        "name AS warehouse_name",
        "type AS warehouse_type",
        "code AS warehouse_code",
        "real_warehouse_id",
    )


def _get_overseas_warehouses(tables: SourceTables) -> DataFrame:
    """Return the overseas warehouses, each with the name of its physical warehouse."""
    physical_warehouses = tables.read("warehouses").selectExpr(
        "id AS real_warehouse_id", "struct(name) AS host"
    )
    joined = join_dimension(
        warehouses_abroad(tables), physical_warehouses, "real_warehouse_id"
    )
    return joined.withColumn(
        "real_warehouse_name", F.expr("IF(host IS NULL, '', host.name)")
    )


def load_reseller_orders(
    tables: SourceTables,
    store: Store,
    bought: DateWindow,
    run: int | None = None,
    *,
    fillers: bool = True,
) -> DayTable:
    """Upsert the orders in a purchase window, preserving other orders in the same payment date partitions."""
    dataset = DayTable(store, DATASET)
    dataset.upsert(
        with_run_id(reseller_lines(tables, bought, fillers=fillers), run),
        "source_order_id",
    )
    dataset.note_loaded([bought], "purchase_time")
    return dataset


def backfill_in_batches(
    tables: SourceTables, store: Store, months: DateWindow, months_per_step: int
) -> Iterator[DateWindow]:
    """Load whole purchase months in batches, yielding each batch's window after it is written.

    Every batch scans the line tables, so use the largest batch you can afford to rerun. Progress is bookmarked on
    the dataset: restarting a backfill of the same months resumes after the last completed batch.
    """
    bookmark_key = f"backfill.{months.tag}"
    resume_date = parse_day(store.bookmark(DATASET, bookmark_key) or months.start)
    for batch in DateWindow(resume_date, months.end).split_by_months(months_per_step):
        load_reseller_orders(tables, store, batch, fillers=False)
        store.set_bookmark(DATASET, bookmark_key, str(batch.end))
        yield batch
    store.set_bookmark(DATASET, bookmark_key, None)


def reseller_order_fact(
    spark: SparkSession,
    source: Source,
    *,
    start: Day = "2024-12-12",
    end: Day = "2024-12-23",
    store: Store | None = None,
    run: int | None = None,
) -> DataFrame:
    """Build the reseller unit's valid overseas order lines for a purchase window and upsert them into the store."""
    purchase_window = DateWindow.parse(start, end)
    dataset = load_reseller_orders(
        SourceTables.of(spark, source),
        store or Store.scratch(spark),
        purchase_window,
        run,
    )
    return (
        dataset.read()
        .filter(purchase_window.covers("source_purchase_time"))
        .select(*COLUMNS)
    )


def reseller_order_backfill(
    spark: SparkSession,
    source: Source,
    *,
    start: Day = "2024-01-01",
    end: Day = "2024-12-25",
    months_per_step: int = 6,
    store: Store | None = None,
) -> DataFrame:
    """Backfill the reseller order dataset from the start month (inclusive) to the end month (exclusive).

    The backfill can be interrupted and resumed at any point. Returns control totals by payment date and purchase month.
    """
    store = store or Store.scratch(spark)
    months = DateWindow.parse(start, end).whole_months()
    for batch in backfill_in_batches(
        SourceTables.of(spark, source), store, months, months_per_step
    ):
        _log.info(
            "Stored the reseller orders bought from %s up to %s", batch.start, batch.end
        )
    stored_lines = (
        DayTable(store, DATASET).read().filter(months.covers("purchase_time"))
    )
    return compute_control_totals(
        stored_lines,
        ["update_time", month_text("purchase_time").alias("purchase_month")],
        "quantity",
    )
