"""The partner unit's orders shipped from overseas warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import number_or_zero
from quayside.operators.columns import drop_rows_with_nulls
from quayside.operators.joins import (
    join_children,
    join_children_or_defaults,
    join_dimension,
    map_code_to_label,
)
from quayside.operators.skew import join_once_per_distinct_row
from quayside.periods import DateWindow, Day
from quayside.plans.orders.parts import OrderParts, with_run_id, get_unit_headers
from quayside.plans.orders.rules import ORDER_STATUS_CANCELLED, is_valid_sale
from quayside.sinks.partitioned import DayTable
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

DATASET = "partner_order"

# partner_type values for overseas and partner-owned warehouses. Orders reference owned warehouses by a prefixed ID.
OVERSEAS_WAREHOUSE_TYPES = (2, 3)
OWN_WAREHOUSE_TYPE = 8
OWN_ID_PREFIX = "10000"

# Warehouse IDs (as referenced by orders) that have one of those types but do not count as overseas.
EXCLUDED_WAREHOUSES = (
    60,
    323,
    478,
    481,
    785,
    1000075,
    100002078,
    100002079,
    100002080,
    100002279,
    100002312,
    100002313,
    100002314,
    100002315,
    100002316,
    100002370,
    100002371,
)

# The stock_type of overseas warehouses in the unit's stock list, and the warehouse code prefix that the list omits.
OVERSEAS_STOCK_TYPE = "海外仓"
STOCK_CODE_PREFIX = "WH"

_ORDER_COLUMNS = (
    "order_id",
    "platform_order_id",
    "account_id",
    "seller_sku",
    "sku",
    "platform_code",
    "quantity",
    "purchase_time",
    "payment_time",
    "update_time",
    "ship_country_name",
)
_OUTCOME_COLUMNS = (
    "warehouse_id",
    "is_ship_process",
    "platform_status",
    "total_price",
    "profit",
    "profit_rate",
)
COLUMNS = (*_ORDER_COLUMNS, "ship_country", *_OUTCOME_COLUMNS)


def partner_lines(
    tables: SourceTables,
    shipped: DateWindow | None = None,
    parts: OrderParts | None = None,
) -> DataFrame:
    """Build one row per paid order, listing line, stock line and profit row, optionally for a shipping window.

    ``total_price`` comes from the listing line. Missing stock lines or profit rows are filled with default values.
    """
    orders = get_unit_headers(tables, "partner").filter(
        f"payment_status = 1 AND order_status != {ORDER_STATUS_CANCELLED}"
    )
    if shipped is not None:
        orders = orders.filter(shipped.covers("ship_time"))
    orders = join_dimension(
        orders.drop("total_price"),
        _get_overseas_warehouses_by_type(tables),
        "warehouse_id",
        "left_semi",
    )
    parts = parts or OrderParts(tables, orders)
    listings = parts.listing_lines().select(
        "order_id", "order_detail_id", "seller_sku", "total_price"
    )
    stock = parts.stock_lines_of_listings().select("order_detail_id", "sku", "quantity")

    def join_lines(headers: DataFrame) -> DataFrame:
        with_profits = join_children_or_defaults(
            headers, parts.reported_profits(), "order_id", hot=parts.hot_profits()
        )
        with_listings = join_children(
            with_profits, listings, "order_id", hot=parts.hot_listing_lines()
        )
        return join_children_or_defaults(
            with_listings, stock, "order_detail_id", hot=parts.hot_stock_lines()
        )

    non_null_lines = drop_rows_with_nulls(
        join_once_per_distinct_row(orders, "order_id", join_lines).select(
            *COLUMNS, "ship_time"
        )
    )
    return non_null_lines.withColumn(
        "total_price", number_or_zero(F.col("total_price"))
    )


def warehouses_abroad(tables: SourceTables) -> DataFrame:
    """Return the IDs of the warehouses covered by this dataset, selected by type rather than from the stock list."""
    return _get_overseas_warehouses_by_type(tables)


def _get_overseas_warehouses_by_type(tables: SourceTables) -> DataFrame:
    """Select overseas warehouses by ``partner_type`` and return the IDs that the unit's orders use for them."""
    partner_type = F.col("partner_type")
    prefixed_id = F.concat(F.lit(OWN_ID_PREFIX), "id").try_cast("bigint")
    warehouse_id = F.when(
        partner_type.isin(*OVERSEAS_WAREHOUSE_TYPES), F.col("id")
    ).when(partner_type == OWN_WAREHOUSE_TYPE, prefixed_id)
    return (
        tables.read("warehouses")
        .filter(~warehouse_id.isin(*EXCLUDED_WAREHOUSES))
        .select(warehouse_id.alias("warehouse_id"))
    )


def _get_overseas_warehouses_from_stock(tables: SourceTables) -> DataFrame:
    """Return the warehouses marked as overseas in the unit's stock list, plus those their stock codes reference."""
    warehouses = tables.read("warehouses").withColumnRenamed("id", "warehouse_id")
    overseas_warehouses = warehouses.filter(F.col("stock_type") == OVERSEAS_STOCK_TYPE)
    codes = overseas_warehouses.select(
        F.concat(F.lit(STOCK_CODE_PREFIX), "stock_code").alias("code")
    )
    return overseas_warehouses.unionByName(
        join_dimension(warehouses, codes, "code", "left_semi")
    ).select("warehouse_id")


def load_partner_orders(
    tables: SourceTables, store: Store, shipped: DateWindow, run: int | None = None
) -> DayTable:
    """Upsert the orders shipped in a date window into the stored dataset.

    The dataset is partitioned by payment date, so its partitions also contain orders from other shipping windows.
    Those are preserved; only the orders in this load are replaced.
    """
    dataset = DayTable(store, DATASET)
    dataset.upsert(with_run_id(partner_lines(tables, shipped), run), "order_id")
    dataset.note_loaded([shipped], "ship_time")
    return dataset


def partner_order_fact(
    spark: SparkSession,
    source: Source,
    *,
    start: Day = "2024-12-20",
    end: Day = "2025-01-10",
    store: Store | None = None,
    run: int | None = None,
) -> DataFrame:
    """Build the partner unit's overseas order lines for a shipping window and upsert them into the store."""
    shipped = DateWindow.parse(start, end)
    dataset = load_partner_orders(
        SourceTables.of(spark, source), store or Store.scratch(spark), shipped, run
    )
    return dataset.read().filter(shipped.covers("ship_time")).select(*COLUMNS)


def partner_market_orders(
    spark: SparkSession,
    source: Source,
    *,
    start: Day = "2024-01-01",
    end: Day = "2025-01-10",
) -> DataFrame:
    """Return the partner unit's valid overseas order lines for a purchase window, labeled with their sales market.

    Excludes orders whose destination country is not mapped to a market, and orders without lines or profit rows.
    """
    tables = SourceTables.of(spark, source)
    orders = (
        get_unit_headers(tables, "partner")
        .filter(is_valid_sale() & DateWindow.parse(start, end).covers("purchase_time"))
        .filter(
            "upper(platform_status) != 'CANCELED' AND account_id != 0 AND order_id != ''"
        )
    )
    orders = join_dimension(
        orders, _get_overseas_warehouses_from_stock(tables), "warehouse_id", "left_semi"
    )
    orders = map_code_to_label(
        orders, F.col("ship_country_name"), tables.code_map("market"), "market"
    ).filter("market != ''")
    parts = OrderParts(tables, orders)
    listings = parts.listing_lines().select("order_id", "order_detail_id", "seller_sku")

    def join_lines(headers: DataFrame) -> DataFrame:
        with_listings = join_children(
            join_children(headers, parts.reported_profits(), "order_id"),
            listings,
            "order_id",
        )
        return join_children(
            with_listings, parts.stock_lines(), "order_detail_id", "order_id"
        )

    return join_once_per_distinct_row(orders, "order_id", join_lines).select(
        *_ORDER_COLUMNS, "market", *_OUTCOME_COLUMNS
    )
