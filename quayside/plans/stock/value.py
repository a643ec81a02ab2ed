"""Inventory value and days of cover for stock in the overseas warehouse supply chain."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.joins import map_code_to_label
from quayside.periods import DateWindow, Day
from quayside.plans.dimensions.products import ASSUMED_PRICE, with_product
from quayside.plans.dimensions.warehouses import (
    area_of,
    country_of,
    get_enabled_warehouses_by_name,
)
from quayside.plans.orders.datasets import OrderSelection
from quayside.plans.sales import velocity
from quayside.plans.sales.profitable import aggregate_profitable_units
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

# Supply chain stages: on order, in the domestic hub, in transit, and in an overseas warehouse.
STAGES = ("purchase", "hub", "transit", "overseas")
QUANTITY_COLUMNS = tuple(f"{stage}_qty" for stage in (*STAGES, "total"))
VALUE_COLUMNS = tuple(f"{stage}_value" for stage in (*STAGES, "total"))

# Values are reported in units of 10,000.
VALUE_UNIT = 10_000

# Destination warehouses excluded from the valuation.
UNVALUED_DESTINATIONS = ("DE8", "RU6", "ST6")

# Warehouse areas that pool their stock, and the name of the combined area.
EUROPEAN_AREAS = ("捷克仓", "德国仓", "法国仓", "意大利仓", "西班牙仓")
EUROPEAN_POOL = "欧洲仓"


def _with_area(stock_df: DataFrame, tables: SourceTables) -> DataFrame:
    """Add each destination's ``area``, using a manual override if present and a lookup by warehouse name otherwise."""
    warehouses_df = map_code_to_label(
        get_enabled_warehouses_by_name(tables),
        F.col("country"),
        tables.code_map("country"),
        "country_name",
    )
    area_lookup_df = warehouses_df.select(
        F.col("warehouse_name").alias("code"), area_of("country_name").alias("label")
    )
    destination = F.col("destination_warehouse")
    area = F.col("area")
    with_area_df = map_code_to_label(stock_df, destination, area_lookup_df, "area")
    with_overrides_df = map_code_to_label(
        with_area_df, destination, tables.code_map("area_patch"), "area", default=area
    )
    return with_overrides_df.withColumn(
        "area", F.when(area.isin(*EUROPEAN_AREAS), EUROPEAN_POOL).otherwise(area)
    )


def compute_stock_value(tables: SourceTables) -> DataFrame:
    """Compute the quantity and value of each stage per SKU and area, including the ``last_price`` used.

    Rows with an unknown product, an unknown area or a null stage quantity are excluded.
    """
    total_qty = F.expr(" + ".join(f"bigint({stage}_qty)" for stage in STAGES))
    stock_df = tables.feed("stock_levels", "four_stage").withColumn(
        "total_qty", total_qty
    )
    eligible_df = stock_df.filter(
        (F.col("total_qty") > 0)
        & ~F.col("destination_warehouse").isin(*UNVALUED_DESTINATIONS)
    )
    with_area_df = _with_area(eligible_df, tables).filter("area IS NOT NULL")
    totals_df = with_area_df.groupBy("sku", "area").agg(
        *(F.sum(name).alias(name) for name in QUANTITY_COLUMNS)
    )
    price = F.coalesce("last_price", F.lit(ASSUMED_PRICE))
    value_exprs = [
        (F.col(qty_col) * price / VALUE_UNIT).alias(value_col)
        for qty_col, value_col in zip(QUANTITY_COLUMNS, VALUE_COLUMNS)
    ]
    with_price_df = with_product(totals_df, tables, "last_price", "source", how="inner")
    return with_price_df.select(
        "source",
        "sku",
        "area",
        *QUANTITY_COLUMNS,
        *value_exprs,
        price.alias("last_price"),
    )


def get_stock_by_region(tables: SourceTables) -> DataFrame:
    """Return stock values with a ``country`` column: the region each area serves, as named in the sales reports."""
    country = country_of("area")
    return map_code_to_label(
        compute_stock_value(tables),
        country,
        tables.code_map("region"),
        "country",
        default=country,
    )


def four_stage_stock_value(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the value of stock on order, in the hub, in transit and overseas, per SKU and warehouse area."""
    return compute_stock_value(SourceTables.of(spark, source)).drop("last_price")


def stock_value_with_sales(
    spark: SparkSession,
    source: Source,
    *,
    start: Day = "2024-11-10",
    end: Day = "2024-12-10",
) -> DataFrame:
    """Join stock value per SKU and region with the units sold at a profit within a purchase date window."""
    tables = SourceTables.of(spark, source)
    stock_df = compute_stock_value(tables).withColumn("country", country_of("area"))
    joined_df = stock_df.join(
        aggregate_profitable_units(tables, DateWindow.parse(start, end)),
        ["country", "sku"],
        "left",
    )
    profitable_qty = F.coalesce("quantity", F.lit(0)).alias("profitable_quantity")
    return joined_df.select(
        "source",
        "sku",
        "area",
        "country",
        *QUANTITY_COLUMNS,
        *VALUE_COLUMNS,
        "last_price",
        profitable_qty,
    )


def stock_cover_days(
    spark: SparkSession,
    source: Source,
    *,
    as_of: Day | None = None,
    load_window: Sequence[str] | None = None,
    min_rate: float = velocity.HIGH_MARGIN_THRESHOLD,
    store: Store | None = None,
) -> DataFrame:
    """Compute days of cover per SKU and region from high-margin sales velocity. Cover is null if there are no sales."""
    tables = SourceTables.of(spark, source)
    order_selection = OrderSelection.before(as_of, velocity.LOOKBACK_DAYS, load_window)
    velocity_df = velocity.compute_sales_velocity(
        tables, store, order_selection, min_rate
    )
    stock_df = get_stock_by_region(tables)
    joined_df = stock_df.join(velocity_df, velocity.SKU_REGION_KEYS, "left").fillna(
        {"daily_sales_7d": 0.0, "sales_30d": 0}
    )
    return joined_df.selectExpr(
        "sku",
        "area",
        "country",
        "overseas_qty",
        "total_qty",
        "total_value",
        "daily_sales_7d",
        "sales_30d",
        "IF(daily_sales_7d > 0, overseas_qty / daily_sales_7d, NULL) AS overseas_cover_days",
        "IF(daily_sales_7d > 0, total_qty / daily_sales_7d, NULL) AS total_cover_days",
    )
