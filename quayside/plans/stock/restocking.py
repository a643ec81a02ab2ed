"""Suggested restock quantities per SKU and region."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.labels import label_or_default
from quayside.operators.joins import map_code_to_label
from quayside.periods import Day
from quayside.plans.audit.compliance import filter_all_platform_bans
from quayside.plans.dimensions.products import with_product
from quayside.plans.orders.datasets import OrderSelection
from quayside.plans.sales.velocity import (
    HIGH_MARGIN_THRESHOLD,
    SKU_REGION_KEYS,
    LOOKBACK_DAYS,
    DAYS_PER_WEEK,
    compute_sales_velocity,
)
from quayside.plans.stock.shipments import DEFAULT_LEAD_DAYS, with_lead_time
from quayside.plans.stock.value import get_stock_by_region
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

# Shipments to Europe use the route to Germany.
ROUTING_COUNTRY_BY_REGION = {"欧洲": "德国"}


def restock_quantities(
    spark: SparkSession,
    source: Source,
    *,
    as_of: Day | None = None,
    load_window: Sequence[str] | None = None,
    cover_days: int = 30,
    ship_method: str = "海运",
    order_kind: str = "常规",
    min_rate: float = HIGH_MARGIN_THRESHOLD,
    store: Store | None = None,
) -> DataFrame:
    """Suggest a purchase quantity per SKU and region, based on sales velocity, stock and lead time.

    ``needed_qty`` is the shortfall of stock across all stages against demand over the lead time plus ``cover_days``.
    ``suggested_qty`` rounds any shortfall up to the supplier's minimum order quantity and to whole boxes. Excludes SKUs
    that are banned on all platforms, blocked in the region, missing from the product table or without high-margin sales.
    """
    tables = SourceTables.of(spark, source)
    selection = OrderSelection.before(as_of, LOOKBACK_DAYS, load_window)
    eligible_skus = _exclude_restricted_skus(
        compute_sales_velocity(tables, store, selection, min_rate).filter(
            "daily_sales_7d > 0"
        ),
        tables,
    )
    stock_totals = (
        get_stock_by_region(tables)
        .groupBy(SKU_REGION_KEYS)
        .agg(F.sum("total_qty").alias("stock_qty"))
    )
    skus_with_stock = with_product(
        eligible_skus.join(stock_totals, SKU_REGION_KEYS, "left"),
        tables,
        "inside_number",
        "starting_qty",
        how="inner",
    )
    shipment_cols = {
        "site": label_or_default(
            F.col("country"), ROUTING_COUNTRY_BY_REGION, F.col("country")
        ),
        "ship_method": F.lit(ship_method),
        "order_kind": F.lit(order_kind),
        "ship_start": F.lit(selection.paid.end),
        "box_qty": _parse_count_or_one("inside_number"),
        "min_order_qty": _parse_count_or_one("starting_qty"),
    }
    planned_shipments = with_lead_time(
        skus_with_stock.withColumns(shipment_cols), tables
    )
    restock_inputs = planned_shipments.fillna(
        {"stock_qty": 0, "lead_days": DEFAULT_LEAD_DAYS}
    )
    # Velocity is a multiple of 1/7, so integer ceiling division rounds demand up without floating-point error.
    demand_expr = f"(bigint(round(daily_sales_7d * {DAYS_PER_WEEK})) * (lead_days + {cover_days}L) + {DAYS_PER_WEEK - 1}) DIV {DAYS_PER_WEEK}"
    box_count_expr = "(greatest(needed_qty, min_order_qty) + box_qty - 1) DIV box_qty"
    return restock_inputs.selectExpr(
        *SKU_REGION_KEYS,
        "daily_sales_7d",
        "stock_qty",
        "lead_days",
        f"greatest({demand_expr} - stock_qty, 0) AS needed_qty",
        "box_qty",
        "min_order_qty",
        f"IF(needed_qty = 0, 0, box_qty * ({box_count_expr})) AS suggested_qty",
    )


def _exclude_restricted_skus(velocities: DataFrame, tables: SourceTables) -> DataFrame:
    """Exclude SKUs that are banned on all platforms or blocked in any country of the region."""
    site = F.col("site")
    blocked_skus = map_code_to_label(
        tables.sheet("block_main", "block_extra"),
        site,
        tables.code_map("region"),
        "country",
        site,
    )
    banned_skus = (
        filter_all_platform_bans(tables.feed("sku_feeds", "platform_grade"))
        .select("sku")
        .distinct()
    )
    return velocities.join(
        blocked_skus.select(SKU_REGION_KEYS).distinct(), SKU_REGION_KEYS, "left_anti"
    ).join(banned_skus, "sku", "left_anti")


def _parse_count_or_one(col_name: str) -> Column:
    """Parse a free-text column as a positive integer of up to nine digits, defaulting to 1 for any other value."""
    return F.greatest(
        F.regexp_extract(col_name, r"\A[0-9]{1,9}\z", 0).try_cast("int"), F.lit(1)
    )
