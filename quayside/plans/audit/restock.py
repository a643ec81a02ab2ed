"""Inputs to restocking decisions per SKU and country: sales metrics, owners and restock blocks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.labels import band, label_or_default
from quayside.functions.text import replace_all
from quayside.operators.joins import Lookup
from quayside.periods import DateWindow, Day
from quayside.plans.audit.sheet import Finding, run_audit_step
from quayside.plans.dimensions.warehouses import country_of
from quayside.plans.orders.overseas import get_stored_overseas_lines
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

KEYS = ["sku", "country"]

# Lookback windows, in days before the as-of date, for the analyst table, profit rates and sales velocity.
LOOKBACK_DAYS = 60
PROFIT_RATE_DAYS = 30
SALES_VELOCITY_DAYS = 7

# Maps warehouse countries to the planning countries used in audit sheets.
PLANNING_COUNTRY_MAP = {"捷克": "德国", "澳大利亚": "澳洲"}

# Daily sales bands, keyed by lower bound. The intervals are right-closed, despite the notation in the labels.
SALES_BANDS = {0: "A.[0-1)", 1: "B.[1-2)", 2: "C.[2-4)", 4: "D.[4-10)", 10: "E.10+"}


def recent_sales(order_lines: DataFrame, as_of: date) -> Finding:
    """Return an audit step that computes profit rates and daily sales per SKU and country from overseas order lines.

    Countries are remapped before grouping, so both rates are computed from order lines rather than from other rates.
    Daily sales are the units sold strictly between ``as_of`` minus 7 days and ``as_of``, divided by the full 7 days.
    """
    recent_lines = order_lines.filter(
        DateWindow.before(as_of, PROFIT_RATE_DAYS).covers("update_time")
    )
    in_velocity_window = F.col("update_time") > as_of - timedelta(SALES_VELOCITY_DAYS)
    metrics = recent_lines.groupBy(
        "sku", replace_all(country_of("area"), PLANNING_COUNTRY_MAP).alias("country")
    ).agg(
        F.avg("profit_rate").alias("mean_profit_rate"),
        F.try_divide(F.sum("profit"), F.sum("total_price")).alias(
            "line_weighted_profit_rate"
        ),
        (
            F.sum(F.when(in_velocity_window, F.col("sku_quantity")))
            / SALES_VELOCITY_DAYS
        ).alias("daily_sales"),
    )
    return lambda tables, lines: Lookup(metrics, KEYS)


def with_sales_band(lines: DataFrame) -> DataFrame:
    """Fill null ``daily_sales`` with 0 and add ``daily_sales_band``, which is null for zero sales."""
    velocity = F.coalesce("daily_sales", F.lit(0.0))
    return lines.withColumns(
        {
            "daily_sales": velocity,
            "daily_sales_band": band(velocity, SALES_BANDS, right_closed=True),
        }
    )


def owners(tables: SourceTables, lines: DataFrame) -> Lookup:
    """Build a lookup of planners per SKU and country from two overlapping sheets. Europe is mapped to Germany."""
    site = label_or_default(F.col("site"), {"澳大利亚": "澳洲"}, F.col("site"))
    assignments = (
        tables.sheet("owner_regular", "owner_blind")
        .select("sku", site.alias("site"), "note")
        .distinct()
    )
    country = replace_all(F.col("site"), {"欧洲": "德国"})
    return Lookup(
        assignments.select(
            "sku", country.alias("country"), F.col("note").alias("owner")
        ),
        KEYS,
    )


def restock_blocks(tables: SourceTables, lines: DataFrame) -> Lookup:
    """Build a lookup of restock block reasons per SKU and country, deduplicated across two overlapping sheets."""
    blocks = tables.sheet("block_main", "block_extra").selectExpr(
        "sku", "site AS country", "note AS block_reason"
    )
    return Lookup(blocks.distinct(), KEYS)


def profit_rate_velocity(
    spark: SparkSession,
    source: Source,
    *,
    as_of: Day = "2025-01-10",
    sheet: str | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Enrich each audit line with 30-day profit rates and banded daily sales from overseas warehouses.

    Also overwrites the ``recent_overseas_lines`` table with the last 60 days of the stored order dataset.
    """
    tables = SourceTables.of(spark, source)
    store = store or Store.scratch(spark)
    lookback = DateWindow.before(as_of, LOOKBACK_DAYS)
    order_lines = store.replace(
        "recent_overseas_lines", get_stored_overseas_lines(tables, store, lookback)
    )
    return with_sales_band(
        run_audit_step(
            spark, tables, sheet, ["country"], recent_sales(order_lines, lookback.end)
        )
    )


def owner_and_restock_block(
    spark: SparkSession, source: Source, *, sheet: str | None = None
) -> DataFrame:
    """Enrich audit lines with owners and restock block reasons, returning one row per line, owner and reason."""
    return run_audit_step(spark, source, sheet, ["country"], owners, restock_blocks)
