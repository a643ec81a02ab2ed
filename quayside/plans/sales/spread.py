"""Approximate aggregates over the full sales history: distinct SKUs per warehouse and profit rate quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import month_text
from quayside.functions.numbers import estimate_distinct_count, to_number
from quayside.operators.columns import drop_rows_with_nulls
from quayside.operators.joins import join_children
from quayside.plans.orders.rules import settled_or_estimated_rate
from quayside.sources.tables import Source, SourceTables

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Accuracy for percentile_approx: the relative rank error is about 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000


def _get_orders_with_month(tables: SourceTables, group_col: str) -> DataFrame:
    """Return deduplicated paid orders with the header's ``group_col`` and the payment date truncated to ``month``."""
    month = F.trunc(F.to_date("payment_time"), "month").alias("month")
    return drop_rows_with_nulls(
        tables.read("order_header").select("order_id", group_col, month)
    ).distinct()


def approx_active_skus(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the approximate distinct SKU count and exact order line count per warehouse and month."""
    tables = SourceTables.of(spark, source)
    orders = _get_orders_with_month(tables, "warehouse_id")
    lines = join_children(
        orders, tables.read("order_sku").filter("sku != ''"), "order_id"
    )
    counts = lines.groupBy("warehouse_id", "month").agg(
        F.count("*").alias("line_count"),
        estimate_distinct_count("sku").alias("active_skus"),
    )
    return counts.withColumn("month", month_text("month"))


def approx_profit_rate_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate order profit rate quantiles per business unit and month, to validate report thresholds."""
    tables = SourceTables.of(spark, source)
    rates = tables.read("order_profit").select(
        "order_id", to_number(settled_or_estimated_rate()).alias("rate")
    )
    order_rates = (
        rates.groupBy("order_id")
        .agg(F.min("rate").alias("rate"))
        .filter("rate IS NOT NULL")
    )
    quantiles = F.percentile_approx("rate", list(QUANTILES.values()), RANK_ACCURACY)
    monthly_quantiles = (
        order_rates.join(_get_orders_with_month(tables, "unit"), "order_id")
        .groupBy("unit", "month")
        .agg(
            F.count("*").alias("orders"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
    return monthly_quantiles.withColumn("month", month_text("month"))
