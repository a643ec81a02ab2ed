"""Net profit of marketplace order lines and the profit classes used in listing reviews."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import day_text
from quayside.operators.columns import drop_rows_with_nulls
from quayside.operators.grouping import first_per_key
from quayside.operators.joins import join_lookup, join_children
from quayside.plans.orders.rules import is_marketplace_order
from quayside.sources.tables import Source, SourceTables

ORDER_LINE_KEYS = ["order_id", "seller_sku"]

# Marketplace promotions as inclusive date ranges. Promotional prices do not reflect a listing's usual margin.
PROMOTION_PERIODS = (
    ("2023-07-11", "2023-07-13"),
    ("2023-10-10", "2023-10-12"),
    ("2023-11-24", "2023-11-27"),
    ("2023-12-21", "2024-01-02"),
)

# Sentinel for lines with no net rate in either monitor feed. It is positive, so they are classified as profitable.
UNKNOWN_RATE = 99.0
UNMONITORED_LABEL = "非FBA且非FBM"

PROMOTION_CLASS = "活动日订单"
PROFIT_CLASS = "正利润订单"
LOSS_CLASS = "负利润订单"


def get_monitored_profit(tables: SourceTables) -> DataFrame:
    """Return the lowest-margin monitor record per order line, from FBA if it has a net rate and otherwise from FBM.

    Both monitor feeds are ranked together to avoid a second join for the fallback.
    """
    monitor_records = tables.feed(
        "listing_feeds", "monitor_fba", "monitor_fbm"
    ).selectExpr(
        *ORDER_LINE_KEYS,
        "IF(feed = 'monitor_fba', 'FBA', 'FBM') AS channel",
        "net_profit",
        "sales_amount",
        "try_divide(net_profit, sales_amount) AS net_rate",
    )
    valid_records = drop_rows_with_nulls(monitor_records, ORDER_LINE_KEYS).filter(
        "channel = 'FBM' OR net_rate IS NOT NULL"
    )
    return first_per_key(
        valid_records,
        ORDER_LINE_KEYS,
        [F.col("channel") != "FBA", "net_rate", "net_profit", "sales_amount"],
    )


def _is_promotion_day() -> Column:
    return reduce(
        or_,
        (
            F.col("purchase_date").between(first_day, last_day)
            for first_day, last_day in PROMOTION_PERIODS
        ),
    )


def with_profit_class(
    lines: DataFrame, tables: SourceTables, *, repeated: bool = False
) -> DataFrame:
    """Add net profit and ``order_class`` to order lines with ``order_id``, ``seller_sku`` and ``purchase_date``.

    Set ``repeated`` if ``lines`` may contain duplicate join keys, so that hot keys are detected and split.
    """
    profits = get_monitored_profit(tables)
    lines_with_profit = (
        join_lookup(lines, profits, ORDER_LINE_KEYS)
        if repeated
        else lines.join(profits, ORDER_LINE_KEYS, "left")
    ).withColumns(
        {
            "channel": F.coalesce("channel", F.lit(UNMONITORED_LABEL)),
            "net_rate": F.coalesce("net_rate", F.lit(UNKNOWN_RATE)),
        }
    )
    fulfillment_channel = F.when(F.col("channel") == "FBA", "FBA").otherwise("FBM")
    profit_class = F.when(F.col("net_rate") > 0, PROFIT_CLASS).otherwise(LOSS_CLASS)
    order_class = F.when(_is_promotion_day(), PROMOTION_CLASS).otherwise(
        F.concat(fulfillment_channel, profit_class)
    )
    return lines_with_profit.withColumn("order_class", order_class)


def order_profit_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Add net profit to each marketplace order line and classify it as promotion-day, profitable or loss-making."""
    tables = SourceTables.of(spark, source)
    headers = tables.read("order_header").filter(is_marketplace_order())
    orders = headers.selectExpr(
        "order_id", "to_date(purchase_time) AS purchase_date"
    ).distinct()
    lines = join_children(
        orders,
        drop_rows_with_nulls(tables.read("order_detail").select(ORDER_LINE_KEYS)),
        "order_id",
    )
    classified_lines = with_profit_class(
        lines.select(*ORDER_LINE_KEYS, "purchase_date").distinct(), tables
    )
    return classified_lines.withColumn("purchase_date", day_text("purchase_date"))
