"""Order header code mappings and sales validation rules."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.labels import first_match, label_or_default
from quayside.sources.tables import Source, SourceTables

# Warehouse ID of the marketplace's own fulfilment network.
FBA_WAREHOUSE_ID = 323

# Rules for a valid sale, in rejection reason priority order. A null fails its rule.
VALIDITY_RULES = {
    "status": "order_status IN (30, 50, 60, 70)",
    "type": "order_type IN (1, 2, 3)",
    "cancelled": "platform_status != 'Canceled'",
    "unpaid": "payment_status = 1",
    "abnormal": "is_abnormal = 0",
    "intercepted": "is_intercept = 0",
    "refunded": "refund_status IN (0, 2)",
    "zero_price": "total_price != 0",
    "resend": "NOT contains(order_id, '-RE')",
}

ORDER_STATUS_CANCELLED = 80
REFUND_STATUS_FULL = 3

# Display labels for the order system's codes.
ORDER_STATUSES = {
    1: "下载",
    10: "待确认",
    20: "初始化",
    30: "正常",
    40: "待处理",
    50: "部分出库",
    60: "已出库",
    70: "已完结",
    80: "已取消",
}
ORDER_TYPES = {
    1: "常规线上平台客户订单",
    2: "线下客户订单",
    3: "线上客户补款单",
    4: "重寄单",
    5: "港前重寄",
    6: "虚拟发货单",
}
PAYMENT_STATUSES = {1: "已付款"}
REFUND_STATUSES = {0: "未退款", 1: "退款中", 2: "部分退款", 3: "全部退款"}


def is_valid_sale(*, waived: Collection[str] = ()) -> Column:
    """Check a header against all validity rules except ``waived``. Each predicate is pushed down separately."""
    return F.expr(
        " AND ".join(
            rule for name, rule in VALIDITY_RULES.items() if name not in waived
        )
    )


def is_marketplace_order() -> Column:
    """Check whether a header is an Amazon order from the main business unit."""
    return F.expr("unit = 'main' AND platform_code = 'AMAZON'")


def is_shipped_by_marketplace() -> Column:
    """Check whether an order ships from the marketplace's warehouse without seller handling (FBA)."""
    return F.expr(f"warehouse_id = {FBA_WAREHOUSE_ID} AND is_ship_process = 0")


def status_label() -> Column:
    """Return the display label for a header's ``order_status``."""
    return label_or_default(F.col("order_status"), ORDER_STATUSES, "")


def is_unsettled() -> Column:
    """Check whether a profit row is unsettled, meaning its settled rate is null or exactly ``'0'``."""
    return F.expr("true_profit_rate_new1 IS NULL OR true_profit_rate_new1 = '0'")


def settled_or_estimated_rate() -> Column:
    """Return the settled profit rate as a string, falling back to the estimate for unsettled rows."""
    return F.when(is_unsettled(), F.col("profit_rate")).otherwise(
        F.col("true_profit_rate_new1")
    )


def valid_order_screen(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each order is a valid sale and report the first rule it fails."""
    reason = first_match(
        (F.expr(f"({rule}) IS NOT TRUE"), name) for name, rule in VALIDITY_RULES.items()
    )
    orders = (
        SourceTables.of(spark, source)
        .read("order_header")
        .select("order_id", "unit", reason.alias("reason"))
    )
    return orders.distinct().selectExpr(
        "order_id", "unit", "reason IS NULL AS is_valid", "reason"
    )


def order_status_labels(spark: SparkSession, source: Source) -> DataFrame:
    """Map each order's status, type, payment and refund codes to labels."""
    headers = SourceTables.of(spark, source).read("order_header")
    codes = headers.select(
        "order_id", "order_status", "order_type", "payment_status", "refund_status"
    ).distinct()
    return codes.select(
        "order_id",
        status_label().alias("complete_status"),
        label_or_default(F.col("order_type"), ORDER_TYPES, "未知").alias("type_label"),
        label_or_default(F.col("payment_status"), PAYMENT_STATUSES, "未付款").alias(
            "payment_label"
        ),
        label_or_default(F.col("refund_status"), REFUND_STATUSES, "").alias(
            "refund_label"
        ),
    )
