"""End-to-end audit jobs that read a planner's sheet and write a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.periods import DateWindow, Day
from quayside.plans.audit.compliance import infringements, sku_wide_findings
from quayside.plans.audit.customs import registrations
from quayside.plans.audit.logistics import logistics_reviews, with_area_check
from quayside.plans.audit.purchasing import purchasing_terms
from quayside.plans.audit.restock import (
    PROFIT_RATE_DAYS,
    owners,
    recent_sales,
    restock_blocks,
    with_sales_band,
)
from quayside.plans.audit.sheet import load_audit_lines, with_findings
from quayside.plans.dimensions.warehouses import warehouse_dimension
from quayside.plans.orders.overseas import overseas_lines, get_stored_overseas_lines
from quayside.sinks.reports import save_report
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

# Each lookup is unique on its join keys, so the joins preserve the row count.
AUDIT_FINDINGS = (
    registrations,
    logistics_reviews,
    infringements,
    sku_wide_findings,
    purchasing_terms,
)

RESTOCK_COLUMNS = (
    "row_id",
    "sku",
    "site",
    "country",
    "forwarder",
    "owner",
    "block_reason",
    "mean_profit_rate",
    "line_weighted_profit_rate",
    "daily_sales",
    "daily_sales_band",
    "reg_result",
    "has_required_area",
    "shipping_review",
    "risk_level",
    "infringement_info",
    "global_infringement",
    "ban_info",
    "last_price",
    "starting_qty",
    "supplier_rule",
)


def sku_site_audit(
    spark: SparkSession,
    source: Source,
    *,
    sheet: str | None = None,
    output: str | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Audit a sheet of SKUs and sites before goods are stocked overseas, and write the report.

    Each line is enriched with its customs registration, permitted warehouse areas, logistics review, infringements,
    bans and purchasing terms. The job also refreshes the stored warehouse dimension.
    """
    tables = SourceTables.of(spark, source)
    enriched = with_findings(load_audit_lines(tables, sheet), tables, AUDIT_FINDINGS)
    columns = [name for name in enriched.columns if name != "attributes"]
    columns.insert(columns.index("reg_time") + 1, "attributes")
    report = with_area_check(enriched.select(columns))
    warehouse_dimension(spark, tables, store=store)
    return save_report(report, output)


def restock_review(
    spark: SparkSession,
    source: Source,
    *,
    as_of: Day = "2025-01-10",
    sheet: str | None = None,
    output: str | None = None,
    store: Store | None = None,
) -> DataFrame:
    """Join the main audit findings with sales velocity, profit rates, owners and restock blocks, and write the report.

    The report has one row per audit line, owner and block reason. Sales are read from the dataset in ``store`` if
    provided, otherwise from the source tables.
    """
    tables = SourceTables.of(spark, source)
    rate_window = DateWindow.before(as_of, PROFIT_RATE_DAYS)
    order_lines = (
        get_stored_overseas_lines(tables, store, rate_window)
        if store
        else overseas_lines(tables, rate_window)
    )
    findings = (
        *AUDIT_FINDINGS,
        recent_sales(order_lines, rate_window.end),
        owners,
        restock_blocks,
    )
    enriched = with_findings(
        load_audit_lines(tables, sheet).drop("note"), tables, findings
    )
    return save_report(
        with_sales_band(with_area_check(enriched)).select(*RESTOCK_COLUMNS), output
    )
