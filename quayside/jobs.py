"""Registry of jobs that can be run by name."""

from quayside.plans.audit import (
    compliance,
    customs,
    logistics,
    purchasing,
    reports,
    restock,
    sheet,
    usage,
)
from quayside.plans.dimensions import accounts, products, warehouses
from quayside.plans.exports import enrichment, extracts, windows
from quayside.plans.listings import (
    asins,
    campaigns,
    clearance,
    profit,
    review,
    sales,
    traffic,
)
from quayside.plans.orders import (
    archive,
    checks,
    datasets,
    fba,
    overseas,
    partner,
    quality,
    reseller,
    revisions,
    rules,
)
from quayside.plans.sales import (
    cost,
    forecast,
    profitable,
    restricted,
    settlement,
    spread,
    velocity,
)
from quayside.plans.stock import entries, live, restocking, shipments, turnover, value
from quayside.streaming import orders, registrations

JOBS = (
    overseas.overseas_order_fact,
    fba.fba_order_fact,
    partner.partner_order_fact,
    partner.partner_market_orders,
    reseller.reseller_order_fact,
    reseller.reseller_order_backfill,
    datasets.order_datasets_union,
    datasets.catch_up_orders,
    revisions.drifted_days,
    revisions.refresh_drifted_days,
    revisions.order_revision_summary,
    rules.valid_order_screen,
    rules.order_status_labels,
    checks.order_link_check,
    checks.approx_table_rows,
    checks.sku_sales_lookup,
    quality.order_sync_lag,
    quality.unmapped_destinations,
    archive.partitioned_window_scan,
    archive.purge_days,
    archive.import_days,
    archive.shard_coverage,
    warehouses.warehouse_dimension,
    accounts.account_dimension,
    products.sku_source_tagging,
    reports.sku_site_audit,
    reports.restock_review,
    sheet.audit_sheet_prepare,
    customs.customs_registration_status,
    logistics.required_warehouse_check,
    logistics.logistics_attributes,
    compliance.country_infringement,
    compliance.platform_ban,
    purchasing.product_attributes,
    restock.profit_rate_velocity,
    restock.owner_and_restock_block,
    usage.code_map_usage,
    sales.fba_orders_for_listings,
    sales.fbm_orders_for_asins,
    sales.asin_channel_split,
    profit.order_profit_classes,
    clearance.clearance_day_features,
    campaigns.clearance_campaign_results,
    traffic.monthly_listing_sessions,
    review.listing_month_review,
    asins.listing_asin_fill,
    asins.listing_families,
    velocity.daily_sales_recency,
    velocity.sales_velocity,
    velocity.daily_sales_gap_fill,
    profitable.positive_profit_sales,
    profitable.total_vs_profitable_sales,
    cost.sales_at_cost,
    cost.yearly_sku_day_sales,
    cost.fba_monthly_sales_at_cost,
    restricted.restricted_sku_sales,
    spread.approx_active_skus,
    spread.approx_profit_rate_quantiles,
    settlement.settled_profit_model,
    forecast.sku_demand_forecast,
    value.four_stage_stock_value,
    value.stock_value_with_sales,
    value.stock_cover_days,
    restocking.restock_quantities,
    turnover.stock_turnover_by_source,
    turnover.dormant_stock,
    live.available_stock_attach,
    live.exclusive_stock_transfers,
    live.exclusive_third_party_stock,
    live.root_warehouse_stock,
    shipments.listing_identifier_split,
    shipments.shipment_lead_time,
    shipments.inbound_arrival_weeks,
    entries.product_stock_json,
    enrichment.enrich_sheet,
    extracts.timestamps_to_text,
    extracts.sql_result_to_parquet,
    extracts.sku_line_totals,
    windows.date_text_repair,
    windows.window_day_spine,
    windows.window_month_spine,
    orders.stream_overseas_orders,
    orders.stream_order_revisions,
    orders.stream_daily_order_totals,
    orders.stream_order_line_match,
    registrations.stream_latest_registration,
)
