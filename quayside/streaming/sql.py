"""DuckDB reference queries for the expected output of each stream once all input is processed."""

from quayside.plans.audit.sql import SUBMITTED_REGISTRATIONS
from quayside.plans.orders.sql import (
    VALID_HEADERS,
    overseas_lines_sql,
    revised_overseas_lines_sql,
)

STREAM_OVERSEAS_ORDERS = overseas_lines_sql("true")

STREAM_ORDER_REVISIONS = f"""
    SELECT order_id, update_time, complete_status, warehouse_id, ship_country, count(*) AS row_count,
           sum(sku_quantity)::BIGINT AS sku_quantity
    FROM ({revised_overseas_lines_sql("true")}) GROUP BY ALL
"""

STREAM_DAILY_ORDER_TOTALS = f"""
    SELECT payment_time::DATE AS update_time, unit, upper(ship_country) AS ship_country, count(*) AS orders,
           sum(total_price) AS total_price, max(payment_time) AS last_payment
    FROM (SELECT DISTINCT * FROM ({VALID_HEADERS})) WHERE payment_time IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_ORDER_LINE_MATCH = f"""
    SELECT DISTINCT d.id AS order_detail_id, d.order_id, h.account_id, h.purchase_time, d.seller_sku,
           d.asinval AS asin, d.quantity
    FROM ({VALID_HEADERS}) h JOIN order_detail d ON d.order_id = h.order_id
    WHERE h.unit = 'main' AND h.platform_code = 'AMAZON' AND h.warehouse_id = 323 AND h.is_ship_process = 0
      AND d.quantity > 0
"""

STREAM_LATEST_REGISTRATION = f"""
    SELECT sku, country, forwarder, reg_status, message, reg_time FROM ({SUBMITTED_REGISTRATIONS})
    WHERE country_code IS NOT NULL AND company IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sku, country, forwarder
                               ORDER BY reg_time DESC NULLS LAST, reg_status, message) = 1
"""
