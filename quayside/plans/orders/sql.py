"""DuckDB SQL equivalents of the order jobs."""

from quayside.plans.dimensions.sql import WAREHOUSE_DIMENSION
from quayside.plans.sql import label, parse_number_sql, within

SETTLED_OR_ESTIMATED_RATE = "if(coalesce(p.true_profit_rate_new1, '0') = '0', p.profit_rate, p.true_profit_rate_new1)"

DESTINATION_CODE = "CASE upper(ship_country) WHEN 'EAST' THEN 'US' WHEN 'SYD' THEN 'AU' ELSE upper(ship_country) END"

_STATUS_LABEL = """
    CASE order_status WHEN 1 THEN '下载' WHEN 10 THEN '待确认' WHEN 20 THEN '初始化' WHEN 30 THEN '正常'
         WHEN 40 THEN '待处理' WHEN 50 THEN '部分出库' WHEN 60 THEN '已出库' WHEN 70 THEN '已完结'
         WHEN 80 THEN '已取消' ELSE '' END
"""

ORDER_STATUS_LABELS = f"""
    SELECT DISTINCT order_id, {_STATUS_LABEL} AS complete_status,
           CASE order_type WHEN 1 THEN '常规线上平台客户订单' WHEN 2 THEN '线下客户订单' WHEN 3 THEN '线上客户补款单'
                WHEN 4 THEN '重寄单' WHEN 5 THEN '港前重寄' WHEN 6 THEN '虚拟发货单' ELSE '未知' END AS type_label,
           CASE payment_status WHEN 1 THEN '已付款' ELSE '未付款' END AS payment_label,
           CASE refund_status WHEN 0 THEN '未退款' WHEN 1 THEN '退款中' WHEN 2 THEN '部分退款' WHEN 3 THEN '全部退款'
                ELSE '' END AS refund_label
    FROM order_header
"""

VALID_ORDER_SCREEN = """
    SELECT order_id, unit, reason IS NULL AS is_valid, reason FROM (
        SELECT DISTINCT order_id, unit, CASE
            WHEN NOT coalesce(order_status IN (30, 50, 60, 70), false) THEN 'status'
            WHEN NOT coalesce(order_type BETWEEN 1 AND 3, false) THEN 'type'
            WHEN coalesce(platform_status, 'Canceled') = 'Canceled' THEN 'cancelled'
            WHEN payment_status IS DISTINCT FROM 1 THEN 'unpaid'
            WHEN is_abnormal IS DISTINCT FROM 0 THEN 'abnormal'
            WHEN is_intercept IS DISTINCT FROM 0 THEN 'intercepted'
            WHEN NOT coalesce(refund_status IN (0, 2), false) THEN 'refunded'
            WHEN coalesce(total_price, 0) = 0 THEN 'zero_price'
            WHEN order_id LIKE '%-RE%' THEN 'resend' END AS reason
        FROM order_header)
"""

VALID_HEADERS = f"""
    SELECT * FROM order_header WHERE order_id IN (SELECT order_id FROM ({VALID_ORDER_SCREEN}) WHERE is_valid)
"""


def overseas_lines_sql(condition: str, headers: str = "order_header") -> str:
    """Return SQL for the overseas order lines whose headers match ``condition``."""
    return f"""
    WITH money AS (
        SELECT DISTINCT order_id, true_shipping_fee, total_price AS price_text,
               CASE WHEN {parse_number_sql("true_shipping_fee")} > 0 THEN true_profit_new1
                    ELSE coalesce(profit_new1, '0') END AS profit_text
        FROM order_profit
    ), joined AS (
        SELECT h.payment_time::DATE AS update_time, h.order_id, h.ship_country, h.warehouse_id, h.platform_code,
               h.account_id, h.payment_time, {_STATUS_LABEL} AS complete_status,
               if(d.id IS NULL, '', d.seller_sku) AS seller_sku, if(d.id IS NULL, 0, d.quantity) AS seller_sku_quantity,
               if(p.order_id IS NOT NULL AND price_text IS NULL, NULL, coalesce({parse_number_sql("price_text")}, 0)) AS price,
               if(p.order_id IS NULL, '', p.true_shipping_fee) AS true_shipping_fee,
               if(p.order_id IS NOT NULL AND profit_text IS NULL, NULL, coalesce({parse_number_sql("profit_text")}, 0)) AS profit,
               if(price = 0, 0, profit / price) AS profit_rate,
               if(s.order_id IS NULL, '', s.sku) AS sku, if(s.order_id IS NULL, 0, s.quantity) AS sku_quantity,
               if(s.order_id IS NULL, '', s.sales_status) AS sales_status
        FROM (SELECT DISTINCT * FROM {headers} WHERE {condition}) h
        LEFT JOIN (SELECT DISTINCT * FROM order_detail) d ON d.order_id = h.order_id
        LEFT JOIN (SELECT DISTINCT * FROM order_sku) s ON s.order_detail_id = d.id
        LEFT JOIN money p ON p.order_id = h.order_id
        WHERE h.unit = 'main' AND h.order_status <> 80 AND h.refund_status <> 3
          AND h.warehouse_id IN (SELECT id FROM warehouses WHERE type IN ('third', 'overseas'))
    )
    SELECT l.* RENAME (price AS total_price), w.warehouse_name, w.warehouse_code, w.warehouse_type, w.area
    FROM (SELECT * FROM joined WHERE COLUMNS(*) IS NOT NULL) l
    LEFT JOIN ({WAREHOUSE_DIMENSION}) w ON w.warehouse_id = l.warehouse_id
    """


def revised_overseas_lines_sql(condition: str) -> str:
    """Return SQL for the overseas order lines, using each order's latest version that matches ``condition``."""
    latest_headers = f"""(
        SELECT * EXCLUDE (revision_id) FROM (FROM order_header UNION ALL BY NAME FROM order_revisions) WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_id DESC NULLS LAST) = 1
    )"""
    return overseas_lines_sql("true", latest_headers)


def partner_lines_sql(condition: str) -> str:
    """Return SQL for the partner order lines whose headers match ``condition``."""
    return f"""
    SELECT * FROM (
        SELECT h.order_id, h.platform_order_id, h.account_id, d.seller_sku, if(s.order_id IS NULL, '', s.sku) AS sku,
               h.platform_code, if(s.order_id IS NULL, 0, s.quantity) AS quantity, h.purchase_time, h.payment_time,
               h.payment_time::DATE AS update_time, h.ship_country_name, h.ship_country, h.warehouse_id,
               h.is_ship_process, h.platform_status,
               if(d.total_price IS NULL, NULL, coalesce({parse_number_sql("d.total_price")}, 0)) AS total_price,
               if(p.order_id IS NULL, '', p.profit) AS profit,
               if(p.order_id IS NULL, '', {SETTLED_OR_ESTIMATED_RATE}) AS profit_rate
        FROM order_header h
        JOIN order_detail d ON d.order_id = h.order_id
        LEFT JOIN order_sku s ON s.order_detail_id = d.id
        LEFT JOIN order_profit p ON p.order_id = h.order_id
        WHERE h.unit = 'partner' AND {condition} AND h.payment_status = 1 AND h.order_status <> 80
          AND (h.warehouse_id IN (SELECT id FROM warehouses WHERE partner_type IN (2, 3))
               OR h.warehouse_id::VARCHAR IN (SELECT '10000' || id FROM warehouses WHERE partner_type = 8))
          AND h.warehouse_id NOT IN (60, 323, 478, 481, 785, 1000075, 100002279, 100002370, 100002371)
          AND h.warehouse_id NOT BETWEEN 100002078 AND 100002080 AND h.warehouse_id NOT BETWEEN 100002312 AND 100002316
    ) WHERE COLUMNS(*) IS NOT NULL
    """


def reseller_lines_sql(start: str, end: str, condition: str = "true") -> str:
    """Return SQL for the reseller order lines and placeholder rows in a purchase window."""
    return f"""
    WITH taken AS (
        SELECT h.*, w.country, w.name, w.type, w.code, if(r.id IS NULL, '', r.name) AS real_name
        FROM ({VALID_HEADERS}) h
        JOIN warehouses w ON w.id = h.warehouse_id
        LEFT JOIN warehouses r ON r.id = w.real_warehouse_id
        WHERE h.unit = 'reseller' AND {within("h.purchase_time", start, end)} AND {condition}
          AND (w.id IN (481, 854) OR w.type IN ('third', 'overseas') AND w.enabled = 1 AND w.country <> 'CN')
    ), lines AS (
        SELECT h.order_id, h.platform_order_id, h.account_id, d.seller_sku, s.sku, d.platform_code, s.quantity,
               h.purchase_time, h.payment_time::DATE AS update_time, h.payment_time, h.ship_country,
               h.ship_country_name, h.warehouse_id, h.is_ship_process, h.platform_status, h.total_price,
               h.country AS warehouse_country, h.name AS warehouse_name, h.type AS warehouse_type,
               h.code AS warehouse_code, h.real_name AS real_warehouse_name
        FROM taken h
        JOIN order_detail d ON d.order_id = h.order_id
        JOIN order_sku s ON s.order_detail_id = d.id AND s.order_id = h.order_id
    )
    SELECT * FROM (
        SELECT l.*, p.profit, {SETTLED_OR_ESTIMATED_RATE} AS profit_rate FROM lines l JOIN order_profit p USING (order_id)
        UNION ALL
        SELECT '', '', 0, '', '', '', 0, TIMESTAMP '1970-01-01', DATE '1970-01-01', TIMESTAMP '1970-01-01', '', '', 0,
               0, '', 0, '', '', '', '', '', p.profit, {SETTLED_OR_ESTIMATED_RATE}
        FROM order_profit p WHERE p.order_id IN (SELECT order_id FROM taken EXCEPT SELECT order_id FROM lines)
    ) WHERE COLUMNS(*) IS NOT NULL AND profit <> '999999.9999'
    """


OVERSEAS_ORDER_FACT = overseas_lines_sql(
    within("payment_time", "2024-12-20", "2025-01-10")
)

PARTNER_ORDER_FACT = partner_lines_sql(within("ship_time", "2024-12-20", "2025-01-10"))

RESELLER_ORDER_FACT = reseller_lines_sql("2024-12-12", "2024-12-23")

RESELLER_ORDER_BACKFILL = f"""
    SELECT update_time, strftime(purchase_time, '%Y-%m') AS purchase_month, count(*) AS row_count,
           count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS quantity
    FROM ({reseller_lines_sql("2024-01-01", "2024-12-01")}) WHERE purchase_time > DATE '1970-01-01' GROUP BY ALL
"""

FBA_ORDER_FACT = f"""
    WITH lines AS (
        SELECT h.order_id, h.account_id, h.purchase_time::DATE AS update_time, h.purchase_time, d.seller_sku,
               d.asinval AS asin, d.quantity AS seller_sku_quantity, s.sku, s.quantity AS sku_quantity, h.warehouse_id
        FROM order_header h
        JOIN order_detail d ON d.order_id = h.order_id AND d.quantity > 0
        JOIN order_sku s ON s.order_detail_id = d.id
        WHERE h.unit = 'main' AND {within("h.purchase_time", "2020-01-01", "2025-01-10")}
          AND h.platform_code = 'AMAZON' AND h.warehouse_id = 323 AND h.is_ship_process = 0 AND h.payment_status = 1
          AND h.order_status IN (30, 50, 60, 70) AND h.order_type IN (1, 2, 3) AND h.refund_status IN (0, 2)
          AND h.is_abnormal = 0 AND h.is_intercept = 0 AND h.platform_status <> 'Canceled'
    )
    SELECT l.*, w.warehouse_name, w.warehouse_code, w.warehouse_type, w.area
    FROM (SELECT * FROM lines WHERE COLUMNS(*) IS NOT NULL) l
    LEFT JOIN ({WAREHOUSE_DIMENSION}) w ON w.warehouse_id = l.warehouse_id
"""

PARTNER_MARKET_ORDERS = f"""
    SELECT h.order_id, h.platform_order_id, h.account_id, d.seller_sku, s.sku, h.platform_code, s.quantity,
           h.purchase_time, h.payment_time, h.payment_time::DATE AS update_time, h.ship_country_name, h.market,
           h.warehouse_id, h.is_ship_process, h.platform_status, h.total_price, p.profit,
           {SETTLED_OR_ESTIMATED_RATE} AS profit_rate
    FROM (SELECT *, {label("market", "ship_country_name")} AS market FROM ({VALID_HEADERS})) h
    JOIN order_detail d ON d.order_id = h.order_id
    JOIN order_sku s ON s.order_detail_id = d.id AND s.order_id = h.order_id
    JOIN order_profit p ON p.order_id = h.order_id
    WHERE h.unit = 'partner' AND {within("h.purchase_time", "2024-01-01", "2025-01-10")} AND h.market <> ''
      AND upper(h.platform_status) <> 'CANCELED' AND h.account_id <> 0 AND h.order_id <> ''
      AND h.warehouse_id IN (
          SELECT id FROM warehouses
          WHERE stock_type = '海外仓'
             OR code IN (SELECT 'WH' || stock_code FROM warehouses WHERE stock_type = '海外仓'))
"""

ORDER_DATASETS_UNION = f"""
    SELECT dataset, update_time, order_id, sku, ship_country, warehouse_id, quantity, sku_quantity,
           coalesce(quantity, sku_quantity) AS units, rate AS profit_rate, area, real_warehouse_name
    FROM (
        SELECT 'overseas' AS dataset, profit_rate AS rate, * EXCLUDE (profit, profit_rate)
        FROM ({overseas_lines_sql(within("payment_time", "2024-11-01", "2025-01-10"))})
        UNION ALL BY NAME
        SELECT 'partner' AS dataset, {parse_number_sql("profit_rate")} AS rate, *
        FROM ({partner_lines_sql(within("ship_time", "2024-11-01", "2025-01-10"))})
        UNION ALL BY NAME
        SELECT 'reseller' AS dataset, {parse_number_sql("profit_rate")} AS rate, *
        FROM ({reseller_lines_sql("2024-11-01", "2025-01-10")})
    ) WHERE {within("update_time", "2024-11-19", "2024-12-20")}
"""

ORDER_LINK_CHECK = """
    WITH ids AS (
        SELECT order_id FROM order_header UNION SELECT order_id FROM order_detail
        UNION SELECT order_id FROM order_sku UNION SELECT order_id FROM order_profit
    ), d AS (SELECT DISTINCT * FROM order_detail), s AS (SELECT DISTINCT * FROM order_sku),
    bare AS (SELECT * FROM d ANTI JOIN s ON s.order_detail_id = d.id AND s.order_id = d.order_id),
    stray AS (SELECT * FROM s ANTI JOIN d ON s.order_detail_id = d.id AND s.order_id = d.order_id)
    SELECT * FROM (
        SELECT order_id,
               order_id IN (SELECT order_id FROM order_header) AS has_header,
               order_id IN (SELECT order_id FROM order_profit) AS has_profit,
               (SELECT count(*) FROM d WHERE d.order_id = ids.order_id) AS details,
               (SELECT count(*) FROM s WHERE s.order_id = ids.order_id) AS sku_lines,
               (SELECT count(*) FROM bare WHERE bare.order_id = ids.order_id) AS bare_details,
               (SELECT count(*) FROM stray WHERE stray.order_id = ids.order_id) AS stray_sku_lines
        FROM ids
    ) WHERE NOT has_header OR NOT has_profit OR details = 0 OR bare_details > 0 OR stray_sku_lines > 0
"""

SKU_SALES_LOOKUP = f"""
    SELECT s.sku, s.order_id, s.order_detail_id, h.unit, h.payment_time::DATE AS update_time, h.ship_country,
           h.warehouse_id, s.quantity
    FROM order_sku s JOIN (SELECT DISTINCT * FROM order_header) h ON h.order_id = s.order_id
    WHERE s.sku = '7240417263' AND {within("h.payment_time", "2024-11-19", "2024-12-20")}
"""

PARTITIONED_WINDOW_SCAN = f"""
    SELECT payment_time::DATE AS update_time, unit, count(*) AS row_count, count(DISTINCT order_id) AS orders,
           sum(total_price) AS total_price
    FROM order_header WHERE {within("payment_time", "2024-11-11", "2025-01-10")} GROUP BY ALL
"""

ORDER_SYNC_LAG = """
    SELECT unit, lag_days, count(*) AS orders, max(share) AS share_arrived FROM (
        SELECT unit, greatest(sync_time::DATE - payment_time::DATE, 0)::INT AS lag_days,
               cume_dist() OVER (PARTITION BY unit ORDER BY lag_days) AS share
        FROM (SELECT DISTINCT * FROM order_header) WHERE payment_time IS NOT NULL
    ) GROUP BY ALL
"""

UNMAPPED_DESTINATIONS = f"""
    WITH orders AS (SELECT DISTINCT * FROM ({VALID_HEADERS}))
    SELECT map_name, code, count(*) AS orders, sum(total_price) AS total_price, max(purchase_time) AS last_purchase
    FROM (
        SELECT 'country' AS map_name, {DESTINATION_CODE} AS code, * FROM orders
        WHERE {label("country", DESTINATION_CODE)} IS NULL
        UNION ALL
        SELECT 'market', ship_country_name, * FROM orders
        WHERE unit = 'partner' AND {label("market", "ship_country_name")} IS NULL
    ) GROUP BY ALL
"""

ORDER_REVISION_SUMMARY = """
    WITH newest AS (
        FROM order_revisions QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY revision_id DESC) = 1
    ), changes AS (
        SELECT h.unit, date_trunc('month', h.payment_time)::DATE AS payment_month,
               r.sync_time::DATE - h.payment_time::DATE AS lag_days,
               unnest([if(h.order_status IS DISTINCT FROM r.order_status, 'order_status', NULL),
                       if(h.refund_status IS DISTINCT FROM r.refund_status, 'refund_status', NULL),
                       if(h.payment_time IS DISTINCT FROM r.payment_time, 'payment_time', NULL),
                       if(h.warehouse_id IS DISTINCT FROM r.warehouse_id, 'warehouse_id', NULL),
                       if(h.ship_country IS DISTINCT FROM r.ship_country, 'ship_country', NULL),
                       if(h.total_price IS DISTINCT FROM r.total_price, 'total_price', NULL)]) AS field
        FROM (SELECT DISTINCT * FROM order_header) h JOIN newest r USING (order_id)
    )
    SELECT unit, payment_month, field, count(*) AS orders, avg(lag_days) AS mean_days, max(lag_days)::INT AS most_days
    FROM changes WHERE field IS NOT NULL GROUP BY ALL
"""
