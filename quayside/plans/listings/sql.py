"""DuckDB SQL equivalents of the listing jobs."""

from quayside.plans.dimensions.sql import ACCOUNT_DIMENSION
from quayside.plans.orders.sql import VALID_HEADERS
from quayside.plans.sql import within

_MARKETPLACE_ORDERS = f"""
    SELECT h.*, a.account_name_eu FROM order_header h LEFT JOIN ({ACCOUNT_DIMENSION}) a ON a.account_id = h.account_id
    WHERE unit = 'main' AND {within("purchase_time", "2023-01-01", "2025-01-10")} AND platform_code = 'AMAZON'
      AND order_status IN (30, 50, 60, 70) AND order_type IN (1, 2, 3) AND refund_status IN (0, 2) AND is_abnormal = 0
      AND is_intercept = 0 AND total_price <> 0 AND platform_status <> 'Canceled' AND order_id NOT LIKE '%-RE%'
"""

FBA_ORDERS_FOR_LISTINGS = f"""
    SELECT h.order_id, h.account_name_eu, d.seller_sku, d.asinval AS asin, h.purchase_time::DATE AS purchase_date,
           max(d.quantity) AS quantity
    FROM ({_MARKETPLACE_ORDERS}) h JOIN order_detail d ON d.order_id = h.order_id
    WHERE h.warehouse_id = 323 AND d.quantity > 0 AND h.account_name_eu IS NOT NULL AND d.asinval IS NOT NULL
      AND d.seller_sku IN (SELECT seller_sku FROM plan_sheets WHERE sheet = 'watch')
      AND d.id IN (SELECT order_detail_id FROM order_sku WHERE sku IS NOT NULL AND quantity IS NOT NULL)
    GROUP BY ALL
"""

FBM_ORDERS_FOR_ASINS = f"""
    SELECT h.order_id, h.account_id, h.purchase_time::DATE AS purchase_date, h.purchase_time, d.seller_sku,
           d.asinval AS asin, d.quantity, h.account_name_eu
    FROM ({_MARKETPLACE_ORDERS}) h JOIN order_detail d ON d.order_id = h.order_id
    WHERE (h.warehouse_id <> 323 OR h.is_ship_process <> 0) AND d.quantity > 0
      AND h.account_id IS NOT NULL AND d.seller_sku IS NOT NULL
      AND d.asinval IN (SELECT asin FROM plan_sheets WHERE sheet = 'asins')
"""

ASIN_CHANNEL_SPLIT = f"""
    WITH fba AS (
        SELECT asin, strftime(purchase_date, '%Y-%m') AS month, sum(quantity) AS units, count(DISTINCT order_id) AS n
        FROM ({FBA_ORDERS_FOR_LISTINGS}) GROUP BY ALL
    ), fbm AS (
        SELECT asin, strftime(purchase_date, '%Y-%m') AS month, sum(quantity) AS units, count(DISTINCT order_id) AS n
        FROM ({FBM_ORDERS_FOR_ASINS}) GROUP BY ALL
    )
    SELECT asin, month, coalesce(fba.units, 0)::BIGINT AS fba_units, coalesce(fbm.units, 0)::BIGINT AS fbm_units,
           coalesce(fba.n, 0) AS fba_orders, coalesce(fbm.n, 0) AS fbm_orders
    FROM fba FULL JOIN fbm USING (asin, month)
    WHERE asin IN (SELECT asin FROM plan_sheets WHERE sheet = 'asins')
"""

ORDER_PROFIT_CLASSES = """
    WITH lines AS (
        SELECT DISTINCT d.order_id, d.seller_sku, strftime(h.purchase_time, '%Y-%m-%d') AS purchase_date
        FROM order_detail d JOIN order_header h ON h.order_id = d.order_id
        WHERE h.unit = 'main' AND h.platform_code = 'AMAZON' AND d.seller_sku IS NOT NULL
    ), worst AS (
        SELECT feed, order_id, seller_sku, net_profit, sales_amount, net_profit / nullif(sales_amount, 0) AS rate
        FROM listing_feeds
        QUALIFY row_number() OVER (PARTITION BY feed, order_id, seller_sku ORDER BY rate, net_profit, sales_amount) = 1
    ), rated AS (
        SELECT l.*,
               CASE WHEN a.rate IS NOT NULL THEN 'FBA' WHEN m.feed IS NOT NULL THEN 'FBM'
                    ELSE '非FBA且非FBM' END AS channel,
               if(a.rate IS NULL, m.net_profit, a.net_profit) AS net_profit,
               if(a.rate IS NULL, m.sales_amount, a.sales_amount) AS sales_amount,
               coalesce(a.rate, m.rate, 99) AS net_rate
        FROM lines l
        LEFT JOIN worst a ON a.feed = 'monitor_fba' AND a.order_id = l.order_id AND a.seller_sku = l.seller_sku
        LEFT JOIN worst m ON m.feed = 'monitor_fbm' AND m.order_id = l.order_id AND m.seller_sku = l.seller_sku
    )
    SELECT *, CASE
        WHEN purchase_date BETWEEN '2023-07-11' AND '2023-07-13' OR purchase_date BETWEEN '2023-10-10' AND '2023-10-12'
          OR purchase_date BETWEEN '2023-11-24' AND '2023-11-27' OR purchase_date BETWEEN '2023-12-21' AND '2024-01-02'
        THEN '活动日订单'
        ELSE if(channel = 'FBA', 'FBA', 'FBM') || if(net_rate > 0, '正利润订单', '负利润订单') END AS order_class
    FROM rated
"""

_CLEARANCE_DAYS = f"""
    WITH periods AS (
        SELECT account_id, seller_sku, left(start_time, 10) AS first_day,
               if(coalesce(end_time, '') = '', '9999-12-31', left(end_time, 10)) AS end_day
        FROM listing_feeds WHERE feed = 'clearance' AND adjustment_priority = '负利润加快动销'
    ), per_account AS (
        SELECT account_id, seller_sku, count(*) AS days
        FROM periods JOIN range(DATE '2024-12-01', DATE '2025-01-01', INTERVAL 1 DAY) calendar(day)
          ON day >= TRY_CAST(first_day AS DATE) AND day < TRY_CAST(end_day AS DATE)
        WHERE regexp_full_match(first_day || end_day, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){{2}}') GROUP BY ALL
    )
    SELECT account_name_eu, seller_sku, max(days) AS days
    FROM per_account JOIN ({ACCOUNT_DIMENSION}) USING (account_id) GROUP BY ALL
"""

CLEARANCE_DAY_FEATURES = f"""
    SELECT w.row_id, w.account_name_eu, w.seller_sku, if(days > 0, '负利润加快动销', '非负利润加快动销') AS status,
           coalesce(days, 0) AS clearance_days,
           CASE WHEN days IS NULL THEN 'A 0' WHEN days < 2 THEN 'B 1' WHEN days < 5 THEN 'C 2--5'
                WHEN days < 10 THEN 'D 5--10' WHEN days < 15 THEN 'E 10--15' WHEN days < 20 THEN 'F 15--20'
                WHEN days < 25 THEN 'G 20--25' WHEN days < 30 THEN 'H 25--30' ELSE 'I 30+' END AS band
    FROM plan_sheets w LEFT JOIN ({_CLEARANCE_DAYS}) USING (account_name_eu, seller_sku) WHERE w.sheet = 'watch'
"""

CLEARANCE_CAMPAIGN_RESULTS = f"""
    WITH periods AS (
        SELECT account_id, seller_sku, left(start_time, 10) AS first_day,
               if(coalesce(end_time, '') = '', '9999-12-31', left(end_time, 10)) AS end_day
        FROM listing_feeds WHERE feed = 'clearance' AND adjustment_priority = '负利润加快动销'
    ), days AS (
        SELECT DISTINCT account_id, seller_sku, unnest(range(
            TRY_CAST(first_day AS DATE), least(TRY_CAST(end_day AS DATE), DATE '2025-01-10'), INTERVAL 1 DAY
        ))::DATE AS day
        FROM periods
        WHERE regexp_full_match(first_day || end_day, '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}){{2}}')
          AND TRY_CAST(end_day AS DATE) IS NOT NULL AND account_id IS NOT NULL AND seller_sku IS NOT NULL
    ), campaigns AS (
        SELECT account_id, seller_sku, min(day) AS start_date, max(day) + 1 AS end_date
        FROM (SELECT *, day - rank() OVER (PARTITION BY account_id, seller_sku ORDER BY day)::INT AS run FROM days)
        GROUP BY account_id, seller_sku, run
    ), sales AS (
        SELECT account_id, seller_sku, order_id, purchase_time::DATE AS day, net_profit, sum(quantity) AS sold
        FROM (SELECT DISTINCT * FROM order_detail) JOIN (SELECT DISTINCT * FROM ({VALID_HEADERS})) USING (order_id)
        LEFT JOIN ({ORDER_PROFIT_CLASSES}) USING (order_id, seller_sku)
        WHERE quantity > 0 GROUP BY ALL
    )
    SELECT c.*, count(*) FILTER (day >= start_date) AS orders, sum(if(day >= start_date, sold, 0))::BIGINT AS units,
           sum(if(day < start_date, sold, 0))::BIGINT AS units_before,
           sum(s.net_profit) FILTER (day >= start_date) AS net_profit
    FROM campaigns c LEFT JOIN sales s ON s.account_id = c.account_id AND s.seller_sku = c.seller_sku
     AND day < end_date AND start_date - day <= end_date - start_date
    GROUP BY c.account_id, c.seller_sku, start_date, end_date
"""

MONTHLY_LISTING_SESSIONS = f"""
    SELECT account_name_eu, seller_sku, asin, '2024-12' AS month, max(sessions) AS sessions
    FROM listing_feeds JOIN ({ACCOUNT_DIMENSION}) USING (account_id)
    WHERE feed = 'traffic' AND start_time = '2024-12-01'
      AND account_name_eu IS NOT NULL AND seller_sku IS NOT NULL AND asin IS NOT NULL
    GROUP BY account_name_eu, seller_sku, asin
"""

LISTING_ASIN_FILL = f"""
    SELECT DISTINCT w.row_id, w.account_name_eu, w.seller_sku, l.asin
    FROM plan_sheets w LEFT JOIN (
        SELECT regexp_replace(account_name_eu, '德国|法国|西班牙|意大利|波兰|荷兰|土耳其|比利时|瑞典', '欧洲', 'g')
                   AS shop,
               seller_sku, asin
        FROM listing_feeds JOIN ({ACCOUNT_DIMENSION}) USING (account_id) WHERE feed = 'listing'
    ) l ON l.shop = w.account_name_eu AND l.seller_sku = w.seller_sku
    WHERE w.sheet = 'watch'
"""

LISTING_MONTH_REVIEW = f"""
    SELECT t.*, s.sessions, coalesce(c.days, 0) AS clearance_days FROM (
        SELECT account_name_eu, seller_sku, asin, count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
               sum(if(order_class LIKE '%正利润订单', quantity, 0))::BIGINT AS profit_units,
               sum(if(order_class LIKE '%负利润订单', quantity, 0))::BIGINT AS loss_units
        FROM ({FBA_ORDERS_FOR_LISTINGS}) o JOIN ({ORDER_PROFIT_CLASSES}) USING (order_id, seller_sku)
        WHERE {within("o.purchase_date", "2024-12-01", "2025-01-01")} GROUP BY ALL
    ) t
    LEFT JOIN ({MONTHLY_LISTING_SESSIONS}) s USING (account_name_eu, seller_sku, asin)
    LEFT JOIN ({_CLEARANCE_DAYS}) c USING (account_name_eu, seller_sku)
"""
