"""DuckDB SQL equivalents of the sales jobs."""

from quayside.plans.audit.sql import ALL_PLATFORM_BANS, SERIOUS_INFRINGEMENTS
from quayside.plans.dimensions.sql import ACCOUNT_DIMENSION, PRODUCT_SOURCES
from quayside.plans.orders.sql import (
    SETTLED_OR_ESTIMATED_RATE,
    DESTINATION_CODE,
    FBA_ORDER_FACT,
    ORDER_DATASETS_UNION,
    VALID_HEADERS,
    overseas_lines_sql,
)
from quayside.plans.sql import label, parse_number_sql, within

REGIONS = f"""
    SELECT c.code, coalesce({label("region", "c.label")}, c.label) AS region,
           if(c.label = '爱沙尼亚', c.label, coalesce({label("region", "c.label")}, c.label)) AS region_but_estonia
    FROM code_maps c WHERE c.map_name = 'country' AND c.label IS NOT NULL
"""

DAILY_SALES_RECENCY = f"""
    SELECT *, row_number() OVER (PARTITION BY sku, country ORDER BY update_time DESC)::INT AS sort_id FROM (
        SELECT sku, region AS country, update_time, sum(units)::BIGINT AS quantity
        FROM ({ORDER_DATASETS_UNION})
        JOIN ({REGIONS}) ON code = replace(replace(upper(ship_country), 'EAST', 'US'), 'SYD', 'AU')
        WHERE profit_rate >= 0.28 GROUP BY ALL)
"""

SALES_VELOCITY = f"""
    SELECT sku, country, sum(if(update_time >= DATE '2024-11-20' AND sort_id <= 7, quantity, 0)) / 7 AS daily_sales_7d,
           sum(if(update_time >= DATE '2024-11-20', quantity, 0))::BIGINT AS sales_30d
    FROM ({DAILY_SALES_RECENCY}) GROUP BY ALL
"""

DAILY_SALES_GAP_FILL = f"""
    WITH daily AS ({DAILY_SALES_RECENCY}), spine AS (
        SELECT sku, country, unnest(range(DATE '2024-11-19', DATE '2024-12-20', INTERVAL 1 DAY))::DATE AS day
        FROM (SELECT DISTINCT sku, country FROM daily)
    )
    SELECT s.sku, s.country, s.day AS update_time, sum(if(d.update_time = s.day, d.quantity, 0))::BIGINT AS quantity,
           bool_or(d.update_time = s.day) AS had_sales,
           sum(if(d.update_time BETWEEN s.day - 6 AND s.day, d.quantity, 0)) / 7 AS average_7d
    FROM spine s JOIN daily d ON d.sku = s.sku AND d.country = s.country GROUP BY s.sku, s.country, s.day
"""

TOTAL_VS_PROFITABLE_SALES = f"""
    SELECT region_but_estonia AS country, l.sku, sum(units)::BIGINT AS quantity,
           sum(if(profit_rate > 0.16, units, 0))::BIGINT AS profitable_quantity, p.last_price, p.source
    FROM ({ORDER_DATASETS_UNION}) l
    JOIN ({REGIONS}) ON code = {DESTINATION_CODE}
    LEFT JOIN ({PRODUCT_SOURCES}) p ON p.sku = l.sku
    GROUP BY ALL
"""

POSITIVE_PROFIT_SALES = f"""
    SELECT t.*, coalesce(p.last_price, 40) AS last_price, quantity * coalesce(p.last_price, 40) AS amount, p.source
    FROM (
        SELECT region_but_estonia AS country, s.sku, coalesce(sum(s.quantity), 0)::BIGINT AS quantity
        FROM (SELECT DISTINCT * FROM order_sku) s
        JOIN (SELECT DISTINCT * FROM order_header) h USING (order_id)
        JOIN (SELECT DISTINCT * FROM order_profit) p USING (order_id)
        JOIN ({REGIONS}) ON code = upper(h.ship_country)
        WHERE s.sku IS NOT NULL AND {within("h.purchase_time", "2024-11-10", "2024-12-10")}
          AND p.is_oversea = 1 AND {parse_number_sql(SETTLED_OR_ESTIMATED_RATE)} > 0
        GROUP BY ALL
    ) t LEFT JOIN ({PRODUCT_SOURCES}) p ON p.sku = t.sku
"""

SALES_AT_COST = f"""
    SELECT s.sku, sum(s.quantity * coalesce(if(h.unit = 'reseller', p.new_price, p.last_price), 0)) AS cost_amount,
           coalesce(p.source, 'own') AS source
    FROM (SELECT DISTINCT * FROM order_sku) s
    JOIN (SELECT DISTINCT * FROM order_header) h USING (order_id)
    LEFT JOIN ({PRODUCT_SOURCES}) p ON p.sku = s.sku
    WHERE h.unit IN ('main', 'partner', 'reseller') AND h.purchase_time > TIMESTAMP '2024-11-10'
      AND s.order_id IN (SELECT order_id FROM order_profit WHERE is_oversea = 1)
    GROUP BY ALL
"""

YEARLY_SKU_DAY_SALES = f"""
    SELECT l.sku, ship_country, update_time, strftime(update_time, '%Y-%m') AS month,
           sum(sku_quantity)::BIGINT AS quantity, p.last_price
    FROM ({overseas_lines_sql(within("payment_time", "2023-01-01", "2024-01-01"))}) l
    LEFT JOIN ({PRODUCT_SOURCES}) p ON p.sku = l.sku
    GROUP BY ALL
"""

FBA_MONTHLY_SALES_AT_COST = f"""
    SELECT a.account_name_eu, l.seller_sku, l.asin, l.sku, strftime(l.update_time, '%Y-%m') AS month,
           sum(l.sku_quantity)::BIGINT AS order_quantity, p.last_price,
           sum(l.sku_quantity * p.last_price) AS cost_amount
    FROM ({FBA_ORDER_FACT}) l
    JOIN ({ACCOUNT_DIMENSION}) a ON a.account_id = l.account_id AND a.account_name_eu IS NOT NULL
    LEFT JOIN ({PRODUCT_SOURCES}) p ON p.sku = l.sku
    GROUP BY ALL
"""

_RISK_CODE = """
    CASE upper(ship_country) WHEN 'EAST' THEN 'US' WHEN 'SYD' THEN 'AU' WHEN 'GB' THEN 'UK' ELSE upper(ship_country) END
"""

RESTRICTED_SKU_SALES = f"""
    WITH findings AS ({SERIOUS_INFRINGEMENTS}), orders AS (
        SELECT DISTINCT order_id, coalesce({label("risk_country", _RISK_CODE)}, '未知国家') AS country
        FROM ({VALID_HEADERS})
    ), sold AS (
        SELECT sku, country, count(DISTINCT order_id) AS orders, coalesce(sum(quantity), 0)::BIGINT AS units
        FROM (SELECT DISTINCT * FROM order_sku) JOIN orders USING (order_id) GROUP BY ALL
    )
    SELECT * FROM (
        SELECT sku, country,
               EXISTS (FROM ({ALL_PLATFORM_BANS}) b WHERE b.sku = sold.sku) AS banned,
               EXISTS (FROM findings f WHERE f.sku = sold.sku AND f.country = '全球') AS infringes_globally,
               EXISTS (FROM findings f WHERE f.sku = sold.sku AND f.country = sold.country AND f.country <> '未知国家')
                   AS infringes_here,
               orders, units
        FROM sold
    ) WHERE banned OR infringes_globally OR infringes_here
"""

SETTLED_PROFIT_MODEL = f"""
    WITH taken AS (
        SELECT * FROM (
            SELECT DISTINCT order_id, h.platform_code, {parse_number_sql("p.profit_rate")} AS x,
                   {parse_number_sql("p.true_profit_rate_new1")} AS y, coalesce(p.true_profit_rate_new1, '0') = '0' AS waiting
            FROM order_header h JOIN order_profit p USING (order_id)
        ) WHERE platform_code IS NOT NULL AND x BETWEEN -1 AND 1
    ), lines AS (
        SELECT platform_code, count(*) AS n, if(count(DISTINCT x) > 1, covar_pop(x, y) / var_pop(x), 1) AS b,
               if(count(DISTINCT x) > 1, avg(y) - b * avg(x), 0) AS a
        FROM taken WHERE y <> 0 AND y BETWEEN -1 AND 1 GROUP BY platform_code
    )
    SELECT order_id, platform_code, x AS estimated_rate, coalesce(n, 0) AS training_orders, coalesce(b, 1) AS slope,
           coalesce(a, 0) AS intercept, intercept + slope * x AS predicted_rate
    FROM taken LEFT JOIN lines USING (platform_code) WHERE waiting
"""
