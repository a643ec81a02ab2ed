"""DuckDB SQL equivalents of the stock jobs."""

from quayside.plans.audit.sql import ALL_PLATFORM_BANS
from quayside.plans.dimensions.sql import PRODUCT_SOURCES, WAREHOUSE_DIMENSION
from quayside.plans.orders.sql import DESTINATION_CODE, VALID_HEADERS
from quayside.plans.sales.sql import POSITIVE_PROFIT_SALES, REGIONS, SALES_VELOCITY
from quayside.plans.sql import label, parse_number_sql, within

_OWN_STOCK = "SELECT sku, warehouse_id, available_stock FROM stock_levels WHERE feed = 'live' AND cargo_owner_id = 8"

_ENABLED_BY_NAME = "SELECT * FROM warehouses WHERE enabled = 1 QUALIFY id = min(id) OVER (PARTITION BY name)"

AVAILABLE_STOCK_ATTACH = f"""
    SELECT t.row_id, t.sku, t.warehouse_id, coalesce(sum(s.available_stock), 0)::BIGINT AS available_stock
    FROM plan_sheets t LEFT JOIN ({_OWN_STOCK}) s ON s.sku = t.sku AND s.warehouse_id = t.warehouse_id
    WHERE t.sheet = 'transfer' GROUP BY ALL
"""

EXCLUSIVE_STOCK_TRANSFERS = f"""
    WITH held AS (
        SELECT s.sku, w.name, sum(s.available_stock)::BIGINT AS stock
        FROM ({_OWN_STOCK}) s JOIN warehouses w ON w.id = s.warehouse_id
        WHERE s.available_stock > 0 AND w.enabled = 1 GROUP BY ALL
    )
    SELECT t.row_id, t.sku, t.warehouse_name, coalesce(v.stock, 0) AS virtual_stock, d.real_warehouse_name,
           r.stock AS real_stock
    FROM plan_sheets t
    LEFT JOIN held v ON v.sku = t.sku AND v.name = t.warehouse_name
    LEFT JOIN ({_ENABLED_BY_NAME}) w ON w.name = t.warehouse_name
    LEFT JOIN ({WAREHOUSE_DIMENSION}) d ON d.warehouse_id = w.id
    LEFT JOIN held r ON r.sku = t.sku AND r.name = d.real_warehouse_name
    WHERE t.sheet = 'transfer' AND coalesce(v.stock, 0) <= 1
"""

EXCLUSIVE_THIRD_PARTY_STOCK = f"""
    SELECT s.sku, s.warehouse_id, s.available_stock AS virtual_stock, w.name AS warehouse_name,
           w.code AS warehouse_code, w.country, d.real_warehouse_name
    FROM ({_OWN_STOCK}) s
    JOIN warehouses w ON w.id = s.warehouse_id
    JOIN ({WAREHOUSE_DIMENSION}) d ON d.warehouse_id = w.id
    WHERE s.available_stock > 0 AND w.enabled = 1 AND w.type = 'third' AND w.name LIKE '%Temu%'
"""

ROOT_WAREHOUSE_STOCK = f"""
    WITH RECURSIVE rooted AS (
        SELECT id, id AS root_id, name AS root_name, 0 AS depth FROM warehouses WHERE real_warehouse_id = id
        UNION ALL
        SELECT w.id, r.root_id, r.root_name, r.depth + 1
        FROM warehouses w JOIN rooted r ON w.real_warehouse_id = r.id AND w.id <> r.id
    )
    SELECT s.sku, r.root_id, r.root_name, sum(s.available_stock)::BIGINT AS available_stock,
           count(DISTINCT s.warehouse_id) AS warehouse_count, max(r.depth) AS max_depth
    FROM ({_OWN_STOCK}) s LEFT JOIN rooted r ON r.id = s.warehouse_id WHERE s.available_stock > 0 GROUP BY ALL
"""

FOUR_STAGE_STOCK_VALUE = f"""
    WITH placed AS (
        SELECT s.*, purchase_qty::BIGINT + hub_qty + transit_qty + overseas_qty AS total_qty,
               coalesce({label("area_patch", "s.destination_warehouse")},
                        {label("country", "w.country")} || '仓') AS place
        FROM stock_levels s LEFT JOIN ({_ENABLED_BY_NAME}) w ON w.name = s.destination_warehouse
        WHERE s.feed = 'four_stage' AND s.destination_warehouse NOT IN ('DE8', 'RU6', 'ST6')
    ), priced AS (SELECT sku, source, coalesce(last_price, 40) / 10000 AS price FROM ({PRODUCT_SOURCES}))
    SELECT source, sku, if(place IN ('捷克仓', '德国仓', '法国仓', '意大利仓', '西班牙仓'), '欧洲仓', place) AS area,
           sum(purchase_qty)::BIGINT AS purchase_qty, sum(hub_qty)::BIGINT AS hub_qty,
           sum(transit_qty)::BIGINT AS transit_qty, sum(overseas_qty)::BIGINT AS overseas_qty,
           sum(total_qty)::BIGINT AS total_qty, sum(purchase_qty * price) AS purchase_value,
           sum(hub_qty * price) AS hub_value, sum(transit_qty * price) AS transit_value,
           sum(overseas_qty * price) AS overseas_value, sum(total_qty * price) AS total_value
    FROM placed JOIN priced USING (sku) WHERE total_qty > 0 AND place IS NOT NULL GROUP BY ALL
"""

STOCK_VALUE_WITH_SALES = f"""
    SELECT v.source, v.sku, v.area, replace(v.area, '仓', '') AS country, v.* EXCLUDE (source, sku, area),
           coalesce(p.last_price, 40) AS last_price, coalesce(s.quantity, 0) AS profitable_quantity
    FROM ({FOUR_STAGE_STOCK_VALUE}) v
    JOIN ({PRODUCT_SOURCES}) p ON p.sku = v.sku
    LEFT JOIN ({POSITIVE_PROFIT_SALES}) s ON s.sku = v.sku AND s.country = replace(v.area, '仓', '')
"""

_STOCK_BY_REGION = f"""
    SELECT *, coalesce({label("region", "replace(area, '仓', '')")}, replace(area, '仓', '')) AS country
    FROM ({FOUR_STAGE_STOCK_VALUE})
"""

STOCK_COVER_DAYS = f"""
    SELECT v.sku, v.area, v.country, v.overseas_qty, v.total_qty, v.total_value,
           coalesce(s.daily_sales_7d, 0) AS daily_sales_7d, coalesce(s.sales_30d, 0) AS sales_30d,
           CASE WHEN s.daily_sales_7d > 0 THEN v.overseas_qty / s.daily_sales_7d END AS overseas_cover_days,
           CASE WHEN s.daily_sales_7d > 0 THEN v.total_qty / s.daily_sales_7d END AS total_cover_days
    FROM ({_STOCK_BY_REGION}) v LEFT JOIN ({SALES_VELOCITY}) s ON s.sku = v.sku AND s.country = v.country
"""

_SOLD_LINES = f"""
    SELECT s.sku, region AS country, h.payment_time::DATE AS day, s.quantity
    FROM (SELECT DISTINCT * FROM order_sku) s
    JOIN (SELECT DISTINCT * FROM ({VALID_HEADERS})) h USING (order_id)
    JOIN ({REGIONS}) ON code = {DESTINATION_CODE}
    WHERE s.quantity > 0
"""

STOCK_TURNOVER_BY_SOURCE = f"""
    WITH stock AS ({_STOCK_BY_REGION}), held AS (
        SELECT source, country, count(DISTINCT sku) AS skus, sum(total_value) AS value FROM stock GROUP BY ALL
    ), sold AS (
        SELECT source, country, count(DISTINCT sku) AS skus, sum(quantity * coalesce(last_price, 40)) / 10000 AS value
        FROM ({_SOLD_LINES}) JOIN ({PRODUCT_SOURCES}) USING (sku) SEMI JOIN stock USING (sku, country)
        WHERE {within("day", "2024-11-10", "2024-12-10")} GROUP BY ALL
    )
    SELECT source, country, held.skus AS stocked_skus, coalesce(sold.skus, 0) AS selling_skus,
           held.value AS stock_value, coalesce(sold.value, 0) AS sold_value,
           30 * held.value / nullif(sold.value, 0) AS turnover_days
    FROM held LEFT JOIN sold USING (source, country)
"""

DORMANT_STOCK = f"""
    SELECT source, v.sku, area, v.country, overseas_qty, overseas_value, max(day) AS last_sale,
           (DATE '2025-01-10' - max(day))::INT AS idle_days
    FROM ({_STOCK_BY_REGION}) v
    LEFT JOIN ({_SOLD_LINES}) s ON s.sku = v.sku AND s.country = v.country AND day < DATE '2025-01-10'
    WHERE overseas_qty > 0 GROUP BY ALL HAVING count(*) FILTER (day >= DATE '2024-11-11') = 0
"""

LISTING_IDENTIFIER_SPLIT = """
    SELECT row_id, split(identifier, '@')[1] AS listing_key, split(identifier, '$')[1] AS account_name,
           split(identifier, '$')[2] AS seller_sku, split(split(split(identifier, '$')[3], '@')[1], '-')[2] AS asin,
           split(identifier, '@')[2] AS sku
    FROM plan_sheets WHERE sheet = 'shipment'
"""

LEAD_TIME_CELLS = """
    FROM (SELECT code, weeks.* FROM code_maps WHERE map_name = 'lead_time')
    UNPIVOT INCLUDE NULLS (days FOR week IN (COLUMNS(* EXCLUDE (code))))
"""

RESTOCK_QUANTITIES = f"""
    WITH blocks AS (
        SELECT sku, coalesce({label("region", "site")}, site) AS country
        FROM plan_sheets WHERE sheet IN ('block_main', 'block_extra')
    ), packing AS (
        SELECT DISTINCT sku,
               greatest(TRY_CAST(regexp_extract(inside_number, '^[0-9]{{1,9}}$') AS INT), 1) AS box_qty,
               greatest(TRY_CAST(regexp_extract(starting_qty, '^[0-9]{{1,9}}$') AS INT), 1) AS min_order_qty
        FROM products
    ), held AS (SELECT sku, country, sum(total_qty) AS units FROM ({_STOCK_BY_REGION}) GROUP BY ALL)
    SELECT sku, country, daily_sales_7d, coalesce(units, 0)::BIGINT AS stock_qty, coalesce(days, 90) AS lead_days,
           greatest(ceil(round(7 * daily_sales_7d) * (lead_days + 30) / 7) - stock_qty, 0)::BIGINT AS needed_qty,
           box_qty, min_order_qty,
           if(needed_qty = 0, 0, box_qty * ceil(greatest(needed_qty, min_order_qty) / box_qty))::BIGINT AS suggested_qty
    FROM ({SALES_VELOCITY}) JOIN packing USING (sku) LEFT JOIN held USING (sku, country)
    ANTI JOIN ({ALL_PLATFORM_BANS}) USING (sku) ANTI JOIN blocks USING (sku, country)
    LEFT JOIN ({LEAD_TIME_CELLS})
      ON week = 'w2024_51' AND code = replace(if(country = '欧洲', '德国', country), '中东', '阿联酋') || '海运常规'
    WHERE daily_sales_7d > 0
"""

SHIPMENT_LEAD_TIME = f"""
    WITH cells AS ({LEAD_TIME_CELLS}), shipments AS (
        SELECT row_id, replace(site, '中东', '阿联酋') AS place, place || ship_method || order_kind AS route, ship_start
        FROM plan_sheets WHERE sheet = 'shipment'
    )
    SELECT row_id, place AS site, strftime(ship_start, '%G-%V') || '周' AS ship_week, route,
           if(code IS NULL, 90, days) AS lead_days
    FROM shipments LEFT JOIN cells ON code = route AND week = strftime(ship_start, 'w%G_%V')
"""

INBOUND_ARRIVAL_WEEKS = f"""
    SELECT sku, site, strftime(arrival, '%G-%V') || '周' AS arrival_week, count(*) AS shipments,
           min(arrival) AS first_arrival, max(arrival) AS last_arrival
    FROM (
        SELECT i.sku, t.site, s.ship_start::DATE + t.lead_days AS arrival
        FROM plan_sheets s
        JOIN ({LISTING_IDENTIFIER_SPLIT}) i USING (row_id)
        JOIN ({SHIPMENT_LEAD_TIME}) t USING (row_id)
    ) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
"""

_COUNT = parse_number_sql("COLUMNS('_count$')")

PRODUCT_STOCK_JSON = f"""
    WITH entries AS (
        SELECT DISTINCT sku, if(json_valid(product_stock_maps), product_stock_maps, NULL) -> '$[0]' AS entry
        FROM products WHERE sku <> ''
    ), texts AS (
        SELECT sku, entry ->> 'stockId' AS stock_id, entry ->> 'stockCount' AS stock_count,
               entry ->> 'assignedCount' AS assigned_count, entry ->> 'onWayCount' AS on_way_count
        FROM entries
    )
    SELECT * FROM (
        SELECT sku, stock_id, TRY_CAST(if(({_COUNT}) % 1 = 0, COLUMNS('_count$'), NULL) AS BIGINT)
        FROM texts
    ) WHERE stock_count > 0 OR assigned_count > 0 OR on_way_count > 0
"""
