"""DuckDB reference queries for the dimension tables."""

from quayside.plans.sql import label

WAREHOUSE_DIMENSION = f"""
    SELECT w.id AS warehouse_id, w.name AS warehouse_name, w.code AS warehouse_code, w.type AS warehouse_type,
           r.id AS real_warehouse_id, r.name AS real_warehouse_name, r.code AS real_warehouse_code,
           r.country, r.enabled, w.create_time, {label("country", "r.country")} || '仓' AS area
    FROM warehouses w LEFT JOIN warehouses r ON r.id = w.real_warehouse_id AND r.real_warehouse_id = r.id
"""

ACCOUNT_DIMENSION = r"""
    SELECT account_id, name AS account_name_eu, regexp_replace(name, '[^\x{4E00}-\x{9FFF}]', '', 'g') AS site
    FROM (SELECT account_id, replace(lower(account_name_eu), '站', '') AS name FROM account_group)
"""

PRODUCT_SOURCES = """
    SELECT DISTINCT sku, last_price, new_price,
           CASE WHEN develop_source IN (14, 15, 22) THEN 'partner' ELSE 'own' END AS source
    FROM products
"""

SKU_SOURCE_TAGGING = f"""
    SELECT s.row_id, s.sheet, s.sku, p.source
    FROM plan_sheets s LEFT JOIN ({PRODUCT_SOURCES}) p ON p.sku = s.sku
    WHERE s.sku IS NOT NULL
"""
