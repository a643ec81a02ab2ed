"""DuckDB reference queries for the audit jobs."""

from quayside.plans.orders.sql import overseas_lines_sql
from quayside.plans.sql import label, within

_WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

AUDIT_SHEET_PREPARE = f"""
    SELECT *, {label("forwarder", "country")} AS forwarder FROM (
        SELECT row_id, regexp_replace(regexp_replace(sku, '[(].*', '', 'g'), '{_WHITE_SPACE}', '', 'g') AS sku, site,
               CASE WHEN site IN ('美东', '美西') THEN '美国' WHEN site IN ('悉尼', '墨尔本') THEN '澳洲'
                    WHEN site = '捷克' THEN '德国' ELSE site END AS country
        FROM plan_sheets WHERE sheet = 'audit'
    ) WHERE sku <> ''
"""

SUBMITTED_REGISTRATIONS = f"""
    SELECT *, coalesce({label("customs_country", "country_code")}, country_code) AS country,
           coalesce({label("company", "company")}, company) AS forwarder
    FROM sku_feeds WHERE feed = 'registration' AND reg_status <> '0'
"""

CUSTOMS_REGISTRATION_STATUS = f"""
    SELECT a.row_id, a.sku, a.country, a.forwarder, r.message AS reg_message,
           CASE r.reg_status WHEN '1' THEN '注册成功' WHEN '2' THEN '注册失败' WHEN '3' THEN '待注册'
                WHEN '4' THEN '注册中' ELSE r.reg_status END AS reg_state,
           CASE WHEN r.reg_status = '2' AND r.remarks <> '' THEN r.remarks
                WHEN r.reg_status = '2' AND r.remarks = '' AND r.return_reason <> '' THEN r.return_reason
                WHEN r.reg_status = '2' AND r.remarks = '' AND r.return_reason = '' THEN r.message
                ELSE reg_state END AS reg_result,
           r.reg_time
    FROM ({AUDIT_SHEET_PREPARE}) a LEFT JOIN (
        SELECT * FROM ({SUBMITTED_REGISTRATIONS})
        QUALIFY row_number() OVER (PARTITION BY sku, country, forwarder
                                   ORDER BY reg_time DESC NULLS LAST, reg_status, message, remarks, return_reason) = 1
    ) r USING (sku, country, forwarder)
"""

REQUIRED_WAREHOUSE_CHECK = f"""
    SELECT a.row_id, a.sku, a.country, m.attributes, a.country || '仓' AS required_area,
           if(strpos(m.attributes, required_area) > 0, '是', '否') AS has_required_area
    FROM ({AUDIT_SHEET_PREPARE}) a LEFT JOIN (
        SELECT f.sku, coalesce(string_agg(DISTINCT c.label, ',' ORDER BY c.label), '未知') AS attributes
        FROM sku_feeds f JOIN code_maps c ON c.map_name = 'attribute' AND c.code = f.attr_value_id AND c.parent_id = 66
        WHERE f.feed = 'attribute' AND f.attr_type_id = 1 AND f.is_del = 0 GROUP BY f.sku
    ) m USING (sku)
"""

LOGISTICS_ATTRIBUTES = f"""
    SELECT a.row_id, a.sku, a.site,
           (SELECT name FROM warehouses WHERE code = r.destination_warehouse_code ORDER BY id DESC LIMIT 1)
               AS registered_warehouse,
           r.company AS logistics_company,
           CASE audit_attr_status WHEN 1 THEN '待审核' WHEN 2 THEN '已审核'
                ELSE audit_attr_status::VARCHAR END AS logistics_review,
           CASE shipping_status WHEN 0 THEN '待审核' WHEN 1 THEN '审核通过' WHEN 2 THEN '审核不通过'
                ELSE shipping_status::VARCHAR END AS shipping_review,
           CASE is_risk WHEN 0 THEN '未知' WHEN 1 THEN '无风险' WHEN 2 THEN '可能有风险' WHEN 3 THEN '中度风险'
                WHEN 4 THEN '高风险' ELSE is_risk::VARCHAR END AS risk_level,
           CASE publish_attr_id WHEN 0 THEN '待设置' WHEN 1 THEN '带电订单' WHEN 2 THEN '敏感订单'
                WHEN 3 THEN '普货订单' WHEN 4 THEN '不可发' WHEN 6 THEN '非固体'
                ELSE publish_attr_id::VARCHAR END AS publish_attribute,
           CASE is_inspection WHEN 0 THEN '未确定' WHEN 1 THEN '不商检' WHEN 2 THEN '商检'
                ELSE is_inspection::VARCHAR END AS inspection,
           CASE is_fumigating WHEN 0 THEN '未确定' WHEN 1 THEN '不熏蒸' WHEN 2 THEN '熏蒸'
                ELSE is_fumigating::VARCHAR END AS fumigation
    FROM ({AUDIT_SHEET_PREPARE}) a LEFT JOIN (
        SELECT * FROM (SELECT *, {label("site", "station_code")} AS site FROM sku_feeds WHERE feed = 'logistics')
        QUALIFY row_number() OVER (PARTITION BY sku, site
                                   ORDER BY destination_warehouse_code, company, audit_attr_status, shipping_status,
                                            is_risk, publish_attr_id, is_inspection, is_fumigating) = 1
    ) r USING (sku, site)
"""

SERIOUS_INFRINGEMENTS = f"""
    SELECT DISTINCT sku, coalesce({label("risk_country", "country_code")}, '未知国家') AS country,
           2 + list_position(['III', 'IV', 'V'], risk_grade_type) AS grade, coalesce(infringement, '') AS reason
    FROM sku_feeds WHERE feed = 'country_grade' AND is_del = 0 AND risk_grade_type IN ('III', 'IV', 'V')
"""

COUNTRY_INFRINGEMENT = f"""
    WITH findings AS ({SERIOUS_INFRINGEMENTS})
    SELECT a.row_id, a.sku, a.country, f.infringement_info, f.infringement_reasons,
           if(a.sku IN (SELECT sku FROM findings WHERE country = '全球'), '全球侵权', NULL) AS global_infringement
    FROM ({AUDIT_SHEET_PREPARE}) a LEFT JOIN (
        SELECT sku, country, string_agg(country || ':' || grade, ' ' ORDER BY grade, reason) AS infringement_info,
               string_agg(reason, ' ' ORDER BY grade, reason) AS infringement_reasons
        FROM findings GROUP BY ALL
    ) f USING (sku, country)
"""

ALL_PLATFORM_BANS = """
    SELECT DISTINCT sku, platform_code || ':' || risk_grade_type AS ban FROM sku_feeds
    WHERE feed = 'platform_grade' AND is_del = 0 AND risk_grade_type IN ('III', 'IV', 'V') AND platform_code ILIKE 'all'
"""

PLATFORM_BAN = f"""
    SELECT a.row_id, a.sku, string_agg(b.ban, ' ' ORDER BY b.ban) AS ban_info
    FROM ({AUDIT_SHEET_PREPARE}) a LEFT JOIN ({ALL_PLATFORM_BANS}) b USING (sku) GROUP BY a.row_id, a.sku
"""

PRODUCT_ATTRIBUTES = f"""
    SELECT a.row_id, a.sku, p.* EXCLUDE (sku) FROM ({AUDIT_SHEET_PREPARE}) a LEFT JOIN (
        SELECT DISTINCT sku, product_name, last_price, if(is_drawback = 0, '否', '是') AS refundable,
               500 / nullif(tax_rate / 100, 0) * (1 + ticketed_point / 100) / nullif(last_price, 0) AS min_refund_qty,
               ticketed_point / 100 AS invoice_point,
               if(maintain_ticketed_point = 0, '没有维护', '有维护') AS invoice_point_kept,
               if(coalesce(starting_qty, '0') IN ('0', '无'), '1', starting_qty) AS starting_qty,
               if(coalesce(inside_number, '0') IN ('0', '无'), '1', inside_number) AS inside_number,
               supplier_code, coalesce({label("supplier_rule", "supplier_code")}, '非强制对公') AS supplier_rule,
               box_size, box_weight, outer_box_volume, sample_package_length, sample_package_width,
               sample_package_height, sample_package_weight,
               sample_package_length * sample_package_width * sample_package_height / 1000000 AS volume_m3
        FROM products
    ) p ON p.sku = a.sku
"""

SKU_SITE_AUDIT = f"""
    SELECT a.row_id, a.sku, a.site, s.note, a.country, a.forwarder,
           c.* EXCLUDE (row_id, sku, country, forwarder), w.* EXCLUDE (row_id, sku, country),
           l.* EXCLUDE (row_id, sku, site), i.* EXCLUDE (row_id, sku, country), b.ban_info, p.* EXCLUDE (row_id, sku)
    FROM ({AUDIT_SHEET_PREPARE}) a
    JOIN plan_sheets s ON s.row_id = a.row_id
    JOIN ({CUSTOMS_REGISTRATION_STATUS}) c ON c.row_id = a.row_id
    JOIN ({REQUIRED_WAREHOUSE_CHECK}) w ON w.row_id = a.row_id
    JOIN ({LOGISTICS_ATTRIBUTES}) l ON l.row_id = a.row_id
    JOIN ({COUNTRY_INFRINGEMENT}) i ON i.row_id = a.row_id
    JOIN ({PLATFORM_BAN}) b ON b.row_id = a.row_id
    JOIN ({PRODUCT_ATTRIBUTES}) p ON p.row_id = a.row_id
"""

PROFIT_RATE_VELOCITY = f"""
    SELECT a.row_id, a.sku, a.country, s.mean_profit_rate, s.line_weighted_profit_rate,
           coalesce(s.units, 0) / 7 AS daily_sales,
           CASE WHEN daily_sales <= 0 THEN NULL
                WHEN daily_sales <= 1 THEN 'A.[0-1)' WHEN daily_sales <= 2 THEN 'B.[1-2)'
                WHEN daily_sales <= 4 THEN 'C.[2-4)' WHEN daily_sales <= 10 THEN 'D.[4-10)'
                ELSE 'E.10+' END AS daily_sales_band
    FROM ({AUDIT_SHEET_PREPARE}) a LEFT JOIN (
        SELECT sku, replace(replace(replace(area, '仓', ''), '捷克', '德国'), '澳大利亚', '澳洲') AS country,
               avg(profit_rate) AS mean_profit_rate,
               sum(profit) / nullif(sum(total_price), 0) AS line_weighted_profit_rate,
               sum(sku_quantity) FILTER (update_time > DATE '2025-01-03') AS units
        FROM ({overseas_lines_sql(within("payment_time", "2024-12-11", "2025-01-10"))}) GROUP BY ALL
    ) s USING (sku, country)
"""

OWNER_AND_RESTOCK_BLOCK = f"""
    WITH owners AS (
        SELECT DISTINCT sku, if(site = '澳大利亚', '澳洲', site) AS site, note
        FROM plan_sheets WHERE sheet IN ('owner_regular', 'owner_blind')
    ), blocks AS (SELECT DISTINCT sku, site, note FROM plan_sheets WHERE sheet IN ('block_main', 'block_extra'))
    SELECT a.row_id, a.sku, a.country, o.note AS owner, b.note AS block_reason
    FROM ({AUDIT_SHEET_PREPARE}) a
    LEFT JOIN owners o ON o.sku = a.sku AND replace(o.site, '欧洲', '德国') = a.country
    LEFT JOIN blocks b ON b.sku = a.sku AND b.site = a.country
"""

RESTOCK_REVIEW = f"""
    SELECT o.row_id, o.sku, a.site, o.country, a.forwarder, o.owner, o.block_reason, v.mean_profit_rate,
           v.line_weighted_profit_rate, v.daily_sales, v.daily_sales_band, a.reg_result, a.has_required_area,
           a.shipping_review, a.risk_level, a.infringement_info, a.global_infringement, a.ban_info, a.last_price,
           a.starting_qty, a.supplier_rule
    FROM ({OWNER_AND_RESTOCK_BLOCK}) o
    JOIN ({PROFIT_RATE_VELOCITY}) v ON v.row_id = o.row_id
    JOIN ({SKU_SITE_AUDIT}) a ON a.row_id = o.row_id
"""

CODE_MAP_USAGE = f"""
    SELECT map_name, code, label, CASE map_name
        WHEN 'country' THEN (SELECT count(*) FROM order_header WHERE upper(ship_country) = m.code)
        WHEN 'site' THEN (SELECT count(*) FROM sku_feeds WHERE feed = 'logistics' AND station_code = m.code)
        ELSE (SELECT count(*) FROM ({AUDIT_SHEET_PREPARE}) WHERE country = m.code) END AS labelled_rows
    FROM code_maps m WHERE map_name IN ('country', 'site', 'forwarder') AND label IS NOT NULL
"""
