"""Schemas of the source tables.

Explicit schemas avoid inference from file footers, let shards with different schema versions be read in one scan, and
are used by the streaming readers. Timestamps are local times without a time zone.
"""

SCHEMAS = {
    "order_header": """
        order_id string, unit string, shard string, platform_order_id string, platform_code string, account_id bigint,
        purchase_time timestamp_ntz, payment_time timestamp_ntz, ship_time timestamp_ntz, sync_time timestamp_ntz,
        ship_country string, ship_country_name string, warehouse_id bigint, order_status int, order_type int,
        payment_status int, refund_status int, is_abnormal int, is_intercept int, is_ship_process int,
        platform_status string, total_price double
    """,
    "order_detail": """
        id bigint, order_id string, platform_code string, seller_sku string, asinval string, item_id string,
        quantity int, total_price string
    """,
    "order_sku": "order_detail_id bigint, order_id string, sku string, quantity int, sales_status string",
    "order_profit": """
        order_id string, total_price string, true_shipping_fee string, profit_new1 string, true_profit_new1 string,
        profit string, profit_rate string, true_profit_rate_new1 string, is_oversea int
    """,
    "listing_feeds": """
        seller_sku string, feed string, account_id bigint, asin string, adjustment_priority string, start_time string,
        end_time string, sessions int, order_id string, net_profit double, sales_amount double
    """,
    "products": """
        sku string, product_name string, last_price double, new_price double, develop_source int, supplier_code string,
        starting_qty string, inside_number string, is_drawback int, tax_rate double, ticketed_point double,
        maintain_ticketed_point int, box_size string, box_weight string, outer_box_volume string,
        sample_package_length double, sample_package_width double, sample_package_height double,
        sample_package_weight double, product_stock_maps string
    """,
    "sku_feeds": """
        sku string, feed string, country_code string, company string, reg_status string, message string, remarks string,
        return_reason string, reg_time timestamp_ntz, station_code string, destination_warehouse_code string,
        audit_attr_status int, shipping_status int, is_risk int, publish_attr_id int, is_inspection int,
        is_fumigating int, platform_code string, risk_grade_type string, infringement string, attr_value_id string,
        attr_type_id int, is_del int
    """,
    "stock_levels": """
        sku string, feed string, warehouse_id bigint, cargo_owner_id int, available_stock int,
        destination_warehouse string, purchase_qty int, hub_qty int, transit_qty int, overseas_qty int
    """,
    "plan_sheets": """
        row_id bigint, sheet string, sku string, site string, note string, warehouse_id bigint, warehouse_name string,
        account_name_eu string, seller_sku string, start_date string, end_date string, asin string, identifier string,
        ship_method string, order_kind string, ship_start timestamp_ntz
    """,
    "warehouses": """
        id bigint, name string, code string, type string, real_warehouse_id bigint, country string, enabled int,
        create_time timestamp_ntz, partner_type int, stock_code string, stock_type string
    """,
    "account_group": "account_id bigint, account_name_eu string",
    "code_maps": "map_name string, code string, label string, parent_id int",
}
SCHEMAS["order_revisions"] = f"revision_id bigint, {SCHEMAS['order_header']}"
