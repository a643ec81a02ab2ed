"""DuckDB SQL equivalents of the export jobs."""


def _parse_date_sql(column: str) -> str:
    """Build a SQL expression that parses a manually entered date, carrying months above 12 into the year."""
    year, month, day = (
        f"TRY_CAST(trim(split({column}, '-')[{position}]) AS BIGINT)"
        for position in (1, 2, 3)
    )
    normalized_year = f"({year} + if({month} > 12, {month} // 12, 0))"
    normalized_month = f"if({month} > 12, {month} % 12, {month})"
    return f"""
        CASE WHEN regexp_full_match({column}, '( *[0-9]+ *-){{2}} *[0-9]+ *') AND {normalized_year} BETWEEN 1 AND 9999
             THEN TRY_CAST(printf('%04d-%02d-%02d', {normalized_year}, {normalized_month}, {day}) AS TIMESTAMP)::DATE END
    """


DATE_TEXT_REPAIR = f"""
    SELECT *, coalesce(window_start < window_end, false) AS is_valid FROM (
        SELECT row_id, {_parse_date_sql("start_date")} AS window_start, {_parse_date_sql("end_date")} AS window_end
        FROM plan_sheets WHERE sheet = 'watch')
"""

WINDOW_DAY_SPINE = f"""
    SELECT *, strftime(spine_date, '%Y-%m-%d') AS date_text FROM (
        SELECT row_id, unnest(range(window_start, window_end, INTERVAL 1 DAY))::DATE AS spine_date
        FROM ({DATE_TEXT_REPAIR}) WHERE is_valid)
"""

WINDOW_MONTH_SPINE = f"""
    WITH bounds AS (
        SELECT row_id, date_trunc('month', window_start) AS first_month, date_trunc('month', window_end) AS end_month
        FROM ({DATE_TEXT_REPAIR}) WHERE window_start IS NOT NULL AND window_end IS NOT NULL
    )
    SELECT row_id, first_day::DATE AS month_start, last_day(first_day) + 1 AS month_end FROM (
        SELECT row_id, first_month AS first_day FROM bounds
        UNION SELECT row_id, unnest(range(first_month, end_month, INTERVAL 1 MONTH)) FROM bounds)
"""

TIMESTAMPS_TO_TEXT = """
    SELECT order_id, account_id, strftime(COLUMNS('_time$'), '%Y-%m-%d'), platform_status FROM order_header
"""

SQL_RESULT_TO_PARQUET = """
    SELECT h.account_id, d.seller_sku, d.asinval AS asin, d.quantity, h.purchase_time
    FROM order_header h JOIN order_detail d ON d.order_id = h.order_id
    WHERE h.warehouse_id = 323 AND h.purchase_time > TIMESTAMP '2024-04-03'
"""

SKU_LINE_TOTALS = """
    SELECT sku, count(*) AS line_count, sum(quantity)::BIGINT AS quantity FROM order_sku WHERE sku <> '' GROUP BY sku
"""
