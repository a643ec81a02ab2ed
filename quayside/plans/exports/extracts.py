"""Data extracts for spreadsheets and other downstream tools."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.columns import clean_column_names, dates_to_text, quoted
from quayside.session import run_concurrently
from quayside.sinks.reports import save_report
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

ORDER_DATES = (
    "order_id",
    "account_id",
    "purchase_time",
    "payment_time",
    "ship_time",
    "sync_time",
    "platform_status",
)

# Spark SQL query for the seasonality model's input extract.
RECENT_FBA_LINES = """
    SELECT header.account_id, line.seller_sku, line.asinval AS asin, line.quantity, header.purchase_time
    FROM order_header AS header JOIN order_detail AS line USING (order_id)
    WHERE header.warehouse_id = 323 AND header.purchase_time > TIMESTAMP_NTZ '2024-04-03 00:00:00'
"""


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, original name, sanitized name and non-null count."""
    renamed = clean_column_names(df)
    column_profiles = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(original_name).alias("heading"),
            F.lit(clean_name).alias("clean_name"),
            F.count(quoted(clean_name)).alias("filled_rows"),
        )
        for ordinal, (original_name, clean_name) in enumerate(
            zip(df.columns, renamed.columns), start=1
        )
    ]
    return renamed.agg(F.array(column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def timestamps_to_text(
    spark: SparkSession,
    source: Source,
    *,
    table: str = "order_header",
    columns: Sequence[str] = ORDER_DATES,
) -> DataFrame:
    """Select columns of a source table for export, formatting dates and timestamps as date strings."""
    return dates_to_text(SourceTables.of(spark, source).read(table).select(*columns))


def sql_result_to_parquet(
    spark: SparkSession,
    source: Source,
    *,
    query: str | DataFrame = RECENT_FBA_LINES,
    inputs: Sequence[str] = ("order_header", "order_detail"),
    store: Store | None = None,
    output: str | None = None,
) -> DataFrame:
    """Copy the input tables to the store under the same names, run a SQL query against it, and save the result.

    The query may also reference any other table in the store. If ``query`` is a DataFrame, it is saved unchanged.
    """
    tables, store = SourceTables.of(spark, source), store or Store.scratch(spark)
    run_concurrently(
        spark, [partial(store.replace, name, tables.read(name)) for name in inputs]
    )
    return save_report(store.query(query), output)


def sku_line_totals(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Report the stock line count and total quantity per SKU across all orders."""
    stock_lines = SourceTables.of(spark, source).read("order_sku").filter("sku != ''")
    totals = stock_lines.groupBy("sku").agg(
        F.count("*").alias("line_count"), F.sum("quantity").alias("quantity")
    )
    return save_report(totals, output)
