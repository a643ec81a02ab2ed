"""Live levels of company-owned stock, as reported by the warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.graphs import resolve_roots
from quayside.operators.joins import (
    Lookup,
    join_lookup,
    join_lookups,
    join_dimension,
    prefilter_by_keys,
)
from quayside.plans.dimensions.warehouses import (
    get_enabled_warehouses_by_name,
    get_warehouses_with_host,
)
from quayside.sinks.reports import save_report
from quayside.sources.tables import Source, SourceTables

# The company's cargo owner ID. Warehouses also hold stock for other owners.
COMPANY_CARGO_OWNER_ID = 8


def get_company_stock(tables: SourceTables) -> DataFrame:
    """Return company-owned stock: ``sku``, ``warehouse_id`` and ``available_stock`` (negative if oversold)."""
    stock = tables.feed("stock_levels", "live").filter(
        F.col("cargo_owner_id") == COMPANY_CARGO_OWNER_ID
    )
    return stock.select("sku", "warehouse_id", "available_stock")


def get_stock_on_hand(tables: SourceTables) -> DataFrame:
    """Return company-owned stock rows with positive ``available_stock``."""
    return get_company_stock(tables).filter("available_stock > 0")


def with_available_stock(rows: DataFrame, tables: SourceTables) -> DataFrame:
    """Add ``available_stock`` by joining on ``sku`` and ``warehouse_id``, defaulting to 0 for unmatched rows."""
    join_keys = ["sku", "warehouse_id"]
    totals = (
        prefilter_by_keys(get_company_stock(tables), rows, "sku")
        .groupBy(join_keys)
        .agg(F.sum("available_stock").alias("_stock"))
    )
    return join_lookup(rows, totals, join_keys).select(
        *rows.columns, F.coalesce("_stock", F.lit(0)).alias("available_stock")
    )


def available_stock_attach(spark: SparkSession, source: Source) -> DataFrame:
    """Add available company-owned stock to each transfer sheet line, by SKU and warehouse."""
    tables = SourceTables.of(spark, source)
    return with_available_stock(
        tables.sheet("transfer").select("row_id", "sku", "warehouse_id"), tables
    )


def exclusive_stock_transfers(
    spark: SparkSession,
    source: Source,
    *,
    run_out_at: int = 1,
    output: str | None = None,
) -> DataFrame:
    """Report transfer sheet SKUs that are out of stock in a virtual warehouse, with the host warehouse's stock.

    ``real_stock`` is null rather than 0 when the host warehouse has no stock to transfer.
    """
    tables = SourceTables.of(spark, source)
    lines = tables.sheet("transfer").select("row_id", "sku", "warehouse_name")
    enabled_warehouses = (
        tables.read("warehouses")
        .filter("enabled = 1")
        .selectExpr("id AS warehouse_id", "name")
    )
    stock = join_dimension(
        prefilter_by_keys(get_stock_on_hand(tables), lines, "sku"),
        enabled_warehouses,
        "warehouse_id",
        "inner",
    )
    totals = stock.groupBy("sku", "name").agg(F.sum("available_stock"))
    host_warehouses = get_enabled_warehouses_by_name(tables).select(
        "warehouse_name", "real_warehouse_name"
    )
    lines_with_stock = join_lookups(
        join_dimension(lines, host_warehouses, "warehouse_name"),
        [
            Lookup(
                totals.toDF("sku", "warehouse_name", "virtual_stock"),
                ["sku", "warehouse_name"],
            ),
            Lookup(
                totals.toDF("sku", "real_warehouse_name", "real_stock"),
                ["sku", "real_warehouse_name"],
            ),
        ],
    )
    stockouts = lines_with_stock.fillna({"virtual_stock": 0}).filter(
        F.col("virtual_stock") <= run_out_at
    )
    return save_report(
        stockouts.select(
            *lines.columns, "virtual_stock", "real_warehouse_name", "real_stock"
        ),
        output,
    )


def exclusive_third_party_stock(
    spark: SparkSession,
    source: Source,
    *,
    marketplace: str = "Temu",
    output: str | None = None,
) -> DataFrame:
    """Report company-owned stock in third-party warehouses reserved for a marketplace, matched by warehouse name."""
    tables = SourceTables.of(spark, source)
    third_party_warehouses = get_warehouses_with_host(tables).filter(
        "enabled = 1 AND warehouse_type = 'third'"
    )
    reserved_warehouses = third_party_warehouses.filter(
        F.col("warehouse_name").contains(marketplace)
    )
    stock = join_dimension(
        get_stock_on_hand(tables), reserved_warehouses, "warehouse_id", "inner"
    ).selectExpr(
        "sku",
        "warehouse_id",
        "available_stock AS virtual_stock",
        "warehouse_name",
        "warehouse_code",
        "country",
        "real_warehouse_name",
    )
    return save_report(stock, output)


def root_warehouse_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Sum company-owned stock per SKU and physical warehouse, resolving each virtual warehouse to its root.

    Stock in warehouses with a broken or cyclic parent chain is grouped under a null ``root_id``.
    """
    tables = SourceTables.of(spark, source)
    warehouses = tables.read("warehouses")
    roots = resolve_roots(warehouses.select("id", "real_warehouse_id")).toDF(
        "warehouse_id", "root_id", "depth"
    )
    stock_by_warehouse = (
        get_stock_on_hand(tables)
        .groupBy("sku", "warehouse_id")
        .agg(F.sum("available_stock").alias("stock"))
    )
    totals = (
        join_dimension(stock_by_warehouse, roots, "warehouse_id")
        .groupBy("sku", "root_id")
        .agg(
            F.sum("stock").alias("available_stock"),
            F.count("warehouse_id").alias("warehouse_count"),
            F.max("depth").alias("max_depth"),
        )
    )
    totals_with_names = join_dimension(
        totals, warehouses.selectExpr("id AS root_id", "name AS root_name"), "root_id"
    )
    return totals_with_names.select(
        "sku", "root_id", "root_name", "available_stock", "warehouse_count", "max_depth"
    )
