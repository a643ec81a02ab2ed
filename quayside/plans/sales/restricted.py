"""Sales of banned or infringing SKUs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.numbers import sum_or_zero
from quayside.operators.columns import union_all
from quayside.operators.joins import prefilter_by_keys, map_code_to_label
from quayside.plans.audit.compliance import (
    UNKNOWN_COUNTRY,
    WORLDWIDE_LABEL,
    filter_all_platform_bans,
    get_serious_infringements,
)
from quayside.plans.dimensions.countries import DEPOT_COUNTRIES, destination_code
from quayside.plans.orders.parts import join_stock_lines
from quayside.plans.orders.rules import is_valid_sale
from quayside.sources.tables import Source, SourceTables

# Maps destination codes to the compliance system's country codes where they differ.
RISK_CODES = {**DEPOT_COUNTRIES, "GB": "UK"}


def get_sku_restrictions(tables: SourceTables) -> DataFrame:
    """Return one row per restricted SKU, with a ``banned`` flag and the ``countries`` in which it infringes.

    Countries are code map labels, so the array stays small regardless of the number of findings per SKU.
    """
    infringements = get_serious_infringements(
        tables.feed("sku_feeds", "country_grade"), tables
    ).select("sku", "country")
    bans = filter_all_platform_bans(
        tables.feed("sku_feeds", "platform_grade")
    ).selectExpr("sku", "true AS is_ban")
    return (
        union_all([infringements.filter(F.col("country") != UNKNOWN_COUNTRY), bans])
        .groupBy("sku")
        .agg(
            (F.count("is_ban") > 0).alias("banned"),
            F.collect_set("country").alias("countries"),
        )
    )


def restricted_sku_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate valid sales of SKUs that are banned on all platforms, or infringe worldwide or at the destination."""
    tables = SourceTables.of(spark, source)
    restrictions = get_sku_restrictions(tables)
    headers = tables.read("order_header").filter(is_valid_sale())
    country_map = tables.code_map("risk_country")
    orders = map_code_to_label(
        headers,
        destination_code(RISK_CODES),
        country_map,
        "country",
        default=F.lit(UNKNOWN_COUNTRY),
    )
    candidate_lines = prefilter_by_keys(tables.read("order_sku"), restrictions, "sku")
    sales = (
        join_stock_lines(orders.select("order_id", "country"), candidate_lines)
        .groupBy("sku", "country")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            sum_or_zero("quantity").alias("units"),
        )
    )
    flagged_sales = sales.join(restrictions, "sku").select(
        "sku",
        "country",
        "banned",
        F.array_contains("countries", WORLDWIDE_LABEL).alias("infringes_globally"),
        F.array_contains("countries", F.col("country")).alias("infringes_here"),
        "orders",
        "units",
    )
    return flagged_sales.filter("banned OR infringes_globally OR infringes_here")
