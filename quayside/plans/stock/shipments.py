"""Lead times and expected arrival dates of planned shipments to marketplace warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import iso_week_text
from quayside.functions.text import parse_listing_identifier, replace_all
from quayside.operators.columns import drop_rows_with_nulls
from quayside.operators.crosstab import crosstab_lookup
from quayside.sources.tables import Source, SourceTables

# Fallback lead time for routes or weeks that the logistics team has not planned.
DEFAULT_LEAD_DAYS = 90

# The sheets use "Middle East" where the lead time table uses "United Arab Emirates".
ROUTE_SITES = {"中东": "阿联酋"}


def with_lead_time(shipments: DataFrame, tables: SourceTables) -> DataFrame:
    """Add ``route`` and recommended ``lead_days``, based on site, shipping method, order kind and start week."""
    routed_shipments = shipments.withColumn(
        "site", replace_all(F.col("site"), ROUTE_SITES)
    )
    routed_shipments = routed_shipments.withColumn(
        "route", F.concat("site", "ship_method", "order_kind")
    )
    week_key = iso_week_text("ship_start", "w%d_%02d")
    lead_times = tables.crosstab("lead_time", "weeks")
    return crosstab_lookup(
        routed_shipments,
        lead_times,
        F.col("route"),
        week_key,
        "lead_days",
        DEFAULT_LEAD_DAYS,
    )


def listing_identifier_split(spark: SparkSession, source: Source) -> DataFrame:
    """Split the shipments' listing identifiers, of the form ``account$seller_sku$x-asin@sku``, into their fields."""
    fields = parse_listing_identifier(F.col("identifier"))
    return (
        SourceTables.of(spark, source)
        .sheet("shipment")
        .withColumns(fields)
        .select("row_id", *fields)
    )


def shipment_lead_time(spark: SparkSession, source: Source) -> DataFrame:
    """Look up each shipment's recommended lead time in the crosstab of routes by calendar week."""
    tables = SourceTables.of(spark, source)
    shipments = with_lead_time(tables.sheet("shipment"), tables)
    return shipments.select(
        "row_id",
        "site",
        iso_week_text("ship_start").alias("ship_week"),
        "route",
        "lead_days",
    )


def inbound_arrival_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """Count expected shipments per SKU, site and arrival week, based on start dates and recommended lead times."""
    tables = SourceTables.of(spark, source)
    arrivals = with_lead_time(tables.sheet("shipment"), tables).select(
        parse_listing_identifier(F.col("identifier"))["sku"].alias("sku"),
        "site",
        F.date_add(F.to_date("ship_start"), "lead_days").alias("arrival"),
    )
    return (
        drop_rows_with_nulls(arrivals)
        .groupBy("sku", "site", iso_week_text("arrival").alias("arrival_week"))
        .agg(
            F.count("*").alias("shipments"),
            F.min("arrival").alias("first_arrival"),
            F.max("arrival").alias("last_arrival"),
        )
    )
