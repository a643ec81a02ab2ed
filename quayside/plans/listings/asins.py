"""Mappings between listings and marketplace product pages (ASINs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.folders import materialize
from quayside.operators.graphs import connected_components
from quayside.operators.joins import join_lookup, join_dimension, prefilter_by_keys
from quayside.plans.dimensions.accounts import account_groups, roll_up_european_sites
from quayside.sources.tables import Source, SourceTables


def with_asins(rows: DataFrame, tables: SourceTables) -> DataFrame:
    """Left join ``asin`` on ``account_name_eu`` and ``seller_sku``, emitting one row per ASIN (null if unmatched)."""
    shops = account_groups(tables).withColumn(
        "account_name_eu", roll_up_european_sites("account_name_eu")
    )
    listings = prefilter_by_keys(
        tables.feed("listing_feeds", "listing"), rows, "seller_sku"
    )
    asins = join_dimension(listings, shops, "account_id", "inner").select(
        "seller_sku", "account_name_eu", "asin"
    )
    return join_lookup(
        rows, asins.distinct(), ["seller_sku", "account_name_eu"]
    ).select(*rows.columns, "asin")


def find_listing_families(listings: DataFrame) -> DataFrame:
    """Group ``seller_sku`` values into families: connected components linked by a shared ``asin``.

    Listings are connected only to each ASIN's anchor, its minimum ``seller_sku``. This needs one edge per row rather
    than one per pair of listings, regardless of how many listings share the ASIN.
    """
    valid_listings = listings.filter("seller_sku != ''")
    sku_asin_pairs = materialize(
        valid_listings.selectExpr("seller_sku", "nullif(asin, '') AS asin").distinct()
    )
    non_null_pairs = sku_asin_pairs.filter("asin IS NOT NULL")
    anchors = non_null_pairs.groupBy("asin").agg(F.min("seller_sku").alias("anchor"))
    components = connected_components(
        join_lookup(non_null_pairs, anchors, "asin", "inner").select(
            "seller_sku", "anchor"
        )
    )
    # Attribute each ASIN to its anchor so that it is counted only once per family.
    asin_counts = sku_asin_pairs.selectExpr("seller_sku", "0 AS asins").union(
        anchors.selectExpr("anchor", "1")
    )
    members = materialize(
        asin_counts.groupBy("seller_sku")
        .agg(F.sum("asins").alias("asins"))
        .join(components.withColumnRenamed("node", "seller_sku"), "seller_sku", "left")
        .withColumn("component", F.coalesce("component", "seller_sku"))
    )
    families = members.groupBy("component").agg(
        F.min("seller_sku").alias("family"),
        F.count("*").alias("family_listings"),
        F.sum("asins").alias("family_asins"),
    )
    return join_lookup(members.drop("asins"), families, "component", "inner").drop(
        "component"
    )


def listing_asin_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the ASINs of the watched listings, treating a shop's European accounts as a single group."""
    tables = SourceTables.of(spark, source)
    return with_asins(
        tables.sheet("watch").select("row_id", "account_name_eu", "seller_sku"), tables
    )


def listing_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group seller SKUs linked by shared ASINs to track a product's sales across relistings."""
    return find_listing_families(
        SourceTables.of(spark, source).feed("listing_feeds", "listing")
    )
