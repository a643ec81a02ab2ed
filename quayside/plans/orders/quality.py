"""Order data quality issues that affect reports: late-arriving data and unmapped codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.joins import join_dimension
from quayside.plans.dimensions.countries import destination_code
from quayside.plans.orders.rules import is_valid_sale
from quayside.sources.tables import Source, SourceTables


def order_sync_lag(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distribution of days from payment to sync per business unit, to size the refresh lookback window.

    ``share_arrived`` is the cumulative fraction of the unit's paid orders synced within ``lag_days``.
    """
    paid_headers = (
        SourceTables.of(spark, source)
        .read("order_header")
        .filter("payment_time IS NOT NULL")
    )
    lag_days = F.greatest(
        F.datediff(F.to_date("sync_time"), F.to_date("payment_time")), F.lit(0)
    )
    lag_counts = paid_headers.groupBy("unit", lag_days.alias("lag_days")).agg(
        F.count_distinct("order_id").alias("orders")
    )
    unit_window = Window.partitionBy("unit")
    return lag_counts.withColumn(
        "share_arrived",
        F.sum("orders").over(unit_window.orderBy("lag_days"))
        / F.sum("orders").over(unit_window),
    )


def unmapped_destinations(spark: SparkSession, source: Source) -> DataFrame:
    """List valid orders' destinations that are missing from a code map, with the affected order count and revenue.

    The regional reports drop orders whose code is not in the ``country`` map, and the partner's market report drops
    orders whose country name is not in the ``market`` map. The result shows maintainers which mappings to add.
    """
    tables = SourceTables.of(spark, source)
    lookups = F.create_map(
        F.lit("country"), destination_code(), F.lit("market"), "ship_country_name"
    )
    orders = tables.read("order_header").filter(is_valid_sale())
    codes = orders.select("*", F.explode(lookups).alias("map_name", "code"))
    required_codes = codes.filter("map_name = 'country' OR unit = 'partner'")
    mapped_codes = tables.read("code_maps").filter("label IS NOT NULL")
    unmapped_codes = join_dimension(
        required_codes, mapped_codes, ["map_name", "code"], "left_anti"
    )
    return (
        unmapped_codes.select(
            "map_name", "code", "order_id", "total_price", "purchase_time"
        )
        .distinct()
        .groupBy("map_name", "code")
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_price").alias("total_price"),
            F.max("purchase_time").alias("last_purchase"),
        )
    )
