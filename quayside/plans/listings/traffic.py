"""Product page traffic for listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.columns import drop_rows_with_nulls
from quayside.periods import DateWindow
from quayside.plans.dimensions.accounts import with_account_group
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

TRAFFIC_KEYS = ["account_name_eu", "seller_sku", "asin"]


def get_monthly_traffic(tables: SourceTables, month: DateWindow) -> DataFrame:
    """Return the account-level traffic records for ``month``."""
    reports = tables.feed("listing_feeds", "traffic").filter(
        F.col("start_time") == str(month.start)
    )
    return reports.select("account_id", "seller_sku", "asin", "sessions")


def aggregate_sessions_by_group(traffic: DataFrame, tables: SourceTables) -> DataFrame:
    """Return the maximum ``sessions`` per account group, listing and ASIN.

    Accounts in a group report the same visitors, so summing would double count.
    """
    traffic_with_group = drop_rows_with_nulls(
        with_account_group(traffic, tables), TRAFFIC_KEYS
    )
    return traffic_with_group.groupBy(TRAFFIC_KEYS).agg(
        F.max("sessions").alias("sessions")
    )


def monthly_listing_sessions(
    spark: SparkSession,
    source: Source,
    *,
    month: str = "2024-12",
    store: Store | None = None,
) -> DataFrame:
    """Report a month's visitor sessions per account group, listing and ASIN.

    The month's traffic records are stored on the first run, so later runs do not re-read the feed.
    """
    tables = SourceTables.of(spark, source)
    store = store or Store.scratch(spark)
    window = DateWindow.month(month)
    traffic = store.read_or_create(
        f"listing_traffic_{window.start:%Y%m}",
        lambda: get_monthly_traffic(tables, window),
    )
    return aggregate_sessions_by_group(traffic, tables).select(
        *TRAFFIC_KEYS, F.lit(f"{window.start:%Y-%m}").alias("month"), "sessions"
    )
