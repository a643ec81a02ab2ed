"""Clearance days: the days on which a listing was sold at a loss to clear its stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.dates import leading_date
from quayside.functions.labels import band
from quayside.operators.joins import join_lookup
from quayside.periods import DateWindow, Day
from quayside.plans.dimensions.accounts import with_account_group
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

GROUP_LISTING_KEYS = ["seller_sku", "account_name_eu"]

# The pricing mode of listings on clearance, and the status label for listings with no clearance days.
CLEARANCE_STATUS = "负利润加快动销"
NON_CLEARANCE_STATUS = "非负利润加快动销"

# Band labels for clearance day counts, keyed by inclusive lower bound.
DAY_BANDS = {
    0: "A 0",
    1: "B 1",
    2: "C 2--5",
    5: "D 5--10",
    10: "E 10--15",
    15: "F 15--20",
    20: "G 20--25",
    25: "H 25--30",
    30: "I 30+",
}


def get_clearance_periods(tables: SourceTables) -> DataFrame:
    """Return the clearance periods ``[start_date, end_date)`` for each ``account_id`` and ``seller_sku``.

    A null ``end_date`` means the period is ongoing. Periods with an unparseable date are dropped.
    """
    start = leading_date("start_time")
    end = leading_date("end_time")
    has_valid_dates = start.isNotNull() & (
        end.isNotNull() | F.expr("coalesce(end_time, '') = ''")
    )
    periods = tables.feed("listing_feeds", "clearance").filter(
        F.col("adjustment_priority") == CLEARANCE_STATUS
    )
    date_columns = [start.alias("start_date"), end.alias("end_date")]
    return periods.filter(has_valid_dates).select(
        "account_id", "seller_sku", *date_columns
    )


def count_clearance_days_by_account(
    tables: SourceTables, window: DateWindow
) -> DataFrame:
    """Sum ``clearance_days`` within ``window`` by account and listing. Overlapping days count once per period."""
    days = F.sum(window.days_within(F.col("start_date"), F.col("end_date"))).alias(
        "clearance_days"
    )
    return (
        get_clearance_periods(tables)
        .groupBy("account_id", "seller_sku")
        .agg(days)
        .filter("clearance_days > 0")
    )


def count_clearance_days_by_group(
    days_by_account: DataFrame, tables: SourceTables
) -> DataFrame:
    """Return the maximum ``clearance_days`` per account group and listing.

    Accounts in a group run the same sale, so summing would double count.
    """
    days_with_group = with_account_group(days_by_account, tables, required=True)
    return days_with_group.groupBy(GROUP_LISTING_KEYS).agg(
        F.max("clearance_days").alias("clearance_days")
    )


def with_clearance_days(
    df: DataFrame, days_by_account: DataFrame, tables: SourceTables
) -> DataFrame:
    """Add ``status``, ``clearance_days`` and ``band`` to ``df``, joining on ``account_name_eu`` and ``seller_sku``."""
    days = F.coalesce("clearance_days", F.lit(0))
    return join_lookup(
        df, count_clearance_days_by_group(days_by_account, tables), GROUP_LISTING_KEYS
    ).select(
        *df.columns,
        F.when(days > 0, CLEARANCE_STATUS)
        .otherwise(NON_CLEARANCE_STATUS)
        .alias("status"),
        days.alias("clearance_days"),
        band(days, DAY_BANDS).alias("band"),
    )


def clearance_day_features(
    spark: SparkSession,
    source: Source,
    *,
    start: Day = "2024-12-01",
    end: Day = "2025-01-01",
    store: Store | None = None,
) -> DataFrame:
    """Count each watched listing's clearance days within a date window and assign the count to a band.

    Per-account totals for the window are stored on the first run and reused by later runs.
    """
    tables = SourceTables.of(spark, source)
    store = store or Store.scratch(spark)
    window = DateWindow.parse(start, end)
    days_by_account = store.read_or_create(
        f"clearance_days_{window.tag}",
        lambda: count_clearance_days_by_account(tables, window),
    )
    watched_listings = tables.sheet("watch").select(
        "row_id", "account_name_eu", "seller_sku"
    )
    return with_clearance_days(watched_listings, days_by_account, tables)
