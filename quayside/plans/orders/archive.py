"""Raw order headers: partition by payment date, purge by date range, and read across shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.periods import DateWindow, Day
from quayside.plans.orders.checks import compute_control_totals
from quayside.sinks.partitioned import DAY_COLUMN, DayTable
from quayside.sinks.store import Store
from quayside.sources.files import read_day_partitions
from quayside.sources.shards import read_shards, get_shards_since
from quayside.sources.tables import Source, SourceTables

DATASET = "headers_by_day"


def write_headers_by_day(tables: SourceTables, store: Store) -> DayTable:
    """Write all headers partitioned by payment date. Unpaid orders go to a partition outside every date window."""
    table = DayTable(store, DATASET)
    table.overwrite_partitions(
        tables.read("order_header").withColumn(DAY_COLUMN, F.to_date("payment_time"))
    )
    return table


def partitioned_window_scan(
    spark: SparkSession,
    source: Source,
    *,
    as_of: Day = "2025-01-10",
    days: int = 60,
    store: Store | None = None,
) -> DataFrame:
    """Write order headers to daily partitions and return control totals per business unit for the lookback window."""
    window = DateWindow.before(as_of, days)
    table = write_headers_by_day(
        SourceTables.of(spark, source), store or Store.scratch(spark)
    )
    return compute_control_totals(
        table.read_days(window), [DAY_COLUMN, "unit"], "total_price"
    )


def purge_days(*, store: Store, dataset: str, start: Day, end: Day) -> DataFrame:
    """Drop a date range from a stored order dataset and return control totals for the remaining partitions."""
    table = DayTable(store, dataset)
    table.drop_days(DateWindow.parse(start, end))
    return compute_control_totals(table.read(), [DAY_COLUMN])


def import_days(
    spark: SparkSession,
    folder: str,
    *,
    store: Store,
    dataset: str,
    start: Day,
    end: Day,
) -> DataFrame:
    """Import a date range from a directory of externally written ``update_time=YYYY-MM-DD`` partitions.

    Overwrites that range in the stored dataset and returns its daily control totals.
    """
    table = DayTable(store, dataset)
    window = DateWindow.parse(start, end)
    table.replace_days(window, read_day_partitions(spark, folder, window))
    return compute_control_totals(table.read_days(window), [DAY_COLUMN])


def shard_coverage(
    spark: SparkSession, source: Source, *, start: Day, as_of: Day
) -> DataFrame:
    """Summarize the orders purchased since a start date by header shard, reading only the required shards.

    ``named_rows`` counts headers with a non-null ``ship_country_name``, a column missing from the oldest shards.
    """
    purchase_window = DateWindow.parse(start, as_of)
    folder = SourceTables.of(spark, source).folder
    headers = read_shards(
        spark,
        folder,
        "order_header",
        get_shards_since(purchase_window.start, purchase_window.end),
    )
    return (
        headers.filter(purchase_window.covers("purchase_time"))
        .groupBy(F.lit(purchase_window.start).alias("start_date"), "shard")
        .agg(
            F.count("*").alias("row_count"),
            F.count("ship_country_name").alias("named_rows"),
            F.min("purchase_time").alias("first_purchase"),
        )
    )
