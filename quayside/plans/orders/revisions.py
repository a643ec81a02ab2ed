"""Process order revisions and reconcile the stored overseas dataset with them."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.folders import materialize, materialized
from quayside.operators.columns import union_all
from quayside.operators.grouping import first_per_key
from quayside.operators.joins import join_dimension, keep_listed
from quayside.operators.ranges import prefilter_by_key_ranges
from quayside.periods import DateWindow, in_any_window
from quayside.plans.orders import overseas
from quayside.plans.orders.parts import OrderParts, with_run_id
from quayside.sinks.partitioned import DAY_COLUMN, DayTable
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables

# Header columns that determine an order's eligibility, date, location and amount.
TRACKED_COLUMNS = (
    "order_status",
    "refund_status",
    "payment_time",
    "warehouse_id",
    "ship_country",
    "total_price",
)


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each order's version with the highest ``revision_id``. The original has a null ID and ranks as oldest."""
    return first_per_key(versions, ["order_id"], [F.bitwise_not("revision_id")])


def with_latest_headers(tables: SourceTables) -> SourceTables:
    """Return the source tables with each order header replaced by its latest version, for use in any job."""
    versions = union_all([tables.read("order_header"), tables.read("order_revisions")])
    return tables.replacing(
        order_header=get_latest_versions(versions).drop("revision_id")
    )


def build_lines_for_headers(tables: SourceTables, headers: DataFrame) -> DataFrame:
    """Build overseas lines for the given headers from the current line tables, regardless of order age."""
    scoped_tables = tables.replacing(order_header=headers)
    return overseas.overseas_lines(
        scoped_tables, parts=OrderParts(scoped_tables, headers, scattered=True)
    )


def compare_lines(stored_lines: DataFrame, source_lines: DataFrame) -> DataFrame:
    """Return each distinct overseas line with its ``in_store`` and ``in_source`` row counts."""
    tagged_dfs = [
        stored_lines.withColumn("is_stored", F.lit(True)),
        source_lines.withColumn("is_stored", F.lit(False)),
    ]
    counts = [
        F.count_if("is_stored").alias("in_store"),
        F.count_if(~F.col("is_stored")).alias("in_source"),
    ]
    return union_all(tagged_dfs).groupBy(*overseas.COLUMNS).agg(*counts)


def rebuild_orders(
    tables: SourceTables, dataset: DayTable, headers: DataFrame, run: int | None = None
) -> None:
    """Rebuild the stored rows for the given headers, deleting orders that no longer produce any rows.

    Only partitions that contain a changed order are rewritten.
    """
    dataset.finish_rewrite()
    with materialized(headers) as orders, materialized(
        build_lines_for_headers(tables, orders)
    ) as source_lines:
        stored_lines = keep_listed(
            prefilter_by_key_ranges(dataset.read(), orders, "order_id"),
            orders.select("order_id"),
        )
        mismatches = compare_lines(stored_lines, source_lines).filter(
            "in_store != in_source"
        )
        with materialized(mismatches.select("order_id").distinct()) as changed_ids:
            if not changed_ids.isEmpty():
                dataset.upsert(
                    with_run_id(keep_listed(source_lines, changed_ids), run),
                    "order_id",
                    withdrawn=changed_ids,
                )


def drifted_days(spark: SparkSession, source: Source, *, store: Store) -> DataFrame:
    """Compare the stored overseas dataset with the revised source tables and list the partitions to refresh.

    Identical rows are matched one to one. ``stale_rows`` counts unmatched stored rows and ``missing_rows`` unmatched
    source rows, so a partition can differ even when its totals match. The dataset is not modified.
    """
    source_lines = overseas.overseas_lines(
        with_latest_headers(SourceTables.of(spark, source))
    )
    return _summarize_drift(store.read(overseas.DATASET), source_lines)


def refresh_drifted_days(
    spark: SparkSession, source: Source, *, store: Store, run: int | None = None
) -> DataFrame:
    """Overwrite only the overseas partitions that differ from the revised source tables, and return the drift summary.

    Partitions with no remaining orders are dropped, and purged partitions are not restored. An interrupted run is safe
    to retry because unprocessed partitions still show drift.
    """
    dataset = DayTable(store, overseas.DATASET)
    dataset.finish_rewrite()
    lines = overseas.overseas_lines(with_latest_headers(SourceTables.of(spark, source)))
    with materialized(
        lines.filter(~in_any_window(dataset.purged(), DAY_COLUMN))
    ) as source_lines:
        drift = materialize(_summarize_drift(dataset.read(), source_lines))
        dataset.overwrite_partitions(
            with_run_id(
                join_dimension(source_lines, drift, DAY_COLUMN, "left_semi"), run
            )
        )
    row_counts_by_day = dict(drift.select(DAY_COLUMN, "source_rows").collect())
    dataset.drop_partitions(
        [str(day) for day, row_count in row_counts_by_day.items() if not row_count]
    )
    dataset.note_loaded(
        DateWindow(day, day + timedelta(1)) for day in row_counts_by_day
    )
    return drift


def order_revision_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize revised header fields and revision lag by business unit and payment month.

    Each order's latest version is compared with its original, so reverted changes are ignored. Changes to or from null
    are counted. Lag is the number of days from payment to the latest version's sync time. Unpaid orders have a null
    month, and orders without a header are excluded.
    """
    tables = SourceTables.of(spark, source)
    original = (
        tables.read("order_header")
        .select("order_id", "unit", *TRACKED_COLUMNS)
        .distinct()
    )
    revisions = tables.read("order_revisions").select(
        "order_id", "revision_id", "sync_time", *TRACKED_COLUMNS
    )
    latest = get_latest_versions(revisions).select(
        "order_id", "sync_time", F.struct(*TRACKED_COLUMNS).alias("newest")
    )
    changed_fields = F.array(
        [
            F.when(~F.col(name).eqNullSafe(F.col("newest")[name]), name)
            for name in TRACKED_COLUMNS
        ]
    )
    changes = original.join(latest, "order_id").select(
        "unit",
        F.trunc(F.to_date("payment_time"), "month").alias("payment_month"),
        F.explode(F.array_compact(changed_fields)).alias("field"),
        F.datediff(F.to_date("sync_time"), F.to_date("payment_time")).alias("days"),
    )
    return changes.groupBy("unit", "payment_month", "field").agg(
        F.count("*").alias("orders"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("most_days"),
    )


def _summarize_drift(stored_lines: DataFrame, source_lines: DataFrame) -> DataFrame:
    counts_by_order = (
        compare_lines(stored_lines, source_lines)
        .groupBy(DAY_COLUMN, "order_id")
        .agg(
            F.sum("in_store").alias("stored_rows"),
            F.sum("in_source").alias("source_rows"),
            F.expr("sum(greatest(in_store - in_source, 0)) AS stale_rows"),
            F.expr("sum(greatest(in_source - in_store, 0)) AS missing_rows"),
        )
    )
    totals = [F.sum(name).alias(name) for name in counts_by_order.columns[2:]]
    changed_order_count = F.expr(
        "count_if(stale_rows + missing_rows > 0) AS changed_orders"
    )
    return (
        counts_by_order.groupBy(DAY_COLUMN)
        .agg(*totals, changed_order_count)
        .filter("changed_orders > 0")
    )
