"""Streaming jobs for the order tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.folders import materialized
from quayside.operators.columns import union_all
from quayside.operators.grouping import first_per_key
from quayside.operators.joins import join_lookup, keep_listed
from quayside.operators.ranges import prefilter_by_key_ranges
from quayside.periods import ALL_DAYS
from quayside.plans.orders import overseas
from quayside.plans.orders.parts import with_run_id
from quayside.plans.orders.revisions import (
    get_latest_versions,
    rebuild_orders,
    build_lines_for_headers,
)
from quayside.plans.orders.rules import (
    is_marketplace_order,
    is_shipped_by_marketplace,
    is_valid_sale,
)
from quayside.sinks.partitioned import DAY_COLUMN, DayTable, PartitionedTable
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables
from quayside.streaming.runner import FILES_PER_BATCH, create_table_like, run_stream

# Append-only state tables. Rows are sorted on write so that lookups can skip data using Parquet statistics.
# A retried batch appends duplicate rows, which all readers tolerate.
APPLIED_REVISIONS_TABLE = "applied_revisions"
COUNTED_ORDERS_TABLE = "counted_orders"
SEEN_HEADERS_TABLE = "seen_headers"

PENDING_LINES_TABLE = "waiting_lines"
MATCHED_LINES_TABLE = "paired_fba_lines"

# Partition pending lines by arrival batch so that lines whose header never arrives are not rewritten indefinitely.
BATCHES_PER_PARTITION = 100


def stream_overseas_orders(
    spark: SparkSession,
    source: Source,
    *,
    store: Store | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update the overseas order dataset as headers arrive, replacing manual date-range refreshes.

    Each batch appends only orders missing from their payment date partition, so the stream can take over a dataset
    loaded by the batch job. A stored order is rebuilt when a late line or profit row references it. Once the stream
    has caught up, all dates are marked as loaded. Refreshing dates with the batch job compacts their files.
    """
    tables = SourceTables.of(spark, source)
    store = store or Store.scratch(spark)
    dataset = DayTable(store, overseas.DATASET)
    headers = tables.stream("order_header", files_per_batch)
    child_streams = [
        tables.stream(name, files_per_batch)
        for name in ("order_detail", "order_sku", "order_profit")
    ]
    stream_df = union_all(
        [
            headers.withColumn("is_header", F.lit(True)),
            *(df.select("order_id") for df in child_streams),
        ]
    )

    def append_new_orders(new_headers: DataFrame, batch_id: int | None = None) -> None:
        dataset.add_new(
            with_run_id(build_lines_for_headers(tables, new_headers), batch_id),
            "order_id",
        )

    def rebuild_affected_orders(order_ids: DataFrame, batch_id: int) -> None:
        dataset.finish_rewrite()
        stored_ids = prefilter_by_key_ranges(
            dataset.read().select("order_id"), order_ids, "order_id"
        )
        with materialized(
            stored_ids.distinct().join(order_ids.distinct(), "order_id")
        ) as affected_ids:
            if not affected_ids.isEmpty():
                candidate_headers = prefilter_by_key_ranges(
                    tables.replacing().read("order_header"), affected_ids, "order_id"
                )
                rebuild_orders(
                    tables,
                    dataset,
                    keep_listed(candidate_headers, affected_ids),
                    batch_id,
                )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if dataset.exists():
            rebuild_affected_orders(
                batch_df.filter("is_header IS NULL").select("order_id"), batch_id
            )
        append_new_orders(batch_df.filter("is_header").drop("is_header"), batch_id)

    checkpoint_name = f"{dataset.name}_arrivals"
    run_stream(stream_df, process_batch, store, checkpoint_name, every=None)
    if not dataset.exists():
        append_new_orders(spark.createDataFrame([], headers.schema))
    dataset.note_loaded([ALL_DAYS])
    if every:
        run_stream(stream_df, process_batch, store, checkpoint_name, every)
    return dataset.read().select(*overseas.COLUMNS)


def stream_order_revisions(
    spark: SparkSession,
    source: Source,
    *,
    store: Store | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Apply incoming revisions to the overseas dataset: delete orders, update them or move them to a new date partition.

    The first run backfills all payment dates from the headers. Each revision is a full header and replaces its order's
    rows unless a revision with a higher ID has already been applied. Returns the dataset's totals per order.
    """
    tables, store = SourceTables.of(spark, source), store or Store.scratch(spark)
    dataset = DayTable(store, overseas.DATASET)
    revisions = tables.stream("order_revisions", files_per_batch)
    if not store.exists(APPLIED_REVISIONS_TABLE):
        dataset.upsert(with_run_id(overseas.overseas_lines(tables), None), "order_id")
        dataset.note_loaded([ALL_DAYS])
        create_table_like(
            store, APPLIED_REVISIONS_TABLE, revisions.select("order_id", "revision_id")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        history = prefilter_by_key_ranges(
            store.read(APPLIED_REVISIONS_TABLE), batch_df, "order_id"
        )
        last_applied = history.groupBy("order_id").agg(
            F.max("revision_id").alias("applied")
        )
        candidates = get_latest_versions(batch_df).join(
            last_applied, "order_id", "left"
        )
        with materialized(
            candidates.filter("applied IS NULL OR revision_id > applied")
        ) as new_revisions:
            rebuild_orders(
                tables, dataset, new_revisions.drop("revision_id", "applied"), batch_id
            )
            store.append(
                APPLIED_REVISIONS_TABLE,
                new_revisions.select("order_id", "revision_id").sortWithinPartitions(
                    "order_id"
                ),
            )

    run_stream(revisions, process_batch, store, APPLIED_REVISIONS_TABLE, every)
    orders = dataset.read().groupBy(
        "order_id", DAY_COLUMN, "complete_status", "warehouse_id", "ship_country"
    )
    return orders.agg(
        F.count("*").alias("row_count"), F.sum("sku_quantity").alias("sku_quantity")
    )


def stream_daily_order_totals(
    spark: SparkSession,
    source: Source,
    *,
    store: Store | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain running totals of valid orders by payment date, business unit and destination as headers arrive.

    Each batch appends its orders to a narrow state table and re-aggregates the affected dates from it. Counts never
    decrease, so the version of a total with the highest order count is the latest.
    """
    tables, store = SourceTables.of(spark, source), store or Store.scratch(spark)
    group_keys = ["year", DAY_COLUMN, "unit", "ship_country"]
    valid_headers = tables.stream("order_header", files_per_batch).filter(
        is_valid_sale() & F.isnotnull("payment_time")
    )
    orders = valid_headers.selectExpr(
        "order_id",
        "year(payment_time) AS year",
        "to_date(payment_time) AS update_time",
        "unit",
        "upper(ship_country) AS ship_country",
        "total_price",
        "payment_time",
    )

    def aggregate_totals(df: DataFrame) -> DataFrame:
        aggregates = [
            F.sum("total_price").alias("total_price"),
            F.max("payment_time").alias("last_payment"),
        ]
        return (
            df.distinct()
            .groupBy(group_keys)
            .agg(F.count("*").alias("orders"), *aggregates)
        )

    totals = PartitionedTable(store, "daily_order_totals", "year")
    totals.create(aggregate_totals(orders).schema)
    get_latest_totals = partial(
        first_per_key, keys=group_keys, order=[-F.col("orders")]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Build one range of affected dates per month: scans can prune on range predicates, but not on a long IN list.
        date_ranges = (
            batch_df.groupBy(F.trunc(DAY_COLUMN, "month"))
            .agg(F.min(DAY_COLUMN), F.max(DAY_COLUMN))
            .collect()
        )
        if date_ranges:
            store.append(
                COUNTED_ORDERS_TABLE, batch_df.sortWithinPartitions(DAY_COLUMN)
            )
            date_filter = " OR ".join(
                f"{DAY_COLUMN} >= DATE '{first}' AND {DAY_COLUMN} <= DATE '{last}'"
                for _, first, last in date_ranges
            )
            totals.merge(
                aggregate_totals(store.read(COUNTED_ORDERS_TABLE).filter(date_filter)),
                get_latest_totals,
            )

    run_stream(orders, process_batch, store, COUNTED_ORDERS_TABLE, every)
    return totals.read().drop("year")


def stream_order_line_match(
    spark: SparkSession,
    source: Source,
    *,
    store: Store | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Join valid FBA order headers to their listing lines, which arrive separately and in any order.

    A line is buffered in a state table until its header arrives, then joined or discarded. Each match is written
    exactly once to the ``paired_fba_lines`` table.
    """
    tables, store = SourceTables.of(spark, source), store or Store.scratch(spark)
    is_valid_fba_order = (
        is_marketplace_order() & is_shipped_by_marketplace() & is_valid_sale()
    )
    headers = tables.stream("order_header", files_per_batch).select(
        "order_id",
        F.lit(True).alias("seen"),
        F.when(is_valid_fba_order, F.struct("account_id", "purchase_time")).alias(
            "kept"
        ),
    )
    lines = (
        tables.stream("order_detail", files_per_batch)
        .filter("quantity > 0")
        .selectExpr(
            "id AS order_detail_id",
            "order_id",
            "seller_sku",
            "asinval AS asin",
            "quantity",
        )
    )
    stream_df = union_all([headers, lines])
    output_columns = [
        "order_detail_id",
        "order_id",
        "kept.*",
        "seller_sku",
        "asin",
        "quantity",
    ]
    create_table_like(store, MATCHED_LINES_TABLE, stream_df.select(output_columns))
    pending_table = PartitionedTable(store, PENDING_LINES_TABLE, "arrival")
    pending_table.create(lines.withColumn("arrival", F.lit(0)).schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        pending_table.finish_rewrite()
        store.append(
            SEEN_HEADERS_TABLE,
            batch_df.filter("seen")
            .select(headers.columns)
            .sortWithinPartitions("order_id"),
        )
        pending_lines = prefilter_by_key_ranges(
            pending_table.read(), batch_df, "order_id"
        )
        grouped_lines = union_all(
            [batch_df.filter("seen IS NULL"), pending_lines]
        ).groupBy(lines.columns)
        candidate_lines = grouped_lines.agg(
            F.isnotnull(F.max("arrival")).alias("waited")
        )
        seen_headers = prefilter_by_key_ranges(
            store.read(SEEN_HEADERS_TABLE), batch_df, "order_id"
        ).distinct()
        with materialized(
            join_lookup(candidate_lines, seen_headers, "order_id")
        ) as joined_lines:
            matches = joined_lines.filter("kept IS NOT NULL").select(output_columns)
            existing_matches = prefilter_by_key_ranges(
                store.read(MATCHED_LINES_TABLE), matches, "order_detail_id"
            )
            new_matches = matches.join(existing_matches, "order_detail_id", "left_anti")
            store.append(
                MATCHED_LINES_TABLE, new_matches.sortWithinPartitions("order_detail_id")
            )
            new_pending_lines = joined_lines.filter(
                "seen IS NULL AND NOT waited"
            ).select(lines.columns)
            arrival_partition = F.lit(batch_id // BATCHES_PER_PARTITION)
            pending_table.upsert(
                new_pending_lines.withColumn("arrival", arrival_partition),
                "order_detail_id",
                joined_lines.filter("seen AND waited"),
            )

    run_stream(stream_df, process_batch, store, MATCHED_LINES_TABLE, every)
    return store.read(MATCHED_LINES_TABLE)
