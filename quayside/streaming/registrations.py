"""Streaming job for the customs registration log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.sizes import scanned_bytes
from quayside.plans.audit.customs import get_latest_entries, get_submitted_entries
from quayside.sinks.store import Store
from quayside.sources.tables import Source, SourceTables
from quayside.streaming.runner import FILES_PER_BATCH, create_table_like, run_stream

TABLE = "registration_versions"
FIELDS = ["reg_status", "message"]

# Compact the table whenever it doubles in size, and also at this batch interval to merge small files.
BATCHES_PER_COMPACTION = 1000


def get_current_registrations(store: Store) -> DataFrame:
    """Return the latest stored registration for each SKU, country and forwarder."""
    return get_latest_entries(store.read(TABLE), FIELDS)


def stream_latest_registration(
    spark: SparkSession,
    source: Source,
    *,
    store: Store | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain the current customs registration per SKU, country and forwarder as log entries arrive.

    Upserts are merge-on-read: each batch appends its latest entry per key without rewriting files. Reads and compaction
    deduplicate by the same rule, so the result is unaffected by arrival order or replays.
    """
    tables, store = SourceTables.of(spark, source), store or Store.scratch(spark)
    feeds = tables.stream("sku_feeds", files_per_batch)
    registration_log = feeds.filter("feed = 'registration'").select(
        "sku", "country_code", "company", *FIELDS, "reg_time"
    )
    create_table_like(
        store,
        TABLE,
        get_latest_entries(get_submitted_entries(registration_log, tables), FIELDS),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.append(
            TABLE,
            get_latest_entries(
                get_submitted_entries(batch_df, tables.replacing()), FIELDS
            ),
        )
        has_doubled = scanned_bytes(store.read(TABLE)) > 2 * int(
            store.bookmark(TABLE, "compacted_bytes") or 0
        )
        if has_doubled or batch_id % BATCHES_PER_COMPACTION == 0:
            compacted = store.replace(TABLE, get_current_registrations(store))
            store.set_bookmark(TABLE, "compacted_bytes", str(scanned_bytes(compacted)))

    run_stream(registration_log, process_batch, store, TABLE, every)
    return get_current_registrations(store)
