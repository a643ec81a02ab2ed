"""Helpers for running checkpointed streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from quayside.folders import materialize, scratch_scope
from quayside.sinks.store import Store

FILES_PER_BATCH = 1000


def create_table_like(store: Store, name: str, df: DataFrame) -> None:
    """Create an empty table with the schema of ``df`` if it does not already exist."""
    store.read_or_create(
        name, lambda: store.spark.createDataFrame([], df.schema).limit(0)
    )


def run_stream(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    store: Store,
    checkpoint_name: str,
    every: str | None,
) -> None:
    """Run a streaming query until all available data is processed or, if ``every`` is set, until it is stopped.

    The checkpoint is saved in the same store as the target table, so the two are retained or lost together.
    Each micro-batch is materialized first, so its size is known and later reads benefit from column pruning.
    All scratch space used by a batch is released when the batch ends.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(materialize(batch_df), batch_id)

    writer = stream_df.writeStream.foreachBatch(materialize_and_process)
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = triggered_writer.option(
        "checkpointLocation", store.path(f"_checkpoints/{checkpoint_name}")
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
