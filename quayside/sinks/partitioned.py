"""Partitioned datasets with incremental, partition-level updates.

Each is a ``Store`` table of ZSTD Parquet in Hive-style ``<column>=<value>`` directories that any engine can read.
Every operation is safe to retry after an interruption and leaves the files of unaffected partitions untouched.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import folders
from quayside.operators.columns import quoted, union_all
from quayside.operators.joins import join_lookup
from quayside.operators.ranges import tight_key_range
from quayside.periods import DateWindow, united
from quayside.sinks.store import COMPRESSION, Store, sql_text

DAY_COLUMN = "update_time"

# The timestamp that partition dates are derived from. Loads may also filter on another, such as the shipping time.
PAYMENT_TIME_COLUMN = "payment_time"

# The directory name that Spark uses for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_WRITE_OPTIONS = {
    "partitionOverwriteMode": "dynamic",
    # Skip checksum sidecar files on local disk: they take a third of the write time, and Parquet has its own checksums.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is preserved, so data on a lost executor is recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class PartitionedTable:
    """A table partitioned by a single low-cardinality date or integer column, such as a day or hash bucket."""

    def __init__(self, store: Store, name: str, column: str) -> None:
        self.store = store
        self.name = name
        self.column = column
        self._spark = store.spark
        self._table = store.full_name(name)
        self._pending = f"{name}__pending"

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist. Called automatically on the first write."""
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({columns_ddl}) USING parquet"
            f" OPTIONS (compression '{COMPRESSION}') PARTITIONED BY ({quoted(self.column)})"
        )

    def exists(self) -> bool:
        """Return whether the table exists."""
        return self.store.exists(self.name)

    def read(self) -> DataFrame:
        """Read the full table."""
        return self.store.read(self.name)

    def partitions(self) -> set[str]:
        """Return the table's partition values as strings."""
        if not self.exists():
            return set()
        partition_rows = self._spark.sql(f"SHOW PARTITIONS {self._table}").collect()
        return {row.partition.removeprefix(f"{self.column}=") for row in partition_rows}

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``."""
        distinct_rows = (
            rows.select(F.col(self.column).cast("string")).distinct().collect()
        )
        return {
            NULL_PARTITION if value is None else value for (value,) in distinct_rows
        }

    def read_partitions(self, partition_values: Collection[str]) -> DataFrame:
        """Read the given partitions. Partition pruning avoids listing the files of any others."""
        in_list = ", ".join(map(sql_text, sorted(partition_values))) or "NULL"
        return self.read().filter(
            f"coalesce(string({quoted(self.column)}), '{NULL_PARTITION}') IN ({in_list})"
        )

    def overwrite_partitions(self, source: DataFrame | str) -> None:
        """Overwrite only the partitions present in ``source``, a DataFrame or SQL query."""
        self.finish_rewrite()
        self._write(self.store.query(source), overwrite=True)

    def drop_partitions(self, partition_values: Collection[str]) -> None:
        """Drop the given partitions, ignoring any that do not exist."""
        self.finish_rewrite()
        self._drop(partition_values)

    def upsert(
        self, rows: DataFrame, key_col: str, withdrawn: DataFrame | None = None
    ) -> None:
        """Delete existing rows whose key is in ``rows`` or ``withdrawn``, across all partitions, and insert ``rows``.

        Matches are found by scanning only the key column, filtered to the ranges of those keys. If none of the keys
        exist in the table yet, the anti join is skipped.
        """
        self.finish_rewrite()
        if not self.partitions():
            self._write(rows, overwrite=True)
            return
        incoming_df = self._save_pending(rows)
        keys_df = union_all(
            df.select(key_col) for df in (incoming_df, withdrawn) if df is not None
        ).distinct()
        candidates_df = (
            self.read()
            .select(key_col, self.column)
            .filter(tight_key_range(keys_df, key_col))
        )
        matched_partitions = self.partitions_of(
            join_lookup(candidates_df, keys_df, key_col, "left_semi")
        )
        incoming_partitions = self.partitions_of(incoming_df)
        existing_df = self.read_partitions(matched_partitions | incoming_partitions)
        self.store.append(
            self._pending,
            (
                join_lookup(existing_df, keys_df, key_col, "left_anti")
                if matched_partitions
                else existing_df
            ),
        )
        if emptied := matched_partitions - incoming_partitions:
            emptied -= self.partitions_of(self.store.read(self._pending))
        self._commit_pending(emptied)

    def merge(
        self, rows: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions present in ``rows`` by applying ``reduce_fn`` to the union of existing and new rows.

        ``reduce_fn`` selects the rows to keep. Duplicate rows must not change its result, so the merge is idempotent.
        """
        self.finish_rewrite()
        if not self.partitions():
            self._write(reduce_fn(rows), overwrite=True)
            return
        with cached(rows):
            self._save_pending(
                reduce_fn(
                    rows.unionByName(self.read_partitions(self.partitions_of(rows)))
                )
            )
        self._commit_pending(emptied=())

    def add_new(self, rows: DataFrame, key_col: str) -> None:
        """Append rows whose key does not yet exist in their partition, without rewriting existing files.

        An interrupted append may leave a key partially written. The next call, which must pass the same rows, detects
        the leftover bookmark and upserts them instead.
        """
        self.finish_rewrite()
        self.create(rows.schema)
        interrupted = self.store.bookmark(self.name, "appending")
        self.store.set_bookmark(self.name, "appending", key_col)
        if interrupted or not self.partitions():
            self.upsert(rows, key_col)
        else:
            with cached(rows):
                existing_keys_df = (
                    self.read_partitions(self.partitions_of(rows))
                    .select(key_col, self.column)
                    .distinct()
                )
                # Caching provides size statistics, so a small batch's keys can filter the scan of existing keys.
                matched_keys_df = existing_keys_df.join(
                    rows.select(key_col).distinct(), key_col, "left_semi"
                )
                self._write(
                    join_lookup(
                        rows, matched_keys_df, [key_col, self.column], "left_anti"
                    ),
                    overwrite=False,
                )
        self.store.set_bookmark(self.name, "appending", None)

    def finish_rewrite(self) -> None:
        """Complete a staged rewrite that may not have been fully applied. No-op if none is pending."""
        emptied_json = self.store.bookmark(self.name, "rewrite")
        if emptied_json is None:
            return
        self._write(self.store.read(self._pending), overwrite=True)
        self._drop(json.loads(emptied_json))
        self.store.set_bookmark(self.name, "rewrite", None)
        self.store.drop(self._pending)

    def _save_pending(self, rows: DataFrame) -> DataFrame:
        """Write the new partition contents to a staging table.

        Spark overwrites a partition by deleting the old directory before moving the new one into place. Without a
        staged copy, a failure between those steps would permanently lose existing rows.
        """
        return self.store.replace(self._pending, self.store.fitted(self.name, rows))

    def _commit_pending(self, emptied: Collection[str]) -> None:
        self.store.set_bookmark(self.name, "rewrite", json.dumps(sorted(emptied)))
        self.finish_rewrite()

    def _write(self, rows: DataFrame, *, overwrite: bool) -> None:
        self.create(rows.schema)
        # Rebalance so that small partitions get a single file and large ones are split across tasks by size.
        rebalanced_df = self.store.fitted(self.name, rows).hint(
            "rebalance", self.column
        )
        mode = "OVERWRITE" if overwrite else "INTO"
        options = ", ".join(
            f"'{name}' = '{value}'" for name, value in _WRITE_OPTIONS.items()
        )
        rows.sparkSession.sql(
            f"INSERT {mode} {self._table} WITH ({options}) SELECT * FROM {{rows}}",
            rows=rebalanced_df,
        )

    def _drop(self, partition_values: Collection[str]) -> None:
        existing_partitions = (
            sorted(self.partitions().intersection(partition_values))
            if partition_values
            else []
        )
        if existing_partitions:
            literals = (
                "NULL" if value == NULL_PARTITION else sql_text(value)
                for value in existing_partitions
            )
            specs = ", ".join(
                f"PARTITION ({quoted(self.column)} = {literal})" for literal in literals
            )
            self._spark.sql(f"ALTER TABLE {self._table} DROP IF EXISTS {specs}")


class DayTable(PartitionedTable):
    """A table partitioned by day on the date column ``update_time``.

    Loaded and purged date ranges are tracked in bookmarks because the partitions reveal neither: a missing partition
    may be a day with no orders, and an existing one may hold only orders written by the load of another window.
    """

    def __init__(self, store: Store, name: str) -> None:
        super().__init__(store, name, DAY_COLUMN)

    def read_days(self, window: DateWindow) -> DataFrame:
        """Read the rows in a date window. The catalog prunes partitions, so files outside the window are not listed."""
        return self.read().filter(window.covers(DAY_COLUMN))

    def unloaded(
        self, window: DateWindow, time_col: str = PAYMENT_TIME_COLUMN
    ) -> list[DateWindow]:
        """Return the ranges of ``time_col`` within ``window`` that were neither loaded nor deliberately purged."""
        return window.without(
            [
                *self._noted(f"loaded.{time_col}"),
                *(self.purged() if time_col == PAYMENT_TIME_COLUMN else []),
            ]
        )

    def purged(self) -> list[DateWindow]:
        """Return the date ranges that were purged and have not been replaced since."""
        return self._noted("purged")

    def note_loaded(
        self, windows: Iterable[DateWindow], time_col: str = PAYMENT_TIME_COLUMN
    ) -> None:
        """Record that all rows whose ``time_col`` falls within ``windows`` have been loaded."""
        self._note(f"loaded.{time_col}", [*self._noted(f"loaded.{time_col}"), *windows])

    def replace_days(self, window: DateWindow, rows: DataFrame) -> None:
        """Overwrite a date window with ``rows``, dropping any of its partitions that receive no rows.

        A row outside the window fails the write, since it would overwrite a partition that was not requested. Existing
        partitions stay readable until the new rows have been computed.
        """
        self.finish_rewrite()
        out_of_range_error = F.raise_error(
            F.lit(
                f"A row lies outside the days being replaced, {window.start} to {window.end}"
            )
        )
        rows = rows.withColumn(
            DAY_COLUMN,
            F.when(window.covers(DAY_COLUMN), F.col(DAY_COLUMN)).otherwise(
                out_of_range_error
            ),
        )
        old_file_by_day = self._one_file_per_day(window)
        self._write(rows, overwrite=True)
        # Every write generates new file names, so if an old file still exists, its partition received no rows.
        self._drop(
            {
                day
                for day, file in old_file_by_day.items()
                if file and folders.exists(self._spark, file)
            }
        )
        if purged_windows := self.purged():
            self._note(
                "purged",
                [
                    remainder
                    for purged_window in purged_windows
                    for remainder in purged_window.without([window])
                ],
            )
        self.note_loaded([window])

    def drop_days(self, window: DateWindow) -> None:
        """Drop a window's partitions and mark them as purged. They are reloaded only if explicitly requested."""
        if self.exists():
            self._note("purged", [*self.purged(), window])
            self.drop_partitions([str(day) for day in window.days()])

    def _one_file_per_day(self, window: DateWindow) -> dict[str, str | None]:
        days = self.partitions().intersection(map(str, window.days()))
        if not days:
            return {}
        table_location = json.loads(
            self._spark.sql(f"DESCRIBE EXTENDED {self._table} AS JSON").first()[0]
        )["location"]
        return {
            day: folders.find_data_file(
                self._spark, f"{table_location}/{DAY_COLUMN}={day}"
            )
            for day in days
        }

    def _noted(self, bookmark_key: str) -> list[DateWindow]:
        window_bounds = json.loads(self.store.bookmark(self.name, bookmark_key) or "[]")
        return [
            DateWindow(*map(date.fromisoformat, bounds)) for bounds in window_bounds
        ]

    def _note(self, bookmark_key: str, windows: Iterable[DateWindow]) -> None:
        window_bounds = [
            (window.start.isoformat(), window.end.isoformat())
            for window in united(windows)
        ]
        self.store.set_bookmark(self.name, bookmark_key, json.dumps(window_bounds))
