"""Named tables, stored as managed ZSTD Parquet tables in a single Spark catalog database."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from quayside.folders import register_cleanup, scratch_folder
from quayside.operators.columns import quoted
from quayside.session import apply_job_settings

COMPRESSION = "zstd"

# A session's current database is shared by all of its threads.
_CURRENT_DATABASE_LOCK = threading.Lock()

# Suffix of a fully written replacement table, used while the old table is being dropped.
_READY_SUFFIX = "__ready"
_SWAP_LOCK = threading.Lock()


def sql_text(value: object) -> str:
    """Format a value as an escaped Spark SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableState(NamedTuple):
    """Whether a table exists and, if so, its exact row and column counts."""

    exists: bool
    row_count: int | None = None
    column_count: int | None = None


class Store:
    """Manages the tables that persist between job runs. The database is created if it does not exist.

    The catalog manages the data files. All changes go through table operations, and no path is ever deleted directly.
    Concurrent writes to the same table are not supported.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        apply_job_settings(spark)
        self.spark = spark
        self.database = database
        location_clause = f"LOCATION {sql_text(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} {location_clause}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in shared scratch space. Its database is dropped when the ``scratch_scope`` exits."""
        database = f"quayside_scratch_{uuid.uuid4().hex}"
        store = cls(spark, database, scratch_folder(spark))
        register_cleanup(
            lambda: spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
        )
        return store

    def full_name(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def path(self, name: str) -> str:
        """Return the path of a table, or of any other entry under the database location."""
        return f"{self.spark.catalog.getDatabase(quoted(self.database)).locationUri}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a table exists, first completing any interrupted swap that left only its replacement."""
        if self._is_listed(name):
            return True
        with _SWAP_LOCK:
            if not self._is_listed(name) and self._is_listed(f"{name}{_READY_SUFFIX}"):
                self._rename(f"{name}{_READY_SUFFIX}", name)
            return self._is_listed(name)

    def names(self, pattern: str = "*") -> list[str]:
        """List the table names matching ``pattern``, where ``*`` is a wildcard."""
        like_pattern = sql_text(f"{pattern}|{pattern}{_READY_SUFFIX}")
        tables = self.spark.sql(
            f"SHOW TABLES IN {quoted(self.database)} LIKE {like_pattern}"
        ).collect()
        return sorted(
            {
                table.tableName.removesuffix(_READY_SUFFIX)
                for table in tables
                if not table.isTemporary
            }
        )

    def read(self, name: str) -> DataFrame:
        """Refresh and read a table, so that recent writes from other sessions or streams are visible."""
        if self.exists(name):
            self.spark.catalog.refreshTable(self.full_name(name))
        return self.spark.table(self.full_name(name))

    def state(self, name: str) -> TableState:
        """Return whether a table exists, along with its row and column counts."""
        if not self.exists(name):
            return TableState(exists=False)
        df = self.read(name)
        return TableState(True, df.count(), len(df.columns))

    def query(self, source: DataFrame | str) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against this store. A DataFrame is returned unchanged."""
        if not isinstance(source, str):
            return source
        for name in self.names(f"*{_READY_SUFFIX}"):
            self.exists(name)
        with _CURRENT_DATABASE_LOCK:
            previous_database = self.spark.catalog.currentDatabase()
            self.spark.catalog.setCurrentDatabase(quoted(self.database))
            try:
                return self.spark.sql(source)
            finally:
                self.spark.catalog.setCurrentDatabase(previous_database)

    def replace(self, name: str, source: DataFrame | str) -> DataFrame:
        """Create or replace a table, with any schema and row count, and return the stored result.

        Data is written to a staging table first, so a failed write leaves the old table intact, a partial table is
        never visible, and ``source`` may read from the table being replaced. An interrupted swap is completed the
        next time the table is accessed.
        """
        staging_table = f"{name}__draft_{uuid.uuid4().hex[:12]}"
        self.query(source).write.saveAsTable(
            self.full_name(staging_table), format="parquet", compression=COMPRESSION
        )
        if self.exists(name):
            self._drop(f"{name}{_READY_SUFFIX}")
            self._rename(staging_table, f"{name}{_READY_SUFFIX}")
            self._drop(name)
        else:
            self._rename(staging_table, name)
        return self.read(name)

    def read_or_create(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read a table, creating it if missing. Only then is ``build_fn`` called and its source data read."""
        return self.read(name) if self.exists(name) else self.replace(name, build_fn())

    def fitted(self, name: str, df: DataFrame) -> DataFrame:
        """Align ``df`` to a table's schema by column name. Missing columns become null; unknown ones raise an error."""
        schema = self.read(name).schema
        unknown_columns = [
            column for column in df.columns if column not in schema.names
        ]
        if unknown_columns:
            raise ValueError(
                f"The table {name} has no columns {unknown_columns}; nothing was written"
            )
        return df.to(schema)

    def append(self, name: str, source: DataFrame | str) -> None:
        """Append rows by column name, creating the table if needed. An unknown column fails the whole batch."""
        if self.exists(name):
            self.fitted(name, self.query(source)).write.insertInto(self.full_name(name))
        else:
            self.replace(name, source)

    def truncate(self, name: str) -> bool:
        """Truncate a table, preserving its schema. Return whether the table exists."""
        table_exists = self.exists(name)
        if table_exists:
            self.spark.sql(f"TRUNCATE TABLE {self.full_name(name)}")
        return table_exists

    def drop(self, name: str) -> None:
        """Drop a table if it exists."""
        self._drop(f"{name}{_READY_SUFFIX}")
        self._drop(name)

    def bookmark(self, name: str, key: str) -> str | None:
        """Return a job progress bookmark from the table properties, or ``None`` if the bookmark or table is missing."""
        if not self.exists(name):
            return None
        properties = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.full_name(name)}"
        ).collect()
        return dict(properties).get(f"quayside.{key}")

    def set_bookmark(self, name: str, key: str, value: str | None) -> None:
        """Save a job progress bookmark in the table properties, or unset it if ``value`` is ``None``."""
        property_key = sql_text(f"quayside.{key}")
        if value is None:
            self.spark.sql(
                f"ALTER TABLE {self.full_name(name)} UNSET TBLPROPERTIES IF EXISTS ({property_key})"
            )
        else:
            self.spark.sql(
                f"ALTER TABLE {self.full_name(name)} SET TBLPROPERTIES ({property_key} = {sql_text(value)})"
            )

    def _is_listed(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.full_name(name))

    def _rename(self, name: str, new_name: str) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.full_name(name)} RENAME TO {self.full_name(new_name)}"
        )

    def _drop(self, name: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(name)}")
