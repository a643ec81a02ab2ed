"""Read access to the seller's raw source tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import folders
from quayside.session import apply_job_settings
from quayside.sources.schemas import SCHEMAS
from quayside.sources.shards import (
    ALL_SHARDS_GLOB,
    read_shards,
    get_shard_path,
    list_stored_shards,
)


class SourceTables:
    """Reader for the source tables in a folder.

    Each table is read from the Parquet file or folder ``<name>.parquet``, or else its shards ``<name>_<shard>.parquet``.
    Any table can be overridden with a DataFrame, such as a database table or a streaming micro-batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ) -> None:
        unknown = sorted(set(overrides or ()) - set(SCHEMAS))
        if unknown:
            raise ValueError(f"There are no source tables named {unknown}")
        apply_job_settings(spark)
        self.spark = spark
        self.folder = str(folder)
        self._given = dict(overrides or {})
        self._frames = dict(self._given)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> SourceTables:
        """Create an instance from a folder path, or return an existing instance unchanged."""
        return source if isinstance(source, cls) else cls(spark, source)

    def replacing(self, **overrides: DataFrame) -> SourceTables:
        """Return a copy with the named tables overridden by the given DataFrames. File listings are refreshed."""
        return SourceTables(self.spark, self.folder, {**self._given, **overrides})

    def read(self, name: str) -> DataFrame:
        """Read a full table. The file listing is cached, so all steps of a job see the same snapshot."""
        if name not in self._frames:
            self._frames[name] = self._scan(name)
        return self._frames[name]

    def stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Read a table as a file stream that includes both existing and newly arriving files."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # By default, Spark ignores files over a week older than the newest one, which could skip copied files.
        reader = reader.option("maxFileAge", "36500d")
        if self._shards(name):
            return reader.parquet(get_shard_path(self.folder, name, ALL_SHARDS_GLOB))
        # A file stream requires a directory or a glob. Using a glob also supports single-file tables.
        return reader.parquet(self._path(f"{{{name}}}"))

    def feed(self, table: str, *names: str) -> DataFrame:
        """Return the rows of the named feeds from ``listing_feeds``, ``sku_feeds`` or ``stock_levels``."""
        return self.read(table).filter(F.col("feed").isin(*names))

    def sheet(self, *names: str) -> DataFrame:
        """Return the rows of one or more manually maintained planning sheets."""
        return self.read("plan_sheets").filter(F.col("sheet").isin(*names))

    def code_map(self, name: str) -> DataFrame:
        """Return a code map as a lookup table of ``code`` and ``label``, excluding null labels."""
        entries = self.read("code_maps").filter(F.col("map_name") == name)
        return entries.filter("label IS NOT NULL").select("code", "label")

    def crosstab(self, name: str, struct_column: str) -> DataFrame:
        """Return a code map as a crosstab: ``code``, followed by the fields of ``struct_column``.

        These tables gain columns over time, so the schema is inferred from the files rather than declared.
        """
        code_maps = self.read("code_maps")
        if struct_column not in code_maps.columns:
            code_maps = self.spark.read.option("mergeSchema", True).parquet(
                self._path("code_maps")
            )
        return code_maps.filter(F.col("map_name") == name).select(
            "code", f"{struct_column}.*"
        )

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _shards(self, name: str) -> list[str]:
        """List a table's shards (empty if unsharded). Raise ``FileNotFoundError`` if the table is missing."""
        if folders.exists(self.spark, self._path(name)):
            return []
        if shards := list_stored_shards(self.spark, self.folder, name):
            return shards
        raise FileNotFoundError(
            f"{self.folder} holds neither the table {name} nor any shard of it"
        )

    def _scan(self, name: str) -> DataFrame:
        if shards := self._shards(name):
            return read_shards(self.spark, self.folder, name, shards)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))


Source = str | SourceTables
