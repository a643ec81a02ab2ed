"""Readers for order tables sharded into a live table, an archive and one table per past year."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside import folders
from quayside.sources.schemas import SCHEMAS

CURRENT_SHARDS = ("live", "archive")
FIRST_SHARD_YEAR = 2020

# Glob pattern matching all shards, including those for future years.
ALL_SHARDS_GLOB = "{live,archive,[0-9][0-9][0-9][0-9]}"


def get_shards_since(start: date, today: date) -> tuple[str, ...]:
    """Return the shards that may contain orders on or after ``start``.

    Orders are not always stored in their own year's shard, so a start date before the current year reads all shards.
    """
    if start.year == today.year:
        return CURRENT_SHARDS
    return CURRENT_SHARDS + tuple(
        str(year) for year in range(FIRST_SHARD_YEAR, today.year)
    )


def get_shard_path(base_dir: str, table: str, shard: str) -> str:
    """Return the path of a table shard."""
    return f"{base_dir}/{table}_{shard}.parquet"


def list_stored_shards(spark: SparkSession, base_dir: str, table: str) -> list[str]:
    """List the shards of a table that exist in ``base_dir``."""
    prefix, suffix = f"{table}_", ".parquet"
    file_names = [
        name
        for name in folders.list_entry_names(spark, base_dir)
        if name.startswith(prefix) and name.endswith(suffix)
    ]
    shards = (name.removeprefix(prefix).removesuffix(suffix) for name in file_names)
    return sorted(
        shard for shard in shards if shard in CURRENT_SHARDS or shard.isdecimal()
    )


def read_shards(
    spark: SparkSession, base_dir: str, table: str, shards: Sequence[str]
) -> DataFrame:
    """Read the given shards in a single scan. Columns are matched by name; those missing from older shards are null.

    Missing shards are skipped. A shard that exists but is unreadable fails the job regardless of session settings,
    because skipping it would silently understate totals.
    """
    paths = [
        get_shard_path(base_dir, table, shard)
        for shard in list_stored_shards(spark, base_dir, table)
        if shard in shards
    ]
    reader = spark.read.schema(SCHEMAS[table]).options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    return reader.parquet(*paths)
