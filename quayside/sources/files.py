"""Readers for external files: manually maintained sheets and date-partitioned Parquet datasets."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import folders
from quayside.operators.columns import union_all
from quayside.periods import DateWindow

SEPARATORS = {".csv": ",", ".txt": "\t"}

# The CSV dialect of spreadsheet exports: a header row, and quotes escaped by doubling instead of with backslashes.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_suffix(path: str) -> str:
    """Return the lowercase file extension, including the leading dot."""
    return PurePosixPath(path).suffix.lower()


def read_delimited(
    spark: SparkSession,
    path: str,
    separator: str,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read delimited UTF-8 text, allowing multiline quoted fields. Empty fields are read as null.

    Types are never inferred, since that would strip leading zeros from SKUs: without ``schema``, every column is a
    string. With a schema, a mismatched header or malformed value fails the job.
    """
    reader = spark.read.options(
        **CSV_OPTIONS, sep=separator, multiLine=True, mode="FAILFAST"
    )
    return (
        reader.csv(path)
        if schema is None
        else reader.schema(schema).csv(path, enforceSchema=False)
    )


def read_sheet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a sheet in the format given by its file extension: ``.csv``, tab-separated ``.txt`` or ``.parquet``."""
    suffix = get_suffix(path)
    if suffix in SEPARATORS:
        return read_delimited(spark, path, SEPARATORS[suffix], schema)
    if suffix == ".parquet":
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(
            path
        )
    raise ValueError(
        f"Cannot tell the format of {path}: its name must end in .csv, .txt or .parquet"
    )


def read_sheets(
    spark: SparkSession, paths: Iterable[str], schema: StructType | str | None = None
) -> DataFrame:
    """Read and union sheets of any supported format, adding each row's source ``file_name``."""
    return union_all(
        read_sheet(spark, path, schema).select(
            F.lit(PurePosixPath(path).name).alias("file_name"), "*"
        )
        for path in paths
    )


def read_day_partitions(
    spark: SparkSession,
    path: str,
    window: DateWindow,
    schema: StructType | None = None,
    partition_col: str = "update_time",
) -> DataFrame:
    """Read a date window from a Parquet dataset partitioned as ``<partition_col>=YYYY-MM-DD``, without a catalog.

    Only partitions in the window are listed and read, and ``partition_col`` is derived from their directory names. If
    ``schema`` is omitted, the schemas of those files are merged by column name.
    """
    partition_dirs = {f"{partition_col}={day}" for day in window.days()}
    existing_paths = [
        f"{path}/{name}"
        for name in folders.list_entry_names(spark, path)
        if name in partition_dirs
    ]
    reader = (
        spark.read.option("mergeSchema", bool(existing_paths))
        if schema is None
        else spark.read.schema(schema)
    )
    return (
        reader.option("basePath", path)
        .parquet(*existing_paths or [path])
        .filter(window.covers(partition_col))
    )
