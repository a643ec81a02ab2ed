"""Report writers. Each output is a directory of part files, written by a number of tasks that scales with its size."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, DataFrameWriter

from quayside import folders
from quayside.sinks.store import COMPRESSION
from quayside.sources.files import CSV_OPTIONS, get_suffix

# File name prefixes of Spark output, both committed and in progress.
_OUTPUT_PREFIXES = ("part-", ".part-", "_SUCCESS", "._SUCCESS", "_temporary")


def _make_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites a previous report at ``path``. Raise if the path contains anything else.

    Reports are identified by a hidden sibling marker file, so a mistyped path cannot overwrite another job's output.
    """
    spark = df.sparkSession
    parent_dir, name = posixpath.split(path.rstrip("/"))
    marker_path = posixpath.join(parent_dir, f".{name}.report")
    existing_entries = folders.list_entry_names(spark, path)
    if existing_entries and not (
        folders.exists(spark, marker_path)
        and all(entry.startswith(_OUTPUT_PREFIXES) for entry in existing_entries)
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier report and will not be replaced"
        )
    folders.touch(spark, marker_path)
    return df.write.mode("overwrite" if existing_entries else "append")


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as ZSTD Parquet and return a DataFrame that reads the written files."""
    _make_overwrite_writer(df, path).parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_delimited(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write ``df`` as delimited UTF-8 text with a header row. Null and ``''`` are both written as an empty field."""
    writer = _make_overwrite_writer(df, path).options(
        **CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.csv(path, sep=separator, emptyValue="")


def save_report(df: DataFrame, path: str | None = None) -> DataFrame:
    """Save a report in the format given by its file extension, and return it.

    ``.csv`` and ``.parquet`` select that format; any other extension, or none, writes both under the same stem. Missing
    directories are created. If ``path`` is omitted, the report is written to scratch space. The result is backed by
    Parquet, in scratch space if necessary, so downstream actions do not recompute the report.
    """
    path = (
        path.rstrip("/")
        if path
        else f"{folders.scratch_folder(df.sparkSession)}/report.parquet"
    )
    suffix = get_suffix(path)
    if suffix == ".parquet":
        return write_parquet(df, path)
    if suffix == ".csv":
        materialized_df = folders.materialize(df)
        write_delimited(materialized_df, path)
        return materialized_df
    stem = path[: len(path) - len(suffix)]
    materialized_df = write_parquet(df, f"{stem}.parquet")
    write_delimited(materialized_df, f"{stem}.csv")
    return materialized_df
