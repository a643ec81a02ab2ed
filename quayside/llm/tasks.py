"""Helpers for running vectorized functions on batches of text in Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import folders
from quayside.llm.arrays import PackedStrings
from quayside.session import apply_default_settings

# Approximate batch size. Kept small because the vectorized code needs tens of bytes of memory per byte of text.
TEXT_BATCH_BYTES = 4 * 1024 * 1024

_initialized_contexts: WeakSet[SparkContext] = WeakSet()
_initialization_lock = threading.Lock()


def initialize_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers once per SparkContext, and default to small Arrow batches."""
    apply_default_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(TEXT_BATCH_BYTES)}
    )
    package_dir = Path(folders.__file__).parent
    with _initialization_lock:
        # A package imported from an archive was submitted with --py-files, so the executors already have it.
        if spark.sparkContext in _initialized_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        # Keep the archive until exit, because a replacement executor needs to fetch it again.
        archive_path = f"{folders.scratch_folder(spark, until_exit=True)}/{package_dir.name}-modules.zip"
        folders.write_bytes(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
        _initialized_contexts.add(spark.sparkContext)


def make_text_udf(
    spark: SparkSession, batch_fn: Callable[[PackedStrings], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap ``batch_fn``, which returns one value per text in a batch, as an Arrow UDF.

    Null texts are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """
    initialize_workers(spark)

    @F.arrow_udf(return_type)
    def text_udf(column: pa.Array) -> pa.Array:
        texts = PackedStrings.of(column)
        return pa.concat_arrays(
            [batch_fn(texts[rows]) for rows in texts.portions(TEXT_BATCH_BYTES)]
        )

    return lambda text_col: text_udf(F.make_valid_utf8(text_col))


def map_text_batches(
    docs: DataFrame,
    batch_fn: Callable[..., pa.RecordBatch],
    schema: str,
    *extra_cols: Column | str,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch of texts with ``mapInArrow``, passing ``extra_cols`` as additional arguments."""
    initialize_workers(docs.sparkSession)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = PackedStrings.of(batch.column(0))
            for rows in texts.portions(TEXT_BATCH_BYTES):
                yield batch_fn(
                    texts[rows], *(column[rows] for column in batch.columns[1:])
                )

    return docs.select(F.make_valid_utf8("text").alias("text"), *extra_cols).mapInArrow(
        process_batches, schema
    )
