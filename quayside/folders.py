"""Hadoop file system helpers and scratch space shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from quayside.session import is_single_node

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Maps each materialized DataFrame to its scratch directory.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Cleanup callbacks of the innermost active scratch scope.
_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_entry_names(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a directory. A file lists only itself, and a missing path returns an empty list."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(hadoop_path)]


def find_data_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of the first data file found, or None, without listing the whole directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return None
    entries = file_system.listStatusIterator(hadoop_path)
    while entries.hasNext():
        name = entries.next().getPath().getName()
        if not name.startswith((".", "_")):
            return f"{directory}/{name}"
    return None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories, unless the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(content)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories and stores created inside the block when it exits, even on error.

    A job's result may read from them, so write or collect it inside the block. Scopes can nest and are thread-local.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scratch_scope.reset, _scratch_scope.set(cleanup_stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run, in LIFO order, when the innermost scratch scope exits. No-op outside a scope."""
    if (cleanup_stack := _scratch_scope.get()) is not None:
        cleanup_stack.callback(callback)


def scratch_folder(spark: SparkSession, *, until_exit: bool = False) -> str:
    """Create an empty scratch directory under the cluster's shared directory.

    It is deleted when its ``scratch_scope`` exits, or at application exit if it has no scope or ``until_exit`` is set.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not is_single_node(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.gettempdir()
    file_system, scratch_dir = _resolve_hadoop_path(
        spark, f"{shared_dir}/quayside-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(scratch_dir)
    file_system.deleteOnExit(scratch_dir)
    if not until_exit:
        register_cleanup(lambda: file_system.delete(scratch_dir, True))
    return file_system.makeQualified(scratch_dir).toString()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space and read it back, so it is computed only once.

    The result survives executor loss, and downstream joins are planned with its actual size instead of an estimate.
    """
    return _write_scratch(rows, scratch_folder(rows.sparkSession))


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the output of ``step``, then delete its intermediate scratch data."""
    scratch_dir = scratch_folder(spark)
    with scratch_scope():
        return _write_scratch(step(), scratch_dir)


def _write_scratch(rows: DataFrame, scratch_dir: str) -> DataFrame:
    rows.write.parquet(f"{scratch_dir}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{scratch_dir}/rows"
    )
    _materialized_paths[materialized_df] = scratch_dir
    return materialized_df


def delete_materialized(materialized_df: DataFrame) -> None:
    """Delete the scratch directory backing a DataFrame from ``materialize``. It must not be read afterwards."""
    file_system, path = _resolve_hadoop_path(
        materialized_df.sparkSession, _materialized_paths.pop(materialized_df)
    )
    file_system.delete(path, True)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of the block, so long-running jobs do not accumulate scratch data."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        delete_materialized(materialized_df)
