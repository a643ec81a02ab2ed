"""Test helpers for comparing results, inspecting query plans and data files, and injecting job failures."""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from quayside import Store

# The tests run many small plans once each, so start-up time matters more than peak performance.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def get_data_folder(name: str) -> str:
    """Return the path of a prepared test dataset under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the source tables in a folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, with floating-point columns last because their rounding may differ."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, including duplicates and ignoring row order."""
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for i, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(
                *pair
            ), f"{name}: {actual.slice(i, 1).to_pylist()} != {expected.slice(i, 1).to_pylist()}"


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that a job's result matches the DuckDB query result over the same tables."""
    assert_same_table(df.toArrow(), run_sql(folder, sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, as ``explain`` would print it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffle_row_counts(df: DataFrame, by: str) -> list[int]:
    """Execute a small DataFrame and return the row count of each shuffle whose partitioning keys include ``by``."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        if (
            node.nodeName() == "Exchange"
            and f"{by}#" in node.outputPartitioning().toString()
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": False}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return list(
            iter_shuffle_counts(replanned_df._jdf.queryExecution().executedPlan())
        )


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the node descriptions of every plan executed inside the block."""
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_next_execution_id() -> int:
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return 0 if executions.isEmpty() else executions.last().executionId() + 1

    node_descriptions = []
    first_execution_id = get_next_execution_id()
    yield node_descriptions
    for execution_id in range(first_execution_id, get_next_execution_id()):
        nodes = status_store.planGraph(execution_id).allNodes()
        node_descriptions += [
            nodes.apply(index).desc() for index in range(nodes.size())
        ]


def check_jobs_concurrently(
    subtests: pytest.Subtests, jobs: Iterable[Callable], check: Callable
) -> None:
    """Check jobs concurrently, since small jobs spend most of their time waiting, and report each as a subtest."""
    with ThreadPoolExecutor(4) as pool:
        futures = {job.__name__: pool.submit(check, job) for job in jobs}
    for name, future in futures.items():
        with subtests.test(name):
            future.result()


def list_data_files(store: Store, table: str) -> dict[str, set[str]]:
    """Return a stored table's Parquet file names, grouped by partition value."""
    files = defaultdict(set)
    for file in Path(store.path(table).removeprefix("file:")).glob("*=*/*.parquet"):
        files[file.parent.name.partition("=")[2]].add(file.name)
    return dict(files)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash in the middle of a job."""


@contextmanager
def stopped_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Inject a crash in place of the given call (1-based) to a method, and assert that it fails the enclosed job."""
    original = getattr(owner, method)
    call_counter = count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash("made-up stop")
        return original(*args, **kwargs)

    with patch.object(owner, method, crash_on_nth_call), pytest.raises(
        Exception, match="made-up stop"
    ):
        yield
