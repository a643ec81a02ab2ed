"""SparkSession creation and the configuration that the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

JOB_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime statistics show that every partition of one side fits.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # JVM case mappings are enough for codes and account names. Loading ICU's takes seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # AQE regenerates the plan description after every stage; the verbose format is slow for plans with many joins.
    "spark.sql.ui.explainMode": "simple",
    # A single audit or sales report generates more than the default 100 classes, and every micro-batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "quayside",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session configured for the jobs. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_job_settings(spark)
    return spark


def is_single_node(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the settings that the jobs rely on, without overriding explicitly configured values."""
    settings = dict(JOB_SETTINGS)
    if is_single_node(spark):
        num_cores = str(spark.sparkContext.defaultParallelism)
        settings["spark.sql.shuffle.partitions"] = num_cores
        settings["spark.sql.sources.parallelPartitionDiscovery.parallelism"] = num_cores
        # Even a small load writes one file per day; a low minimum size spreads those writes across all cores.
        settings["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "64k"
    apply_default_settings(spark, settings)


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply each setting that is not already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Waits for all actions to finish, then returns their results or raises the first failure. The actions run in the
    caller's scratch scope.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
