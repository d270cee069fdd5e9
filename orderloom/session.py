"""Spark session settings tuned for the library's query plans, and concurrent action execution."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings affect performance only, never results.
PLAN_SETTINGS = {
    # Joins that must preserve every order line rely on adaptive query execution (AQE) to split a
    # hot key across tasks, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    # Lets a task hold one sketch per manufacturer and year without falling back to sort-based
    # aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

# Spark sizes tasks by compressed bytes. An order line takes about 7 bytes in Parquet and 15 in a
# shuffle, but about 100 in each sort and hash table. These sizes target 1-2 million lines per task.
TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32MB",
}

# The amount of on-disk data that still fits in one task after joins and shuffles.
STORED_BYTES_PER_PARTITION = 4 << 20
MAX_AUTO_PARTITIONS = 20_000

INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Records the auto-tuned `initialPartitionNum` to distinguish it from a user override.
_AUTO_PARTITIONS_KEY = "spark.orderloom.fittedPartitions"
_shuffle_tuning_lock = Lock()

# Applied only to sessions that the library creates.
NEW_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library. `master` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("orderloom")
    if master is not None:
        builder = builder.master(master)
    return builder.config(
        map={**NEW_SESSION_SETTINGS, **(settings or {})}
    ).getOrCreate()


def apply_plan_settings(
    spark: SparkSession, more: Mapping[str, str] | None = None
) -> None:
    """Apply `PLAN_SETTINGS` and `more` without overriding values already set on the session."""
    for key, value in {**PLAN_SETTINGS, **(more or {})}.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def tune_shuffle_partitions(spark: SparkSession, table_bytes: int) -> None:
    """Scale the session's initial shuffle partition count to a table's on-disk size.

    AQE coalesces small partitions but does not split uniformly large ones, so with a fixed count
    every task grows with the table. The count is only ever increased, and a user-configured
    `initialPartitionNum` is never overridden.
    """
    num_partitions = min(
        1 + table_bytes // STORED_BYTES_PER_PARTITION, MAX_AUTO_PARTITIONS
    )
    if num_partitions <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        return
    with _shuffle_tuning_lock:
        current = spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        if current is None or (
            current == spark.conf.get(_AUTO_PARTITIONS_KEY, None)
            and int(current) < num_partitions
        ):
            spark.conf.set(INITIAL_PARTITIONS_KEY, num_partitions)
            spark.conf.set(_AUTO_PARTITIONS_KEY, num_partitions)


def needs_more_tasks_than_cores(spark: SparkSession, table_bytes: int) -> bool:
    """Return whether a table of the given on-disk size needs more tasks than there are cores."""
    return (
        table_bytes > STORED_BYTES_PER_PARTITION * spark.sparkContext.defaultParallelism
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order.

    This lets one action use the executors that another leaves idle. If an action fails, its
    exception is raised after all actions have finished.
    """
    with_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, with_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
