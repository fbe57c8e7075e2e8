"""Helpers for jobs that run more than one Spark action."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
TASK_INPUT_SETTING = "spark.candlemill.taskInputBytes"
TASK_ROWS_SETTING = "spark.candlemill.taskInputRows"

# About 300,000 bars in Parquet. Sorting their features takes roughly 300 MB.
_TASK_INPUT_BYTES = 6 << 20
# Also cap the row count: repeated values compress well on disk but need as much memory to sort.
_TASK_INPUT_ROWS = 400_000
# Spark's limit on the number of buckets in a table.
_MAX_TASKS = 100_000

_SETTINGS_LOCK = RLock()
# Maps (session, config key) to (reference count, original value).
_ENABLED_CONF_STATE: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}


@contextmanager
def override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config under a lock, for a short call that snapshots the config."""
    with _SETTINGS_LOCK:
        original = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            _restore_conf(spark, key, original)


@contextmanager
def enable_conf(spark: SparkSession, key: str) -> Iterator[None]:
    """Enable a session config until the last thread exits the context. Threads run concurrently."""
    with _SETTINGS_LOCK:
        ref_count, original = _ENABLED_CONF_STATE.get((spark, key)) or (
            0,
            spark.conf.get(key, None),
        )
        _ENABLED_CONF_STATE[spark, key] = ref_count + 1, original
        spark.conf.set(key, "true")
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            ref_count, _ = _ENABLED_CONF_STATE.pop((spark, key))
            if ref_count > 1:
                _ENABLED_CONF_STATE[spark, key] = ref_count - 1, original
            else:
                _restore_conf(spark, key, original)


def _restore_conf(spark: SparkSession, key: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(key)
    else:
        spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the context, unless already cached.

    Lineage is preserved, so cached blocks are recomputed if an executor is lost.
    """
    if rows.is_cached:
        yield rows
        return
    # By default a cached plan's shuffle partitions are not coalesced, so each one writes a file.
    coalesce_conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with override_conf(rows.sparkSession, coalesce_conf_key, "true"):
        rows.persist()
    try:
        # Materialize the cache first so that concurrent actions do not compute a partition twice.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, before adaptive coalescing."""
    with _SETTINGS_LOCK:
        return int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))


def size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (file size for stored data) without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(rows: DataFrame) -> int:
    """Return the total size of the source tables before filtering. Unknown sizes count as 0."""
    return sum(size for _, size in _get_source_sizes(rows))


def source_row_count(rows: DataFrame) -> int:
    """Count the rows in the Parquet source tables before filtering. Only footers are read."""
    spark = rows.sparkSession
    to_dataset = spark._jvm.org.apache.spark.sql.classic.Dataset.ofRows
    return sum(
        to_dataset(spark._jsparkSession, leaf).count()
        for leaf, _ in _get_source_sizes(rows)
        if leaf.nodeName() == "LogicalRelation"
        and not leaf.isStreaming()
        and leaf.relation().toString() == "parquet"
    )


def _get_source_sizes(rows: DataFrame) -> list[tuple[Any, int]]:
    """Return (leaf relation, size in bytes) for each source table of known size."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    relation_sizes = (
        (leaf, int(str(leaf.stats().sizeInBytes())))
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().endswith("Relation")
    )
    return [(leaf, size) for leaf, size in relation_sizes if size < default_size]


def estimate_task_count(rows: DataFrame, memory_factor: float = 1.0) -> int | None:
    """Estimate the task count needed to meet per-task input limits, or None if one task suffices.

    ``memory_factor`` is the step's memory use per row, relative to feature computation. Input is
    limited by both bytes and rows. Counting is skipped if even one row per byte would fit.
    """
    conf = rows.sparkSession.conf
    weighted_bytes = memory_factor * source_bytes(rows)
    required_tasks = weighted_bytes / int(
        conf.get(TASK_INPUT_SETTING, str(_TASK_INPUT_BYTES))
    )
    max_rows = int(conf.get(TASK_ROWS_SETTING, str(_TASK_INPUT_ROWS)))
    if weighted_bytes > max_rows:
        required_tasks = max(
            required_tasks, memory_factor * source_row_count(rows) / max_rows
        )
    return round_up_task_count(rows, required_tasks) if required_tasks > 1 else None


def round_up_task_count(rows: DataFrame, required_tasks: float) -> int:
    """Round ``required_tasks`` up to the usable core count times a power of two.

    This gives inputs of similar size the same task count. Doubling never exceeds ``_MAX_TASKS``.
    """
    tasks = min(
        shuffle_partitions(rows), rows.sparkSession.sparkContext.defaultParallelism
    )
    while tasks < required_tasks and 2 * tasks <= _MAX_TASKS:
        tasks *= 2
    return tasks


def spread(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into ``tasks`` partitions.

    ``tasks`` defaults to :func:`estimate_task_count`, in which case small inputs are unchanged.

    Spark's shuffle partition count is fixed, and AQE coalesces by shuffle size, which
    underestimates steps that greatly widen rows and sort them repeatedly. Repeating the same
    repartitioning does not add a shuffle.
    """
    tasks = tasks or estimate_task_count(rows)
    return rows.repartition(tasks, *keys) if tasks else rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns their results in order. If any fails, the rest finish and the first error is raised.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]
