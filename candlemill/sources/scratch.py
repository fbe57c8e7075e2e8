"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources.filesystem import escape_glob_path, make_session_folder


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors.

    The setting is optional only in local mode, which falls back to a temporary folder that is
    deleted on exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    folder = f"{tempfile.gettempdir()}/candlemill-{uuid4().hex}"
    make_session_folder(spark, folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared scratch storage."""
    return f"{get_shared_root(spark)}/candlemill/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back. Files are deleted on application exit.

    This truncates lineage in a way that survives the loss of any executor. Later scans read only
    the columns they need, and Spark uses the actual size when deciding whether to broadcast.
    """
    folder = generate_scratch_path(rows.sparkSession, "intermediate")
    make_session_folder(rows.sparkSession, folder)
    return _write_and_read(rows, folder)


@contextmanager
def materialized(
    rows: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files on leaving the block, for long-running jobs."""
    folder = generate_scratch_path(rows.sparkSession, "intermediate")
    cleanup = make_session_folder(rows.sparkSession, folder)
    try:
        yield _write_and_read(rows, folder, compression)
    finally:
        cleanup()


def make_iteration_materializer() -> Callable[[DataFrame], DataFrame]:
    """Return a variant of :func:`materialize` that deletes the previous result after each write."""
    cleanup_callbacks: list[Callable[[], None]] = []

    def materialize_iteration(rows: DataFrame) -> DataFrame:
        folder = generate_scratch_path(rows.sparkSession, "intermediate")
        cleanup_callbacks.append(make_session_folder(rows.sparkSession, folder))
        materialized_df = _write_and_read(rows, folder)
        while len(cleanup_callbacks) > 1:
            cleanup_callbacks.pop(0)()
        return materialized_df

    return materialize_iteration


def _write_and_read(
    rows: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    rows.write.mode("append").parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob_path(folder))
