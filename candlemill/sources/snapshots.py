"""CSV and JSON snapshots of a run's data, named by run timestamp, for audits and replays.

Text takes up to 30 times the space of the source Parquet, so snapshots are gzipped unless the
source is small enough for one task.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, format_string, lit, pmod
from pyspark.sql.types import StructType

from candlemill.execution import run_concurrently, estimate_task_count
from candlemill.functions.dates import format_run_timestamp
from candlemill.schemas import BAR_KEY
from candlemill.sources.formats import CSV, JSON, FileFormat
from candlemill.sources.json_arrays import read_json_arrays, write_json_arrays
from candlemill.sources.tables import StoredTable

log = logging.getLogger(__name__)


class StagingCounts(NamedTuple):
    """Total and anomalous row counts for a staging snapshot."""

    rows: int
    anomalous_bars: int


def get_snapshot(
    spark: SparkSession,
    folder: str,
    run_time: datetime,
    schema: StructType,
    file_format: FileFormat = CSV,
) -> StoredTable:
    """Return the snapshot table in ``folder`` for the run at ``run_time``."""
    path = f"{folder}/{format_run_timestamp(run_time)}/{file_format.name}"
    return StoredTable(spark, path, schema, file_format=file_format)


class JsonArraySnapshot(NamedTuple):
    """A snapshot at ``path`` with one JSON array file per ``stem`` value, sorted by ``order``."""

    spark: SparkSession
    path: str
    schema: StructType
    stem: Column
    order: Sequence[str]

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the snapshot with ``rows``."""
        write_json_arrays(rows, self.path, self.stem, self.order)

    def records(self) -> DataFrame:
        """Read the published rows with their ``file_name`` and ``record_no``."""
        return read_json_arrays(self.spark, self.path, self.schema)

    def read(self) -> DataFrame:
        """Read the published rows."""
        return self.records().select(*self.schema.names)


def export_extracts(
    deliveries_df: DataFrame, folder: str, run_time: datetime
) -> JsonArraySnapshot:
    """Publish each extract as ``extract_<id>.json``, without validation or deduplication."""
    stem = format_string("extract_%d", "extract_id")
    path = _arrays_path(folder, run_time)
    snapshot = JsonArraySnapshot(
        deliveries_df.sparkSession, path, deliveries_df.schema, stem, ["bar_id"]
    )
    snapshot.replace(deliveries_df)
    return snapshot


def write_audit_copies(
    rows: DataFrame, folder: str, run_time: datetime, json_arrays: int = 0
) -> dict[str, StoredTable | JsonArraySnapshot]:
    """Write ``rows`` unchanged as CSV and JSON, and return the snapshots by format name.

    The JSON snapshot uses JSON Lines by default. If ``json_arrays`` is set, rows are instead
    hash-partitioned into at most that many JSON array files.
    """
    spark = rows.sparkSession
    snapshots = {
        file_format.name: get_snapshot(
            spark, folder, run_time, rows.schema, _compress_if_large(file_format, rows)
        )
        for file_format in (CSV, JSON)
    }
    if json_arrays:
        order_by = [name for name in BAR_KEY if name in rows.columns] or rows.columns
        stem = format_string("bars_%d", pmod(F.hash(*order_by), lit(json_arrays)))
        path = _arrays_path(folder, run_time)
        snapshots[JSON.name] = JsonArraySnapshot(
            spark, path, rows.schema, stem, order_by
        )
    run_concurrently(
        spark, *(partial(snapshot.replace, rows) for snapshot in snapshots.values())
    )
    return snapshots


def write_staging_copy(
    staged: DataFrame, folder: str, run_time: datetime
) -> StagingCounts:
    """Write bars and features as CSV, each file sorted by ticker and date, and return the counts.

    ``staged`` is scanned twice: once in full, and once for ``is_any_anomaly`` only.
    """
    snapshot = get_snapshot(
        staged.sparkSession,
        folder,
        run_time,
        staged.schema,
        _compress_if_large(CSV, staged),
    )
    _, counts = run_concurrently(
        staged.sparkSession,
        partial(snapshot.replace, staged.sortWithinPartitions(*BAR_KEY)),
        staged.select(count("*"), count_if(col("is_any_anomaly") == 1)).first,
    )
    log.info("Staged %d bars, of which %d are anomalous", *counts)
    return StagingCounts(*counts)


def _compress_if_large(text_format: FileFormat, rows: DataFrame) -> FileFormat:
    return text_format.gzipped() if estimate_task_count(rows) else text_format


def _arrays_path(folder: str, run_time: datetime) -> str:
    return f"{folder}/{format_run_timestamp(run_time)}/json_arrays"
