"""Base class and helpers for streaming jobs: storage layout, restarts and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from functools import partial
from typing import Any
from uuid import UUID

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from candlemill.execution import (
    SHUFFLE_PARTITIONS,
    override_conf,
    run_concurrently,
    shuffle_partitions,
)
from candlemill.sources.tables import StoredTable


class StreamingJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query over the input streams and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored output as of the last completed batch."""

    def start(
        self, *streams: DataFrame, partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger``, process all available data and stop.

        The number of shuffle ``partitions`` is fixed at the first start and defaults to the session
        setting. A stateful query commits every partition in every batch.
        """
        writer = self.writer(*streams).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
        partitions = partitions or shuffle_partitions(streams[0])
        with override_conf(self.spark, SHUFFLE_PARTITIONS, str(partitions)):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    def per_ticker_table(
        self, name: str, schema: StructType, buckets: int
    ) -> StoredTable:
        """Return a ticker-bucketed table, so a batch reads and rewrites only affected buckets."""
        path = f"{self.root}/{name}"
        return StoredTable(
            self.spark, path, schema, bucket_key="ticker", buckets=buckets
        )

    def write_once(
        self, label: str, writes: Mapping[StoredTable, Callable[..., None]]
    ) -> None:
        """Run a batch's writes concurrently, passing ``label`` to each as a keyword argument.

        Spark retries failed batches, so tables already written with this label are skipped.
        """
        pending = (write for table, write in writes.items() if table.label() != label)
        run_concurrently(
            self.spark, *(partial(write, label=label) for write in pending)
        )


def foreach_batch(
    stream: DataFrame, process: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Call ``process`` on each micro-batch with a label that is stable across retries.

    The label includes the query ID from the checkpoint. Batch IDs reset with a new checkpoint, so
    using them alone would cause new batches to be mistaken for completed ones.
    """
    sc = stream.sparkSession.sparkContext

    def process_with_label(batch: DataFrame, batch_id: int) -> None:
        query_id = UUID(sc.getLocalProperty("sql.streaming.queryId"))
        process(batch, f"batch_{batch_id}_{query_id.hex}")

    return stream.writeStream.foreachBatch(process_with_label)


def latest(df: DataFrame, timestamp: Column) -> Column:
    """Return the maximum ``timestamp`` in ``df`` as a literal, or null if ``df`` is empty."""
    return timestamp_micros(lit(df.agg(unix_micros(F.max(timestamp))).first()[0]))
