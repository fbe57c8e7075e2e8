"""Replay stored tables through a streaming job to backfill it or test a change."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, percentile_approx

from candlemill.execution import run_concurrently, shuffle_partitions
from candlemill.functions.numeric import flag
from candlemill.sources.filesystem import escape_glob_path, make_folder, move
from candlemill.streaming.jobs import StreamingJob

Job = TypeVar("Job", bound=StreamingJob)

_MIN_PARTITION_ROWS = 10_000
# Input sorted by arrival yields few files per batch. Small row groups allow parallel reads of them.
_ROW_GROUP_BYTES = 4 * 2**20


class ReplaySource(NamedTuple):
    """Rows to replay and the date or timestamp column that defines their arrival order."""

    rows: DataFrame
    arrival: str

    def cut(self, base_dir: str, num_batches: int) -> int:
        """Stage the rows as consecutive, similarly sized batches and return the mean row count."""
        arrival_ts = col(self.arrival).cast("timestamp").cast("long")
        fractions = [i / num_batches for i in range(num_batches)]
        quantiles = percentile_approx(arrival_ts, fractions, 100)
        row_count, bounds = self.rows.select(count("*"), quantiles).first()
        batch_index = sum(
            (flag(arrival_ts > bound) for bound in (bounds or [])[1:]), lit(0)
        )
        writer = self.rows.withColumn("drop", batch_index).write.partitionBy("drop")
        writer.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            f"{base_dir}/waiting"
        )
        make_folder(self.rows.sparkSession, f"{base_dir}/inbox")
        return row_count // num_batches

    def deliver(self, base_dir: str, batch_index: int) -> DataFrame:
        """Move one staged batch into the inbox directory and return a stream that reads from it."""
        spark = self.rows.sparkSession
        staging_dir = f"{base_dir}/waiting/drop={batch_index}"
        make_folder(spark, staging_dir)
        move(spark, staging_dir, f"{base_dir}/inbox/{batch_index}")
        reader = spark.readStream.schema(self.rows.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(escape_glob_path(f"{base_dir}/inbox"))


def replay(
    job_factory: Callable[[], Job], *sources: ReplaySource, num_batches: int = 3
) -> Job:
    """Replay the sources in ``num_batches`` batches through a job with a new root directory.

    Each batch runs on a new job instance that resumes from stored state. Returns the last instance.
    """
    job = job_factory()
    sources_by_dir = {
        f"{job.root}/replay/{i}": source for i, source in enumerate(sources)
    }
    tasks = (
        partial(source.cut, path, num_batches)
        for path, source in sources_by_dir.items()
    )
    batch_size = sum(run_concurrently(job.spark, *tasks))
    partitions = min(
        batch_size // _MIN_PARTITION_ROWS + 1, shuffle_partitions(sources[0].rows)
    )
    for batch_index in range(num_batches):
        streams = [
            source.deliver(path, batch_index) for path, source in sources_by_dir.items()
        ]
        job = job_factory()
        job.start(*streams, partitions=partitions).awaitTermination()
    return job
