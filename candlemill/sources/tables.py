"""Output tables that failed or retried jobs cannot corrupt. Writes never delete existing files."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from itertools import chain
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, shiftright, xxhash64
from pyspark.sql.types import StructType

from candlemill.sources.filesystem import list_names, escape_glob_path
from candlemill.sources.formats import PARQUET, FileFormat
from candlemill.sources.write_log import Commit, DataFolder, Partition, CommitLog

DEFAULT_BUCKETS = 8
WRITE_TASK_COLUMN = "_lane"

# Number of same-tier folders in a partition that are compacted into one folder of the next tier.
COMPACTION_FAN_IN = 8

_PARTITION_COLUMN = "part"
_ID_BLOCK_BITS, _ID_BUCKETS = 8, 1024


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of a stored Parquet table, inferring the schema from its files."""
    folders = StoredTable(spark, path, StructType()).folders()
    if not folders:
        raise FileNotFoundError(f"No stored rows at {path}")
    return spark.read.parquet(*map(escape_glob_path, folders))


def create_id_bucketed_table(
    spark: SparkSession, path: str, schema: StructType, id_column: str
) -> StoredTable:
    """Return a table bucketed by blocks of consecutive IDs, so recent IDs span few buckets."""
    id_block = shiftright(id_column, _ID_BLOCK_BITS)
    return StoredTable(spark, path, schema, bucket_key=id_block, buckets=_ID_BUCKETS)


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A table stored under ``path`` with an explicit ``schema``.

    Rows may be partitioned by ``period``, a non-null date expression, and by a hash of
    ``bucket_key`` into ``buckets``, so a merge reads and rewrites only the affected partitions. An
    existing table keeps its bucket count. Each partition's files are sorted by ``order``. A write's
    ``label`` identifies its run or batch, so a restarted job can tell what is already committed.
    """

    spark: SparkSession
    path: str
    schema: StructType
    period: Column | None = None
    file_format: FileFormat = PARQUET
    bucket_key: Column | str | None = None
    buckets: int = DEFAULT_BUCKETS
    order: tuple[str, ...] = ()
    gathers: bool = True

    def without_shuffle(self) -> StoredTable:
        """Return this table with the pre-write rebalance disabled.

        Use it when each task already holds rows for only a few table partitions.
        """
        return replace(self, gathers=False)

    def in_lanes(
        self, rows: DataFrame, min_tasks: int, buckets: int | None = None
    ) -> DataFrame:
        """Repartition ``rows`` across at least ``min_tasks`` tasks, each with keys from one bucket.

        Adds each row's task index as ``WRITE_TASK_COLUMN``.
        """
        buckets = buckets or self._bucket_count()
        num_tasks = buckets * math.ceil(min_tasks / buckets)
        return rows.withColumn(
            WRITE_TASK_COLUMN, self._bucket(num_tasks).cast("int")
        ).repartitionById(num_tasks, WRITE_TASK_COLUMN)

    def create_if_absent(self) -> None:
        """Create an empty table with the declared schema if the table does not exist."""
        if not self.version():
            self.replace(create_empty_df(self.spark, self.schema))

    def replace(
        self, rows: DataFrame, label: str = "", buckets: int | None = None
    ) -> None:
        """Overwrite the table with ``rows``, optionally changing the number of ``buckets``."""
        self._commit(rows, label, {}, buckets)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[Partition], label: str = ""
    ) -> None:
        """Overwrite only ``partitions`` with ``rows``, which must all belong to those partitions."""
        live_folders = self._log.newest().live
        self._commit(
            rows,
            label,
            {
                part: live_folders[part]
                for part in live_folders.keys() - set(partitions)
            },
        )

    def append(self, rows: DataFrame, label: str = "") -> None:
        """Append ``rows``, first compacting any tiers that earlier appends have filled."""
        while self._compact_full_tiers():
            pass
        self._commit(rows, label, self._log.newest().live)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        label: str = "",
    ) -> None:
        """Overwrite the partitions of ``updates_df`` with ``merge_fn(existing_df, updates_df)``."""
        partitions = self.partitions_of(updates_df)
        self.replace_partitions(
            merge_fn(self.read(partitions), updates_df), partitions, label
        )

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Collection[str],
        label: str = "",
        replaced: DataFrame | None = None,
    ) -> None:
        """Upsert ``updates_df``, matching existing rows on ``keys`` in the affected partitions.

        If given, ``replaced`` supplies the keys to replace instead. Use it to also delete keys that
        have no rows in ``updates_df``.
        """

        def apply_updates(
            existing_df: DataFrame, replaced_keys_df: DataFrame
        ) -> DataFrame:
            unchanged_df = existing_df.join(replaced_keys_df, list(keys), "left_anti")
            return unchanged_df.unionByName(updates_df.select(*self.schema.names))

        self.merge(updates_df if replaced is None else replaced, apply_updates, label)

    def compact(self) -> None:
        """Compact the table by rewriting all rows in a single commit."""
        self.replace(self.read(), self.label() or "")

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only ``partitions``. Later writes do not affect the result."""
        return self._read_folders(self.folders(partitions))

    def read_buckets_of(self, rows: DataFrame) -> DataFrame:
        """Read the buckets that the keys in ``rows`` hash to, across all periods."""
        bucket_rows = (
            rows.select(self._bucket(self._bucket_count())).distinct().collect()
        )
        buckets = {bucket for (bucket,) in bucket_rows}
        return self.read([part for part in self.partitions() if part.bucket in buckets])

    def last_written(self) -> DataFrame:
        """Read the rows from the latest write."""
        return self._read_folders(self._located(self._log.newest().written))

    def folders(self, partitions: Collection[Partition] | None = None) -> list[str]:
        """Return the data folders that :meth:`read` scans."""
        live_folders = self._log.newest().live
        selected = sorted(
            live_folders
            if partitions is None
            else live_folders.keys() & set(partitions)
        )
        return self._located(
            folder.path for partition in selected for folder in live_folders[partition]
        )

    def partitions(self) -> list[Partition]:
        """Return the table's current partitions."""
        return sorted(self._log.newest().live)

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Return the partitions that ``rows`` belong to.

        The result collected to the driver is bounded by the number of periods times buckets.
        """
        names = (
            rows.select(self._partition_name(self._bucket_count())).distinct().collect()
        )
        return sorted(Partition.parse(name) for (name,) in names)

    def label(self) -> str | None:
        """Return the label of the latest commit, or None if there are no commits."""
        return self._log.newest().label

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every commit."""
        return self._log.newest().number

    def expired_paths(self) -> list[str]:
        """List superseded or orphaned folders and old commit files for a retention job to delete."""
        commit = self._log.newest()
        referenced_paths = chain(
            commit.written, (folder.path for folder in chain(*commit.live.values()))
        )
        unreferenced = set(list_names(self.spark, self.path)) - {
            path.split("/")[0] for path in referenced_paths
        }
        versions = {name: name.partition("-")[0] for name in sorted(unreferenced)}
        expired = (
            name
            for name, n in versions.items()
            if n.isdigit() and int(n) <= commit.number
        )
        return self._located(expired) + self._log.superseded()

    @cached_property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _located(self, relative_paths: Iterable[str]) -> list[str]:
        return [f"{self.path}/{path}" for path in relative_paths]

    def _bucket_count(self) -> int:
        return self._log.newest().buckets or self.buckets

    def _bucket(self, buckets: int) -> Column:
        if self.bucket_key is None:
            return lit(0)
        return pmod(xxhash64(self.bucket_key), lit(buckets))

    def _partition_name(self, buckets: int) -> Column:
        period = lit(str(date.min)) if self.period is None else self.period
        return concat_ws("_", period, self._bucket(buckets))

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.file_format.read(self.spark, self.schema, folders)

    def _write(
        self, rows: DataFrame, version: int, buckets: int
    ) -> dict[Partition, str]:
        folder_name = f"{version:06d}-{uuid4().hex[:8]}"
        folder = f"{self.path}/{folder_name}"
        prefix = f"{_PARTITION_COLUMN}="
        rows = rows.select(
            *(col(column.name).cast(column.dataType) for column in self.schema)
        )
        if self.period is None and self.bucket_key is None:
            self.file_format.save(rows, folder)
            return {Partition(): folder_name}
        # Without the rebalance, every task would write a small file to every partition.
        with_partition_df = rows.withColumn(
            _PARTITION_COLUMN, self._partition_name(buckets)
        )
        rebalanced_df = (
            with_partition_df.hint("rebalance", _PARTITION_COLUMN)
            if self.gathers
            else with_partition_df
        )
        sorted_df = rebalanced_df.sortWithinPartitions(_PARTITION_COLUMN, *self.order)
        self.file_format.writer(sorted_df).partitionBy(_PARTITION_COLUMN).save(folder)
        parts = list_names(self.spark, folder, prefix)
        return {
            Partition.parse(part.removeprefix(prefix)): f"{folder_name}/{part}"
            for part in parts
        }

    def _commit(
        self,
        rows: DataFrame,
        label: str,
        retained_folders: Mapping[Partition, list[DataFolder]],
        buckets: int | None = None,
    ) -> None:
        version = self.version() + 1
        buckets = buckets or self._bucket_count()
        written = self._write(rows, version, buckets)
        updated_folders = {
            part: [*retained_folders.get(part, []), DataFolder(path)]
            for part, path in written.items()
        }
        self._log.add(
            Commit(
                version,
                label,
                buckets,
                list(written.values()),
                {**retained_folders, **updated_folders},
            )
        )

    def _compact_full_tiers(self) -> bool:
        """Compact each partition's latest folders if they fill a tier. Return whether any did."""
        commit = self._log.newest()
        full_tiers = {
            partition: tail
            for partition, folders in commit.live.items()
            if len(tail := folders[-COMPACTION_FAN_IN:]) == COMPACTION_FAN_IN
            and tail[0].tier == tail[-1].tier
        }
        if not full_tiers:
            return False
        rows = self._read_folders(
            self._located(folder.path for folder in chain(*full_tiers.values()))
        )
        live_folders = commit.live | {
            part: commit.live[part][:-COMPACTION_FAN_IN] for part in full_tiers
        }
        for part, path in self._write(rows, commit.number + 1, commit.buckets).items():
            live_folders[part] = [
                *live_folders[part],
                DataFolder(path, full_tiers[part][0].tier + 1),
            ]
        self._log.add(commit._replace(number=commit.number + 1, live=live_folders))
        return True
