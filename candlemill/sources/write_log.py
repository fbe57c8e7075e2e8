"""The commit log that makes table writes atomic.

Spark's overwrite mode deletes the old files before it writes the new ones. Here, each write goes to
a new folder instead, and becomes visible only once a commit references it::

    bars/000007-5f0c2a1e/part=2025-06-01_3/part-....parquet
    bars/_commits/000007.json

Each commit lists every live folder, so only the latest is read, regardless of the log's length.
"""

from __future__ import annotations

import json
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from candlemill.sources import filesystem


class Partition(NamedTuple):
    """A table partition, identified by period and bucket. Tables with no period use ``date.min``."""

    period: date = date.min
    bucket: int = 0

    @classmethod
    def parse(cls, name: str) -> Partition:
        """Parse a ``<period>_<bucket>`` name, as produced by ``str``."""
        period, _, bucket = name.partition("_")
        return cls(date.fromisoformat(period), int(bucket))

    def __str__(self) -> str:
        return f"{self.period}_{self.bucket}"


class DataFolder(NamedTuple):
    """A data folder's path relative to its table, and how many times its rows were compacted."""

    path: str
    tier: int = 0


class Commit(NamedTuple):
    """Table state after a write: its label, written folders and all live folders, oldest first."""

    number: int
    label: str | None
    buckets: int | None
    written: list[str]
    live: dict[Partition, list[DataFolder]]


class CommitLog:
    """The commit log of the table at ``path``. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = f"{path}/_commits"
        self._known = Commit(0, None, None, [], {})

    def newest(self) -> Commit:
        """Return the latest commit, or an empty commit numbered 0 if there is none.

        The log folder is listed only if the cached commit is missing or stale.
        """
        cached_commit_exists = filesystem.exists(
            self.spark, self._file(self._known.number)
        )
        if not cached_commit_exists or filesystem.exists(
            self.spark, self._file(self._known.number + 1)
        ):
            self._known = self._read(max(self._numbers(), default=0))
        return self._known

    def add(self, commit: Commit) -> None:
        """Publish a commit. Fails if another writer has already committed the same version."""
        live_folders = {
            str(partition): folders for partition, folders in commit.live.items()
        }
        commit_json = json.dumps(commit._asdict() | {"live": live_folders})
        filesystem.publish_text(self.spark, self._file(commit.number), commit_json)
        self._known = commit

    def superseded(self) -> list[str]:
        """Return the paths of all commit files except the latest."""
        return [self._file(version) for version in sorted(self._numbers())[:-1]]

    def _file(self, version: int) -> str:
        return f"{self.folder}/{version:06d}.json"

    def _numbers(self) -> list[int]:
        names = filesystem.list_names(self.spark, self.folder)
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _read(self, version: int) -> Commit:
        if not version:
            return Commit(0, None, None, [], {})
        commit = Commit(
            **json.loads(filesystem.read_text(self.spark, self._file(version)))
        )
        live_folders = {
            Partition.parse(name): [DataFolder(*folder) for folder in folders]
            for name, folders in commit.live.items()
        }
        return commit._replace(live=live_folders)
