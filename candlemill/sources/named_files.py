"""A Spark data source that atomically publishes files with caller-defined names and contents.

Spark's built-in writers control file names and record framing. Here, tasks write the final files
to a new folder, and the job commit then publishes that folder with one small marker file::

    export/files-5f0c2a1e/extract_17.json
    export/_published-000001

No per-file renames or listings happen outside the tasks. Executors write through PyArrow, so the
path must be on a shared mount, HDFS, S3, GCS or Azure storage.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from candlemill.sources import filesystem

_MARKER_PREFIX = "_published-"
# Disallow path separators and names that Spark's readers skip as hidden files.
_FILE_NAME_PATTERN = re.compile(r"[^_./][^/]*")


def write_named_files(chunks_df: DataFrame, path: str) -> None:
    """Publish one file per ``file_name`` at ``path``, concatenating ``content`` in row order.

    A file's rows must be contiguous within one partition. They are streamed, so a file may be
    larger than memory. A retried task must produce the same files. The new files supersede any
    published earlier, which are not deleted automatically. A failed write is invisible to readers
    and safe to retry.
    """
    spark = chunks_df.sparkSession
    # Spark resolves Python data sources in the thread's active session, which a new thread lacks.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(NamedFilesDataSource)
    version = (
        int((_get_latest_marker(spark, path) or "0").removeprefix(_MARKER_PREFIX)) + 1
    )
    writer = chunks_df.select("file_name", col("content").cast("binary")).write.mode(
        "append"
    )
    writer.format(NamedFilesDataSource.name()).option("number", version).save(
        filesystem.as_uri(spark, path)
    )


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether any write to ``path`` has been committed."""
    return _get_latest_marker(spark, path) is not None


def get_published_folder(spark: SparkSession, path: str) -> str:
    """Return the latest folder published at ``path``. Raises if no write has been committed."""
    marker = _get_latest_marker(spark, path)
    if marker is None:
        raise FileNotFoundError(f"No files have been published at {path}")
    return f"{path}/{json.loads(filesystem.read_text(spark, f'{path}/{marker}'))['folder']}"


def _get_latest_marker(spark: SparkSession, path: str) -> str | None:
    return max(filesystem.list_names(spark, path, _MARKER_PREFIX), default=None)


class NamedFilesDataSource(DataSource):
    """The data source used by :func:`write_named_files`."""

    @classmethod
    def name(cls) -> str:
        return "candlemill_named_files"

    def writer(self, schema: StructType, overwrite: bool) -> _NamedFilesWriter:
        uri = re.sub("^s3[an]:", "s3:", self.options["path"])
        return _NamedFilesWriter(
            uri, f"files-{uuid4().hex}", int(self.options["number"])
        )


@dataclass
class _NamedFilesCommitMessage(WriterCommitMessage):
    files: int
    size: int


@dataclass
class _NamedFilesWriter(DataSourceArrowWriter):
    uri: str
    folder: str
    number: int

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _NamedFilesCommitMessage:
        fs, root = FileSystem.from_uri(self.uri)
        fs.create_dir(f"{root}/{self.folder}")
        file_sizes = []
        for name, chunks in groupby(_iter_file_chunks(iterator), itemgetter(0)):
            if not _FILE_NAME_PATTERN.fullmatch(name or ""):
                raise ValueError(f"Not a usable file name: {name!r}")
            file_sizes.append(
                _write_file_atomically(
                    fs, f"{root}/{self.folder}", name, map(itemgetter(1), chunks)
                )
            )
        return _NamedFilesCommitMessage(len(file_sizes), sum(file_sizes))

    def commit(self, messages: list[_NamedFilesCommitMessage]) -> None:
        fs, root = FileSystem.from_uri(self.uri)
        fs.create_dir(f"{root}/{self.folder}")
        marker = {
            "folder": self.folder,
            "files": sum(message.files for message in messages),
            "bytes": sum(message.size for message in messages),
        }
        _write_file_atomically(
            fs,
            root,
            f"{_MARKER_PREFIX}{self.number:06d}",
            [json.dumps(marker).encode()],
        )

    def abort(self, messages: list[_NamedFilesCommitMessage | None]) -> None:
        fs, root = FileSystem.from_uri(self.uri)
        # Cleanup can race with tasks that are still stopping. Leftover files are never published.
        with suppress(OSError):
            fs.delete_dir(f"{root}/{self.folder}")


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the file name and concatenated content of each run of same-named rows in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["file_name"])
        contents = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["content"]
        )
        for name, content in zip(runs.values, pc.binary_join(contents, b"")):
            yield name.as_py(), content.as_buffer()


def _write_file_atomically(
    fs: FileSystem, folder: str, name: str, chunks: Iterable[bytes | pa.Buffer]
) -> int:
    """Write a temporary file and rename it, so concurrent task attempts cannot mix their output."""
    temp_path = f"{folder}/.{uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        bytes_written = sum(map(stream.write, chunks))
    fs.move(temp_path, f"{folder}/{name}")
    return bytes_written
