"""File and folder helpers that work on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Callable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob_path(path: str) -> str:
    """Escape glob characters such as ``[``, ``{`` and ``*`` so Spark reads the path literally."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def as_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified, encoded URI for libraries that do not use Spark's defaults."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names starting with ``prefix``, or ``[]`` for a missing folder."""
    filesystem, pattern = _locate(spark, escape_glob_path(f"{folder}/{prefix}") + "*")
    return sorted(entry.getPath().getName() for entry in filesystem.globStatus(pattern))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = _locate(spark, folder)
    filesystem.mkdirs(hadoop_path)


def make_session_folder(spark: SparkSession, folder: str) -> Callable[[], None]:
    """Create a folder that is deleted when the application exits. It must not already exist.

    Returns a cleanup function that deletes it earlier.
    """
    filesystem, hadoop_path = _locate(spark, folder)
    if filesystem.exists(hadoop_path):
        raise FileExistsError(folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        filesystem.delete(hadoop_path, True)
        filesystem.cancelDeleteOnExit(hadoop_path)

    return cleanup


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    filesystem, target = _locate(spark, new_path)
    if filesystem.exists(target) or not filesystem.rename(
        _locate(spark, path)[1], target
    ):
        raise OSError(f"Could not move {path} to {new_path}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _locate(spark, path)
    return filesystem.exists(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    filesystem, hadoop_path = _locate(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file, which must not already exist."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    filesystem, hadoop_path = _locate(spark, temp_path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)
