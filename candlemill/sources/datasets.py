"""Readers for the input datasets and external bar files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, substring_index, xxhash64

from candlemill.schemas import DATASETS
from candlemill.sources.filesystem import escape_glob_path

_BAR_FILE_READERS = {
    "parquet": ("parquet", {}),
    "orc": ("orc", {}),
    "csv": (
        "csv",
        {"header": True, "escape": '"', "enforceSchema": False, "mode": "FAILFAST"},
    ),
    "jsonl": ("json", {"mode": "FAILFAST"}),
    "json": ("json", {"multiLine": True, "mode": "FAILFAST"}),
}
BAR_FILE_FORMATS = tuple(_BAR_FILE_READERS)


def dataset_path(data_dir: str, name: str) -> str:
    """Return the glob-escaped path of a dataset, which may be a single file or a folder."""
    return escape_glob_path(f"{data_dir}/{name}.parquet")


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(DATASETS[name]).parquet(dataset_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named datasets, in the given order."""
    return [read_dataset(spark, data_dir, name) for name in names]


def read_bars(
    spark: SparkSession, paths: str | Sequence[str], file_format: str = "parquet"
) -> DataFrame:
    """Read bar files that share a schema; ``json`` is one array per file, ``jsonl`` a bar per line.

    Columns are inferred from the files. An explicit schema would fill a missing column with nulls
    and hide it from the quality gate.
    """
    source, options = _BAR_FILE_READERS[file_format]
    return spark.read.format(source).options(**options).load(paths)


def read_feed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder as one ``feed_files`` row per file, inferring format from extension."""
    return (
        spark.read.format("binaryFile")
        .load(escape_glob_path(folder))
        .select(
            xxhash64("path").alias("file_id"),
            substring_index("path", "/", -1).alias("file_name"),
            lower(substring_index("path", ".", -1)).alias("file_format"),
            col("modificationTime").alias("received_at"),
            col("content").cast("string").alias("file_text"),
        )
    )
