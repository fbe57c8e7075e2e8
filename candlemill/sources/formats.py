"""File formats with the read and write options needed for lossless round trips."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from candlemill.sources.filesystem import escape_glob_path

# Higher levels take twice as long to save a few percent. Gzip is not splittable, so cap file size.
_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": 500_000,
}


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its read and write options."""

    name: str
    write_options: Mapping[str, str | int] = field(default_factory=dict)
    read_options: Mapping[str, str | bool] = field(default_factory=dict)

    def gzipped(self) -> FileFormat:
        """Return a copy of this text format that writes gzip files of bounded size.

        Both formats can read compressed and uncompressed files.
        """
        return replace(self, write_options={**self.write_options, **_GZIP})

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for ``df`` configured with this format."""
        return df.write.format(self.name).options(**self.write_options)

    def save(self, df: DataFrame, folder: str) -> None:
        """Write ``df`` to a new folder."""
        self.writer(df).save(folder)

    def read(
        self, spark: SparkSession, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        """Read files written by :meth:`writer`."""
        reader = spark.read.format(self.name).options(**self.read_options)
        return reader.schema(schema).load(list(map(escape_glob_path, folders)))


# By default, writers truncate timestamps to milliseconds, while readers accept any precision.
_MICROSECONDS_UTC = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

PARQUET = FileFormat("parquet", {"compression": "zstd"})

JSON = FileFormat("json", _MICROSECONDS_UTC | {"ignoreNullFields": False})

# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only if
# nullValue is some other string, so use a random one that does not occur in the data.
CSV = FileFormat(
    "csv",
    _CSV_DIALECT | _MICROSECONDS_UTC,
    _CSV_DIALECT | {"multiLine": True, "nullValue": uuid4().hex},
)
