"""Register stored tables in the Spark catalog, preserving any bucketing metadata."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from candlemill.sources import filesystem
from candlemill.sources.formats import PARQUET, FileFormat
from candlemill.sources.tables import StoredTable

# Sidecar file with a folder's bucket spec as a SQL clause. Spark's readers ignore it.
_BUCKETS_FILE = "_buckets"
# Table property that stores the bucket spec and marks the table as safe to replace.
_LAYOUT_PROPERTY = "candlemill.layout"
# Unless this option is disabled, Spark treats brackets and asterisks in a table location as a glob.
_GLOB_PATHS_OPTION = "__globPaths__"


@dataclass(frozen=True)
class BucketedParquet(FileFormat):
    """Parquet with Spark's native hash bucketing on ``key``: a file per bucket, sorted by ``order``.

    When the table is read through the catalog, windows, aggregations and joins on the key need no
    shuffle, and filters on the key use bucket pruning.
    """

    name: str = "parquet"
    write_options: Mapping[str, str | int] = field(
        default_factory=lambda: PARQUET.write_options
    )
    key: str = "ticker"
    order: tuple[str, ...] = ("ticker", "date")
    buckets: int = 1

    def save(self, df: DataFrame, folder: str) -> None:
        """Write to a new folder through a temporary catalog table, as bucketed writes need one."""
        spark = df.sparkSession
        temp_table = f"candlemill_draft_{uuid4().hex}"
        writer = self.writer(df.repartition(self.buckets, self.key)).option(
            _GLOB_PATHS_OPTION, False
        )
        writer.bucketBy(self.buckets, self.key).sortBy(*self.order).saveAsTable(
            temp_table, path=folder
        )
        spark.sql(f"DROP TABLE {temp_table}")
        sort_columns = ", ".join(self.order)
        bucket_spec = f"CLUSTERED BY ({self.key}) SORTED BY ({sort_columns}) INTO {self.buckets} BUCKETS"
        filesystem.publish_text(spark, f"{folder}/{_BUCKETS_FILE}", bucket_spec)


def generate_database_name(prefix: str) -> str:
    """Return a unique database name starting with ``prefix``."""
    return f"{prefix}_{uuid4().hex}"


def create_database(spark: SparkSession, database: str, folder: str) -> None:
    """Create a database if it does not exist, with ``folder`` as its default table location."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder"
    spark.sql(statement, {"name": database, "folder": folder})


def publish(table: StoredTable, name: str) -> None:
    """Register the current table version as ``name``. Its last write must be a full overwrite.

    An existing entry is repointed atomically unless the bucket spec changed. Entries are external
    tables, so no files are modified. Raises ``ValueError`` if this library did not create the entry.
    """
    spark, (folder,) = table.spark, table.folders()
    is_bucketed = filesystem.exists(spark, f"{folder}/{_BUCKETS_FILE}")
    bucket_spec = (
        filesystem.read_text(spark, f"{folder}/{_BUCKETS_FILE}") if is_bucketed else ""
    )
    sql_params = {"name": name, "folder": folder}
    if spark.catalog.tableExists(name):
        properties = dict(
            spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", sql_params).collect()
        )
        if _LAYOUT_PROPERTY not in properties:
            raise ValueError(f"{name} exists and was not published by this library")
        if properties[_LAYOUT_PROPERTY] == bucket_spec:
            spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", sql_params)
            return
        spark.sql("DROP TABLE IDENTIFIER(:name)", sql_params)
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({table.schema.toDDL()}) USING parquet "
        f"OPTIONS ({_GLOB_PATHS_OPTION} false) {bucket_spec} LOCATION :folder "
        f"TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = '{bucket_spec}')",
        sql_params,
    )
