"""Append-only tables that deduplicate by ID, no matter how late a duplicate arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, trunc
from pyspark.sql.types import StructType

from candlemill.functions.dates import utc_date
from candlemill.sources.tables import StoredTable
from candlemill.sources.write_log import Partition


class IngestionLedger:
    """A table keyed by ID and partitioned by ``ingested_at`` truncated to ``grain``.

    A watermark would evict old IDs, and streaming state without one would grow indefinitely, so
    each batch is deduplicated against the table itself. A duplicate has the same ``ingested_at`` as
    its original, so the check scans only the ID column within the batch's partitions and ID range.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        id_column: str,
        grain: str = "week",
    ) -> None:
        self.table = StoredTable(
            spark, path, schema, trunc(utc_date("ingested_at"), grain)
        )
        self.id_column = id_column

    def admit(self, df: DataFrame, label: str = "") -> None:
        """Append the distinct rows whose IDs are not already in the table."""
        new_df = df.select(*self.table.schema.names).distinct()
        if self.table.version():
            periods, min_id, max_id = df.select(
                collect_set(self.table.period),
                F.min(self.id_column),
                F.max(self.id_column),
            ).first()
            in_range = col(self.id_column).between(min_id, max_id)
            existing_df = self.table.read(list(map(Partition, periods))).filter(
                in_range
            )
            new_df = new_df.join(existing_df, self.id_column, "left_anti")
        self.table.append(new_df, label)
