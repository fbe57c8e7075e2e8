"""Daily bar history, updated incrementally by merging deliveries instead of reloading."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from candlemill.execution import cached, run_concurrently
from candlemill.operators.deliveries import (
    get_delivery_upserts,
    get_valid_deliveries,
    get_invalid_deliveries,
)
from candlemill.schemas import BAR_KEY, DAILY_BARS, QUARANTINE, STRING, schema
from candlemill.sources.bar_tables import BarTable
from candlemill.sources.ledger import IngestionLedger
from candlemill.sources.tables import StoredTable

STORED_BARS = schema(*DAILY_BARS, action=STRING)


class BarHistory:
    """Stores one row per ticker and date under ``root``, partitioned by period and ticker bucket.

    ``action`` records the row's last operation: ``kept`` (initial load), ``inserted`` or
    ``updated``.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._table = BarTable(spark, f"{root}/bars", STORED_BARS)
        self.quarantine = IngestionLedger(
            spark, f"{root}/quarantine", QUARANTINE, "bar_id"
        )

    @property
    def bars(self) -> StoredTable:
        """The underlying bar table."""
        return self._table.stored

    def load(self, bars: DataFrame, buckets: int | None = None, label: str = "") -> int:
        """Overwrite the history and return the bucket count, by default sized by ticker count."""
        default_buckets = self._table.lay_out_for(bars)
        self.bars.replace(
            bars.withColumn("action", lit("kept")), label, buckets or default_buckets
        )
        return buckets or default_buckets

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert valid deliveries and quarantine invalid ones.

        Only partitions with changed bars are rewritten, so repeating a merge rewrites none.
        """
        run_concurrently(
            self.spark,
            partial(self._apply, deliveries),
            partial(self.quarantine.admit, get_invalid_deliveries(deliveries)),
        )

    def changes(self, deliveries: DataFrame) -> DataFrame:
        """Return the bars that merging ``deliveries`` would insert or update."""
        valid = get_valid_deliveries(deliveries)
        return get_delivery_upserts(
            valid, self.bars.read(self.bars.partitions_of(valid))
        )

    def _apply(self, deliveries: DataFrame) -> None:
        with cached(self.changes(deliveries)) as changes:
            self.bars.upsert(changes, BAR_KEY)
