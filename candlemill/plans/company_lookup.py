"""Company lookup table, maintained from a change data capture (CDC) log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from candlemill.operators.listings import CHANGE_ORDER, build_initial_changes
from candlemill.operators.ranking import latest_per_key
from candlemill.schemas import LISTING_COLUMNS, TICKER_CHANGES
from candlemill.sources.tables import StoredTable


class CompanyLookup:
    """Stores the latest change record for each ticker at ``path``.

    Deletes are retained as tombstones, so a late-arriving older change cannot restore the ticker.
    Merges are idempotent and can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = StoredTable(spark, path, TICKER_CHANGES)

    def load(self, companies: DataFrame) -> None:
        """Overwrite the lookup table with a full load of ``companies``."""
        self.table.replace(build_initial_changes(companies))

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes."""
        candidates = self.table.read().unionByName(changes)
        self.table.replace(latest_per_key(candidates, ("ticker",), CHANGE_ORDER))

    def read(self) -> DataFrame:
        """Return the active tickers, each with its latest change ID and timestamp, if any."""
        active = self.table.read().filter(~col("is_deleted"))
        return active.select("ticker", *LISTING_COLUMNS, "change_id", "changed_at")
