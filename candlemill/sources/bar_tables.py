"""Partitioning and bucketing for bar history tables maintained by incremental merges."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    approx_count_distinct,
    col,
    greatest,
    trunc,
    when,
)
from pyspark.sql.types import StructType

from candlemill.functions.dates import date_literal
from candlemill.schemas import BAR_KEY
from candlemill.sources import filesystem
from candlemill.sources.tables import StoredTable

RECENT_MONTHS = 12


def choose_bucket_count(ticker_count: int) -> int:
    """Choose a bucket count so that both count and bucket size grow sublinearly with tickers."""
    return math.isqrt(ticker_count) // 16 + 1


class BarTable:
    """Sorted bars at ``path``, bucketed by ticker and partitioned by month if recent, else by year.

    Nearly all changes affect recent months, so a merge usually rewrites only those partitions.
    Older years have few tickers, and monthly partitions would produce hundreds of small files.
    The first load permanently sets where monthly partitioning starts: it covers that load's last
    ``RECENT_MONTHS`` months, including the month of its latest bar.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._layout_file = f"{path}/_first_month"
        self._settled: StoredTable | None = None

    @property
    def stored(self) -> StoredTable:
        """The underlying table, partitioned entirely by month if no layout has been saved."""
        if not self._settled and filesystem.exists(self.spark, self._layout_file):
            first_month = filesystem.read_text(self.spark, self._layout_file)
            self._settled = self._open(date.fromisoformat(first_month))
        return self._settled or self._open(date.min)

    def lay_out_for(self, bars: DataFrame) -> int:
        """Save a new table's partition layout before loading ``bars``; suggest a bucket count."""
        recent_start = add_months(trunc(F.max("date"), "month"), 1 - RECENT_MONTHS)
        clamped_start = greatest(recent_start, date_literal(date.min)).cast("string")
        ticker_count, first_month = bars.select(
            approx_count_distinct("ticker"), clamped_start
        ).first()
        if not self.stored.version() and not self._settled:
            filesystem.publish_text(self.spark, self._layout_file, first_month)
        return choose_bucket_count(ticker_count)

    def _open(self, first_month: date) -> StoredTable:
        is_recent = col("date") >= date_literal(first_month)
        period = when(is_recent, trunc("date", "month")).otherwise(
            trunc("date", "year")
        )
        return StoredTable(
            self.spark,
            self.path,
            self.schema,
            period,
            bucket_key="ticker",
            order=BAR_KEY,
        )
