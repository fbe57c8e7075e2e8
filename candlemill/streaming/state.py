"""A state store in which each micro-batch reads and writes only the tickers it contains."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from candlemill.execution import size_in_bytes
from candlemill.operators.extract import filter_by_universe
from candlemill.operators.z_order import compute_covering_ranges, overlaps_any_range
from candlemill.schemas import LONG, schema
from candlemill.sources.formats import PARQUET, FileFormat
from candlemill.sources.tables import StoredTable

# Parquet skips pages by min/max statistics, so each page holds only one or two tickers. Small pages
# are slow to write and scan, so the page size is one row per MB of state, clamped to these bounds.
_LEAST_PAGE_ROWS, _MOST_PAGE_ROWS = 16, 256
# Compact the table once it exceeds this multiple of its size after the last compaction.
_MAX_GROWTH_FACTOR = 3


def _get_latest_versions(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    latest_version = F.max("version").over(Window.partitionBy(*keys))
    return (
        df.withColumn("newest", latest_version)
        .filter("version = newest")
        .drop("newest")
    )


@dataclass(frozen=True)
class _SortedParquet(FileFormat):
    """Parquet sorted by ticker, keeping only the latest version of each key within a write."""

    keys: tuple[str, ...] = ()

    def save(self, df: DataFrame, path: str) -> None:
        latest_df = _get_latest_versions(df.repartition("ticker"), self.keys)
        self.writer(latest_df.sortWithinPartitions(*self.keys)).save(path)


def _build_paged_format(keys: tuple[str, ...], state_bytes: int) -> _SortedParquet:
    rows_per_page = min(max(state_bytes >> 20, _LEAST_PAGE_ROWS), _MOST_PAGE_ROWS)
    options = {
        "parquet.page.row.count.limit": rows_per_page,
        "parquet.page.size.row.check.min": rows_per_page,
        "parquet.enable.dictionary": False,
    }
    return _SortedParquet("parquet", options, keys=keys)


class TickerStateStore:
    """A merge-on-read table at ``path``, keyed by ``keys``, with last-write-wins semantics.

    Writes are append-only, and reads skip pages without the requested tickers. Compaction removes
    superseded rows at an amortized constant cost per row written. The calling job must bound the
    number of rows per ticker.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        keys: tuple[str, ...] = ("ticker",),
    ) -> None:
        self.keys = keys
        file_format = _build_paged_format(keys, 0)
        self.table = StoredTable(
            spark, path, schema(*columns, version=LONG), file_format=file_format
        )

    def read(self, tickers: DataFrame | None = None) -> DataFrame:
        """Return the current rows for ``tickers``, or for all tickers if omitted."""
        df = self.table.read()
        if tickers is not None and self.table.version():
            # With too many tickers for one range each, a single range covers them all. Finer ranges
            # would skip few additional pages, and every row would be tested against each range.
            range_filter = overlaps_any_range(
                compute_covering_ranges(tickers, "ticker", lit(True)), "ticker"
            )
            df = filter_by_universe(df.filter(range_filter), tickers)
        return _get_latest_versions(df, self.keys).drop("version")

    def put(self, df: DataFrame, label: str) -> None:
        """Upsert ``df``, replacing all stored rows with matching keys."""
        state_bytes = size_in_bytes(self.table.read())
        data_dirs = self.table.folders()
        table = replace(
            self.table, file_format=_build_paged_format(self.keys, state_bytes)
        )
        if len(data_dirs) > 1:
            base_df = PARQUET.read(table.spark, table.schema, data_dirs[:1])
            if state_bytes > _MAX_GROWTH_FACTOR * size_in_bytes(base_df):
                table.compact()
        table.append(df.withColumn("version", lit(table.version())), label)

    def last_put(self) -> DataFrame:
        """Return the rows written by the last :meth:`put`."""
        return self.table.last_written().drop("version")

    def label(self) -> str | None:
        """Return the label of the last :meth:`put`, or None if nothing has been written."""
        return self.table.label()
