"""Z-order clustering of stored bars for data skipping on ticker, universe and date filters.

A table hashed by ticker has every date in every file, and one partitioned by date has every ticker.
Z-ordering limits each block (a Parquet row group) to a narrow range of both. A block index prunes
files, and Parquet footer statistics prune blocks within the remaining files. Each block is sorted
by ticker, so the page index can also skip unrelated tickers within a block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit

from candlemill.functions.dates import date_literal
from candlemill.operators.extract import Universe, filter_by_universe
from candlemill.operators.z_order import (
    MAX_RANGES,
    Ranges,
    compute_covering_ranges,
    overlaps_any_range,
    quantile_bucket,
    z_order,
)
from candlemill.schemas import BAR_KEY, DATE, LONG, STRING, schema
from candlemill.sources.formats import PARQUET, FileFormat
from candlemill.sources.tables import StoredTable, create_empty_df

BLOCKS = schema(
    block_id=STRING,
    file_name=STRING,
    row_count=LONG,
    min_ticker=STRING,
    max_ticker=STRING,
    min_date=DATE,
    max_date=DATE,
)

_MAX_CELL_BITS = 14
# Header overhead would dominate smaller pages.
_MIN_PAGE_ROWS = 64
# The low bits of monotonically_increasing_id() hold the row number within a partition.
_ROW_BITS = 33


@dataclass(frozen=True)
class BlockLayout:
    """Block sizing and clustering settings.

    Blocks shrink if the table is too small for ``min_blocks`` blocks of ``block_rows`` rows.
    Tickers get ``2 ** ticker_bias`` times as many quantile buckets as dates; increase the bias to
    favor reads by universe. Each file is sorted by a single task, so it holds fewer than
    ``blocks_per_file`` blocks if they would exceed ``file_rows`` rows.
    """

    block_rows: int = 100_000
    min_blocks: int = 192
    blocks_per_file: int = 24
    ticker_bias: int = 1
    pages_per_block: int = 32
    file_rows: int = 450_000


class ClusteredBars:
    """Clusters and reads an unpartitioned table with ``ticker`` and ``date`` columns.

    The index is labelled with the table version it describes. If another load or a crash before the
    index write leaves it stale, reads remain correct but prune less until the table is reclustered.
    """

    def __init__(self, table: StoredTable) -> None:
        self.table = table
        self.index = StoredTable(table.spark, f"{table.path}_blocks", BLOCKS)

    def recluster(self, layout: BlockLayout = BlockLayout()) -> None:
        """Atomically rewrite the table in Z-order, preserving its data and label."""
        self.load(self.table.read(), self.table.label() or "", layout)

    def load(
        self, bars: DataFrame, label: str = "", layout: BlockLayout = BlockLayout()
    ) -> None:
        """Overwrite the table with ``bars`` in Z-order, using one shuffle and multiple scans."""
        row_count = bars.count()
        block_rows = min(row_count // layout.min_blocks + 1, layout.block_rows)
        block_count = row_count // block_rows + 1
        bits = min(
            block_count.bit_length() // 2 + 3, _MAX_CELL_BITS - layout.ticker_bias
        )
        z_value = z_order(
            quantile_bucket(
                bars, "ticker", 1 << (bits + layout.ticker_bias), row_count
            ),
            quantile_bucket(bars, "date", 1 << bits, row_count),
            bits,
        )
        sort_columns = ["_place", *BAR_KEY]
        file_count = math.ceil(
            max(block_count / layout.blocks_per_file, row_count / layout.file_rows)
        )
        partitioned_bars = bars.withColumn("_place", z_value).repartitionByRange(
            file_count, *sort_columns
        )
        block_number = expr(
            f"monotonically_increasing_id() % {1 << _ROW_BITS} div {block_rows}"
        )
        bars_with_block = partitioned_bars.sortWithinPartitions(
            *sort_columns
        ).withColumn("_block", block_number)
        target_table = replace(
            self.table,
            file_format=_build_block_format(block_rows, layout.pages_per_block),
        )
        target_table.replace(
            bars_with_block.sortWithinPartitions("_block", *BAR_KEY), label
        )
        self.index.replace(
            _compute_block_stats(self.table.read(), block_rows), self._write_label()
        )

    def is_clustered(self) -> bool:
        """Return whether the index matches the current table version."""
        return self.index.label() == self._write_label()

    def blocks(self) -> DataFrame:
        """Return each block's file, row count and ticker and date ranges, computed from the files."""
        if not self.is_clustered():
            raise ValueError(
                f"{self.table.path} has not been clustered since it was last written"
            )
        return self.index.read()

    def with_block_ids(self) -> DataFrame:
        """Return all rows with a ``block_id`` column identifying each row's block."""
        (block_rows,) = self.blocks().select(F.max("row_count")).first()
        return self.table.read().withColumn("block_id", _block_id(block_rows or 1))

    def read(
        self,
        universe: Universe | None = None,
        start_date: date = date.min,
        end_date: date = date.max,
    ) -> DataFrame:
        """Read bars in an inclusive date range, optionally filtered by a ticker list or DataFrame.

        A DataFrame of any size is reduced to a bounded number of ticker ranges for the scan and
        joined afterwards. Only those ranges and the matching file names are collected to the driver.
        """
        date_ranges = [(date_literal(start_date), date_literal(end_date))]
        row_filter = overlaps_any_range(date_ranges, "date")
        block_filter = overlaps_any_range(date_ranges, "min_date", "max_date")
        if universe is not None:
            ticker_ranges = self._ticker_ranges(universe)
            row_filter &= overlaps_any_range(ticker_ranges, "ticker")
            block_filter &= overlaps_any_range(
                ticker_ranges, "min_ticker", "max_ticker"
            )
        bars = self._files_where(block_filter).filter(row_filter)
        return bars if universe is None else filter_by_universe(bars, universe)

    def _write_label(self) -> str:
        return f"version_{self.table.version()}"

    def _ticker_ranges(self, universe: Universe) -> Ranges:
        if not isinstance(universe, DataFrame):
            ticker_col = explode(lit(list(universe)).cast("array<string>"))
            universe = self.table.spark.range(1, numPartitions=1).select(
                ticker_col.alias("ticker")
            )
        min_tickers = self.index.read().select(col("min_ticker").alias("ticker"))
        ticker_bucket = quantile_bucket(
            min_tickers, "ticker", MAX_RANGES, min_tickers.count()
        )
        return compute_covering_ranges(universe, "ticker", ticker_bucket)

    def _files_where(self, block_filter: Column) -> DataFrame:
        table = self.table
        if not self.is_clustered():
            return table.read()
        (folder,) = table.folders()
        file_names = (
            self.blocks().filter(block_filter).select("file_name").distinct().collect()
        )
        if not file_names:
            return create_empty_df(table.spark, table.schema)
        return PARQUET.read(
            table.spark, table.schema, [f"{folder}/{name}" for (name,) in file_names]
        )


def _build_block_format(block_rows: int, pages_per_block: int) -> FileFormat:
    """Build a Parquet format with a byte limit so high that row groups split on row count alone."""
    limits = {
        "parquet.block.size": 2**31 - 1,
        "parquet.block.row.count.limit": block_rows,
        "parquet.page.row.count.limit": max(
            block_rows // pages_per_block, _MIN_PAGE_ROWS
        ),
        "parquet.page.size.row.check.min": _MIN_PAGE_ROWS,
    }
    return FileFormat("parquet", {**PARQUET.write_options, **limits})


def _block_id(block_rows: int) -> Column:
    return expr(
        f"concat(_metadata.file_name, '#', _metadata.row_index div {block_rows})"
    )


def _compute_block_stats(stored_bars: DataFrame, block_rows: int) -> DataFrame:
    block_columns = _block_id(block_rows).alias("block_id"), col(
        "_metadata.file_name"
    ).alias("file_name")
    return (
        stored_bars.select(*block_columns, *BAR_KEY)
        .groupBy("block_id", "file_name")
        .agg(
            count("*").alias("row_count"),
            *(F.min(name).alias(f"min_{name}") for name in BAR_KEY),
            *(F.max(name).alias(f"max_{name}") for name in BAR_KEY),
        )
    )
