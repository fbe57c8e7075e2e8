"""Test that clustering preserves rows and writes blocks as skippable Parquet row groups."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from candlemill.operators import z_order
from candlemill.operators.features import stage
from candlemill.plans.warehouse import FACT, Warehouse
from candlemill.queries.defaults import HISTORY_RUN
from candlemill.queries.warehouse import recluster_fact_table
from candlemill.schemas import DAILY_BARS
from candlemill.sources.clustering import ClusteredBars, BlockLayout
from candlemill.sources.datasets import read_dataset
from candlemill.sources.tables import StoredTable
from tests.support import (
    assert_same_rows,
    inject_commit_failure,
    create_df,
    history,
    count_scanned_rows,
)

MAY = date(2025, 5, 1), date(2025, 5, 31)


def clustered(spark, base_dir, bars, layout=BlockLayout()):
    table = ClusteredBars(StoredTable(spark, f"{base_dir}/run[1]/bars", DAILY_BARS))
    table.load(bars, "first", layout)
    return table


@pytest.fixture(scope="module")
def bars(spark, data_root):
    return read_dataset(spark, str(data_root / "sf0.1"), "daily_bars")


@pytest.fixture(scope="module")
def tickers(bars):
    return sorted(ticker for (ticker,) in bars.select("ticker").distinct().collect())


@pytest.fixture(scope="module")
def stored(spark, bars, tmp_path_factory):
    return clustered(spark, tmp_path_factory.mktemp("clustered"), bars)


def test_z_order_interleaves_low_bits_and_preserves_high_bits(spark):
    z_value = z_order.z_order(lit(0b1_101), lit(0b011), bits=3)
    assert spark.range(1).select(z_value).first()[0] == 0b1_10_01_11


def test_block_index_matches_parquet_footers(stored):
    footer_stats = []
    for file in Path(*stored.table.folders()).glob("*.parquet"):
        metadata = pq.read_metadata(file)
        for group_index in range(metadata.num_row_groups):
            row_group = metadata.row_group(group_index)
            ticker_stats, date_stats = (row_group.column(i).statistics for i in (0, 1))
            ranges = ticker_stats.min, ticker_stats.max, date_stats.min, date_stats.max
            footer_stats.append(
                (f"{file.name}#{group_index}", file.name, row_group.num_rows, *ranges)
            )
    assert sorted(map(tuple, stored.blocks().collect())) == sorted(footer_stats)


def test_month_ticker_and_universe_filters_skip_most_rows(spark, bars, tickers, stored):
    ticker_filter = col("ticker") == tickers[500]
    month_filter = col("date").between(*MAY)
    universe_tickers = [*tickers[:70], *tickers[-70:]]
    assert len(universe_tickers) > z_order.MAX_RANGES
    universe = create_df(
        spark,
        [{"ticker": ticker} for ticker in [*universe_tickers, *universe_tickers, None]],
    )
    for df, predicate, max_scan_fraction in (
        (stored.read(None, *MAY), month_filter, 0.33),
        (stored.read([tickers[500]]), ticker_filter, 0.2),
        (stored.read([tickers[500]], *MAY), ticker_filter & month_filter, 0.05),
        (stored.read(universe), col("ticker").isin(universe_tickers), 0.33),
    ):
        assert count_scanned_rows(df, "/bars/") < max_scan_fraction * bars.count()
        assert_same_rows(df, bars.where(predicate))
    assert (
        stored.read([]).inputFiles()
        == stored.read(None, date(2030, 1, 1)).inputFiles()
        == []
    )


def test_page_skipping_scans_under_ten_percent_for_scattered_tickers(
    spark, bars, tickers, stored
):
    for offset in (0, 50):
        selected_tickers = tickers[offset::100][:10]
        df = stored.read(
            create_df(spark, [{"ticker": ticker} for ticker in selected_tickers])
        )
        assert count_scanned_rows(df, "/bars/") < bars.count() / 10
        assert_same_rows(df, bars.where(col("ticker").isin(selected_tickers)))


def test_ticker_biased_layout_scans_under_ten_percent_for_scattered_tickers(
    spark, bars, tickers, tmp_path
):
    table = clustered(spark, tmp_path, bars, BlockLayout(min_blocks=230, ticker_bias=7))
    df = table.read(
        create_df(spark, [{"ticker": ticker} for ticker in tickers[50::100]])
    )
    assert count_scanned_rows(df, "/bars/") < bars.count() / 10
    assert_same_rows(df, bars.where(col("ticker").isin(tickers[50::100])))


@pytest.mark.parametrize("sample", ["sf0.001", "sf0.01"])
def test_reclustering_fact_table_preserves_values_and_limits_scan_overhead(
    spark, data_root, tmp_path, sample
):
    data_dir = str(data_root / sample)
    pdf = recluster_fact_table(spark, data_dir, str(tmp_path)).toPandas()
    pdf["month"] = pdf["date"].map(lambda day: day.replace(day=1))
    assert pdf["block_id"].nunique() <= 256
    for key in ("ticker", "month"):
        blocks = pdf.groupby("block_id")[key].agg(["min", "max", "size"])
        weighted_excess_rows = sum(
            count
            * (
                blocks["size"][
                    (blocks["min"] <= value) & (value <= blocks["max"])
                ].sum()
                - count
            )
            for value, count in pdf[key].value_counts().items()
        )
        assert weighted_excess_rows / len(pdf) < len(pdf) / 3

    warehouse = Warehouse(spark, str(tmp_path))
    fact_df = warehouse.read(FACT).drop("loaded_at")
    staged_df = stage(read_dataset(spark, data_dir, "daily_bars"), HISTORY_RUN)
    assert_same_rows(fact_df, staged_df.select(*fact_df.columns))
    assert FACT not in warehouse.pending(HISTORY_RUN)


@pytest.mark.parametrize(
    ("failing", "is_indexed"), [("bars", True), ("bars_blocks", False)]
)
def test_reads_remain_correct_after_failed_recluster(
    spark, tmp_path, failing, is_indexed
):
    bars = create_df(spark, history("A", range(1, 30)) + history("B", range(1, 30)))
    table = clustered(spark, tmp_path, bars)
    with inject_commit_failure(f"/{failing}/"):
        table.recluster(BlockLayout(min_blocks=4))
    assert (table.is_clustered(), table.table.label()) == (is_indexed, "first")
    assert_same_rows(table.read(["B"]), bars.where("ticker = 'B'"))
