"""Table maintenance queries: upserts, history tables, backfills and corporate actions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from candlemill.execution import run_concurrently
from candlemill.functions.dates import (
    DEFAULT_LOOKBACK_DAYS,
    Lookback,
    to_utc,
    timestamp_literal,
)
from candlemill.operators.corporate_actions import (
    add_adjusted_prices,
    build_company_histories,
    resolve_current_symbols,
)
from candlemill.operators.deliveries import get_delivery_upserts, get_valid_deliveries
from candlemill.operators.extract import filter_by_lookback
from candlemill.operators.indicators import add_returns
from candlemill.operators.listings import build_listing_history
from candlemill.operators.point_in_time import get_bars_as_of, replay_signals
from candlemill.operators.summaries import summarize_returns
from candlemill.plans.backfill import ReturnsBackfill
from candlemill.plans.bar_history import BarHistory
from candlemill.plans.company_lookup import CompanyLookup
from candlemill.plans.feature_store import FeatureStore
from candlemill.plans.holding_periods import HoldingPeriods
from candlemill.plans.summary_store import SummaryStore
from candlemill.plans.withdrawal import FeedWithdrawal
from candlemill.queries.defaults import (
    DAILY_RUN,
    EARLIER_HISTORY_RUN,
    FEATURE_UPDATE_FROM,
    AS_OF_TIME,
    RAW_LAYER_RUN,
    REPLAYED_RUNS,
    SECOND_LOAD_FROM,
    WITHDRAWN_FEED,
)
from candlemill.schemas import BAR_KEY, DAILY_BARS, MEASURE_COLUMNS
from candlemill.sources.datasets import read_dataset, read_datasets
from candlemill.sources.scratch import materialized, generate_scratch_path
from candlemill.sources.tables import StoredTable, store
from candlemill.sources.write_log import Partition


def upsert_daily_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the bar history, upsert new and restated deliveries, and return the merged table."""
    bars, deliveries = read_datasets(spark, data_dir, "daily_bars", "raw_bars")
    history = BarHistory(spark, output or generate_scratch_path(spark, "bar_history"))
    history.load(bars)
    history.merge(deliveries)
    return history.bars.read()


def incremental_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the feature table from the earlier bars, then update it with those ingested later."""
    bars = read_dataset(spark, data_dir, "daily_bars")
    is_new = col("ingested_at") >= timestamp_literal(FEATURE_UPDATE_FROM)
    feature_store = FeatureStore(
        spark, output or generate_scratch_path(spark, "feature_store")
    )
    feature_store.update(bars.filter(~is_new), run_no=1)
    feature_store.update(bars.filter(is_new), run_no=2)
    return feature_store.read().select(
        *BAR_KEY,
        "close",
        "daily_return",
        "sma_20",
        "ema_12",
        "ema_26",
        "computed_in_run",
    )


def incremental_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize the history, merge deliveries in two loads, and return a snapshot after each."""
    bars, deliveries = read_datasets(spark, data_dir, "daily_bars", "raw_bars")
    summary_store = SummaryStore(
        spark, output or generate_scratch_path(spark, "summary_store")
    )
    summary_store.load(bars)

    def merge_and_snapshot(load_no: int, batch_df: DataFrame) -> DataFrame:
        summary_store.merge(batch_df)
        return summary_store.read().select(lit(load_no).alias("load_no"), "*")

    is_first_load = col("ingested_at") < timestamp_literal(SECOND_LOAD_FROM)
    return merge_and_snapshot(1, deliveries.filter(is_first_load)).unionByName(
        merge_and_snapshot(2, deliveries.filter(~is_first_load))
    )


def rolling_lookback_summaries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: Sequence[datetime] = (EARLIER_HISTORY_RUN, DAILY_RUN),
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Summarize the first lookback window, then add new days and retract expired ones per run."""
    bars = read_dataset(spark, data_dir, "daily_bars")
    lookbacks = [
        Lookback.before(run_time, lookback_days) for run_time in sorted(run_times)
    ]
    summary_store = SummaryStore(
        spark, output or generate_scratch_path(spark, "rolling_summaries")
    )
    summary_store.load(filter_by_lookback(bars, lookbacks[0]))
    for prev_lookback, lookback in pairwise(lookbacks):
        summary_store.roll(bars.filter(col("date") >= prev_lookback.run_date), lookback)
    return summary_store.read()


def trailing_returns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = RAW_LAYER_RUN,
) -> DataFrame:
    """Apply deliveries to the stored period summaries and compute trailing returns per ticker."""
    bars, deliveries = read_datasets(spark, data_dir, "daily_bars", "raw_bars")
    periods = HoldingPeriods(
        spark, output or generate_scratch_path(spark, "trailing_returns")
    )
    periods.build(bars)
    periods.update(get_delivery_upserts(get_valid_deliveries(deliveries), bars))
    return periods.trailing_table(to_utc(run_time).date())


def withdraw_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = WITHDRAWN_FEED,
) -> DataFrame:
    """Write the merged history and features, purge a feed, and return the action taken per bar."""
    bars, deliveries = read_datasets(spark, data_dir, "daily_bars", "raw_bars")
    job = FeedWithdrawal(spark, output or generate_scratch_path(spark, "withdrawal"))
    with materialized(
        get_bars_as_of(bars, deliveries).select(*DAILY_BARS.names)
    ) as merged_bars:
        job.features.update(merged_bars, run_no=1)
    job.withdraw(source, bars, deliveries, run_no=2)
    return job.outcome(source).select(
        *BAR_KEY,
        "action",
        "close",
        "volume",
        "source",
        "ingested_at",
        "daily_return",
        "sma_20",
    )


def withdrawal_summaries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    source: str = WITHDRAWN_FEED,
) -> DataFrame:
    """Snapshot the stored return and sector summaries before and after a feed is withdrawn."""
    bars, deliveries = read_datasets(spark, data_dir, "daily_bars", "raw_bars")
    output_path = output or generate_scratch_path(spark, "withdrawal_summaries")
    summary_store = SummaryStore(spark, f"{output_path}/summaries")
    job = FeedWithdrawal(spark, output_path, summary_store)
    with materialized(
        get_bars_as_of(bars, deliveries).select(*DAILY_BARS.names)
    ) as merged_bars:
        load_tasks = partial(job.features.update, merged_bars, run_no=1), partial(
            summary_store.load, merged_bars
        )
        run_concurrently(spark, *load_tasks)
    summaries_before = summary_store.read().select(
        lit(False).alias("is_withdrawn"), "*"
    )
    job.withdraw(source, bars, deliveries, run_no=2)
    return summaries_before.unionByName(
        summary_store.read().withColumn("is_withdrawn", lit(True))
    )


def dim_tickers_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the company lookup table and merge its change log in two batches."""
    companies, changes = read_datasets(spark, data_dir, "ticker_meta", "ticker_changes")
    median_change_id = changes.select(percentile_approx("change_id", 0.5, 100)).first()[
        0
    ]
    lookup = CompanyLookup(
        spark, output or generate_scratch_path(spark, "company_lookup")
    )
    lookup.load(companies)
    lookup.merge(changes.filter(col("change_id") <= median_change_id))
    lookup.merge(changes.filter(col("change_id") > median_change_id))
    return lookup.read()


def dim_tickers_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each ticker's name, sector and exchange."""
    versions = build_listing_history(
        *read_datasets(spark, data_dir, "ticker_meta", "ticker_changes")
    )
    return store(
        versions, output or generate_scratch_path(spark, "dim_tickers_history")
    )


def returns_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the returns table as if the daily job had run on the first of each month."""
    backfill = ReturnsBackfill(
        spark, output or generate_scratch_path(spark, "returns_backfill")
    )
    backfill.run_all(read_dataset(spark, data_dir, "daily_bars"))
    return backfill.table.read()


def bars_as_known(
    spark: SparkSession, data_dir: str, run_time: datetime = AS_OF_TIME
) -> DataFrame:
    """Return the bar table as of ``run_time``, excluding later restatements."""
    return get_bars_as_of(
        *read_datasets(spark, data_dir, "daily_bars", "raw_bars"), run_time
    )


def point_in_time_signals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_times: Sequence[datetime] = REPLAYED_RUNS,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Write point-in-time signals partitioned by run date, flagging those revised by later bars."""
    inputs = read_datasets(spark, data_dir, "daily_bars", "raw_bars")
    signals = replay_signals(*inputs, run_times, lookback_days)
    output_path = output or generate_scratch_path(spark, "point_in_time_signals")
    table = StoredTable(spark, output_path, signals.schema, col("run_date"))
    partitions = [Partition(to_utc(run_time).date()) for run_time in run_times]
    table.replace_partitions(signals, partitions)
    return table.read(partitions)


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust prices and volume for splits and dividends."""
    bars = add_adjusted_prices(
        *read_datasets(spark, data_dir, "daily_bars", "corporate_actions")
    )
    return bars.select(
        *BAR_KEY, "price_factor", *(f"adj_{name}" for name in MEASURE_COLUMNS)
    )


def symbol_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each renamed ticker to its current symbol and flag rename cycles."""
    return resolve_current_symbols(read_dataset(spark, data_dir, "corporate_actions"))


def shareholder_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shareholder return and risk across renames, adjusted for splits and dividends."""
    bars = build_company_histories(
        *read_datasets(spark, data_dir, "daily_bars", "corporate_actions")
    )
    return summarize_returns(add_returns(bars), conventional=True).select(
        "ticker", "bar_count", "total_return_pct", "sharpe_ratio", "max_drawdown_pct"
    )
