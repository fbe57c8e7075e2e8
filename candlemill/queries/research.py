"""Backtests and studies that evaluate the predictive power of signals and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from candlemill.operators import backtests
from candlemill.operators.estimates import bootstrap_sharpe_intervals
from candlemill.plans.holding_periods import DEFAULT_STOP, HoldingPeriods
from candlemill.sources.datasets import read_dataset
from candlemill.sources.scratch import materialized, generate_scratch_path


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the overall signal for each ticker against a buy-and-hold benchmark."""
    return backtests.backtest_signal(read_dataset(spark, data_dir, "daily_bars"))


def rsi_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize 1-, 5- and 20-bar forward returns by RSI signal."""
    return backtests.returns_after_rsi(read_dataset(spark, data_dir, "daily_bars"))


def sma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a ticker's 20-bar SMA crosses its 50-bar SMA."""
    return backtests.find_crossovers(read_dataset(spark, data_dir, "daily_bars"))


def trailing_stop_exits(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fall: float = DEFAULT_STOP,
) -> DataFrame:
    """Open a position at every upward crossover and find its trailing-stop exit date."""
    bars = read_dataset(spark, data_dir, "daily_bars")
    holding_periods = HoldingPeriods(
        spark, output or generate_scratch_path(spark, "trailing_stops")
    )
    holding_periods.build(bars)
    entries = backtests.find_crossovers(bars).filter(col("direction") == "up")
    date_range_cols = col("date").alias("first_date"), lit(None).cast("date").alias(
        "last_date"
    )
    with materialized(entries.select("ticker", *date_range_cols)) as positions:
        exits = holding_periods.stop_exits(positions, fall)
    return exits.drop("last_date").withColumnRenamed("first_date", "entry_date")


def crossover_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a grid of fast and slow moving-average windows across all tickers."""
    return backtests.sweep_crossovers(read_dataset(spark, data_dir, "daily_bars"))


def anomaly_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute excess returns over the market in the event window around price anomalies."""
    return backtests.study_anomalies(read_dataset(spark, data_dir, "daily_bars"))


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean next-bar return by date and 20-bar momentum quintile."""
    return backtests.rank_by_momentum(read_dataset(spark, data_dir, "daily_bars"))


def sharpe_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 90% bootstrap confidence interval for each Sharpe ratio.

    The intervals show which rankings may be due to sampling noise.
    """
    return bootstrap_sharpe_intervals(read_dataset(spark, data_dir, "daily_bars"))
