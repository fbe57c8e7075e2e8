"""Technical indicator queries over daily bars."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import indicators
from candlemill.operators.drawdowns import add_drawdown, find_drawdown_episodes
from candlemill.operators.features import add_features, stage
from candlemill.operators.monitoring import monthly_drift
from candlemill.operators.robust_scores import add_robust_scores
from candlemill.operators.rolling import add_rolling
from candlemill.operators.summaries import count_anomalies
from candlemill.plans.holding_periods import HoldingPeriods
from candlemill.queries.defaults import HISTORY_RUN
from candlemill.schemas import BAR_KEY
from candlemill.sources.datasets import read_dataset
from candlemill.sources.scratch import generate_scratch_path
from candlemill.sources.snapshots import write_staging_copy


def _load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return indicators.add_returns(read_dataset(spark, data_dir, "daily_bars"))


def feature_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_time: datetime = HISTORY_RUN,
) -> DataFrame:
    """Return every bar with all 30 features and lineage columns, and write a staging copy."""
    # Features are ten times the size of the input bars, so recompute them instead of caching.
    staged = stage(read_dataset(spark, data_dir, "daily_bars"), run_time)
    write_staging_copy(
        staged, output or generate_scratch_path(spark, "feature_table"), run_time
    )
    return staged


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns, opening gap, range, dollar volume, typical price and the up-day flag."""
    return indicators.add_price_features(_load_returns(spark, data_dir)).select(
        *BAR_KEY,
        "daily_return",
        "log_return",
        "gap_open",
        "daily_range",
        "daily_range_pct",
        "dollar_volume",
        "typical_price",
        "is_up_day",
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10, 20 and 50-bar SMAs, rolling volatility and the above-SMA flags."""
    bars = add_rolling(
        _load_returns(spark, data_dir),
        indicators.moving_averages,
        indicators.volatility,
    )
    return bars.select(
        *BAR_KEY, "sma_10", "sma_20", "sma_50", "vol_20d", "above_sma20", "above_sma50"
    )


def range_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true range, 14-bar ATR and Parkinson volatility.

    These use highs and lows to capture intraday moves that close-to-close volatility can miss.
    """
    bars = add_rolling(_load_returns(spark, data_dir), indicators.range_measures)
    return bars.select(*BAR_KEY, "true_range", "atr_14", "parkinson_vol_14d")


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12 and 26-period EMAs, MACD and its signal label."""
    bars = indicators.add_momentum(_load_returns(spark, data_dir))
    return bars.select(*BAR_KEY, "ema_12", "ema_26", "macd", "macd_signal")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-period relative strength index and its signal label."""
    bars = indicators.add_momentum(_load_returns(spark, data_dir))
    return bars.select(*BAR_KEY, "rsi_14", "rsi_signal")


def vwap_and_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar VWAP, Bollinger bands and the close's position within the bands."""
    bars = add_rolling(
        _load_returns(spark, data_dir), indicators.vwap, indicators.bollinger_bands
    )
    return bars.select(
        *BAR_KEY,
        "vwap_20d",
        "bb_mid",
        "bb_upper",
        "bb_lower",
        "bb_width",
        "bb_pct_rank",
    )


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-bar z-scores for return and volume, and flag anomalies."""
    return add_rolling(_load_returns(spark, data_dir), indicators.anomalies).select(
        *BAR_KEY,
        "return_zscore",
        "volume_zscore",
        "is_price_anomaly",
        "is_volume_anomaly",
        "is_any_anomaly",
    )


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalous days per ticker and across all tickers."""
    return count_anomalies(anomaly_flags(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month population stability index (PSI) of each model feature."""
    return monthly_drift(add_features(read_dataset(spark, data_dir, "daily_bars")))


def drawdown_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative growth, running peak and drawdown from each ticker's second bar on."""
    bars = add_drawdown(_load_returns(spark, data_dir)).dropna(subset="previous_close")
    return bars.select(*BAR_KEY, "growth", "peak", "drawdown")


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each drawdown episode with its peak, trough, depth, duration and recovery date."""
    return find_drawdown_episodes(_load_returns(spark, data_dir))


def holding_period_drawdowns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute return and maximum drawdown per ticker and month range from stored summaries."""
    periods = HoldingPeriods(
        spark, output or generate_scratch_path(spark, "holding_periods")
    )
    periods.build(read_dataset(spark, data_dir, "daily_bars"))
    return periods.month_table()


def robust_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score returns and volumes by rolling median and MAD, and flag anomalies z-scores miss."""
    scored = add_robust_scores(_load_returns(spark, data_dir))
    return scored.select(
        *BAR_KEY, "return_score", "volume_score", "is_anomaly", "is_hidden"
    )
