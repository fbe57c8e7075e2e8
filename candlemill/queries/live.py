"""Intraday feed queries and streaming jobs replayed over the stored datasets.

Each ``stream_`` query replays its dataset in several batches, restarts the job from persisted state
for each batch, and returns the job's stored result.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators.intraday import (
    count_band_breaches,
    compute_running_daily_stats,
    compute_realized_risk,
    compute_slice_macd,
)
from candlemill.operators.monitoring import slice_delays
from candlemill.queries.defaults import INDEX_FUND
from candlemill.schemas import BAR_KEY
from candlemill.sources.datasets import read_dataset, read_datasets
from candlemill.sources.scratch import generate_scratch_path
from candlemill.streaming.alerts import AnomalyAlerts
from candlemill.streaming.candles import ClosedCandles
from candlemill.streaming.deliveries import (
    BarIngest,
    ExtractDeadlineMonitor,
    QualityMonitor,
    SignalRefresh,
)
from candlemill.streaming.indicators import LiveIndicators
from candlemill.streaming.replay import ReplaySource, replay
from candlemill.streaming.reversals import TrendReversals
from candlemill.streaming.rollups import FeedSessions, LiveDailyBars, SectorTurnover
from candlemill.streaming.staleness import StaleAlerts


def _load_recording(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] = ("*",),
    arrival: str = "ingested_at",
) -> ReplaySource:
    return ReplaySource(read_dataset(spark, data_dir, name).select(*columns), arrival)


def intraday_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EMAs and MACD for each intraday slice."""
    return compute_slice_macd(read_dataset(spark, data_dir, "intraday_bars"))


def intraday_running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running daily volume, VWAP and drawdown for each intraday slice."""
    return compute_running_daily_stats(read_dataset(spark, data_dir, "intraday_bars"))


def intraday_band_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count intraday breaches of the last completed daily bar's Bollinger bands."""
    return count_band_breaches(
        *read_datasets(spark, data_dir, "intraday_bars", "daily_bars")
    )


def intraday_realized_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility and index fund beta per ticker from 5-minute returns."""
    return compute_realized_risk(
        read_dataset(spark, data_dir, "intraday_bars"), INDEX_FUND
    )


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count slices per feed and day that arrived in time for alerts, daily bars, or neither."""
    return slice_delays(read_dataset(spark, data_dir, "intraday_bars"))


def stream_ingest_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast, enrich and ingest each valid delivery exactly once, and quarantine invalid ones."""
    output_path = output or generate_scratch_path(spark, "bar_ingest")
    job_factory = partial(
        BarIngest, spark, output_path, read_dataset(spark, data_dir, "ticker_sectors")
    )
    return replay(job_factory, _load_recording(spark, data_dir, "raw_bars")).result()


def stream_signal_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh each ticker's trend signal as late bars and corrections arrive."""
    job_factory = partial(
        SignalRefresh, spark, output or generate_scratch_path(spark, "signal_refresh")
    )
    return replay(job_factory, _load_recording(spark, data_dir, "raw_bars")).result()


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count data quality violations per feed and hour as deliveries arrive."""
    job_factory = partial(
        QualityMonitor, spark, output or generate_scratch_path(spark, "quality_monitor")
    )
    deliveries = _load_recording(
        spark, data_dir, "raw_bars", QualityMonitor.READS.names
    )
    return replay(job_factory, deliveries).result()


def stream_extract_deadlines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join extract runs to their deliveries and flag late or missing extracts."""
    job_factory = partial(
        ExtractDeadlineMonitor,
        spark,
        output or generate_scratch_path(spark, "extract_deadlines"),
    )
    runs = _load_recording(spark, data_dir, "extract_runs", arrival="started_at")
    deliveries = _load_recording(
        spark, data_dir, "raw_bars", ExtractDeadlineMonitor.READS.names
    )
    return replay(job_factory, runs, deliveries).result()


def stream_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append return, moving average, MACD and RSI for each daily bar as it arrives."""
    job_factory = partial(
        LiveIndicators, spark, output or generate_scratch_path(spark, "live_indicators")
    )
    closes = _load_recording(
        spark, data_dir, "daily_bars", [*BAR_KEY, "close"], arrival="date"
    )
    return replay(job_factory, closes).result()


def stream_daily_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate intraday slices into daily bars."""
    job_factory = partial(
        LiveDailyBars, spark, output or generate_scratch_path(spark, "live_daily_bars")
    )
    return replay(
        job_factory, _load_recording(spark, data_dir, "intraday_bars")
    ).result()


def stream_anomaly_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for each intraday slice with an anomalous return or volume."""
    job_factory = partial(
        AnomalyAlerts, spark, output or generate_scratch_path(spark, "anomaly_alerts")
    )
    slices = _load_recording(
        spark, data_dir, "intraday_bars", AnomalyAlerts.READS.names
    )
    job = replay(job_factory, slices)
    job.flush()
    return job.result()


def stream_sector_turnover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate intraday turnover per sector over 30-minute sliding windows."""
    output_path = output or generate_scratch_path(spark, "sector_turnover")
    job_factory = partial(
        SectorTurnover,
        spark,
        output_path,
        read_dataset(spark, data_dir, "ticker_sectors"),
    )
    slices = _load_recording(
        spark, data_dir, "intraday_bars", SectorTurnover.READS.names
    )
    return replay(job_factory, slices).result()


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each ticker's intraday feed so that halts appear as gaps between sessions."""
    job_factory = partial(
        FeedSessions, spark, output or generate_scratch_path(spark, "feed_sessions")
    )
    slices = _load_recording(spark, data_dir, "intraday_bars", FeedSessions.READS.names)
    return replay(job_factory, slices).result()


def stream_closed_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each 30-minute candle once it is final, and quarantine slices that arrive too late."""
    job_factory = partial(
        ClosedCandles, spark, output or generate_scratch_path(spark, "closed_candles")
    )
    job = replay(job_factory, _load_recording(spark, data_dir, "intraday_bars"))
    job.flush()
    return job.result()


def stream_trend_reversals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append trailing-stop reversals: days when the close retraces 10% from the trend's extreme."""
    job_factory = partial(
        TrendReversals, spark, output or generate_scratch_path(spark, "trend_reversals")
    )
    closes = _load_recording(
        spark, data_dir, "daily_bars", [*BAR_KEY, "close"], arrival="date"
    )
    return replay(job_factory, closes).result()


def stream_stale_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert when a ticker's latest bar is over a week old, and record its recovery."""
    job_factory = partial(
        StaleAlerts, spark, output or generate_scratch_path(spark, "stale_alerts")
    )
    return replay(
        job_factory,
        _load_recording(spark, data_dir, "raw_bars", StaleAlerts.READS.names),
    ).result()
