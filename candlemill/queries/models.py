"""Model training and prediction queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from candlemill.models.clustering import segment_tickers
from candlemill.models.forecasts import forecast_direction, forecast_volatility
from candlemill.models.regimes import label_regimes
from candlemill.models.sectors import suggest_sectors
from candlemill.models.walk_forward import walk_forward
from candlemill.queries.defaults import MODEL_CUTOFF
from candlemill.sources.datasets import read_dataset, read_datasets
from candlemill.sources.scratch import generate_scratch_path


def direction_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = MODEL_CUTOFF,
) -> DataFrame:
    """Train, save and evaluate a classifier that predicts whether the next close is higher."""
    bars = read_dataset(spark, data_dir, "daily_bars")
    return forecast_direction(
        bars, cutoff, output or generate_scratch_path(spark, "direction_model")
    )


def volatility_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = MODEL_CUTOFF,
) -> DataFrame:
    """Train, save and evaluate a model that forecasts volatility over the next 20 bars."""
    bars = read_dataset(spark, data_dir, "daily_bars")
    return forecast_volatility(
        bars, cutoff, output or generate_scratch_path(spark, "volatility_forecast")
    )


def ticker_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five segments by volatility, liquidity and win rate."""
    return segment_tickers(read_dataset(spark, data_dir, "daily_bars"))


def infer_missing_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a sector for each ticker that is missing one."""
    return suggest_sectors(
        *read_datasets(spark, data_dir, "daily_bars", "ticker_sectors")
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each trading day as calm or turbulent, with the turbulent regime's probability."""
    return label_regimes(read_dataset(spark, data_dir, "daily_bars"))


def walk_forward_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a monthly retrained model's top-ranked tickers out of sample, net of costs."""
    return walk_forward(
        *read_datasets(spark, data_dir, "daily_bars", "corporate_actions")
    )
