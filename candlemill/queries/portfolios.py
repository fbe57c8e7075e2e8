"""Portfolio analytics for universes and return correlation queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlemill.functions.dates import Lookback
from candlemill.operators import universes
from candlemill.operators.return_vectors import (
    filter_active_tickers,
    build_return_vectors,
)
from candlemill.operators.risk_parity import compute_risk_parity_weights
from candlemill.operators.similarity import factor_loadings, find_near_duplicate_pairs
from candlemill.queries.defaults import DAILY_RUN
from candlemill.sources.datasets import read_dataset, read_datasets


def _load_return_vectors(
    spark: SparkSession, data_dir: str, run_time: datetime
) -> DataFrame:
    return build_return_vectors(
        read_dataset(spark, data_dir, "daily_bars"), Lookback.before(run_time)
    )


def universe_leaderboards(
    spark: SparkSession, data_dir: str, run_time: datetime = DAILY_RUN
) -> DataFrame:
    """Return each universe's top five tickers by Sharpe ratio over its own lookback window."""
    inputs = read_datasets(spark, data_dir, "universes", "daily_bars")
    return universes.build_leaderboards(*inputs, Lookback.before(run_time).run_date)


def universe_risk(
    spark: SparkSession, data_dir: str, run_time: datetime = DAILY_RUN
) -> DataFrame:
    """Compute return, volatility, VaR and expected shortfall for each equal-weight universe."""
    universes_df = read_dataset(spark, data_dir, "universes")
    return universes.portfolio_risk(
        universes_df, _load_return_vectors(spark, data_dir, run_time)
    )


def universe_correlations(
    spark: SparkSession, data_dir: str, run_time: datetime = DAILY_RUN
) -> DataFrame:
    """Compute covariance and correlation for each pair of tickers that share a universe."""
    universes_df = read_dataset(spark, data_dir, "universes")
    return universes.compute_universe_pair_statistics(
        universes_df, _load_return_vectors(spark, data_dir, run_time)
    )


def comovement_clusters(
    spark: SparkSession, data_dir: str, run_time: datetime = DAILY_RUN
) -> DataFrame:
    """Find connected components of highly correlated tickers, within and across universes."""
    universes_df = read_dataset(spark, data_dir, "universes")
    return universes.find_correlated_clusters(
        universes_df, _load_return_vectors(spark, data_dir, run_time)
    )


def risk_parity_weights(
    spark: SparkSession, data_dir: str, run_time: datetime = DAILY_RUN
) -> DataFrame:
    """Compute weights that give each ticker in a universe an equal risk contribution."""
    universes_df = read_dataset(spark, data_dir, "universes")
    return compute_risk_parity_weights(
        universes_df,
        filter_active_tickers(_load_return_vectors(spark, data_dir, run_time)),
    )


def approx_correlated_pairs(
    spark: SparkSession, data_dir: str, run_time: datetime = DAILY_RUN
) -> DataFrame:
    """Find ticker pairs across the market with near-identical returns, such as share classes."""
    return find_near_duplicate_pairs(
        filter_active_tickers(_load_return_vectors(spark, data_dir, run_time))
    )


def market_factor(
    spark: SparkSession, data_dir: str, run_time: datetime = DAILY_RUN
) -> DataFrame:
    """Compute each ticker's loading on the market's dominant common factor."""
    return factor_loadings(
        filter_active_tickers(_load_return_vectors(spark, data_dir, run_time))
    )
