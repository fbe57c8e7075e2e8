"""Sector-level and market-wide reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candlemill.operators import market
from candlemill.operators.estimates import (
    summarize_clipped_sector_returns,
    sector_return_quantiles,
)
from candlemill.operators.history import (
    benchmark_exposure,
    fill_market_days,
    monthly_liquidity,
    resample,
)
from candlemill.queries.defaults import INDEX_FUND
from candlemill.sources.datasets import read_dataset, read_datasets


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancers, decliners, the advance-decline line, and new highs and lows."""
    return market.compute_market_breadth(read_dataset(spark, data_dir, "daily_bars"))


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five gainers, losers and most traded tickers."""
    return market.top_movers(read_dataset(spark, data_dir, "daily_bars"))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily equal-weighted and turnover-weighted index levels for each sector."""
    return market.compute_sector_indices(read_dataset(spark, data_dir, "daily_bars"))


def turnover_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly turnover by each ticker's exchange and sector as of the trade date."""
    inputs = read_datasets(
        spark, data_dir, "daily_bars", "ticker_meta", "ticker_changes"
    )
    return market.monthly_turnover(*inputs)


def turnover_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover and mean return by sector, exchange and year, with all subtotals."""
    return market.turnover_subtotals(
        *read_datasets(spark, data_dir, "daily_bars", "ticker_meta")
    )


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars, with VWAP and period return."""
    return resample(read_dataset(spark, data_dir, "daily_bars"))


def filled_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per trading day in each ticker's history, forward-filling the last close."""
    return fill_market_days(read_dataset(spark, data_dir, "daily_bars"))


def liquidity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly turnover, price impact and implied spread per ticker for backtest costs."""
    return monthly_liquidity(read_dataset(spark, data_dir, "daily_bars"))


def rolling_beta(
    spark: SparkSession, data_dir: str, benchmark: str = INDEX_FUND
) -> DataFrame:
    """Compute rolling beta, alpha and correlation to the benchmark over 60 common trading days."""
    return benchmark_exposure(read_dataset(spark, data_dir, "daily_bars"), benchmark)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of each sector's daily returns."""
    return sector_return_quantiles(read_dataset(spark, data_dir, "daily_bars"))


def clipped_sector_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean return and volatility per sector after iteratively sigma-clipping outliers."""
    return summarize_clipped_sector_returns(read_dataset(spark, data_dir, "daily_bars"))
