"""Per-ticker views of the daily history: gaps, stale prices, resampled bars and beta."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_samp,
    explode,
    lit,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from candlemill.functions.bars import dollar_volume, typical_price
from candlemill.functions.dates import explode_periods, is_weekday, weekdays_between
from candlemill.functions.numeric import change
from candlemill.operators.indicators import add_returns, get_bars_with_returns
from candlemill.operators.joins import join_by_date
from candlemill.operators.long_series import SplitSeries, collapse_runs
from candlemill.operators.rolling import RollingStats, add_rolling
from candlemill.operators.series import CALENDAR, DAILY, Series
from candlemill.schemas import BAR_KEY, PRICE_COLUMNS


def find_gaps(bars: DataFrame) -> DataFrame:
    """Find ranges of missing market days between consecutive bars of each ticker.

    A market day is a weekday on which any ticker has a bar, so holidays do not count as gaps.
    """
    weekday_bars = bars.filter(is_weekday("date"))
    day = struct(
        CALENDAR.position().cast("long").alias("number"),
        CALENDAR.previous("date").alias("previous"),
        CALENDAR.following("date").alias("next"),
    )
    market_days = (
        weekday_bars.select("date").distinct().select("date", day.alias("day"))
    )
    candidate_gaps = weekday_bars.withColumns(
        {"date_before": DAILY.previous("date"), "close_before": DAILY.previous("close")}
    ).filter(weekdays_between("date_before", "date") > 1)
    days_before = market_days.toDF("date_before", "day_before")
    joined = join_by_date(
        join_by_date(candidate_gaps, market_days), days_before, "date_before"
    )
    return joined.select(
        "ticker",
        col("day_before.next").alias("gap_start"),
        col("day.previous").alias("gap_end"),
        (col("day.number") - col("day_before.number") - 1).alias("missing_days"),
        "close_before",
        col("close").alias("close_after"),
    ).filter(col("missing_days") > 0)


def fill_market_days(bars: DataFrame) -> DataFrame:
    """Forward-fill missing market days between each ticker's first and last weekday bar.

    Filled rows carry the last close and zero volume. Each bar is exploded into the rows up to the
    next bar, which avoids cross joining tickers with the calendar.
    """
    weekday_bars = bars.filter(is_weekday("date"))
    market_days = (
        weekday_bars.select("date").distinct().withColumn("day", CALENDAR.position())
    )
    days_to_next = coalesce(DAILY.following("day") - col("day"), lit(1))
    exploded = (
        add_returns(join_by_date(weekday_bars, market_days))
        .withColumn("days", days_to_next)
        .withColumn("stale_days", explode(sequence(lit(0), col("days") - 1)))
        .withColumn("day", col("day") + col("stale_days"))
        .withColumnRenamed("date", "price_date")
    )
    is_filled = col("stale_days") > 0

    def fill_column(name: str, fill_value: Column | int) -> Column:
        return when(is_filled, fill_value).otherwise(col(name)).alias(name)

    return join_by_date(exploded, market_days, "day").select(
        *BAR_KEY,
        *(fill_column(name, col("close")) for name in PRICE_COLUMNS),
        fill_column("volume", 0),
        is_filled.alias("is_filled"),
        "price_date",
        "stale_days",
        fill_column("daily_return", 0),
    )


def find_stale_closes(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` equal closes, indicating a trading halt or stale feed."""
    runs = collapse_runs(
        bars.select("ticker", "date", "close"), SplitSeries(DAILY), ["close"]
    )
    return runs.filter(col("run_length") >= min_bars).select(
        "ticker",
        col("date").alias("frozen_from"),
        col("next_run.date").alias("moved_on"),
        col("run_length").alias("bar_count"),
        "close",
    )


def resample(bars: DataFrame, grains: Sequence[str] = ("week", "month")) -> DataFrame:
    """Roll daily bars up to each grain, adding the VWAP and the period return."""
    periods = Series(("ticker", "grain"), ("period_start",))
    # Repartition before exploding by grain so the aggregation and the window share one shuffle.
    return (
        bars.repartition("ticker")
        .select("*", explode_periods("date", grains))
        .groupBy(*periods.keys, *periods.order)
        .agg(
            min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date").alias("close"),
            F.sum("volume").alias("volume"),
            count("*").alias("bar_count"),
            try_divide(F.sum(typical_price() * col("volume")), F.sum("volume")).alias(
                "vwap"
            ),
        )
        .withColumn("period_return", change("close", periods.previous("close")))
    )


def monthly_liquidity(bars: DataFrame) -> DataFrame:
    """Compute liquidity metrics per ticker and month from the bars that have a return.

    ``price_impact`` is Amihud illiquidity: the mean absolute return per million traded.
    ``implied_spread`` is Roll's bid-ask spread estimate, based on the autocovariance of returns. It
    is 0 if the autocovariance is non-negative, and null with fewer than two pairs of returns.
    """
    daily_return = col("daily_return")
    neg_autocov = -covar_samp(daily_return, "return_before")
    return (
        get_bars_with_returns(bars)
        .withColumn("return_before", DAILY.previous(daily_return))
        .groupBy("ticker", trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("return_count"),
            avg(dollar_volume()).alias("avg_dollar_volume"),
            (count_if(daily_return == 0) / count("*")).alias("unchanged_share"),
            avg(1e6 * F.abs(daily_return) / dollar_volume()).alias("price_impact"),
            when(neg_autocov <= 0, 0.0)
            .otherwise(2 * sqrt(neg_autocov))
            .alias("implied_spread"),
        )
    )


def benchmark_exposure(bars: DataFrame, benchmark: str, length: int = 60) -> DataFrame:
    """Compute rolling beta, daily alpha and correlation against a benchmark.

    The window covers the last ``length`` days on which both ticker and benchmark have a return.
    """
    is_benchmark = col("ticker") == benchmark
    market_returns = get_bars_with_returns(bars.filter(is_benchmark)).select(
        "date", col("daily_return").alias("market_return")
    )
    joined = join_by_date(
        get_bars_with_returns(bars.filter(~is_benchmark)), market_returns
    )

    def fit_regression(stats: RollingStats) -> dict[str, Column]:
        covariance = stats.covariance("daily_return", "market_return", length)
        market_variance = stats.covariance("market_return", "market_return", length)
        stddev_product = stats.deviation("daily_return", length) * sqrt(market_variance)
        beta = try_divide(covariance, market_variance)
        explained_return = beta * stats.mean("market_return", length)
        return {
            "beta": beta,
            "alpha": stats.mean("daily_return", length) - explained_return,
            "correlation": try_divide(covariance, stddev_product),
        }

    return (
        add_rolling(joined.withColumn("shared_days", DAILY.position()), fit_regression)
        .filter(col("shared_days") >= length)
        .select("ticker", "date", "beta", "alpha", "correlation")
    )
