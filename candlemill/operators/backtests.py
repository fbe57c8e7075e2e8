"""Historical backtests that measure how well signals predict forward returns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    posexplode,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from candlemill.functions.numeric import change, exceeds
from candlemill.operators.indicators import (
    add_momentum,
    add_overall_signal,
    add_returns,
    anomalies,
    bollinger_bands,
    moving_average,
    moving_averages,
)
from candlemill.operators.joins import join_by_date
from candlemill.operators.long_series import split_long_series
from candlemill.operators.medians import aggregate_with_median
from candlemill.operators.rolling import add_rolling
from candlemill.operators.series import DAILY, Series
from candlemill.sources.scratch import materialize


def _compound_growth(is_held: Column) -> Column:
    """Return an aggregate expression for the growth factor compounded over the held bars."""
    return F.product(
        when(is_held, try_divide("close", "previous_close")).otherwise(1.0)
    )


def backtest_signal(bars: DataFrame) -> DataFrame:
    """Compare holding for one bar after each bullish signal with buy-and-hold, per ticker."""
    signals = add_overall_signal(
        add_rolling(add_momentum(add_returns(bars)), bollinger_bands)
    )
    is_bullish = col("overall_signal") == "bullish"
    is_held = col("is_held")
    positions = signals.withColumns(
        {
            "is_held": lag(is_bullish, 1, False).over(DAILY.ordered),
            "was_held": lag(is_bullish, 2, False).over(DAILY.ordered),
        }
    )
    first_close = min_by("previous_close", "date")
    last_close = max_by("close", "date")
    return (
        positions.filter(col("bar_no") > 1)
        .groupBy("ticker")
        .agg(
            count_if(is_held).alias("held_days"),
            count_if(is_held & ~col("was_held")).alias("entries"),
            count_if(is_held & (col("daily_return") > 0)).alias("winning_days"),
            _compound_growth(is_held).alias("strategy_growth"),
            try_divide(last_close, first_close).alias("hold_growth"),
        )
    )


def returns_after_rsi(
    bars: DataFrame, horizons: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Summarise forward returns by RSI signal and horizon, pooled across all tickers."""
    forward_returns = {
        str(horizon): change(DAILY.following("close", horizon), "close")
        for horizon in horizons
    }
    labelled = add_momentum(add_returns(bars.withColumns(forward_returns))).select(
        "rsi_signal", *forward_returns
    )
    outcomes = (
        materialize(labelled)
        .unpivot("rsi_signal", list(forward_returns), "horizon", "outcome")
        .dropna()
        .withColumn("horizon", col("horizon").cast("int"))
    )
    keys = ["rsi_signal", "horizon"]
    summary = aggregate_with_median(
        outcomes,
        keys,
        "outcome",
        count("*").alias("sample_count"),
        avg("outcome").alias("mean_return"),
        (count_if(col("outcome") > 0) / count("*")).alias("win_share"),
    )
    return summary.select(
        *keys,
        "sample_count",
        "mean_return",
        col("median").alias("median_return"),
        "win_share",
    )


def find_crossovers(bars: DataFrame) -> DataFrame:
    """Find the bars where the 20-bar SMA crosses the 50-bar SMA, skipping ties."""
    fast, slow = col("sma_20"), col("sma_50")
    direction = when(exceeds(fast, slow), "up").when(exceeds(slow, fast), "down")
    return (
        add_rolling(add_returns(bars), moving_averages)
        .withColumn("direction", direction)
        .dropna(subset="direction")
        .withColumn("crosses", col("direction") != DAILY.previous("direction"))
        .filter("crosses")
        .select(
            "ticker",
            "date",
            "direction",
            "close",
            "sma_20",
            "sma_50",
            (col("bar_no") - DAILY.previous("bar_no"))
            .cast("long")
            .alias("bars_since_previous"),
        )
    )


def sweep_crossovers(
    bars: DataFrame,
    fast_lengths: Sequence[int] = (5, 10, 20),
    slow_lengths: Sequence[int] = (30, 50, 100),
) -> DataFrame:
    """Backtest holding while the fast SMA is above the slow SMA, for each pair of window lengths.

    All pairs start after the longest SMA's warm-up, so they are compared over the same bars. The
    parameter grid is computed in columns and only exploded into rows after aggregating by ticker.
    """
    lengths = sorted({*fast_lengths, *slow_lengths})
    # Each bar's signal sets the position from its own close to the next close.
    numbered = bars.withColumns(
        {"bar_no": DAILY.position(), "next_close": DAILY.following("close")}
    )
    with_smas = add_rolling(
        numbered, *(partial(moving_average, length=length) for length in lengths)
    )
    periods = (
        with_smas.filter(col("bar_no") >= lengths[-1])
        .dropna(subset="next_close")
        .withColumns({"previous_close": col("close"), "close": col("next_close")})
    )

    def evaluate_pair(fast: int, slow: int) -> Column:
        is_held = exceeds(col(f"sma_{fast}"), col(f"sma_{slow}"))
        return struct(
            lit(fast).alias("fast_bars"),
            lit(slow).alias("slow_bars"),
            count_if(is_held).alias("held_days"),
            _compound_growth(is_held).alias("growth"),
        )

    grid = array(
        *(evaluate_pair(*pair) for pair in product(fast_lengths, slow_lengths))
    )
    outcomes = materialize(
        periods.groupBy("ticker").agg(grid.alias("grid")).select(inline("grid"))
    )
    keys = ["fast_bars", "slow_bars"]
    summary = aggregate_with_median(
        outcomes,
        keys,
        "growth",
        count("*").alias("ticker_count"),
        F.sum("held_days").alias("held_days"),
        avg("growth").alias("mean_growth"),
        F.min("growth").alias("worst_growth"),
    )
    return summary.withColumnRenamed("median", "median_growth").select(
        *keys,
        "ticker_count",
        "held_days",
        "mean_growth",
        "median_growth",
        "worst_growth",
    )


def study_anomalies(
    bars: DataFrame, bars_before: int = 5, bars_after: int = 10
) -> DataFrame:
    """Summarise returns in excess of the market mean by anomaly direction and bar offset."""
    returns = add_returns(bars)
    market = returns.groupBy("date").agg(avg("daily_return").alias("market_return"))
    scored = join_by_date(add_rolling(returns, anomalies), market).withColumn(
        "excess", col("daily_return") - col("market_return")
    )
    event_returns = (
        DAILY.following("excess", offset)
        for offset in range(-bars_before, bars_after + 1)
    )
    return (
        scored.withColumn("nearby", array(*event_returns))
        .filter(col("is_price_anomaly") == 1)
        .select("return_zscore", posexplode("nearby").alias("position", "excess"))
        .dropna(subset="excess")
        .groupBy(
            when(col("return_zscore") > 0, "up").otherwise("down").alias("direction"),
            (col("position") - bars_before).alias("bar_offset"),
        )
        .agg(
            count("*").alias("event_count"),
            avg("excess").alias("mean_excess"),
            stddev_samp("excess").alias("excess_std"),
        )
    )


def rank_by_momentum(bars: DataFrame, length: int = 20) -> DataFrame:
    """Return the ``length``-bar momentum range and mean next return per date and quintile."""
    scores = materialize(
        bars.select(
            "date",
            "ticker",
            change("close", DAILY.previous("close", length)).alias("momentum"),
            change(DAILY.following("close"), "close").alias("next_return"),
        ).dropna(subset="momentum")
    )
    # Split the per-date window partitions: each contains every ticker, so it grows with the data.
    by_date = split_long_series(scores, Series(("date",), ("momentum", "ticker")))
    ranked = by_date.with_columns(
        by_date.assign(scores), rank=by_date.position(), field=by_date.length()
    )
    quintile = expr("5 * (bigint(rank) - 1) div field + 1").cast("int")
    return (
        ranked.filter(col("field") >= 5)
        .groupBy("date", quintile.alias("quintile"))
        .agg(
            count("*").alias("ticker_count"),
            F.min("momentum").alias("min_momentum"),
            F.max("momentum").alias("max_momentum"),
            avg("next_return").alias("mean_next_return"),
        )
    )
