"""Warehouse summary tables and the reports derived from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    max_by,
    nullif,
    row_number,
    struct,
    trunc,
    try_divide,
    when,
)

from candlemill.functions.bars import dollar_volume
from candlemill.functions.numeric import (
    annualize,
    deviation,
    percent,
    round_half_even,
    sharpe_ratio,
)
from candlemill.operators.drawdowns import add_drawdown
from candlemill.operators.indicators import add_overall_signal, add_returns
from candlemill.operators.series import DAILY, Series
from candlemill.schemas import FEATURES

# Signal table placeholders for a null RSI label and for a missing RSI label column.
NO_RSI_LABEL, NO_RSI_COLUMN = "nan", "unknown"
# Placeholder for a rolled-up grouping column in a total row.
ALL = "*"


def summarize_returns(
    bars: DataFrame, series: Series = DAILY, conventional: bool = False
) -> DataFrame:
    """Aggregate return and risk metrics per series from bars that have ``daily_return``.

    The first bar has no return, so it is excluded from the average dollar volume and, unless
    ``conventional`` is set, from the drawdown peak. Unchanged closes count against the win rate.
    """
    daily_return = col("daily_return")
    mean = avg(daily_return)
    stddev = deviation(daily_return)
    up_days = count_if(daily_return > 0)
    avg_dollar_volume = avg(when(daily_return.isNotNull(), dollar_volume()))
    return (
        add_drawdown(bars, series, conventional)
        .groupBy(*series.keys)
        .agg(
            round_half_even(mean, 6).alias("avg_daily_return"),
            round_half_even(stddev, 6).alias("return_std"),
            round_half_even(sharpe_ratio(mean, stddev), 4).alias("sharpe_ratio"),
            percent(max_by("growth", "date") - 1).alias("total_return_pct"),
            percent(F.min("drawdown")).alias("max_drawdown_pct"),
            percent(annualize(stddev)).alias("annualized_vol"),
            up_days.alias("up_days"),
            count_if(daily_return < 0).alias("down_days"),
            percent(try_divide(up_days, count(daily_return)), 2).alias("win_rate"),
            round_half_even(avg_dollar_volume, 0).alias("avg_dollar_volume"),
            count("*").alias("bar_count"),
        )
    )


def summarize_periods(
    bars: DataFrame, unit: str, conventional: bool = False
) -> DataFrame:
    """Apply :func:`summarize_returns` independently to each ticker and calendar ``period``.

    ``unit`` is week, month, quarter or year. Bars that are bucketed by ticker are not shuffled.
    """
    if unit not in ("week", "month", "quarter", "year"):
        raise ValueError(f"Not a calendar unit: {unit}")
    series = Series(("ticker", "period"), ("date",))
    with_period = bars.select(
        "ticker", "date", "close", "volume", trunc("date", unit).alias("period")
    )
    return summarize_returns(add_returns(with_period, series), series, conventional)


def summarize_sectors(bars: DataFrame) -> DataFrame:
    """Aggregate ticker count, mean return, mean volatility and total dollar volume per sector.

    Means are in percent and computed over all bars, so tickers with longer histories weigh more.
    """
    return (
        bars.dropna(subset="sector")
        .groupBy("sector")
        .agg(
            count_distinct("ticker").alias("ticker_count"),
            percent(avg("daily_return")).alias("avg_return"),
            percent(avg("vol_20d")).alias("avg_volatility"),
            round_half_even(F.sum(dollar_volume()), 0).alias("total_dollar_volume"),
        )
    )


def summarize_signals(bars: DataFrame, conventional: bool = False) -> DataFrame:
    """Return each ticker's latest indicators and signals, with its count of anomalous bars.

    An indicator of exactly 0 is stored as null unless ``conventional`` is set. Indicators missing
    from the input are also null.
    """
    missing_cols = {
        name: lit(NO_RSI_COLUMN if name == "rsi_signal" else None).cast(
            FEATURES[name].dataType
        )
        for name in ("rsi_14", "rsi_signal", "macd", "bb_pct_rank")
        if name not in bars.columns
    }
    indicators = struct("close", "rsi_14", "rsi_signal", "macd", "bb_pct_rank")
    latest = (
        bars.select("*", *(value.alias(name) for name, value in missing_cols.items()))
        .groupBy("ticker")
        .agg(
            max_by(indicators, "date").alias("bar"),
            F.sum("is_any_anomaly").alias("anomalies"),
        )
        .select("ticker", "bar.*", "anomalies")
    )

    def format_indicator(name: str, decimals: int) -> Column:
        return round_half_even(
            col(name) if conventional else nullif(name, lit(0.0)), decimals
        )

    default_label = lit(None if conventional else NO_RSI_LABEL)
    return add_overall_signal(latest, conventional).select(
        "ticker",
        round_half_even(col("close"), 4).alias("latest_close"),
        format_indicator("rsi_14", 2).alias("latest_rsi"),
        coalesce("rsi_signal", default_label).alias("rsi_signal"),
        format_indicator("macd", 4).alias("latest_macd"),
        "macd_signal",
        format_indicator("bb_pct_rank", 4).alias("bb_pct_rank"),
        "bb_signal",
        col("anomalies").alias("anomaly_days"),
        "overall_signal",
    )


def top_sharpe_ratios(summary: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top tickers by Sharpe ratio, ranked from 1, breaking ties by ascending ticker."""
    sort_order = [desc("sharpe_ratio"), asc("ticker")]
    return (
        summary.orderBy(*sort_order)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "ticker",
            "sharpe_ratio",
            "total_return_pct",
            "win_rate",
            "annualized_vol",
        )
    )


def list_signals(signals: DataFrame) -> DataFrame:
    """Return each ticker's latest close and signals, sorted by ticker."""
    report = signals.select(
        "ticker", "latest_close", "rsi_signal", "macd_signal", "overall_signal"
    )
    return report.orderBy("ticker")


def count_anomalies(bars: DataFrame) -> DataFrame:
    """Count anomalous bars per ticker (scope ``ticker``) and market-wide (scope ``all``)."""
    measures = {
        "bar_count": lit(1),
        "price_anomalies": col("is_price_anomaly"),
        "volume_anomalies": col("is_volume_anomaly"),
        "anomaly_days": col("is_any_anomaly"),
    }
    per_ticker = bars.groupBy("ticker").agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    )
    scopes = create_map(lit("ticker"), col("ticker"), lit("all"), lit(ALL))
    scoped_counts = per_ticker.select(
        explode(scopes).alias("scope", "ticker"), *measures
    )
    # A rollup would omit the grand total row for empty input.
    total_row = bars.sparkSession.range(1, numPartitions=1).select(
        lit("all").alias("scope"), lit(ALL).alias("ticker")
    )
    return (
        scoped_counts.unionByName(total_row, allowMissingColumns=True)
        .groupBy("scope", "ticker")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in measures))
    )
