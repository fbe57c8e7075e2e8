"""Technical indicators over each ticker's bars.

Call :func:`add_returns` first; everything else depends on its columns. Rolling-window indicators
are applied with ``add_rolling``, which computes any number of them together::

    add_rolling(
        add_momentum(add_returns(bars)), moving_averages, partial(bollinger_bands, length=30)
    )

Input bars must have passed the quality gate. All indicators share one shuffle by ticker, and Spark
prunes columns the final query does not select. Windows are row-based, so gaps are not filled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from candlemill.functions.bars import dollar_volume, typical_price
from candlemill.functions.numeric import (
    annualize,
    change,
    clip,
    exceeds,
    flag,
    round_half_even,
)
from candlemill.functions.signals import (
    band_label,
    macd_label,
    overall_label,
    rsi_label,
)
from candlemill.operators.rolling import RollingStats
from candlemill.operators.series import DAILY, Series
from candlemill.operators.smoothing import (
    DecayingSum,
    add_decaying_sums,
    preserve_ratio_on_underflow,
)

FAST_SPAN, SLOW_SPAN = 12, 26
RSI_PERIOD = 14
BAND_BARS, BAND_DEVIATIONS = 20, 2.0
ANOMALY_BARS, ANOMALY_THRESHOLD = 30, 2.5

# State columns holding the running sums used to compute the EMAs and the RSI.
MOMENTUM_STATE = ("fast_moves", "slow_moves", "gains", "losses")


def add_returns(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add ``bar_no`` (1-based), ``previous_close`` and the close-to-close ``daily_return``."""
    numbered = bars.withColumns(
        {"bar_no": series.position(), "previous_close": series.previous("close")}
    )
    return numbered.withColumn("daily_return", change("close", "previous_close"))


def get_bars_with_returns(bars: DataFrame) -> DataFrame:
    """Apply :func:`add_returns` and drop each ticker's first bar, which has no return."""
    return add_returns(bars).filter(col("daily_return").isNotNull())


def mask_warmup(first_bar: int, value: Column) -> Column:
    """Return ``value`` from bar number ``first_bar`` onward, and null during the warm-up period."""
    return when(col("bar_no") >= first_bar, value)


def add_price_features(bars: DataFrame) -> DataFrame:
    """Add the log return (0 on the first bar), range, dollar volume, open gap and up-day flag."""
    daily_range = col("high") - col("low")
    return bars.withColumns(
        {
            "log_return": coalesce(
                log(try_divide("close", "previous_close")), lit(0.0)
            ),
            "daily_range": daily_range,
            "daily_range_pct": try_divide(daily_range, "close"),
            "dollar_volume": dollar_volume(),
            "gap_open": col("open") - col("previous_close"),
            "is_up_day": flag(col("close") > col("open")),
            "typical_price": typical_price(),
        }
    )


def volatility(stats: RollingStats, length: int = 20) -> dict[str, Column]:
    """Compute the annualised sample volatility of the last ``length`` returns, as a fraction."""
    annualized_vol = annualize(stats.deviation("daily_return", length))
    return {f"vol_{length}d": mask_warmup(length + 1, annualized_vol)}


def range_measures(stats: RollingStats, length: int = 14) -> dict[str, Column]:
    """Compute the true range, its simple moving average (ATR) and annualised Parkinson volatility.

    The quality gate allows non-positive lows. The volatility is null while one is in the window.
    """
    true_range = "greatest(high, previous_close) - least(low, previous_close)"
    variance = stats.mean("pow(ln(try_divide(high, low)), 2) / ln(16)", length)
    parkinson_vol = when(stats.lowest("low", length) > 0, annualize(sqrt(variance)))
    return {
        "true_range": expr(true_range),
        f"atr_{length}": mask_warmup(length, stats.mean(true_range, length)),
        f"parkinson_vol_{length}d": mask_warmup(length, parkinson_vol),
    }


def moving_average(
    stats: RollingStats, length: int = 20, first_bar: int | None = None
) -> dict[str, Column]:
    """Compute the simple moving average (SMA) of ``length`` closes and flag closes above it.

    If ``first_bar`` is set, the average starts at that bar using a partial window.
    """
    close_count = least(col("bar_no"), lit(length))
    sma = mask_warmup(first_bar or length, stats.total("close", length) / close_count)
    return {
        f"sma_{length}": sma,
        f"above_sma{length}": flag(exceeds(col("close"), sma)),
    }


def moving_averages(stats: RollingStats) -> dict[str, Column]:
    """Compute the standard 10-, 20- and 50-bar SMAs. The 50-bar SMA starts at bar 30."""
    return (
        moving_average(stats, 10)
        | moving_average(stats, 20)
        | moving_average(stats, 50, first_bar=30)
    )


def vwap(stats: RollingStats, length: int = 20) -> dict[str, Column]:
    """Compute the volume-weighted typical price of the last ``length`` bars."""
    traded_value = stats.total("(high + low + close) / 3 * volume", length)
    price = try_divide(traded_value, stats.total("volume", length))
    return {f"vwap_{length}d": mask_warmup(length, round_half_even(price, 4))}


def bollinger_bands(
    stats: RollingStats, length: int = BAND_BARS, deviations: float = BAND_DEVIATIONS
) -> dict[str, Column]:
    """Compute Bollinger bands, their relative width and the close's position between them.

    ``bb_pct_rank`` ranges from 0 at or below the lower band to 1 at or above the upper band. It is
    null when the bands are equal.
    """
    middle = mask_warmup(length, stats.mean("close", length))
    half_width = stats.deviation("close", length) * deviations
    upper = middle + half_width
    lower = middle - half_width
    return {
        "bb_mid": middle,
        "bb_upper": upper,
        "bb_lower": lower,
        "bb_width": try_divide(upper - lower, middle),
        "bb_pct_rank": band_position(lower, upper),
    }


def band_position(lower: Column, upper: Column) -> Column:
    """Return the close's position between two bands, clipped to [0, 1]; null if they are equal."""
    return round_half_even(
        clip(try_divide(col("close") - lower, upper - lower), 0.0, 1.0), 4
    )


def anomalies(
    stats: RollingStats,
    length: int = ANOMALY_BARS,
    threshold: float = ANOMALY_THRESHOLD,
) -> dict[str, Column]:
    """Compute return and volume z-scores and flag those whose absolute value exceeds ``threshold``.

    Each value is scored against the last ``length`` values, including itself.
    """

    def zscore(column: str, first_bar: int) -> Column:
        centered = col(column) - stats.mean(column, length)
        score = try_divide(centered, stats.deviation(column, length))
        return mask_warmup(first_bar, round_half_even(score, 3))

    return_score = zscore("daily_return", length + 1)
    volume_score = zscore("volume", length)
    is_price_anomaly = F.abs(return_score) > threshold
    is_volume_anomaly = F.abs(volume_score) > threshold
    return {
        "return_zscore": return_score,
        "volume_zscore": volume_score,
        "is_price_anomaly": flag(is_price_anomaly),
        "is_volume_anomaly": flag(is_volume_anomaly),
        "is_any_anomaly": flag(is_price_anomaly | is_volume_anomaly),
    }


def ema_decay(span: int) -> float:
    """Return the per-bar decay factor of an exponential moving average (EMA)."""
    return (span - 1) / (span + 1)


def exponential_averages(
    fast_span: int = FAST_SPAN, slow_span: int = SLOW_SPAN
) -> dict[str, Column]:
    """Compute the fast and slow EMAs and MACD from the close and the ``MOMENTUM_STATE`` columns."""
    fast_lag = col("fast_moves") * ema_decay(fast_span)
    slow_lag = col("slow_moves") * ema_decay(slow_span)
    return {
        f"ema_{fast_span}": col("close") - fast_lag,
        f"ema_{slow_span}": col("close") - slow_lag,
        "macd": slow_lag - fast_lag,
    }


def relative_strength_index(conventional: bool = False) -> Column:
    """Compute the RSI from the ``MOMENTUM_STATE`` columns."""
    gains, losses = col("gains"), col("losses")
    is_defined = gains + losses > 0 if conventional else losses > 0
    return round_half_even(
        when(is_defined, 100 * (gains / (gains + losses))).otherwise(0.0), 2
    )


def add_momentum(
    bars: DataFrame,
    series: Series = DAILY,
    fast_span: int = FAST_SPAN,
    slow_span: int = SLOW_SPAN,
    rsi_period: int = RSI_PERIOD,
    conventional: bool = False,
) -> DataFrame:
    """Add the fast and slow EMAs, MACD, RSI, and the MACD and RSI signal labels.

    All are derived from exponentially decaying sums of close-to-close changes: an EMA is the close
    minus its decayed changes. This keeps MACD exactly 0 until the price first changes, and accurate
    when the price is far from its initial value.

    The RSI weights all changes so far and is not seeded with a simple average. A ticker that has
    never fallen scores 0, or 100 with ``conventional`` if it has risen.

    To resume incrementally, set the ``MOMENTUM_STATE`` columns on each series' first bar from an
    earlier result.
    """
    fast_decay = ema_decay(fast_span)
    slow_decay = ema_decay(slow_span)
    rsi_decay = 1 - 1 / rsi_period
    price_change = col("close") - col("previous_close")
    zero = lit(0.0)

    def build_decaying_sum(
        state_column: str, term: Column, decay: float
    ) -> DecayingSum:
        initial_total = col(state_column) if state_column in bars.columns else zero
        return DecayingSum(coalesce(mask_warmup(2, term), initial_total, zero), decay)

    with_sums = add_decaying_sums(
        bars,
        series,
        "bar_no",
        {
            "fast_moves": build_decaying_sum("fast_moves", price_change, fast_decay),
            "slow_moves": build_decaying_sum("slow_moves", price_change, slow_decay),
            "gains": build_decaying_sum(
                "gains", greatest(price_change, zero), rsi_decay
            ),
            "losses": build_decaying_sum(
                "losses", greatest(-price_change, zero), rsi_decay
            ),
        },
    )
    has_changed = coalesce(mask_warmup(2, price_change != 0), lit(True))
    rsi_column = f"rsi_{rsi_period}"
    with_indicators = preserve_ratio_on_underflow(
        with_sums, series, has_changed, "gains", "losses"
    ).withColumns(
        exponential_averages(fast_span, slow_span)
        | {
            rsi_column: mask_warmup(
                rsi_period + 1, relative_strength_index(conventional)
            )
        }
    )
    return with_indicators.withColumns(
        {
            "macd_signal": macd_label(col("macd")),
            "rsi_signal": rsi_label(col(rsi_column), conventional),
        }
    )


def add_overall_signal(bars: DataFrame, conventional: bool = False) -> DataFrame:
    """Add MACD and Bollinger signals, combined with ``rsi_signal`` into ``overall_signal``."""
    macd_signal = macd_label(col("macd"))
    bb_signal = band_label(col("bb_pct_rank"), conventional)
    return bars.withColumns(
        {
            "macd_signal": macd_signal,
            "bb_signal": bb_signal,
            "overall_signal": overall_label(col("rsi_signal"), macd_signal, bb_signal),
        }
    )
