"""Column expressions that map indicator values to trading signal labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

from candlemill.functions.numeric import flag

# Inclusive upper bound for each RSI label.
RSI_LEVELS = {
    "oversold": 30,
    "weak": 45,
    "neutral": 55,
    "strong": 70,
    "overbought": 100,
}
# RSI labels that count as bullish in the overall signal.
BULLISH_RSI_LEVELS = ("neutral", "strong")
# Bollinger band position thresholds for the oversold and overbought labels.
OVERSOLD_BAND_POSITION = 0.2
OVERBOUGHT_BAND_POSITION = 0.8


def _direction_label(is_bullish: Column) -> Column:
    return when(is_bullish, "bullish").otherwise("bearish")


def rsi_label(rsi: Column, conventional: bool = False) -> Column:
    """Classify an RSI into one of five levels. Zero maps to null unless ``conventional``."""
    label = when(rsi < 0 if conventional else rsi <= 0, None)
    for name, upper_bound in RSI_LEVELS.items():
        label = label.when(rsi <= upper_bound, name)
    return label


def macd_label(macd: Column) -> Column:
    """Return bullish if the fast moving average is above the slow one, otherwise bearish."""
    return _direction_label(macd > 0)


def band_label(position: Column, conventional: bool = False) -> Column:
    """Classify a Bollinger band position. Zero maps to neutral unless ``conventional``."""
    is_low = position < OVERSOLD_BAND_POSITION
    return (
        when(position > OVERBOUGHT_BAND_POSITION, "overbought")
        .when(is_low if conventional else is_low & (position > 0), "oversold")
        .otherwise("neutral")
    )


def overall_label(
    rsi_signal: Column, macd_signal: Column, band_signal: Column
) -> Column:
    """Combine the RSI, MACD and Bollinger band signals by majority vote."""
    bullish_votes = (
        rsi_signal.isin(*BULLISH_RSI_LEVELS),
        macd_signal == "bullish",
        band_signal == "neutral",
    )
    return _direction_label(sum(map(flag, bullish_votes)) >= 2)
