"""Model features. Each is free of look-ahead and independent of the price level."""

from __future__ import annotations

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, try_divide

from candlemill.functions.numeric import change, clip, nan_to_null
from candlemill.operators.features import add_features
from candlemill.operators.indicators import ANOMALY_BARS

# The first bar on which every indicator has a value.
FIRST_WARM_BAR = ANOMALY_BARS + 1

# Larger daily moves are usually stock splits, which have no predictive value.
ORDINARY_MOVE = 0.15

# Clipping limits for unbounded features, so that one stock split cannot dominate a linear model.
INPUT_LIMITS = MappingProxyType(
    {
        "x_return": 0.1,
        "x_return_score": 4.0,
        "x_volume_score": 4.0,
        "x_trend": 0.3,
        "x_macd": 0.1,
        "x_volatility": 1.5,
    }
)

Limits = Mapping[str, float]


def fill_and_clip(value: Column, limit: float | None) -> Column:
    """Replace null and NaN with 0, and clip to ``[-limit, limit]`` if a limit is given."""
    cleaned = nan_to_null(value)
    return coalesce(
        cleaned if limit is None else clip(cleaned, -limit, limit), lit(0.0)
    )


def indicator_predictors(limits: Limits = INPUT_LIMITS) -> dict[str, Column]:
    """Return the indicator-based features by name. Only those in ``limits`` are clipped."""
    features = {
        "x_return": col("daily_return"),
        "x_return_score": col("return_zscore"),
        "x_volume_score": col("volume_zscore"),
        "x_trend": change("close", "sma_50"),
        "x_macd": try_divide("macd", "close"),
        "x_rsi": nullif("rsi_14", lit(0.0)) / 100 - 0.5,
        "x_band": col("bb_pct_rank") - 0.5,
        "x_volatility": col("vol_20d"),
    }
    return {
        name: fill_and_clip(value, limits.get(name)) for name, value in features.items()
    } | {
        "x_unchanged": (col("daily_return") == 0).cast("double"),
        "x_never_fell": ((col("losses") == 0) & (col("gains") > 0)).cast("double"),
    }


def add_predictors(bars: DataFrame, limits: Limits = INPUT_LIMITS) -> DataFrame:
    """Add the :func:`indicator_predictors`, dropping bars in the indicator warm-up period."""
    after_warmup = add_features(bars).filter(col("bar_no") >= FIRST_WARM_BAR)
    return after_warmup.withColumns(indicator_predictors(limits))
