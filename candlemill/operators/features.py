"""The transform stage: compute all 30 features from typed bars."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnan, lit, raise_error, when
from pyspark.sql.types import DataType

from candlemill.execution import spread
from candlemill.functions.dates import timestamp_literal, parse_date
from candlemill.functions.numeric import nan_to_null, truncate_to_long
from candlemill.operators.indicators import (
    add_momentum,
    add_price_features,
    add_returns,
    anomalies,
    bollinger_bands,
    moving_averages,
    volatility,
    vwap,
)
from candlemill.operators.rolling import add_rolling
from candlemill.operators.series import DAILY, Series
from candlemill.schemas import BAR_KEY, DOUBLE, FEATURES, LONG, MEASURE_COLUMNS, STRING

# Recorded on every staged bar. Bump it only when a feature definition changes.
JOB_VERSION = "1.0.0"


def parse_bar_date(bars: DataFrame) -> Column:
    """Convert the ``date`` column to a date. Strings must be valid dates in strict YYYY-MM-DD."""
    is_string = bars.schema["date"].dataType == STRING
    return parse_date("date") if is_string else col("date").cast("date")


def cast_bar_measure(bars: DataFrame, name: str) -> Column:
    """Cast a price to double or the volume to long. NaN becomes null; non-numeric values raise."""
    target_type: DataType = LONG if name == "volume" else DOUBLE
    value = col(name)
    if bars.schema[name].dataType == target_type:
        return value if target_type == LONG else nan_to_null(value)
    number = value.try_cast(DOUBLE)
    typed = truncate_to_long(value) if target_type == LONG else number
    message = concat(lit(f"Not a valid {name}: "), value.cast(STRING))
    return when(
        value.isNotNull() & ~isnan(number), coalesce(typed, raise_error(message))
    )


def cast_types(bars: DataFrame) -> DataFrame:
    """Cast validated bars to warehouse types, dropping rows without a ticker or a valid date."""
    casts = {"date": parse_bar_date(bars)} | {
        name: cast_bar_measure(bars, name) for name in MEASURE_COLUMNS
    }
    return bars.withColumns(casts).dropna(subset=list(BAR_KEY))


def add_features(
    bars: DataFrame, conventional: bool = False, tasks: int | None = None
) -> DataFrame:
    """Add all indicators and the intermediate columns they are derived from.

    Bars are split by ticker into ``tasks`` partitions. The default scales with the input files.
    """
    return add_series_features(spread(bars, "ticker", tasks=tasks), DAILY, conventional)


def add_series_features(
    bars: DataFrame, series: Series, conventional: bool = False
) -> DataFrame:
    """Like :func:`add_features`, for bars already partitioned by any of the ``series`` keys."""
    # Momentum needs its own sort, which is cheapest while the rows are still narrow.
    with_momentum = add_momentum(
        add_returns(bars, series), series, conventional=conventional
    )
    rolling_indicators = moving_averages, volatility, vwap, bollinger_bands, anomalies
    return add_price_features(
        add_rolling(with_momentum, *rolling_indicators, series=series)
    )


def stage(
    bars: DataFrame,
    run_time: datetime,
    conventional: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Return the input columns, the 30 features, the job version and the transform timestamp."""
    input_columns = [name for name in bars.columns if name not in FEATURES.names]
    return add_features(bars, conventional, tasks).select(
        *input_columns,
        *FEATURES.names,
        lit(JOB_VERSION).alias("job_version"),
        timestamp_literal(run_time).alias("transformed_at"),
    )
