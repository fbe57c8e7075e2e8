"""Outlier-resistant anomaly scores based on the rolling median and median absolute deviation (MAD).

A spike inflates the standard deviation of every window that contains it, so a z-score can miss
further spikes for a month. The median and MAD stay stable until half of a window is outliers.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, greatest, when, zip_with

from candlemill.functions.numeric import flag, round_half_even
from candlemill.operators.indicators import (
    ANOMALY_BARS,
    ANOMALY_THRESHOLD,
    anomalies,
    mask_warmup,
)
from candlemill.operators.rolling import RollingStats, add_rolling

# Scales the MAD to the standard deviation for normally distributed data.
NORMAL_CONSISTENCY = 1.4826
MIN_DEVIATION = 1e-12

# Score name -> (input column, number of leading bars without a value).
_SCORED_COLUMNS = {"return": ("daily_return", 1), "volume": ("volume", 0)}


def add_robust_scores(
    bars: DataFrame, length: int = ANOMALY_BARS, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add ``return_score``, ``volume_score``, ``is_anomaly`` and ``is_hidden``.

    ``bars`` must have ``daily_return``. Each value is scored against a trailing window of
    ``length`` values, including itself. The score is null until the window is full, and when more
    than half of its values are equal. Z-scores are also added, and ``is_hidden`` marks the
    anomalies they miss. All calculations share a single shuffle by ticker.
    """

    def build_sorted_windows(stats: RollingStats) -> dict[str, Column]:
        return {
            f"_{name}s": stats.in_order(column, length)
            for name, (column, _) in _SCORED_COLUMNS.items()
        }

    scored = add_rolling(
        bars,
        build_sorted_windows,
        partial(anomalies, length=length, threshold=threshold),
    )
    for name, (column, extra_warmup) in _SCORED_COLUMNS.items():
        mad = col("_spread")
        score = (col(column) - col("_median")) / (NORMAL_CONSISTENCY * mad)
        valid_score = when(mad >= MIN_DEVIATION, round_half_even(score, 3))
        scored = (
            _add_median_and_mad(scored, col(f"_{name}s"), length)
            .withColumn(
                f"{name}_score", mask_warmup(length + extra_warmup, valid_score)
            )
            .drop(f"_{name}s", "_median", "_spread")
        )
    is_anomaly = (
        greatest(*(F.abs(f"{name}_score") for name in _SCORED_COLUMNS)) > threshold
    )
    is_hidden = is_anomaly & (col("is_any_anomaly") == 0)
    return scored.withColumns(
        {"is_anomaly": flag(is_anomaly), "is_hidden": flag(is_hidden)}
    )


def _add_median_and_mad(df: DataFrame, sorted_values: Column, length: int) -> DataFrame:
    """Add the median (``_median``) and MAD (``_spread``) of a sorted array column."""
    middle_ranks = (length + 1) // 2, length // 2 + 1
    with_median = df.withColumn(
        "_median", sum(sorted_values[k - 1] for k in middle_ranks) / 2
    )
    distances = (
        _kth_smallest_distance(sorted_values, length, col("_median"), k)
        for k in middle_ranks
    )
    return with_median.withColumn("_spread", sum(distances) / 2)


def _kth_smallest_distance(
    sorted_values: Column, length: int, centre: Column, k: int
) -> Column:
    """Return the ``k``-th smallest absolute distance from ``centre`` without sorting again.

    The ``k`` nearest values are contiguous in a sorted array. Take the distance to the farther
    endpoint of each slice of length ``k``, and return the minimum.
    """
    lows, highs = (F.slice(sorted_values, start, length - k + 1) for start in (1, k))
    max_distances = zip_with(
        lows, highs, lambda low, high: greatest(centre - low, high - centre)
    )
    return array_min(max_distances)
