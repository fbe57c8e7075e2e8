"""Return distributions and distinct counts using sketches, bootstrapping and robust moments."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sort_array,
    xxhash64,
)

from candlemill.execution import shuffle_partitions
from candlemill.functions.dates import explode_periods, utc_date
from candlemill.functions.numeric import (
    TRADING_DAYS_PER_YEAR,
    annualize,
    deviation,
    sharpe_ratio,
)
from candlemill.operators.clipping import clip_outliers
from candlemill.operators.deliveries import feed_name
from candlemill.operators.indicators import ANOMALY_THRESHOLD, get_bars_with_returns
from candlemill.schemas import BAR_KEY

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
_SKETCH_BITS = 14
# Resamples are drawn in batches of about this many values so that they fit in the CPU cache.
_DRAWS_PER_BATCH = 32_768


def sector_return_quantiles(
    bars: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate daily return percentiles per sector, within a relative ``rank_error``."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("daily_return", fractions, math.ceil(1 / rank_error))
    per_sector = (
        get_bars_with_returns(bars)
        .dropna(subset="sector")
        .groupBy("sector")
        .agg(F.count("*").alias("return_count"), estimates.alias("return_value"))
        .withColumn("percentile", lit(list(percentiles)))
    )
    return per_sector.select(
        "sector", "return_count", inline(arrays_zip("percentile", "return_value"))
    ).select("sector", "percentile", "return_count", "return_value")


def summarize_clipped_sector_returns(
    bars: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute each sector's mean return and volatility after iteratively clipping outliers.

    Zero returns are excluded because stale prices do not reflect normal price movement.
    """
    nonzero_returns = (
        get_bars_with_returns(bars)
        .filter(col("daily_return") != 0)
        .dropna(subset="sector")
    )
    return clip_outliers(nonzero_returns, "sector", "daily_return", threshold).select(
        "sector",
        col("value_count").alias("return_count"),
        "kept_count",
        col("repeats").alias("rounds"),
        col("mean").alias("mean_return"),
        annualize(col("deviation")).alias("annualized_vol"),
    )


def sketch_feed_days(deliveries: DataFrame) -> DataFrame:
    """Count rows and build mergeable ticker and bar HLL sketches per feed and ingestion date."""
    # Hash the inputs because hll_sketch_agg ignores empty strings.
    return (
        deliveries.dropna(subset=list(BAR_KEY))
        .groupBy(feed_name(), utc_date("ingested_at").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("ticker"), _SKETCH_BITS).alias("tickers"),
            hll_sketch_agg(xxhash64(*BAR_KEY), _SKETCH_BITS).alias("bars"),
        )
    )


def estimate_feed_coverage(
    sketches: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Estimate distinct tickers and bars per feed and period by merging the daily sketches."""
    return (
        sketches.select("*", explode_periods("day", grains))
        .groupBy("source", "grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("tickers")).alias("ticker_estimate"),
            hll_sketch_estimate(hll_union_agg("bars")).alias("bar_estimate"),
        )
    )


def _resampled_sharpe_ratios(
    returns: np.ndarray, resamples: int, seed: int
) -> np.ndarray:
    """Return the Sharpe ratios of ``resamples`` bootstrap samples of the sorted ``returns``."""
    rng = np.random.default_rng(seed)
    count = len(returns)
    median = returns[count // 2]
    centered = returns - median
    sums = np.empty(resamples)
    sum_squares = np.empty(resamples)
    batch_size = max(_DRAWS_PER_BATCH // count, 1)
    for start in range(0, resamples, batch_size):
        draws = centered.take(
            rng.integers(count, size=(min(batch_size, resamples - start), count))
        )
        sums[start : start + batch_size] = draws.sum(axis=1)
        sum_squares[start : start + batch_size] = np.vecdot(draws, draws)
    sum_sq_dev = sum_squares - sums**2 / count
    # A constant sample leaves only rounding error, which is treated as zero deviation.
    variance = np.where(
        sum_sq_dev > 1e-12 * sum_squares, sum_sq_dev / (count - 1), np.inf
    )
    return (median + sums / count) * np.sqrt(TRADING_DAYS_PER_YEAR / variance) + 0.0


def bootstrap_sharpe_intervals(
    bars: DataFrame,
    confidence: float = 0.9,
    resamples: int = 500,
    min_returns: int = 30,
) -> DataFrame:
    """Compute each ticker's Sharpe ratio with a percentile-bootstrap confidence interval.

    Sampling is seeded by ticker, so the result does not depend on row order or partitioning.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    @arrow_udf("array<double>")
    def compute_interval(histories: pa.Array, seeds: pa.Array) -> pa.Array:
        ratios = [
            _resampled_sharpe_ratios(history.values.to_numpy(), resamples, abs(seed))
            for history, seed in zip(histories, seeds.to_pylist())
        ]
        return pa.array(
            np.quantile(ratios, quantiles, axis=1, method="nearest").T.tolist()
        )

    # Resampling is CPU-heavy for its input size, so pin the partition count to prevent coalescing.
    return (
        get_bars_with_returns(bars.repartition(shuffle_partitions(bars), "ticker"))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("return_count"),
            sharpe_ratio(avg("daily_return"), deviation("daily_return")).alias(
                "sharpe_ratio"
            ),
            sort_array(collect_list("daily_return")).alias("history"),
        )
        .filter(col("return_count") >= min_returns)
        .withColumn("interval", compute_interval("history", xxhash64("ticker")))
        .withColumns(
            {"sharpe_low": col("interval")[0], "sharpe_high": col("interval")[1]}
        )
        .drop("history", "interval")
    )
