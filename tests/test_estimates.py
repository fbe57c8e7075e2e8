"""Test that sketch and bootstrap estimates stay within their error bounds."""

from math import ceil, floor

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pytest import approx

from candlemill.operators.estimates import (
    estimate_feed_coverage,
    sector_return_quantiles,
    bootstrap_sharpe_intervals,
    sketch_feed_days,
)
from candlemill.schemas import RAW_BARS
from tests.support import (
    at,
    collect_by_key,
    make_delivery,
    create_df,
    history,
    random_walk,
    records,
)


def compute_returns(closes):
    closes = np.asarray(closes, float)
    return closes[1:] / closes[:-1] - 1


def test_quantile_rank_error_is_within_tolerance(spark):
    walks = {
        "Large": [random_walk(1000, seed) for seed in range(40)],
        "Small": [[1, 2], [4]],
    }
    bars = history("UNTAGGED", [1, 9], sector=None) + [
        bar
        for sector, histories in walks.items()
        for i, closes in enumerate(histories)
        for bar in history(f"{sector}{i}", closes, sector=sector)
    ]
    estimates = records(sector_return_quantiles(create_df(spark, bars)))
    assert len(estimates) == 10
    for row in estimates:
        sorted_returns = np.sort(
            np.concatenate([compute_returns(closes) for closes in walks[row["sector"]]])
        )
        quantile = row["percentile"] / 100
        count = len(sorted_returns)
        ranks = np.clip(
            [floor((quantile - 0.001) * count), ceil((quantile + 0.001) * count)],
            1,
            count,
        )
        assert (
            sorted_returns[ranks[0] - 1]
            <= row["return_value"]
            <= sorted_returns[ranks[1] - 1]
        )
        assert row["return_count"] == count


def test_coverage_deduplicates_bars_across_ingestion_days(spark):
    def make_large_feed(start, stop, day):
        return spark.range(start, stop).select(
            F.floor(col("id") / 2).cast("string").alias("ticker"),
            pmod("id", lit(2)).cast("string").alias("date"),
            lit("large").alias("source"),
            lit(at(days=day)).alias("ingested_at"),
        )

    keys = [("", "1"), ("", "1"), ("1", ""), (None, "1"), ("1", None)]
    null_source_rows = [
        make_delivery(1, ticker=ticker, date=day, source=None) for ticker, day in keys
    ]
    first_week_df = make_large_feed(0, 60_000, -1).union(
        make_large_feed(40_000, 100_000, 0)
    )
    deliveries_df = create_df(spark, null_source_rows, RAW_BARS).unionByName(
        first_week_df.union(make_large_feed(0, 120_000, 3)), allowMissingColumns=True
    )
    coverage = {
        (source, grain, start.day): counts
        for source, grain, start, *counts in estimate_feed_coverage(
            sketch_feed_days(deliveries_df)
        ).collect()
    }
    assert coverage["Unknown", "day", 13] == [3, 2, 2]
    assert coverage["large", "day", 12] == approx([60_000, 30_000, 60_000], rel=0.03)
    assert coverage["large", "week", 9] == approx([120_000, 50_000, 100_000], rel=0.03)
    assert coverage["large", "month", 1] == approx([240_000, 60_000, 120_000], rel=0.03)


def test_bootstrap_intervals_are_deterministic_and_near_reference_percentiles(spark):
    walks = {f"T{seed}": random_walk(31 + 20 * seed, seed) for seed in range(12)}
    walks |= {
        "FLAT": [0.1] * 40,
        "ONE_MOVE": [7] * 39 + [8],
        "DOUBLING": 2.0 ** np.arange(40),
    }
    bars = [bar for ticker, closes in walks.items() for bar in history(ticker, closes)]
    bars += history("SHORT", random_walk(30, seed=0))
    intervals = collect_by_key(
        bootstrap_sharpe_intervals(create_df(spark, bars)), "ticker"
    )
    assert intervals.keys() == walks.keys()
    assert intervals == collect_by_key(
        bootstrap_sharpe_intervals(create_df(spark, bars[::-1]).repartition(3)),
        "ticker",
    )

    for ticker, closes in walks.items():
        resamples = np.random.default_rng(0).choice(
            compute_returns(closes), (20_000, len(closes) - 1)
        )
        stddevs = np.where(
            np.ptp(resamples, axis=1) > 0, resamples.std(axis=1, ddof=1), np.inf
        )
        bounds = np.percentile(
            np.sqrt(252) * resamples.mean(axis=1) / stddevs, [1, 10, 90, 99]
        )
        assert bounds[0] - 1e-9 <= intervals[ticker]["sharpe_low"] <= bounds[1] + 1e-9
        assert bounds[2] - 1e-9 <= intervals[ticker]["sharpe_high"] <= bounds[3] + 1e-9
