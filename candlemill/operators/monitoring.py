"""Monitoring for gradual degradation that does not fail a run: ingestion lag and feature drift."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    trunc,
    unix_micros,
    when,
    zip_with,
)

from candlemill.functions.dates import utc_date
from candlemill.functions.numeric import clip
from candlemill.operators.deliveries import feed_name
from candlemill.operators.intraday import DAILY_BAR_DELAY
from candlemill.operators.series import Series

# Binning range for each feature. Out-of-range values fall in the outermost bins.
FEATURE_RANGES = {
    "daily_return": (-0.05, 0.05),
    "vol_20d": (0.0, 1.0),
    "rsi_14": (0.0, 100.0),
    "bb_pct_rank": (0.0, 1.0),
    "volume_zscore": (-2.5, 2.5),
}


def slice_delays(
    slices: DataFrame,
    late_threshold: timedelta = timedelta(minutes=10),
    expiry_threshold: timedelta = DAILY_BAR_DELAY,
) -> DataFrame:
    """Summarize the ingestion latency of deduplicated slices per feed and ingestion date.

    A slice is early if its timestamp is after its ingestion time, prompt up to ``late_threshold``,
    late up to ``expiry_threshold`` (both inclusive), and expired beyond that. Slices with a null
    timestamp are undated. The mean and maximum delays exclude early slices.
    """
    delay = (unix_micros("ingested_at") - unix_micros("bar_time")) / 1e6
    late_seconds = late_threshold.total_seconds()
    expiry_seconds = expiry_threshold.total_seconds()
    buckets = {
        "undated": delay.isNull(),
        "early": delay < 0,
        "prompt": delay.between(0, late_seconds),
        "late": (delay > late_seconds) & (delay <= expiry_seconds),
        "expired": delay > expiry_seconds,
    }
    return (
        slices.select("slice_id", "bar_time", "ingested_at", feed_name())
        .distinct()
        .groupBy("source", utc_date("ingested_at").alias("date"))
        .agg(
            *(
                count_if(condition).alias(f"{name}_slices")
                for name, condition in buckets.items()
            ),
            avg(when(delay >= 0, delay)).alias("mean_delay_seconds"),
            F.max(when(delay >= 0, delay)).alias("max_delay_seconds"),
        )
    )


def monthly_drift(
    features: DataFrame,
    ranges: Mapping[str, tuple[float, float]] = FEATURE_RANGES,
    bins: int = 10,
) -> DataFrame:
    """Compute each feature's population stability index (PSI) against its previous month with data.

    Each bin gets a pseudocount of 0.5 to keep the logarithm finite for empty bins. A PSI above 0.25
    is usually considered enough drift to retrain a model. Only bin counts are shuffled.
    """

    def assign_bin(name: str, lower: float, upper: float) -> Column:
        return clip(floor((col(name) - lower) * bins / (upper - lower)), 0, bins - 1)

    binned_df = features.select(
        trunc("date", "month").alias("month_start"),
        *(assign_bin(name, *bounds).alias(name) for name, bounds in ranges.items()),
    )
    bin_proportions = (
        (count_if(col("bin") == n) + 0.5) / (count("*") + bins / 2) for n in range(bins)
    )
    monthly_series = Series(("feature",), ("month_start",))
    psi_terms = zip_with(
        "shares", "before", lambda curr, prev: (curr - prev) * log(curr / prev)
    )
    return (
        binned_df.unpivot("month_start", list(ranges), "feature", "bin")
        .dropna(subset="bin")
        .groupBy("feature", "month_start")
        .agg(count("*").alias("value_count"), array(*bin_proportions).alias("shares"))
        .withColumn("compared_with", monthly_series.previous("month_start"))
        .withColumn("before", monthly_series.previous("shares"))
        .withColumn(
            "stability_index", aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x)
        )
        .drop("shares", "before")
    )
