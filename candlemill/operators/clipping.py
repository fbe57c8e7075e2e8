"""Exact iterative outlier removal (sigma clipping) in a few passes over the data.

Clipping can take dozens of iterations, and scanning the data for each would be wasteful. Instead,
values are summarised in a histogram that stores each bin's moments, minimum and maximum, and all
iterations run on the histogram. This is exact unless a clipping threshold falls inside a bin, so
bins at or near a threshold are split in further passes until none straddles one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    shiftright,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from candlemill.functions.numeric import flag
from candlemill.operators.joins import join_aggregate
from candlemill.sources.scratch import materialize

# A value's ``code`` is its signed fixed-point log2. Its bin ID (``cell``) is the code without the
# lowest ``shift`` bits: initially 64 bins per power of two, and 256 times as many after each split.
_FRACTION_BITS = 38
_FIRST_SHIFT = 32
_SPLIT_BITS = 8
# Keeps the logarithm positive, even for the smallest double.
_EXPONENT_OFFSET = 1100


def _build_histogram(
    values: DataFrame, key: str, shift: Column, *extra_keys: Column
) -> DataFrame:
    value = col("value")
    return (
        values.withColumn("shift", shift)
        .groupBy(
            key, "shift", expr("shiftright(code, shift)").alias("cell"), *extra_keys
        )
        .agg(
            F.count("*").alias("size"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            least(greatest(avg(value), F.min(value)), F.max(value)).alias("centre"),
            var_pop(value).alias("variance"),
        )
        .select(key, "shift", "cell", "size", "low", "high", "centre", "variance")
    )


def _clip_bins(bins: pd.DataFrame, num_sigmas: float) -> pd.DataFrame:
    """Clip one histogram to convergence and flag the bins to split if the result is inexact."""
    size, low, high, centre, variance = (
        bins[name].to_numpy() for name in ("size", "low", "high", "centre", "variance")
    )
    width = high - low
    is_retained = np.ones(len(bins), bool)
    is_near_threshold = np.zeros(len(bins), bool)
    iterations, is_exact = 0, True
    while low[is_retained].min() < high[is_retained].max():
        count = size[is_retained].sum()
        mean = size[is_retained] @ centre[is_retained] / count
        sum_squares = size[is_retained] @ (
            variance[is_retained] + (centre[is_retained] - mean) ** 2
        )
        max_deviation = num_sigmas * np.sqrt(sum_squares / (count - 1))
        for threshold in (mean - max_deviation, mean + max_deviation):
            distance = np.maximum(low - threshold, threshold - high)
            is_exact &= not (is_retained & (width > 0) & (distance <= 0)).any()
            is_near_threshold |= distance < 2 * width
        is_outlier = is_retained & (np.abs(centre - mean) > max_deviation)
        if not is_outlier.any():
            break
        is_retained &= ~is_outlier
        iterations += 1
    return bins.assign(
        is_kept=is_retained,
        must_split=is_near_threshold & (not is_exact),
        repeats=iterations,
    )


def clip_outliers(
    df: DataFrame, key: str, value_column: str, num_sigmas: float
) -> DataFrame:
    """Iteratively remove values more than ``num_sigmas`` standard deviations from the mean.

    For each non-null key, returns the initial ``value_count``, the final ``kept_count``, the number
    of iterations that removed values (``repeats``), and the ``mean`` and sample standard
    ``deviation`` of the retained values.
    """
    if num_sigmas < 1:
        raise ValueError(
            "Clipping at less than one deviation could remove every value."
        )
    magnitude = (log2(F.abs("value")) + _EXPONENT_OFFSET) * 2.0**_FRACTION_BITS
    code = coalesce(floor(signum("value") * magnitude), lit(0))
    values = materialize(df.select(key, col(value_column).alias("value"))).withColumn(
        "code", code
    )

    bins = _build_histogram(values, key, lit(_FIRST_SHIFT))
    flagged_schema = (
        f"{bins.schema.toDDL()}, is_kept boolean, must_split boolean, repeats int"
    )

    def clip_histogram(histogram: pd.DataFrame) -> pd.DataFrame:
        return _clip_bins(histogram, num_sigmas)

    while True:
        flagged_bins = materialize(
            bins.groupBy(key).applyInPandas(clip_histogram, flagged_schema)
        )
        bins_to_split = flagged_bins.where("must_split").select(
            key, "shift", "cell", "size"
        )
        if bins_to_split.isEmpty():
            return _merge_retained_bins(flagged_bins, key)
        unchanged_bins = flagged_bins.where(~col("must_split")).select(*bins.columns)
        bins = unchanged_bins.unionByName(_split_bins(values, bins_to_split, key))


def _split_bins(values: DataFrame, bins: DataFrame, key: str) -> DataFrame:
    """Subdivide ``bins``. Sparse or single-code bins are split into one bin per distinct value."""
    initial_bin = expr(f"shiftright(cell, {_FIRST_SHIFT} - shift)")
    matched_values = join_aggregate(
        values.withColumn("first_cell", shiftright("code", _FIRST_SHIFT)),
        bins.withColumn("first_cell", initial_bin),
        [key, "first_cell"],
        spread_by="code",
    ).where("shiftright(code, shift) = cell")
    split_by_value = (col("size") <= 2**_SPLIT_BITS) | (col("shift") == 0)
    tagged = matched_values.withColumn("own_cell", when(split_by_value, col("value")))
    next_shift = greatest(col("shift") - _SPLIT_BITS, lit(0))
    return _build_histogram(tagged, key, next_shift, col("own_cell"))


def _merge_retained_bins(bins: DataFrame, key: str) -> DataFrame:
    size = col("size")
    key_window = Window.partitionBy(key)
    mean = F.sum(size * col("centre")).over(key_window) / F.sum(size).over(key_window)
    sum_squares = F.sum(size * (col("variance") + (col("centre") - col("mean")) ** 2))
    variance = try_divide(
        sum_squares * flag(F.min("low") < F.max("high")), F.sum(size) - 1
    )
    return (
        bins.withColumn("value_count", F.sum(size).over(key_window))
        .where("is_kept")
        .withColumn("mean", mean)
        .groupBy(key, "value_count", "repeats", "mean")
        .agg(F.sum(size).alias("kept_count"), sqrt(variance).alias("deviation"))
    )
