"""Exact median aggregation for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    percentile_approx,
    when,
)

from candlemill.operators.long_series import split_long_series
from candlemill.operators.series import Series
from candlemill.sources.scratch import materialize

# The quantile sketch has a relative rank error of at most 1 / _ACCURACY, well within the margin.
_ACCURACY, _MARGIN = 2000, 0.002
# Smaller groups are not clamped, because the margin could cover less than one value.
_MIN_PREFILTER_GROUP_SIZE = 2000


def aggregate_with_median(
    df: DataFrame, keys: Sequence[str], value_column: str, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` and the exact ``median`` of a non-null column per non-null key.

    Spark's built-in median collects all distinct values of a group in one buffer. Instead, this
    uses a quantile sketch to find a narrow interval that must contain the median. Clamping values
    to that interval preserves the median and leaves few distinct values to count and sort. ``df``
    is scanned twice and never shuffled, so it should be materialized.
    """
    group_size = count("*")
    approx_bounds = percentile_approx(
        value_column, [0.5 - _MARGIN, 0.5 + _MARGIN], _ACCURACY
    )
    interval = when(group_size >= _MIN_PREFILTER_GROUP_SIZE, approx_bounds)
    group_stats = materialize(
        df.groupBy(*keys).agg(
            *aggregates, group_size.alias("_size"), interval.alias("_interval")
        )
    )
    clamped_value = least(
        greatest(value_column, col("_interval")[0]), col("_interval")[1]
    )
    value_counts = materialize(
        df.select(*keys, value_column)
        .join(group_stats.select(*keys, "_size", "_interval"), list(keys))
        .groupBy(*keys, "_size", clamped_value.alias(value_column))
        .count()
    )

    split = split_long_series(value_counts, Series(tuple(keys), (value_column,)))
    ranked_df = split.with_columns(
        split.assign(value_counts), rank=split.running_sum(col("count"))
    )
    spans_midpoint = col("_size").between(
        2 * (col("rank") - col("count")), 2 * col("rank")
    )
    medians = (
        ranked_df.filter(spans_midpoint)
        .groupBy(*keys)
        .agg(avg(value_column).alias("median"))
    )
    return group_stats.join(medians, list(keys)).drop("_size", "_interval")
