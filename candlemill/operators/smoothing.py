"""Exponentially decaying sums implemented with built-in window functions.

A window function cannot reference its previous result, but ``y[t] = rate * y[t-1] + term[t]``
equals a running sum of ``term[t] / rate**t``, rescaled by ``rate**t``. Those weights would overflow
in a long series, so it is split into the largest blocks that safely fit the range of a double. Each
block carries forward the latest nonzero block total, decayed by its age. Terms from older blocks
have weights below 1e-200, which is negligible at double precision. A sum that underflows keeps its
sign, and :func:`preserve_ratio_on_underflow` preserves the ratio between sums.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    last,
    lit,
    signum,
    struct,
    when,
)

from candlemill.operators.series import Series

# Weights within a block range from 1 / _MAX_WEIGHT to _MAX_WEIGHT.
_MAX_WEIGHT = 1e250
_NEGLIGIBLE_WEIGHT = 1e-200
_UNDERFLOW_THRESHOLD = 1e-150


class DecayingSum(NamedTuple):
    """A running sum of non-null ``term`` values, each weighted by ``rate ** age``."""

    term: Column
    rate: float


def add_decaying_sums(
    df: DataFrame, series: Series, position_col: str, sums: Mapping[str, DecayingSum]
) -> DataFrame:
    """Add one column per entry of ``sums``.

    ``position_col`` must hold the 1-based row number within each series. Sums with similar rates
    share one extra sort within partitions. There is no extra shuffle.
    """
    if not all(0 < rate < 1 for _, rate in sums.values()):
        raise ValueError("A decay rate must lie strictly between 0 and 1.")
    pending = dict(sums)
    while pending:
        min_rate = min(rate for _, rate in pending.values())
        half_block = int(math.log(_MAX_WEIGHT) / -math.log(min_rate))
        compatible_sums = {
            name: pending.pop(name)
            for name in list(pending)
            if pending[name].rate ** (2 * half_block) < _NEGLIGIBLE_WEIGHT
        }
        df = _sum_in_blocks(df, series.keys, position_col, compatible_sums, half_block)
    return df


def preserve_ratio_on_underflow(
    df: DataFrame, series: Series, has_term: Column, *sum_cols: str
) -> DataFrame:
    """Prevent non-negative sums with the same decay rate from underflowing between terms.

    Their ratio is constant until a term is added. Once their total is too small to affect any later
    term, it is clamped to ``_UNDERFLOW_THRESHOLD``, keeping the ratio as of the most recent term.
    """
    forward_filled = last(when(has_term, struct(*sum_cols)), ignorenulls=True).over(
        series.so_far
    )
    last_sums = col("_held")
    last_total = sum(last_sums[name] for name in sum_cols)
    is_underflow = (sum(map(col, sum_cols)) < _UNDERFLOW_THRESHOLD) & (last_total > 0)

    def clamp_sum(name: str) -> Column:
        rescaled = last_sums[name] / last_total * _UNDERFLOW_THRESHOLD
        lower_bound = signum(last_sums[name]) * sys.float_info.min
        return when(is_underflow, greatest(rescaled, lower_bound)).otherwise(col(name))

    clamped = df.withColumn("_held", forward_filled).withColumns(
        {name: clamp_sum(name) for name in sum_cols}
    )
    return clamped.drop("_held")


def _sum_in_blocks(
    df: DataFrame,
    keys: tuple[str, ...],
    position_col: str,
    sums: Mapping[str, DecayingSum],
    half_block: int,
) -> DataFrame:
    block_size = 2 * half_block
    offset = (col(position_col) - 1) % block_size
    block_window = Series((*keys, "_block"), (position_col,)).so_far
    preceding_window = Series(keys, ("_block", position_col)).earlier

    rates = sorted({rate for _, rate in sums.values()})
    weight_cols = {rate: f"_weight_{index}" for index, rate in enumerate(rates)}
    weighted = df.withColumns(
        {"_block": floor((col(position_col) - 1) / block_size)}
        | {name: F.pow(rate, half_block - offset) for rate, name in weight_cols.items()}
    )
    block_sums = weighted.withColumns(
        {
            name: F.sum(term * col(weight_cols[rate])).over(block_window)
            for name, (term, rate) in sums.items()
        }
    )

    def get_last_block_total(name: str) -> Column:
        total = when(
            (offset == block_size - 1) & (col(name) != 0), struct("_block", name)
        )
        return last(total, ignorenulls=True).over(preceding_window)

    def finalize_sum(name: str, rate: float) -> Column:
        prior_block = col(f"_inherited_{name}")
        prior_total = coalesce(prior_block[name], lit(0.0))
        # Apply the decay in two halves, since a single factor would underflow.
        half_decay = F.pow(rate**half_block, col("_block") - prior_block["_block"])
        carryover = coalesce(prior_block[name] * half_decay * half_decay, lit(0.0))
        total = (col(name) + carryover) / col(weight_cols[rate])
        return when(total == 0, signum(prior_total) * sys.float_info.min).otherwise(
            total
        )

    prior_totals = {f"_inherited_{name}": get_last_block_total(name) for name in sums}
    return (
        block_sums.withColumns(prior_totals)
        .withColumns(
            {name: finalize_sum(name, rate) for name, (_, rate) in sums.items()}
        )
        .drop("_block", *weight_cols.values(), *prior_totals)
    )
