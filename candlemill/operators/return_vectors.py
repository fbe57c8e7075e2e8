"""Per-ticker return vectors over a lookback window, and helpers for comparing them pairwise."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
)

from candlemill.functions.columns import evaluate_once
from candlemill.functions.dates import Lookback
from candlemill.operators.extract import filter_by_lookback
from candlemill.operators.indicators import add_returns

MIN_ACTIVE_RETURNS = 60

# Takes a tile's rows and the row indices of its two blocks, which are equal for diagonal tiles.
TileKernel = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


def build_return_vectors(bars: DataFrame, lookback: Lookback) -> DataFrame:
    """Build a ``returns`` array for each ticker with bars in the lookback window.

    The array has one element per weekday, null where the return is missing. Only bars in the
    window are used, so a ticker's first bar in it has no return.
    """
    indexed_return = struct(lookback.position(col("date")), "daily_return")
    per_ticker = (
        add_returns(filter_by_lookback(bars, lookback))
        .groupBy("ticker")
        .agg(
            map_from_entries(collect_list(indexed_return)).alias("returns"),
            count("daily_return").alias("return_count"),
            count_if(col("daily_return") != 0).alias("move_count"),
        )
    )
    weekdays = sequence(lit(0), lit(lookback.weekdays - 1))
    ordered_returns = evaluate_once(
        col("returns"), lambda by_day: transform(weekdays, lambda day: by_day[day])
    )
    return per_ticker.withColumn("returns", ordered_returns)


def filter_active_tickers(
    vectors: DataFrame, min_returns: int = MIN_ACTIVE_RETURNS
) -> DataFrame:
    """Keep vectors with a nonzero return and enough observations to zero-fill missing returns."""
    is_active = (col("return_count") >= min_returns) & (col("move_count") > 0)
    return vectors.filter(is_active).select("ticker", "returns")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length arrays to the rows of a matrix, with NaN for null."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def as_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array, the inverse of :func:`as_matrix`."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Zero-fill, centre and L2-normalize returns so that dot products are correlations.

    Return the unit vectors and the norm each row was divided by.
    """
    matrix = as_matrix(vectors)
    filled = np.where(np.isnan(matrix), 0.0, matrix)
    centred = filled - filled.mean(axis=1, keepdims=True)
    norms = np.linalg.norm(centred, axis=1)
    return centred / norms[:, None], norms


def compare_in_tiles(
    members: DataFrame,
    group_cols: Sequence[str],
    kernel: TileKernel,
    metrics_schema: str,
) -> DataFrame:
    """Apply ``kernel`` to every pair of members in a group exactly once, in bounded-size tiles.

    Members must have their ``block`` and their group's ``block_count``. A tile pairs two blocks, or
    one with itself, so a large group is split into many small tasks. Only vectors are shuffled;
    pairs are generated inside the kernel, which returns a :func:`build_pair_table` result with the
    columns in ``metrics_schema``.
    """

    def process_tile(key: tuple, tile: pa.Table) -> pa.Table:
        blocks = tile["block"].to_numpy()
        left, right = (
            np.flatnonzero(blocks == block_id.as_py()) for block_id in key[-2:]
        )
        return kernel(tile, left, right)

    return (
        members.withColumn("other", explode(sequence(lit(0), col("block_count") - 1)))
        .withColumns(
            {"left": least("block", "other"), "right": greatest("block", "other")}
        )
        .drop("other", "block_count")
        .groupBy(*group_cols, "left", "right")
        .applyInArrow(
            process_tile, f"ticker_a string, ticker_b string, {metrics_schema}"
        )
    )


def distinct_pairs(
    mask: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of the pairs in ``mask``, excluding self-pairs and symmetric duplicates."""
    is_diagonal = np.array_equal(left, right)
    first, second = np.nonzero(np.triu(mask, 1) if is_diagonal else mask)
    return left[first], right[second]


def build_pair_table(
    tile: pa.Table, first: np.ndarray, second: np.ndarray, **metrics: np.ndarray
) -> pa.Table:
    """Build a table of ticker pairs and ``metrics`` from tile row indices, smaller ticker first."""
    tickers = tile["ticker"].take(first), tile["ticker"].take(second)
    pair_cols = {
        "ticker_a": pc.min_element_wise(*tickers),
        "ticker_b": pc.max_element_wise(*tickers),
    }
    return pa.table(pair_cols | metrics)
