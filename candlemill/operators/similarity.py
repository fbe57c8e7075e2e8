"""Market-wide return correlation: near-duplicate tickers and first principal component loadings.

Both operators take the return vectors from ``filter_active_tickers``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from candlemill.operators.joins import join_aggregate
from candlemill.operators.return_vectors import (
    as_arrays,
    as_matrix,
    compare_in_tiles,
    distinct_pairs,
    build_pair_table,
    normalize_vectors,
)
from candlemill.sources.scratch import materialize

# Probability that two unrelated stocks match on a hash bit, given their shared market exposure.
_RANDOM_BIT_MATCH_RATE = 0.6
# Comparing a vector with this many others costs about as much as shuffling it once more.
_TARGET_BUCKET_SIZE = 128
_MIN_BITS, _MAX_BITS = 4, 40
_BUCKET_KEY = ["hash_no", "cell"]


def _choose_lsh_params(
    num_tickers: int, min_correlation: float, miss_rate: float
) -> tuple[int, int]:
    """Return the bits per hash to keep buckets small and the hash count to meet ``miss_rate``."""
    required_bits = math.log(max(num_tickers, 1) / _TARGET_BUCKET_SIZE) / -math.log(
        _RANDOM_BIT_MATCH_RATE
    )
    num_bits = min(max(round(required_bits), _MIN_BITS), _MAX_BITS)
    collision_prob = (1 - math.acos(min_correlation) / math.pi) ** num_bits
    return num_bits, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))


def _assign_lsh_buckets(
    vectors: DataFrame, min_correlation: float, miss_rate: float
) -> DataFrame:
    """Emit a row per vector and ``hash_no``, with its bucket in ``cell`` and all in ``cells``."""
    num_tickers = vectors.count()
    num_bits, num_hashes = _choose_lsh_params(num_tickers, min_correlation, miss_rate)
    # Rare hash values share a bucket to avoid calling the kernel for only a few vectors.
    num_buckets = max(num_tickers // _TARGET_BUCKET_SIZE, 2**_MIN_BITS) | 1

    @arrow_udf("array<long>")
    def hash_to_buckets(returns: pa.Array) -> pa.Array:
        unit_vectors, _ = normalize_vectors(returns)
        hyperplanes = np.random.default_rng(0).standard_normal(
            (num_hashes, unit_vectors.shape[1], num_bits)
        )
        hashes = np.column_stack(
            [
                (unit_vectors @ normals > 0) @ (1 << np.arange(num_bits))
                for normals in hyperplanes
            ]
        )
        return as_arrays(hashes % num_buckets)

    hashed = vectors.withColumn("cells", hash_to_buckets("returns"))
    return hashed.select("*", posexplode("cells").alias(*_BUCKET_KEY))


def _split_skewed_buckets(bucketed: DataFrame, block_members: int) -> DataFrame:
    """Add ``block`` and ``block_count`` to limit each block to about ``block_members`` rows."""
    skewed_buckets = (
        bucketed.groupBy(*_BUCKET_KEY)
        .agg(ceil(count("*") / block_members).alias("block_count"))
        .filter(col("block_count") > 1)
    )
    return (
        join_aggregate(bucketed, skewed_buckets, _BUCKET_KEY, "ticker", "left")
        .fillna({"block_count": 1})
        .withColumn("block", pmod(xxhash64("ticker"), "block_count"))
    )


def _find_correlated_pairs(
    min_correlation: float, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    unit_vectors, _ = normalize_vectors(tile["returns"])
    first, second = distinct_pairs(
        unit_vectors[left] @ unit_vectors[right].T >= min_correlation, left, right
    )
    # Deduplicate across hashes: emit a pair only from the first bucket it shares.
    prior_buckets = as_matrix(tile["cells"])[:, : tile["hash_no"][0].as_py()]
    is_first_collision = (prior_buckets[first] != prior_buckets[second]).all(axis=1)
    first = first[is_first_collision]
    second = second[is_first_collision]
    correlation = np.minimum(np.vecdot(unit_vectors[first], unit_vectors[second]), 1.0)
    return build_pair_table(tile, first, second, correlation=correlation)


def find_near_duplicate_pairs(
    vectors: DataFrame,
    min_correlation: float = 0.95,
    miss_rate: float = 0.005,
    block_members: int = 512,
) -> DataFrame:
    """Return ticker pairs at or above ``min_correlation``, with their exact correlation.

    Random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002) buckets similar vectors, and
    only vectors in the same bucket are compared. The false negative rate is ``miss_rate`` at the
    threshold and lower above it. There are no false positives, and skewed buckets are tiled rather
    than truncated.
    """
    bucketed = _assign_lsh_buckets(materialize(vectors), min_correlation, miss_rate)
    with_blocks = _split_skewed_buckets(bucketed, block_members)
    kernel = partial(_find_correlated_pairs, min_correlation)
    return compare_in_tiles(with_blocks, _BUCKET_KEY, kernel, "correlation double")


def _partial_gram_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's days x days Gram matrix, with its unit vectors' sum as the last row."""
    total = None
    for batch in batches:
        unit_vectors, _ = normalize_vectors(batch["returns"])
        batch_sums = np.vstack(
            [unit_vectors.T @ unit_vectors, unit_vectors.sum(axis=0)]
        )
        total = batch_sums if total is None else total + batch_sums
    if total is not None:
        row, column = np.indices(total.shape).reshape(2, -1)
        yield pa.record_batch({"row": row, "column": column, "value": total.ravel()})


def factor_loadings(vectors: DataFrame) -> DataFrame:
    """Return each ticker's correlation with the first principal component of all tickers' returns.

    The component comes from the days x days Gram matrix, so the data collected to the driver is
    quadratic in the lookback and independent of the number of tickers.
    """
    vectors = materialize(vectors)
    entries = (
        vectors.select("returns")
        .mapInArrow(_partial_gram_matrix, "row long, column long, value double")
        .groupBy("row", "column")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by([("row", "ascending"), ("column", "ascending")])
    )
    if not entries:
        null_double = lit(None).cast("double")
        return vectors.select(
            "ticker", null_double.alias("loading"), null_double.alias("explained_share")
        )

    sums = entries["value"].to_numpy().reshape(-1, entries["column"][-1].as_py() + 1)
    eigenvalues, eigenvectors = np.linalg.eigh(sums[:-1])
    factor = eigenvectors[:, -1] * math.copysign(1.0, eigenvectors[:, -1] @ sums[-1])

    @arrow_udf("double")
    def compute_loading(returns: pa.Array) -> pa.Array:
        return pa.array(normalize_vectors(returns)[0] @ factor)

    return vectors.select(
        "ticker",
        compute_loading("returns").alias("loading"),
        lit(float(eigenvalues[-1] / eigenvalues.sum())).alias("explained_share"),
    )
