"""Batch reports across all configured universes.

The data is skewed: nearly every universe contains the index fund, and ticker lists can be very
long. Per-ticker metrics are computed once and shared, and ticker lists are split into blocks.
"""

from __future__ import annotations

from datetime import date
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    asc,
    avg,
    ceil,
    coalesce,
    col,
    desc,
    first,
    floor,
    greatest,
    lit,
    posexplode,
    product,
    size,
    stddev_samp,
    try_divide,
    when,
)

from candlemill.functions.dates import DEFAULT_LOOKBACK_DAYS, Lookback, weekdays_between
from candlemill.functions.numeric import (
    annualize,
    change,
    deviation,
    percent,
    round_half_even,
    sharpe_ratio,
)
from candlemill.operators.extract import filter_by_lookback
from candlemill.operators.graphs import find_connected_components
from candlemill.operators.joins import as_of_join, join_aggregate, salted_join
from candlemill.operators.ranking import top_per_key
from candlemill.operators.return_vectors import (
    as_matrix,
    compare_in_tiles,
    distinct_pairs,
    build_pair_table,
)
from candlemill.operators.series import Series
from candlemill.sources.scratch import materialize

MIN_OBSERVATIONS = 20
BLOCK_MEMBERS = 128

# Below this ratio of variance to mean square, the sum-of-products formula loses too much precision.
_WELL_CONDITIONED = 1e-3


def universe_lookback() -> Column:
    """Return a universe's lookback in weekdays, clamped to be non-negative."""
    return greatest(coalesce("lookback_days", lit(DEFAULT_LOOKBACK_DAYS)), lit(0))


def universe_tickers() -> Column:
    """Return a universe's tickers with nulls and duplicates removed."""
    return array_distinct(array_compact("tickers"))


def explode_universe_members(
    universes: DataFrame, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Return one row per universe and ticker, with its ``lookback`` and block index."""
    return _explode_into_blocks(
        universes, block_members, universe_lookback().alias("lookback")
    )


def _explode_into_blocks(
    df: DataFrame, block_members: int, *extra_cols: Column | str
) -> DataFrame:
    cleaned = df.withColumn("tickers", universe_tickers()).withColumn(
        "block_count", ceil(size("tickers") / block_members)
    )
    return cleaned.select(
        "*", posexplode("tickers").alias("position", "ticker")
    ).select(
        "universe_id",
        "ticker",
        *extra_cols,
        floor(col("position") / block_members).alias("block"),
        "block_count",
    )


def member_returns(
    universes: DataFrame, vectors: DataFrame, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Join universe members to their return vectors, dropping members without one."""
    members = _explode_into_blocks(universes, block_members)
    return salted_join(
        members, vectors.select("ticker", "returns"), ("ticker",), "universe_id"
    )


def build_leaderboards(
    universes: DataFrame, bars: DataFrame, run_date: date, count: int = 5
) -> DataFrame:
    """Return each universe's top ``count`` tickers by Sharpe ratio over its lookback.

    A cumulative window scans each ticker once, from its latest bar back to its longest requested
    lookback. This also yields the metrics for all shorter lookbacks, which an as-of join looks up.
    """
    members = explode_universe_members(universes)
    requests = materialize(members.select("ticker", "lookback").distinct())
    max_lookback = requests.select(F.max("lookback")).first()[0] or 0
    ticker_max_lookbacks = requests.groupBy("ticker").agg(
        F.max("lookback").alias("reach")
    )
    latest_first = Series(("ticker",), ("lookback",))
    daily_returns = (
        filter_by_lookback(bars, Lookback(run_date, max_lookback))
        .withColumn("lookback", weekdays_between("date", lit(run_date)).cast("int"))
        .join(ticker_max_lookbacks, "ticker")
        .filter(col("lookback") <= col("reach"))
        .withColumn("step", change(latest_first.previous("close"), "close"))
    )
    window = latest_first.so_far
    sharpe = sharpe_ratio(avg("step").over(window), stddev_samp("step").over(window))
    metrics = daily_returns.select(
        "ticker",
        "lookback",
        F.count("*").over(window).alias("bar_count"),
        round_half_even(sharpe, 4).alias("sharpe_ratio"),
        percent(change(first("close").over(window), "close")).alias("total_return_pct"),
    ).filter(col("bar_count") >= MIN_OBSERVATIONS)

    matched = as_of_join(requests, metrics, latest_first).filter(
        col("as_of").isNotNull()
    )
    sort_order = [desc("as_of.sharpe_ratio"), asc("ticker")]
    scored = salted_join(members, matched, requests.columns, "universe_id")
    top_tickers = top_per_key(scored, ("universe_id",), sort_order, count)
    return top_tickers.select("universe_id", "place", "as_of.*").drop("lookback")


def portfolio_risk(universes: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute return, volatility, 95% VaR and expected shortfall per equal-weight universe."""
    daily_returns = (
        member_returns(universes, vectors)
        .repartition("universe_id", "block")
        .select("universe_id", posexplode("returns").alias("day", "member_return"))
        .dropna(subset="member_return")
        .groupBy("universe_id", "day")
        .agg(avg("member_return").alias("day_return"))
    )
    worst_first = Series(("universe_id",), ("day_return",))
    is_in_tail = worst_first.position() <= ceil(
        F.count("*").over(worst_first.whole) / 20
    )
    return (
        daily_returns.withColumn("tail_return", when(is_in_tail, col("day_return")))
        .groupBy("universe_id")
        .agg(
            F.count("*").alias("day_count"),
            (product(1 + col("day_return")) - 1).alias("total_return"),
            annualize(deviation("day_return")).alias("annualized_vol"),
            F.max("tail_return").alias("var_95"),
            avg("tail_return").alias("shortfall_95"),
        )
        .filter(col("day_count") >= MIN_OBSERVATIONS)
    )


def _centred_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute centred sums ``xx``, ``yy`` and ``xy`` per row pair; constant rows give exactly 0."""
    both_valid = ~np.isnan(left + right)

    def centre_rows(rows: np.ndarray) -> np.ndarray:
        first_valid = np.take_along_axis(
            rows, both_valid.argmax(axis=1, keepdims=True), axis=1
        )
        shifted = np.where(both_valid, rows - first_valid, 0.0)
        return (
            shifted - shifted.mean(axis=1, keepdims=True, where=both_valid)
        ) * both_valid

    x, y = centre_rows(left), centre_rows(right)
    return np.array([np.vecdot(x, x), np.vecdot(y, y), np.vecdot(x, y)])


def _pair_statistics(
    min_correlation: float | None, tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Compute a tile's pairwise statistics over common return days using masked matrix products."""
    returns = as_matrix(tile["returns"])
    valid_mask = (~np.isnan(returns)).astype(float)
    filled = np.where(valid_mask, returns, 0.0)
    counts, sums, squares = (
        values @ valid_mask.T for values in (valid_mask, filled, filled**2)
    )
    idx_a, idx_b = distinct_pairs(
        counts[np.ix_(left, right)] >= MIN_OBSERVATIONS, left, right
    )
    counts = counts[idx_a, idx_b]
    x = sums[idx_a, idx_b]
    y = sums[idx_b, idx_a]
    products = (filled @ filled.T)[idx_a, idx_b]
    raw_moments = np.array([squares[idx_a, idx_b], squares[idx_b, idx_a], products])
    moments = raw_moments - np.array([x * x, y * y, x * y]) / counts
    unstable = (moments[:2] < _WELL_CONDITIONED * raw_moments[:2]).any(axis=0)
    moments[:, unstable] = _centred_moments(
        returns[idx_a[unstable]], returns[idx_b[unstable]]
    )

    xy = moments[2]
    scale = np.sqrt(moments[0] * moments[1])
    pair_mask = (
        ...
        if min_correlation is None
        else (scale > 0) & (xy >= min_correlation * scale)
    )
    stats = {
        "common_days": counts.astype(np.int64),
        "list_count": tile["list_count"].to_numpy()[idx_a],
        "xy": xy,
        "scale": scale,
    }
    filtered_stats = {name: values[pair_mask] for name, values in stats.items()}
    return build_pair_table(tile, idx_a[pair_mask], idx_b[pair_mask], **filtered_stats)


def _pairs_per_list(
    universes: DataFrame,
    vectors: DataFrame,
    block_members: int,
    min_correlation: float | None = None,
) -> DataFrame:
    """Compute pair statistics per distinct ticker list, with the count of universes sharing it."""
    ticker_lists = universes.groupBy(
        array_sort(universe_tickers()).alias("tickers")
    ).agg(F.min("universe_id").alias("universe_id"), F.count("*").alias("list_count"))
    members = _explode_into_blocks(ticker_lists, block_members, "list_count")
    return compare_in_tiles(
        salted_join(
            members, vectors.select("ticker", "returns"), ("ticker",), "universe_id"
        ),
        ["universe_id"],
        partial(_pair_statistics, min_correlation),
        "common_days long, list_count long, xy double, scale double",
    )


def compute_universe_pair_statistics(
    universes: DataFrame, vectors: DataFrame, block_members: int = BLOCK_MEMBERS
) -> DataFrame:
    """Compute covariance and correlation over common days for ticker pairs sharing a universe."""
    return (
        _pairs_per_list(universes, vectors, block_members)
        .groupBy("ticker_a", "ticker_b")
        .agg(
            F.max("common_days").alias("common_days"),
            F.sum("list_count").alias("universe_count"),
            F.max(col("xy") / (col("common_days") - 1) + 0.0).alias("covariance"),
            F.max(try_divide("xy", "scale")).alias("correlation"),
        )
    )


def find_correlated_clusters(
    universes: DataFrame, vectors: DataFrame, min_correlation: float = 0.8
) -> DataFrame:
    """Cluster tickers into connected components of highly correlated pairs sharing a universe."""
    pairs = _pairs_per_list(universes, vectors, BLOCK_MEMBERS, min_correlation)
    edges = pairs.select(col("ticker_a").alias("low"), col("ticker_b").alias("high"))
    non_root_nodes = find_connected_components(edges.distinct()).toDF(
        "ticker", "cluster_ticker"
    )
    sizes = non_root_nodes.groupBy("cluster_ticker").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    members = vectors.join(non_root_nodes, "ticker", "left").select(
        "ticker", coalesce("cluster_ticker", "ticker").alias("cluster_ticker")
    )
    with_sizes = join_aggregate(members, sizes, ["cluster_ticker"], "ticker", "left")
    return with_sizes.fillna({"cluster_size": 1}).select(
        "ticker", "cluster_ticker", "cluster_size"
    )
