"""Distributed calculations match their single-task reference implementations."""

import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, pmod, when, xxhash64
from pytest import approx

from candlemill.operators.clipping import clip_outliers
from candlemill.operators.graphs import find_connected_components, resolve_chains
from candlemill.operators.intraday import compute_slice_macd
from candlemill.operators.long_series import (
    RANGE,
    RANGE_ROWS_SETTING,
    split_long_series,
)
from candlemill.operators.medians import aggregate_with_median
from candlemill.operators.series import Series
from candlemill.schemas import DOUBLE, INTRADAY_BARS, STRING, schema
from tests.support import (
    assert_same_rows,
    collect_by_key,
    column,
    create_df,
    make_live_slice,
    random_walk,
    override_spark_conf,
)

SERIES = Series(("key",), ("time", "id"))


def create_skewed_df(spark, row_count):
    """Create rows where a third share a null key and one time, and the rest form short series."""
    is_hot_key = col("id") < row_count / 3
    return spark.range(row_count).withColumns(
        {
            "key": when(~is_hot_key, floor(col("id") / 5)),
            "time": when(is_hot_key, 0).otherwise(-col("id")),
            "value": pmod(xxhash64("id"), lit(100)),
        }
    )


def create_grouped_df(spark, groups):
    rows = [
        {"key": key, "x": float(x)} for key, values in groups.items() for x in values
    ]
    return create_df(spark, rows, schema(key=STRING, x=DOUBLE))


def test_skewed_series_is_split_into_balanced_ranges_by_default(spark):
    df = create_skewed_df(spark, 900_000)
    split = split_long_series(df, SERIES)
    range_sizes = column(
        split.assign(df).dropna(subset=RANGE).groupBy(RANGE).count(), "count"
    )
    assert sum(range_sizes) == 300_000
    assert max(range_sizes) < 900_000 / 16


@pytest.mark.usefixtures("short_ranges")
def test_scans_over_ranges_match_window_functions(spark):
    df = create_skewed_df(spark, 600)
    value = col("value")
    split = split_long_series(df, SERIES)
    expr_pairs = {
        "total": (split.running_sum(value), F.sum(value).over(SERIES.so_far)),
        "highest": (split.running_max(value), F.max(value).over(SERIES.so_far)),
        "place": (split.position(), SERIES.position().cast("long")),
        "length": (split.length(), count("*").over(SERIES.whole)),
        "before": (split.previous(value), SERIES.previous(value)),
        "after": (split.following(value), SERIES.following(value)),
    }
    actual = split.with_columns(
        split.assign(df), **{name: p[0] for name, p in expr_pairs.items()}
    )
    assert actual.select(RANGE).distinct().count() > 20
    expected = df.withColumns({name: p[1] for name, p in expr_pairs.items()})
    assert_same_rows(actual.drop(RANGE), expected)


def test_ema_propagates_across_long_ranges(spark):
    closes = random_walk(9000, seed=3)
    slices = [
        make_live_slice(n, n // 100, close=close) for n, close in enumerate(closes)
    ]
    with override_spark_conf(spark, RANGE_ROWS_SETTING, "1500"):
        result = compute_slice_macd(
            create_df(spark, slices + slices[:4000], INTRADAY_BARS)
        )
    expected = pd.Series(closes).ewm(span=26, adjust=False).mean()
    np.testing.assert_allclose(
        column(result, "ema_26", "slice_id"), expected, rtol=1e-13
    )


@pytest.mark.usefixtures("short_ranges")
def test_medians_are_exact_regardless_of_group_size_and_ties(spark):
    rng = np.random.default_rng(0)
    groups = {
        "single": [3],
        "pair": [1, 2],
        "even": rng.normal(size=30_000),
        "odd": rng.standard_cauchy(size=2001),
        "mostly equal": [*[0] * 9000, *rng.normal(size=1000)],
        "two values": [-1, 5] * 4000,
    }
    medians = aggregate_with_median(
        create_grouped_df(spark, groups).repartition(5), ["key"], "x"
    )
    assert dict(medians.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


def reference_clipped_stats(values):
    values, iterations = np.asarray(values, float), 0
    while np.ptp(values) > 0:
        inliers = values[np.abs(values - values.mean()) <= 2.5 * values.std(ddof=1)]
        if len(inliers) == len(values):
            break
        values, iterations = inliers, iterations + 1
    mean = approx(values.mean(), rel=1e-9, abs=0)
    stddev = (
        None if len(values) == 1 else approx(statistics.stdev(values), rel=1e-9, abs=0)
    )
    return dict(kept_count=len(values), repeats=iterations, mean=mean, deviation=stddev)


def test_histogram_sigma_clipping_matches_reference(spark):
    rng = np.random.default_rng(1)
    groups = {
        "single": [0.3],
        "equal": [0.1] * 50,
        "equal but one": [*[0.1] * 50, 9.0],
        "heavy tails": rng.standard_cauchy(60_000),
        "narrow": 5 + 1e-4 * rng.standard_t(3, 20_000),
        "tied": rng.standard_t(2, 20_000).round(1),
        "one by one": [0, 1, -1] * 5 + [10.0**power for power in range(1, 60)],
    }
    result = collect_by_key(
        clip_outliers(create_grouped_df(spark, groups), "key", "x", 2.5), "key"
    )
    for key, values in groups.items():
        assert result[key] == {
            "key": key,
            "value_count": len(values),
            **reference_clipped_stats(values),
        }


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    chain = [(n, n + 1) for n in range(70)]
    chain_with_cycle = [(n, n + 1) for n in range(100, 140)] + [(140, 133)]
    successors = spark.createDataFrame(chain + chain_with_cycle, ["node", "target"])
    resolved = collect_by_key(resolve_chains(successors), "node")
    assert all(
        (resolved[n]["chain_end"], resolved[n]["hops"]) == (70, 70 - n)
        for n in range(70)
    )
    assert all(
        resolved[n]["chain_end"] is resolved[n]["hops"] is None for n in range(100, 141)
    )


def test_connected_components_of_permuted_path_and_star_graph(spark):
    path = np.random.default_rng(2).permutation(60).tolist()
    edges = [sorted(pair) for pair in zip(path, path[1:])] + [
        [n, 500] for n in range(100, 300)
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, ["low", "high"])
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 300), 500], 100
    )
