"""Return vector calculations match dense NumPy reference implementations."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import ArrayType
from pytest import approx

from candlemill.functions.dates import Lookback
from candlemill.operators.return_vectors import (
    filter_active_tickers,
    build_return_vectors,
)
from candlemill.operators.risk_parity import compute_risk_parity_weights
from candlemill.operators.similarity import factor_loadings, find_near_duplicate_pairs
from candlemill.operators.universes import compute_universe_pair_statistics
from candlemill.schemas import DOUBLE, STRING, UNIVERSES, schema
from tests.support import NOON, column, create_df, history, records

DAYS = 90


def market(ticker_count, seed=0):
    """Generate returns by day and ticker with a common market factor and a few missing values."""
    rng = np.random.default_rng(seed)
    market_component = rng.normal(size=(DAYS, 1)) * rng.uniform(-0.5, 1.5, ticker_count)
    returns = (market_component + rng.normal(size=(DAYS, ticker_count))) * rng.uniform(
        0.001, 0.05, ticker_count
    )
    returns[rng.random(returns.shape) < 0.03] = np.nan
    return pd.DataFrame(returns, columns=[f"T{n:04d}" for n in range(ticker_count)])


def create_return_vectors_df(spark, returns):
    rows = [
        {
            "ticker": ticker,
            "returns": [None if np.isnan(value) else value for value in series],
        }
        for ticker, series in returns.items()
    ]
    return create_df(spark, rows, schema(ticker=STRING, returns=ArrayType(DOUBLE)))


def create_universes_df(spark, *ticker_lists):
    rows = [
        {"universe_id": universe_id, "tickers": tickers}
        for universe_id, tickers in enumerate(ticker_lists)
    ]
    return create_df(spark, rows, UNIVERSES)


def test_vectors_contain_lookback_returns_aligned_by_weekday(spark):
    gap_bars = history("GAP", [1, 2, 4, 5, 12, 6])
    bars = [
        *gap_bars[:3],
        *gap_bars[4:],
        *history("FLAT", [3] * 6),
        *history("YOUNG", [1, 2]),
    ]
    vectors = build_return_vectors(create_df(spark, bars), Lookback.before(NOON, 5))
    assert records(filter_active_tickers(vectors, min_returns=3)) == [
        {"ticker": "GAP", "returns": [None, 1.0, None, 2.0, -0.5]}
    ]


def test_blockwise_statistics_cover_each_universe_pair_once(spark):
    returns = market(11).assign(CONSTANT=0.1, RARE=[0.5, *[np.nan] * (DAYS - 1)])
    universes = create_universes_df(
        spark, list(returns)[::-1], ["T0001", "T0000", None], None
    )
    pairs = records(
        compute_universe_pair_statistics(
            universes, create_return_vectors_df(spark, returns), block_members=4
        )
    )
    assert len(pairs) == 12 * 11 / 2
    for pair in pairs:
        a = returns[pair["ticker_a"]]
        b = returns[pair["ticker_b"]]
        moments = [pair["covariance"], pair["correlation"]]
        if a.name == "CONSTANT":
            assert moments == [0, None]
        else:
            assert moments == approx([a.cov(b), a.corr(b)], rel=1e-9, abs=0)
        assert pair["common_days"] == (a * b).count()
        assert pair["universe_count"] == 1 + ((a.name, b.name) == ("T0000", "T0001"))


@pytest.mark.parametrize(
    "block_members", [4096, 32], ids=["in one task", "across tasks"]
)
def test_risk_parity_weights_equalize_risk_contributions(spark, block_members):
    returns = market(150).assign(TWIN=lambda r: r.T0000, HEDGE=lambda r: -3 * r.T0000)
    ticker_lists = [
        list(returns),
        ["T0000", "TWIN", "HEDGE", "T0001"],
        ["T0002"],
        list(returns)[:40],
    ]
    universes = create_universes_df(
        spark, *([*tickers, tickers[0], "NOWHERE"] for tickers in ticker_lists), []
    )
    result = compute_risk_parity_weights(
        universes, create_return_vectors_df(spark, returns), block_members=block_members
    )
    weights = result.toPandas().set_index(["universe_id", "ticker"])["weight"]
    assert len(weights) == sum(map(len, ticker_lists))
    for universe_id, tickers in enumerate(ticker_lists):
        universe_weights = weights[universe_id][tickers].to_numpy()
        covariance = returns[tickers].fillna(0).cov().to_numpy() * (
            0.9 + 0.1 * np.eye(len(tickers))
        )
        risk_contributions = universe_weights * (covariance @ universe_weights)
        assert universe_weights.min() > 0 and universe_weights.sum() == approx(1)
        np.testing.assert_allclose(
            risk_contributions, risk_contributions.mean(), rtol=1e-10
        )


def test_near_duplicate_search_finds_borderline_pairs_and_complete_clusters(spark):
    base = market(600).fillna(0)
    noise = (
        np.random.default_rng(1).normal(size=(DAYS, 300))
        * base.iloc[:, :300].std().to_numpy()
    )
    near_duplicates = (base.iloc[:, :300] + 0.3 * noise).add_suffix(".B")
    scaled_copies = pd.DataFrame({f"COPY{n}": base.T0599 * (1 + n) for n in range(60)})
    returns = pd.concat([base, near_duplicates, scaled_copies], axis=1).sort_index(
        axis=1
    )
    correlations = returns.corr().stack()
    true_pairs = {
        (a, b): r for (a, b), r in correlations[correlations >= 0.95].items() if a < b
    }

    found_rows = find_near_duplicate_pairs(
        create_return_vectors_df(spark, returns), block_members=25
    ).collect()
    found_pairs = {(a, b): correlation for a, b, correlation in found_rows}
    assert len(found_pairs) == len(found_rows)
    assert found_pairs == approx({pair: true_pairs[pair] for pair in found_pairs})
    assert found_pairs.keys() >= set(combinations(sorted(scaled_copies), 2))
    borderline_pairs = [
        pair for pair, correlation in true_pairs.items() if correlation < 0.97
    ]
    assert len(borderline_pairs) > 150
    assert np.mean([pair in found_pairs for pair in borderline_pairs]) > 0.97


def test_market_factor_is_first_principal_component(spark):
    returns = market(200)
    filled = returns.fillna(0)
    factor = np.linalg.svd((filled - filled.mean()) / filled.std())[0][:, 0]
    expected = filled.corrwith(pd.Series(factor))
    loadings = factor_loadings(create_return_vectors_df(spark, returns).repartition(3))
    actual = column(loadings, "loading", "ticker")
    np.testing.assert_allclose(actual, expected * np.sign(expected.sum()), atol=1e-10)
    assert column(loadings, "explained_share") == approx([(expected**2).mean()] * 200)
