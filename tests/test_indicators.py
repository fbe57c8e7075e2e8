from collections import defaultdict
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql.functions import col, lit
from pytest import approx

from candlemill.operators.features import add_features, cast_types, stage
from candlemill.operators.indicators import add_momentum, add_returns
from candlemill.operators.rolling import add_rolling
from candlemill.operators.summaries import (
    summarize_returns,
    summarize_sectors,
    summarize_signals,
)
from candlemill.schemas import REQUIRED_COLUMNS, STAGING, STRING, schema
from tests.support import (
    NOON,
    assert_same_rows,
    collect_by_key,
    column,
    create_df,
    history,
    random_walk,
    records,
    weekdays,
)

SERIES = [
    *history("TINY", [100, 110, 99, 99, 118.8], volumes=[1000, 2000, 1500, 1000, 3000]),
    *history("RAMP", range(101, 161)),
    *history("ZIGZAG", accumulate([2, -1] * 20, initial=100)),
    *history("FLAT", [100.1] * 40),
    *history("CRASH", [100] * 30 + [50], volumes=[1000] * 30 + [5000]),
    *history("EARLY_DROP", [100, 50, 60]),
    *history("ONE_BAR", [100]),
]


@pytest.fixture(scope="module")
def staged(spark):
    df = stage(create_df(spark, SERIES), NOON).persist()
    yield df
    df.unpersist()


@pytest.fixture(scope="module")
def bars(staged):
    """Return staged rows indexed by ticker and 1-based bar number."""
    rows_by_ticker = defaultdict(dict)
    for row in records(staged, "date"):
        rows_by_ticker[row["ticker"]][len(rows_by_ticker[row["ticker"]]) + 1] = row
    return rows_by_ticker


def get_column_values(row, *columns):
    return [row[name] for name in columns]


def test_staging_matches_schema_and_preserves_row_count(staged):
    assert staged.dtypes == [
        (field.name, field.dataType.simpleString()) for field in STAGING
    ]
    assert (len(staged.columns), staged.count()) == (42, len(SERIES))


def test_price_features_and_exponential_averages(bars):
    columns = ("daily_return", "log_return", "gap_open", "ema_12", "ema_26", "macd")
    assert get_column_values(bars["TINY"][1], *columns) == [None, 0, None, 100, 100, 0]
    assert get_column_values(bars["TINY"][5], *columns) == approx(
        [0.2, 0.182322, 19.8, 103.584020, 101.848523, 1.735497], abs=1e-6
    )


@pytest.mark.parametrize(
    ("name", "first_bar"),
    [
        ("sma_10", 10),
        ("rsi_14", 15),
        ("sma_20", 20),
        ("vwap_20d", 20),
        ("bb_upper", 20),
        ("bb_pct_rank", 20),
        ("vol_20d", 21),
        ("sma_50", 30),
        ("return_zscore", 31),
    ],
)
def test_indicators_are_null_during_warm_up(bars, name, first_bar):
    non_null_bars = [
        bar_no for bar_no, row in bars["RAMP"].items() if row[name] is not None
    ]
    assert non_null_bars == list(range(first_bar, 61))


def test_moving_averages_and_bollinger_bands_on_linear_uptrend(bars):
    columns = ("sma_20", "vwap_20d", "bb_lower", "bb_upper", "bb_width", "bb_pct_rank")
    assert get_column_values(bars["RAMP"][20], *columns) == approx(
        [110.5, 110.5, 98.667840, 122.332160, 0.214157, 0.9014], abs=1e-6
    )
    assert [bars["RAMP"][bar_no]["sma_50"] for bar_no in (30, 60)] == [115.5, 135.5]


def test_rsi_uses_full_history_and_is_zero_without_losses(bars):
    assert [bars["ZIGZAG"][bar_no]["rsi_14"] for bar_no in (15, 16, 17)] == [
        65,
        69.85,
        65,
    ]
    assert get_column_values(bars["RAMP"][60], "rsi_14", "rsi_signal") == [0, None]


def test_constant_price_yields_exact_zeros_and_null_scores(bars):
    last_bar = bars["FLAT"][40]
    assert set(
        get_column_values(
            last_bar, "macd", "vol_20d", "bb_width", "above_sma20", "is_any_anomaly"
        )
    ) == {0}
    assert set(
        get_column_values(last_bar, "bb_pct_rank", "return_zscore", "volume_zscore")
    ) == {None}


def test_price_crash_yields_maximum_absolute_zscores(bars):
    columns = ("return_zscore", "volume_zscore", "bb_pct_rank", "is_any_anomaly")
    assert get_column_values(bars["CRASH"][31], *columns) == [-5.295, 5.295, 0, 1]


def test_return_summary(staged):
    summary = collect_by_key(summarize_returns(staged), "ticker")
    expected_metrics = [
        0.05,
        0.129099,
        6.1482,
        18.8,
        -10,
        204.939,
        2,
        1,
        50,
        205_975,
        5,
    ]
    assert list(summary["TINY"].values()) == ["TINY", *expected_metrics]
    non_null = {
        name: value for name, value in summary["ONE_BAR"].items() if value is not None
    }
    assert non_null == dict(
        ticker="ONE_BAR", sharpe_ratio=0, up_days=0, down_days=0, bar_count=1
    )
    assert get_column_values(
        summary["EARLY_DROP"], "total_return_pct", "max_drawdown_pct"
    ) == [-40, 0]
    assert summary["FLAT"]["sharpe_ratio"] == 0


def test_sector_turnover_includes_first_bars(staged):
    (sector,) = records(summarize_sectors(staged.where("ticker = 'TINY'")))
    assert list(sector.values()) == ["Tools", 1, 5, None, 923_900]


def test_signals_store_zero_as_null(staged):
    signals = collect_by_key(summarize_signals(staged), "ticker")
    columns = (
        "latest_rsi rsi_signal latest_macd bb_pct_rank bb_signal overall_signal".split()
    )
    assert get_column_values(signals["TINY"], *columns) == [
        None,
        "nan",
        1.7355,
        None,
        "neutral",
        "bullish",
    ]
    assert get_column_values(signals["FLAT"], *columns) == [
        None,
        "nan",
        None,
        None,
        "neutral",
        "bearish",
    ]
    assert get_column_values(signals["CRASH"], *columns) == [
        None,
        "nan",
        -3.9886,
        None,
        "neutral",
        "bearish",
    ]


def test_signals_handle_missing_indicator_columns(staged):
    signals = collect_by_key(
        summarize_signals(staged.drop("rsi_14", "rsi_signal", "macd")), "ticker"
    )
    columns = ("latest_rsi", "rsi_signal", "latest_macd", "macd_signal")
    assert get_column_values(signals["ZIGZAG"], *columns) == [
        None,
        "unknown",
        None,
        "bearish",
    ]


def test_conventional_edge_cases(spark):
    features_df = add_features(create_df(spark, SERIES), conventional=True)
    signals = collect_by_key(
        summarize_signals(features_df, conventional=True), "ticker"
    )
    columns = ("latest_rsi", "rsi_signal", "bb_pct_rank", "bb_signal")
    assert get_column_values(signals["RAMP"], *columns[:2]) == [100, "overbought"]
    assert get_column_values(signals["CRASH"], *columns) == [
        0,
        "oversold",
        0,
        "oversold",
    ]
    assert signals["TINY"]["rsi_signal"] is None
    returns = collect_by_key(
        summarize_returns(features_df, conventional=True), "ticker"
    )
    assert returns["EARLY_DROP"]["max_drawdown_pct"] == -50


def test_features_have_no_lookahead_or_cross_ticker_leakage(spark, staged):
    is_earlier = (col("ticker") == "ZIGZAG") & (col("date") < weekdays(5)[0])
    subset_df = create_df(spark, SERIES[::-1]).where(is_earlier).repartition(3)
    assert_same_rows(stage(subset_df, NOON), staged.where(is_earlier))


@pytest.mark.parametrize(("fast", "slow", "period"), [(12, 26, 14), (2, 200, 5)])
def test_smoothing_stays_accurate_over_long_history(spark, fast, slow, period):
    steps = np.arange(20_000)
    closes = pd.Series(
        (100 + 50 * np.sin(steps / 37) + steps % 7) * np.exp(-steps / 1000)
    )
    returns_df = add_returns(create_df(spark, history("LONG", closes)))
    result = add_momentum(returns_df, fast_span=fast, slow_span=slow, rsi_period=period)
    result = result.orderBy("date").toPandas()
    for span in (fast, slow):
        expected = closes.ewm(span=span, adjust=False).mean()
        np.testing.assert_allclose(result[f"ema_{span}"], expected, rtol=1e-12)
    deltas = closes.diff()
    avg_gain, avg_abs_delta = (
        series.ewm(alpha=1 / period).mean() for series in (deltas.clip(0), deltas.abs())
    )
    has_loss = (deltas < 0).cummax()
    expected = 100 * avg_gain / avg_abs_delta * has_loss
    np.testing.assert_allclose(
        result[f"rsi_{period}"][period:], expected[period:], atol=0.00501
    )


def test_rsi_is_stable_over_long_periods_without_losses(spark):
    flat_bars = history("HALTED", [10, 13, *[12] * 5000])
    rising_bars = history("CLIMBING", [10, *range(9, 15_000)])
    rsi_df = add_momentum(add_returns(create_df(spark, flat_bars + rising_bars))).where(
        "bar_no > 500"
    )
    assert column(rsi_df.select("ticker", "rsi_14").distinct(), "rsi_14", "ticker") == [
        100,
        73.58,
    ]


@pytest.mark.parametrize("length", [2, 13, 21, 60])
def test_rolling_statistics_match_numpy_with_large_offset(spark, length):
    closes = 1e6 + random_walk(100, seed=1)
    volumes = random_walk(100, seed=2).astype(int)

    def build_stat_columns(stats):
        return {
            "mean": stats.mean("close", length),
            "deviation": stats.deviation("close", length),
            "covariance": stats.covariance("close", "volume", length),
            "range": stats.highest("close", length) - stats.lowest("close", length),
        }

    rolling_df = add_rolling(
        create_df(spark, history("A", closes, volumes=volumes)), build_stat_columns
    )
    result = rolling_df.orderBy("date").toPandas()[length - 1 :]
    x, y = (sliding_window_view(values, length) for values in (closes, volumes))
    np.testing.assert_allclose(result["mean"], x.mean(axis=1), rtol=1e-14)
    np.testing.assert_allclose(result["deviation"], x.std(axis=1, ddof=1), atol=1e-9)
    covariances = [np.cov(*pair)[0, 1] for pair in zip(x, y)]
    np.testing.assert_allclose(result["covariance"], covariances, atol=1e-8)
    np.testing.assert_array_equal(result["range"], np.ptp(x, axis=1))


def test_cast_types_truncates_volume_drops_invalid_keys_and_rejects_non_numeric(spark):
    string_schema = schema(**dict.fromkeys(REQUIRED_COLUMNS, STRING))
    bar = dict(
        zip(REQUIRED_COLUMNS, ["A", "2025-06-12", "NaN", "2", "1", "1.5", "7.9"])
    )
    raw_df = create_df(
        spark, [bar, bar | {"ticker": None}, bar | {"date": "June"}], string_schema
    )
    (typed_row,) = records(cast_types(raw_df))
    assert list(typed_row.values()) == ["A", *weekdays(1), None, 2.0, 1.0, 1.5, 7]
    with pytest.raises(Exception, match="Not a valid close: dear"):
        cast_types(create_df(spark, [bar | {"close": "dear"}], string_schema)).collect()


def test_rsi_stays_constant_during_long_flat_period(spark):
    alternating_closes = [100 + n % 2 for n in range(6_890)]
    closes_df = spark.createDataFrame(
        enumerate([*alternating_closes, *[102] * 30_000, 101]), "date int, close long"
    )
    momentum_df = add_momentum(add_returns(closes_df.withColumn("ticker", lit("A"))))
    rsi_values = column(momentum_df, "rsi_14", "date")
    assert (set(rsi_values[6_890:-1]), rsi_values[-1]) == ({55.29}, 0)
