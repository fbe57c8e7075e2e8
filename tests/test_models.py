"""Models detect synthetic patterns on held-out dates without look-ahead bias."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col
from pytest import approx

from candlemill.models.clustering import segment_tickers
from candlemill.models.forecasts import forecast_direction, forecast_volatility
from candlemill.models.regimes import label_regimes
from candlemill.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    column,
    create_df,
    history,
    create_bars_from_returns,
    random_walk,
    records,
)

CUTOFF = date(2025, 3, 3)
EARLY_END = date(2025, 4, 30)
EDGE_CASE_BARS = [
    *history("FLAT", [5] * 200),
    *history("SPLIT", [90] * 150 + [9] * 50),
    *history("ONE", [1]),
]


def read_metrics(spark, root):
    return read_table(spark, str(root / "metrics")).first()


def compute_roc_auc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (1 - labels).sum()
    )


def test_direction_model_learns_momentum(spark, tmp_path):
    shocks = np.random.default_rng(0).normal(0, 0.01, (40, 201))
    bars = create_bars_from_returns(
        spark, shocks[:, 1:] + 0.8 * shocks[:, :-1], EDGE_CASE_BARS
    )
    predictions = forecast_direction(bars, CUTOFF, str(tmp_path))
    held_out = predictions.toPandas()
    metrics = read_metrics(spark, tmp_path)
    assert (
        held_out["date"].min() == CUTOFF
        and held_out["up_probability"].between(0, 1).all()
    )
    auc = compute_roc_auc(held_out["label"], held_out["up_probability"])
    assert metrics.baseline_auc < 0.5 < 0.7 < auc == approx(metrics.model_auc, abs=1e-3)
    assert len(PipelineModel.load(metrics.model_path).stages) == 2

    truncated_predictions = forecast_direction(
        bars.where(col("date") <= EARLY_END), CUTOFF, str(tmp_path)
    )
    assert_same_rows(truncated_predictions, predictions.where(col("date") < EARLY_END))


def test_volatility_forecast_beats_trailing_volatility(spark, tmp_path):
    rng = np.random.default_rng(1)
    returns = rng.normal(size=(40, 260)) * rng.uniform(0.005, 0.03, (40, 1))
    held_out = forecast_volatility(
        create_bars_from_returns(spark, returns, EDGE_CASE_BARS), CUTOFF, str(tmp_path)
    )
    held_out = held_out.orderBy("ticker", "date").toPandas()
    assert held_out["forecast_vol"].between(0, 3).all()
    regular_rows = held_out[held_out["ticker"].str.startswith("T")]
    errors = (
        regular_rows[["forecast_vol", "vol_20d"]]
        .sub(regular_rows["realized_vol"], axis=0)
        .abs()
    )
    assert errors["forecast_vol"].mean() < 0.9 * errors["vol_20d"].mean()
    expected_vols = returns[-1, -40:].reshape(2, 20).std(axis=1, ddof=1) * np.sqrt(252)
    assert held_out.iloc[-1][["vol_20d", "realized_vol"]].tolist() == approx(
        expected_vols
    )
    assert (
        read_metrics(spark, tmp_path).model_mae
        < read_metrics(spark, tmp_path).baseline_mae
    )


def test_forecasts_fall_back_without_usable_training_data(spark, tmp_path):
    rising_bars = create_df(spark, history("UP", range(10, 150)))
    direction = forecast_direction(rising_bars, CUTOFF, str(tmp_path / "direction"))
    assert set(column(direction, "up_probability")) == {0.5}
    forecasts = records(
        forecast_volatility(rising_bars, CUTOFF, str(tmp_path / "volatility"))
    )
    assert forecasts and all(row["forecast_vol"] == row["vol_20d"] for row in forecasts)


def test_forecasts_handle_degenerate_training_data(spark, tmp_path):
    separable_bars = history("UP", range(10, 210)) + history("FLAT", [5] * 200)
    direction = forecast_direction(
        create_df(spark, separable_bars), CUTOFF, str(tmp_path / "direction")
    )
    assert all(
        abs(row["up_probability"] - row["label"]) < 0.5 for row in records(direction)
    )
    flat_bars = create_df(spark, history("FLAT", [5] * 200))
    forecasts = column(
        forecast_volatility(flat_bars, CUTOFF, str(tmp_path)), "forecast_vol"
    )
    assert forecasts == approx([0] * len(forecasts), abs=1e-9)


def test_segments_are_deterministic_k_means_clusters(spark):
    bars = [
        bar
        for seed in range(150)
        for bar in history(
            f"T{seed}", random_walk(25, seed), volumes=[10 ** (2 + seed / 40)] * 25
        )
    ]
    segments = segment_tickers(create_df(spark, bars + history("SHORT", range(1, 20))))
    assert_same_rows(segments, segment_tickers(create_df(spark, bars[::-1])))
    segments_pdf = segments.toPandas()
    features = segments_pdf[["volatility", "log_turnover", "win_share"]]
    scaled_features = (features - features.mean()) / features.std()
    centroids = scaled_features.groupby(segments_pdf["segment"]).mean()
    assert centroids.index.tolist() == [1, 2, 3, 4, 5]
    assert centroids["volatility"].is_monotonic_increasing
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) + 1 == segments_pdf["segment"]).all()


def test_identical_tickers_share_segment_with_fewer_distinct_points_than_clusters(
    spark,
):
    bars = [
        bar
        for n in range(12)
        for bar in history(f"T{n:02d}", random_walk(20, seed=n // 4))
    ]
    segments = column(segment_tickers(create_df(spark, bars)), "segment", "ticker")
    assert sorted(np.reshape(segments, (3, 4)).tolist()) == [[1] * 4, [2] * 4, [3] * 4]


def test_regimes_detect_high_volatility_regardless_of_ticker_count(spark):
    rng = np.random.default_rng(2)
    is_turbulent = np.repeat([False, True, False, True, False], [120, 60, 120, 60, 40])
    market_factor = rng.normal(size=400) * np.where(is_turbulent, 0.025, 0.004)
    returns = market_factor + rng.normal(0, 0.01, (60, 400))
    regimes = label_regimes(
        create_bars_from_returns(
            spark, [*returns[:8], *returns[8:, 200:]], EDGE_CASE_BARS
        )
    )
    predicted_turbulent = (
        np.array(column(regimes, "regime", "date")[-400:]) == "turbulent"
    )
    assert (predicted_turbulent == is_turbulent).mean() > 0.9
    assert regimes.select("regime_since").distinct().count() <= 12
    assert set(column(regimes, "model_status")) == {"two_regimes"}


@pytest.mark.parametrize("seed", range(4))
def test_stationary_noise_is_rarely_labeled_turbulent_as_ticker_count_grows(
    spark, seed
):
    rng = np.random.default_rng(seed)
    returns = rng.normal(0, 0.003 * seed, 400) + 0.01 * rng.standard_t(4, (60, 400))
    regimes = label_regimes(
        create_bars_from_returns(spark, [*returns[:3], *returns[3:, 200:]])
    )
    assert column(regimes, "regime").count("turbulent") < 0.05 * 400


def test_market_return_is_equal_weighted_mean(spark):
    regimes = label_regimes(
        create_df(spark, history("A", [10, 30]) + history("B", [10, 10]))
    )
    assert column(regimes, "market_return", "date") == [None, 1.0]


def test_short_history_reports_no_fitted_model_and_clipping_can_be_disabled(spark):
    returns = np.random.default_rng(1).normal(0, 0.01, (20, 40))
    returns[:, 30] = -0.14
    bars = create_bars_from_returns(spark, returns)
    regimes = label_regimes(bars)
    model_outputs = regimes.select(
        "model_status", "turbulent_probability", "regime", "regime_since"
    )
    assert model_outputs.distinct().collect() == [("too_short", None, None, None)]
    assert (
        column(regimes, "stress")[-1]
        == 3
        < column(label_regimes(bars, 1, np.inf), "stress")[-1]
    )
