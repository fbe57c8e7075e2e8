"""Detect calm and turbulent market regimes with a hidden Markov model (HMM) of daily stress.

Spark aggregates the market to one row per date. That series is bounded by the number of trading
days, so the model is fitted on the driver.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, signum, try_divide, when

from candlemill.functions.numeric import clip
from candlemill.models.predictors import ORDINARY_MOVE
from candlemill.operators.indicators import add_returns
from candlemill.operators.series import CALENDAR, DAILY

# Minimum expected duration of a regime, in trading days.
MIN_REGIME_DAYS = 20
# Held-out log-likelihood ratio required to prefer two regimes over one.
MIN_EVIDENCE = 10.0
# Clip each stress component to this z-score so that one outlier day cannot form a regime.
SCORE_LIMIT = 3.0

_HELD_OUT_BLOCK_DAYS = 40


class RegimeModel(NamedTuple):
    """Mean stress (calm, turbulent), shared standard deviation and daily exit probabilities."""

    means: np.ndarray
    spread: float
    exits: np.ndarray


def aggregate_daily_market(
    bars: DataFrame, max_move: float = ORDINARY_MOVE
) -> DataFrame:
    """Aggregate market breadth, mean return and the inputs to the stress score by date.

    The stress inputs normalize each return by its ticker's mean absolute return. Returns are first
    clipped to ``max_move`` so that a stock split is not mistaken for turbulence.
    """
    clipped = clip(col("daily_return"), -max_move, max_move)
    normalized = try_divide(clipped, avg(F.abs(clipped)).over(DAILY.whole))
    return (
        add_returns(bars)
        .withColumn("move", normalized)
        .groupBy("date")
        .agg(
            count("*").alias("ticker_count"),
            avg((col("daily_return") > 0).cast("int")).alias("advance_share"),
            avg("daily_return").alias("market_return"),
            avg(F.abs("move")).alias("move_size"),
            avg("move").alias("common_move"),
            avg(signum("move")).alias("common_sign"),
            count("move").alias("move_count"),
        )
    )


def label_regimes(
    bars: DataFrame, max_move: float = ORDINARY_MOVE, score_limit: float = SCORE_LIMIT
) -> DataFrame:
    """Label each date with ``stress``, ``turbulent_probability``, ``regime`` and ``regime_since``.

    ``model_status`` is ``two_regimes`` if two persistent regimes fit held-out days better than one.
    Otherwise it is ``one_regime`` and every day is calm. With insufficient history it is
    ``too_short``, and the probability and regime are null. Infinite limits disable clipping. The
    labels use future data, so they describe history and must not be used as a trading signal.
    """
    daily_stats = aggregate_daily_market(bars, max_move).toArrow().sort_by("date")
    stress = _compute_stress(daily_stats, score_limit)
    status, probs = estimate_turbulent_probabilities(stress)
    scored = (
        daily_stats.drop_columns(["common_move", "common_sign", "move_count"])
        .append_column("stress", pa.array(stress, from_pandas=True))
        .append_column("turbulent_probability", pa.array(probs, from_pandas=True))
    )
    is_turbulent = col("turbulent_probability") > 0.5
    regime = when(is_turbulent, "turbulent").when(~is_turbulent, "calm")
    is_regime_start = ~col("regime").eqNullSafe(CALENDAR.previous("regime"))
    return (
        bars.sparkSession.createDataFrame(scored)
        .withColumn("regime", regime)
        .withColumn("regime_since", when(is_regime_start, col("date")))
        .withColumn("regime_since", F.max("regime_since").over(CALENDAR.so_far))
        .withColumn("model_status", lit(status))
    )


def estimate_turbulent_probabilities(stress: np.ndarray) -> tuple[str, np.ndarray]:
    """Select a model by cross-validation; return its status and daily turbulence probabilities."""
    in_first_fold = np.arange(len(stress)) // _HELD_OUT_BLOCK_DAYS % 2 == 0
    folds = np.where([in_first_fold, ~in_first_fold], stress, np.nan)
    if any(len(np.unique(fold)) < MIN_REGIME_DAYS for fold in folds):
        return "too_short", np.full(len(stress), np.nan)
    log_likelihood_ratio = 0.0
    for training, held_out in (folds, folds[::-1]):
        baseline = RegimeModel(
            np.full(2, np.nanmean(training)), np.nanstd(training), np.full(2, 0.5)
        )
        log_likelihood_ratio += (
            _forward_backward(held_out, _fit_hmm(training))[2]
            - _forward_backward(held_out, baseline)[2]
        )
    if log_likelihood_ratio > MIN_EVIDENCE:
        return "two_regimes", _forward_backward(stress, _fit_hmm(stress))[0][:, 1]
    return "one_regime", np.zeros(len(stress))


def _compute_stress(daily_stats: pa.Table, limit: float) -> np.ndarray:
    """Score daily stress from return magnitude and co-movement; NaN where ``move_count`` is 0."""
    counts = daily_stats["move_count"].to_numpy()
    has_moves = counts > 0
    stress = np.full(len(daily_stats), np.nan)
    if has_moves.any():
        standardize = partial(_standardized, counts=counts[has_moves], limit=limit)
        size_zscore, move_zscore, sign_zscore = (
            standardize(daily_stats[name].to_numpy()[has_moves])
            for name in ("move_size", "common_move", "common_sign")
        )
        comovement_zscores = (
            standardize(np.abs(score)) for score in (move_zscore, sign_zscore)
        )
        stress[has_moves] = (size_zscore + sum(comovement_zscores)) / 3
    return stress


def _standardized(means: np.ndarray, counts: np.ndarray, limit: float) -> np.ndarray:
    """Return clipped z-scores, adjusted for higher sampling variance on days with few tickers."""
    centered = means - means.mean()
    design_matrix = np.column_stack([np.ones(len(counts)), 1 / counts])
    variance = np.ones(len(counts))
    for _ in range(3):
        coefficients = np.linalg.lstsq(
            design_matrix / variance[:, None], centered**2 / variance
        )[0]
        variance = design_matrix @ np.maximum(coefficients, 0) + 1e-12
    return (centered / np.sqrt(variance)).clip(-limit, limit)


def _fit_hmm(stress: np.ndarray) -> RegimeModel:
    """Fit the HMM with Baum-Welch, using a tied variance so only the mean separates the regimes."""
    is_observed = ~np.isnan(stress)
    observed = stress[is_observed, None]
    model = RegimeModel(
        observed.mean() + observed.std() * np.array([-0.5, 0.5]),
        observed.std(),
        np.full(2, 0.02),
    )
    for _ in range(30):
        posteriors, exit_probs, _ = _forward_backward(stress, model)
        weights = posteriors[is_observed] + 1e-12
        means = (weights * observed).sum(axis=0) / weights.sum(axis=0)
        stddev = max(
            np.sqrt((weights * (observed - means) ** 2).sum() / len(observed)),
            observed.std() / 10,
        )
        has_converged = np.allclose(means, model.means, rtol=0, atol=1e-3)
        model = RegimeModel(means, stddev, exit_probs.clip(1e-4, 1 / MIN_REGIME_DAYS))
        if has_converged:
            break
    order = np.argsort(model.means)
    return RegimeModel(model.means[order], model.spread, model.exits[order])


def _forward_backward(
    stress: np.ndarray, model: RegimeModel
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the daily state posteriors, expected exit probabilities and log-likelihood."""
    emissions = (
        np.exp(-(((stress[:, None] - model.means) / model.spread) ** 2) / 2)
        / model.spread
    )
    emissions = np.nan_to_num(emissions, nan=1.0) + 1e-100
    calm_exit, turbulent_exit = model.exits
    transition_matrix = np.array(
        [[1 - calm_exit, calm_exit], [turbulent_exit, 1 - turbulent_exit]]
    )
    forward = np.empty_like(emissions)
    backward = np.ones_like(emissions)
    scales = np.empty(len(stress))
    prior = model.exits[::-1] / model.exits.sum()
    for day, likelihood in enumerate(emissions):
        scales[day] = prior @ likelihood
        forward[day] = prior * likelihood / scales[day]
        prior = forward[day] @ transition_matrix
    scaled = emissions / scales[:, None]
    for day in range(len(stress) - 1, 0, -1):
        backward[day - 1] = transition_matrix @ (scaled[day] * backward[day])
    transition_counts = (
        transition_matrix * (forward[:-1].T @ (scaled * backward)[1:]) + 1e-12
    )
    posteriors = (forward * backward).clip(0, 1)
    return (
        posteriors,
        1 - transition_counts.diagonal() / transition_counts.sum(axis=1),
        np.log(scales).sum(),
    )
