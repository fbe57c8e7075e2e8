"""Forecasts of the next close's direction and of the next month's volatility.

Each forecast trains one model across all tickers on examples whose label was known before
``cutoff``, and scores the examples from ``cutoff`` onward. It writes two tables under ``root``:
``predictions``, and ``metrics``, which compares the model with a naive baseline and records the
saved model's path.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, lit, try_divide

from candlemill.execution import run_concurrently, spread
from candlemill.functions.numeric import annualize, flag
from candlemill.models.predictors import (
    INPUT_LIMITS,
    ORDINARY_MOVE,
    Limits,
    add_predictors,
    fill_and_clip,
    indicator_predictors,
)
from candlemill.operators.indicators import add_returns, volatility
from candlemill.operators.rolling import RollingStats, add_rolling
from candlemill.operators.series import DAILY
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import materialize
from candlemill.sources.tables import store

log = logging.getLogger(__name__)

_HORIZON_BARS, _LONGEST_WINDOW = 20, 50
# Added before taking logs so that a constant price has a finite log volatility.
_VOLATILITY_FLOOR = 0.01
# Just enough L2 regularization to keep the fit stable with constant or collinear features.
_RIDGE = 1e-4


class _FittedModel(NamedTuple):
    """A saved model's path and its linear predictor as a native Spark expression."""

    path: str
    score: Column


def _fit_linear_model(
    estimator: Estimator, feature_cols: Sequence[str], examples: DataFrame, root: str
) -> _FittedModel:
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = Pipeline(stages=[assembler, estimator]).fit(examples)
    path = f"{root}/models/{uuid4().hex}"
    model.save(path)
    linear = model.stages[-1]
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, linear.coefficients)
    )
    return _FittedModel(path, sum(terms, lit(linear.intercept)))


def _report(
    predictions: DataFrame, root: str, model: _FittedModel | None, **metrics: Column
) -> None:
    summary = predictions.select(
        lit(model and model.path).cast("string").alias("model_path"),
        count("*").alias("predictions"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    log.info("%s", store(summary, f"{root}/metrics").first().asDict())


def forecast_direction(
    bars: DataFrame, cutoff: date, root: str, input_limits: Limits = INPUT_LIMITS
) -> DataFrame:
    """Predict the probability of a higher next close using logistic regression on the indicators.

    Falls back to 0.5 unless the training set contains both classes. The metric is ROC AUC; the
    baseline predicts a reversal of the bar's own return.
    """
    feature_cols = list(indicator_predictors())
    label_exprs = {
        "label": flag(DAILY.following("close") > col("close")),
        "known_on": DAILY.following("date"),
    }
    examples = materialize(
        add_predictors(spread(bars, "ticker").withColumns(label_exprs), input_limits)
        .dropna(subset="known_on")
        .select(
            *BAR_KEY,
            *label_exprs,
            *feature_cols,
            (-col("daily_return")).alias("reversal"),
        )
    )
    training = examples.filter(col("known_on") < cutoff)
    model, probability = None, lit(0.5)
    if training.select(F.min("label") < F.max("label")).first()[0]:
        # Iteratively reweighted least squares needs a few passes; gradient methods need dozens.
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=_RIDGE, tol=1e-2
        )
        model = _fit_linear_model(estimator, feature_cols, training, root)
        probability = 1 / (1 + exp(-model.score))
    scored = examples.filter(col("date") >= cutoff).withColumn(
        "up_probability", probability
    )
    predictions = store(
        scored.select(*BAR_KEY, "label", "up_probability", "reversal"),
        f"{root}/predictions",
    )

    def compute_auc(column: str) -> Column:
        return lit(
            BinaryClassificationEvaluator(rawPredictionCol=column).evaluate(predictions)
        )

    model_auc, baseline_auc = run_concurrently(
        bars.sparkSession,
        partial(compute_auc, "up_probability"),
        partial(compute_auc, "reversal"),
    )
    _report(predictions, root, model, model_auc=model_auc, baseline_auc=baseline_auc)
    return predictions.drop("reversal")


def _log_volatility(daily_vol: Column) -> Column:
    return F.log(annualize(daily_vol) + _VOLATILITY_FLOOR)


def _volatility_predictors(stats: RollingStats) -> dict[str, Column]:
    """Build HAR-style features (Corsi, 2009) from rolling means of absolute returns and ranges."""
    return {
        f"x_{name}_{length}": _log_volatility(stats.mean(name, length))
        for name in ("move", "range")
        for length in (10, 20, _LONGEST_WINDOW)
    }


def _volatility_examples(bars: DataFrame, max_move: float) -> DataFrame:
    moves = add_returns(bars).withColumns(
        {
            "move": fill_and_clip(F.abs("daily_return"), max_move),
            "range": fill_and_clip(
                try_divide(col("high") - col("low"), "close"), max_move
            ),
        }
    )
    examples = add_rolling(moves, volatility, _volatility_predictors).withColumns(
        {
            "x_move_ever": _log_volatility(avg("move").over(DAILY.so_far)),
            "realized_vol": DAILY.following("vol_20d", _HORIZON_BARS),
            "known_on": DAILY.following("date", _HORIZON_BARS),
        }
    )
    return (
        examples.filter(col("bar_no") > _LONGEST_WINDOW)
        .dropna(subset="known_on")
        .select(
            *BAR_KEY, "known_on", "vol_20d", "realized_vol", examples.colRegex("`x_.*`")
        )
    )


def forecast_volatility(
    bars: DataFrame, cutoff: date, root: str, max_move: float = ORDINARY_MOVE
) -> DataFrame:
    """Predict the annualized volatility of the next 20 returns using regression on a log scale.

    Falls back to the trailing ``vol_20d``, which is also the baseline, if the training set is
    empty. The metric is mean absolute error (MAE); fitting on a log scale targets the median, which
    minimizes MAE. Daily moves are clipped to ``max_move`` in the features. Labels and forecasts are
    not capped.
    """
    examples = materialize(_volatility_examples(bars, max_move))
    feature_cols = [name for name in examples.columns if name.startswith("x_")]
    label = F.log(col("realized_vol") + _VOLATILITY_FLOOR)
    training = examples.filter(col("known_on") < cutoff).withColumn("label", label)
    model, forecast = None, col("vol_20d")
    if not training.isEmpty():
        model = _fit_linear_model(
            GeneralizedLinearRegression(regParam=_RIDGE), feature_cols, training, root
        )
        forecast = greatest(exp(model.score) - _VOLATILITY_FLOOR, lit(0.0))
    scored = examples.filter(col("date") >= cutoff).withColumn("forecast_vol", forecast)
    predictions = store(
        scored.select(*BAR_KEY, "vol_20d", "realized_vol", "forecast_vol"),
        f"{root}/predictions",
    )

    def compute_mae(column: str) -> Column:
        return avg(F.abs(col(column) - col("realized_vol")))

    _report(
        predictions,
        root,
        model,
        model_mae=compute_mae("forecast_vol"),
        baseline_mae=compute_mae("vol_20d"),
    )
    return predictions
