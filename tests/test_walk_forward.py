from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pytest import approx

from candlemill.models.predictors import add_predictors, indicator_predictors
from candlemill.models.walk_forward import fit_monthly_models, walk_forward
from candlemill.schemas import CORPORATE_ACTIONS, PRICE_COLUMNS
from tests.support import assert_same_rows, create_df, create_bars_from_returns, records

EX_DATE = date(2025, 3, 3)
EARLY_END = date(2025, 4, 30)


@pytest.fixture(scope="module")
def bars(spark):
    drift = np.linspace(-0.004, 0.004, 60)[:, None]
    return create_bars_from_returns(
        spark, drift + np.random.default_rng(3).normal(0, 0.01, (60, 220))
    )


@pytest.fixture(scope="module")
def months(spark, bars):
    return walk_forward(
        bars, create_df(spark, [], CORPORATE_ACTIONS), holdings=5
    ).toArrow()


def test_backtest_beats_benchmark_on_persistent_trends_and_returns_reconcile(
    bars, months
):
    closes = bars.toPandas().pivot(index="date", columns="ticker", values="close")
    weights, portfolio_value = closes.iloc[0] * 0, 1.0
    for month in months.sort_by("date").to_pylist():
        target_weights = closes.columns.isin(month["holdings"]) / 5
        end_values = (
            target_weights * closes.loc[month["held_until"]] / closes.loc[month["date"]]
        )
        assert month["turnover"] == approx((target_weights - weights).abs().sum())
        gross_growth = end_values.sum() + 1 - target_weights.sum()
        portfolio_value *= gross_growth * (1 - 0.001 * month["turnover"])
        weights = end_values / gross_growth
        assert month["net_growth"] == approx(portfolio_value)
    assert portfolio_value > 1.2 * month["benchmark_growth"]


def test_monthly_results_are_unaffected_by_future_bars_or_announced_split(
    spark, bars, months
):
    is_post_split = (col("ticker") == "T059") & (col("date") >= EX_DATE)
    split_factor = when(is_post_split, 4).otherwise(1)
    unadjusted_columns = {name: col(name) / split_factor for name in PRICE_COLUMNS} | {
        "volume": split_factor * 1000
    }
    split = dict(
        action_id=1, ticker="T059", ex_date=EX_DATE, kind="split", split_ratio=4.0
    )
    truncated_df = walk_forward(
        bars.withColumns(unadjusted_columns).where(col("date") <= EARLY_END),
        create_df(spark, [split], CORPORATE_ACTIONS),
        holdings=5,
    )
    is_finished = [day <= EARLY_END for day in months["held_until"].to_pylist()]
    assert_same_rows(truncated_df, months.filter(is_finished))


def test_monthly_results_are_unaffected_by_ticker_rename(spark, bars, months):
    is_pre_rename = (col("ticker") == "T059") & (col("date") < EX_DATE)
    renamed_df = bars.withColumn(
        "ticker", when(is_pre_rename, "OLD").otherwise(col("ticker"))
    )
    rename = dict(
        action_id=1, ticker="OLD", ex_date=EX_DATE, kind="rename", new_ticker="T059"
    )
    assert_same_rows(
        walk_forward(renamed_df, create_df(spark, [rename], CORPORATE_ACTIONS), 5),
        months,
    )


def test_backtest_holds_cash_until_min_examples_then_fills_requested_holdings(
    spark, bars
):
    empty_actions_df = create_df(spark, [], CORPORATE_ACTIONS)
    months = records(
        walk_forward(bars, empty_actions_df, holdings=50, min_examples=120), "date"
    )
    assert {
        len(month["holdings"]) for month in months if month["training_rows"] >= 120
    } == {50}
    cash_months = [month for month in months if month["training_rows"] < 120]
    assert [(month["holdings"], month["net_growth"]) for month in cash_months] == [
        ([], 1)
    ] * 3


def test_predictor_and_outcome_clipping_can_be_disabled(spark):
    jump_df = create_bars_from_returns(spark, [[0.0] * 40 + [0.5]])
    for df, expected_max in (
        (add_predictors(jump_df), 0.1),
        (add_predictors(jump_df, {}), 0.5),
    ):
        assert df.select(F.max("x_return")).first()[0] == expected_max

    examples = [(day, x, 10 * x) for day in (EX_DATE, EARLY_END) for x in (-0.1, 0.1)]
    other_predictors = {
        name: lit(0.0) for name in indicator_predictors() if name != "x_return"
    }
    training_df = spark.createDataFrame(
        examples, ["date", "x_return", "outcome"]
    ).withColumns(other_predictors)
    for limit, slope in ((0.3, 3), (None, 10)):
        assert fit_monthly_models(training_df, 1, 0, limit).first().coefficients[
            0
        ] == approx(slope)
