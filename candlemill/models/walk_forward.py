"""Walk-forward (out-of-sample) backtest of a monthly ranking strategy."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    arrow_udf,
    asc,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    greatest,
    least,
    lit,
    sort_array,
    trunc,
    when,
)

from candlemill.functions.dates import is_weekday
from candlemill.functions.numeric import change
from candlemill.models.predictors import (
    INPUT_LIMITS,
    Limits,
    add_predictors,
    fill_and_clip,
    indicator_predictors,
)
from candlemill.operators.corporate_actions import build_company_histories
from candlemill.operators.joins import join_by_date
from candlemill.operators.ranking import top_per_key
from candlemill.operators.return_vectors import as_arrays, as_matrix
from candlemill.operators.series import CALENDAR, DAILY
from candlemill.schemas import BAR_KEY
from candlemill.sources.scratch import materialize

# Clip monthly returns to this limit in training so that a few takeovers do not dominate the fit.
OUTCOME_LIMIT = 0.3


def rebalance_dates(bars: DataFrame) -> DataFrame:
    """Return each month's last trading day, with the next rebalance date as ``held_until``."""
    return (
        bars.groupBy(trunc("date", "month"))
        .agg(F.max("date").alias("date"))
        .select("date", CALENDAR.following("date").alias("held_until"))
        .dropna(subset="held_until")
    )


def month_end_candidates(
    bars: DataFrame,
    actions: DataFrame,
    rebalances: DataFrame,
    input_limits: Limits = INPUT_LIMITS,
) -> DataFrame:
    """Return predictors and forward returns for the tickers traded on each rebalance date.

    ``outcome`` is the split- and dividend-adjusted return to the ticker's last close of the next
    month. Delisted tickers are retained with their return up to delisting, which avoids
    survivorship bias. Each company uses its current symbol, so symbol changes have no effect.
    """
    month = trunc("date", "month")
    is_month_end = ~trunc(DAILY.following("date"), "month").eqNullSafe(month)
    trades_next_month = DAILY.following(month) == add_months(month, 1)
    outcome = when(
        trades_next_month, change(DAILY.following("close"), "close")
    ).otherwise(0.0)
    histories = build_company_histories(bars, actions).withColumn(
        "ends_month", is_month_end
    )
    month_ends = (
        add_predictors(histories, input_limits)
        .filter("ends_month")
        .select(*BAR_KEY, *indicator_predictors(), outcome.alias("outcome"))
    )
    return join_by_date(month_ends, rebalances)


def fit_monthly_models(
    candidates: DataFrame,
    min_examples: int,
    ridge_penalty: float = 0.1,
    outcome_limit: float | None = OUTCOME_LIMIT,
) -> DataFrame:
    """Fit ridge ``coefficients`` on the rows before each date, given at least ``min_examples``.

    The regression only needs cross-product sums, which are additive across months, so a single
    aggregation trains every month's model. Values are centred within each month so that the model
    learns relative performance rather than market direction.
    """
    terms = [
        *map(col, indicator_predictors()),
        fill_and_clip(col("outcome"), outcome_limit),
    ]
    pairs = combinations_with_replacement(terms, 2)
    products = [covar_pop(*pair) * count("*") for pair in pairs]
    num_terms = len(terms)

    @arrow_udf("array<double>")
    def solve_ridge(sums: pa.Array) -> pa.Array:
        upper = np.triu_indices(num_terms)
        moments = np.zeros((len(sums), num_terms, num_terms))
        moments[:, upper[0], upper[1]] = moments[:, upper[1], upper[0]] = as_matrix(
            sums
        )
        xtx = moments[:, :-1, :-1]
        xty = moments[:, :-1, -1:]
        regularized_xtx = xtx * (1 + ridge_penalty * np.eye(num_terms - 1))
        return as_arrays((np.linalg.pinv(regularized_xtx) @ xty)[:, :, 0])

    return (
        candidates.groupBy("date")
        .agg(
            F.sum(count("*")).over(CALENDAR.earlier).alias("training_rows"),
            array(
                *(F.sum(product).over(CALENDAR.earlier) for product in products)
            ).alias("sums"),
        )
        .filter(col("training_rows") >= min_examples)
        .select("date", solve_ridge("sums").alias("coefficients"))
    )


def select_holdings(
    candidates: DataFrame,
    holdings: int,
    min_examples: int,
    outcome_limit: float | None = OUTCOME_LIMIT,
) -> DataFrame:
    """Select the top ``holdings`` candidates by score for each month that has a model."""
    models = materialize(
        fit_monthly_models(candidates, min_examples, outcome_limit=outcome_limit)
    )
    weights = col("coefficients")
    score = sum(
        weights[index] * col(name) for index, name in enumerate(indicator_predictors())
    )
    scored = join_by_date(candidates, models).withColumn("score", score)
    return top_per_key(scored, ["date"], [desc("score"), asc("ticker")], holdings)


def _add_carried_weight(positions: DataFrame) -> DataFrame:
    """Add the portfolio weight that each position carries over untraded from the prior month."""
    portfolio_window = Window.partitionBy("date")
    growth = 1 + col("outcome")
    weighted = positions.withColumns(
        {
            "weight": 1 / count("*").over(portfolio_window),
            "final_weight": growth / F.sum(growth).over(portfolio_window),
        }
    )
    was_held = DAILY.previous("held_until") == col("date")
    previous_weight = when(was_held, DAILY.previous("final_weight")).otherwise(0.0)
    return weighted.withColumn("carried", least("weight", previous_weight))


def walk_forward(
    bars: DataFrame,
    actions: DataFrame,
    holdings: int = 20,
    cost: float = 0.001,
    min_examples: int = 50,
    input_limits: Limits = INPUT_LIMITS,
    outcome_limit: float | None = OUTCOME_LIMIT,
) -> DataFrame:
    """Backtest an equal-weight portfolio of the top-ranked tickers, rebalanced monthly.

    Returns one row per rebalance date, with the mean return of all candidates as the benchmark.
    ``cost`` is the transaction cost per unit traded. The portfolio holds cash in months with no
    candidates or fewer than ``min_examples`` training rows.

    ``input_limits`` and ``outcome_limit`` clip the model's features and labels, never the reported
    returns. Pass an empty mapping and None, respectively, to disable them.
    """
    weekday_bars = bars.filter(is_weekday("date"))
    rebalances = materialize(rebalance_dates(weekday_bars))
    candidates = materialize(
        month_end_candidates(weekday_bars, actions, rebalances, input_limits)
    )
    benchmark = candidates.groupBy("date").agg(
        count("*").alias("candidate_count"), avg("outcome").alias("benchmark_return")
    )
    portfolios = (
        _add_carried_weight(
            select_holdings(candidates, holdings, min_examples, outcome_limit)
        )
        .groupBy("date")
        .agg(
            sort_array(collect_list("ticker")).alias("holdings"),
            avg("outcome").alias("gross_return"),
            F.sum("carried").alias("carried"),
            lit(1.0).alias("invested"),
        )
    )
    # Weight that is not carried over is sold from the previous portfolio and bought for this one.
    was_invested = coalesce(CALENDAR.previous("invested"), lit(0.0))
    turnover = greatest(was_invested + col("invested") - 2 * col("carried"), lit(0.0))
    portfolio_columns = {
        "training_rows": F.sum("candidate_count").over(CALENDAR.so_far)
        - col("candidate_count"),
        "holdings": coalesce("holdings", array()),
        "turnover": turnover,
    }
    growth_columns = {
        f"{prefix}_growth": F.product(1 + col(f"{prefix}_return")).over(CALENDAR.so_far)
        for prefix in ("net", "benchmark")
    }
    return (
        rebalances.join(benchmark, "date", "left")
        .join(portfolios, "date", "left")
        .fillna(0)
        .withColumns(portfolio_columns)
        .withColumn(
            "net_return", (1 + col("gross_return")) * (1 - cost * col("turnover")) - 1
        )
        .withColumns(growth_columns)
        .drop("carried", "invested")
    )
