"""Risk-parity portfolio weights, which give every member of a universe an equal risk contribution.

Given the portfolio's daily return series, each member's weight solves an independent quadratic.
The unknown is therefore that series, which is only as long as the lookback, and Newton's method
needs only sums over the members. The full covariance matrix is never materialized, and a universe
too large for one task is solved by aggregating partial sums over its blocks.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    inline,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from candlemill.operators.joins import join_aggregate
from candlemill.operators.return_vectors import as_matrix, normalize_vectors
from candlemill.operators.universes import member_returns, universe_tickers
from candlemill.sources.scratch import materialize

_TOLERANCE = 1e-11
_MAX_STEPS = 500
_BlockKernel = Callable[[np.ndarray, np.ndarray, float], np.ndarray]
_SEARCH_TYPE = "struct<trial array<double>, best array<double>, best_error double, is_done boolean>"


class _NewtonState(NamedTuple):
    """Newton solver state: the next trial series and the best one so far."""

    trial: np.ndarray
    best: np.ndarray
    best_error: float = np.inf
    is_done: bool = False


def _unnormalized_weights(
    units: np.ndarray, series: np.ndarray, shrinkage: float
) -> np.ndarray:
    """Solve ``y * (shrinkage * y + exposure) = 1`` for each member's positive root ``y``."""
    exposure = (1 - shrinkage) * (units @ series)
    larger_root = (np.abs(exposure) + np.sqrt(exposure**2 + 4 * shrinkage)) / 2
    return np.where(exposure > 0, 1 / larger_root, larger_root / shrinkage)


def _member_sums(units: np.ndarray, series: np.ndarray, shrinkage: float) -> np.ndarray:
    """Stack the implied portfolio series (row 0) on its negated Jacobian w.r.t. ``series``."""
    weights = _unnormalized_weights(units, series, shrinkage)
    sensitivity = (1 - shrinkage) * weights**2 / (1 + shrinkage * weights**2)
    return np.vstack([weights @ units, (units.T * sensitivity) @ units])


def _newton_step(state: _NewtonState, sums: np.ndarray) -> _NewtonState:
    """Take a Newton step if the trial improved or converged; otherwise halve the previous step."""
    trial = np.asarray(state.trial)
    best = np.asarray(state.best)
    residual = sums[0] - trial
    error = float(np.linalg.norm(residual))
    step = np.linalg.solve(np.eye(len(trial)) + sums[1:], residual)
    converged = bool(np.linalg.norm(step) <= _TOLERANCE * (1 + np.linalg.norm(trial)))
    if converged or error < state.best_error:
        return _NewtonState(trial + step, trial, error, converged)
    return _NewtonState((trial + best) / 2, best, state.best_error)


def _solve_in_one_task(members: pa.Table, shrinkage: float) -> pa.Table:
    units, norms = normalize_vectors(members["returns"])
    if len(units) < units.shape[1]:
        # Reduce to one dimension per member while preserving the correlations.
        units = np.linalg.qr(units.T, mode="r").T
    initial_guess = np.zeros(units.shape[1])
    state = _NewtonState(initial_guess, initial_guess)
    for _ in range(_MAX_STEPS):
        state = _newton_step(state, _member_sums(units, state.trial, shrinkage))
        if state.is_done:
            weights = _unnormalized_weights(units, state.trial, shrinkage) / norms
            member_keys = members.select(["universe_id", "ticker"])
            return member_keys.append_column(
                "weight", pa.array(weights / weights.sum())
            )
    raise ArithmeticError(
        f"No risk-parity weights found for universe {members['universe_id'][0]}"
    )


def _apply_block_kernel(kernel: _BlockKernel, shrinkage: float) -> Column:
    """Apply ``kernel`` to each row's ``members`` and ``search.trial``, returning a flat array."""

    @arrow_udf("array<double>")
    def apply(blocks: pa.Array, trials: pa.Array) -> pa.Array:
        units = (normalize_vectors(block.values)[0] for block in blocks)
        results = (
            kernel(*inputs, shrinkage) for inputs in zip(units, as_matrix(trials))
        )
        return pa.array([result.ravel() for result in results])

    return apply("members.returns", "search.trial")


def _step_all_universes(
    blocks: DataFrame, solver_states: DataFrame, shrinkage: float
) -> DataFrame:
    """Run one Newton iteration for every universe, aggregating the partial sums of its blocks."""

    @arrow_udf(_SEARCH_TYPE)
    def update_states(states: pa.Array, sums: pa.Array) -> pa.Array:
        current_states = (_NewtonState(**state) for state in states.to_pylist())
        next_states = (
            _newton_step(state, flat_sums.reshape(-1, len(state.trial)))
            for state, flat_sums in zip(current_states, as_matrix(sums))
        )
        return pa.array([state._asdict() for state in next_states])

    partial_sums = posexplode(_apply_block_kernel(_member_sums, shrinkage)).alias(
        "cell", "part"
    )
    return (
        blocks.join(solver_states, "universe_id")
        .select("universe_id", partial_sums)
        .groupBy("universe_id", "cell")
        .agg(F.sum("part").alias("total"))
        .groupBy("universe_id")
        .agg(sort_array(collect_list(struct("cell", "total")))["total"].alias("sums"))
        .join(solver_states, "universe_id")
        .select("universe_id", update_states("search", "sums").alias("search"))
    )


def _iterate_until_converged(blocks: DataFrame, shrinkage: float) -> DataFrame:
    zeros = array_repeat(lit(0.0), F.max("days"))
    initial_state = struct(zeros, zeros, lit(np.inf), lit(False)).cast(_SEARCH_TYPE)
    solver_states = materialize(
        blocks.groupBy("universe_id").agg(initial_state.alias("search"))
    )
    for _ in range(_MAX_STEPS):
        solver_states = materialize(
            _step_all_universes(blocks, solver_states, shrinkage)
        )
        if solver_states.filter(~col("search.is_done")).isEmpty():
            return solver_states
    raise ArithmeticError("No risk-parity weights found for some large universes")


def _solve_across_tasks(members: DataFrame, shrinkage: float) -> DataFrame:
    @arrow_udf("double")
    def compute_norm(returns: pa.Array) -> pa.Array:
        return pa.array(normalize_vectors(returns)[1])

    blocks = materialize(
        members.groupBy("universe_id", "block").agg(
            collect_list(struct("ticker", "returns")).alias("members"),
            F.max(size("returns")).alias("days"),
        )
    )
    raw_weight = col("stake") / compute_norm("members.returns")
    raw_weights = materialize(
        blocks.join(_iterate_until_converged(blocks, shrinkage), "universe_id")
        .withColumn("stake", _apply_block_kernel(_unnormalized_weights, shrinkage))
        .select("universe_id", inline(arrays_zip("members", "stake")))
        .select("universe_id", "members.ticker", raw_weight.alias("amount"))
    )
    totals = raw_weights.groupBy("universe_id").agg(F.sum("amount").alias("total"))
    return join_aggregate(raw_weights, totals, ["universe_id"], "ticker").select(
        "universe_id", "ticker", (col("amount") / col("total")).alias("weight")
    )


def compute_risk_parity_weights(
    universes: DataFrame,
    vectors: DataFrame,
    shrinkage: float = 0.1,
    block_members: int = 4096,
) -> DataFrame:
    """Compute a ``weight`` for each member with a return vector, summing to 1 per universe.

    Off-diagonal covariances are reduced by the fraction ``shrinkage``. This keeps the solution
    unique when members are nearly collinear or outnumber the days.
    """

    def solve(universe: pa.Table) -> pa.Table:
        return _solve_in_one_task(universe, shrinkage)

    members = member_returns(universes, vectors, block_members)
    weights = (
        members.filter(col("block_count") == 1)
        .groupBy("universe_id")
        .applyInArrow(solve, "universe_id long, ticker string, weight double")
    )
    if universes.filter(size(universe_tickers()) > block_members).isEmpty():
        return weights
    return weights.unionByName(
        _solve_across_tasks(members.filter(col("block_count") > 1), shrinkage)
    )
