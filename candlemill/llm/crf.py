"""A binary linear-chain conditional random field (CRF) over concatenated sequences.

The score of a labeling is the sum of the emission scores of its positive tokens, plus a coupling
weight for each pair of adjacent positive tokens. With two labels, the transition matrix reduces to
this single weight plus the bias.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from candlemill.llm.lbfgs import minimize

# Beyond this score, probabilities saturate in double precision and products of odds could overflow.
_SCORE_LIMIT = 80.0
# L2 multiplier for neighbour features, so they explain only what a token's own features cannot.
_NEIGHBOUR_PENALTY = 20


class Chains(NamedTuple):
    """A batch of concatenated token sequences.

    ``rows`` maps each token to a row of ``features`` (weight indexes), and ``starts`` marks the
    first token of each sequence. The matching row of ``lent`` holds the context features that the
    token contributes to the next and the previous token.
    """

    features: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    lent: np.ndarray | None = None


class Parameters(NamedTuple):
    """CRF parameters: feature weights, a shared bias and the coupling between adjacent tokens."""

    weights: np.ndarray
    bias: float
    coupling: float

    def emissions(self, chains: Chains) -> np.ndarray:
        """Compute each token's emission score for the positive label."""
        scores = (self.weights[chains.features].sum(axis=1) + self.bias)[chains.rows]
        if chains.lent is not None:
            to_next, to_previous = self.weights[chains.lent.T]
            scores[1:] += to_next[chains.rows[:-1]] * ~chains.starts[1:]
            scores[:-1] += to_previous[chains.rows[1:]] * ~chains.starts[1:]
        return scores


class Marginals(NamedTuple):
    """Positive-label marginals per token and per adjacent pair, and the log partition function."""

    tagged: np.ndarray
    both_tagged: np.ndarray
    log_partition: float


def forward_backward(
    emissions: np.ndarray, coupling: float, starts: np.ndarray
) -> Marginals:
    """Compute the marginals of all sequences with the forward-backward algorithm."""
    odds = np.exp(emissions.clip(-_SCORE_LIMIT, _SCORE_LIMIT))
    transition = np.where(
        starts[1:], 1.0, np.exp(np.clip(coupling, -_SCORE_LIMIT, _SCORE_LIMIT))
    )
    forward = _forward_pass(odds, transition)
    backward = _forward_pass(odds[::-1], transition[::-1])[::-1]
    marginal_odds = forward * backward / odds
    pair_odds = forward[:-1] * transition * backward[1:]
    return Marginals(
        marginal_odds / (1 + marginal_odds),
        pair_odds / (1 + forward[:-1] + backward[1:] + pair_odds) * ~starts[1:],
        np.log1p(forward).sum(),
    )


def fit(
    chains: Chains, labels: np.ndarray, feature_count: int, penalty: float
) -> Parameters:
    """Fit the CRF to ``labels`` by maximum likelihood with an L2 ``penalty``."""
    positive_pairs = np.count_nonzero(labels[:-1] & labels[1:] & ~chains.starts[1:])
    penalties = np.append(np.full(feature_count, penalty), [penalty / 100, penalty])
    context_tokens = context_features = np.zeros(0, int)
    if chains.lent is not None:
        penalties[chains.lent] = penalty * _NEIGHBOUR_PENALTY
        pair_starts = np.flatnonzero(~chains.starts[1:])
        context_tokens = np.append(pair_starts + 1, pair_starts)
        context_features = np.append(
            *(chains.lent[chains.rows[pair_starts + side], side] for side in (0, 1))
        )

    def loss_and_grad(theta: np.ndarray) -> tuple[float, np.ndarray]:
        parameters = Parameters(theta[:-2], *theta[-2:])
        emissions = parameters.emissions(chains).clip(-_SCORE_LIMIT, _SCORE_LIMIT)
        marginals = forward_backward(emissions, parameters.coupling, chains.starts)
        residuals = np.bincount(
            chains.rows, marginals.tagged - labels, len(chains.features)
        )
        weight_grad = np.bincount(
            chains.features.ravel(),
            np.repeat(residuals, chains.features.shape[1]),
            feature_count,
        )
        weight_grad += np.bincount(
            context_features, (marginals.tagged - labels)[context_tokens], feature_count
        )
        grad = np.append(
            weight_grad, [residuals.sum(), marginals.both_tagged.sum() - positive_pairs]
        )
        score = (
            emissions[labels].sum()
            + min(parameters.coupling, _SCORE_LIMIT) * positive_pairs
        )
        loss = marginals.log_partition - score + (penalties * theta**2).sum() / 2
        return loss, grad + penalties * theta

    initial_theta = np.zeros(feature_count + 2)
    initial_theta[-2] = np.log((labels.sum() + 1) / (len(labels) + 2))
    fitted_theta = minimize(loss_and_grad, initial_theta)
    return Parameters(fitted_theta[:-2], *fitted_theta[-2:])


def _forward_pass(odds: np.ndarray, transition: np.ndarray) -> np.ndarray:
    """Run the forward recursion, returning each token's odds given all preceding tokens.

    Uses vectorized fixed-point iteration: update all tokens, then only those whose predecessor
    changed, until convergence. A token's influence decays geometrically, so a few iterations
    suffice even for very long sequences.
    """
    forward = odds.copy()
    forward[1:] *= (1 + transition * odds[:-1]) / (1 + odds[:-1])
    active = np.arange(len(transition))
    while len(active):
        prev_odds = forward[active]
        successors = active + 1
        updated = (
            odds[successors] * (1 + transition[active] * prev_odds) / (1 + prev_odds)
        )
        has_changed = np.abs(updated - forward[successors]) > 1e-12 * updated
        forward[successors] = updated
        active = successors[has_changed & (successors < len(transition))]
    return forward
