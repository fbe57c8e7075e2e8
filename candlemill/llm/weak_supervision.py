"""Weak supervision: learn from the votes of labeling functions, without ground-truth labels.

The label model is fitted on counts of distinct vote patterns, which Spark aggregates, so its cost
does not grow with the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from candlemill.llm.lbfgs import minimize

AGAINST, ABSTAIN, FOR = -1, 0, 1

# Prior on a labeling function's accuracy. Its pseudo-count is _PRIOR_VOTES plus _PRIOR_SHARE of the
# function's own votes, so a few conflicts cannot decide the weight of many non-overlapping votes.
_PRIOR_RELIABILITY = 0.9
_PRIOR_VOTES = 20
_PRIOR_SHARE = 0.1


class LabelModel(NamedTuple):
    """Each labeling function's estimated accuracy and each item's positive-class probability."""

    reliabilities: np.ndarray
    chances: np.ndarray


class Example(NamedTuple):
    """A training example: feature indices, soft label (``chance``) and weight (``worth``)."""

    features: Sequence[int]
    chance: float
    worth: float = 1.0


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, is_known_positive: np.ndarray
) -> LabelModel:
    """Fit the data-programming label model (Ratner et al., 2016) by expectation-maximization.

    Each labeling function has its own accuracy, and abstentions carry no evidence. ``counts`` gives
    the number of items for each row of ``votes``. To anchor the two classes, known positives are
    fixed as positive and other items without a positive vote are fixed as negative.
    """
    is_positive_vote = votes == FOR
    is_negative_vote = votes == AGAINST
    is_latent = ~is_known_positive & is_positive_vote.any(axis=1)
    vote_counts = counts @ (is_positive_vote | is_negative_vote)
    pseudo_counts = _PRIOR_VOTES + _PRIOR_SHARE * vote_counts
    accuracies = np.full(len(vote_counts), _PRIOR_RELIABILITY)
    for _ in range(200):
        log_odds = votes @ np.log(accuracies / (1 - accuracies))
        probs = np.where(is_latent, _sigmoid(log_odds), is_known_positive)
        correct = (counts * probs) @ is_positive_vote + (
            counts * (1 - probs)
        ) @ is_negative_vote
        prev_accuracies = accuracies
        accuracies = (correct + pseudo_counts * _PRIOR_RELIABILITY) / (
            vote_counts + pseudo_counts
        )
        if np.allclose(prev_accuracies, accuracies, rtol=0, atol=1e-9):
            break
    return LabelModel(accuracies, probs)


def fit_logistic(
    examples: Sequence[Example], penalties: np.ndarray, prior_log_odds: float = 0.0
) -> np.ndarray:
    """Fit logistic regression weights on soft labels, with per-feature L2 ``penalties``."""
    row_idx = np.array(
        [n for n, example in enumerate(examples) for _ in example.features], int
    )
    col_idx = np.array(
        [index for example in examples for index in example.features], int
    )
    labels, sample_weights = (
        np.array([example[1:] for example in examples]).reshape(-1, 2).T
    )
    # Diagonal preconditioning makes rare features converge as fast as common ones.
    scales = 1 / np.sqrt(
        np.bincount(col_idx, sample_weights[row_idx] / 4, len(penalties)) + penalties
    )

    def compute_loss_and_gradient(
        scaled_weights: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        weights = scaled_weights * scales
        log_odds = prior_log_odds + np.bincount(
            row_idx, weights[col_idx], len(examples)
        )
        residuals = sample_weights * (_sigmoid(log_odds) - labels)
        log_loss = (
            sample_weights * (np.logaddexp(0, log_odds) - labels * log_odds)
        ).sum()
        gradient = (
            np.bincount(col_idx, residuals[row_idx], len(penalties))
            + penalties * weights
        )
        return log_loss + (penalties * weights**2).sum() / 2, gradient * scales

    return (
        minimize(compute_loss_and_gradient, np.zeros(len(penalties)), steps=200)
        * scales
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
