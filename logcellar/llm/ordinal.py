"""Cumulative-link ordinal regression on sparse features.

P(grade > k) = sigmoid(weights @ x - thresholds[k]). All grades share the weights, and the
thresholds increase with k (McCullagh, "Regression models for ordinal data", 1980).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_N_ITERATIONS = 400
_MIN_THRESHOLD_GAP = 1e-3
_MAX_LOG_ODDS = 50.0


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, features: SparseMatrix) -> np.ndarray:
        """Return P(grade > k) for each row and threshold k. Each row sums to its expected grade."""
        return _sigmoid(features.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal(
    features: SparseMatrix,
    grades: np.ndarray,
    min_weights: np.ndarray | float = -np.inf,
    l1_penalty: float = 0.2,
    l2_penalty: float = 0.05,
) -> OrdinalModel:
    """Fit an ordinal model to zero-based grades by maximising the penalised likelihood.

    Uses Rprop: each parameter has its own step size, which grows while its gradient keeps the same
    sign, so rare and common features converge at similar rates. Thresholds are parameterised as
    the first threshold plus positive gaps, which keeps them ordered.
    """
    n_weights = features.shape[1]
    n_thresholds = int(grades.max(initial=1))
    lower_bounds = np.full(n_weights + n_thresholds, _MIN_THRESHOLD_GAP)
    lower_bounds[:n_weights], lower_bounds[n_weights] = min_weights, -_MAX_LOG_ODDS
    params = np.r_[np.zeros(n_weights), np.ones(n_thresholds)]
    steps = np.full(len(params), 0.05)
    prev_signs = np.zeros(len(params))

    def build_model() -> OrdinalModel:
        return OrdinalModel(params[:n_weights], np.cumsum(params[n_weights:]))

    for _ in range(_N_ITERATIONS):
        weights = params[:n_weights]
        weight_grad, threshold_grad = loss_gradient(build_model(), features, grades)
        weight_grad = (
            weight_grad
            + l1_penalty * np.where(weights < 0, -1, 1)
            + l2_penalty * weights
        )
        signs = np.sign(np.r_[weight_grad, np.cumsum(threshold_grad[::-1])[::-1]])
        signs[(params <= lower_bounds) & (signs > 0)] = 0
        agreement = signs * prev_signs
        steps = np.clip(
            steps * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1e-6, 0.5
        )
        prev_signs = np.where(agreement < 0, 0, signs)
        params = np.clip(params - prev_signs * steps, lower_bounds, _MAX_LOG_ODDS)
    return build_model()


def loss_gradient(
    model: OrdinalModel, features: SparseMatrix, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the weights and thresholds."""
    scores = features.times(model.weights)
    cutpoints = np.r_[-np.inf, model.thresholds, np.inf]
    p_at_least = _sigmoid(scores - cutpoints[grades])
    p_above = _sigmoid(scores - cutpoints[grades + 1])
    gap_term = 1 / np.expm1(cutpoints[grades + 1] - cutpoints[grades])
    cutpoint_grad = np.bincount(grades, 1 - p_at_least + gap_term, len(cutpoints))
    cutpoint_grad -= np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
    return features.transposed().times(p_at_least + p_above - 1), cutpoint_grad[1:-1]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
