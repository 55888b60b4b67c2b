"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features, with elastic net penalty.

Each row has a latent severity, a weighted sum of its features. Ordered thresholds divide that scale
into ranks, with P(rank > k) = sigmoid(severity - threshold k), so all ranks share the weights.
"""

from collections import deque
from itertools import count
from typing import NamedTuple

import numpy as np

from tallyplate.llm import arrays
from tallyplate.llm.learning import sigmoid

# A fit has converged when no component of the penalised gradient exceeds this in absolute value.
TOLERANCE = 0.005

_REMEMBERED_STEPS, _STEPS_PER_SCALING = 30, 5
_MIN_STEP_SIZE = 1e-10


class Features(NamedTuple):
    """A sparse feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, row_count: int) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return arrays.sum_by_label(
            self.rows, self.values * weights[self.columns], row_count
        )

    def of_columns(self, column_mask: np.ndarray) -> "Features":
        """Return the submatrix of the selected columns, renumbered from zero."""
        rows, columns, values = (array[column_mask[self.columns]] for array in self)
        return Features(rows, (np.cumsum(column_mask) - 1)[columns], values)

    def transposed(self) -> "Features":
        """Return the transposed matrix."""
        return Features(self.columns, self.rows, self.values)


class ElasticNetPenalty(NamedTuple):
    """L1 and L2 regularisation strengths. A weight w adds `lasso * |w| + ridge * w**2 / 2`."""

    lasso: float = 0.1
    ridge: float = 0.01


class OrdinalLoss(NamedTuple):
    """The negative log likelihood, its gradients, and its second derivative in each row's severity."""

    loss: float
    by_severity: np.ndarray
    by_threshold: np.ndarray
    curvature: np.ndarray


def rank_probabilities(severity: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return a probability matrix with one row per severity and one column per rank."""
    prob_above = sigmoid(severity[:, None] - thresholds)
    return np.abs(np.diff(prob_above, axis=1, prepend=1.0, append=0.0))


def compute_loss(
    severity: np.ndarray, thresholds: np.ndarray, ranks: np.ndarray
) -> OrdinalLoss:
    """Compute the negative log likelihood of the true ranks, and its derivatives."""
    cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower_loss = np.logaddexp(0, cutpoints[ranks] - severity)
    upper_loss = np.logaddexp(0, severity - cutpoints[ranks + 1])
    prob_below = -np.expm1(-lower_loss)
    prob_above = -np.expm1(-upper_loss)
    gap_factor = -np.expm1(-np.diff(cutpoints))[ranks]
    cutpoint_grad = arrays.sum_by_label(
        ranks, prob_below + 1 / gap_factor - 1, len(cutpoints)
    )
    cutpoint_grad -= arrays.sum_by_label(
        ranks + 1, prob_above + 1 / gap_factor - 1, len(cutpoints)
    )
    curvature = prob_below * (1 - prob_below) + prob_above * (1 - prob_above)
    return OrdinalLoss(
        (lower_loss + upper_loss - np.log(gap_factor)).sum(),
        prob_above - prob_below,
        cutpoint_grad[1:-1],
        curvature,
    )


def init_thresholds(ranks: np.ndarray) -> np.ndarray:
    """Return the optimal thresholds for all-zero weights. Every rank from 0 up must be present."""
    cumulative_counts = np.cumsum(np.bincount(ranks))[:-1]
    return np.log(cumulative_counts / (len(ranks) - cumulative_counts))


def fit(
    features: Features,
    ranks: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
    penalty: ElasticNetPenalty,
    tolerance: float = TOLERANCE,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that minimise the penalised loss, given initial values.

    `features` must be sorted by column. An active set excludes columns whose weight would stay at
    zero until the others have been optimised, so that each step scans fewer entries.
    """
    weights, is_fitted = weights.copy(), False
    while True:
        severity_grad = compute_loss(
            features.times(weights, len(ranks)), thresholds, ranks
        ).by_severity
        weight_grad = features.transposed().times(severity_grad, len(weights))
        violates_kkt = (weights == 0) & (
            np.abs(weight_grad) > penalty.lasso + tolerance
        )
        if is_fitted and not violates_kkt.any():
            return weights, thresholds
        active = (weights != 0) | violates_kkt
        objective = _Objective(features.of_columns(active), ranks, penalty.ridge)
        lasso = np.append(
            np.full(active.sum(), penalty.lasso), np.zeros(len(thresholds))
        )
        initial_params = np.append(weights[active], thresholds)
        if (
            best_params := _minimize(objective, initial_params, lasso, tolerance)
        ) is initial_params:
            return weights, thresholds
        (weights[active], thresholds), is_fitted = (
            np.split(best_params, [active.sum()]),
            True,
        )


class _Objective:
    """The loss plus the L2 penalty, over a parameter vector of weights followed by thresholds."""

    def __init__(self, features: Features, ranks: np.ndarray, ridge: float):
        self._features = features
        self._ranks = ranks
        self._ridge = ridge
        self._starts = np.flatnonzero(np.diff(features.columns, prepend=-1))
        self._cells = np.empty(len(features.values))
        self._curvature = np.zeros(len(ranks))

    def at(self, params: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the objective value and its gradient at `params`."""
        weights, thresholds = np.split(params, [len(self._starts)])
        if (np.diff(thresholds) <= 0).any():
            return np.inf, params
        rows, columns, values = self._features
        severity = arrays.sum_by_label(
            rows, self._products(weights, columns, values), len(self._ranks)
        )
        loss, severity_grad, threshold_grad, self._curvature = compute_loss(
            severity, thresholds, self._ranks
        )
        weight_grad = np.add.reduceat(
            self._products(severity_grad, rows, values), self._starts
        )
        gradient = np.append(weight_grad + self._ridge * weights, threshold_grad)
        return loss + self._ridge * (weights**2).sum() / 2, gradient

    def bends(self) -> np.ndarray:
        """Return the approximate Hessian diagonal at the most recently evaluated parameters."""
        rows, _, values = self._features
        weight_curvature = np.add.reduceat(
            self._products(self._curvature, rows, values**2), self._starts
        )
        return (
            np.append(weight_curvature, [self._curvature.sum()] * self._ranks.max())
            + self._ridge
        )

    def _products(
        self, vector: np.ndarray, indices: np.ndarray, factors: np.ndarray
    ) -> np.ndarray:
        vector.take(indices, out=self._cells, mode="clip")
        return np.multiply(self._cells, factors, out=self._cells)


def _minimize(
    objective: _Objective, params: np.ndarray, lasso: np.ndarray, tolerance: float
) -> np.ndarray:
    """Minimise an objective plus per-parameter L1 penalties with OWL-QN (Andrew and Gao, 2007).

    A step never moves a penalised parameter across zero, so irrelevant ones end at exactly zero.
    """
    (loss, gradient), history = objective.at(params), deque(maxlen=_REMEMBERED_STEPS)
    for step in count():
        if step % _STEPS_PER_SCALING == 0:
            hessian_diag = objective.bends()
        grad_at_zero = gradient - np.clip(gradient, -lasso, lasso)
        pseudo_grad = np.where(
            params == 0, grad_at_zero, gradient + lasso * np.sign(params)
        )
        if np.abs(pseudo_grad).max() <= tolerance:
            return params
        orthant = np.sign(np.where(params == 0, -pseudo_grad, params))
        direction = -_apply_inverse_hessian(
            pseudo_grad, hessian_diag, history, orthant != 0
        )
        step_size = 1.0
        while True:
            trial = params + step_size * direction
            trial[(np.sign(trial) != orthant) & (lasso > 0)] = 0
            trial_result = objective.at(trial)
            decrease = (
                loss
                - trial_result[0]
                + (lasso * (np.abs(params) - np.abs(trial))).sum()
            )
            if decrease > 1e-4 * abs((pseudo_grad * (trial - params)).sum()):
                history.append((trial - params, trial_result[1] - gradient))
                params, (loss, gradient) = trial, trial_result
                break
            if (step_size := step_size / 2) < _MIN_STEP_SIZE:
                if not history:
                    return params
                history.clear()
                break


def _apply_inverse_hessian(
    gradient: np.ndarray, hessian_diag: np.ndarray, history: deque, is_free: np.ndarray
) -> np.ndarray:
    """Multiply a gradient by the L-BFGS inverse Hessian (two-loop recursion) on free parameters."""
    corrections = [(s[is_free], y[is_free]) for s, y in history]
    corrections = [
        (s, y, curvature) for s, y in corrections if (curvature := (s * y).sum()) > 0
    ]
    scaled_grad, alphas = gradient[is_free], []
    for s, y, curvature in reversed(corrections):
        alphas.append((s * scaled_grad).sum() / curvature)
        scaled_grad -= alphas[-1] * y
    scaled_grad /= hessian_diag[is_free]
    for _, y, curvature in corrections[-1:]:
        scaled_grad *= curvature / (y**2 / hessian_diag[is_free]).sum()
    for s, y, curvature in corrections:
        scaled_grad += (alphas.pop() - (y * scaled_grad).sum() / curvature) * s
    result = np.zeros_like(gradient)
    result[is_free] = scaled_grad
    return result
