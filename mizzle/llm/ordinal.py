"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

A single weight vector scores each text, and ascending thresholds map the score to a grade. The
probability of a grade above threshold ``j`` is ``sigmoid(score - thresholds[j])``.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from mizzle.llm.arrays import sigmoid

MAX_STEPS = 60
HISTORY_SIZE = 8
TOLERANCE = 1e-5


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix stored as row-major ``columns`` and ``values``. Rows must be non-empty."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        row_starts = np.cumsum(self.lengths) - self.lengths
        return np.add.reduceat(weights[self.columns] * self.values, row_starts)

    def weighted_sum(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        return np.bincount(
            self.columns, np.repeat(row_weights, self.lengths) * self.values, n_features
        )


def fit_cumulative_link(
    features: SparseRows,
    n_features: int,
    levels: np.ndarray,
    row_weights: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood.

    ``levels`` must contain every value from 0 to its maximum.
    """
    cumulative_probs = (
        np.cumsum(np.bincount(levels, row_weights))[:-1] / row_weights.sum()
    )
    base_logits = np.log(cumulative_probs / (1.0 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(n_features), base_logits[:1], np.log(np.diff(base_logits))]
    )
    fitted_params = minimise(
        lambda params: loss_and_gradient(
            params, features, n_features, levels, row_weights, l2_penalty
        ),
        initial_params,
    )
    return fitted_params[:n_features], _decode_thresholds(fitted_params[n_features:])


def loss_and_gradient(
    params: np.ndarray,
    features: SparseRows,
    n_features: int,
    levels: np.ndarray,
    row_weights: np.ndarray,
    l2_penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood with an L2 penalty on the weights, and its gradient.

    ``params`` holds the weights, then the first threshold and the log gaps between thresholds.
    This parameterisation keeps the thresholds in ascending order.
    """
    weights = params[:n_features]
    threshold_params = params[n_features:]
    thresholds = np.concatenate(
        [[-np.inf], _decode_thresholds(threshold_params), [np.inf]]
    )
    scores = features.times(weights)
    upper = thresholds[levels + 1] - scores
    lower = thresholds[levels] - scores
    gap_factor = -np.expm1(thresholds[levels] - thresholds[levels + 1])
    losses = np.logaddexp(0.0, -upper) + np.logaddexp(0.0, lower) - np.log(gap_factor)
    grad_upper = row_weights * (1.0 - 1.0 / gap_factor - sigmoid(-upper))
    grad_lower = row_weights * (1.0 / gap_factor - 1.0 + sigmoid(lower))

    grad_thresholds = (
        np.bincount(levels, grad_upper)[:-1] + np.bincount(levels, grad_lower)[1:]
    )
    grad_threshold_params = np.cumsum(grad_thresholds[::-1])[::-1] * np.append(
        1.0, np.exp(threshold_params[1:])
    )
    grad_weights = l2_penalty * weights - features.weighted_sum(
        grad_upper + grad_lower, n_features
    )
    loss = row_weights @ losses + l2_penalty / 2 * weights @ weights
    return loss, np.concatenate([grad_weights, grad_threshold_params])


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` from ``params`` using L-BFGS with a backtracking line search."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        step = -_apply_inverse_hessian(grad, history)
        while not (trial := objective(params + step))[0] <= loss + 1e-4 * grad @ step:
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - grad
        params, (loss, grad) = params + step, trial
        if improvement <= TOLERANCE * loss:
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return params


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(threshold_params[0], np.exp(threshold_params[1:])))


def _apply_inverse_hessian(
    grad: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return grad / max(np.linalg.norm(grad), 1.0)
    direction, alphas = grad.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
