"""Newton's method for an L2-regularised loss with a small number of coefficients.

The optimiser only needs the *moments* of the examples: the summed loss, gradient and upper triangle
of the Hessian, concatenated into one vector. These sums can be aggregated over any partitioning of
the data. With seven coefficients, the method needs about a third as many passes as L-BFGS.
"""

import math
import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

STEP_TOLERANCE = 1e-7
MAX_STEPS = 10_000

# Pickle by value: Newton steps also run on executors, which may not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Search(NamedTuple):
    """Optimiser state: the best coefficients so far, their objective and the next trial point."""

    trial: Sequence[float]
    best: Sequence[float]
    objective: float = math.inf
    done: bool = False

    @classmethod
    def start(cls, size: int) -> "Search":
        """Initialise a search with all coefficients set to zero."""
        return cls([0.0] * size, [0.0] * size)

    def advance(self, moments: Sequence[float], penalties: Sequence[float]) -> "Search":
        """Take a Newton step using the moments at ``trial``, or backtrack halfway if it is worse."""
        coefs = np.array(self.trial)
        ridge = np.array(penalties)
        size = len(penalties)
        objective = float(moments[0] + 0.5 * ridge @ coefs**2)
        if objective > self.objective:
            best = np.array(self.best)
            objective = self.objective
            trial = (best + coefs) / 2
        else:
            hess = np.zeros((size, size))
            hess[np.triu_indices(size)] = moments[size + 1 :]
            hess += np.triu(hess, 1).T + np.diag(ridge)
            best = coefs
            trial = coefs - np.linalg.solve(hess, moments[1 : size + 1] + ridge * coefs)
        converged = bool(np.abs(trial - best).max() < STEP_TOLERANCE)
        return Search(trial.tolist(), best.tolist(), objective, converged)


def minimise(
    compute_moments: Callable[[Sequence[float]], Sequence[float]],
    penalties: Sequence[float],
) -> Search:
    """Minimise the loss plus the L2 term ``0.5 * sum(penalties * coefficients**2)``."""
    search = Search.start(len(penalties))
    for _ in range(MAX_STEPS):
        search = search.advance(compute_moments(search.trial), penalties)
        if search.done:
            return search
    raise ArithmeticError(f"the fit did not converge in {MAX_STEPS} steps")


def logistic_moments(
    inputs: np.ndarray, signs: np.ndarray, coefs: Sequence[float]
) -> np.ndarray:
    """Compute the logistic loss moments in memory. The first input column must be all ones."""
    margins = signs * (inputs @ coefs)
    error_prob = np.exp(-np.logaddexp(0, margins))
    hess = (inputs.T * (error_prob * (1 - error_prob))) @ inputs
    loss = np.logaddexp(0, -margins).sum()
    return np.concatenate(
        [[loss], inputs.T @ (-signs * error_prob), hess[np.triu_indices(len(coefs))]]
    )
