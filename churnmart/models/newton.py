"""Newton's method for small, penalised convex models whose derivatives are aggregated in Spark.

Each evaluation is a full pass over the data, so a method that converges in fewer than ten
evaluations is faster than one that needs hundreds of cheaper steps.
"""

from __future__ import annotations

import numpy as np

MAX_EVALUATIONS = 200

# The final step is still applied and convergence is quadratic, so the remaining error is roughly
# the square of this tolerance.
_STEP_TOLERANCE = 1e-4
_EPSILON = 1e-9
_QUADRATIC_CONVERGENCE_RATIO = 0.01
_ROUNDOFF_TOLERANCE = 1e-12


class NewtonSearch:
    """Newton optimiser that minimises ``loss(w) + sum(ridge * w ** 2) / 2``.

    Until ``done``, evaluate the loss and its derivatives at ``weights`` and call :meth:`advance`.
    The caller drives the loop so that multiple optimisers can share each pass over the data.
    """

    def __init__(self, start: np.ndarray, ridge: np.ndarray):
        self.weights = start
        self.done = False
        self._ridge = ridge
        self._best_weights = start
        self._best_objective = np.inf
        self._last_gain = 0.0
        self._evaluations = 0

    def advance(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step, or halve the last one if the objective increased or is not finite."""
        self._evaluations += 1
        if self._evaluations > MAX_EVALUATIONS:
            raise ArithmeticError(f"no convergence after {MAX_EVALUATIONS} evaluations")
        objective = loss + self._ridge @ self.weights**2 / 2
        scale = max(abs(objective), 1.0)
        objective_increased = (
            objective > self._best_objective + _ROUNDOFF_TOLERANCE * scale
        )
        if objective_increased or not np.isfinite(objective):
            self.weights = (self.weights + self._best_weights) / 2
            return
        self._best_weights, self._best_objective = self.weights, objective
        gradient = gradient + self._ridge * self.weights
        step = np.linalg.solve(hessian + np.diag(self._ridge), gradient)
        self.weights = self.weights - step
        decrement_sq = gradient @ step
        is_small_step = (
            np.abs(step).max() < _STEP_TOLERANCE and decrement_sq < _EPSILON * scale
        )
        # Outliers can cause small steps far from the minimum. Those steps shrink slowly, so also
        # check the convergence rate.
        is_converging = (
            decrement_sq <= _QUADRATIC_CONVERGENCE_RATIO * self._last_gain
            or np.abs(gradient).max() < _EPSILON * scale
            or np.all(np.abs(step) <= _EPSILON * np.abs(self.weights))
        )
        self.done, self._last_gain = is_small_step and is_converging, decrement_sq
