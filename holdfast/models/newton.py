"""Trust-region Newton optimisation in log-parameter space.

Candidate parameters are chosen from the derivatives computed in a pass over the data. Each pass is expensive but
evaluating extra points within one is cheap, so the optimiser proposes several step sizes at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np

from holdfast.models.surface import LikelihoodEvaluation

# Maximum distance of a parameter from its typical value, in natural log units. For a homogeneous customer
# base the optimum is at infinity, but the likelihood is flat well before this bound.
_SEARCH_SPAN = 15.0

# The trust radius, and the multiples of it that bound the steps tried in one pass.
_FIRST_RADIUS = 1.0
_MAX_RADIUS = 2.0
_MIN_RADIUS = 1e-7
_RADIUS_FACTORS = (2.0, 1.0, 0.4, 0.1)

# Convergence tolerance on the predicted log-likelihood gain of a short Newton step, plus a relative
# tolerance for the floating-point error of summing over many customers.
_PEAK_GAIN, _SUMMING_ERROR = 1e-5, 1e-13

# A long step with a vanishing gain indicates a likelihood ridge. Continuing along it would only inflate the
# parameters, so the optimiser stops once the gain is small both absolutely and relative to the log-likelihood.
_LONG_STEP_THRESHOLD = 0.5
_RIDGE_GAIN, _RELATIVE_RIDGE_GAIN = 5e-3, 1e-5

# Two optimiser runs are treated as duplicates when all their log-parameters are within this distance.
_MERGE_DISTANCE = 0.2


class NewtonOptimiser:
    """A single optimiser run, initialised at `start`. Evaluate `trials` and call `advance` until `finished`."""

    def __init__(
        self,
        lower_limits: Sequence[float],
        typical_params: np.ndarray,
        start: np.ndarray,
    ) -> None:
        self._floor = np.array(lower_limits)
        self._centre = np.log(typical_params - self._floor)
        self._radius = _FIRST_RADIUS
        self.trials = start[None]
        self.best: LikelihoodEvaluation | None = None
        self.finished = self.converged = False

    @property
    def height(self) -> float:
        """The best log-likelihood found so far."""
        return np.nan_to_num(self.best.value, nan=-np.inf)

    def has_met(self, other: NewtonOptimiser) -> bool:
        return bool(
            np.abs(self._position(self.best) - self._position(other.best)).max()
            < _MERGE_DISTANCE
        )

    def advance(self, evaluations: Iterable[LikelihoodEvaluation]) -> None:
        """Update the state from the evaluations of `trials`, check for convergence and propose the next trials."""
        self._move_to_best_of(evaluations)
        log_params = self._position(self.best)
        shifted_params = self.best.point - self._floor
        gradient = self.best.gradient * shifted_params
        neg_hessian = -(
            self.best.hessian * np.outer(shifted_params, shifted_params)
            + np.diag(gradient)
        )
        free = (log_params - self._centre) * np.sign(gradient) < _SEARCH_SPAN - 1e-6
        steps = _damped_newton_steps(
            gradient * free, neg_hessian * np.outer(free, free)
        )
        norms = np.linalg.norm(steps, axis=1)
        self._check_for_top(
            gain=gradient @ steps[0] / 2,
            on_ridge=norms[0] > _LONG_STEP_THRESHOLD,
            at_bound=not free.all(),
        )

        indices = sorted(
            {
                int(np.argmax(norms <= self._radius * factor))
                for factor in _RADIUS_FACTORS
            }
        )
        log_trials = np.clip(
            log_params + steps[indices],
            self._centre - _SEARCH_SPAN,
            self._centre + _SEARCH_SPAN,
        )
        self.trials = self._floor + np.exp(log_trials)

    def _move_to_best_of(self, evaluations: Iterable[LikelihoodEvaluation]) -> None:
        candidate = max(
            evaluations,
            key=lambda evaluation: np.nan_to_num(evaluation.value, nan=-np.inf),
        )
        if self.best is None:
            self.best = candidate
        elif candidate.value > self.best.value:
            self._radius = min(
                np.linalg.norm(self._position(candidate) - self._position(self.best)),
                _MAX_RADIUS,
            )
            self.best = candidate
        else:
            self._radius *= min(_RADIUS_FACTORS) ** 2

    def _check_for_top(self, gain: float, on_ridge: bool, at_bound: bool) -> None:
        magnitude = abs(self.best.value)
        tolerance = (
            min(_RIDGE_GAIN, _RELATIVE_RIDGE_GAIN * magnitude)
            if on_ridge
            else _SUMMING_ERROR * magnitude
        )
        within_tolerance = bool(gain < _PEAK_GAIN + tolerance)
        self.finished = within_tolerance or self._radius < _MIN_RADIUS
        self.converged = within_tolerance and not on_ridge and not at_bound

    def _position(self, evaluation: LikelihoodEvaluation) -> np.ndarray:
        return np.log(evaluation.point - self._floor)


def _damped_newton_steps(gradient: np.ndarray, neg_hessian: np.ndarray) -> np.ndarray:
    """Return Newton steps with increasing damping. All are ascent directions, even for a non-concave objective."""
    eigenvalues, eigenvectors = np.linalg.eigh(neg_hessian)
    dampings = max(np.linalg.norm(gradient), 1e-300) * np.logspace(-6, 9, 151)
    return (
        (gradient @ eigenvectors)
        / (np.abs(eigenvalues) + dampings[:, None])
        @ eigenvectors.T
    )
