"""The Adam optimizer shared by the two text classifiers."""

from __future__ import annotations

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


class Adam:
    """Adam (Kingma and Ba, 2015). Updates `parameters` in place, with linear learning rate decay to 0 over `n_steps`."""

    def __init__(
        self,
        parameters: np.ndarray,
        learning_rate: float,
        n_steps: int,
        epsilon: float = 1e-8,
    ) -> None:
        self._parameters = parameters
        self._step_size = learning_rate
        self._n_steps = n_steps
        self._epsilon = epsilon
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._n_taken = 0

    def step(self, gradient: np.ndarray) -> None:
        learning_rate = self._step_size * (1 - self._n_taken / self._n_steps)
        self._n_taken += 1
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient * gradient - self._square)
        denominator = (
            np.sqrt(self._square / (1 - _SQUARE_DECAY**self._n_taken)) + self._epsilon
        )
        self._parameters -= (
            learning_rate / (1 - _MEAN_DECAY**self._n_taken) * self._mean / denominator
        )
