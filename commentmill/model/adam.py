"""The Adam optimizer (Kingma and Ba 2015), with a learning rate per tensor."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from commentmill.model.tensors import Tensors

BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-8


@dataclass(frozen=True, eq=False)
class Adam:
    """Optimizer state: weights, first and second moment estimates of their gradients, and the step count."""

    weights: Tensors
    means: Tensors
    squares: Tensors
    updates: int = 0

    @classmethod
    def start(cls, weights: Tensors) -> "Adam":
        """Return the initial state, with zero moment estimates."""
        zeros = {name: np.zeros_like(matrix) for name, matrix in weights.items()}
        return cls(weights, zeros, zeros)

    def update(self, gradients: Tensors, learning_rates: Mapping[str, float]) -> "Adam":
        """Apply one optimizer step and return the new state."""
        step = self.updates + 1
        weights = {}
        first_moments = {}
        second_moments = {}
        for name, gradient in gradients.items():
            first_moments[name] = BETA1 * self.means[name] + (1 - BETA1) * gradient
            second_moments[name] = (
                BETA2 * self.squares[name] + (1 - BETA2) * gradient**2
            )
            corrected_first_moment = first_moments[name] / (1 - BETA1**step)
            denominator = np.sqrt(second_moments[name] / (1 - BETA2**step)) + EPSILON
            weights[name] = (
                self.weights[name]
                - learning_rates[name] * corrected_first_moment / denominator
            )
        return Adam(weights, first_moments, second_moments, step)
