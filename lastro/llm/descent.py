"""Gradient descent for the small models in this package."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def optimize_adam(
    weights: dict[str, np.ndarray],
    gradient_fn: Callable[[], dict[str, np.ndarray]],
    steps: int,
    learning_rate: float,
    weight_decay: float,
) -> None:
    """Update ``weights`` in place using Adam with an L2 penalty and linear learning rate decay."""
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, steps + 1):
        step_size = learning_rate * (1 - (step - 1) / steps) / (1 - 0.9**step)
        for name, gradient in gradient_fn().items():
            gradient = gradient + weight_decay * weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
            rms = np.sqrt(second_moments[name] / (1 - 0.99**step)) + 1e-8
            weights[name] -= step_size * first_moments[name] / rms
