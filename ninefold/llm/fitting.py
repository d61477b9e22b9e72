"""Gradient descent utilities for training small models on in-memory data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


class Adam:
    """Updates ``weights`` in place (Kingma and Ba, "Adam: A Method for Stochastic Optimization", 2015)."""

    def __init__(
        self, weights: Sequence[np.ndarray], beta1: float = 0.9, beta2: float = 0.95
    ) -> None:
        self._weights = weights
        self._momentum = beta1
        self._memory = beta2
        self._steps = 0
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]

    def step(self, gradients: Sequence[np.ndarray], lr: float) -> None:
        self._steps += 1
        for weight, gradient, first_moment, second_moment in zip(
            self._weights, gradients, self._means, self._squares
        ):
            first_moment += (1 - self._momentum) * (gradient - first_moment)
            second_moment += (1 - self._memory) * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - self._memory**self._steps)) + 1e-8
            weight -= lr * first_moment / (1 - self._momentum**self._steps) / scale
