"""Numerical helpers shared by the classifiers."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam with decoupled weight decay (Loshchilov and Hutter, 2019), updating weights in place."""

    def __init__(self, weights: Weights, lr: float, weight_decay: float = 0.0) -> None:
        self.weights = weights
        self.rate = lr
        self.decay = weight_decay
        self.steps = 0
        self.means = {name: np.zeros_like(param) for name, param in weights.items()}
        self.squares = {name: np.zeros_like(param) for name, param in weights.items()}

    def step(self, gradients: Weights) -> None:
        """Apply one optimization step to every parameter."""
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, param in self.weights.items():
            gradient = gradients[name]
            exp_avg = self.means[name]
            exp_avg_sq = self.squares[name]
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.001 * (gradient**2 - exp_avg_sq)
            param *= 1 - self.rate * self.decay
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
