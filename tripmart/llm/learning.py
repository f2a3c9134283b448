"""Numerical utilities shared by the small models in this package."""

from __future__ import annotations

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map scores to the logits of calibrated probabilities.

    The 0 and 1 targets are smoothed with a pseudocount of one each, which keeps the fit finite even if the scores
    separate the classes perfectly.
    """
    n_positives = np.count_nonzero(labels)
    targets = np.where(
        labels,
        (n_positives + 1) / (n_positives + 2),
        1 / (len(labels) - n_positives + 2),
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])
    coefficients = np.zeros(2)
    for _ in range(50):
        predicted = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * (predicted * (1 - predicted))) @ inputs + 1e-6 * np.eye(2)
        coefficients -= 0.5 * np.linalg.solve(hessian, inputs.T @ (predicted - targets))
    return float(coefficients[0]), float(coefficients[1])


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates named weight arrays in place with per-parameter step sizes."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            self._weights[name] -= (
                learning_rate
                * self._means[name]
                / (np.sqrt(self._squares[name]) + 1e-8)
            )
