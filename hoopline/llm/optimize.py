"""Small numerical helpers for fitting models with a bounded number of parameters."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log-probabilities along the last axis."""
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) for a single parameter array."""

    def __init__(self) -> None:
        self._mean = 0.0
        self._square = 0.0
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> np.ndarray:
        """Update the moment estimates and return the update to subtract from the parameters."""
        self._steps += 1
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square = 0.99 * self._square + 0.01 * gradient**2
        rms = np.sqrt(self._square / (1 - 0.99**self._steps))
        return learning_rate * self._mean / (1 - 0.9**self._steps) / (rms + 1e-8)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    max_evaluations: int,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Run L-BFGS with backtracking on a convex ``objective`` that returns (value, gradient)."""
    params, (value, gradient) = initial_params, objective(initial_params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    step = -gradient
    for _ in range(max_evaluations - 1):
        if np.abs(gradient).max() < tolerance:
            break
        new_value, new_gradient = objective(params + step)
        if new_value > value + 1e-4 * gradient @ step:
            step = step / 4
            continue
        if step @ (new_gradient - gradient) > 0:
            history = [*history[-9:], (step, new_gradient - gradient)]
        params = params + step
        value = new_value
        gradient = new_gradient
        step = -_apply_inverse_hessian(gradient, history)
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append(step @ vector / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        vector = vector * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        vector = vector + step * (
            alphas.pop() - grad_delta @ vector / (step @ grad_delta)
        )
    return vector
