"""Small linear models fitted on bounded samples."""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, weight: np.ndarray | None = None, steps: int = 25) -> np.ndarray:
    """Weights of a logistic regression with an L2 penalty, the intercept last, by Newton steps.

    With one class only, the weights are 0 and the intercept states that class with moderate certainty.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    if len(y) == 0 or y.min() == y.max():
        w[-1] = 0.0 if len(y) == 0 else 3.0 * (2 * y[0] - 1)
        return w
    weight = np.ones(len(y)) if weight is None else weight
    shrink = np.full(x.shape[1], penalty)
    shrink[-1] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ w)
        gradient = x.T @ (weight * (p - y)) + shrink * w
        curve = (x * (weight * p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(shrink)
        change = np.linalg.solve(curve, gradient)
        w -= change * min(1.0, 5.0 / (np.abs(change).max() + 1e-12))
        if np.abs(change).max() < 1e-6:
            break
    return w


def logits(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]
