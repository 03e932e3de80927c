"""Turns a number into a probability."""

from __future__ import annotations

import numpy as np


def logistic(weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(weights[0] + weights[1] * values, -30, 30)))


def fit_logistic(values: np.ndarray, labels: np.ndarray, share: float | None = None, steps: int = 50) -> np.ndarray:
    """Intercept and slope that fit labels of 0 and 1 best, by Newton's method.

    The slope is never negative, so a higher value never lowers the probability.
    ``share`` is the part of ones where the result is used, if it differs from
    their part of ``labels``.
    """
    scale = values.std() or 1.0
    x = np.stack([np.ones(len(values)), values / scale], axis=1)
    weights = np.zeros(2)
    penalty = np.diag([1e-3, 1e-2])
    for _ in range(steps):
        p = logistic(weights, x[:, 1])
        change = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (labels - p) - penalty @ weights)
        weights += np.clip(change, -2, 2)
        weights[1] = max(weights[1], 0.0)
        if np.abs(change).max() < 1e-6:
            break
    if share is not None and 0 < share < 1 and 0 < labels.mean() < 1:
        weights[0] += np.log(share / (1 - share)) - np.log(labels.mean() / (1 - labels.mean()))
    return np.array([weights[0], weights[1] / scale])
