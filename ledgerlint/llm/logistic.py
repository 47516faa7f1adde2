"""Logistic regression on small dense matrices, by Newton steps."""

from __future__ import annotations

import numpy as np


def fit_logistic(features: np.ndarray, labels: np.ndarray, times: np.ndarray, penalty: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights for ``labels`` (0 to 1), each row counted ``times`` times.

    ``penalty`` is a matrix P that adds half of w'Pw to the loss.
    """
    features = np.asarray(features, np.float64)
    weights = np.zeros(features.shape[1])
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-np.clip(features @ weights, -50, 50)))
        gradient = features.T @ (times * (score - labels)) + penalty @ weights
        curvature = features.T @ (features * (times * np.maximum(score * (1 - score), 1e-6))[:, None]) + penalty
        step = np.linalg.solve(curvature, gradient)
        weights -= step * min(1.0, 5.0 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-5:
            break
    return weights
