"""Logistic regression on a sample of bounded size."""

from typing import NamedTuple, Self

import numpy as np

_MAX_STEPS = 25
_TOLERANCE = 1e-3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds of any magnitude to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


class LogisticModel(NamedTuple):
    """A model of the log odds as a linear function of the features."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> Self:
        """Fit by Newton's method, with a ridge `penalty` on the standardized features.

        The intercept has a weak penalty of its own, so the fit is finite with one class or no rows.
        """
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        mean = features.mean(axis=0)
        std = features.std(axis=0)
        std[std < 1e-6] = np.inf
        design = np.column_stack(
            [(features - mean) / std, np.ones(len(labels), np.float32)]
        )
        ridge = np.append(np.full(features.shape[1], penalty), 0.1)
        coefs = np.zeros(design.shape[1], design.dtype)
        for _ in range(_MAX_STEPS):
            probs = sigmoid(design @ coefs)
            weighted_design = design * np.sqrt(probs * (1 - probs))[:, None]
            gradient = design.T @ (probs - labels.astype(design.dtype)) + ridge * coefs
            step = np.linalg.solve(
                weighted_design.T @ weighted_design + np.diag(ridge), gradient
            )
            coefs -= step
            if np.abs(step).max() < _TOLERANCE:
                break
        weights = coefs[:-1].astype(float) / std
        return cls(weights, float(coefs[-1] - mean @ weights))

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds for each row of features."""
        return features @ self.weights + self.intercept
