"""Logistic regression on a bounded in-memory sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_MAX_STEPS = 50


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class LogisticClassifier:
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        targets: np.ndarray,
        penalty: float,
        prior: float = 0.0,
    ) -> LogisticClassifier:
        """Minimise log loss with damped Newton steps, L2-regularising weights towards ``prior``.

        The intercept is also penalised, so the result is finite even for a single class.
        """
        inputs = np.column_stack([features, np.ones(len(features))])
        prior_mean = np.append(np.full(features.shape[1], prior), 0.0)

        def compute_loss(weights: np.ndarray) -> float:
            logits = inputs @ weights
            log_loss = (np.logaddexp(0, logits) - targets * logits).sum()
            return log_loss + penalty * np.square(weights - prior_mean).sum() / 2

        weights = prior_mean
        for _ in range(_MAX_STEPS):
            probs = sigmoid(inputs @ weights)
            gradient = (probs - targets) @ inputs + penalty * (weights - prior_mean)
            scaled = (inputs * np.sqrt(probs * (1 - probs))[:, None]).astype(np.float32)
            step = np.linalg.solve(
                scaled.T @ scaled + penalty * np.eye(len(weights)), gradient
            )
            if gradient @ step < 1e-3:
                break
            current_loss = compute_loss(weights)
            while compute_loss(weights - step) > current_loss:
                step /= 2
            weights = weights - step
        return cls(weights[:-1], float(weights[-1]))

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum sums in the same order regardless of a row's position in the batch.
        return np.einsum("rf,f->r", features, self.weights) + self.intercept
