"""A second-order factorization machine; see Rendle, "Factorization Machines" (2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BATCH_ROWS = 512
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class FactorizationMachine:
    """Models log odds from a ``bias``, linear ``weights`` and pairwise interaction ``factors``."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        rank: int = 8,
        lasso: float = 0.1,
        ridge: float = 2.0,
        steps: int = 600,
    ) -> FactorizationMachine:
        """Minimize the summed log loss with Adam on random mini-batches.

        ``lasso`` is the L1 penalty on the weights, and ``ridge`` is the L2 penalty on the factors.
        """
        rng, (num_rows, num_features) = np.random.default_rng(0), features.shape
        prior = np.log((labels.sum() + 0.5) / (num_rows - labels.sum() + 1))
        factors = rng.normal(0, 0.02, (num_features, rank))
        params = [
            param.astype(np.float32)
            for param in (np.r_[prior], np.zeros(num_features), factors)
        ]
        model = cls(*params)
        moments = [np.zeros((2, *param.shape), np.float32) for param in params]
        for step in range(1, steps + 1 if num_rows else 0):
            batch = rng.choice(num_rows, min(num_rows, _BATCH_ROWS), replace=False)
            grads = model._slopes(
                features[batch], labels[batch], lasso / num_rows, ridge / num_rows
            )
            lr = (
                _LEARNING_RATE
                * (1 - step / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for param, grad, (first_moment, second_moment) in zip(
                params, grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.01 * (grad**2 - second_moment)
                param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
        return model

    def chances(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 per row, in time linear in the number of features."""
        self_interactions = np.square(features) @ np.square(self.factors).sum(axis=1)
        interactions = (
            np.square(features @ self.factors).sum(axis=1) - self_interactions
        ) / 2
        log_odds = (self.bias + features @ self.weights + interactions).astype(float)
        return np.exp(-np.logaddexp(0, -log_odds))

    def _slopes(
        self, features: np.ndarray, labels: np.ndarray, lasso: float, ridge: float
    ) -> list[np.ndarray]:
        errors = ((self.chances(features) - labels) / len(labels)).astype(np.float32)
        factor_grad = features.T @ (errors[:, None] * (features @ self.factors))
        factor_grad += (ridge - errors @ np.square(features))[:, None] * self.factors
        return [
            errors.sum(),
            errors @ features + lasso * np.sign(self.weights),
            factor_grad,
        ]
