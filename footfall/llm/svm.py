"""One-versus-one linear support vector machines on sparse rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# The indices and values of a row's nonzero features.
SparseRow = tuple[np.ndarray, np.ndarray]

_MAX_EPOCHS = 12
_TOLERANCE = 0.1
# A row on the margin of every binary SVM for its class gets a confidence of 0.98.
_CONFIDENCE_SLOPE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One binary SVM per pair of ``classes``, with the first of each pair as the positive class."""

    classes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        rows: Sequence[SparseRow],
        labels: np.ndarray,
        n_features: int,
        cost: float = 1.0,
    ) -> OneVsOneClassifier:
        classes = np.unique(labels)
        pairs = list(combinations(classes, 2))
        weights = np.zeros((len(pairs), n_features), np.float32)
        for pair_weights, (positive, negative) in zip(weights, pairs):
            indices = np.flatnonzero((labels == positive) | (labels == negative))
            targets = np.where(labels[indices] == positive, 1.0, -1.0).tolist()
            _train(pair_weights, [rows[i] for i in indices], targets, cost)
        return cls(classes, weights)

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted class and a confidence from 0 to 1 for each dense row.

        Margins are treated as log odds and coupled as in Price et al., "Pairwise Neural Network
        Classifiers with Probabilistic Outputs" (1994).
        """
        margins = _CONFIDENCE_SLOPE * (features @ self.weights.T).astype(float)
        odds_against = np.zeros((len(self.classes), len(features)))
        for margin, (positive, negative) in zip(
            margins.T, combinations(range(len(self.classes)), 2)
        ):
            odds_against[positive] += np.exp(-margin)
            odds_against[negative] += np.exp(margin)
        return self.classes[odds_against.argmin(axis=0)], 1 / (
            1 + odds_against.min(axis=0)
        )


def _train(
    weights: np.ndarray, rows: list[SparseRow], targets: list[float], cost: float
) -> None:
    """Minimize the squared hinge loss in place by dual coordinate descent (Hsieh et al., 2008)."""
    ridge = 0.5 / cost
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    hessian_diag = [float(values @ values) + ridge for _, values in rows]
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, values = rows[i]
            gradient = (
                targets[i] * float(weights.take(indices) @ values)
                - 1
                + ridge * duals[i]
            )
            if delta := max(-gradient / hessian_diag[i], -duals[i]):
                duals[i] += delta
                weights[indices] += delta * targets[i] * values
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
