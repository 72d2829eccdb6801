"""One-vs-one linear support vector machines, fitted on a sample that fits in memory."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Vectors = Sequence[np.ndarray]

_COST = 10.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.05

# Sigmoid scale that maps a margin of 1 (the support vector boundary) to a confidence of 0.98.
_MARGIN_SCALE = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A linear SVM with one hyperplane per pair of ``classes``; the first class is positive."""

    classes: tuple[str, ...]
    planes: Vectors

    @classmethod
    def fit(
        cls, features: Vectors, labels: np.ndarray, indices: np.ndarray
    ) -> OneVsOneClassifier:
        """Fit on the examples at ``indices``, L2-normalising one feature vector at a time."""
        classes = tuple(sorted(set(labels[indices].tolist())))
        planes = [
            _fit_hyperplane(
                features,
                indices[labels[indices] == pos],
                indices[labels[indices] == neg],
            )
            for pos, neg in combinations(classes, 2)
        ]
        return cls(classes, tuple(planes))

    def predict(self, features: np.ndarray) -> tuple[str, float]:
        """Return the first class with the largest minimum pairwise margin, and its confidence."""
        min_margins = [np.inf] * len(self.classes)
        pairs = combinations(range(len(self.classes)), 2)
        for (pos, neg), plane in zip(pairs, self.planes):
            margin = float(plane @ features)
            min_margins[pos] = min(min_margins[pos], margin)
            min_margins[neg] = min(min_margins[neg], -margin)
        score = max(min_margins)
        return self.classes[min_margins.index(score)], float(
            1 / (1 + np.exp(-_MARGIN_SCALE * score))
        )


def _fit_hyperplane(
    features: Vectors, pos_indices: np.ndarray, neg_indices: np.ndarray
) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    examples = [(features[i], 1.0) for i in pos_indices] + [
        (features[i], -1.0) for i in neg_indices
    ]
    dual_coefs = [0.0] * len(examples)
    weights = np.zeros(len(features[0]), np.float32)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for index in rng.permutation(len(examples)).tolist():
            raw_vector, sign = examples[index]
            vector = raw_vector.astype(np.float32)
            vector *= float(vector @ vector) ** -0.5
            violation = 1 - sign * float(vector @ weights)
            step = (
                min(max(dual_coefs[index] + violation, 0.0), _COST) - dual_coefs[index]
            )
            if step:
                dual_coefs[index] += step
                weights += step * sign * vector
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
