"""Gradient-boosted trees over small integer features, with scoring as a single SQL expression."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

# Feature values must be in the range [0, NUM_FEATURE_VALUES).
NUM_FEATURE_VALUES = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 0.1


class _Split(NamedTuple):
    feature: int
    at_most: int
    low: "_Split | float"
    high: "_Split | float"


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class BoostedTrees:
    """Binary classifier whose log odds are ``offset + slope * sum(leaf values)``."""

    trees: tuple[_Split | float, ...]
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_rounds: int = 50,
        max_depth: int = 4,
        learning_rate: float = 0.3,
    ) -> Self:
        """Fit the ensemble by Newton boosting on the logistic loss."""
        trees, log_odds = [], np.zeros(len(labels))
        for _ in range(num_rounds):
            probs = sigmoid(log_odds)
            trees.append(
                _grow_tree(
                    features,
                    labels - probs,
                    probs * (1 - probs),
                    max_depth,
                    learning_rate,
                )
            )
            log_odds += _predict_tree(trees[-1], features)
        return cls(tuple(trees))

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> Self:
        """Return a copy with slope and offset fitted on held-out rows (Platt scaling)."""
        design = np.column_stack([self._sums(features), np.ones(len(labels))])
        prior_coefs = np.array([1.0, 0.0])
        coefs = np.zeros(2)
        for _ in range(30):
            probs = sigmoid(design @ coefs)
            gradient = design.T @ (labels - probs) - _L2_PENALTY * (coefs - prior_coefs)
            hessian = (
                design.T * (probs * (1 - probs))
            ) @ design + _L2_PENALTY * np.eye(2)
            coefs += np.linalg.solve(hessian, gradient)
        return type(self)(self.trees, *coefs.tolist())

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        return sigmoid(self.offset + self.slope * self._sums(features))

    def probability_sql(self, feature_sql: Callable[[int], str]) -> str:
        """Build a Spark SQL expression for the positive-class probability.

        ``feature_sql`` maps a feature index to its SQL expression.
        """

        def to_sql(node: _Split | float) -> str:
            if isinstance(node, float):
                return f"{node!r}D"
            condition = f"{feature_sql(node.feature)} <= {node.at_most}"
            return f"if({condition}, {to_sql(node.low)}, {to_sql(node.high)})"

        leaves_sql = f"array({', '.join(map(to_sql, self.trees))})"
        sum_sql = f"aggregate({leaves_sql}, 0D, (total, leaf) -> total + leaf)"
        return f"1 / (1 + exp(-({to_sql(self.offset)} + {to_sql(self.slope)} * {sum_sql})))"

    def _sums(self, features: np.ndarray) -> np.ndarray:
        return sum(_predict_tree(tree, features) for tree in self.trees)


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    max_depth: int,
    learning_rate: float,
) -> _Split | float:
    """Grow a tree greedily, choosing the highest-gain split at each node."""
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    leaf_value = float(learning_rate * residual_sum / (hessian_sum + _L2_PENALTY))
    if not max_depth:
        return leaf_value

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        return np.cumsum(
            [np.bincount(column, values, NUM_FEATURE_VALUES) for column in features.T],
            1,
        )

    left_residual = cumulative_histogram(residuals)
    left_hessian = cumulative_histogram(hessians)
    gains = (
        left_residual**2 / (left_hessian + _L2_PENALTY)
        + (residual_sum - left_residual) ** 2
        / (hessian_sum - left_hessian + _L2_PENALTY)
        - residual_sum**2 / (hessian_sum + _L2_PENALTY)
    )
    if gains.max() < _MIN_GAIN:
        return leaf_value
    feature, threshold = divmod(int(gains.argmax()), NUM_FEATURE_VALUES)
    is_left = features[:, feature] <= threshold
    left, right = (
        _grow_tree(
            features[mask],
            residuals[mask],
            hessians[mask],
            max_depth - 1,
            learning_rate,
        )
        for mask in (is_left, ~is_left)
    )
    return _Split(feature, threshold, left, right)


def _predict_tree(node: _Split | float, features: np.ndarray) -> np.ndarray:
    if isinstance(node, float):
        return np.full(len(features), node)
    is_left = features[:, node.feature] <= node.at_most
    return np.where(
        is_left, _predict_tree(node.low, features), _predict_tree(node.high, features)
    )
