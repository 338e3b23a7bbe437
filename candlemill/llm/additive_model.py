"""A generalised additive model with pairwise interactions, stored as lookup tables.

See Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). Boosting visits one feature or pair at a time and adds a shallow tree to its table.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

from candlemill.llm.boosted_trees import sigmoid

_MAX_BINS = 64
# Interaction tables merge this many adjacent bins on each axis.
_PAIR_STRIDE = 8
_L2_PENALTY = 0.2
# A split must exceed this gain, which stops boosting before it overfits.
_MIN_GAIN = 3.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class AdditiveModel:
    """Binary classifier whose log odds are ``intercept`` plus one table lookup per term.

    ``cuts`` holds the bin edges of each feature.
    """

    cuts: tuple[np.ndarray, ...]
    intercept: float
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_pairs: int = 6,
        num_rounds: int = 30,
        learning_rate: float = 0.1,
    ) -> Self:
        """Fit the main effects, then the ``num_pairs`` pairs that best explain the residuals."""
        bin_edges = tuple(_compute_bin_edges(column) for column in features.T)
        bins = _bin_features(features, bin_edges)
        intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        log_odds = np.full(len(labels), intercept)
        tables = {}

        def boost(terms: list[Term]) -> None:
            for term in terms * num_rounds:
                _, tree = _fit_best_tree(term, bins, labels, sigmoid(log_odds))
                tables[term] = tables.get(term, 0) + learning_rate * tree
                log_odds[:] += learning_rate * tree.ravel()[_cell_indices(term, bins)]

        boost([(feature,) for feature in range(len(bin_edges))])
        probs = sigmoid(log_odds)
        all_pairs = combinations(range(len(bin_edges)), 2)
        ranked = sorted(
            all_pairs, key=lambda pair: -_fit_best_tree(pair, bins, labels, probs)[0]
        )
        boost(ranked[:num_pairs])
        return cls(bin_edges, intercept, tables)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        bins = _bin_features(features, self.cuts)
        scores = (
            table.ravel()[_cell_indices(term, bins)]
            for term, table in self.tables.items()
        )
        return sigmoid(self.intercept + sum(scores))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges midway between observed values, at quantiles and in the widest gaps."""
    sorted_values = np.sort(values)
    distinct = np.unique(sorted_values)
    if len(distinct) < 2:
        return np.empty(0)
    quantiles = sorted_values[
        np.linspace(0, len(sorted_values) - 1, _MAX_BINS - 8).astype(int)
    ]
    gap_indices = np.searchsorted(distinct, quantiles).clip(max=len(distinct) - 2)
    gap_indices = np.union1d(gap_indices, np.argsort(np.diff(distinct))[-7:])
    return (distinct[gap_indices] + distinct[gap_indices + 1]) / 2


def _bin_features(
    features: np.ndarray, bin_edges: tuple[np.ndarray, ...]
) -> list[np.ndarray]:
    return [
        np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)
    ]


def _cell_indices(term: Term, bins: list[np.ndarray]) -> np.ndarray:
    """Return each row's index into the term's flattened lookup table."""
    if len(term) == 1:
        return bins[term[0]]
    row_bins, col_bins = (bins[feature] // _PAIR_STRIDE for feature in term)
    return row_bins * (_MAX_BINS // _PAIR_STRIDE) + col_bins


def _fit_best_tree(
    term: Term, bins: list[np.ndarray], labels: np.ndarray, probs: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best depth-two tree on a term's features and return its gain and lookup table."""
    shape = (_MAX_BINS,) if len(term) == 1 else (_MAX_BINS // _PAIR_STRIDE,) * 2
    cells = _cell_indices(term, bins)
    size = int(np.prod(shape))
    grad_stats = labels - probs, probs * (1 - probs)
    hist = np.stack(
        [np.bincount(cells, stat, size).reshape(shape) for stat in grad_stats], axis=-1
    )
    if len(term) == 1:
        gain, split, _ = _fit_stump(hist)
        if not gain:
            return 0.0, np.zeros(shape)
        return gain, np.concatenate(
            [_fit_stump(side)[2] for side in (hist[:split], hist[split:])]
        )
    (gain, table), (swapped_gain, swapped_table) = _fit_interaction_tree(
        hist
    ), _fit_interaction_tree(hist.swapaxes(0, 1))
    return (gain, table) if gain >= swapped_gain else (swapped_gain, swapped_table.T)


def _fit_stump(hist: np.ndarray) -> tuple[float, int, np.ndarray]:
    """Fit a decision stump to a histogram of residual and Hessian sums.

    Return the gain, the split index and the leaf value for each bin.
    """
    total = hist.sum(axis=0)
    left_sums = np.cumsum(hist, axis=0) - hist
    child_sums = np.stack([left_sums, total - left_sums])
    leaf_values = child_sums[..., 0] / (child_sums[..., 1] + _L2_PENALTY)
    gains = (leaf_values * child_sums[..., 0]).sum(axis=0)
    gains -= gains[0]
    split = int(gains.argmax()) if gains.max() > _MIN_GAIN else 0
    return (
        float(gains[split]),
        split,
        np.repeat(leaf_values[:, split], [split, len(hist) - split]),
    )


def _fit_interaction_tree(hist: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits on the first axis, then splits each child on the second."""
    best = 0.0, np.zeros(hist.shape[:2])
    for split in range(1, len(hist)):
        left = _fit_stump(hist[:split].sum(axis=0))
        right = _fit_stump(hist[split:].sum(axis=0))
        if left[0] + right[0] > best[0]:
            best = left[0] + right[0], np.repeat(
                [left[2], right[2]], [split, len(hist) - split], axis=0
            )
    return best
