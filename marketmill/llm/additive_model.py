"""A generalised additive model with pairwise interactions, whose log-odds are a sum of table lookups.

Training uses cyclic boosting. Each step fits a four-leaf tree on one term's bins, scales it by the learning rate
and adds it to that term's table. Main effects are fitted first, then the pairs that best explain the residuals.
"""

from dataclasses import dataclass
from itertools import combinations, product

import numpy as np

TREE_DEPTH = 2
LEAF_PENALTY = 1.0

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    bins: int = 48
    rounds: int = 60
    pairs: int = 8
    pair_rounds: int = 20
    learning_rate: float = 0.05


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with bin `edges` per feature and lookup `tables` per term.

    Each table has one axis per feature in its term, indexed by bin.
    """

    edges: list[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of `features`."""
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _sigmoid(log_odds)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model by minimising logistic loss on 0/1 labels. With no training rows, the model predicts 0.5."""
    edges = [_bin_edges(values, config.bins) for values in features.T]
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    booster = _Booster(
        _bin_features(features, edges),
        [len(feature_edges) + 1 for feature_edges in edges],
        labels,
        intercept,
    )
    booster.cycle(
        [(feature,) for feature in range(len(edges))],
        config.rounds,
        config.learning_rate,
    )
    pairs = sorted(
        combinations(range(len(edges)), 2), key=lambda pair: -booster.next_tree(pair)[1]
    )
    booster.cycle(pairs[: config.pairs], config.pair_rounds, config.learning_rate)
    return AdditiveModel(edges, intercept, booster.tables)


class _Booster:
    def __init__(
        self,
        bins: list[np.ndarray],
        sizes: list[int],
        labels: np.ndarray,
        intercept: float,
    ):
        self._bins = bins
        self._sizes = sizes
        self._labels = labels
        self._log_odds = np.full(len(labels), intercept)
        self.tables: dict[Term, np.ndarray] = {}

    def cycle(self, terms: list[Term], rounds: int, learning_rate: float) -> None:
        for term in terms * rounds:
            step = learning_rate * self.next_tree(term)[0]
            self.tables[term] = self.tables.get(term, 0) + step
            self._log_odds += step[tuple(self._bins[feature] for feature in term)]

    def next_tree(self, term: Term) -> tuple[np.ndarray, float]:
        """Fit a tree to the current residuals over the term's bins and return its lookup table and gain."""
        shape = [self._sizes[feature] for feature in term]
        flat_indices = np.ravel_multi_index(
            [self._bins[feature] for feature in term], shape
        )
        probabilities = _sigmoid(self._log_odds)
        neg_gradient, hessian = (
            np.bincount(flat_indices, weights, np.prod(shape)).reshape(shape)
            for weights in (
                self._labels - probabilities,
                probabilities * (1 - probabilities),
            )
        )
        tree = _fit_tree(np.stack([neg_gradient, hessian]), TREE_DEPTH // len(term))
        return tree, float((tree * neg_gradient).sum())


def _fit_tree(histograms: np.ndarray, depth: int) -> np.ndarray:
    """Fit a tree to per-bin sums of negative gradients and Hessians, using Newton steps as leaf values.

    Each level splits all axes at the best joint split point. Splitting one axis at a time would miss a
    pure interaction, where neither feature has any gain on its own.
    """
    shape = histograms.shape[1:]
    if depth == 0 or min(shape) == 1:
        return np.full(
            shape, histograms[0].sum() / (histograms[1].sum() + LEAF_PENALTY)
        )
    child_sums = [histograms]
    for axis in range(1, histograms.ndim):
        cumulative_sums = (
            np.split(sums.cumsum(axis), [-1], axis) for sums in child_sums
        )
        child_sums = [
            side for left, total in cumulative_sums for side in (left, total - left)
        ]
    gain = sum(
        neg_gradient**2 / (hessian + LEAF_PENALTY)
        for neg_gradient, hessian in child_sums
    )
    tree = np.empty(shape)
    splits = np.unravel_index(gain.argmax(), gain.shape)
    for child in product(
        *((slice(split + 1), slice(split + 1, None)) for split in splits)
    ):
        tree[child] = _fit_tree(histograms[:, *child], depth - 1)
    return tree


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Compute bin edges midway between adjacent distinct values: most at quantiles, the rest in the widest gaps."""
    unique_values, counts = np.unique(values, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts),
        np.linspace(0, len(values), max_bins - max_bins // 4 + 1)[1:-1],
    )
    widest_gap_indices = np.argsort(-np.diff(unique_values), kind="stable")[
        : max_bins // 4
    ]
    edge_indices = np.union1d(
        quantile_indices[quantile_indices < len(unique_values) - 1], widest_gap_indices
    )
    return (unique_values[edge_indices] + unique_values[edge_indices + 1]) / 2


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> list[np.ndarray]:
    return [
        np.searchsorted(feature_edges, values)
        for feature_edges, values in zip(edges, features.T)
    ]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
