"""Tree ensembles stored as flat arrays: isolation forests and histogram gradient boosting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BATCH_ROWS = 1_024


class Forest(NamedTuple):
    """Complete binary trees, one per row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its ``feature`` value exceeds ``threshold``. Unsplit nodes have an
    infinite threshold, so all traversals take the same number of steps and can be vectorized.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    @classmethod
    def unsplit(cls, num_trees: int, depth: int) -> Forest:
        """Create a forest with no splits and all leaf values set to 0."""
        shape = num_trees, 2**depth - 1
        return cls(
            np.zeros(shape, int),
            np.full(shape, np.inf),
            np.zeros((num_trees, 2**depth)),
        )

    def total(self, samples: np.ndarray) -> np.ndarray:
        """Return the sum of each sample's leaf values across all trees."""
        batches = np.split(samples, range(_BATCH_ROWS, len(samples), _BATCH_ROWS))
        return np.concatenate([self._walk(batch) for batch in batches])

    def _walk(self, samples: np.ndarray) -> np.ndarray:
        num_trees, num_internal_nodes = self.feature.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), int)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.feature[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.threshold[trees, nodes])
        return self.leaf[trees, nodes - num_internal_nodes].sum(axis=1)


@dataclass(frozen=True)
class IsolationForestSettings:
    """Hyperparameters for an isolation forest (Liu, Ting and Zhou, 2008)."""

    num_trees: int = 200
    rows_per_tree: int = 256
    seed: int = 42

    def fit(self, samples: np.ndarray) -> Forest:
        """Fit a forest whose ``total`` is a sample's mean path length over the expected length."""
        size = min(self.rows_per_tree, len(samples))
        if size < 2:
            return Forest.unsplit(1, 0)._replace(leaf=np.ones((1, 1)))
        rng = np.random.default_rng(self.seed)
        forest = Forest.unsplit(self.num_trees, math.ceil(math.log2(size)))
        for tree in zip(*forest):
            _fit_isolation_tree(
                Forest(*tree),
                samples[rng.choice(len(samples), size, replace=False)],
                rng,
            )
        return forest._replace(
            leaf=forest.leaf / (self.num_trees * _average_path_length(size))
        )


def _fit_isolation_tree(
    tree: Forest, samples: np.ndarray, rng: np.random.Generator
) -> None:
    """Fill a tree with random splits. Leaves store their depth plus the expected remaining splits.

    Thresholds can fall outside the samples' range by up to the width of that range. Otherwise an
    extreme outlier would score as no more anomalous than the most extreme training sample.
    """
    stack = [(0, samples, 0)]
    while stack:
        node, subset, num_splits = stack.pop()
        if node >= len(tree.feature):
            tree.leaf[node - len(tree.feature)] = num_splits + _average_path_length(
                len(subset)
            )
            continue
        low = subset.min(axis=0, initial=np.inf)
        high = subset.max(axis=0, initial=-np.inf)
        candidate_features = np.flatnonzero(low < high)
        if not len(candidate_features):
            stack.append((2 * node + 1, subset, num_splits))
            continue
        feature = tree.feature[node] = candidate_features[
            rng.integers(len(candidate_features))
        ]
        value_range = high[feature] - low[feature]
        tree.threshold[node] = rng.uniform(
            low[feature] - value_range, high[feature] + value_range
        )
        is_right = subset[:, feature] > tree.threshold[node]
        stack += [
            (2 * node + 1, subset[~is_right], num_splits + 1),
            (2 * node + 2, subset[is_right], num_splits + 1),
        ]


def _average_path_length(num_samples: int) -> float:
    """Return the expected number of random splits to isolate one of ``num_samples`` samples."""
    return 2 * sum(1 / k for k in range(2, num_samples + 1))


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for histogram gradient boosting with logistic loss.

    Each tree uses a random ``feature_share`` of the features, to avoid overfitting to one that
    separates the sample by chance. A split is pruned unless its gain or that of a descendant
    exceeds ``min_gain``.
    """

    num_trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    num_bins: int = 64
    min_leaf_rows: int = 3
    l2: float = 1.0
    min_gain: float = 6.0
    feature_share: float = 0.5
    seed: int = 42

    def fit(self, samples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit a forest whose ``total`` is the log-odds of label 1. Tree 0 holds the prior."""
        forest = Forest.unsplit(1 + self.num_trees, self.depth)
        forest.leaf[0] = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        if not len(samples):
            return forest
        edges = np.stack([self._bin_edges(col) for col in samples.T])
        bins = np.stack(
            [col_edges.searchsorted(col) for col_edges, col in zip(edges, samples.T)]
        )
        log_odds = np.full(len(samples), forest.leaf[0, 0])
        rng = np.random.default_rng(self.seed)
        for feature, threshold, leaf in list(zip(*forest))[1:]:
            probs = 1 / (1 + np.exp(-log_odds))
            derivatives = labels - probs, probs * (1 - probs)
            feature_subset = rng.permutation(len(bins))[
                : math.ceil(self.feature_share * len(bins))
            ]
            split_features, split_bins, leaf_ids = self._grow(
                bins[feature_subset], derivatives
            )
            feature[:], threshold[:] = (
                feature_subset[split_features],
                edges[feature_subset[split_features], split_bins],
            )
            neg_grad, hess = (
                np.bincount(leaf_ids, weights, len(leaf)) for weights in derivatives
            )
            leaf[:] = self.learning_rate * neg_grad / (hess + self.l2)
            log_odds += leaf[leaf_ids]
        return forest

    def _grow(
        self, bins: np.ndarray, derivatives: Sequence[np.ndarray]
    ) -> list[np.ndarray]:
        """Grow a tree and return each node's feature and last left bin, and each sample's leaf."""
        sample_indices = np.arange(bins.shape[1])
        nodes = np.zeros(len(sample_indices), int)
        levels = []
        for num_nodes in 2 ** np.arange(self.depth):
            split_features, split_bins, gain = self._best_splits(
                bins, nodes, num_nodes, derivatives
            )
            levels.append((split_features, split_bins, gain))
            nodes = 2 * nodes + (
                bins[split_features[nodes], sample_indices] > split_bins[nodes]
            )
        keep_split = np.zeros(2**self.depth, bool)
        for height, (_, split_bins, gain) in enumerate(reversed(levels), start=1):
            keep_split = (gain > self.min_gain) | keep_split.reshape(-1, 2).any(axis=1)
            split_bins[~keep_split] = self.num_bins - 1
            nodes = np.where(
                keep_split[nodes >> height], nodes, nodes >> height << height
            )
        split_features, split_bins, _ = map(np.concatenate, zip(*levels))
        return [split_features, split_bins, nodes]

    def _bin_edges(self, column: np.ndarray) -> np.ndarray:
        """Return upper bin edges: half are quantiles, half are evenly spaced to resolve tails."""
        fractions = np.linspace(0, 1, self.num_bins // 2 + 1)[:-1]
        uniform_edges = column.min() + fractions[1:] * (column.max() - column.min())
        return np.sort(
            np.concatenate([np.quantile(column, fractions), uniform_edges, [np.inf]])
        )

    def _best_splits(
        self,
        bins: np.ndarray,
        nodes: np.ndarray,
        num_nodes: int,
        derivatives: Sequence[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best split's feature, last left bin and gain for each node in a level."""
        flat_bins = nodes * self.num_bins + bins
        histograms = [
            [
                np.bincount(indices, weights, num_nodes * self.num_bins)
                for indices in flat_bins
            ]
            for weights in (*derivatives, None)
        ]
        left = (
            np.reshape(histograms, (3, len(bins), num_nodes, -1))
            .swapaxes(1, 2)
            .cumsum(axis=-1)
        )
        parent = left[..., -1:]
        right = parent - left
        left_score, right_score, parent_score = (
            neg_grad**2 / (hess + self.l2)
            for neg_grad, hess, _ in (left, right, parent)
        )
        is_valid = np.minimum(left[2], right[2]) >= self.min_leaf_rows
        gains = np.where(is_valid, left_score + right_score - parent_score, -np.inf)
        split_features = gains.max(axis=2).argmax(axis=1)
        bin_gains = gains[np.arange(num_nodes), split_features]
        # Empty bins produce tied splits. Pick the middle one to maximize the margin.
        ties = bin_gains == bin_gains.max(axis=1, keepdims=True)
        split_bins = (2 * ties.cumsum(axis=1) > ties.sum(axis=1, keepdims=True)).argmax(
            axis=1
        )
        return split_features, split_bins, bin_gains.max(axis=1)
