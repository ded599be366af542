"""Gradient-boosted trees for log loss, with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_BINS = 64


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def prior_margin(labels: np.ndarray) -> float:
    """Return the smoothed log odds of label 1, or 0 if there are no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. Each tree uses a seeded random ``feature_share`` fraction of the features."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.2
    min_leaf_rows: int = 3
    ridge: float = 1.0
    min_gain: float = 1.0
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in parallel arrays.

    A row moves to child ``left`` if its ``feature`` is at most ``threshold``, and to ``left + 1`` otherwise.
    A leaf is its own left child with an infinite threshold, so every traversal takes ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row, vectorized over all rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.base + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams,
    monotone: Sequence[int] | None = None,
) -> Forest:
    """Fit Newton-boosted trees to labels between 0 and 1.

    A ``monotone`` entry of 1 makes the probability non-decreasing in that feature, and -1 non-increasing.
    A split on such a feature must order its child values accordingly, and their midpoint bounds both subtrees.
    """
    n_rows, n_features = features.shape
    constraints = (
        np.zeros(n_features, int) if monotone is None else np.asarray(monotone)
    )
    max_nodes = params.trees * 2 ** (params.depth + 1)
    feature = np.zeros(max_nodes, np.int64)
    left = np.arange(max_nodes)
    threshold = np.full(max_nodes, np.inf)
    value = np.zeros(max_nodes)
    bin_edges = [_compute_bin_thresholds(column) for column in features.T]
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    margins = np.full(n_rows, prior_margin(labels))
    rng = np.random.default_rng(params.seed)
    roots, n_nodes = [], 0
    for _ in range(params.trees):
        predicted = sigmoid(margins)
        residual = labels - predicted
        hessian = predicted * (1 - predicted)
        sampled = rng.permutation(n_features)[
            : max(round(params.feature_share * n_features), 1)
        ]
        roots.append(n_nodes)
        stack, n_nodes = [
            (n_nodes, np.arange(n_rows), 0, (-np.inf, np.inf))
        ], n_nodes + 1
        while stack:
            node, rows, depth, bounds = stack.pop()
            split = None
            if depth < params.depth:
                node_bins = bins[np.ix_(sampled, rows)]
                split = _find_best_split(
                    node_bins,
                    residual[rows],
                    hessian[rows],
                    constraints[sampled],
                    bounds,
                    params,
                )
            if split is None:
                newton_step = residual[rows].sum() / (
                    hessian[rows].sum() + params.ridge
                )
                value[node] = params.learning_rate * np.clip(newton_step, *bounds)
                margins[rows] += value[node]
                continue
            sampled_idx, split_bin, midpoint = split
            column = sampled[sampled_idx]
            feature[node], threshold[node], left[node] = (
                column,
                bin_edges[column][split_bin],
                n_nodes,
            )
            lower = (bounds[0], midpoint)
            upper = (midpoint, bounds[1])
            child_bounds = {1: (lower, upper), -1: (upper, lower), 0: (bounds, bounds)}[
                constraints[column]
            ]
            left_mask = bins[column, rows] <= split_bin
            stack.append((n_nodes, rows[left_mask], depth + 1, child_bounds[0]))
            stack.append((n_nodes + 1, rows[~left_mask], depth + 1, child_bounds[1]))
            n_nodes += 2
    node_arrays = (array[:n_nodes] for array in (feature, threshold, left, value))
    return Forest(
        *node_arrays, np.array(roots, np.int64), params.depth, prior_margin(labels)
    )


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, chosen at the quantiles and in the widest gaps."""
    values, counts = np.unique(column, return_counts=True)
    quantile_indices = np.searchsorted(
        np.cumsum(counts), np.linspace(0, len(column), _BINS * 3 // 4)
    )
    indices = np.union1d(
        quantile_indices, np.argsort(-np.diff(values), kind="stable")[: _BINS // 4]
    )
    indices = indices[indices < len(values) - 1]
    return (values[indices] + values[indices + 1]) / 2


def _find_best_split(
    bins: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    constraints: np.ndarray,
    bounds: tuple[float, float],
    params: BoostingParams,
) -> tuple[int, int, float] | None:
    """Return the highest-gain split, or None if no valid split exceeds ``min_gain``.

    A split is the feature's index in ``bins``, the last bin on the left, and the midpoint of the child values.
    """

    def evaluate_leaf(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        value = np.clip(sums[0] / (sums[1] + params.ridge), *bounds)
        return value, 2 * sums[0] * value - (sums[1] + params.ridge) * value**2

    histograms = [
        [np.bincount(ids, weights, _BINS + 1) for ids in bins]
        for weights in (residual, hessian, None)
    ]
    left_sums = np.cumsum(histograms, axis=2)
    totals = left_sums[:, :, -1:]
    (left_value, left_gain), (right_value, right_gain) = evaluate_leaf(
        left_sums
    ), evaluate_leaf(totals - left_sums)
    valid = np.minimum(left_sums[2], totals[2] - left_sums[2]) >= max(
        params.min_leaf_rows, 1
    )
    valid &= constraints[:, None] * (right_value - left_value) >= 0
    gain = np.where(valid, left_gain + right_gain - evaluate_leaf(totals)[1], -np.inf)
    if gain.max() <= params.min_gain:
        return None
    feature_idx = int(gain.max(axis=1).argmax())
    # Among thresholds that split the rows identically, pick the middle one to leave a margin on both sides.
    tied_bins = np.flatnonzero(gain[feature_idx] == gain.max())
    split_bin = int(tied_bins[len(tied_bins) // 2])
    return (
        feature_idx,
        split_bin,
        (left_value[feature_idx, split_bin] + right_value[feature_idx, split_bin]) / 2,
    )
