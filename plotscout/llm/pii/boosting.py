"""Gradient-boosted trees with logistic loss, and probability calibration of their margins.

The trees are plain arrays, so a span can be scored in the task that finds it. MLlib's trees would
require one row per span, plus a shuffle to join the spans back to their documents.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from plotscout.llm.arrays import sigmoid

_NUM_BINS = 32
_LEAF_L2_PENALTY = 1.0


class BoostedTrees(NamedTuple):
    """Complete binary trees, one per row, with the children of node i at 2 i and 2 i + 1."""

    columns: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, features: np.ndarray) -> np.ndarray:
        rows = np.arange(len(features))
        total = np.zeros(len(features))
        for columns, thresholds, leaves in zip(*self):
            node = np.ones(len(features), np.int64)
            for _ in range(len(leaves).bit_length() - 1):
                node = 2 * node + (features[rows, columns[node]] > thresholds[node])
            total += leaves[node - len(leaves)]
        return total


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Grow each tree level by level, using Newton steps on histograms of the binned features."""
    edges = np.quantile(
        features, np.linspace(0, 1, _NUM_BINS), axis=0, method="lower"
    ).T
    for column, values in enumerate(map(np.unique, features.T)):
        if len(values) <= _NUM_BINS:
            edges[column] = np.pad(values, (0, _NUM_BINS - len(values)), "edge")
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, features.T)])
    rows = np.arange(len(features))
    shape = (trees, 1 << depth)
    model = BoostedTrees(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))

    margins = np.zeros(len(features))
    for columns, thresholds, leaves in zip(*model):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        node_ids = np.zeros(
            len(features), np.int64
        )  # each row's node index within its level
        for width in 1 << np.arange(depth):
            column, split_bin = _find_best_splits(
                bins, node_ids, width, residuals, hessians
            )
            columns[width : 2 * width], thresholds[width : 2 * width] = (
                column,
                edges[column, split_bin],
            )
            node_ids = 2 * node_ids + (
                bins[column[node_ids], rows] > split_bin[node_ids]
            )
        residual_sums, hessian_sums = (
            np.bincount(node_ids, weights, len(leaves))
            for weights in (residuals, hessians)
        )
        leaves[:] = learning_rate * residual_sums / (hessian_sums + _LEAF_L2_PENALTY)
        margins += leaves[node_ids]
    return model


def _find_best_splits(
    bins: np.ndarray,
    node_ids: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain split as a feature column and the left child's last bin."""
    histogram_indices = bins + node_ids * _NUM_BINS
    residual_sums, hessian_sums = (
        np.array(
            [
                np.bincount(indices, weights, num_nodes * _NUM_BINS)
                for indices in histogram_indices
            ]
        )
        .reshape(len(bins), num_nodes, _NUM_BINS)
        .cumsum(axis=2)
        for weights in (residuals, hessians)
    )
    gains = residual_sums**2 / (hessian_sums + _LEAF_L2_PENALTY)
    gains += (residual_sums[..., -1:] - residual_sums) ** 2 / (
        hessian_sums[..., -1:] - hessian_sums + _LEAF_L2_PENALTY
    )
    return np.divmod(
        gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(axis=1), _NUM_BINS
    )


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to probabilities (Platt, 1999)."""
    positives = labels.sum()
    targets = np.where(
        labels, (positives + 1) / (positives + 2), 1 / (len(labels) - positives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coefficients)
        hessian = design.T * (probs * (1 - probs)) @ design + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, design.T @ (targets - probs))
    return coefficients


def find_threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 at which held-out spans reach `precision`."""
    for threshold in np.linspace(0.5, 1, 101):
        accepted = labels[probs >= threshold]
        if accepted.sum() >= precision * len(accepted):
            return float(threshold)
    return np.inf
