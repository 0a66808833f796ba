"""Gradient-boosted trees for binary classification, with inference as a single SQL expression.

Training uses Newton steps on the logistic loss and histogram-based split finding, as in Chen and
Guestrin, "XGBoost: A Scalable Tree Boosting System" (2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters. The L2 penalty ``ridge`` shrinks low-support leaves towards zero."""

    trees: int = 40
    depth: int = 4
    learning_rate: float = 0.3
    bins: int = 64
    ridge: float = 1.0
    min_gain: float = 0.5


@dataclass(frozen=True)
class SplitNode:
    """An internal tree node. Leaves are floats holding their contribution to the log odds."""

    feature: str
    threshold: float
    low: SplitNode | float
    high: SplitNode | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose log odds are the ``bias`` plus one leaf value from each tree."""

    bias: float
    trees: tuple[SplitNode, ...]

    def probability(self) -> Column:
        """Predict the positive-class probability from columns named after the features."""
        log_odds = " + ".join(map(_tree_to_sql, (self.bias, *self.trees)))
        return expr(f"1 / (1 + exp(-({log_odds})))")


def fit_trees(
    feature_names: Sequence[str],
    features: np.ndarray,
    labels: np.ndarray,
    params: BoostingParams,
) -> BoostedTrees:
    """Fit on one row of ``features`` per label, stopping early once no split exceeds ``min_gain``."""
    thresholds = [_bin_thresholds(column, params.bins) for column in features.T]
    binned = [
        np.searchsorted(bin_edges, column)
        for bin_edges, column in zip(thresholds, features.T)
    ]
    bias = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1)))
    log_odds = np.full(len(labels), bias)

    def grow_tree(
        rows: np.ndarray, depth: int, residuals: np.ndarray, hessians: np.ndarray
    ):
        node_residuals = residuals[rows]
        node_hessians = hessians[rows]
        candidates = (
            (
                *_find_best_split(
                    bins[rows], node_residuals, node_hessians, params.ridge
                ),
                feature,
            )
            for feature, bins in enumerate(binned if depth else [])
        )
        gain, split_bin, feature = max(
            candidates, key=lambda candidate: candidate[0], default=(0.0, 0, 0)
        )
        if gain <= params.min_gain:
            leaf_value = (
                params.learning_rate
                * node_residuals.sum()
                / (node_hessians.sum() + params.ridge)
            )
            log_odds[rows] += leaf_value
            return float(leaf_value)
        is_low = binned[feature][rows] <= split_bin
        children = (
            grow_tree(rows[mask], depth - 1, residuals, hessians)
            for mask in (is_low, ~is_low)
        )
        return SplitNode(
            feature_names[feature], float(thresholds[feature][split_bin]), *children
        )

    trees = []
    for _ in range(params.trees):
        probs = 1 / (1 + np.exp(-log_odds))
        tree = grow_tree(
            np.arange(len(labels)), params.depth, labels - probs, probs * (1 - probs)
        )
        if not isinstance(tree, SplitNode):
            break
        trees.append(tree)
    return BoostedTrees(bias, tuple(trees))


def _bin_thresholds(column: np.ndarray, max_bins: int) -> np.ndarray:
    """Return midpoints between adjacent distinct values, or between quantiles if over ``max_bins``."""
    levels = np.unique(column)
    if len(levels) > max_bins:
        levels = np.unique(
            np.quantile(column, np.linspace(0, 1, max_bins), method="nearest")
        )
    return (levels[:-1] + levels[1:]) / 2


def _find_best_split(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, ridge: float
) -> tuple[float, int]:
    """Return the largest loss reduction from splitting after a bin, and that bin's index."""
    cum_residual = np.bincount(bins, residuals).cumsum()
    cum_hessian = np.bincount(bins, hessians).cumsum()
    if len(cum_residual) < 2:
        return 0.0, 0
    low_scores = cum_residual**2 / (cum_hessian + ridge)
    high_scores = (cum_residual[-1] - cum_residual) ** 2 / (
        cum_hessian[-1] - cum_hessian + ridge
    )
    gains = (low_scores + high_scores - low_scores[-1])[:-1]
    return float(gains.max()), int(gains.argmax())


def _tree_to_sql(node: SplitNode | float) -> str:
    if not isinstance(node, SplitNode):
        return f"{node!r}D"
    return f"if({node.feature} <= {node.threshold!r}D, {_tree_to_sql(node.low)}, {_tree_to_sql(node.high)})"
