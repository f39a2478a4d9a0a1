"""Platt scaling and gradient-boosted trees, fitted on bounded samples and evaluated as SQL expressions."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, exp, expr

_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -margins))


class Calibration(NamedTuple):
    """Logistic calibration that maps a raw score to a probability (Platt 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(cls, scores: np.ndarray, labels: np.ndarray) -> Calibration:
        """Fit using Newton's method with step halving. Label smoothing keeps the slope finite."""
        positives = np.count_nonzero(labels)
        negatives = np.count_nonzero(~labels)
        targets = np.where(
            labels, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        design = np.column_stack([scores, np.ones(len(scores))])
        weights = np.zeros(2)

        def loss(candidate: np.ndarray) -> float:
            return np.sum(
                np.logaddexp(0, design @ candidate) - targets * (design @ candidate)
            )

        while True:
            probs = sigmoid(design @ weights)
            previous_loss = loss(weights)
            hessian = design.T @ (design * (probs * (1 - probs))[:, None])
            step = np.linalg.lstsq(hessian, design.T @ (targets - probs))[0]
            while loss(weights + step) > previous_loss:
                step /= 2
            weights += step
            if previous_loss - loss(weights) < 1e-9:
                return cls(*weights.tolist())

    def probability(self, score: Column) -> Column:
        return 1 / (1 + exp(-(score * self.slope + self.intercept)))


class Split(NamedTuple):
    """An internal node of a regression tree. Leaves are plain floats."""

    feature: int
    threshold: float
    low: Split | float
    high: Split | float


class BoostedTrees(NamedTuple):
    """Gradient-boosted trees that predict a label's log-odds, trained with second-order updates (Friedman 2001)."""

    trees: list[Split | float]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        rate: float,
    ) -> BoostedTrees:
        """Fit to a feature matrix of small non-negative integers, with one row per example."""
        ensemble, margins = [], np.zeros(len(labels))
        for _ in range(trees):
            probs = sigmoid(margins)
            ensemble.append(
                _grow_tree(features, labels - probs, probs * (1 - probs), depth, rate)
            )
            margins += _predict(ensemble[-1], features)
        return cls(ensemble)

    def margins(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict(tree, features) for tree in self.trees), np.zeros(len(features))
        )

    def margin(self, features: Column) -> Column:
        """Return the predicted log-odds for an array column of features."""
        sum_sql = " + ".join(map(_tree_to_sql, self.trees))
        return call_function(
            "transform", array(features), expr(f"features -> {sum_sql}")
        )[0]


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    rate: float,
) -> Split | float:
    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain = residual_sum**2 / (hessian_sum + _L2_PENALTY) + 1e-6
    best_split = None
    for feature, values in enumerate(features.T if depth else []):
        low_residual, low_hessian = (
            np.cumsum(np.bincount(values, weights, 1))
            for weights in (residuals, hessians)
        )
        high_residual = residual_sum - low_residual
        high_hessian = hessian_sum - low_hessian
        gains = low_residual**2 / (low_hessian + _L2_PENALTY) + high_residual**2 / (
            high_hessian + _L2_PENALTY
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(rate * residual_sum / (hessian_sum + _L2_PENALTY))
    is_low = features[:, best_split[0]] <= best_split[1]
    children = (
        _grow_tree(features[mask], residuals[mask], hessians[mask], depth - 1, rate)
        for mask in (is_low, ~is_low)
    )
    return Split(*best_split, *children)


def _predict(tree: Split | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, Split):
        return tree
    is_low = features[:, tree.feature] <= tree.threshold
    return np.where(is_low, _predict(tree.low, features), _predict(tree.high, features))


def _tree_to_sql(tree: Split | float) -> str:
    if not isinstance(tree, Split):
        return f"{tree!r}D"
    return f"if(features[{tree.feature}] <= {tree.threshold}, {_tree_to_sql(tree.low)}, {_tree_to_sql(tree.high)})"
