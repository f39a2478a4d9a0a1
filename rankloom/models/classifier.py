"""Rank-based feature selection and classification, robust to heavy tails and outliers.

The classifier is a logistic regression on the features' percentile ranks. It is fitted by Newton's
method, where each iteration is one pass over the data that produces a few small matrices. Multiple
variants of the data, such as noisy releases, are fitted in the same passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rankloom.functions.values import finite_or_null
from rankloom.models import ConvergenceError
from rankloom.operators.approximate import quantile_estimates
from rankloom.operators.ranks import average_ranks
from rankloom.plans.blocks import Blocks, map_batches, sum_batches
from rankloom.plans.workspace import materialize

_PERCENTILES = [(index + 0.5) / 100 for index in range(100)]
_PERCENTILE_ERROR = 0.005

# Weak L2 regularisation keeps the weights finite when the classes are perfectly separable.
_PENALTY = 0.1
_SETTLED_STEP = 0.05
_MAX_STEPS = 100


class Variants(NamedTuple):
    """A SQL expression for each row's zero-based variant index, and the total number of variants."""

    number: str = "0"
    total: int = 1


@dataclass(frozen=True)
class RankClassifier:
    """A fitted model with feature ``percentiles`` and ``weights`` (intercept first) for each variant."""

    features: Sequence[str]
    variants: Variants
    percentiles: np.ndarray
    weights: np.ndarray

    def score(
        self, df: DataFrame, keep: Sequence[str], out: str = "score"
    ) -> DataFrame:
        """Return the ``keep`` columns and a non-null P(label = 1). Missing features are imputed with the median."""

        def predict_batch(batch: Blocks):
            scores = np.empty(batch.table.num_rows)
            for variant, indices, design in _iter_design_matrices(batch, percentiles):
                scores[indices] = _logistic(weights[variant] @ design)
            return np.arange(len(scores)), {out: scores}

        percentiles = self.percentiles
        weights = self.weights
        return map_batches(
            _select_inputs(df, self.features, self.variants, keep),
            predict_batch,
            f"`{out}` double",
            keep,
        )


def feature_strengths(
    df: DataFrame, label: str, candidates: Sequence[str]
) -> dict[str, float]:
    """Return each candidate feature's absolute tie-corrected Spearman correlation with a 0/1 label.

    Each correlation uses the rows where the feature is finite, and is 0 if undefined. Results are sorted by
    descending strength, then by name. The label is not ranked, as its ranks are a linear function of its values.
    """
    finite = df.select(
        col(label).alias("_label"),
        *[finite_or_null(name).alias(name) for name in candidates],
    )
    values = finite.unpivot(["_label"], list(candidates), "_feature", "_value").dropna()
    counts = materialize(
        values.groupBy("_feature", "_value", "_label").agg(expr("count(*) AS rows"))
    )
    ranked = average_ranks(
        counts, {"_value": "_rank"}, ["_feature"], weight="rows", centred=True
    )
    label_sum_squares = (
        "double(sum(rows * _label)) * sum(rows * (1 - _label)) / sum(rows)"
    )
    rho = f"try_divide(sum(rows * _label * _rank), sqrt(sum(rows * _rank * _rank) * {label_sum_squares}))"
    correlations = dict(ranked.groupBy("_feature").agg(expr(f"abs({rho})")).collect())
    strengths = {name: correlations.get(name) or 0.0 for name in sorted(candidates)}
    return dict(sorted(strengths.items(), key=lambda item: -item[1]))


def fit_rank_classifier(
    df: DataFrame, label: str, features: Sequence[str], variants: Variants = Variants()
) -> RankClassifier:
    """Fit to a 0/1 label, or raise ``ConvergenceError``. With no training rows, the model always predicts 0.5."""
    inputs = _select_inputs(df, features, variants, [label])
    estimates = [
        quantile_estimates(f"_feature{i}", _PERCENTILES, _PERCENTILE_ERROR)
        for i in range(len(features))
    ]
    cuts_by_variant = {
        variant: cuts
        for variant, *cuts in inputs.groupBy("_variant").agg(*estimates).collect()
    }
    percentiles = np.zeros((variants.total, len(features), len(_PERCENTILES)))
    for variant, cuts in cuts_by_variant.items():
        percentiles[variant] = [
            feature_cuts or [0.0] * len(_PERCENTILES) for feature_cuts in cuts
        ]
    n_params = len(features) + 1
    model = RankClassifier(
        features, variants, percentiles, np.zeros((len(percentiles), n_params))
    )
    if not cuts_by_variant:
        return model
    for _ in range(_MAX_STEPS):
        derivatives = _gradient_and_hessian(inputs, label, percentiles, model.weights)
        gradient = derivatives[:, :, :1]
        hessian = derivatives[:, :, 1:]
        step = np.linalg.solve(
            hessian + _PENALTY * np.eye(n_params),
            gradient - _PENALTY * model.weights[:, :, None],
        )
        model = replace(model, weights=model.weights + step[:, :, 0])
        if np.abs(step).max() < _SETTLED_STEP:
            return model
    raise ConvergenceError(
        f"the classifier's weights have not settled after {_MAX_STEPS} steps"
    )


def _select_inputs(
    df: DataFrame, features: Sequence[str], variants: Variants, keep: Sequence[str]
) -> DataFrame:
    feature_cols = [
        finite_or_null(name).alias(f"_feature{index}")
        for index, name in enumerate(features)
    ]
    return df.select(*keep, *feature_cols, expr(variants.number).alias("_variant"))


def _gradient_and_hessian(
    rows: DataFrame, label: str, percentiles: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return one matrix per variant: the log-likelihood gradient in column 0, then the negative Hessian."""
    shape = (*weights.shape, weights.shape[1] + 1)

    def aggregate_batch(batch: Blocks) -> np.ndarray:
        totals = np.zeros(shape)
        for variant, indices, design in _iter_design_matrices(batch, percentiles):
            probs = _logistic(weights[variant] @ design)
            totals[variant] = (
                design
                @ np.vstack(
                    [batch[label][indices] - probs, design * probs * (1 - probs)]
                ).T
            )
        return totals

    return sum_batches(rows, aggregate_batch, shape)


def _iter_design_matrices(
    batch: Blocks, percentiles: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each variant in a batch with its row indices and design matrix (intercept, percentile ranks - 0.5)."""
    variants = batch["_variant"]
    for variant in np.unique(variants):
        indices = np.flatnonzero(variants == variant)
        design = np.ones((len(percentiles[0]) + 1, len(indices)))
        for i, cuts in enumerate(percentiles[variant]):
            values = batch[f"_feature{i}"][indices]
            doubled_ranks = np.searchsorted(cuts, values, "left") + np.searchsorted(
                cuts, values, "right"
            )
            design[i + 1] = np.where(
                np.isnan(values), 0, doubled_ranks / (2 * len(cuts)) - 0.5
            )
        yield variant, indices, design


def _logistic(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
