"""Median regression: a linear model that minimises the mean absolute error (MAE).

The absolute error is smoothed to ``sqrt(error**2 + delta**2)``, where delta is a small fraction of the MAE,
and minimised by Newton's method. Each pass over the data produces only a few small matrices and evaluates
several step sizes at once, so a fit takes about ten passes and never shuffles the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

from rankloom.functions.values import as_double, is_finite
from rankloom.models import ConvergenceError
from rankloom.plans.blocks import Blocks, sum_batches
from rankloom.plans.workspace import materialize

# Smoothing by delta increases the MAE at the optimum by at most 0.31 * delta.
_SMOOTHING = 0.004
_SMOOTHING_DECAY = 4
_NEGLIGIBLE_GAIN = 1e-6
_NEGLIGIBLE_ERROR = 1e-12
_STEP_LENGTHS = (1, 1 / 2, 1 / 4, 1 / 16, 1 / 64, 1 / 512)
_MAX_PASSES = 200


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    def predict(self) -> Column:
        """Return a column expression for the model's prediction."""
        return sum(
            (col(name) * weight for name, weight in self.coefficients.items()),
            lit(self.intercept),
        )


class _FitStats(NamedTuple):
    """Error, loss and derivatives for one candidate weight vector, averaged over all rows."""

    weights: np.ndarray
    error: float
    loss: float
    descent: np.ndarray
    curvature: np.ndarray
    bounding_curvature: np.ndarray


def fit_median_regression(
    df: DataFrame, target: str, features: Sequence[str]
) -> LinearModel | None:
    """Fit on rows with finite target and features, or return None if there are none. May raise ``ConvergenceError``."""
    names = [target, *features]
    rows = materialize(
        df.filter(is_finite(*names)).select(
            *[as_double(df, name).alias(name) for name in names]
        )
    )
    quantiles = [percentile_approx(name, [0.0, 0.5, 1.0], 100) for name in names]
    [quantiles] = rows.agg(*quantiles).collect()
    if not all(quantiles):
        return None
    # Standardise by median and range: mean and standard deviation can be dominated by an outlier or overflow.
    mins, centres, maxs = np.array(quantiles).T
    scales = np.where(maxs > mins, maxs / 2 - mins / 2, 1.0)

    # The initial delta is much larger than any residual, so the first step gives the least-squares fit.
    candidates = [np.zeros(len(names))]
    smoothing = 1e6
    for _ in range(_MAX_PASSES):
        fit = min(
            _evaluate_candidates(rows, centres, scales, candidates, smoothing),
            key=lambda candidate: candidate.loss,
        )
        newton_step = _solve_step(fit.curvature, fit.descent)
        converged = (
            smoothing <= 1.5 * _SMOOTHING * fit.error
            and newton_step @ fit.descent <= _NEGLIGIBLE_GAIN * fit.error
        )
        if converged or fit.error <= _NEGLIGIBLE_ERROR:
            break
        # The iteratively reweighted least squares (IRLS) step is small, but unlike Newton's it never overshoots.
        irls_step = _solve_step(fit.bounding_curvature, fit.descent)
        candidates = [
            fit.weights + step
            for step in (irls_step, *(newton_step * length for length in _STEP_LENGTHS))
        ]
        smoothing = max(
            min(smoothing, fit.error) / _SMOOTHING_DECAY, _SMOOTHING * fit.error
        )
    else:
        raise ConvergenceError(
            f"median regression has not settled after {_MAX_PASSES} passes"
        )

    coefficients = fit.weights[1:] * scales[0] / scales[1:]
    intercept = centres[0] + fit.weights[0] * scales[0] - coefficients @ centres[1:]
    return LinearModel(float(intercept), dict(zip(features, coefficients.tolist())))


def _solve_step(hessian: np.ndarray, neg_gradient: np.ndarray) -> np.ndarray:
    """Solve for the update step, handling collinear features and widely differing scales."""
    scale = np.sqrt(np.diag(hessian))
    scale[scale == 0] = 1
    return (
        np.linalg.lstsq(hessian / scale / scale[:, None], neg_gradient / scale)[0]
        / scale
    )


def _evaluate_candidates(
    rows: DataFrame,
    centres: np.ndarray,
    scales: np.ndarray,
    candidates: Sequence[np.ndarray],
    smoothing: float,
) -> list[_FitStats]:
    """Standardise the rows and evaluate all candidates in one pass. The first column must be the target."""
    n_params = len(centres)

    def aggregate_batch(batch: Blocks) -> np.ndarray:
        design = (
            np.array([batch[name] for name in batch.table.column_names])
            - centres[:, None]
        ) / scales[:, None]
        target = design[0].copy()
        design[0] = 1
        sums = []
        for weights in candidates:
            error = target - weights @ design
            loss = np.sqrt(error * error + smoothing * smoothing)
            scaled = design / loss
            hessians = [
                (scaled * (smoothing / loss) ** 2) @ design.T,
                scaled @ design.T,
            ]
            sums.append(
                [
                    len(error),
                    np.abs(error).sum(),
                    loss.sum(),
                    *(scaled @ error),
                    *np.ravel(hessians),
                ]
            )
        return np.array(sums)

    totals = sum_batches(
        rows, aggregate_batch, (len(candidates), 3 + n_params + 2 * n_params * n_params)
    )
    return [
        _FitStats(
            weights,
            means[0],
            means[1],
            means[2 : 2 + n_params],
            *means[2 + n_params :].reshape(2, n_params, n_params),
        )
        for weights, means in zip(candidates, totals[:, 1:] / totals[:, :1])
    ]
