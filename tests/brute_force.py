"""Brute-force Python reference implementations of each statistic, suitable only for small inputs."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from hashlib import md5

import numpy as np


def group_by_key(rows: Iterable[Sequence]) -> dict[object, np.ndarray]:
    """Group ``key, a, b, ...`` rows into one matrix per key, with one matrix row per value column."""
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    return {key: np.array(values).T for key, values in groups.items()}


def median(values: Iterable[float | None]) -> float | None:
    sorted_values = sorted(
        value for value in values if value is not None and value == value
    )
    midpoint = (
        (
            sorted_values[(len(sorted_values) - 1) // 2]
            + sorted_values[len(sorted_values) // 2]
        )
        / 2
        if sorted_values
        else math.nan
    )
    return None if math.isnan(midpoint) else float(midpoint)


def ranks(values: Sequence[float]) -> np.ndarray:
    sorted_values = np.sort(values)
    return (
        np.searchsorted(sorted_values, values, "left")
        + np.searchsorted(sorted_values, values, "right")
        + 1
    ) / 2


def classic_rho(x: Sequence[float], y: Sequence[float]) -> float | None:
    n = len(x)
    return (
        float(1 - 6 * ((ranks(x) - ranks(y)) ** 2).sum() / (n * (n * n - 1)))
        if n > 1
        else None
    )


def rho(x: Sequence[float], y: Sequence[float]) -> float | None:
    return (
        float(np.corrcoef(ranks(x), ranks(y))[0, 1])
        if len(set(x)) > 1 and len(set(y)) > 1
        else None
    )


def pair_counts(x: Sequence[float], y: Sequence[float]) -> tuple[int, ...]:
    """Count pairs that are concordant, discordant, tied in x only, tied in y only and tied in both."""
    x, y = np.asarray(x), np.asarray(y)
    counts = np.zeros(5, dtype=int)
    for i in range(len(x)):
        dx, dy = (
            (column[:i] < column[i]).astype(int) - (column[:i] > column[i])
            for column in (x, y)
        )
        masks = (
            dx * dy > 0,
            dx * dy < 0,
            (dx == 0) & (dy != 0),
            (dx != 0) & (dy == 0),
            (dx == 0) & (dy == 0),
        )
        counts += [np.count_nonzero(mask) for mask in masks]
    return tuple(counts.tolist())


def tau_a(x: Sequence[float], y: Sequence[float]) -> float | None:
    counts = pair_counts(x, y)
    return (counts[0] - counts[1]) / sum(counts) if sum(counts) else None


def keyed_noise(value: float, key: object, p: float, m: float, seed: int = 42) -> float:
    digests = [
        md5(f"{seed}|{label}|{key}".encode()).hexdigest()
        for label in ("gate", "sign", "size")
    ]
    gate_draw, sign_draw, size_draw = (
        int(digest[:13], 16) / 2**52 for digest in digests
    )
    return (
        value + size_draw * m * (1 if sign_draw < 0.5 else -1)
        if gate_draw < p
        else value
    )


def fit_isotonic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit an isotonic regression using the max-min formula over the means of intervals containing each point."""
    _, inverse, counts = np.unique(x, return_inverse=True, return_counts=True)
    prefix_sums, prefix_counts = (
        np.concatenate([[0], np.cumsum(column)])
        for column in (np.bincount(inverse, y), counts)
    )
    fitted = np.full(len(counts), -np.inf)
    for start in range(len(counts)):
        means = (prefix_sums[start + 1 :] - prefix_sums[start]) / (
            prefix_counts[start + 1 :] - prefix_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return fitted[inverse]


def min_total_distance(x: np.ndarray, y: np.ndarray) -> float:
    """Return the minimum sum of Euclidean distances to the points, using nested ternary searches over x and y."""

    def ternary_search(objective, low: float, high: float) -> float:
        for _ in range(40):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    return ternary_search(
        lambda a: ternary_search(
            lambda b: np.hypot(x - a, y - b).sum(), y.min(), y.max()
        ),
        x.min(),
        x.max(),
    )


def min_mean_absolute_error(design_matrix: np.ndarray, target: np.ndarray) -> float:
    """Return the minimum mean absolute error of a linear model, using iteratively reweighted least squares."""
    sqrt_weights = np.ones(len(target))
    best_mae = math.inf
    for _ in range(1000):
        errors = np.abs(
            target
            - design_matrix
            @ np.linalg.lstsq(
                design_matrix * sqrt_weights[:, None], target * sqrt_weights
            )[0]
        )
        sqrt_weights = np.maximum(errors, 1e-7) ** -0.5
        best_mae = min(best_mae, errors.mean())
    return best_mae


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )


def assert_quantile(
    values: np.ndarray, estimate: float, probability: float, error: float
) -> None:
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + error) * len(values)
    assert (values > estimate).sum() <= (1 - probability + error) * len(values)


def assert_noise_statistics(pairs: Iterable[tuple], p: float, m: float) -> None:
    """Assert that noise in ``original, noisy`` pairs is bounded, with rate, mean and variance within five sigma."""
    deltas = []
    for original, noisy in pairs:
        if original is None or math.isinf(original):
            assert noisy == original
        elif abs(original) < 1e9:
            deltas.append((noisy - original) / m)
    deltas, margin = np.array(deltas), 5 / math.sqrt(len(deltas))
    assert np.abs(deltas).max() <= 1 + 1e-6
    assert abs(np.mean(deltas != 0) - p) <= margin * math.sqrt(p * (1 - p))
    assert abs(deltas.mean()) <= margin * math.sqrt(p / 3)
    assert abs(np.mean(deltas**2) - p / 3) <= margin * math.sqrt(p / 5 - p * p / 9)
