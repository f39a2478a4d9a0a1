"""Spatial (geometric) median per group: the point that minimises the total distance to the group's points.

Uses Weiszfeld's algorithm with momentum and the Vardi and Zhang (2000) correction for a centre that coincides
with a data point. Each iteration needs only a few sums, which also give a lower bound on the minimum total
distance, so the solver stops once the result is provably within tolerance rather than after a fixed number of steps.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, expr

from rankloom.functions.values import as_double, is_finite
from rankloom.models import ConvergenceError
from rankloom.plans.blocks import Blocks, map_blocks, sum_batches
from rankloom.plans.buckets import lookup_by_index
from rankloom.plans.salting import LargeGroups
from rankloom.plans.workspace import materialize

_SUMS = ("distance", "pull_x", "pull_y", "inverse", "near", "near_distance")
_RESULT = ("center_x", "center_y", "total_distance")
_MAX_STEPS = 5000
_SLACK_PER_POINT = 1e-9

#: Takes group indices, their centres (relative to their origins) and their radii, and returns their ``_SUMS``.
Sums = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def spatial_median(
    df: DataFrame,
    x: str,
    y: str,
    key: Sequence[str],
    by: Sequence[str] = (),
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute each group's spatial median over the rows with finite ``x`` and ``y``.

    Returns the ``by`` columns and ``n, center_x, center_y, total_distance``. The total distance exceeds the
    minimum by at most the relative ``tolerance`` plus 1e-9 per point. Raises an error if this bound cannot be
    verified for a group.

    Large groups are salted into random blocks using the unique row ``key``. The mean of the block medians is
    close enough to the group's median that only a few iterations over the full group are needed.
    """
    points = df.filter(is_finite(x, y)).select(
        *by, *key, as_double(df, x).alias("_x"), as_double(df, y).alias("_y")
    )
    large_groups = LargeGroups(points, by)
    salted = large_groups.deal(points, key).drop(*key)
    schema = ", ".join(["n bigint", *(f"{name} double" for name in _RESULT)])
    kernel = partial(_fit_block_centres, tolerance=tolerance)
    blocks = map_blocks(
        salted,
        [*by, "_share"],
        kernel,
        schema,
        keep=[*by, "_large"],
        tasks=large_groups.tasks,
    )
    if not large_groups.sizes:
        return blocks.drop("_large")

    means = [avg(name).alias(name) for name in _RESULT]
    groups = materialize(blocks.groupBy(*by, "_large").agg(expr("sum(n) AS n"), *means))
    initial_centres = sorted(
        groups.filter("_large IS NOT NULL")
        .select("_large", "center_x", "center_y")
        .collect()
    )
    origins = np.array([complex(x, y) for _, x, y in initial_centres])
    compute_sums = partial(
        _distributed_sums,
        materialize(salted.filter("_large IS NOT NULL").select("_large", "_x", "_y")),
        origins,
    )
    solution = _optimise_centres(
        compute_sums, origins, np.array(large_groups.sizes), tolerance
    )
    refined = {
        name: lookup_by_index(values.tolist(), "_large", "double")
        for name, values in solution.items()
    }
    return groups.withColumns(
        {name: coalesce(value, name) for name, value in refined.items()}
    ).drop("_large")


def _fit_block_centres(blocks: Blocks, tolerance: float):
    points = blocks["_x"] + 1j * blocks["_y"]
    # Average the offsets from each block's first point so the mean is exact when all points are equal.
    first_points = points[blocks.starts]
    means = first_points + blocks.sum(points - first_points[blocks.ids]) / blocks.sizes
    offsets = points - means[blocks.ids]

    def compute_sums(
        active: np.ndarray, centres: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        sizes = blocks.sizes[active]
        group = np.repeat(np.arange(len(active)), sizes)
        row_indices = (
            np.arange(len(group))
            + (blocks.starts[active] - np.cumsum(sizes) + sizes)[group]
        )
        return _sums(offsets[row_indices], group, centres, radii)

    return blocks.starts, {
        "n": blocks.sizes,
        **_optimise_centres(compute_sums, means, blocks.sizes, tolerance),
    }


def _distributed_sums(
    points: DataFrame,
    origins: np.ndarray,
    active: np.ndarray,
    centres: np.ndarray,
    radii: np.ndarray,
) -> np.ndarray:
    def compute_batch_sums(batch: Blocks) -> np.ndarray:
        is_active = np.isin(batch["_large"], active)
        group = np.searchsorted(active, batch["_large"][is_active])
        return _sums(
            (batch["_x"] + 1j * batch["_y"] - origins[batch["_large"]])[is_active],
            group,
            centres,
            radii,
        )

    return sum_batches(points, compute_batch_sums, (len(_SUMS), len(active)))


def _sums(
    points: np.ndarray, group: np.ndarray, centres: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Compute the ``_SUMS`` per group. Points within a group's radius are treated as coinciding with its centre."""
    offsets = points - centres[group]
    distances = np.abs(offsets)
    is_near = distances <= radii[group]
    weights = np.divide(1, distances, out=np.zeros_like(distances), where=~is_near)
    terms = (
        distances,
        offsets.real * weights,
        offsets.imag * weights,
        weights,
        is_near,
        distances * is_near,
    )
    return np.array(
        [np.bincount(group, term, len(centres)) for term in terms], dtype=float
    )


def _optimise_centres(
    compute_sums: Sums, origins: np.ndarray, sizes: np.ndarray, tolerance: float
) -> dict[str, np.ndarray]:
    """Run Weiszfeld iterations from the origins until every centre is provably within tolerance.

    Centres are stored as complex offsets from their origins, which allows steps much smaller than the
    floating-point spacing at the original coordinates.
    """
    centres, prev_targets, best_centres = np.zeros((3, len(origins)), dtype=complex)
    best_distance = np.full(len(origins), np.inf)
    lower_bound = np.zeros(len(origins))
    radii = np.zeros(len(origins))
    momentum_steps = np.zeros(len(origins))
    active = np.arange(len(origins))
    for _ in range(_MAX_STEPS):
        distance, descent_x, descent_y, weight_sum, near_count, near_distance = (
            compute_sums(active, centres[active], radii[active])
        )
        descent = descent_x + 1j * descent_y
        # Vardi-Zhang correction: each point at the centre reduces the gradient's magnitude by up to one.
        descent *= np.maximum(0, 1 - near_count / np.maximum(np.abs(descent), 1))
        imbalance = np.abs(descent) / sizes[active]
        best_centres[active] = np.where(
            distance < best_distance[active], centres[active], best_centres[active]
        )
        best_distance[active] = np.minimum(best_distance[active], distance)
        lower_bound[active] = np.maximum(
            lower_bound[active],
            (distance * (1 - imbalance) - 2 * near_distance) / (1 + imbalance),
        )
        radii[active] = tolerance / 5 * best_distance[active] / sizes[active]

        target = centres[active] + np.divide(
            descent, weight_sum, out=np.zeros_like(descent), where=weight_sum > 0
        )
        velocity = target - prev_targets[active]
        momentum_steps[active] = np.where(
            (descent * velocity.conj()).real > 0, momentum_steps[active] + 1, 1
        )
        prev_targets[active], centres[active] = target, target + velocity * (
            momentum_steps[active] - 1
        ) / (momentum_steps[active] + 2)
        allowed_gap = tolerance * lower_bound[active] + _SLACK_PER_POINT * sizes[active]
        active = active[
            best_distance[active] > lower_bound[active] + 0.99 * allowed_gap
        ]
        if not len(active):
            return dict(
                zip(
                    _RESULT,
                    (
                        origins.real + best_centres.real,
                        origins.imag + best_centres.imag,
                        best_distance,
                    ),
                )
            )
    raise ConvergenceError(
        f"{len(active)} spatial medians are not proven within {tolerance} after {_MAX_STEPS} steps"
    )
