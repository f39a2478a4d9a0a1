"""Theil-Sen regression per group: the median of the pairwise slopes.

A candidate slope is estimated from a sample of pairs, then verified with an exact count over all pairs. The count
does not enumerate the pairs: a pair's slope is below ``t`` if and only if it is discordant in ``x`` and ``y - t * x``.
In the rare case that a candidate fails, the count shows which side the median is on, and the search bisects
until a candidate passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rankloom.functions.values import as_double, is_finite
from rankloom.models import ConvergenceError
from rankloom.operators.kendall import concordance_counts, tally_pairs
from rankloom.operators.order import median
from rankloom.plans.blocks import Blocks, map_blocks, create_seeded_rng
from rankloom.plans.buckets import lookup_by_index
from rankloom.plans.salting import LargeGroups
from rankloom.plans.workspace import materialize, materialize_if_nondeterministic

# Slopes that differ by less than this, relative to 1 + |slope|, are treated as equal.
_SLOPE_TOLERANCE = 1e-9

_CANDIDATE_QUANTILES = tuple(step / 32 for step in range(33))


def median_slope(
    df: DataFrame,
    x: str,
    y: str,
    key: Sequence[str],
    by: Sequence[str] = (),
    error: float = 0.01,
) -> DataFrame:
    """Fit a Theil-Sen line per group over the rows with finite ``x`` and ``y``.

    Returns the ``by`` columns and ``n, slope, intercept``. At most a fraction ``0.5 + error`` of a group's
    pairwise slopes lies on either side of ``slope``. The intercept is the exact median of ``y - slope * x``.
    Both are null when all ``x`` values are equal.

    Large groups are salted into random blocks using the unique row ``key``, and the median of the
    block slopes is the initial candidate.
    """
    if not 0.002 <= error < 0.5:
        raise ValueError(f"the error must be from 0.002 to below 0.5, not {error}")
    points = df.filter(is_finite(x, y)).select(
        *by, *key, as_double(df, x).alias("_x"), as_double(df, y).alias("_y")
    )
    points = materialize_if_nondeterministic(points)
    large_groups = LargeGroups(points, by)
    salted = large_groups.deal(points, key).drop(*key)
    schema = "n bigint, slope double, intercept double, _pairs bigint, _centre double"
    blocks = map_blocks(
        salted,
        [*by, "_share"],
        partial(_fit_blocks, error=error),
        schema,
        [*by, "_large"],
        large_groups.tasks,
    )
    if not large_groups.sizes:
        return blocks.select(*by, "n", "slope", "intercept")

    blocks = materialize(blocks)
    large_df = salted.filter("_large IS NOT NULL")
    slope = lookup_by_index(
        _find_verified_slopes(large_df, blocks.filter("_large IS NOT NULL"), error),
        "_large",
        "double",
    )
    offsets = large_df.withColumn("slope", slope).withColumn(
        "_offset", expr("_y - coalesce(slope, 0) * _x")
    )
    fitted = median(offsets, "_offset", [*by, "slope"]).withColumn(
        "intercept", expr("nvl2(slope, median, NULL)")
    )
    return (
        blocks.filter("_large IS NULL")
        .select(*by, "n", "slope", "intercept")
        .unionByName(fitted.drop("median"))
    )


class _SlopeSearch:
    """Binary search that tries the median of the remaining candidates, then bisects the range once none are left."""

    def __init__(self, guesses: np.ndarray):
        self.guesses = guesses
        self.low = -np.inf
        self.high = np.inf
        self.slope = float(_fast_median(guesses))

    def reject(self, too_high: bool) -> None:
        self.low, self.high = (
            (self.low, self.slope) if too_high else (self.slope, self.high)
        )
        self.guesses = self.guesses[
            (self.guesses > self.low) & (self.guesses < self.high)
        ]
        if len(self.guesses):
            self.slope = float(_fast_median(self.guesses))
        elif np.isfinite([self.low, self.high]).all():
            self.slope = self.low / 2 + self.high / 2
        else:
            self.slope += (1 + abs(self.slope)) * (-1 if too_high else 1)
        if not self.low < self.slope < self.high:
            raise ConvergenceError(
                f"no slope between {self.low} and {self.high} divides the pairs evenly enough"
            )


def _find_verified_slopes(
    points: DataFrame, blocks: DataFrame, error: float
) -> list[float | None]:
    """Return each large group's slope, verified by an exact pair count, in group index order."""
    aggregates = expr(
        f"percentile(slope, array{_CANDIDATE_QUANTILES}, _pairs)"
    ), F.median("_centre")
    _, guesses, centres = zip(
        *sorted(blocks.groupBy("_large").agg(*aggregates).collect())
    )
    # x may be constant within every block yet vary across the group. In that case, start the search from 0.
    searches = [
        _SlopeSearch(np.array(group_guesses or [0.0])) for group_guesses in guesses
    ]
    centred = points.withColumn(
        "_offset", col("_x") - lookup_by_index(centres, "_large", "double")
    )
    exploded = centred.withColumn("_side", expr("explode(array(-1, 1))"))
    pair_count_sql = "(concordant + discordant + tied_y)"
    checks = (
        f"{pair_count_sql} > 0",
        f"if(_side < 0, discordant, concordant) > {0.5 + error}D * {pair_count_sql}",
    )
    slopes = [None] * len(searches)
    pending = set(range(len(searches)))
    while pending:
        slope = lookup_by_index(
            [search.slope for search in searches], "_large", "double"
        )
        slope_bound = slope + col("_side") * _SLOPE_TOLERANCE * (1 + F.abs(slope))
        residuals = exploded.filter(col("_large").isin(pending)).withColumn(
            "_y", col("_y") - slope_bound * col("_offset")
        )
        counts = concordance_counts(residuals, "_x", "_y", ["_large", "_side"])
        rejected = {}
        for group_id, side, has_pairs, is_unbalanced in counts.selectExpr(
            "_large", "_side", *checks
        ).collect():
            slopes[group_id] = searches[group_id].slope if has_pairs else None
            if is_unbalanced:
                rejected[group_id] = side < 0
        for group_id, too_high in rejected.items():
            searches[group_id].reject(too_high)
        pending = set(rejected)
    return slopes


def _fit_blocks(blocks: Blocks, error: float):
    order = np.argsort(blocks.ranks("_x") * len(blocks.ids) + blocks.ranks("_y"))
    x, y = blocks["_x"][order], blocks["_y"][order]
    slopes, intercepts, pair_counts = map(
        list, zip(*[_fit_line(x[rows], y[rows], error) for rows in blocks.slices()])
    )
    fits = {"n": blocks.sizes, "slope": slopes, "intercept": intercepts}
    return blocks.starts, fits | {
        "_pairs": pair_counts,
        "_centre": x[blocks.starts + blocks.sizes // 2],
    }


def _fit_line(
    x: np.ndarray, y: np.ndarray, error: float
) -> tuple[float | None, float | None, int]:
    """Return the slope, intercept and number of pairs with distinct ``x``. The points must be sorted by ``x``."""
    pair_ends = np.cumsum(len(x) - np.searchsorted(x, x, "right"))
    num_pairs = int(pair_ends[-1])
    if not num_pairs:
        return None, None, 0
    # Size the sample so the allowed error is three standard errors. Skip verification if it covers all pairs.
    sample_size = round((1.5 / error) ** 2)
    with np.errstate(over="ignore", invalid="ignore"):
        search = _SlopeSearch(_sample_slopes(x, y, pair_ends, sample_size))
        while (
            sample_size < num_pairs
            and max(counts := _count_pairs_below_and_above(x, y, search.slope))
            > (0.5 + error) * num_pairs
        ):
            search.reject(too_high=counts[0] > counts[1])
        return search.slope, _fast_median(y - search.slope * x), num_pairs


def _fast_median(values: np.ndarray) -> float:
    """Return the median with a tenth of NumPy's per-call overhead, which matters for millions of tiny groups."""
    sorted_values = np.sort(values)
    return (sorted_values[(len(values) - 1) // 2] + sorted_values[len(values) // 2]) / 2


def _sample_slopes(
    x: np.ndarray, y: np.ndarray, pair_ends: np.ndarray, sample_size: int
) -> np.ndarray:
    """Return the slopes of a stratified sample of pairs. ``pair_ends`` is the cumulative pair count by point."""
    num_pairs = int(pair_ends[-1])
    pair_indices = np.arange(min(sample_size, num_pairs))
    if sample_size < num_pairs:
        jittered = pair_indices + create_seeded_rng(num_pairs, sample_size).random(
            sample_size
        )
        pair_indices = np.minimum(
            (jittered * (num_pairs / sample_size)).astype(np.int64), num_pairs - 1
        )
    first = np.repeat(
        np.arange(len(x)), np.diff(np.searchsorted(pair_indices, pair_ends), prepend=0)
    )
    second = len(x) - (pair_ends[first] - pair_indices)
    return (y[second] - y[first]) / (x[second] - x[first])


def _count_pairs_below_and_above(
    x: np.ndarray, y: np.ndarray, slope: float
) -> tuple[int, int]:
    """Return the exact counts of pairs with a slope below and above ``slope``."""
    margin = _SLOPE_TOLERANCE * (1 + abs(slope))
    residuals = np.concatenate(
        [y - bound * (x - x[len(x) // 2]) for bound in (slope - margin, slope + margin)]
    )
    _, counts = tally_pairs(
        Blocks(pa.table({"_x": np.tile(x, 2), "_y": residuals}), np.array([0, len(x)]))
    )
    return counts["discordant"][0], counts["concordant"][1]
