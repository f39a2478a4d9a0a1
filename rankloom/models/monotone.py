"""Isotonic regression per group: the non-decreasing or non-increasing least-squares fit.

The pool adjacent violators algorithm (PAVA) fits a block of points in one pass. A large group is first
fitted per slab (range of x). The resulting pools may still violate monotonicity across slabs, and may
be as numerous as the points, so they are partitioned again into bands by level (fitted value):

* For any level, the point where the final curve crosses it can be found after aggregating each slab's
  pools below and above that level. Fitting the grid of slabs and bands therefore identifies the band
  that contains each pool's final level.
* No final pool spans two bands, so each band is then fitted independently. Pools that started in the
  band are included individually, and those from other bands are merged into one item per slab.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from rankloom.functions.values import as_double, is_finite
from rankloom.operators.spearman import compute_centred_ranks
from rankloom.plans.blocks import Blocks, map_blocks, find_run_starts
from rankloom.plans.joins import join_lookup, join_null_safe
from rankloom.plans.slabs import SLAB, SlabLayout, plan_slab_layouts, is_tied
from rankloom.plans.workspace import materialize, materialize_if_nondeterministic

_MAX_REMAINING_FRACTION = 0.9


def monotone_fit(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), out: str = "fitted"
) -> DataFrame:
    """Return the rows with finite ``x`` and ``y``, adding the group's ``direction`` and the fitted value.

    The direction is ``falling`` if the rank correlation of the two columns is negative, and ``rising``
    otherwise. Rows with equal ``x`` get equal fitted values.
    """
    rows = materialize_if_nondeterministic(df.filter(is_finite(x, y))).withColumns(
        {"_x": as_double(df, x), "_y": as_double(df, y)}
    )
    [layout] = plan_slab_layouts(rows, [["_x"]], by, per_task=8)
    whole_groups, split_groups = layout.separate(rows)
    fitted = map_blocks(
        whole_groups,
        by,
        _fit_whole_groups,
        "_sign double, _level double",
        df.columns,
        layout.tasks,
    )
    if layout.groups:
        fitted = fitted.unionByName(
            _fit_split_groups(split_groups, layout).select(fitted.columns)
        )
    direction = expr("if(_sign < 0, 'falling', 'rising') AS direction")
    return fitted.select(*df.columns, direction, expr("_sign * _level + 0").alias(out))


def _fit_split_groups(rows: DataFrame, layout: SlabLayout) -> DataFrame:
    """Add ``_sign`` and ``_level``, the non-decreasing fit to ``_sign * _y``."""
    by = list(layout.by)
    # Doubled centred ranks are integers, so their products sum exactly and a zero covariance has no rounding error.
    covariance = "sum(cast(bigint(2 * _r0) AS decimal(14, 0)) * cast(bigint(2 * _r1) AS decimal(14, 0)))"
    signs = (
        compute_centred_ranks(rows, ["_x", "_y"], by)
        .groupBy(*by)
        .agg(expr(f"if({covariance} < 0, -1D, 1D) AS _sign"))
    )
    signed = join_lookup(rows, materialize(signs), by).withColumns(
        {"_total": expr("_sign * _y"), "_rows": lit(1)}
    )
    bucketed = layout.assign(signed)
    # A pool is identified by its level within its slab. A tied slab has a single x, and therefore a single pool.
    untied = _with_isotonic_fit(
        bucketed.filter(~is_tied()), [*by, SLAB], layout.tasks
    ).withColumnRenamed("_level", "_pool")
    slab_fits = materialize(
        untied.unionByName(bucketed.filter(is_tied()).withColumn("_pool", lit(0.0)))
    )
    pool_keys = [*by, SLAB, "_pool"]
    levels = _fit_across_slabs(
        _merge_points(slab_fits, pool_keys), by, slab_count=max(map(len, layout.groups))
    )
    return join_lookup(
        slab_fits, materialize(levels.select(*pool_keys, "_level")), pool_keys
    )


def _fit_across_slabs(
    pools: DataFrame, by: Sequence[str], slab_count: int
) -> DataFrame:
    """Add the final ``_level`` to weighted points whose means are already increasing within each slab.

    The grid of slabs and bands is fitted recursively. Each band holds several pools per slab, so the
    grid has fewer rows than the input and the recursion terminates.
    """
    pools = materialize(pools.withColumn("_mean", expr("_total / _rows")))
    [bands] = plan_slab_layouts(
        pools, [["_mean"]], by, per_task=4, min_rows=8 * slab_count
    )
    if not bands.groups:
        return _with_isotonic_fit(pools, by)
    banded = bands.assign(pools, "_band")
    cell_keys = [*by, SLAB, "_band"]
    grid = _fit_across_slabs(
        _merge_points(banded, cell_keys).withColumnRenamed("_band", "_pool"),
        by,
        slab_count,
    )
    final_bands = bands.assign(
        grid.select(*by, SLAB, expr("_pool AS _band"), expr("_level AS _mean")),
        "_final",
    )
    item_sql = "CASE WHEN _band < _final THEN double('-inf') WHEN _band > _final THEN double('inf') ELSE _mean END"
    assigned = join_lookup(
        banded, materialize(final_bands.drop("_mean")), cell_keys
    ).withColumn("_item", expr(item_sql))
    keys = [*by, "_final", SLAB, "_item"]
    levels = _with_isotonic_fit(_merge_points(assigned, keys), [*by, "_final"]).select(
        *keys, "_level"
    )
    return join_null_safe(assigned, materialize(levels), keys)


def _merge_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent weighted points into one row per key."""
    sums = [F.sum(name).alias(name) for name in ("_total", "_rows")]
    return points.groupBy(*keys).agg(F.min("_x").alias("_x"), *sums)


def _with_isotonic_fit(
    points: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Add ``_level``, the non-decreasing fit to each block of weighted points."""
    return map_blocks(
        points, keys, _fit_isotonic_blocks, "_level double", points.columns, num_tasks
    )


def _fit_whole_groups(groups: Blocks):
    products = _doubled_centred_ranks(groups, "_x") * _doubled_centred_ranks(
        groups, "_y"
    )
    covariances = groups.sum(
        products if len(products) < 2**20 else products.astype(object)
    )
    signs = np.where(covariances < 0, -1.0, 1.0)[groups.ids]
    levels = _pool_violators(groups, signs * groups["_y"], np.ones(len(signs)))
    return np.arange(len(signs)), {"_sign": signs, "_level": levels}


def _fit_isotonic_blocks(blocks: Blocks):
    return np.arange(blocks.table.num_rows), {
        "_level": _pool_violators(blocks, blocks["_total"], blocks["_rows"])
    }


def _doubled_centred_ranks(groups: Blocks, col_name: str) -> np.ndarray:
    """Return 2 * (each row's average rank in its group - the group's mean rank), which is always an integer."""
    dense_ranks = groups.ranks(col_name)
    tie_counts = np.bincount(dense_ranks)
    return (2 * np.cumsum(tie_counts) - tie_counts)[dense_ranks] - (
        2 * groups.starts + groups.sizes
    )[groups.ids]


def _pool_violators(
    blocks: Blocks, totals: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the non-decreasing least-squares fit, where each row represents ``weights`` observations at ``_x``."""
    x = blocks.ranks("_x")
    order = np.argsort(x)
    starts = np.arange(len(x))
    totals = totals[order]
    weights = weights[order]
    offsets = find_run_starts(x[order])
    # Vectorised pooling of all adjacent violators resolves noisy data in a few passes. Once a pass merges too
    # few pools (e.g. an outlier absorbing one point per pass), finish with a single sequential sweep.
    while True:
        starts = starts[offsets]
        totals = np.add.reduceat(totals, offsets)
        weights = np.add.reduceat(weights, offsets)
        means, ids = totals / weights, blocks.ids[starts]
        offsets = np.flatnonzero(
            np.concatenate([[True], (means[1:] > means[:-1]) | (ids[1:] != ids[:-1])])
        )
        if len(offsets) > _MAX_REMAINING_FRACTION * len(starts):
            break
    if len(offsets) < len(starts):
        starts, means = _sweep(starts, ids, totals, weights)
    levels = np.empty(len(order))
    levels[order] = np.repeat(means, np.diff(starts, append=len(order)))
    return levels


def _sweep(*points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run sequential PAVA over ``start, block, total, weight`` arrays and return each pool's start and mean."""
    pools = []
    for start, block, total, weight in zip(*(column.tolist() for column in points)):
        while (
            pools
            and pools[-1][1] == block
            and pools[-1][2] / pools[-1][3] >= total / weight
        ):
            start, _, prev_total, prev_weight = pools.pop()
            total = total + prev_total
            weight = weight + prev_weight
        pools.append((start, block, total, weight))
    starts, _, totals, weights = map(np.array, zip(*pools))
    return starts, totals / weights
