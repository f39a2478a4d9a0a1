"""Exact concordant, discordant and tied pair counts, and Kendall's tau, without enumerating pairs.

Within a block of rows, the counts come from a merge sort that counts inversions (Knight, 1966). A small
group is a single block. A large group is range-partitioned into slabs by x and by y, and each of its
pairs is counted in exactly one of three places:

* same x slab: in that slab;
* different x slabs, same y slab: in that y slab, using the x slab ID in place of x;
* different x and y slabs: in the grid of row counts per x slab and y slab.

Rows that share a frequent value form a tied slab, which has no concordant or discordant pairs. These
rows are only counted, never shuffled. The number of slabs is bounded, so on very large inputs they
exceed the block size. Each slab is then treated as a group and partitioned recursively.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, pmod, when

from rankloom.functions.values import complete_or_null, check_name_collisions
from rankloom.plans.blocks import Blocks, map_blocks, find_run_starts
from rankloom.plans.joins import union_all
from rankloom.plans.slabs import (
    SlabLayout,
    plan_slab_layouts,
    is_split,
    is_tied,
    get_max_slab_rows,
)
from rankloom.plans.workspace import materialize, materialize_if_nondeterministic

PAIR_CLASSES = ("concordant", "discordant", "tied_x", "tied_y", "tied_xy")

_TOTAL_PAIRS_SQL = "double(concordant + discordant + tied_x + tied_y + tied_xy)"
_MEASURES = {
    "tau_a": f"try_divide(double(concordant - discordant), {_TOTAL_PAIRS_SQL})",
    "tau_b": """try_divide(double(concordant - discordant),
                    sqrt(double(concordant + discordant + tied_x) * double(concordant + discordant + tied_y)))""",
    "tau_compat": f"try_divide(2 * double(concordant - discordant - tied_x - tied_y), {_TOTAL_PAIRS_SQL})",
    "gamma": "try_divide(double(concordant - discordant), double(concordant + discordant))",
    "somers_d_y": "try_divide(double(concordant - discordant), double(concordant + discordant + tied_y))",
    "somers_d_x": "try_divide(double(concordant - discordant), double(concordant + discordant + tied_x))",
}

# Pair counts overflow a 64-bit integer at about four billion rows.
_COUNT_TYPE = "decimal(38,0)"

# Columns of a partial result. same_x and same_y count all pairs tied in that column, including joint ties.
_COUNT_COLUMNS = ("n", "concordant", "discordant", "same_x", "same_y")
_SLABS_PER_TASK = 8
_MAX_OVERSIZE_FACTOR = 1.5


def concordance_counts(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Count unordered row pairs by class: ``by..., n, concordant, discordant, tied_x, tied_y, tied_xy``.

    ``n`` is the number of rows with both values present. The five pair counts are exact decimals that sum
    to ``n(n - 1) / 2``; ``tied_x`` and ``tied_y`` count the pairs tied in that column only.

    For a frequency table, ``weight`` names the integer column that holds each row's frequency.
    """
    check_name_collisions(by, *_COUNT_COLUMNS, *PAIR_CLASSES)
    x_col, y_col = complete_or_null(df, x, y)
    weight_cols = (
        [greatest(weight, lit(0)).cast("bigint").alias("_weight")] if weight else []
    )
    points = materialize_if_nondeterministic(
        df.select(*by, x_col.alias("_x"), y_col.alias("_y"), *weight_cols)
    )
    partials = [
        points.filter("_x IS NULL").select(*by),
        *_count_points(points.filter("_x IS NOT NULL"), by),
    ]
    tied_xy = expr(
        f"concordant + discordant + same_x + same_y - {_pair_count_sql('n')}"
    )
    totals = sum_partial_counts(partials, by, _COUNT_COLUMNS).withColumn(
        "tied_xy", tied_xy
    )
    single_axis_ties = [expr(f"same_{axis} - tied_xy AS tied_{axis}") for axis in "xy"]
    return totals.select(
        *by, "n", "concordant", "discordant", *single_axis_ties, "tied_xy"
    )


def pair_measure(name: str) -> Column:
    """Return a measure of association over the output of :func:`concordance_counts`; null where undefined.

    * ``tau_a``: concordant minus discordant pairs, as a fraction of all pairs.
    * ``tau_b``: the same, adjusted for ties.
    * ``tau_compat``: the legacy statistic, which treats single-column ties as discordant and ranges from -2 to 2.
    * ``gamma``: Goodman and Kruskal's gamma, which ignores all ties.
    * ``somers_d_y``, ``somers_d_x``: Somers' D with y or x as the dependent variable.
    """
    if name not in _MEASURES:
        raise ValueError(
            f"unknown measure {name!r}; choose from {', '.join(_MEASURES)}"
        )
    return expr(f"{_MEASURES[name]} AS {name}")


def kendall(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), variant: str = "a"
) -> DataFrame:
    """Compute Kendall's tau per group: ``by..., n, tau``. ``variant`` is ``a``, ``b`` or ``compat``."""
    check_name_collisions(by, "tau")
    tau = pair_measure(f"tau_{variant}")
    return concordance_counts(df, x, y, by).select(*by, "n", tau.alias("tau"))


def count_grid(cells: DataFrame, by: Sequence[str], side: int) -> list[DataFrame]:
    """Return partial concordant and discordant pair counts for a grid ``by..., _x, _y, _weight``.

    In each group, the integers ``_x`` and ``_y`` span at most ``side`` values. A grid too large for one
    block is partitioned into strips, as rows are into slabs, and then aggregated into a coarser grid.
    """
    max_block_rows = get_max_slab_rows(cells.sparkSession)
    partials = []
    while side * side > max(max_block_rows, 16):
        cells = materialize(cells)
        width = max(max_block_rows // side, 4)
        strip_x = expr(f"_x div {width}")
        strip_y = expr(f"_y div {width}")
        partials.append(
            _count_blocks(cells.withColumn("_strip", strip_x), by, "_strip")
        )
        partials.append(
            _count_blocks(
                cells.withColumns({"_strip": strip_y, "_x": strip_x}), by, "_strip"
            )
        )
        cells = cells.groupBy(*by, strip_x.alias("_x"), strip_y.alias("_y")).agg(
            expr("sum(_weight) AS _weight")
        )
        side = side // width + 2
    partials.append(_count_blocks(cells.withColumn("_strip", lit(0)), by, "_strip"))
    return [df.select(*by, "concordant", "discordant") for df in partials]


def sum_partial_counts(
    partials: Sequence[DataFrame], by: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Sum the count columns ``cols`` across partial results, per group. A partial result may omit some of them."""
    return (
        union_all(partials)
        .groupBy(*by)
        .agg(*[expr(f"coalesce(sum({name}), 0) AS {name}") for name in cols])
    )


def _count_points(points: DataFrame, by: Sequence[str]) -> list[DataFrame]:
    """Return partial row and pair counts for the non-null points ``_x, _y``."""
    x_layout, y_layout = plan_slab_layouts(
        points, [["_x"], ["_y"]], by, per_task=_SLABS_PER_TASK
    )
    assigned = x_layout.assign(points, "_sx")
    x_slab_counts = _count_slabs(assigned.filter(~is_tied("_sx")), "_sx", x_layout)
    if not x_layout.groups:
        return [x_slab_counts]
    assigned = y_layout.assign(assigned.filter(is_split("_sx")), "_sy")
    y_slab_points = (
        assigned.filter(~is_tied("_sy")).drop("_x").withColumnRenamed("_sx", "_x")
    )
    row_count = F.sum("_weight") if "_weight" in points.columns else F.count("*")
    cells = assigned.groupBy(*by, expr("_sx AS _x"), expr("_sy AS _y")).agg(
        row_count.alias("_weight")
    )
    grid_side = max(len(slabs) for slabs in [*x_layout.groups, *y_layout.groups])
    return [
        x_slab_counts.withColumn("same_y", when(~is_split("_sx"), col("same_y"))),
        _count_slabs(y_slab_points, "_sy", y_layout).drop("n", "same_x"),
        _count_tied_slabs(cells, by),
        *count_grid(cells, by, grid_side),
    ]


def _count_slabs(points: DataFrame, slab_col: str, layout: SlabLayout) -> DataFrame:
    """Count pairs within each slab. Oversized slabs are split recursively, in batches to limit the split points."""
    oversize_factor = layout.rows / get_max_slab_rows(points.sparkSession)
    if oversize_factor < _MAX_OVERSIZE_FACTOR:
        return _count_blocks(points, layout.by, slab_col, layout.tasks)
    outer_col = f"_outer{len(layout.by)}"
    num_batches = math.ceil(oversize_factor)
    materialized = materialize(points.withColumnRenamed(slab_col, outer_col))
    by = [*layout.by, outer_col]
    batch_id = pmod(
        F.hash(lit(0), *layout.by) + expr(f"{outer_col} div 2"), num_batches
    )
    partials = [
        df
        for batch in range(num_batches)
        for df in _count_points(materialized.filter(batch_id == batch), by)
    ]
    return union_all(partials).selectExpr(
        *layout.by, f"{outer_col} AS {slab_col}", *_COUNT_COLUMNS
    )


def _pair_count_sql(count: str) -> str:
    """Return SQL for ``count * (count - 1) / 2`` as an exact decimal."""
    return f"cast({count} div 2 AS decimal(18, 0)) * cast({count} - 1 + {count} % 2 AS decimal(19, 0))"


def _count_tied_slabs(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the rows in tied x slabs and the tied pairs in all tied slabs, which the per-block counts exclude."""
    totals = (
        cells.select(
            *by, "_weight", expr("posexplode(array(_x, _y)) AS (_axis, _slab)")
        )
        .filter(is_tied("_slab"))
        .groupBy(*by, "_axis", "_slab")
        .agg(expr("sum(_weight) AS _rows"))
    )
    return totals.select(
        *by,
        expr("if(_axis = 0, _rows, 0) AS n"),
        expr(f"if(_axis = 0, {_pair_count_sql('_rows')}, 0) AS same_x"),
        expr(f"if(_axis = 1, {_pair_count_sql('_rows')}, 0) AS same_y"),
    )


def _count_blocks(
    points: DataFrame, by: Sequence[str], block_col: str, num_tasks: int | None = None
) -> DataFrame:
    schema = ", ".join(
        f"{name} {'bigint' if name == 'n' else _COUNT_TYPE}" for name in _COUNT_COLUMNS
    )
    return map_blocks(points, [*by, block_col], tally_pairs, schema, tasks=num_tasks)


def tally_pairs(blocks: Blocks):
    """Count pairs by class within each block of points ``_x, _y``, weighted by ``_weight`` if present."""
    num_rows = blocks.table.num_rows
    weights = (
        blocks["_weight"]
        if "_weight" in blocks.table.column_names
        else np.ones(num_rows, dtype=np.int64)
    )
    if weights.sum() >= 2**31:
        weights = weights.astype(object)
    # A pair is discordant if and only if sorting by (x, y) and by (y, x) puts it in opposite orders.
    x, y = blocks.ranks("_x"), blocks.ranks("_y")
    x_order = np.argsort(x * num_rows + y)
    x = x[x_order]
    y = y[x_order]
    weights = weights[x_order]
    y_order = np.argsort(y * num_rows + np.arange(num_rows))

    def count_tied_pairs(
        sorted_weights: np.ndarray, *sorted_keys: np.ndarray
    ) -> np.ndarray:
        starts = find_run_starts(*sorted_keys)
        totals = np.add.reduceat(sorted_weights, starts)
        return np.add.reduceat(
            totals * (totals - 1) // 2, np.searchsorted(starts, blocks.starts)
        )

    n = blocks.sum(weights)
    same_x = count_tied_pairs(weights, x)
    same_y = count_tied_pairs(weights[y_order], y[y_order])
    discordant = blocks.sum(_inversions(y_order, weights))
    concordant = (
        n * (n - 1) // 2
        - discordant
        - same_x
        - same_y
        + count_tied_pairs(weights, x, y)
    )
    return blocks.starts, dict(
        zip(_COUNT_COLUMNS, (n, concordant, discordant, same_x, same_y))
    )


def _inversions(order: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Count a permutation's inversions by merge sort, weighting the pair ``i, j`` by ``weights[i] * weights[j]``.

    Returns a partial count per position. If the permutation maps a range of positions onto itself, as it
    does for a block, the counts in that range sum to the range's inversion count.
    """
    size = len(order)
    total_weight = int(weights.sum())
    # Each level adds at most max weight * total weight per position. Using int32 halves time and memory.
    dtype = (
        np.int32
        if int(weights.max()) * total_weight * size.bit_length() < 2**31
        else weights.dtype
    )
    padding = (1 << (size - 1).bit_length()) - size
    items = 2 * np.concatenate([order, size + np.arange(padding)], dtype=np.int32)
    padded_weights = np.concatenate(
        [weights.astype(dtype), np.zeros(padding, dtype=dtype)]
    )
    counts = np.zeros(size, dtype=dtype)
    for half_size in (1 << level for level in range((size - 1).bit_length())):
        # During each merge, the least significant bit flags items from the right half.
        runs = items[: size + -size % (2 * half_size)].reshape(-1, 2 * half_size)
        runs &= ~1
        runs[:, half_size:] |= 1
        runs.sort(axis=1)
        merged_weights = padded_weights[runs >> 1]
        right_weights = merged_weights * (runs & 1)
        counts += (
            (merged_weights - right_weights)
            * np.cumsum(right_weights, axis=1, dtype=dtype)
        ).ravel()[:size]
    return counts.astype(weights.dtype)
