"""Per-row concordant and discordant pair counts, and each row's influence on Kendall's tau.

Duplicate points are aggregated into weighted points. As in :mod:`rankloom.operators.kendall`, a point's pairs are then
counted within its x slab, within its y slab, and across the slab grid, where all points in a cell have the same counts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rankloom.functions.values import complete_or_null
from rankloom.plans.blocks import Blocks, map_blocks
from rankloom.plans.joins import join_lookup, union_all
from rankloom.plans.slabs import plan_slab_layouts, is_split, is_tied, get_max_slab_rows
from rankloom.plans.workspace import materialize, materialize_if_nondeterministic


def kendall_influence(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that have both values, with ``concordant, discordant, tau_a, tau_without`` added.

    The counts are the numbers of other rows in the group that are strictly concordant or discordant with the row.
    ``tau_a`` covers the whole group and ``tau_without`` is its leave-one-out value. Each needs at least two rows.
    """
    rows = (
        materialize_if_nondeterministic(df)
        .withColumns(dict(zip(("_x", "_y"), complete_or_null(df, x, y))))
        .filter("_x IS NOT NULL")
    )
    points = materialize(
        rows.groupBy(*by, "_x", "_y").agg(F.expr("count(*) AS _weight"))
    )
    x_layout, y_layout = plan_slab_layouts(points, [["_x"], ["_y"]], by)
    with_slabs = y_layout.assign(x_layout.assign(points, "_sx"), "_sy")
    partial_counts = [
        _count_partners_within_blocks(
            with_slabs.filter(~is_tied("_sx")), by, "_sx", "_x"
        )
    ]
    if x_layout.groups:
        split_df = with_slabs.filter(is_split("_sx"))
        grid_size = max(map(len, [*x_layout.groups, *y_layout.groups]))
        partial_counts += [
            _count_partners_within_blocks(
                split_df.filter(~is_tied("_sy")), by, "_sy", "_sx"
            ),
            _count_partners_across_cells(split_df, by, grid_size),
        ]
    pair_counts = materialize(_sum_partial_counts(partial_counts, by))

    # Each pair is counted once for each of its two rows, so these totals are over ordered pairs.
    net_concordant = F.expr(
        "sum(cast(_weight AS decimal(18, 0)) * cast(_alike - _opposite AS decimal(18, 0))) AS _excess"
    )
    totals = materialize(
        pair_counts.groupBy(*by).agg(F.expr("sum(_weight) AS _n"), net_concordant)
    )
    output_exprs = {
        "concordant": "_alike",
        "discordant": "_opposite",
        "tau_a": "try_divide(double(_excess), double(_n) * (_n - 1))",
        "tau_without": "try_divide(double(_excess - 2 * (_alike - _opposite)), double(_n - 1) * (_n - 2))",
    }
    joined = join_lookup(
        rows,
        join_lookup(pair_counts, totals, by, reread=True),
        [*by, "_x", "_y"],
        "inner",
    )
    result = joined.withColumns(
        {name: F.expr(expr) for name, expr in output_exprs.items()}
    )
    return result.select(*dict.fromkeys([*df.columns, *output_exprs]))


def _count_partners_across_cells(
    points: DataFrame, by: Sequence[str], grid_size: int
) -> DataFrame:
    """Count each point's pairs with points that differ in both ``_sx`` and ``_sy``.

    Each of those columns spans at most ``grid_size`` values. A grid that is too large for one block is split
    into strips, and pairs across strips are counted recursively on a coarser grid.
    """
    weight = F.expr("sum(_weight) AS _weight")
    cells = points.groupBy(*by, F.expr("_sx AS _x"), F.expr("_sy AS _y")).agg(weight)
    max_block_rows = get_max_slab_rows(points.sparkSession)
    if grid_size * grid_size <= max(max_block_rows, 16):
        counts = _count_partners_within_blocks(
            cells.withColumn("_all", lit(0)), by, "_all", "_x"
        )
    else:
        width = max(max_block_rows // grid_size, 4)
        strips = materialize(cells).selectExpr(
            "*", f"_x div {width} AS _sx", f"_y div {width} AS _sy"
        )
        strip_counts = [
            _count_partners_within_blocks(strips, by, "_sx", "_x"),
            _count_partners_within_blocks(strips, by, "_sy", "_sx"),
        ]
        counts = _sum_partial_counts(
            [
                *strip_counts,
                _count_partners_across_cells(strips, by, grid_size // width + 2),
            ],
            by,
        )
    cell_counts = materialize(
        counts.selectExpr(*by, "_x AS _sx", "_y AS _sy", "_alike", "_opposite")
    )
    return join_lookup(points, cell_counts, [*by, "_sx", "_sy"], "inner").drop(
        "_sx", "_sy"
    )


def _sum_partial_counts(
    partial_counts: Sequence[DataFrame], by: Sequence[str]
) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("_alike", "_opposite")]
    return union_all(partial_counts).groupBy(*by, "_x", "_y", "_weight").agg(*sums)


def _count_partners_within_blocks(
    points: DataFrame, by: Sequence[str], block_col: str, x_col: str
) -> DataFrame:
    """Count each point's concordant and discordant pairs within its block, using ``x_col`` as x."""
    schema = "_alike bigint, _opposite bigint"
    keep_cols = [*by, "_x", "_y", "_weight"]
    return map_blocks(
        points.withColumn("_along", col(x_col)),
        [*by, block_col],
        _count_partners,
        schema,
        keep_cols,
    )


def _count_partners(blocks: Blocks):
    x, y = blocks.ranks("_along"), blocks.ranks("_y")
    x_order = np.lexsort((y, x))
    x = x[x_order]
    y = y[x_order]
    weights = blocks["_weight"][x_order]
    y_order = np.argsort(y, kind="stable")

    # Two points are discordant if and only if their relative positions differ between the x and y orders.
    y_prefix_sums = np.empty_like(weights)
    y_prefix_sums[y_order] = np.cumsum(weights[y_order]) - weights[y_order]
    discordant = (
        np.cumsum(weights)
        - weights
        + y_prefix_sums
        - 2 * _preceding_smaller_weights(y_order, weights)
    )

    def sum_weights_by(keys: np.ndarray) -> np.ndarray:
        return np.bincount(keys, weights).astype(np.int64)[keys]

    tied_both = sum_weights_by(np.unique(x * len(x) + y, return_inverse=True)[1])
    tied = sum_weights_by(x) + sum_weights_by(y) - tied_both
    return x_order, {
        "_alike": sum_weights_by(blocks.ids) - tied - discordant,
        "_opposite": discordant,
    }


def _preceding_smaller_weights(order: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each item in a permutation, sum the weights of the smaller items that precede it, using a radix sort."""
    result = np.zeros_like(weights)
    for bit in reversed(range((len(order) - 1).bit_length())):
        is_high = (order >> bit) & 1
        low_prefix_sums = np.concatenate(
            [[0], np.cumsum(weights[order] * (1 - is_high))]
        )
        result[order] += is_high * (
            low_prefix_sums[:-1] - low_prefix_sums[order >> bit + 1 << bit + 1]
        )
        order = order[np.argsort(order >> bit, kind="stable")]
    return result
