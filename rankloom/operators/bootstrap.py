"""Bootstrap confidence intervals for rank correlations.

To avoid copying the rows for each resample, a resample is represented as a count per distinct point.
Each task processes all resamples at once, as the columns of a count matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, lit, pmod, when, xxhash64

from rankloom.functions.draws import generate_seed
from rankloom.functions.values import complete_or_null
from rankloom.plans.blocks import (
    Blocks,
    as_matrix,
    dense_ranks,
    map_blocks,
    result_schema,
    find_run_starts,
    create_seeded_rng,
    to_arrow,
    weighted_centred_ranks,
)
from rankloom.plans.slabs import (
    MIN_SLAB_ROWS,
    SLAB,
    plan_slab_layouts,
    is_tied,
    compute_slab_sizes,
    get_shuffle_partitions,
)
from rankloom.plans.workspace import materialize

_DOUBLES = pa.list_(pa.float64())

# Approximate cost of resampling a point, relative to ranking it.
_WORK_PER_POINT = 8


def bootstrap_spearman(
    df: DataFrame,
    x: str,
    y: str,
    by: Sequence[str] = (),
    resamples: int = 200,
    level: float = 0.95,
    min_rows: int = 30,
    seed: int | None = None,
) -> DataFrame:
    """Compute a percentile bootstrap interval for each group's Spearman's rho.

    Returns the ``by`` columns and ``n, rho_tie_corrected, ci_low, ci_high``. Groups with fewer than ``min_rows``
    complete rows or with a constant column are dropped. Each resample draws exactly ``n`` rows with
    replacement and is re-ranked; resamples with a constant column are ignored.

    Draws are allocated to the x slabs and then to the points within each slab, which determines the x ranks.
    A single shuffle repartitions the counts by y slab to compute the y ranks. Resample 0 is the
    original data.
    """
    seed = generate_seed() if seed is None else seed
    x_col, y_col = complete_or_null(df, x, y)
    complete_rows = df.select(*by, x_col.alias("_x"), y_col.alias("_y")).filter(
        "_x IS NOT NULL"
    )
    points = materialize(
        complete_rows.groupBy(*by, "_x", "_y").agg(expr("count(*) AS rows"))
    )
    x_layout, y_layout = plan_slab_layouts(
        points, [["_x"], ["_y"]], by, max_rows=MIN_SLAB_ROWS
    )
    [x_layout] = compute_slab_sizes(points, [x_layout])
    num_salts = when(
        is_tied(), floor(x_layout.slab_size() / x_layout.rows) + 1
    ).otherwise(1)
    salted = y_layout.assign(x_layout.assign(points), "_sy").withColumn(
        "_lane", pmod(xxhash64("_y"), num_salts)
    )
    num_partitions = min(
        get_shuffle_partitions(df.sparkSession), _WORK_PER_POINT * x_layout.tasks
    )
    sums_by_y = _resample_x_blocks(salted, by, resamples, seed, num_partitions)
    intervals = _percentile_interval(
        _sum_y_slabs(sums_by_y, by, num_partitions), by, level
    )
    return intervals.filter(f"n >= {min_rows} AND rho_tie_corrected IS NOT NULL")


def _resample_x_blocks(
    salted: DataFrame, by: Sequence[str], resamples: int, seed: int, num_partitions: int
) -> DataFrame:
    """Draw all resamples. A block is an x slab, or one salt bucket of a large tied slab."""
    block_keys = [*by, SLAB, "_lane"]
    keep_cols = [*by, "_sy", "_y"]
    totals = salted.groupBy(*block_keys).agg(
        expr("sum(rows) AS rows"), xxhash64(lit(seed), *block_keys).alias("_lot")
    )
    kernel = partial(_allocate_draws, resamples=resamples)
    allocations = map_blocks(
        totals,
        by,
        kernel,
        "draws array<double>, rank_offset array<double>",
        keep=[*block_keys, "_lot"],
    )
    schema = result_schema(
        salted,
        keep_cols,
        "draws array<double>, x_sum array<double>, xx_sum array<double>",
    )
    blocks = salted.repartition(num_partitions, *block_keys).groupBy(*block_keys)
    cogrouped = blocks.cogroup(allocations.groupBy(*block_keys))
    return cogrouped.applyInArrow(
        lambda points, allocation: _draw_and_rank_x(points, allocation, keep_cols),
        schema,
    )


def _sum_y_slabs(
    sums_by_y: DataFrame, by: Sequence[str], num_partitions: int
) -> DataFrame:
    slab_keys = [*by, "_sy"]
    schema = "resample bigint, draws double, x_sum double, xx_sum double, xy_sum double, yy_sum double"
    slabs = sums_by_y.repartition(num_partitions, *slab_keys).groupBy(*slab_keys)
    return slabs.applyInArrow(
        lambda slab: _rank_y(slab, slab_keys),
        result_schema(sums_by_y, slab_keys, schema),
    )


def _allocate_draws(groups: Blocks, resamples: int):
    """Compute the draw count and centred midrank of each x block in each resample."""
    draws = np.empty((groups.table.num_rows, resamples + 1))
    offsets = np.empty_like(draws)
    sizes = groups["rows"]
    slabs = groups[SLAB]
    block_seeds = groups["_lot"]
    for rows in groups.slices():
        order = rows.start + np.lexsort((block_seeds[rows], slabs[rows]))
        n = sizes[order].sum()
        resampled_sizes = create_seeded_rng(block_seeds[order[0]] ^ 1).multinomial(
            n, sizes[order] / n, resamples
        )
        draws[order] = np.vstack([sizes[order], resampled_sizes]).T
        offsets[order] = weighted_centred_ranks(slabs[order], draws[order])
    return np.arange(len(draws)), {"draws": draws, "rank_offset": offsets}


def _draw_and_rank_x(
    points: pa.Table, allocation: pa.Table, keep_cols: Sequence[str]
) -> pa.Table:
    """Resample one x block and return the draw counts and sums of centred x ranks per y value."""
    x = dense_ranks(points["_x"])
    y = dense_ranks(points["_y"])
    order = np.lexsort((y, x))
    x = x[order]
    y = y[order]
    counts = points["rows"].to_numpy()[order]
    block_draws = as_matrix(allocation["draws"])[0, 1:].astype(np.int64)
    draws = np.vstack(
        [
            counts,
            create_seeded_rng(allocation["_lot"][0].as_py()).multinomial(
                block_draws, counts / counts.sum()
            ),
        ]
    ).T
    ranks = weighted_centred_ranks(x, draws) + as_matrix(allocation["rank_offset"])
    y_order = np.argsort(y)
    starts = find_run_starts(y[y_order])
    result = points.select(keep_cols).take(order[y_order[starts]])
    for name, values in (("draws", draws), ("x_sum", draws * ranks)):
        result = result.append_column(
            name, to_arrow(np.add.reduceat(values[y_order], starts), _DOUBLES)
        )
    # Store the block-level sums of squares on the first row only.
    sums_of_squares = [(draws * ranks * ranks).sum(axis=0), *[None] * (len(starts) - 1)]
    return result.append_column("xx_sum", pa.array(sums_of_squares, _DOUBLES))


def _rank_y(slab: pa.Table, keep_cols: Sequence[str]) -> pa.Table:
    """Compute one y slab's sums per resample, with the y ranks centred within the slab."""
    y = dense_ranks(slab["_y"])
    order = np.argsort(y)
    draws = as_matrix(slab["draws"])[order]
    x_sum = as_matrix(slab["x_sum"])[order]
    ranks = weighted_centred_ranks(y[order], draws)
    terms = {
        "draws": draws,
        "x_sum": x_sum,
        "xx_sum": as_matrix(slab["xx_sum"].drop_null()),
        "xy_sum": x_sum * ranks,
        "yy_sum": draws * ranks * ranks,
    }
    resample_ids = np.arange(draws.shape[1])
    result = (
        slab.select(keep_cols)
        .take(np.zeros_like(resample_ids))
        .append_column("resample", pa.array(resample_ids))
    )
    for name, term in terms.items():
        result = result.append_column(
            name, pa.array(term.reshape(-1, len(resample_ids)).sum(axis=0))
        )
    return result


def _percentile_interval(
    slab_sums: DataFrame, by: Sequence[str], level: float
) -> DataFrame:
    """Offset each slab's y ranks to group-level ranks, then compute quantiles of the resampled rho."""
    running_window = Window.partitionBy(*by, "resample").orderBy("_sy")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    rank_offset = (
        F.sum("draws").over(running_window)
        - (col("draws") + F.sum("draws").over(full_window)) / 2
    )
    rho = "try_divide(sum(xy_sum + middle * x_sum), sqrt(sum(xx_sum) * sum(yy_sum + middle * middle * draws)))"
    by_resample = slab_sums.withColumn("middle", rank_offset).groupBy(*by, "resample")
    tail = (1 - level) / 2
    return (
        by_resample.agg(expr("bigint(sum(draws)) AS n"), expr(f"{rho} AS rho"))
        .groupBy(*by, "n")
        .agg(
            expr("max(if(resample = 0, rho, NULL)) AS rho_tie_corrected"),
            expr(f"percentile(if(resample > 0, rho, NULL), {tail}) AS ci_low"),
            expr(f"percentile(if(resample > 0, rho, NULL), {1 - tail}) AS ci_high"),
        )
    )
