"""Pairwise rank correlations between the columns of a DataFrame.

Missing values are handled by pairwise deletion: each pair of columns uses the rows where both have a
value, regardless of the other columns, so each pair has its own ranks. All pairs are computed in a single job.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
)
from pyspark.sql.types import DataType, DecimalType, LongType, NumericType

from rankloom.functions.values import as_double
from rankloom.operators.kendall import concordance_counts, pair_measure
from rankloom.operators.ranks import average_ranks
from rankloom.operators.spearman import classic_rho, pearson_correlation
from rankloom.plans.blocks import (
    Blocks,
    as_matrix,
    dense_ranks,
    map_blocks,
    weighted_centred_ranks,
)
from rankloom.plans.slabs import (
    SLAB,
    WHOLE,
    plan_slab_layouts,
    is_tied,
    compute_slab_sizes,
)
from rankloom.plans.workspace import materialize

# Maximum decimal precision that a double is guaranteed to preserve.
_DOUBLE_DIGITS = 15
_RANKS_PER_STRIPE = 250_000


def spearman_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``column_a, column_b, n, rho, rho_tie_corrected`` for each column pair, in the order of ``cols``.

    Each column is sorted once rather than once per pair: its ranks among the rows where another column
    is non-null are a running count of those rows in the same sort order. A second shuffle regroups the
    ranks by row. A window would need three aggregates per paired column and is several times slower.
    """
    numeric_df = materialize(
        _as_doubles(df, cols).withColumn("row", monotonically_increasing_id())
    )
    value_cols = numeric_df.columns[:-1]
    indicator_cols = [f"has_{name}" for name in value_cols]
    unpivoted = numeric_df.selectExpr(
        "row",
        *[f"tinyint({name} IS NOT NULL) AS has_{name}" for name in value_cols],
        f"posexplode(array({', '.join(value_cols)})) AS (column, value)",
    ).filter("value IS NOT NULL")
    [layout] = plan_slab_layouts(unpivoted, [["value"]], ["column"])
    rank_offsets = np.array(
        [
            sizes.middles()
            for sizes in compute_slab_sizes(unpivoted, [layout], indicator_cols)
        ]
    ).T
    stripe_id = expr(f"row div {_RANKS_PER_STRIPE // len(cols) ** 2 + 1}")
    ranked = map_blocks(
        layout.assign(unpivoted).withColumn(
            "_stripe", when(is_tied(), shiftright("row", 16))
        ),
        [SLAB, "column", "_stripe"],
        partial(_rank_for_each_partner, present=indicator_cols, middles=rank_offsets),
        "ranks array<double>",
        keep=["row", "column"],
        tasks=layout.tasks,
    )
    schema = "pair int, n bigint, xx double, yy double, xy double, d2 double"
    partials = map_blocks(
        ranked.withColumn("_stripe", stripe_id),
        ["_stripe"],
        _sum_rank_products,
        schema,
        keep=[],
    )
    totals = partials.groupBy("pair").agg(
        expr("sum(n) AS n"),
        expr("sum(d2) AS sum_d2"),
        pearson_correlation("xy", "xx", "yy").alias("rho_tie_corrected"),
    )
    return _with_pair_names(
        totals.select("pair", "n", classic_rho().alias("rho"), "rho_tie_corrected"),
        cols,
    )


def kendall_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return ``column_a, column_b, n, tau_a, tau_b`` for each column pair, in the order of ``cols``."""
    pairs = _explode_column_pairs(
        _as_doubles(df, cols), cols, "c{a} AS x, c{b} AS y"
    ).dropna()
    counts = concordance_counts(pairs, "x", "y", ["pair"])
    return _with_pair_names(
        counts.select("pair", "n", pair_measure("tau_a"), pair_measure("tau_b")), cols
    )


def _rank_for_each_partner(blocks: Blocks, present: Sequence[str], middles: np.ndarray):
    """Compute each value's centred rank once per column, among the rows where that column is non-null."""
    values, slab_ids = blocks["value"], blocks[SLAB]
    weights = np.column_stack([blocks[name] for name in present]).astype(float)
    ranks = np.empty_like(weights)
    for block_slice in blocks.slices():
        order = block_slice.start + np.argsort(values[block_slice])
        slab = slab_ids[block_slice.start]
        ranks[order] = weighted_centred_ranks(values[order], weights[order]) + (
            0 if slab == WHOLE else middles[slab]
        )
    return np.arange(len(values)), {"ranks": ranks}


def _sum_rank_products(stripes: Blocks):
    """Compute the partial sums for both forms of rho, per column pair. Each row's ranks must be in the same batch."""
    cell_ranks = as_matrix(stripes.table["ranks"])
    row_idx = dense_ranks(stripes.table["row"])
    num_cols = cell_ranks.shape[1]
    ranks = np.full((row_idx.max() + 1, num_cols, num_cols), np.nan)
    ranks[row_idx, stripes["column"]] = cell_ranks
    a, b = np.triu_indices(num_cols, 1)
    is_complete = ~np.isnan(ranks[:, a, b] + ranks[:, b, a])
    x = np.where(is_complete, ranks[:, a, b], 0)
    y = np.where(is_complete, ranks[:, b, a], 0)
    terms = {
        "n": is_complete,
        "xx": x * x,
        "yy": y * y,
        "xy": x * y,
        "d2": (x - y) ** 2,
    }
    return [], {
        "pair": np.arange(len(a)),
        **{name: term.sum(axis=0) for name, term in terms.items()},
    }


def _explode_column_pairs(
    df: DataFrame, cols: Sequence[str], fields_template: str
) -> DataFrame:
    """Explode each row into one row per column ``pair``, formatting the SQL template with its indices a and b."""
    pairs = enumerate(combinations(range(len(cols)), 2))
    structs = [
        f"struct({pair_id} AS pair, {fields_template.format(a=a, b=b)})"
        for pair_id, (a, b) in pairs
    ]
    return df.selectExpr(f"inline(array({', '.join(structs)}))")


def _with_pair_names(results: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace pair IDs with column names. Pairs with no complete rows are included with ``n = 0``."""
    names = lit(list(cols))
    pairs = _explode_column_pairs(
        results.sparkSession.range(1, numPartitions=1), cols, "{a} AS a, {b} AS b"
    )
    labels = pairs.select(
        "pair", get(names, "a").alias("column_a"), get(names, "b").alias("column_b")
    )
    return labels.join(results, "pair", "left").drop("pair").fillna({"n": 0})


def _as_doubles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Convert the columns to doubles ``c0, c1, ...``, ranking them first where needed to preserve order and ties."""

    def fits_in_double(data_type: DataType) -> bool:
        if isinstance(data_type, DecimalType):
            return data_type.precision <= _DOUBLE_DIGITS
        return isinstance(data_type, NumericType) and not isinstance(
            data_type, LongType
        )

    if len(set(cols)) != len(cols) or len(cols) < 2:
        raise ValueError("a correlation matrix needs two or more different columns")
    selected = df.select(*cols)
    cols_to_rank = {
        name: name for name in cols if not fits_in_double(df.schema[name].dataType)
    }
    if cols_to_rank:
        selected = materialize(average_ranks(selected, cols_to_rank))
    return selected.select(
        *[
            as_double(selected, name).alias(f"c{index}")
            for index, name in enumerate(cols)
        ]
    )
