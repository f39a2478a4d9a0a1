"""Median-based data cleaning: outlier scores, Tukey's fences, imputation and smoothing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    expr,
    isnotnull,
    lit,
    sort_array,
    when,
    xxhash64,
)

from rankloom.functions.values import (
    as_double,
    finite_or_null,
    is_finite,
    median_of_sorted,
    require_numeric,
)
from rankloom.operators.order import median, values_at
from rankloom.operators.ranks import with_row_positions
from rankloom.plans.joins import join_lookup
from rankloom.plans.slabs import (
    plan_slab_layouts,
    compute_slab_sizes,
    repartition_by_keys,
)
from rankloom.plans.workspace import materialize, materialize_if_nondeterministic

# The standard deviation of a normal distribution, in median absolute deviations.
_SIGMA_PER_MAD = 1.4826


def compute_robust_z_scores(
    df: DataFrame, col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return the rows with a finite value, adding their group's ``median`` and ``mad`` and their ``robust_z``.

    ``mad`` is the median absolute deviation from the median. ``robust_z`` is the row's deviation divided
    by the standard deviation estimated from ``mad``, and is null where ``mad`` is 0.
    """
    finite_df = materialize_if_nondeterministic(df.filter(is_finite(col)))
    with_median_df = join_lookup(
        finite_df, materialize(median(finite_df, col, by).drop("n")), by, reread=True
    )
    deviations_df = with_median_df.withColumn(
        "_deviation", F.col(col) - F.col("median")
    )
    mad_df = median(
        deviations_df.select(*by, expr("abs(_deviation) AS _distance")),
        "_distance",
        by,
        out="mad",
    )
    with_mad_df = join_lookup(deviations_df, materialize(mad_df.drop("n")), by)
    return with_mad_df.withColumn(
        "robust_z", expr(f"try_divide(_deviation, {_SIGMA_PER_MAD}D * mad)")
    ).drop("_deviation")


def outlier_fences(
    df: DataFrame, col: str, by: Sequence[str], reach: float = 3.0, min_rows: int = 10
) -> DataFrame:
    """Compute Tukey's fences, ``reach`` interquartile ranges beyond the quartiles: ``by..., low_fence, high_fence``.

    Groups with fewer than ``min_rows`` finite values or with equal quartiles are omitted.
    """
    finite_df = df.select(*by, as_double(df, col).alias("_value")).filter(
        is_finite("_value")
    )
    quartiles_df = values_at(
        finite_df, "_value", {"q1": "n div 4", "q3": "3 * n div 4"}, by
    )
    margin = expr("q3 - q1") * reach
    return quartiles_df.filter(f"n >= {min_rows} AND q1 < q3").select(
        *by,
        (F.col("q1") - margin).alias("low_fence"),
        (F.col("q3") + margin).alias("high_fence"),
    )


def impute_medians(df: DataFrame, col: str, fallbacks: Mapping[str, str]) -> DataFrame:
    """Add ``filled_value``: the original value if finite, otherwise the median of one of the row's groups.

    ``fallbacks`` maps a label to a grouping column, in priority order; null keys do not form a group.
    ``filled_from`` holds the label that was used, or ``own`` or ``none``. Medians use only finite values.
    """
    base_df = materialize_if_nondeterministic(df).withColumn(
        "filled_value", finite_or_null(as_double(df, col))
    )
    valid_df = base_df.filter("filled_value IS NOT NULL")
    missing_df = base_df.filter("filled_value IS NULL").withColumn(
        "filled_from", lit("none")
    )
    for label, group_col in fallbacks.items():
        medians_df = median(
            valid_df.filter(isnotnull(group_col)),
            "filled_value",
            [group_col],
            out="_fill",
        ).drop("n")
        fill_source = when(
            expr("filled_value IS NULL AND _fill IS NOT NULL"), label
        ).otherwise(F.col("filled_from"))
        imputed_cols = {
            "filled_value": coalesce("filled_value", "_fill"),
            "filled_from": fill_source,
        }
        missing_df = (
            join_lookup(missing_df, materialize(medians_df), [group_col], reread=True)
            .withColumns(imputed_cols)
            .drop("_fill")
        )
    return valid_df.withColumn("filled_from", lit("own")).unionByName(missing_df)


def moving_median(
    df: DataFrame,
    col: str,
    order: Sequence[str],
    width: int,
    by: Sequence[str] = (),
    out: str = "moving_median",
) -> DataFrame:
    """Add the median and row count ``n`` over a window of the current and ``width - 1`` preceding rows.

    The ``order`` columns must uniquely identify a row within its group. Rows with a missing value or a
    null in the first ``order`` column are dropped. Large groups are processed in overlapping chunks,
    each with a copy of the rows immediately preceding it.
    """
    if width < 1:
        raise ValueError(f"the width must be positive, not {width}")
    require_numeric(df, col)
    valid_df = materialize_if_nondeterministic(
        df.filter(as_double(df, col).isNotNull() & isnotnull(order[0]))
    )
    [layout] = compute_slab_sizes(valid_df, plan_slab_layouts(valid_df, [order], by))
    unsplit_df, split_df = layout.separate(valid_df)
    chunks_df = unsplit_df.withColumns({"_chunk": expr("0L"), "_copy": lit(False)})
    if layout.groups:
        chunk_size = max(layout.rows, width)
        chunk_ids_sql = f"sequence(_position div {chunk_size}, (_position + {width - 1}) div {chunk_size})"
        exploded_df = with_row_positions(split_df, layout, "_position").withColumn(
            "_chunk", expr(f"explode({chunk_ids_sql})")
        )
        exploded_df = exploded_df.withColumn(
            "_copy", expr(f"_chunk > _position div {chunk_size}")
        )
        chunks_df = chunks_df.union(exploded_df.select(chunks_df.columns))
    chunks_df = repartition_by_keys(
        chunks_df.withColumn("_piece", xxhash64(*by, "_chunk")),
        ["_piece"],
        layout.tasks,
    )
    window = (
        Window.partitionBy("_piece", *by, "_chunk")
        .orderBy(*order)
        .rowsBetween(1 - width, 0)
    )
    return (
        chunks_df.withColumn("_frame", sort_array(collect_list(col).over(window)))
        .filter("NOT _copy")
        .withColumns(
            {
                "n": expr("bigint(size(_frame))"),
                out: median_of_sorted("_frame", df.schema[col].dataType),
            }
        )
        .drop("_piece", "_chunk", "_copy", "_frame")
    )
