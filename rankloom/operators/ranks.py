"""Positions and tie-aware ranks for every row, within groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    expr,
    isnotnull,
    isnull,
    monotonically_increasing_id,
    row_number,
    when,
)

from rankloom.functions.values import as_comparable
from rankloom.plans.joins import join_lookup
from rankloom.plans.slabs import (
    GATHER_COLUMNS,
    SlabLayout,
    plan_slab_layouts,
    is_tied,
    compute_slab_sizes,
)
from rankloom.plans.workspace import materialize, materialize_if_nondeterministic


def sorted_index(
    df: DataFrame,
    col: str,
    by: Sequence[str] = (),
    tiebreak: Sequence[str] = (),
    out: str = "position",
    rank: str | None = None,
) -> DataFrame:
    """Add each row's 0-based position in its group, ascending by ``col`` and then by ``tiebreak``.

    Rows that tie on all sort keys get consecutive positions in arbitrary order. A row whose
    value is missing is kept with a null position. ``rank`` names an optional column for the result of
    :func:`average_rank`, which is computed in the same shuffle.
    """
    keyed_df = materialize_if_nondeterministic(df).withColumn(
        "_value", as_comparable(df, col)
    )
    value_orders = [["_value"]] if rank else []
    layout, *value_layouts = compute_slab_sizes(
        keyed_df,
        plan_slab_layouts(keyed_df, [["_value", *tiebreak], *value_orders], by),
    )
    if max(layout.sizes[1::2], default=0) > 2 * layout.rows:
        # Too many tied rows for one task to number. Materialize unique IDs to break the ties.
        keyed_df = materialize(
            keyed_df.withColumn("_serial", monotonically_increasing_id())
        )
        layout, *value_layouts = compute_slab_sizes(
            keyed_df,
            plan_slab_layouts(
                keyed_df, [["_value", *tiebreak, "_serial"], *value_orders], by
            ),
        )
    indexed_df = with_row_positions(keyed_df, layout, out)
    if rank:
        # Rows with equal values can span multiple slabs only if that value is a slab boundary.
        [value_layout] = value_layouts
        peer_window = (
            layout.window()
            .orderBy(asc_nulls_last("_value"))
            .rangeBetween(Window.currentRow, Window.currentRow)
        )
        indexed_df = value_layout.assign(
            indexed_df.withColumn(
                rank,
                (F.min(out).over(peer_window) + F.max(out).over(peer_window)) / 2 + 1,
            )
        )
        boundary_rank = when(
            is_tied() & isnotnull(rank),
            value_layout.size_before() + (value_layout.slab_size() + 1) / 2,
        )
        indexed_df = indexed_df.withColumn(rank, boundary_rank.otherwise(F.col(rank)))
    return indexed_df.drop("_value", "_serial", *GATHER_COLUMNS)


def with_row_positions(df: DataFrame, layout: SlabLayout, out: str) -> DataFrame:
    """Repartition rows by slab and add their positions. ``layout`` must have its slab sizes computed."""
    value_col, *tiebreak = layout.order
    window = layout.window().orderBy(asc_nulls_last(value_col), *tiebreak)
    position = when(
        isnotnull(value_col), layout.size_before() + row_number().over(window) - 1
    )
    return layout.gather(df, scatter=is_tied() & isnull(value_col)).withColumn(
        out, position
    )


def with_rank_counts(
    df: DataFrame, col: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Add three counts of non-missing values that determine each row's rank in its group.

    ``_below`` counts smaller values, ``_equal`` equal values (including the row itself), and ``_n`` all
    values. ``weight`` names an optional integer column of frequency weights. ``_below`` and ``_equal``
    are null for rows with a missing value.
    """
    keyed_df = materialize_if_nondeterministic(df).withColumn(
        "_place", as_comparable(df, col)
    )
    [layout] = compute_slab_sizes(
        keyed_df, plan_slab_layouts(keyed_df, [["_place"]], by), [weight]
    )
    below, equal, total = _build_rank_count_columns(layout, weight)
    counts_df = layout.gather(keyed_df).withColumns(
        {"_below": below, "_equal": equal, "_n": total}
    )
    return counts_df.drop("_place", *GATHER_COLUMNS)


def with_running_totals(
    df: DataFrame, col: str, weights: Mapping[str, str | None], by: Sequence[str] = ()
) -> DataFrame:
    """Add running totals in ascending order of ``col``, including all rows tied with the current row.

    ``weights`` maps each output name to an integer column, or to None for a row count. The
    group's grand total is added as ``<name>_total``.
    """
    keyed_df = materialize_if_nondeterministic(df).withColumn(
        "_place", as_comparable(df, col)
    )
    layouts = compute_slab_sizes(
        keyed_df, plan_slab_layouts(keyed_df, [["_place"]], by), list(weights.values())
    )
    total_cols = {}
    for layout, (name, weight) in zip(layouts, weights.items()):
        below, equal, total = _build_rank_count_columns(layout, weight)
        total_cols |= {name: below + equal, f"{name}_total": total}
    return (
        layouts[0]
        .gather(keyed_df)
        .withColumns(total_cols)
        .drop("_place", *GATHER_COLUMNS)
    )


def average_rank(
    df: DataFrame, col: str, by: Sequence[str] = (), out: str = "rank"
) -> DataFrame:
    """Add each row's 1-based rank in its group, assigning tied values the mean of their ranks.

    Values are compared in their native type. A row whose value is missing is kept with a null rank.
    """
    return average_ranks(df, {col: out}, by)


def average_ranks(
    df: DataFrame,
    outputs: Mapping[str, str],
    by: Sequence[str] = (),
    weight: str | None = None,
    centred: bool = False,
    count: str | None = None,
    small_groups: bool = False,
) -> DataFrame:
    """Rank several columns independently. ``outputs`` maps each input column to its rank column name.

    ``weight`` names an optional integer column of frequency weights. ``centred`` subtracts the
    group's mean rank. ``count`` names an optional column for the group's count of values in the
    last ranked column. ``small_groups`` skips large-group detection, and is meant for groups whose
    size is bounded by construction, such as those with one row per day.
    """
    sort_keys = {f"_place{index}": name for index, name in enumerate(outputs)}
    keyed_df = df.withColumns(
        {sort_key: as_comparable(df, name) for sort_key, name in sort_keys.items()}
    )
    if small_groups:
        layouts = [SlabLayout(by, [sort_key]) for sort_key in sort_keys]
    else:
        keyed_df = materialize_if_nondeterministic(keyed_df)
        layouts = compute_slab_sizes(
            keyed_df,
            plan_slab_layouts(keyed_df, [[sort_key] for sort_key in sort_keys], by),
            [weight],
        )

    def add_ranks(
        subset_df: DataFrame, subset_layouts: Sequence[SlabLayout]
    ) -> DataFrame:
        for index, (layout, out) in enumerate(zip(subset_layouts, outputs.values())):
            if layout.groups or index == 0:
                subset_df = layout.gather(subset_df)
            below, equal, total = _build_rank_count_columns(layout, weight)
            offset = equal - total if centred else equal + 1
            subset_df = subset_df.withColumns(
                {out: below + offset / 2} | ({count: total} if count else {})
            )
        return subset_df.drop(*sort_keys, *GATHER_COLUMNS)

    if len(layouts) == 1 or not by or not layouts[0].groups:
        return add_ranks(keyed_df, layouts)
    # Split groups need one shuffle per column, while unsplit groups need only one for all columns.
    unsplit_df, split_df = layouts[0].separate(keyed_df)
    return add_ranks(unsplit_df, [layout.unsplit() for layout in layouts]).unionByName(
        add_ranks(split_df, layouts)
    )


def equal_depth_bins(
    df: DataFrame, col: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Split each group into bins of roughly equal row count: ``by..., bin, n, lowest, highest``.

    Bins are numbered from 1. Equal values share a bin, so a frequent value leaves subsequent bins
    empty. Empty bins are omitted.
    """
    if bins < 1:
        raise ValueError(f"the number of bins must be positive, not {bins}")
    values_df = df.select(*by, as_comparable(df, col).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    return (
        with_rank_counts(values_df, "_value", by)
        .groupBy(*by, expr(f"int(_below * {bins} div _n) + 1 AS bin"))
        .agg(
            expr("count(*) AS n"),
            expr("min(_value) AS lowest"),
            expr("max(_value) AS highest"),
        )
    )


def with_baseline_percentile(
    df: DataFrame, col: str, is_baseline: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return each non-baseline row with its percentile rank against its group's baseline rows.

    Adds ``baseline_n`` and ``baseline_percentile``: the fraction of baseline values below the row's value,
    with ties counted as half. The percentile is null for groups with no baseline.
    """
    weighted_df = df.withColumn("_baseline", is_baseline.cast("int"))
    non_baseline_df = with_rank_counts(weighted_df, col, by, weight="_baseline").filter(
        "_baseline = 0"
    )
    percentile = expr("try_divide(_below + _equal / 2, _n) AS baseline_percentile")
    return non_baseline_df.select(*df.columns, expr("_n AS baseline_n"), percentile)


def quantile_normalize(
    df: DataFrame, col: str, by: Sequence[str], out: str = "normalized"
) -> DataFrame:
    """Map each value to the same quantile of the pooled distribution, to make groups comparable.

    A row of rank ``r`` among its group's ``n`` values gets the value at position
    ``floor((2r - 1) * N / 2n)`` of all ``N`` pooled values. A missing value stays missing.
    """
    df = materialize_if_nondeterministic(df)
    values_df = df.select(as_comparable(df, col).alias("_pooled")).filter(
        "_pooled IS NOT NULL"
    )
    pooled_df = materialize(sorted_index(values_df, "_pooled", out="_position"))
    position_sql = f"cast(2 * _below + _equal AS decimal(19, 0)) * {pooled_df.count()} div nullif(2 * _n, 0)"
    targets_df = with_rank_counts(df, col, by).select(
        *df.columns, expr(f"{position_sql} AS _position")
    )
    return (
        join_lookup(targets_df, pooled_df, ["_position"])
        .drop("_position")
        .withColumnRenamed("_pooled", out)
    )


def _build_rank_count_columns(
    layout: SlabLayout, weight: str | None
) -> tuple[Column, Column, Column]:
    """Build window expressions for the weight of smaller, equal and all values, for use after ``layout.gather``."""
    [value_col] = layout.order
    has_value = isnotnull(value_col)
    window = layout.window().orderBy(asc_nulls_last(value_col))
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    if weight is None:
        weight_agg = F.count(value_col)
        below = F.rank().over(window) - 1
    else:
        row_weight = when(has_value & isnotnull(weight), F.col(weight)).otherwise(0)
        weight_agg = F.sum(row_weight)
        peer_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        below = weight_agg.over(window) - weight_agg.over(peer_window)
    equal = when(is_tied(), layout.slab_size()).otherwise(
        weight_agg.over(window) - below
    )
    below = layout.size_before() + when(is_tied(), 0).otherwise(below)
    return (
        when(has_value, below),
        when(has_value, equal),
        coalesce(layout.group_size(), weight_agg.over(full_window)),
    )
