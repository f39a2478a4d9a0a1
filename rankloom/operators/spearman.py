"""Spearman's rank correlation and related statistics computed from the same ranks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, sqrt, when

from rankloom.functions.values import complete_or_null, check_name_collisions
from rankloom.operators.ranks import average_ranks
from rankloom.plans.workspace import materialize

# The partial correlation is undefined if the control variable leaves less unexplained variance than this.
_MIN_UNEXPLAINED_VARIANCE = 1e-12


def rank_differences(
    df: DataFrame, x: str, y: str, by: Sequence[str] = ()
) -> DataFrame:
    """Keep rows that have both values, and add ``rank_x``, ``rank_y`` and their squared difference ``d2``."""
    x_value, y_value = complete_or_null(df, x, y)
    complete_df = df.withColumns({"_x": x_value, "_y": y_value}).filter(
        "_x IS NOT NULL"
    )
    ranked = average_ranks(complete_df, {"_x": "rank_x", "_y": "rank_y"}, by).drop(
        "_x", "_y"
    )
    return ranked.withColumn("d2", expr("(rank_x - rank_y) * (rank_x - rank_y)"))


def compute_centred_ranks(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Return ``by..., keep...`` and the mean-centred ranks of ``cols`` as ``_r0, _r1, ...``.

    Only complete rows are ranked. Incomplete rows are kept with null ranks, so that a group with no
    complete rows still appears in aggregations. ``options`` are passed to ``average_ranks``.
    """
    check_name_collisions(by, "n")
    rank_cols = [f"_r{index}" for index in range(len(cols))]
    values_df = df.select(
        *by,
        *keep,
        *[
            value.alias(name)
            for value, name in zip(complete_or_null(df, *cols), rank_cols)
        ],
    )
    return average_ranks(
        values_df, dict(zip(rank_cols, rank_cols)), by, centred=True, **options
    )


def rank_correlation(rank_x: str, rank_y: str) -> Column:
    """Build an aggregate for the Pearson correlation of two centred rank columns; null if either is constant."""
    return pearson_correlation(
        f"{rank_x} * {rank_y}", f"{rank_x} * {rank_x}", f"{rank_y} * {rank_y}"
    )


def pearson_correlation(xy: str, xx: str, yy: str) -> Column:
    """Build an aggregate for the Pearson correlation from products of centred values, clamped to [-1, 1]."""
    ratio = f"try_divide(sum({xy}), sqrt(sum({xx}) * sum({yy})))"
    return expr(f"if(abs({ratio}) > 1, sign({ratio}), {ratio})")


def classic_rho(sum_d2: str = "sum_d2", n: str = "n") -> Column:
    """Compute ``1 - 6S / (n(n^2 - 1))``, or null if n < 2. Uses doubles because n^3 quickly overflows 64 bits."""
    return expr(f"1 - try_divide(6 * {sum_d2}, {n} * (double({n}) * {n} - 1))")


def spearman_summary(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), small_groups: bool = False
) -> DataFrame:
    """Compute both forms of Spearman's rho per group: ``by..., n, sum_d2, rho, rho_tie_corrected``.

    ``n`` counts the rows with both values. ``rho`` applies the classic formula to their squared rank
    differences, which is exact only without ties; ``rho_tie_corrected`` is the Pearson correlation of the
    ranks. See :func:`~rankloom.operators.ranks.average_ranks` for ``small_groups``.
    """
    check_name_collisions(by, "sum_d2", "rho", "rho_tie_corrected")
    ranked = compute_centred_ranks(df, [x, y], by, small_groups=small_groups)
    totals = ranked.groupBy(*by).agg(
        expr("count(_r0) AS n"),
        expr("coalesce(sum((_r0 - _r1) * (_r0 - _r1)), 0D) AS sum_d2"),
        rank_correlation("_r0", "_r1").alias("rho_tie_corrected"),
    )
    return totals.select(
        *by, "n", "sum_d2", classic_rho().alias("rho"), "rho_tie_corrected"
    )


def spearman(
    df: DataFrame, x: str, y: str, by: Sequence[str] = (), tie_correction: bool = False
) -> DataFrame:
    """Compute Spearman's rho per group, optionally tie-corrected (see :func:`spearman_summary`): ``by..., n, rho``."""
    rho_col = "rho_tie_corrected" if tie_correction else "rho"
    return spearman_summary(df, x, y, by).select(*by, "n", col(rho_col).alias("rho"))


def partial_spearman(
    df: DataFrame, x: str, y: str, z: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the partial rank correlation of ``x`` and ``y``, controlling for ``z``.

    Returns ``by..., n, rho_xy, rho_xz, rho_yz, partial_rho``, using only rows that have all three values.
    """
    rank_cols = {"x": "_r0", "y": "_r1", "z": "_r2"}
    pairwise_rhos = [
        rank_correlation(rank_cols[a], rank_cols[b]).alias(f"rho_{a}{b}")
        for a, b in combinations(rank_cols, 2)
    ]
    unexplained = expr("(1 - rho_xz * rho_xz) * (1 - rho_yz * rho_yz)")
    partial_rho = when(
        unexplained >= _MIN_UNEXPLAINED_VARIANCE,
        expr("rho_xy - rho_xz * rho_yz") / sqrt(unexplained),
    )
    totals = (
        compute_centred_ranks(df, [x, y, z], by)
        .groupBy(*by)
        .agg(expr("count(_r0) AS n"), *pairwise_rhos)
    )
    return totals.withColumn("partial_rho", partial_rho)


def rater_agreement(
    df: DataFrame, raters: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute tie-corrected Kendall's W, which measures how consistently the ``raters`` columns rank the rows.

    Returns ``by..., n, w``, using only rows scored by every rater. ``w`` ranges from 0 to 1, and is null
    if every rater's ratings are constant.
    """
    # Ratings have low cardinality, so ranking distinct combinations is much cheaper than ranking every row.
    rating_counts = materialize(df.groupBy(*by, *raters).agg(expr("count(*) AS _rows")))
    rank_cols = [f"_r{index}" for index in range(len(raters))]
    squared_rank_sums = f"sum(_rows * pow({' + '.join(rank_cols)}, 2))"
    sum_of_squares = " + ".join(f"sum(_rows * {rank} * {rank})" for rank in rank_cols)
    return (
        compute_centred_ranks(rating_counts, raters, by, keep=["_rows"], weight="_rows")
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(_rows) FILTER (WHERE _r0 IS NOT NULL), 0) AS n"),
            expr(
                f"try_divide({squared_rank_sums}, {len(rank_cols)} * ({sum_of_squares})) AS w"
            ),
        )
    )
