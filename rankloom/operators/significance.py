"""Nonparametric tests and confidence intervals, computed from exact ranks and pair counts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc_nulls_first,
    expr,
    greatest,
    isnotnull,
    java_method,
    least,
    lit,
    struct,
    when,
)

from rankloom.functions.values import (
    as_double,
    as_comparable,
    complete_or_null,
    require_numeric,
)
from rankloom.operators.kendall import concordance_counts, pair_measure
from rankloom.operators.order import (
    MEDIAN_POSITIONS,
    values_at,
    weighted_median,
    with_median,
)
from rankloom.operators.ranks import (
    average_ranks,
    with_running_totals,
    with_rank_counts,
)
from rankloom.operators.spearman import spearman_summary
from rankloom.plans.buckets import lookup_by_index
from rankloom.plans.joins import join_lookup, join_null_safe
from rankloom.plans.slabs import SLAB, plan_slab_layouts
from rankloom.plans.workspace import materialize

# Two-sided 5% critical value of the standard normal distribution, to six and two decimal places.
Z_95 = 1.959964
_TREND_Z = 1.96

# The normal approximation is unreliable for p-values below this.
_SMALLEST_P = 1e-15


def median_confidence_interval(
    df: DataFrame, col: str, by: Sequence[str] = (), z: float = Z_95
) -> DataFrame:
    """Compute the median and its confidence interval: ``by..., n, median, ci_low, ci_high``.

    The bounds are the k-th smallest and k-th largest values, where ``k = floor((n - z * sqrt(n)) / 2)``.
    They are null if the group is so small that k is less than 1.
    """
    require_numeric(df, col)
    k = f"floor((n - {z!r}D * sqrt(n)) / 2)"
    order_stats = values_at(
        df, col, {**MEDIAN_POSITIONS, "ci_low": f"{k} - 1", "ci_high": f"n - {k}"}, by
    )
    return with_median(order_stats).select(*by, "n", "median", "ci_low", "ci_high")


def rank_sum_test(
    df: DataFrame, col: str, is_second: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run the Mann-Whitney U test, comparing rows where ``is_second`` is true with rows where it is false.

    Returns ``by..., n_first, n_second, u, auc, z`` for groups containing both samples. ``u`` counts the pairs
    in which the second value is greater, with ties counting as half. ``z`` has a tie correction but no
    continuity correction, and is null if all values are equal.
    """
    values_df = df.select(
        *by, as_comparable(df, col).alias("_value"), is_second.alias("_second")
    )
    ranked = average_ranks(
        values_df.dropna(subset=["_value", "_second"]),
        {"_value": "_rank"},
        by,
        centred=True,
    )
    totals = ranked.groupBy(*by).agg(
        expr("count_if(NOT _second) AS n_first"),
        expr("count_if(_second) AS n_second"),
        expr("sum(if(_second, _rank, 0)) AS _excess"),
        expr("avg(_rank * _rank) AS _variance"),
    )
    n_pairs = "(double(n_first) * n_second)"
    return totals.filter("n_first > 0 AND n_second > 0").select(
        *by,
        "n_first",
        "n_second",
        expr(f"{n_pairs} / 2 + _excess AS u"),
        expr(f"({n_pairs} / 2 + _excess) / {n_pairs} AS auc"),
        expr(
            f"try_divide(_excess, sqrt({n_pairs} * _variance / (n_first + n_second - 1))) AS z"
        ),
    )


def signed_rank_test(
    df: DataFrame, before: str, after: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run the Wilcoxon signed-rank test on paired values: ``by..., n, n_nonzero, median_change, w_plus, z``.

    Zero changes count towards ``n`` and the median but are not ranked. The rest are ranked by absolute
    value, and ``w_plus`` is the rank sum of the increases. ``z`` has a tie correction but no continuity
    correction, and is null if all changes are zero.
    """
    change = (as_double(df, after) - as_double(df, before)).alias("_change")
    changes = df.select(*by, change).filter(
        "NOT isnan(_change) AND _change IS NOT NULL"
    )
    counts = materialize(changes.groupBy(*by, "_change").agg(expr("count(*) AS _rows")))
    abs_changes = counts.withColumn("_size", expr("nullif(abs(_change), 0)"))
    rank_sums = (
        average_ranks(abs_changes, {"_size": "_rank"}, by, weight="_rows")
        .groupBy(*by)
        .agg(
            expr("coalesce(sum(_rows) FILTER (WHERE _change != 0), 0) AS n_nonzero"),
            expr(
                "coalesce(sum(_rows * _rank) FILTER (WHERE _change > 0), 0) AS w_plus"
            ),
            expr(
                "try_divide(sum(_rows * _rank * sign(_change)), sqrt(sum(_rows * _rank * _rank))) AS z"
            ),
        )
    )
    medians = weighted_median(counts, "_change", "_rows", by, out="median_change")
    joined = join_null_safe(medians, rank_sums, by)
    return joined.select(
        *by, expr("total_weight AS n"), "n_nonzero", "median_change", "w_plus", "z"
    )


def kruskal_wallis_test(df: DataFrame, col: str, group: str) -> DataFrame:
    """Run the Kruskal-Wallis test for group differences on pooled ranks: ``group, n, mean_rank, h``.

    ``h`` is the overall tie-corrected test statistic, repeated on every row. It is null if all
    values are equal.
    """
    values_df = df.select(group, as_comparable(df, col).alias("_value")).filter(
        "_value IS NOT NULL"
    )
    group_stats = materialize(
        average_ranks(values_df, {"_value": "_rank"}, centred=True, count="_total")
        .groupBy(group)
        .agg(
            expr("count(*) AS n"),
            expr("avg(_rank + (_total + 1) / 2) AS mean_rank"),
            expr("sum(_rank) * avg(_rank) AS _between"),
            expr("sum(_rank * _rank) AS _overall"),
        )
    )
    statistic_df = group_stats.selectExpr(
        "try_divide((sum(n) - 1) * sum(_between), sum(_overall)) AS h"
    )
    return join_lookup(group_stats.drop("_between", "_overall"), statistic_df, on=[])


def trend_test(
    df: DataFrame, col: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run the Mann-Kendall test for a monotonic trend: ``by..., n, s, var_s, z, trend``.

    The ``order`` columns define the time order and must be unique within a group. ``s`` is the number of
    increasing pairs minus the number of decreasing pairs, as a decimal. ``z`` has tie and continuity
    corrections. ``trend`` is ``rising`` or ``falling`` if significant at the 5% level, otherwise ``none``.
    """
    series_df = _select_time_series(df, col, order, by)
    counts = concordance_counts(series_df, "_time", "_value", by).withColumn(
        "s", expr("concordant - discordant")
    )

    def build_variance_term(size: str) -> str:
        return f"double({size}) * ({size} - 1) * (2 * {size} + 5)"

    tie_corrections = (
        series_df.groupBy(*by, "_value")
        .count()
        .groupBy(*by)
        .agg(expr(f"sum({build_variance_term('count')}) AS _ties"))
    )
    return (
        join_null_safe(counts, tie_corrections, by)
        .select(
            *by, "n", "s", expr(f"({build_variance_term('n')} - _ties) / 18 AS var_s")
        )
        .withColumn("z", expr("try_divide(s - sign(s), sqrt(var_s))"))
        .withColumn(
            "trend",
            expr(f"if(abs(z) > {_TREND_Z}, if(z > 0, 'rising', 'falling'), 'none')"),
        )
    )


def change_point_test(
    df: DataFrame, col: str, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Run Pettitt's change-point test for a level shift: ``by..., n, n_before, order..., k, p_value``.

    Each split point is scored as the increasing minus the decreasing pairs that span it. The change point
    is the earliest split with the largest absolute score, and ``k`` is its signed score, as a decimal.
    ``n_before`` counts the rows before the split, and the ``order`` columns (see :func:`trend_test`)
    identify the last of those rows. ``n_before`` and the ``order`` columns are null if all values are equal.
    """
    # The score is -2 times the sum of the centred ranks before the split, so one running sum scores every split.
    ranked = average_ranks(
        _select_time_series(df, col, order, by), {"_value": "_rank"}, by, centred=True
    )
    increments = materialize(
        ranked.select(*by, "_time", expr("bigint(-2 * _rank) AS _rises"))
    )
    # The sums grow quadratically with the row count, so sum the high and low bits separately to avoid overflow.
    increment_parts = increments.withColumns(
        {"_high": expr(f"_rises div {2**20}"), "_low": expr(f"_rises % {2**20}")}
    )
    running_totals = with_running_totals(
        increment_parts,
        "_time",
        {"_rows": None, "_highs": "_high", "_lows": "_low"},
        by,
    )
    running_totals = running_totals.withColumn(
        "_k", expr(f"cast(_highs AS decimal(20, 0)) * {2**20} + _lows")
    )
    best_split = expr(
        "max(struct(abs(_k), -_rows AS earliest, _k AS k, _time AS time)) AS _cut"
    )
    return (
        running_totals.groupBy(*by)
        .agg(expr("count(*) AS n"), best_split)
        .select(
            *by,
            "n",
            expr("if(_cut.k = 0, NULL, -_cut.earliest) AS n_before"),
            *[
                expr(f"if(_cut.k = 0, NULL, _cut.time.{name}) AS {name}")
                for name in order
            ],
            "_cut.k",
            expr(
                "least(1, 2 * exp(try_divide(-6 * pow(_cut.k, 2), pow(n, 3) + pow(n, 2)))) AS p_value"
            ),
        )
    )


def distribution_distance(
    df: DataFrame, col: str, is_second: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between the two samples defined by ``is_second``.

    Returns ``by..., n_first, n_second, distance`` for groups containing both samples. The distance is the
    maximum absolute difference between the empirical CDFs, so it also detects changes in spread or shape.
    """
    indicators = {"_first": (~is_second).cast("int"), "_second": is_second.cast("int")}
    values_df = (
        df.withColumns(indicators)
        .select(*by, col, *indicators)
        .dropna(subset=[col, *indicators])
    )
    running_totals = with_running_totals(
        values_df, col, {"_a": "_first", "_b": "_second"}, by
    )
    return (
        running_totals.filter("_a_total > 0 AND _b_total > 0")
        .groupBy(*by, expr("_a_total AS n_first"), expr("_b_total AS n_second"))
        .agg(expr("max(abs(_a / _a_total - _b / _b_total)) AS distance"))
    )


def screen_correlations(
    df: DataFrame, x: str, y: str, by: Sequence[str], min_rows: int = 10
) -> DataFrame:
    """Test Spearman's rho for significance in each group: ``by..., n, rho_tie_corrected, p_value, q_value``.

    A group is tested if it has at least ``min_rows`` complete rows and neither column is constant. The
    two-sided ``p_value`` uses the normal approximation, and ``q_value`` adjusts it for multiple testing.
    """
    correlations = spearman_summary(df, x, y, by).filter(
        f"n >= {min_rows} AND rho_tie_corrected IS NOT NULL"
    )
    p_value = greatest(
        two_sided_p(expr("rho_tie_corrected * sqrt(n - 1)")), lit(_SMALLEST_P)
    )
    return with_q_values(
        materialize(
            correlations.select(*by, "n", "rho_tie_corrected", p_value.alias("p_value"))
        ),
        "p_value",
    )


def screen_kendall(
    df: DataFrame, x: str, y: str, by: Sequence[str], min_rows: int = 10
) -> DataFrame:
    """Test Kendall's tau-b per group, as in :func:`screen_correlations`: ``by..., n, tau_b, z, p_value, q_value``.

    ``z`` is corrected for ties in both columns, but has no continuity correction.
    """

    def build_triple_count(size: str) -> str:
        return f"cast({size} AS decimal(38, 0)) * ({size} - 1) * ({size} - 2)"

    points = (
        df.select(*by, *complete_or_null(df, x, y))
        .toDF(*by, "_x", "_y")
        .filter("_x IS NOT NULL")
    )
    correlations = concordance_counts(points, "_x", "_y", by).select(
        "*", pair_measure("tau_b")
    )
    for axis in ("_x", "_y"):
        tied_triples = points.groupBy(*by, axis).agg(
            expr(f"{build_triple_count('count(*)')} AS _triples")
        )
        correlations = join_null_safe(
            correlations,
            tied_triples.groupBy(*by).agg(F.sum("_triples").alias(axis)),
            by,
        )
    pair_variance = "2 * double(concordant + discordant + tied_x) * double(concordant + discordant + tied_y) / n / (n - 1)"
    triple_variance = f"double({build_triple_count('n')} - _x) * double({build_triple_count('n')} - _y) / 9 / greatest(double({build_triple_count('n')}), 1)"
    z = expr(
        f"double(concordant - discordant) / sqrt({pair_variance} + {triple_variance}) AS z"
    )
    z_scores = correlations.filter(f"n >= {min_rows} AND tau_b IS NOT NULL").select(
        *by, "n", "tau_b", z
    )
    p_value = greatest(two_sided_p(F.col("z")), lit(_SMALLEST_P))
    return with_q_values(
        materialize(z_scores.withColumn("p_value", p_value)), "p_value"
    )


def two_sided_p(z: Column) -> Column:
    """Return the two-sided p-value of ``z`` under the standard normal distribution.

    Spark SQL has no error function, so this calls ``erfc`` from Apache Commons Math, which ships with Spark.
    """
    p_value = java_method(
        lit("org.apache.commons.math3.special.Erf"), lit("erfc"), F.abs(z) / 2**0.5
    )
    return when(z.isNotNull(), p_value.cast("double"))


def with_q_values(df: DataFrame, p_value: str, out: str = "q_value") -> DataFrame:
    """Add p-values adjusted for the false discovery rate (Benjamini and Hochberg, 1995).

    The q-value is the minimum of ``p * tests / rank`` over the current and all larger p-values. This
    running minimum is computed within each slab, then combined with the minimum of all subsequent slabs.
    """
    adjusted = F.col(p_value) * F.col("_n") / expr("_below + _equal")
    adjusted_df = materialize(
        with_rank_counts(df, p_value).select(*df.columns, adjusted.alias(out))
    )
    [layout] = plan_slab_layouts(adjusted_df, [[p_value]])
    slab_mins = [float("inf")] * (layout.count + 1)
    if layout.groups:
        for slab, value in (
            layout.assign(adjusted_df.dropna(subset=out))
            .groupBy(SLAB)
            .agg(F.min(out))
            .collect()
        ):
            slab_mins[slab] = value
    suffix_mins = list(accumulate(reversed(slab_mins), min))[::-1]
    running_min = F.min(out).over(layout.window().orderBy(desc_nulls_first(p_value)))
    q_value = when(
        isnotnull(out),
        least(running_min, lookup_by_index(suffix_mins[1:], SLAB, "double")),
    )
    return layout.gather(adjusted_df).select(*df.columns, q_value.alias(out))


def _select_time_series(
    df: DataFrame, col: str, order: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Select ``by..., _time, _value``, dropping rows where ``col`` or any ``order`` column is missing."""
    time = struct(*order).alias("_time")
    value = as_comparable(df, col).alias("_value")
    return df.dropna(subset=[col, *order]).select(*by, time, value)
