"""Exact order statistics: medians, quantiles and the values at given sorted positions.

Large groups are never fully sorted. They are split into slabs (value ranges) whose row counts identify
the slabs containing the target positions, and only those slabs are shuffled. Positions are assigned by
a window function, which unlike Spark's ``median`` can spill to disk.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    asc_nulls_last,
    coalesce,
    count_if,
    explode,
    expr,
    isnan,
    isnull,
    lit,
    sort_array,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType, FloatType, NumericType

from rankloom.functions.values import (
    as_double,
    as_comparable,
    median_of_sorted,
    midpoint,
    check_name_collisions,
    require_numeric,
)
from rankloom.plans.buckets import constant_array, lookup_by_index
from rankloom.plans.joins import union_all
from rankloom.plans.slabs import SLAB, plan_slab_layouts, is_split, compute_slab_sizes
from rankloom.plans.workspace import materialize_if_nondeterministic

#: The positions of the two middle values, which coincide for odd ``n``.
MEDIAN_POSITIONS = {"lower_middle": "(n - 1) div 2", "upper_middle": "n div 2"}

# Smaller slabs mean that more groups are split and fewer of their rows are shuffled.
_SLABS_PER_TASK = 96


def values_at(
    df: DataFrame, col: str, positions: Mapping[str, str | int], by: Sequence[str] = ()
) -> DataFrame:
    """Return the values at named 0-based positions in each group's ascending order.

    A position is an integer or a SQL expression in ``n``, the group's count of non-missing values,
    e.g. ``{"largest": "n - 1"}``. Returns ``by..., n`` and one column per name, with the same type as
    ``col``. The column is null where the position is out of range.
    """
    check_name_collisions(by, *positions)
    candidates = _SelectionCandidates(df, col, list(positions.values()), by)
    value_aggs = [
        expr(f"max(if({_covers_position_sql(position)}, _value, NULL)) AS {name}")
        for name, position in positions.items()
    ]
    return (
        candidates.hits()
        .groupBy(*by)
        .agg(expr("coalesce(max(n), 0) AS n"), *value_aggs)
    )


def order_statistic(
    df: DataFrame, col: str, positions: Sequence[str | int], by: Sequence[str] = ()
) -> DataFrame:
    """Return the values at the given positions in long format: ``by..., position, value``.

    Positions are specified as in :func:`values_at`. Each one that exists in a group yields one row.
    """
    if not positions or any(
        isinstance(position, int) and position < 0 for position in positions
    ):
        raise ValueError("positions must be given and cannot be negative")
    check_name_collisions(by, "position", "value")
    matched_runs = _SelectionCandidates(df, col, positions, by).hits()
    exploded_df = matched_runs.withColumn(
        "position", expr(f"explode(array_distinct({_positions_array_sql(positions)}))")
    )
    return exploded_df.filter(_covers_position_sql("position")).select(
        *by, "position", expr("_value AS value")
    )


def with_median(middles: DataFrame, out: str = "median") -> DataFrame:
    """Add the median to a result of :func:`values_at` that includes ``MEDIAN_POSITIONS``."""
    check_name_collisions(middles.columns, out)
    return middles.withColumn(
        out, midpoint(*MEDIAN_POSITIONS, middles.schema["lower_middle"].dataType)
    )


def median(
    df: DataFrame, col: str, by: Sequence[str] = (), out: str = "median"
) -> DataFrame:
    """Compute the exact median for groups of any size: ``by..., n, median``.

    The median is the middle value, or the mean of the middle two, as a double. A group with only
    missing values has ``n`` 0 and a null median, as does an empty input without grouping keys.
    """
    require_numeric(df, col)
    return with_median(values_at(df, col, MEDIAN_POSITIONS, by), out).drop(
        *MEDIAN_POSITIONS
    )


def median_rollup(df: DataFrame, col: str, by: Sequence[str]) -> DataFrame:
    """Compute exact medians for every prefix of ``by`` in one job: ``depth, by..., n, median``.

    ``depth`` is the number of keys that a row is grouped by; the others are null. Every level is
    computed from the raw values, never from finer-grained medians, and the grand total always has a row.
    """
    levels_df = df.withColumn("depth", explode(lit(list(range(len(by) + 1)))))
    levels_df = levels_df.withColumns(
        {key: when(F.col("depth") > index, F.col(key)) for index, key in enumerate(by)}
    )
    grand_total_df = df.sparkSession.range(1, numPartitions=1).selectExpr("0 AS depth")
    return median(
        levels_df.unionByName(grand_total_df, allowMissingColumns=True),
        col,
        ["depth", *by],
    )


def column_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute the exact medians of several columns in one job: ``column_name, n, n_missing, median``."""
    numeric_df = df.select(*[as_double(df, name).alias(name) for name in cols])
    medians_df = median(
        numeric_df.unpivot([], list(cols), "column_name", "value"),
        "value",
        ["column_name"],
    )
    null_counts_df = numeric_df.agg(
        *[count_if(isnull(name)).alias(name) for name in cols]
    )
    return (
        null_counts_df.unpivot([], list(cols), "column_name", "n_missing")
        .join(medians_df, "column_name", "left")
        .selectExpr("column_name", "coalesce(n, 0) AS n", "n_missing", "median")
    )


def array_median(df: DataFrame, col: str, out: str = "median") -> DataFrame:
    """Add ``n`` and the exact median of the array in each row, ignoring null and NaN elements."""
    data_type = df.schema[col].dataType
    if not (
        isinstance(data_type, ArrayType)
        and isinstance(data_type.elementType, NumericType)
    ):
        raise TypeError(
            f"column {col!r} has type {data_type.simpleString()}, but an array of numbers is needed"
        )
    is_float = isinstance(data_type.elementType, (FloatType, DoubleType))
    valid_items = (
        F.filter(col, lambda item: item.isNotNull() & ~isnan(item))
        if is_float
        else array_compact(col)
    )
    count = expr("bigint(coalesce(array_size(_sorted), 0))")
    return (
        df.withColumn("_sorted", sort_array(valid_items))
        .withColumns(
            {"n": count, out: median_of_sorted("_sorted", data_type.elementType)}
        )
        .drop("_sorted")
    )


def weighted_median(
    df: DataFrame, col: str, weight: str, by: Sequence[str] = (), out: str = "median"
) -> DataFrame:
    """Compute the exact median, counting each row ``weight`` times: ``by..., n, total_weight, median``.

    Weights must be integers. Rows with a missing value or without a positive weight are excluded.
    """
    require_numeric(df, col)
    valid_df = df.filter(as_comparable(df, col).isNotNull() & (F.col(weight) > 0))
    middle_aggs = [
        expr(f"max(if({_covers_position_sql(position)}, _value, NULL)) AS {name}")
        for name, position in MEDIAN_POSITIONS.items()
    ]
    count_aggs = expr("coalesce(max(_rows), 0) AS n"), expr(
        "coalesce(max(n), 0) AS total_weight"
    )
    totals_df = (
        _SelectionCandidates(valid_df, col, list(MEDIAN_POSITIONS.values()), by, weight)
        .hits()
        .groupBy(*by)
        .agg(*count_aggs, *middle_aggs)
    )
    return with_median(totals_df, out).drop(*MEDIAN_POSITIONS)


def quantiles(
    df: DataFrame, col: str, shares: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact named quantiles, such as ``{"p95": 0.95}``: ``by..., n`` and one double per name.

    Quantile ``q`` is at position ``(n - 1) * q``, linearly interpolated between adjacent values.
    """
    require_numeric(df, col)
    positions, quantile_cols = {}, []
    for index, (name, probability) in enumerate(shares.items()):
        numerator, denominator = _to_fraction(probability).as_integer_ratio()
        scaled_sql = _multiply_count_sql("(n - 1)", numerator)
        low = f"_low{index}"
        high = f"_high{index}"
        positions |= {
            low: f"{scaled_sql} div {denominator}",
            high: f"({scaled_sql} + {denominator - 1}) div {denominator}",
        }
        quantile_cols.append(
            _between(
                low, high, f"(double({scaled_sql} % {denominator}) / {denominator})"
            ).alias(name)
        )
    return values_at(df, col, positions, by).select(*by, "n", *quantile_cols)


def trimmed_means(
    df: DataFrame, col: str, share: float = 0.1, by: Sequence[str] = ()
) -> DataFrame:
    """Compute trimmed and winsorized means with ``k = floor(n * share)`` values in each tail.

    Returns ``by..., n, low_cut, high_cut, trimmed_mean, winsorized_mean``. The trimmed mean excludes the
    tails; the winsorized mean clips them to ``low_cut`` and ``high_cut``, the min and max retained values.
    """
    ratio = _to_fraction(share)
    if ratio >= Fraction(1, 2):
        raise ValueError(f"the share to trim must be below 0.5, not {share}")
    k = f"({_multiply_count_sql('n', ratio.numerator)} div {ratio.denominator})"
    candidates = _SelectionCandidates(
        df.select(*by, as_double(df, col).alias("_value")),
        "_value",
        [k, f"n - 1 - {k}"],
        by,
    )
    runs = union_all([candidates.runs(), candidates.unsorted_rest()])
    trimmed_runs = runs.withColumn(
        "_kept", expr(f"least(_before + _size, n - {k}) - greatest(_before, {k})")
    )
    totals_df = (
        trimmed_runs.filter("_kept > 0 OR n = 0")
        .groupBy(*by)
        .agg(
            expr("coalesce(max(n), 0) AS n"),
            expr(f"max({k}) AS _k"),
            expr("min(_value) AS low_cut"),
            expr("max(_value) AS high_cut"),
            expr("sum(_value * _kept) AS _total"),
        )
    )
    return totals_df.withColumns(
        {
            "trimmed_mean": expr("try_divide(_total, n - 2 * _k)"),
            "winsorized_mean": expr(
                "try_divide(_total + if(_k > 0, _k * low_cut + _k * high_cut, 0), n)"
            ),
        }
    ).drop("_k", "_total")


class _SelectionCandidates:
    """Candidate values of ``col`` for the target positions: all of an unsplit group, a subset of a split one.

    A run is a row ``by..., n, _value, _before, _size`` whose value spans ``_size`` positions starting at
    ``_before``. With ``weight``, positions and ``n`` are weighted, and ``_rows`` is the group's row count.
    """

    def __init__(
        self,
        df: DataFrame,
        col: str,
        positions: Sequence[str | int],
        by: Sequence[str],
        weight: str | None = None,
    ):
        check_name_collisions(by, "n")
        weight_cols = [F.col(weight).alias("_weight")] if weight else []
        self.values = materialize_if_nondeterministic(
            df.select(*by, as_comparable(df, col).alias("_value"), *weight_cols)
        )
        self.positions = positions
        self.weighted = weight is not None
        layouts = plan_slab_layouts(
            self.values, [["_value"]], by, per_task=_SLABS_PER_TASK
        )
        sized_layouts = compute_slab_sizes(
            self.values, layouts, [None, "_weight"] if weight else [None]
        )
        self.counted = sized_layouts[0]
        self.slabs = sized_layouts[-1]
        self.wanted = self._wanted_slabs() if self.slabs.groups else set()

    def runs(self) -> DataFrame:
        """Return the runs of unsplit groups and target slabs. ``_first`` flags one run of each."""
        layout = self.slabs
        tied_slabs = {slab for slab in self.wanted if slab % 2}
        window = layout.window().orderBy(asc_nulls_last("_value"))
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        weight_agg = F.sum("_weight") if self.weighted else F.count("_value")
        run_size = expr(
            "bigint(_weight)" if self.weighted else "bigint(_value IS NOT NULL)"
        )
        runs = layout.gather(
            self.values, only=~is_split() | self._among(self.wanted - tied_slabs)
        ).select(
            *layout.by,
            "_value",
            coalesce(layout.group_size(), weight_agg.over(full_window)).alias("n"),
            coalesce(
                self.counted.group_size(), F.count("_value").over(full_window)
            ).alias("_rows"),
            (layout.size_before() + weight_agg.over(running_window) - run_size).alias(
                "_before"
            ),
            run_size.alias("_size"),
            (weight_agg.over(running_window) == run_size).alias("_first"),
        )
        if not tied_slabs:
            return runs
        # A tied slab is a single run whose value is its boundary, so its rows do not need to be read.
        return runs.union(
            self._located(
                layout.cut_rows(self.values, tied_slabs), layout.slab_size()
            ).select(runs.columns)
        )

    def hits(self) -> DataFrame:
        """Return the runs that cover a target position, keeping at least one run per group."""
        positions_sql = _positions_array_sql(self.positions)
        covers_sql = (
            f"exists({positions_sql}, p -> {_covers_position_sql('p')})"
            if self.weighted
            else f"array_contains({positions_sql}, _before)"
        )
        # Wrap the predicate in a generator so the optimizer does not inline the ``n`` lookup for every position.
        return (
            self.runs()
            .withColumn("_hit", expr(f"explode(array(_first OR {covers_sql}))"))
            .filter("_hit")
        )

    def unsorted_rest(self) -> DataFrame:
        """Return the rows of non-target slabs, each as a run at its slab's start position."""
        remaining_df = self.slabs.assign(self.values).filter(
            is_split() & ~self._among(self.wanted)
        )
        return self._located(remaining_df, expr("bigint(_value IS NOT NULL)"))

    def _located(self, assigned_df: DataFrame, run_size: Column) -> DataFrame:
        total_cols = {"n": self.slabs.group_size(), "_rows": self.counted.group_size()}
        return assigned_df.withColumns(
            {
                **total_cols,
                "_before": self.slabs.size_before(),
                "_size": run_size,
                "_first": lit(True),
            }
        )

    def _among(self, slab_ids: set[int]) -> Column:
        return lookup_by_index(
            [slab in slab_ids for slab in range(self.slabs.count)], SLAB, "boolean"
        )

    def _wanted_slabs(self) -> set[int]:
        """Find the slab containing or nearest to each target position. Every group gets at least one."""
        end_offsets = [
            list(accumulate(self.slabs.sizes[group.start : group.stop]))
            for group in self.slabs.groups
        ]
        counts_sql = constant_array(
            [str(offsets[-1]) for offsets in end_offsets], "bigint"
        )
        query = f"SELECT transform({counts_sql}, n -> {_positions_array_sql(self.positions)}) FROM VALUES (0)"
        [[targets]] = self.values.sparkSession.sql(query).collect()
        target_slabs = set()
        for group, group_ends, group_targets in zip(
            self.slabs.groups, end_offsets, targets
        ):
            n = group_ends[-1]
            clamped_targets = [
                min(max(target or 0, 0), n - 1) for target in group_targets
            ]
            target_slabs.update(
                [group[bisect_right(group_ends, target)] for target in clamped_targets]
                if n
                else group
            )
        return target_slabs


def _positions_array_sql(positions: Sequence[str | int]) -> str:
    return f"array({', '.join(f'bigint({position})' for position in positions)})"


def _covers_position_sql(position: str | int) -> str:
    """Build a SQL predicate that checks whether a run covers a position."""
    return f"({position}) >= _before AND ({position}) < _before + _size"


def _to_fraction(share: float) -> Fraction:
    """Convert a float such as 1/3 or 0.9999996 to a simple fraction so that positions are exact."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share must be from 0 to 1, not {share}")
    approximations = [
        Fraction(share).limit_denominator(10**digits) for digits in range(19)
    ]
    return next(
        (ratio for ratio in approximations if float(ratio) == share), approximations[-1]
    )


def _multiply_count_sql(count: str, factor: int) -> str:
    """Build SQL to multiply a row count exactly, using decimals if the result could overflow 64 bits."""
    return (
        f"{count} * {factor}"
        if factor <= 1000
        else f"cast({count} AS decimal(18, 0)) * {factor}"
    )


def _between(low: str, high: str, fraction: str) -> Column:
    """Linearly interpolate from ``low`` to ``high`` by ``fraction``, clamping the result to that range."""
    low, high = f"double({low})", f"double({high})"
    interpolation_sql = f"least(greatest({low} * (1 - {fraction}) + {high} * {fraction}, {low}), {high})"
    return expr(
        f"CASE WHEN {low} = {high} THEN {low} WHEN NOT isnan({low} + {high}) THEN {interpolation_sql} END"
    )
