"""Approximate quantiles, ranks and rank correlations with bounded error, without sorting or shuffling the rows."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    expr,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from rankloom.functions.values import as_double
from rankloom.operators.kendall import sum_partial_counts, count_grid
from rankloom.operators.spearman import classic_rho
from rankloom.plans.buckets import Buckets, lookup_by_index


def quantile_estimates(
    value: Column | str, shares: Sequence[float], error: float
) -> Column:
    """Aggregate to an array of values whose ranks are within ``error * n`` of the requested quantiles.

    The underlying sketch is small, can be merged across partitions and streaming batches, and has a
    deterministic error bound (Greenwald and Khanna, 2001).
    """
    _check_error(error)
    return percentile_approx(value, _double_array_literal(shares), math.ceil(2 / error))


def approx_quantiles(
    df: DataFrame,
    col: str,
    shares: Sequence[float],
    error: float,
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate quantiles within a rank error. Returns the ``by`` columns and ``q, n, estimate``; ``n`` is exact."""
    value = as_double(df, col)
    estimates = quantile_estimates(value, shares, error).alias("_estimates")
    totals = df.groupBy(*by).agg(count(value).alias("n"), estimates)
    exploded = totals.select(
        "*", posexplode(_double_array_literal(shares)).alias("_index", "q")
    )
    return exploded.select(*by, "q", "n", expr("get(_estimates, _index) AS estimate"))


def approx_ranks(
    df: DataFrame, col: str, error: float, out: str = "rank_share"
) -> DataFrame:
    """Add each row's percentile rank (0 to 1, with ties given half weight), accurate to within ``error``.

    The result is non-decreasing in the value, and equal values get equal ranks.
    """
    _check_error(error)
    ranked, n = _with_bucket_ranks(
        df.withColumn("_value", as_double(df, col)), {"_value": out}, error
    )
    return ranked.withColumn(out, try_divide(out, lit(n))).drop("_value")


def approx_spearman(df: DataFrame, x: str, y: str, error: float) -> DataFrame:
    """Estimate the classic Spearman's rho to within ``error``. Returns ``n, rho_estimate``.

    Each row is assigned its bucket's mean rank, which changes rho by at most twice the fraction of rows in a bucket.
    """
    _check_error(error)
    ranked, _ = _with_bucket_ranks(
        _select_complete_pairs(df, x, y), {"_x": "_rank_x", "_y": "_rank_y"}, error / 2
    )
    totals = ranked.selectExpr(
        "count(*) AS n", "sum((_rank_x - _rank_y) * (_rank_x - _rank_y)) AS sum_d2"
    )
    rho = classic_rho()
    return totals.select("n", when(rho < -1, -1.0).otherwise(rho).alias("rho_estimate"))


def approx_kendall(df: DataFrame, x: str, y: str, error: float) -> DataFrame:
    """Estimate Kendall's tau-a to within ``error``. Returns ``n, tau_estimate``.

    Pairs are counted on a grid of buckets. Only pairs within a bucket of multiple distinct values are missed,
    and their fraction is at most the fraction of rows in an x bucket plus that in a y bucket.
    """
    _check_error(error)
    bucketed, buckets = _assign_buckets(
        _select_complete_pairs(df, x, y), ["_x", "_y"], error / 2
    )
    cells = bucketed.groupBy(expr("_x_bucket AS _x"), expr("_y_bucket AS _y")).agg(
        expr("count(*) AS _weight")
    )
    partial_counts = [
        cells.selectExpr("_weight AS n"),
        *count_grid(cells, [], side=max(map(len, buckets))),
    ]
    tau = "try_divide(double(concordant - discordant), double(n) * (n - 1) / 2) AS tau_estimate"
    return sum_partial_counts(
        partial_counts, [], ["n", "concordant", "discordant"]
    ).selectExpr("n", tau)


def _double_array_literal(shares: Sequence[float]) -> Column:
    return expr(f"array({', '.join(f'{float(share)}D' for share in shares)})")


def _check_error(error: float) -> None:
    if not 0 < error < 1:
        raise ValueError(f"the error must be between 0 and 1, not {error}")


def _select_complete_pairs(df: DataFrame, x: str, y: str) -> DataFrame:
    return df.select(
        as_double(df, x).alias("_x"), as_double(df, y).alias("_y")
    ).dropna()


def _assign_buckets(
    df: DataFrame, cols: Sequence[str], max_fraction: float
) -> tuple[DataFrame, list[Buckets]]:
    """Add ``<col>_bucket`` for each column.

    A bucket with multiple distinct values holds at most ``max_fraction`` of the column's values.
    """
    num_intervals = math.ceil(1.5 / max_fraction)
    splits = df.approxQuantile(
        list(cols),
        [i / num_intervals for i in range(num_intervals + 1)],
        max_fraction / 6,
    )
    buckets = [Buckets.of_doubles(col_splits) for col_splits in splits]
    for name, col_buckets in zip(cols, buckets):
        df = col_buckets.assign(df, [F.col(name)], [f"{name}_bucket"])
    return df, buckets


def _with_bucket_ranks(
    df: DataFrame, output_cols: Mapping[str, str], max_fraction: float
) -> tuple[DataFrame, int]:
    """Add each row's bucket rank: the exact count of values in lower buckets plus half the count in its own.

    All input columns must be null in the same rows. Also returns the number of non-null rows.
    """
    bucketed, buckets = _assign_buckets(df, list(output_cols), max_fraction)
    bucket_cols = [f"{name}_bucket" for name in output_cols]
    sizes = [[0] * len(col_buckets) for col_buckets in buckets]
    exploded = bucketed.dropna(subset=list(output_cols)).select(
        posexplode(array(*bucket_cols))
    )
    for col_index, bucket, size in exploded.groupBy("pos", "col").count().collect():
        sizes[col_index][bucket] = size
    for (name, out), bucket_sizes in zip(output_cols.items(), sizes):
        ranks = [
            running_total - size / 2
            for running_total, size in zip(accumulate(bucket_sizes), bucket_sizes)
        ]
        bucketed = bucketed.withColumn(
            out,
            when(isnotnull(name), lookup_by_index(ranks, f"{name}_bucket", "double")),
        )
    return bucketed.drop(*bucket_cols), sum(sizes[0])
