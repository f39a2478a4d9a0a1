"""Chatterjee's xi (2021), which detects dependence that monotonic correlations miss, such as a U shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag

from rankloom.functions.values import complete_or_null, check_name_collisions
from rankloom.operators.ranks import sorted_index, with_rank_counts
from rankloom.plans.joins import union_all
from rankloom.plans.slabs import MIN_SLAB_ROWS, get_max_slab_rows
from rankloom.plans.workspace import materialize


def chatterjee_xi(
    df: DataFrame, x: str, y: str, tiebreak: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Measure the degree to which ``y`` is a function of ``x`` in each group, over the rows with both values.

    Returns the ``by`` columns and ``n, xi``. ``xi`` is near 0 for independent columns, near 1 when the ranks of ``y``
    change little between consecutive ``x`` values, and null when ``y`` is constant. Ties in ``x`` are broken by
    ``tiebreak``, which should uniquely identify a row.
    """
    check_name_collisions(by, "n", "xi")
    rows = df.select(*by, *tiebreak, *complete_or_null(df, x, y)).toDF(
        *by, *tiebreak, "_x", "_y"
    )
    rank_counts = with_rank_counts(rows.filter("_x IS NOT NULL"), "_y", by)
    terms = "_below + _equal AS _rank", "double(_below) * (_n - _below) AS _spread"
    ranked = rank_counts.selectExpr(*by, *tiebreak, "_x", *terms)
    ordered = sorted_index(materialize(ranked), "_x", by, tiebreak, out="_at")

    # Chunk the rows to bound the window partition size. Copy each chunk's last row into the next for lag().
    chunk_size = get_max_slab_rows(df.sparkSession, MIN_SLAB_ROWS)
    chunked = ordered.withColumn(
        "_stretch",
        expr(f"explode(sequence(_at div {chunk_size}, (_at + 1) div {chunk_size}))"),
    )
    rank_diff = F.abs(
        col("_rank")
        - lag("_rank").over(Window.partitionBy(*by, "_stretch").orderBy("_at"))
    )
    rank_diffs = chunked.withColumn("_jump", rank_diff.cast("double")).filter(
        f"_stretch = _at div {chunk_size}"
    )
    return (
        union_all(
            [
                rank_diffs.select(*by, "_jump", "_spread"),
                rows.filter("_x IS NULL").select(*by),
            ]
        )
        .groupBy(*by)
        .agg(
            expr("count(_spread) AS n"),
            expr("1 - try_divide(count(_spread) * sum(_jump), 2 * sum(_spread)) AS xi"),
        )
    )
