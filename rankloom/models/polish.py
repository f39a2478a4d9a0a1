"""Tukey's median polish: decompose a two-way table into row effects, column effects and residuals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import collect_list, expr, lit, sort_array

from rankloom.functions.values import as_double, median_of_sorted
from rankloom.operators.order import median
from rankloom.plans.joins import join_lookup
from rankloom.plans.workspace import materialize


def median_polish(
    cells: DataFrame,
    col: str,
    row_keys: Sequence[str],
    column_keys: Sequence[str],
    iterations: int,
) -> DataFrame:
    """Add ``row_effect``, ``column_effect`` and ``residual``, which sum to the value of each cell.

    Each iteration moves the median residual of each row into its effect, then does the same for each column.
    Missing cells are ignored. A column of the two-way table may be any length, but each row is collected
    into an array and must be short, such as a series with one cell per week.
    """
    row_window = Window.partitionBy(*row_keys)
    initial_cols = {
        "row_effect": lit(0.0),
        "column_effect": lit(0.0),
        "residual": as_double(cells, col),
    }
    table = cells.withColumns(initial_cols)
    for _ in range(iterations):
        table = table.withColumn(
            "_row", sort_array(collect_list("residual").over(row_window))
        )
        table = table.withColumn("_median", median_of_sorted("_row")).drop("_row")
        table = materialize(_sweep_median(table, "row_effect"))
        medians = materialize(
            median(table, "residual", column_keys, out="_median").drop("n")
        )
        table = _sweep_median(join_lookup(table, medians, column_keys), "column_effect")
    return table


def _sweep_median(table: DataFrame, effect_col: str) -> DataFrame:
    updates = {
        effect_col: expr(f"{effect_col} + _median"),
        "residual": expr("residual - _median"),
    }
    return table.withColumns(updates).drop("_median")
