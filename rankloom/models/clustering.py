"""K-medians clustering, which uses coordinate-wise medians for robustness to outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    median,
    posexplode,
    row_number,
)

from rankloom.functions.values import as_double, is_finite
from rankloom.operators.order import values_at
from rankloom.plans.buckets import lookup_by_index
from rankloom.plans.slabs import SLAB, plan_slab_layouts, is_tied
from rankloom.plans.workspace import materialize

Centre = tuple[float, float]

_SLABS_PER_TASK = 64


def k_medians(df: DataFrame, x: str, y: str, k: int, iterations: int) -> DataFrame:
    """Cluster the rows with finite ``x`` and ``y``, returning ``cluster_no, n, center_x, center_y``.

    Centres are initialised to ``k`` evenly spaced points in ``(x, y)`` sort order. Each iteration assigns
    every point to its nearest centre and updates each non-empty cluster's centre to its exact medians.
    ``n`` is the cluster size in the last assignment. The result is empty if there are no valid points.

    Points are bucketed into x and y slabs (value ranges) once, for all clusters and iterations. Each iteration
    then counts each cluster's points per slab, and sorts only the slabs that contain its medians.
    """
    if k < 1 or iterations < 1:
        raise ValueError("k and the number of iterations must be positive")
    points = df.filter(is_finite(x, y)).select(
        as_double(df, x).alias("x"), as_double(df, y).alias("y")
    )
    positions = {f"start{j}": f"{2 * j + 1} * n div {2 * k}" for j in range(k)}
    [[n, *initial_centres]] = values_at(
        points.selectExpr("struct(x, y) AS point"), "point", positions
    ).collect()
    if not n:
        return points.selectExpr(
            "0 AS cluster_no", "0L AS n", "x AS center_x", "y AS center_y"
        )

    x_layout, y_layout = plan_slab_layouts(
        points, [["x"], ["y"]], per_task=_SLABS_PER_TASK
    )
    bucketed = materialize(y_layout.assign(x_layout.assign(points, "slab_x"), "slab_y"))
    centres = [tuple(centre) for centre in initial_centres]
    for _ in range(iterations):
        assigned = _with_nearest_centre(bucketed, centres)
        medians = (
            _medians_by_slab(assigned)
            if x_layout.groups
            else _medians_of_small_input(assigned)
        )
        updated = [
            (medians.get(2 * j, old_x), medians.get(2 * j + 1, old_y))
            for j, (old_x, old_y) in enumerate(centres)
        ]
        if updated == centres:
            break
        centres = updated

    sizes = array(*[expr(f"count_if(cluster = {j})") for j in range(k)])
    counts = assigned.agg(posexplode(sizes).alias("cluster_no", "n"))
    by_axis = zip(("center_x", "center_y"), zip(*centres))
    return counts.withColumns(
        {
            name: lookup_by_index(values, "cluster_no", "double")
            for name, values in by_axis
        }
    )


def _with_nearest_centre(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the nearest ``cluster`` by Manhattan distance, breaking ties by lowest index."""
    names = [f"distance{j}" for j in range(len(centres))]
    distances = [
        f"abs(x - {x!r}D) + abs(y - {y!r}D) AS {name}"
        for name, (x, y) in zip(names, centres)
    ]
    when_clauses = " ".join(f"WHEN {name} THEN {j}" for j, name in enumerate(names))
    nearest = [
        f"least({', '.join(names)}, double('inf')) AS nearest",
        f"CASE nearest {when_clauses} END AS cluster",
    ]
    return points.selectExpr("*", *distances, *nearest)


def _unpivot_coordinates(assigned: DataFrame) -> DataFrame:
    """Unpivot each point in cluster ``c`` into two rows: sample ``2c`` for x and sample ``2c + 1`` for y."""
    axis_structs = [
        f"struct(2 * cluster + {index} AS sample, slab_{axis} AS {SLAB}, {axis} AS value)"
        for index, axis in enumerate("xy")
    ]
    return assigned.selectExpr(f"inline(array({', '.join(axis_structs)}))")


def _medians_of_small_input(assigned: DataFrame) -> dict[int, float]:
    """Return the median of each non-empty sample, for inputs too small to split into slabs."""
    return dict(
        _unpivot_coordinates(assigned).groupBy("sample").agg(median("value")).collect()
    )


def _medians_by_slab(assigned: DataFrame) -> dict[int, float]:
    """Return the median of each non-empty sample. Only two rows per sample are broadcast or collected."""
    values = _unpivot_coordinates(assigned)
    slab_stats = values.groupBy("sample", SLAB).agg(
        expr("count(*) AS size"), expr("max(value) AS largest")
    )
    sample_window = Window.partitionBy("sample")
    cumulative_size = F.sum("size").over(sample_window.orderBy(SLAB))
    count_cols = {
        "n": F.sum("size").over(sample_window),
        "before": cumulative_size - col("size"),
    }
    median_slabs = (
        slab_stats.withColumns(count_cols)
        .withColumn(
            "offset", expr("explode(array((n - 1) div 2 - before, n div 2 - before))")
        )
        .filter("offset >= 0 AND offset < size")
    )
    to_sort = (
        median_slabs.filter(~is_tied())
        .groupBy("sample", SLAB)
        .agg(collect_list("offset").alias("offsets"))
    )
    position = (
        row_number().over(Window.partitionBy("sample", SLAB).orderBy("value")) - 1
    )
    ranked = values.join(broadcast(to_sort), ["sample", SLAB]).withColumn(
        "place", position
    )
    selected = (
        ranked.withColumn("offset", explode("offsets"))
        .filter("place = offset")
        .select("sample", "value")
    )
    bounds = sorted(
        selected.union(
            median_slabs.filter(is_tied()).select("sample", "largest")
        ).collect()
    )
    return {
        sample: (lower + upper) / 2
        for (sample, lower), (_, upper) in zip(bounds[::2], bounds[1::2])
    }
