"""Check that each operator returns the same result for ungrouped rows as for those rows as one of several groups."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rankloom.models.monotone import monotone_fit
from rankloom.models.spatial import spatial_median
from rankloom.models.theil_sen import median_slope
from rankloom.operators import (
    approximate,
    noise_effects,
    order,
    ranks,
    robust,
    significance,
    spearman,
    timeseries,
)
from rankloom.operators.bootstrap import bootstrap_spearman
from rankloom.operators.permutation import permutation_test
from tests.support import CLUSTER_LIKE_CONF, assert_rows, settings

XY_KWARGS = {"x": "x", "y": "y"}
OPERATORS = {
    "trimmed means": partial(order.trimmed_means, col="x"),
    "bins": partial(ranks.equal_depth_bins, col="x", bins=7),
    "percentile": lambda df, by: ranks.with_baseline_percentile(
        df, "x", col("late"), by
    ),
    "fences": partial(robust.outlier_fences, col="y"),
    "partial": partial(spearman.partial_spearman, **XY_KWARGS, z="id"),
    "agreement": partial(spearman.rater_agreement, raters=["x", "y"]),
    "interval": partial(significance.median_confidence_interval, col="y"),
    "rank sum": lambda df, by: significance.rank_sum_test(df, "x", col("late"), by),
    "distance": lambda df, by: significance.distribution_distance(
        df, "x", col("late"), by
    ),
    "signed rank": partial(significance.signed_rank_test, before="x", after="y"),
    "trend": partial(significance.trend_test, col="x", order=["id"]),
    "change point": partial(significance.change_point_test, col="x", order=["id"]),
    "rolling": partial(timeseries.rolling_spearman, **XY_KWARGS, time="time", weeks=2),
    "estimates": partial(
        approximate.approx_quantiles, col="y", shares=[0.5], error=0.001
    ),
    "noisy median": partial(
        noise_effects.effect_on_median,
        col="y",
        probabilities=[1],
        magnitudes=[2],
        seed=1,
        key=["id"],
    ),
    "monotone": partial(monotone_fit, **XY_KWARGS),
    "slope": partial(median_slope, **XY_KWARGS, key=["id"]),
    "spatial": lambda df, by: spatial_median(df, "x", "y", ["id"], by).select(
        *by, F.round("total_distance", -1)
    ),
    "bootstrap": lambda df, by: bootstrap_spearman(df, "x", "y", by).drop(
        "ci_low", "ci_high"
    ),
    "permutation": partial(permutation_test, **XY_KWARGS, key=["id"]),
}


@pytest.fixture(scope="module")
def results(spark):
    columns = [
        "id % 2 AS g",
        "double(id div 30) AS x",
        "id / 40 + sin(id) AS y",
        "id % 7 > 2 AS late",
    ]
    df = spark.range(400).selectExpr(
        "id", *columns, "timestamp_seconds(id * 5000) AS time"
    )

    def run_operator(operator):
        ungrouped_df = operator(df.filter("g = 0").drop("g"), by=())
        return (
            ungrouped_df.collect(),
            operator(df, by=["g"]).filter("g = 0").drop("g").collect(),
        )

    with settings(spark, CLUSTER_LIKE_CONF), ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(run_operator, operator)
            for name, operator in OPERATORS.items()
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_ungrouped_result_matches_grouped_result(results, name):
    ungrouped_rows, grouped_rows = results[name].result()
    assert ungrouped_rows
    assert_rows(ungrouped_rows, grouped_rows)
