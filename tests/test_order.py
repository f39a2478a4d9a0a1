"""Tests for medians, order statistics, sorted positions and ranks."""

from __future__ import annotations

import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from rankloom import (
    average_rank,
    median,
    order_statistic,
    quantiles,
    sorted_index,
    values_at,
    weighted_median,
)
from rankloom.operators.order import array_median, trimmed_means
from rankloom.operators.robust import moving_median, compute_robust_z_scores
from tests import brute_force as brute
from tests.support import assert_rows

_RANDOM = random.Random(1)
LISTS = {
    "odd": [1, 2, 3, 4, 5],
    "even": [1, 2, 3, 4, 5, 6],
    "sample": [
        106,
        7,
        86,
        0,
        100,
        27,
        101,
        50,
        99,
        28,
        103,
        29,
        97,
        20,
        113,
        12,
        112,
        6,
        110,
        17,
        10,
        11,
    ],
    "random": [_RANDOM.randint(1, 100) for _ in range(1000)],
}


def make_lists_df(spark, lists: dict[str, list], dtype: str):
    rows = [(name, value) for name, values in lists.items() for value in values]
    return spark.createDataFrame(rows, f"name string, v {dtype}")


@pytest.mark.parametrize("kind", ["bigint", "double", "decimal(9,2)"])
def test_median_of_known_lists(spark, both_ways, kind):
    df = make_lists_df(spark, LISTS, "int")
    result = median(df.withColumn("v", df.v.cast(kind)), "v", ["name"])
    assert result.dtypes == [("name", "string"), ("n", "bigint"), ("median", "double")]
    expected = [("odd", 5, 3.0), ("even", 6, 3.5), ("sample", 22, 39.5)]
    assert_rows(result, [*expected, ("random", 1000, np.median(LISTS["random"]))], 0)


def test_median_handles_missing_and_extreme_values(spark):
    lists = {
        "gaps": [1.0, None, 3.0, math.nan],
        "nothing": [None, math.nan],
        "opposite": [math.inf, -math.inf],
        "infinite": [math.inf, math.inf, 1.0, math.inf],
        "huge": [1.7e308, 1.5e308],
        "tiny": [5e-324],
    }
    df = make_lists_df(spark, lists, "double")
    expected = [
        (2, 2.0),
        (0, None),
        (2, None),
        (4, math.inf),
        (2, 1.6e308),
        (1, 5e-324),
    ]
    assert_rows(
        median(df, "v", ["name"]),
        [(name, *stats) for name, stats in zip(lists, expected)],
        0,
    )


def test_median_of_empty_input_returns_single_null_row(spark):
    assert median(spark.range(0), "id").collect() == [(0, None)]


def test_large_group_with_only_missing_values_is_not_dropped(spark, split):
    df = spark.range(600).selectExpr(
        "id % 2 AS g", "if(id % 2 = 0, double('nan'), id) AS v"
    )
    assert_rows(median(df, "v", ["g"]), [(0, 0, None), (1, 300, 300.0)])
    assert_rows(
        trimmed_means(df, "v", 0.1, ["g"]),
        [(0, 0, None, None, None, None), (1, 300, 61, 539, 300.0, 300.0)],
    )


def test_order_statistics_skip_out_of_range_positions(spark, both_ways):
    df = spark.range(200).selectExpr("(199 - id) div 2 AS v")
    result = order_statistic(df, "v", [0, 0, 7, 199, 200, "n - 3", "n - 900"])
    assert_rows(result, [(0, 0), (7, 3), (197, 98), (199, 99)])
    assert values_at(df, "v", {"beyond": 200}).collect() == [(200, None)]


def test_quantiles_interpolate(spark, both_ways):
    values = [_RANDOM.gauss(0, 1) for _ in range(333)]
    probabilities = {"least": 0, "third": 1 / 3, "tail": 0.999, "most": 1}
    result = quantiles(spark.createDataFrame(values, "double"), "value", probabilities)
    assert_rows(result, [(333, *np.quantile(values, list(probabilities.values())))])


def test_weighted_median_does_not_expand_weights_into_rows(spark):
    df = spark.createDataFrame(
        [(1, 2**60), (2, 2**60 - 1), (9, 1), (7, 0), (8, -1), (None, 5)],
        "v int, w bigint",
    )
    assert weighted_median(df, "v", "w").collect() == [(3, 2**61, 1.5)]


def test_array_median_skips_missing_elements(spark):
    df = spark.createDataFrame(
        [([4.0, math.nan, None, 1.0],), ([],), (None,)], "a array<double>"
    )
    assert_rows(array_median(df, "a").drop("a"), [(2, 2.5), (0, None), (0, None)])


def test_average_ranks_of_ties(spark):
    df = spark.createDataFrame([1.0, 1.0, 2.0, 2.0, 3.0, 4.0, None], "double")
    assert_rows(
        average_rank(df, "value"),
        [(1, 1.5), (1, 1.5), (2, 3.5), (2, 3.5), (3, 5), (4, 6), (None, None)],
    )


VALUE_FACTORIES_BY_TYPE = {
    "bigint": lambda i: 2**62 + i,
    "decimal(38,18)": lambda i: Decimal(f"12345678901234567890.{i:018d}"),
    "float": lambda i: [-math.inf, -0.0][i] if i < 2 else i / 10,
    "date": lambda i: date(1969, 12, 1) + timedelta(i),
    "timestamp": lambda i: datetime(2024, 4, 6, 14, tzinfo=UTC)
    + timedelta(microseconds=i - 20),
    "timestamp_ntz": lambda i: datetime(2024, 1, 1) + timedelta(microseconds=i),
    "string": lambda i: f"'\"\\${{x}}\n\N{SNOWMAN}{i:03d}",
}


@pytest.mark.parametrize("kind", VALUE_FACTORIES_BY_TYPE)
def test_ranking_preserves_value_and_key_precision_across_types(spark, split, kind):
    int_rows = [(i % 2, _RANDOM.choice([5, _RANDOM.randrange(60)])) for i in range(400)]
    typed_rows = [
        (
            VALUE_FACTORIES_BY_TYPE[kind](group),
            VALUE_FACTORIES_BY_TYPE[kind](value),
            group,
            value,
        )
        for group, value in int_rows
    ]
    ranked_df = average_rank(
        spark.createDataFrame(typed_rows, f"g {kind}, v {kind}, group int, value int"),
        "v",
        ["g"],
    )
    groups = brute.group_by_key(int_rows).items()
    expected = [
        (group, *pair)
        for group, [values] in groups
        for pair in zip(values, brute.ranks(values))
    ]
    assert_rows(ranked_df.drop("g", "v"), expected)


def test_duplicate_rows_get_consecutive_positions(spark, both_ways):
    values = [0.0] * 300 + [float(i) for i in range(-50, 50)] + [None] * 200
    result = sorted_index(spark.createDataFrame(values, "double"), "value")
    assert_rows(
        result,
        [(value, position) for position, value in enumerate(sorted(values[:400]))]
        + [(None, None)] * 200,
    )


def test_moving_median_with_window_larger_than_slab(spark, split):
    values = [_RANDOM.random() for _ in range(300)]
    result = moving_median(
        spark.createDataFrame(enumerate(values), "t int, v double"), "v", ["t"], 64
    )
    window_frames = [values[max(0, t - 63) : t + 1] for t in range(300)]
    assert_rows(
        result.drop("v"),
        [(t, len(frame), brute.median(frame)) for t, frame in enumerate(window_frames)],
    )


def test_robust_z_scores_without_grouping(spark):
    scores_df = compute_robust_z_scores(
        spark.createDataFrame([1.0, 2.0, 4.0, math.inf], "double"), "value"
    )
    assert_rows(
        scores_df,
        [(value, 2.0, 1.0, (value - 2) / 1.4826) for value in (1.0, 2.0, 4.0)],
    )


@pytest.mark.parametrize(
    ("error", "call"),
    [
        (TypeError, lambda df: median(df, "text")),
        (TypeError, lambda df: average_rank(df, "items")),
        (TypeError, lambda df: weighted_median(df, "id", "half")),
        (ValueError, lambda df: order_statistic(df, "id", [-1])),
        (ValueError, lambda df: quantiles(df, "id", {"q": 2})),
        (ValueError, lambda df: trimmed_means(df, "id", 0.5)),
    ],
)
def test_rejects_invalid_arguments(spark, error, call):
    df = spark.range(3).selectExpr(
        "id", "string(id) AS text", "array(id) AS items", "id / 2 AS half"
    )
    with pytest.raises(error):
        call(df)
