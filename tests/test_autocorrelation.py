"""Tests for rank autocorrelation, including bounds on the rows per task in its intermediate steps."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
import pytest

from rankloom.operators.timeseries import rank_autocorrelation
from rankloom.plans.slabs import plan_slab_layouts
from rankloom.queries.inputs import deduplicate_readings
from tests import brute_force as brute
from tests.support import assert_rows, recorded_work, settings


@pytest.mark.parametrize("by", [["series"], []])
def test_autocorrelation_matches_brute_force_with_gaps_ties_and_duplicate_days(
    spark, by
):
    rng = np.random.default_rng(3)
    values = [None, math.nan, -math.inf, -0.0, 0.0, 1.5, 2.0, 7.0]
    rows = [
        (
            series,
            date(1969, 12, 10) + timedelta(int(day)),
            1.0 if series == 2 else values[rng.integers(8)],
        )
        for series, count in [(None, 45), (1, 30), (2, 40), (3, 2)]
        for day in rng.integers(0, 50, count)
    ]
    valid_rows = [row for row in rows if row[2] is not None and not math.isnan(row[2])]
    pairs_by_key = {}
    for a in valid_rows:
        for b in valid_rows:
            if a[: len(by)] == b[: len(by)] and 1 <= (lag := (b[1] - a[1]).days) <= 7:
                pairs_by_key.setdefault((*a[: len(by)], lag), []).append((a[2], b[2]))
    expected = [
        (*key, len(pairs), brute.rho(*np.array(pairs).T))
        for key, pairs in pairs_by_key.items()
        if len(pairs) >= 10
    ]
    daily_df = spark.createDataFrame(
        [*rows, (1, None, 3.0)], "series int, day date, value double"
    )
    assert_rows(rank_autocorrelation(daily_df, "value", "day", 7, by), expected)


def test_daily_rows_are_shuffled_once_for_all_lags(spark):
    daily_df = spark.range(9000).selectExpr(
        "id % 100 AS series", "date_from_unix_date(id div 100) AS day", "sin(id) AS v"
    )
    with recorded_work(spark) as stages:
        assert (
            len(rank_autocorrelation(daily_df, "v", "day", 7, ["series"]).collect())
            == 700
        )
    assert max(stage.rows_fetched for stage in stages) == 9000


def test_task_count_exceeds_shuffle_partitions_for_large_input(spark):
    [layout] = plan_slab_layouts(
        spark.range(20_000_000).selectExpr("id div 3 AS day", "id"), [["id"]], ["day"]
    )
    assert 20_000_000 / layout.tasks < 550_000


@pytest.mark.parametrize(
    ("reading_id", "distinct"),
    [("id % 1990000", 1_990_000), ("least(id, 9999)", 10_000)],
)
def test_deduplication_bounds_rows_per_task(spark, reading_id, distinct):
    readings_df = spark.range(2_000_000).selectExpr(f"{reading_id} AS reading_id")
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.parallelismFirst": False}
    ):
        with recorded_work(spark) as stages:
            assert deduplicate_readings(readings_df, "reading_id").count() == distinct
    assert max(stage.rows_fetched / stage.tasks for stage in stages) < 550_000
    assert max(stage.rows_fetched for stage in stages) < 1.1 * distinct
