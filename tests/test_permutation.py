"""Tests for distributed permutation of groups that are too large for a single task."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pytest

from rankloom.operators.permutation import _sample_transfer_counts, permutation_test
from rankloom.plans.slabs import SLAB_ROWS_SETTING
from tests import brute_force as brute
from tests.support import recorded_work, settings


def test_large_group_shuffle_bytes_are_bounded_per_rank_and_permutation(spark):
    num_rows, num_permutations = 20_000, 199
    points_df = spark.range(num_rows).selectExpr(
        "id", "sin(id) AS x", "sin(id) + cos(7 * id) AS y"
    )
    with settings(spark, {SLAB_ROWS_SETTING: 5000}), recorded_work(spark) as stages:
        [result] = permutation_test(
            points_df, "x", "y", ["id"], shuffles=num_permutations, seed=1
        ).collect()
    assert (result.n, result.p_value) == (num_rows, 1 / 200)
    assert (
        0
        < sum(stage.bytes_shuffled for stage in stages)
        < 4 * num_rows * num_permutations
    )


def test_cross_block_permutations_match_exact_p_value_and_are_reproducible(spark):
    studies = {
        None: ([1, 2, 3, 4, 5, 6, 7], [2, 1, 6, 3, 7, 4, 5]),
        "tied": ([0, 0, 1, 1, 2, 2], [0, 1, 0, 1, 1, 5]),
    }
    rows = [
        (study, key, *pair)
        for study, columns in studies.items()
        for key, pair in enumerate(zip(*columns))
    ]
    points_df = spark.createDataFrame(rows, "study string, key int, x int, y int")
    with settings(spark, {SLAB_ROWS_SETTING: 2}):
        result, repartitioned_result = (
            set(
                permutation_test(
                    df, "x", "y", ["key"], ["study"], shuffles=1999, seed=1
                ).collect()
            )
            for df in (points_df, points_df.repartition(3))
        )
    assert result == repartitioned_result and len(result) == 2
    for study, n, _, p_value in result:
        x, y = (
            brute.ranks(np.array(column)) - (n + 1) / 2 for column in studies[study]
        )
        assert p_value == pytest.approx(
            np.mean(np.abs(np.array([*permutations(y)]) @ x) >= abs(x @ y)), abs=0.03
        )


@pytest.mark.parametrize("scale", [1, 10**9])
def test_transfer_counts_preserve_block_sizes_and_match_hypergeometric_moments(scale):
    sizes = np.array([5, 1, 9, 3, 6]) * scale
    counts = np.array(
        [
            [
                _sample_transfer_counts(sizes, source_block, 7, permutation_id)
                for source_block in range(5)
            ]
            for permutation_id in range(1000)
        ]
    )
    assert (
        counts.min() >= 0
        and (counts.sum(axis=1) == sizes).all()
        and (counts.sum(axis=2) == sizes).all()
    )
    n = float(sizes.sum())
    mean = np.outer(sizes / n, sizes)
    variance = mean * np.outer(1 - sizes / n, n - sizes) / (n - 1)
    assert (
        np.abs(counts.mean(axis=0) - mean) < 4 * np.sqrt(variance / len(counts))
    ).all()
    assert (counts.var(axis=0) / variance).mean() == pytest.approx(1, abs=0.06)
