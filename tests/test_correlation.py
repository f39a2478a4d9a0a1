"""Tests for Spearman's rho, concordance counts and Kendall's tau."""

from __future__ import annotations

import math
import random
from datetime import date
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from rankloom import (
    concordance_counts,
    kendall,
    kendall_matrix,
    rank_differences,
    spearman,
    spearman_matrix,
    spearman_summary,
)
from rankloom.operators.kendall import sum_partial_counts, count_grid, tally_pairs
from rankloom.operators.timeseries import cross_correlation
from rankloom.plans import slabs
from rankloom.plans.slabs import SLAB_ROWS_SETTING
from tests import brute_force as brute
from tests.support import assert_rows, data_dir, settings

# The first sample is the textbook example of IQ against hours of television.
SAMPLES = {
    "iq10": (
        [106, 86, 100, 101, 99, 103, 97, 113, 112, 110],
        [7, 0, 27, 50, 28, 29, 20, 12, 6, 17],
    ),
    "iq11": (
        [106, 86, 100, 101, 99, 103, 97, 113, 112, 110, 10],
        [7, 0, 27, 50, 28, 29, 20, 12, 6, 17, 11],
    ),
    "ties": ([1, 1, 2, 2, 3, 4], [1, 2, 2, 2, 1, 5]),
    "swap": ([1, 2, 3, 4], [1, 2, 4, 3]),
    "up": ([1, 2, 3], [1, 2, 3]),
    "down": ([1, 2, 3], [3, 2, 1]),
    "constant_x": ([1, 1, 1], [1, 2, 3]),
    "same": ([1, 1, 1], [1, 1, 1]),
    "single": ([1], [1]),
    "incomplete": ([1, None], [None, 1]),
}


@pytest.fixture(scope="module")
def samples(spark):
    rows = [(name, *pair) for name, sample in SAMPLES.items() for pair in zip(*sample)]
    return spark.createDataFrame(rows, "name string, x int, y int")


def label_by_sample(*values):
    return list(zip(SAMPLES, values, strict=True))


@pytest.mark.parametrize(
    ("tie_correction", "expected"),
    [
        (
            False,
            label_by_sample(
                -0.175757575, -0.036364, 0.457143, 0.8, 1.0, -1.0, 0.5, 1.0, None, None
            ),
        ),
        (
            True,
            label_by_sample(
                -0.175757575,
                -0.036364,
                0.397276,
                0.8,
                1.0,
                -1.0,
                None,
                None,
                None,
                None,
            ),
        ),
    ],
)
def test_spearman_matches_known_values(samples, tie_correction, expected):
    assert_rows(
        spearman(samples, "x", "y", ["name"], tie_correction).drop("n"), expected, 1e-6
    )


@pytest.mark.parametrize(
    ("variant", "expected"),
    [
        (
            "a",
            label_by_sample(
                -0.111111,
                -0.018182,
                0.266667,
                0.666667,
                1.0,
                -1.0,
                0.0,
                0.0,
                None,
                None,
            ),
        ),
        (
            "b",
            label_by_sample(
                -0.111111,
                -0.018182,
                0.334497,
                0.666667,
                1.0,
                -1.0,
                None,
                None,
                None,
                None,
            ),
        ),
        (
            "compat",
            label_by_sample(
                -0.222222, -0.036364, 0.0, 1.333333, 2.0, -2.0, -2.0, 0.0, None, None
            ),
        ),
    ],
)
def test_kendall_matches_known_values(samples, variant, expected):
    assert_rows(kendall(samples, "x", "y", ["name"], variant).drop("n"), expected, 1e-6)


def test_pair_counts_and_rank_differences_with_ties(samples):
    ties_df = samples.filter("name IN ('ties', 'incomplete')")
    assert concordance_counts(ties_df, "x", "y").collect() == [(6, 7, 3, 1, 3, 1)]
    ranks = zip([1.5, 1.5, 3.5, 3.5, 5, 6], [1.5, 4, 4, 4, 1.5, 6])
    assert_rows(
        rank_differences(ties_df, "x", "y").drop("name", "x", "y"),
        [(a, b, (a - b) ** 2) for a, b in ranks],
    )


@pytest.mark.parametrize(
    ("table", "x", "y", "counts"),
    [
        ("orders", "o_custkey", "o_totalprice", (56_220_863, 56_196_436, 75_200, 1, 0)),
        (
            "lineitem",
            "l_quantity",
            "l_discount",
            (796_850_755, 799_165_074, 32_574_991, 167_949_244, 3_429_936),
        ),
    ],
)
def test_pair_counts_match_known_values_on_sample_tables(spark, table, x, y, counts):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/{table}.parquet")
    with settings(spark, {SLAB_ROWS_SETTING: 2000}):
        assert concordance_counts(df, x, y).drop("n").collect() == [counts]


@hypothesis_settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.integers(0, 10**6), st.integers(8, 40), st.integers(1, 9))
def test_matches_brute_force_for_any_slab_size_and_partition_count(
    spark, seed, slab_rows, num_partitions
):
    rng = random.Random(seed)

    def random_value() -> float:
        return rng.choice(
            [0.0, -0.0, math.inf, float(rng.randrange(9)), rng.random(), rng.random()]
        )

    rows = [
        (
            rng.choice([None, None, 1, 1, 1, rng.randrange(30)]),
            random_value(),
            random_value(),
        )
        for _ in range(500)
    ]
    groups = brute.group_by_key(rows).items()
    df = spark.createDataFrame(rows, "g int, x double, y double").repartition(
        num_partitions
    )
    with settings(spark, {SLAB_ROWS_SETTING: slab_rows}):
        counts_df = concordance_counts(df, "x", "y", ["g"])
        assert_rows(
            counts_df, [(g, len(x), *brute.pair_counts(x, y)) for g, (x, y) in groups]
        )
        rho_df = spearman_summary(df, "x", "y", ["g"]).select(
            "g", "rho", "rho_tie_corrected"
        )
        assert_rows(
            rho_df,
            [(g, brute.classic_rho(x, y), brute.rho(x, y)) for g, (x, y) in groups],
        )


def test_weighted_pair_counts_match_expanded_rows(spark, split):
    rng = random.Random(4)
    weighted_rows = [
        (rng.choice([0, rng.randrange(90)]), rng.randrange(40), rng.randrange(4))
        for _ in range(300)
    ]
    x, y = zip(*[(x, y) for x, y, weight in weighted_rows for _ in range(weight)])
    counts_df = concordance_counts(
        spark.createDataFrame(weighted_rows, "x int, y int, w int"),
        "x",
        "y",
        weight="w",
    )
    assert_rows(counts_df, [(len(x), *brute.pair_counts(x, y))])


def test_correlation_is_invariant_to_column_swap_and_increasing_transform(samples):
    transformed_df = samples.selectExpr("name", "exp(y / 10) AS x", f"x + {2**62} AS y")
    for statistic in (spearman, kendall):
        assert_rows(
            statistic(transformed_df, "x", "y", ["name"]),
            statistic(samples, "x", "y", ["name"]).collect(),
        )


def test_no_overflow_when_row_count_cubed_exceeds_int64(spark):
    n, offset = 2_200_000, 1_000_000
    rotated_df = spark.range(n).selectExpr("id AS x", f"(id + {offset}) % {n} AS y")
    discordant = offset * (n - offset)
    assert_rows(spearman(rotated_df, "x", "y"), [(n, 1 - 6 * discordant / (n * n - 1))])
    assert_rows(
        concordance_counts(rotated_df, "x", "y"),
        [(n, n * (n - 1) // 2 - discordant, discordant, 0, 0, 0)],
    )


def test_pair_counts_are_exact_beyond_int64(spark):
    a, b, c = 10**12 + 1, 10**12 + 3, 10**12 + 7
    cells_df = spark.createDataFrame(
        [(0, 0, a), (1, 2, b), (2, 1, c)], "_x int, _y int, _weight bigint"
    )
    assert sum_partial_counts(
        count_grid(cells_df, [], side=3), [], ["concordant", "discordant"]
    ).collect() == [(a * b + a * c, b * c)]


def test_correlation_matrices_preserve_bigint_precision(spark):
    df = spark.range(5).selectExpr(
        f"id + {2**62} AS fine", "date_from_unix_date(-id) AS day", "int(NULL) AS empty"
    )
    expected = [
        ("fine", "day", 5, -1.0, -1.0),
        ("fine", "empty", 0, None, None),
        ("day", "empty", 0, None, None),
    ]
    for compute_matrix in (spearman_matrix, kendall_matrix):
        assert_rows(compute_matrix(df, df.columns), expected)


def test_cross_correlation_with_site_spanning_multiple_tiles(spark):
    rng = random.Random(2)
    series = {
        f"s{index:03d}": {
            day: float(rng.randrange(1 + index % 9))
            for day in rng.sample(range(24), 15)
        }
        for index in range(230)
    }
    rows = [
        (name, date(2024, 1, 1 + day), value)
        for name, values in series.items()
        for day, value in values.items()
    ]
    daily_df = spark.createDataFrame(rows, "series string, day date, value double")
    membership_df = spark.createDataFrame(
        [(name, 1) for name in series], "series string, site int"
    )
    expected = []
    for a, b in combinations(series, 2):
        common_days = series[a].keys() & series[b].keys()
        if len(common_days) >= 10:
            x, y = ([series[name][day] for day in common_days] for name in (a, b))
            expected.append((a, b, 1, len(common_days), brute.rho(x, y)))
    assert_rows(
        cross_correlation(daily_df, "value", "day", "series", membership_df, "site"),
        expected,
    )


def test_kendall_rejects_unknown_variant(samples):
    with pytest.raises(ValueError, match="tau_c"):
        kendall(samples, "x", "y", variant="c")


def test_slabs_exceeding_block_size_are_split_again(spark, monkeypatch):
    def tally_with_size_limit(blocks):
        if blocks.sizes.max() > 400:
            raise MemoryError(f"a block of {blocks.sizes.max()} rows")
        return tally_pairs(blocks)

    monkeypatch.setattr(slabs, "MAX_SLABS", 6)
    monkeypatch.setattr(slabs, "_MIN_SLABS_PER_GROUP", 1)
    monkeypatch.setattr("rankloom.operators.kendall.tally_pairs", tally_with_size_limit)
    df = spark.range(2400).selectExpr(
        "hash(id) % 1000 AS x", "hash(id) % 1000 + hash(-id) % 500 AS y"
    )
    with settings(spark, {SLAB_ROWS_SETTING: 200}):
        assert_rows(
            concordance_counts(df, "x", "y").drop("n"),
            [brute.pair_counts(*zip(*df.collect()))],
        )
