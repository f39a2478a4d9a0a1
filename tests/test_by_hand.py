"""Tests against hand-calculated results for small inputs with ties."""

from __future__ import annotations

import math

import pytest
from pyspark.sql.functions import col

from rankloom import kendall, median, quantiles, spearman
from rankloom.operators import significance
from rankloom.operators.dependence import chatterjee_xi
from rankloom.operators.influence import kendall_influence
from rankloom.operators.linkage import linkage_risk
from rankloom.operators.noise_effects import measure_effect_on_distribution
from rankloom.operators.order import trimmed_means
from rankloom.operators.spearman import partial_spearman, rater_agreement
from tests.support import assert_rows


@pytest.fixture
def columns(spark):
    """Return a factory that builds a DataFrame from column values and adds a 1-based ``id`` column."""

    def create_df(**values: list):
        return spark.createDataFrame(
            [(i, *row) for i, row in enumerate(zip(*values.values()), 1)],
            ["id", *values],
        )

    return create_df


def test_rank_sum(columns):
    # U for the second sample is 2 + 3 + 3. With one three-way tie, the variance is 9 / 12 * (7 - 24 / 30).
    result = significance.rank_sum_test(
        columns(v=[1, 2, 2, 2, 3, 4]), "v", col("id") > 3
    )
    assert_rows(result, [(3, 3, 8.0, 8 / 9, 3.5 / math.sqrt(4.65))])


def test_signed_rank(columns):
    # The zero difference is dropped; 1, -1, 2, 3 have ranks 1.5, 1.5, 3, 4. The variance is 7.5 - 6 / 48.
    result = significance.signed_rank_test(
        columns(a=[5, 5, 5, 5, 5], b=[5, 6, 4, 7, 8]), "a", "b"
    )
    assert_rows(result, [(5, 4, 1.0, 8.5, 3.5 / math.sqrt(7.375))])


def test_kruskal_wallis(columns):
    # The rank sums 3.5, 6.5 and 11 give H = 57 / 14. Two tied pairs give a tie correction of 1 - 12 / 210.
    result = significance.kruskal_wallis_test(
        columns(v=[1, 2, 2, 3, 4, 4], g=[*"aabbcc"]), "v", "g"
    )
    assert_rows(
        result,
        [
            (g, 2, rank, 57 / 14 / (198 / 210))
            for g, rank in zip("abc", (1.75, 3.25, 5.5))
        ],
    )


def test_trend(columns):
    # Eight pairs increase, one decreases and one is tied, so the variance is (5 * 4 * 15 - 2 * 1 * 9) / 18.
    result = significance.trend_test(columns(v=[1, 2, 2, 4, 3]), "v", ["id"])
    assert_rows(result, [(5, 7, 282 / 18, 6 / math.sqrt(282 / 18), "none")])
    assert result.schema["s"].dataType.typeName() == "decimal"


def test_change_point_returns_order_keys(columns):
    # All nine pairs across the middle split increase. The statistic is only 7 at the adjacent splits.
    result = significance.change_point_test(
        columns(v=[1, 2, 2, 5, 5, 6], day=[*"mnopqr"]), "v", ["day", "id"]
    )
    assert_rows(result, [(6, 3, "o", 3, 9, 2 * math.exp(-6 * 81 / 252))])


def test_distribution_distance(columns):
    # At the value 2, the empirical CDF is 1 for the first sample and 0.25 for the second.
    result = significance.distribution_distance(
        columns(v=[1, 2, 2, 2, 3, 3, 4]), "v", col("id") > 3
    )
    assert_rows(result, [(3, 4, 0.75)])


def test_rater_agreement(columns):
    # The rank sums 4.5, 4.5 and 9 give S = 13.5. With one tied pair, the denominator is 9 * 24 - 3 * 6.
    assert_rows(
        rater_agreement(columns(a=[1, 2, 3], b=[4, 4, 7], c=[2, 1, 3]), "abc"),
        [(3, 12 * 13.5 / 198)],
    )


def test_partial_spearman(columns):
    # Doubled centered ranks: x -3 -1 1 3, y -2 -2 3 1, z -1 -3 1 3.
    xy, xz = 14 / math.sqrt(360), 0.8
    expected = (4, xy, xz, xy, (xy - xz * xy) / math.sqrt((1 - xz**2) * (1 - xy**2)))
    assert_rows(
        partial_spearman(
            columns(x=[1, 2, 3, 4], y=[5, 5, 9, 7], z=[2, 1, 3, 4]), *"xyz"
        ),
        [expected],
    )


def test_chatterjee_xi_on_parabola(columns):
    # Absolute successive differences of the ranks 5, 3, 1, 3, 5 sum to 8. The denominator terms are 6 + 4 + 0 + 4 + 6.
    assert_rows(
        chatterjee_xi(
            columns(x=[-2, -1, 0, 1, 2], y=[4, 1, 0, 1, 4]), "x", "y", ["id"]
        ),
        [(5, 0.0)],
    )


def test_kendall_influence_with_outlier(columns):
    result = kendall_influence(columns(x=[1, 2, 2, 3], y=[1, 2, 2, 0]), "x", "y").drop(
        "x", "y"
    )
    expected = [
        (1, 2, 1, -2 / 3),
        (2, 1, 1, -1 / 3),
        (3, 1, 1, -1 / 3),
        (4, 0, 3, 2 / 3),
    ]
    assert_rows(result, [(*row[:3], -1 / 6, row[3]) for row in expected])


def test_linkage_risk_with_equidistant_originals(columns):
    df = columns(x=[0, 2, 2, 9], y=[0, 0, 0, 9], u=[1, 2, 0, 8], v=[5, 0, 0, 8])
    result = linkage_risk(df, ("x", "y"), ("u", "v"), "id").drop("u", "v")
    assert_rows(
        result, [(1, 1, 3, 1 / 3), (2, 2, 2, 0.5), (3, 1, 1, 0.0), (4, 4, 1, 1.0)]
    )


def test_kendall_with_input_smaller_than_configured_slab(columns, split):
    # Of the six pairs, four are concordant, one is discordant and one is tied.
    assert_rows(kendall(columns(x=[1, 2, 3, 4], y=[5, 5, 9, 7]), "x", "y"), [(4, 0.5)])


def test_tie_breaking_noise_shifts_distribution(columns):
    # Three of the four original values are at most 2, but only one noisy value is.
    assert_rows(
        measure_effect_on_distribution(
            columns(a=[1.0, 2.0, 2.0, 4.0], b=[1.0, 2.5, 3.0, 4.0]), "a", "b"
        ),
        [(4, 0.5)],
    )


def test_quantile_and_trim_fractions_are_not_rounded(columns):
    df = columns(v=[0.0, 1.0, 1e9])
    assert_rows(quantiles(df, "v", {"q": 0.9999996}), [(3, 999_999_200.0000008)], 1e-14)
    assert_rows(trimmed_means(df, "v", 1 / 3).select("trimmed_mean"), [(1.0,)])


def test_rejects_group_column_colliding_with_output_column(columns):
    df = columns(n=[1], v=[1.0])
    for operator, value_cols in (
        (median, ["v"]),
        (spearman, ["v", "id"]),
        (kendall, ["v", "id"]),
    ):
        with pytest.raises(ValueError, match="cannot group by 'n'"):
            operator(df, *value_cols, by=["n"])
