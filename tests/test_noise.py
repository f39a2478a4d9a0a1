"""Tests for noise injection, auditing and calibration."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from rankloom import add_noise, noise_audit
from rankloom.functions.draws import PortableRandomSource
from rankloom.operators.noise_effects import calibrate_magnitude
from rankloom.sources.tables import read_table
from tests import brute_force as brute
from tests.support import assert_rows, data_dir


@pytest.fixture(scope="module")
def numbers(spark):
    return spark.range(20_000).selectExpr("id", "int(id % 7) AS value")


@pytest.mark.parametrize("key", [(), ("id",)])
@pytest.mark.parametrize("p", [0.3, 1.0])
def test_noise_follows_expected_distribution(numbers, key, p):
    brute.assert_noise_statistics(
        add_noise(numbers, "value", p, 5, seed=3, key=key).drop("id").collect(), p, 5
    )


@pytest.mark.parametrize(("p", "m"), [(0, 5), (1, 0)])
def test_zero_probability_or_magnitude_leaves_values_unchanged(numbers, p, m):
    audit_df = noise_audit(add_noise(numbers, "value", p, m), "value", "noisy")
    assert audit_df.select("tag").distinct().collect() == [("=",)]


def test_edge_case_values_are_preserved_and_tagged_unchanged(spark):
    edge_case_df = spark.createDataFrame(
        [None, math.nan, math.inf, -math.inf, 1e300], "double"
    )
    audit_df = noise_audit(
        add_noise(edge_case_df, "value", 1, 5), "value", "noisy"
    ).drop("value")
    assert_rows(
        audit_df,
        [(value, "=") for value in (None, None, math.inf, -math.inf, 1e300)],
        0,
    )


def test_keyed_noise_matches_python_reference_regardless_of_partitioning(
    spark, numbers
):
    assert spark.range(1, 2).select(
        PortableRandomSource(42, "id").uniform("gate")
    ).collect() == [(0.5481174868644829,)]
    noisy_df = add_noise(numbers.repartition(5), "value", 0.3, 5, seed=42, key=["id"])
    assert_rows(
        noisy_df,
        [
            (key, key % 7, brute.keyed_noise(float(key % 7), key, 0.3, 5))
            for key in range(20_000)
        ],
        0,
    )


def test_keyed_noise_changes_expected_number_of_orders(spark):
    noisy_df = add_noise(
        read_table(spark, data_dir("sf0.01"), "orders"),
        "o_totalprice",
        0.3,
        5,
        42,
        ["o_orderkey"],
    )
    assert (
        noise_audit(noisy_df, "o_totalprice", "noisy").filter("tag = '!'").count()
        == 4577
    )


def test_unseeded_calls_differ_but_each_result_is_stable(numbers):
    first_df, second_df = (
        add_noise(numbers, "value", 1, 5).agg(F.max("noisy")) for _ in range(2)
    )
    assert first_df.collect() == first_df.select("*").collect() != second_df.collect()


@pytest.mark.parametrize(
    ("p", "m"),
    [(-0.1, 1), (1.1, 1), (math.nan, 1), (0.5, -1), (0.5, math.inf), (0.5, math.nan)],
)
def test_rejects_invalid_probability_or_magnitude(numbers, p, m):
    with pytest.raises(ValueError):
        add_noise(numbers, "value", p, m)


@pytest.mark.parametrize(("value", "expected"), [("id * 1e6", 256.0), ("0.0", 0.0)])
def test_calibration_reaches_lower_and_upper_bounds(spark, value, expected):
    df = spark.range(200).selectExpr("id", f"{value} AS v")
    result = calibrate_magnitude(
        df, "v", 0.3, target=0.95, step=0.25, largest=256, seed=1, key=["id"]
    ).first()
    assert (result.m, result.rho) == (expected, 1.0)
