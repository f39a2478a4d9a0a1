"""Tests for the models and iterative estimators on worst-case inputs."""

from __future__ import annotations

import numpy as np
import pytest

from rankloom.models import ConvergenceError, classifier, regression, spatial
from rankloom.models.classifier import feature_strengths, fit_rank_classifier
from rankloom.models.clustering import k_medians
from rankloom.models.monotone import monotone_fit
from rankloom.models.regression import fit_median_regression
from rankloom.models.spatial import spatial_median
from rankloom.models.theil_sen import median_slope
from rankloom.operators.bootstrap import bootstrap_spearman
from rankloom.operators.permutation import permutation_test
from rankloom.operators.shift import median_shift
from rankloom.plans.slabs import SLAB_ROWS_SETTING
from tests import brute_force as brute
from tests.report_checks import (
    assert_median_slopes,
    assert_spatial_medians,
    expected_monotone_fit,
)
from tests.support import assert_rows, settings


@pytest.fixture
def rng():
    return np.random.default_rng(5)


def studies_to_rows(studies: dict) -> list[tuple]:
    points = [
        (study, float(a), float(b))
        for study, (x, y) in studies.items()
        for a, b in zip(x, y)
    ]
    return [(study, key, x, y) for key, (study, x, y) in enumerate(points)]


def studies_to_df(spark, studies: dict):
    return spark.createDataFrame(
        studies_to_rows(studies), "study string, key bigint, x double, y double"
    )


@pytest.mark.parametrize("slab_rows", [250, 10**6])
def test_monotone_fit_pools_across_any_number_of_slabs_and_bands(spark, rng, slab_rows):
    x = np.arange(2400.0)
    studies = {
        "one early outlier": (x, np.where(x == 3, 900_000, x)),
        "one late outlier": (x, np.where(x == 2390, 500_000, -x)),
        "sawtooth": (x, x % 700 + x / 9),
        "no trend": (x, np.abs(x - 1199.5)),
        "frequent x": (np.where(x % 3, 1500, x), x + rng.normal(0, 30, 2400)),
        "steps": (x, x // 1000),
    }
    with settings(spark, {SLAB_ROWS_SETTING: slab_rows}):
        fitted_df = monotone_fit(studies_to_df(spark, studies), "x", "y", ["study"])
    assert_rows(
        fitted_df.select("key", "study", "direction", "fitted"),
        expected_monotone_fit(studies_to_rows(studies)),
    )


def test_spatial_median_handles_degenerate_inputs(spark, both_ways, rng):
    line = rng.exponential(1, 201)
    noise = rng.normal(0, 1, (2, 201))
    studies = {
        "all equal": np.full((2, 150), 1e12 + 0.1),
        "line": np.array([line, 3 * line]),
        "thin line": np.array([line, 1e-3 * noise[0]]),
        "majority on one point": noise * (np.arange(201) < 100),
        "two far clusters": noise + 1e4 * (np.arange(201) < 100),
        "huge outlier": np.where(np.arange(201) == 0, 1e15, noise),
        "obtuse corner": np.array([[0, 1, -0.5], [0, 0, 0.866]]),
        "two points": np.array([[0.0, 1], [0, 1]]),
    }
    assert_spatial_medians(
        spatial_median(
            studies_to_df(spark, studies), "x", "y", ["key"], ["study"]
        ).collect(),
        studies,
    )


def test_median_slope_of_groups_partitioned_into_blocks(spark, rng):
    x = rng.normal(0, 1, 12_000)
    studies = {
        "large": (x, 2 * x + rng.standard_cauchy(12_000)),
        "upright": (np.zeros(12_000), x),
        "sampled": (x[:900], x[:900] ** 3),
    }
    with settings(spark, {SLAB_ROWS_SETTING: 2500}):
        slopes_df = median_slope(
            studies_to_df(spark, studies), "x", "y", ["key"], ["study"]
        )
    assert_median_slopes(slopes_df.collect(), studies)


def test_median_slope_replaces_candidate_that_fails_validation(spark, split, rng):
    # Every slope involves the same point, so the candidate uses only the 20 rows in that point's block and is far off.
    studies = {"fan": (1.0 * (np.arange(800) == 0), rng.normal(0, 1, 800))}
    assert_median_slopes(
        median_slope(
            studies_to_df(spark, studies), "x", "y", ["key"], ["study"]
        ).collect(),
        studies,
    )


def test_median_shift_is_exact(spark, both_ways, rng):
    samples = {
        "control": np.concatenate([rng.normal(0, 1, 900), np.zeros(400)]),
        "smooth": rng.normal(0.3, 2, 1100),
        "rounded": rng.normal(0, 1, 801).round(1),
        "split by a gap": np.repeat([-1e6, 1e6], 300) + rng.normal(0, 1, 600),
        "beyond the precision": 1e17 + 16 * rng.integers(0, 3, 300),
        None: np.zeros(500),
    }
    rows = [
        (name, float(value)) for name, sample in samples.items() for value in sample
    ]
    df = spark.createDataFrame(rows, "g string, v double")
    control = samples.pop("control")
    expected = [
        (name, len(sample), 1300, np.median(sample[:, None] - control))
        for name, sample in samples.items()
    ]
    assert_rows(median_shift(df, "v", "g", "control"), expected, 0)


def test_median_shift_with_missing_control_or_treatment_group(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, v double")
    assert median_shift(df, "v", "g", "control").collect() == [("a", 2, 0, None)]
    assert median_shift(df, "v", "g", "a").collect() == []


@pytest.mark.parametrize(
    ("count", "size", "slab_rows"),
    [(6, 1500, 10**6), (2, 60, 50)],
    ids=["whole", "split"],
)
def test_permutation_p_value_matches_normal_approximation(
    spark, rng, count, size, slab_rows
):
    studies = {str(index): rng.integers(0, 4, (2, size)) for index in range(count)}
    points_df = studies_to_df(spark, studies)
    with settings(spark, {SLAB_ROWS_SETTING: slab_rows}):
        result = permutation_test(
            points_df, "x", "y", ["key"], ["study"], shuffles=1999, seed=1
        )
    for study, n, rho, p_value in result.collect():
        assert (n, rho) == (size, pytest.approx(brute.rho(*studies[study])))
        null_distribution = rng.normal(0, (size - 1) ** -0.5, 100_000)
        assert p_value == pytest.approx(
            np.mean(np.abs(null_distribution) >= abs(rho)), abs=0.05
        )


def test_bootstrap_recomputes_ranks_and_skips_constant_resamples(spark, both_ways):
    outlier_mask = np.arange(200) == 0
    line = np.arange(200)
    studies = {"one rare point": (outlier_mask, outlier_mask), "falling": (line, -line)}
    studies |= {"constant": (line, 0 * line), "small": (line[:9], line[:9])}
    intervals_df = bootstrap_spearman(
        studies_to_df(spark, studies), "x", "y", ["study"], seed=1
    )
    assert_rows(
        intervals_df,
        [("one rare point", 200, 1.0, 1.0, 1.0), ("falling", 200, -1.0, -1.0, -1.0)],
    )


@pytest.mark.parametrize(("rows", "noise"), [(2, 1), (9, 1), (300, 0), (300, 1)])
def test_median_regression_handles_small_noiseless_and_collinear_inputs(
    spark, rng, rows, noise
):
    a, b = rng.normal(0, 1, (2, rows))
    target = (
        3 + 2 * a - b + noise * rng.standard_cauchy(rows) * (rng.random(rows) < 0.6)
    )
    design_matrix = np.column_stack([np.ones(rows), a, 2 * a, b * 1e6])
    df = spark.createDataFrame(
        np.column_stack([target, design_matrix]).tolist(),
        ["target", "one", "a", "twice_a", "b"],
    )
    model = fit_median_regression(df, "target", df.columns[1:])
    mae = np.abs(
        target - model.intercept - design_matrix @ list(model.coefficients.values())
    ).mean()
    assert mae <= 1.005 * brute.min_mean_absolute_error(design_matrix, target) + 1e-6


def test_k_medians_keeps_centers_of_empty_clusters(spark):
    result = k_medians(
        spark.createDataFrame([(1.0, 2.0)] * 5, "x double, y double"),
        "x",
        "y",
        k=3,
        iterations=4,
    )
    assert result.collect() == [(0, 5, 1.0, 2.0), (1, 0, 1.0, 2.0), (2, 0, 1.0, 2.0)]


def test_classifier_handles_empty_or_single_class_training_data(spark):
    df = spark.range(20).selectExpr("1 AS label", "id AS b", "double(NULL) AS a")
    assert list(feature_strengths(df, "label", ["b", "a"]).items()) == [
        ("a", 0.0),
        ("b", 0.0),
    ]
    for train_df, expected_score in (
        (df.limit(0), 0.5),
        (df, pytest.approx(1, abs=0.05)),
    ):
        assert (
            fit_rank_classifier(train_df, "label", ["a", "b"]).score(df, []).collect()
            == [(expected_score,)] * 20
        )


def test_spatial_median_converges_quickly_when_points_differ_by_rounding_error(
    spark, both_ways, rng, monkeypatch
):
    monkeypatch.setattr(spatial, "_MAX_STEPS", 3)
    points_df = studies_to_df(
        spark, {"rounded": rng.choice([0.1 + 0.2, 0.3], (2, 200))}
    )
    assert_rows(spatial_median(points_df, "x", "y", ["key"]), [(200, 0.3, 0.3, 0.0)])


def test_fit_raises_when_max_iterations_exceeded(spark, rng, monkeypatch):
    for module, limit_attr in (
        (spatial, "_MAX_STEPS"),
        (classifier, "_MAX_STEPS"),
        (regression, "_MAX_PASSES"),
    ):
        monkeypatch.setattr(module, limit_attr, 1)
    points_df = studies_to_df(
        spark, {"skewed": rng.exponential(1, (2, 50))}
    ).selectExpr("*", "int(x > 1) AS label")
    with pytest.raises(ConvergenceError):
        fit_median_regression(points_df, "y", ["x"])
    with pytest.raises(ConvergenceError):
        fit_rank_classifier(points_df, "label", ["x"])
    with pytest.raises(Exception, match="not proven"):
        spatial_median(points_df, "x", "y", ["key"]).collect()


def test_median_shift_when_cohort_overlaps_every_control_slab(spark, split, rng):
    cohort = rng.normal(0, 1000, 101)
    control = rng.normal(0, 1, 800)
    df = studies_to_df(spark, {"wide": (cohort, cohort), "control": (control, control)})
    shifts_df = median_shift(df, "x", "study", "control")
    assert_rows(
        shifts_df, [("wide", 101, 800, float(np.median(cohort[:, None] - control)))]
    )
