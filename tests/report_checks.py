"""Brute-force checks for reports that cannot be expressed in SQL. Each check is named after its report."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Row

from tests import brute_force as brute
from tests.support import assert_rows, select

COMPLETE = "FROM observations WHERE NOT isnan(x) AND NOT isnan(y)"
FINITE = "FROM observations WHERE isfinite(x) AND isfinite(y)"
BY_QUANTITY = (
    "FROM readings LEFT JOIN series_info USING (series_id) WHERE isfinite(value)"
)


def add_noise(rows: list[Row], folder: str) -> None:
    assert_rows(
        [row[:2] for row in rows],
        select(folder, "SELECT obs_id, if(isnan(y), NULL, y) FROM observations"),
        0,
    )
    brute.assert_noise_statistics([row[1:] for row in rows], 0.3, 5)


def noise_lists(rows: list[Row], folder: str) -> None:
    assert dict(row[:2] for row in rows) == dict(
        select(folder, "SELECT list_id, numbers FROM number_lists")
    )
    assert all((row.numbers is None) == (row.noisy is None) for row in rows)
    pairs = [
        pair
        for row in rows
        for pair in zip(row.numbers or [], row.noisy or [], strict=True)
    ]
    brute.assert_noise_statistics(pairs, 0.3, 5)


def noise_scaled_to_spread(rows: list[Row], folder: str) -> None:
    change_flags = []
    for name in ("age", "income", "reaction_ms"):
        column_rows = [row for row in rows if row.column_name == name]
        inputs = select(
            folder,
            f"SELECT subject_id, if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) FROM subjects",
        )
        values = sorted(value for _, value in inputs if value is not None)
        m = (values[3 * len(values) // 4] - values[len(values) // 4]) / 10
        assert_rows(
            [(row.subject_id, row.original, row.m) for row in column_rows],
            [(*row, m) for row in inputs],
        )
        brute.assert_noise_statistics(
            [(row.original, row.noisy) for row in column_rows], 0.3, m
        )
        change_flags.append(
            {
                row.subject_id: row.noisy != row.original
                for row in column_rows
                if row.original is not None
            }
        )
    for first, second in combinations(change_flags, 2):
        both_changed = [
            first[subject] and second[subject]
            for subject in first.keys() & second.keys()
        ]
        assert abs(np.mean(both_changed) - 0.09) <= 1.5 / math.sqrt(len(both_changed))


def calibrate_noise(rows: list[Row], folder: str) -> None:
    inputs = select(folder, "SELECT y, obs_id FROM observations WHERE isfinite(y)")

    def compute_rho(m: float) -> float:
        return brute.classic_rho(
            [y for y, _ in inputs],
            [brute.keyed_noise(y, key, 0.3, m) for y, key in inputs],
        )

    [result] = rows
    assert_rows(
        rows,
        [(len(inputs), result.m, compute_rho(result.m), compute_rho(result.m + 0.25))],
    )
    assert result.m % 0.25 == 0 and 0 <= result.m <= 256
    assert result.rho >= 0.95 and (result.rho_next < 0.95 or result.m == 256)


def recover_distribution(rows: list[Row], folder: str) -> None:
    inputs = select(
        folder, "SELECT age, subject_id FROM subjects WHERE age BETWEEN 0 AND 120"
    )
    in_noise_range = np.array(
        [
            np.abs(np.arange(121) - brute.keyed_noise(age, key, 1, 5)) <= 5
            for age, key in inputs
        ]
    )
    probs = np.full(121, 1 / 121)
    for _ in range(20):
        probs = (in_noise_range * probs / (in_noise_range @ probs)[:, None]).mean(
            axis=0
        )
    assert_rows(
        rows,
        zip(
            range(121),
            np.bincount([age for age, _ in inputs], minlength=121) / len(inputs),
            probs,
        ),
    )


def spearman_screening(rows: list[Row], folder: str) -> None:
    studies = brute.group_by_key(select(folder, f"SELECT study_id, x, y {COMPLETE}"))
    stats = [
        (study, len(x), brute.rho(x, y))
        for study, (x, y) in studies.items()
        if len(x) >= 10
    ]
    stats = [
        (study, n, rho, max(1e-15, math.erfc(abs(rho) * math.sqrt((n - 1) / 2))))
        for study, n, rho in stats
        if rho is not None
    ]
    stats.sort(key=lambda row: row[3])
    scaled_p_values = [
        row[3] * len(stats) / rank for rank, row in enumerate(stats, start=1)
    ]
    expected = [(*row, min(scaled_p_values[index:])) for index, row in enumerate(stats)]
    assert_rows(
        *(
            [(*row[:3], math.log(row[3]), math.log(row[4])) for row in table]
            for table in (rows, expected)
        )
    )


def kendall_screening(rows: list[Row], folder: str) -> None:
    """Check against the textbook variance formula, whose algebraic form differs from the operator's."""
    stats = []
    for study, (x, y) in brute.group_by_key(
        select(folder, f"SELECT study_id, x, y {COMPLETE}")
    ).items():
        n, ties = len(x), [
            np.unique(column, return_counts=True)[1].astype(float) for column in (x, y)
        ]
        if n >= 10 and min(map(len, ties)) > 1:
            s = brute.tau_a(x, y) * math.comb(n, 2)
            variance = (
                n * (n - 1) * (2 * n + 5)
                - sum(np.sum(t * (t - 1) * (2 * t + 5)) for t in ties)
            ) / 18
            variance += math.prod(np.sum(t * (t - 1)) for t in ties) / (
                2 * math.perm(n, 2)
            )
            variance += math.prod(np.sum(t * (t - 1) * (t - 2)) for t in ties) / (
                9 * math.perm(n, 3)
            )
            tau_b = s / math.sqrt(
                math.prod(math.comb(n, 2) - np.sum(t * (t - 1)) / 2 for t in ties)
            )
            z = s / math.sqrt(variance)
            stats.append(
                (study, n, tau_b, z, max(1e-15, math.erfc(abs(z) / math.sqrt(2))))
            )
    stats.sort(key=lambda row: row[4])
    scaled_p_values = [
        row[4] * len(stats) / rank for rank, row in enumerate(stats, start=1)
    ]
    expected = [(*row, min(scaled_p_values[index:])) for index, row in enumerate(stats)]
    assert_rows(
        *(
            [(*row[:4], math.log(row[4]), math.log(row[5])) for row in table]
            for table in (rows, expected)
        )
    )


def permutation_test_spearman(rows: list[Row], folder: str) -> None:
    studies = brute.group_by_key(select(folder, f"SELECT study_id, x, y {COMPLETE}"))
    stats = [
        (study, len(x), brute.rho(x, y))
        for study, (x, y) in studies.items()
        if len(x) >= 3
    ]
    assert_rows([row[:3] for row in rows], [row for row in stats if row[2] is not None])
    rng, mismatches = np.random.default_rng(0), 0
    for row in rows:
        x, y = (
            brute.ranks(column) - (row.n + 1) / 2 for column in studies[row.study_id]
        )
        expected_p = np.mean(
            np.abs(rng.permuted(np.tile(y, (3000, 1)), axis=1) @ x) >= abs(x @ y)
        )
        mismatches += abs(row.p_value - expected_p) > 0.02 + 0.3 * math.sqrt(
            expected_p * (1 - expected_p)
        )
        assert round(row.p_value * 200, 6) in range(1, 201)
    assert mismatches <= len(rows) / 100


def bootstrap_spearman(rows: list[Row], folder: str) -> None:
    from_clause = "FROM subjects WHERE aptitude IS NOT NULL AND NOT isnan(screen_hours)"
    cohorts = brute.group_by_key(
        select(folder, f"SELECT cohort, aptitude, screen_hours {from_clause}")
    )
    stats = [
        (cohort, len(x), brute.rho(x, y))
        for cohort, (x, y) in cohorts.items()
        if len(x) >= 30
    ]
    assert_rows([row[:3] for row in rows], [row for row in stats if row[2] is not None])
    rng = np.random.default_rng(0)
    for row in rows:
        bootstrap_rhos = [
            brute.rho(*rng.choice(cohorts[row.cohort], row.n, axis=1))
            for _ in range(3000)
        ]
        bounds = np.quantile(
            [rho for rho in bootstrap_rhos if rho is not None], [0.001, 0.1, 0.9, 0.999]
        )
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )


def approx_quantiles(rows: list[Row], folder: str) -> None:
    quantities = brute.group_by_key(
        select(folder, f"SELECT quantity_id, value {BY_QUANTITY}")
    )
    probs = (0.01, 0.25, 0.5, 0.75, 0.99)
    expected = [
        (quantity, q, len(values))
        for quantity, [values] in quantities.items()
        for q in probs
    ]
    assert_rows([row[:3] for row in rows], expected)
    for row in rows:
        brute.assert_quantile(
            quantities[row.quantity_id][0], row.estimate, row.q, 0.001
        )


def stream_running_quantiles(rows: list[Row], folder: str) -> None:
    series = brute.group_by_key(
        select(folder, "SELECT series_id, value FROM readings WHERE isfinite(value)")
    )
    assert_rows(
        [row[:2] for row in rows],
        [(key, len(values)) for key, [values] in series.items()],
    )
    for row in rows:
        brute.assert_quantile(series[row.series_id][0], row.p50, 0.5, 0.01)
        brute.assert_quantile(series[row.series_id][0], row.p95, 0.95, 0.01)


def quantiles_from_daily_summaries(rows: list[Row], folder: str) -> None:
    day_expr = "make_timestamp(epoch_us(observed_at))::DATE"
    inputs = select(
        folder,
        f"SELECT quantity_id, {day_expr}, value {BY_QUANTITY} AND observed_at IS NOT NULL",
    )
    assert_rows([row[:2] for row in rows], {row[:2] for row in inputs})
    quantities = brute.group_by_key(
        (quantity, day.toordinal(), value) for quantity, day, value in inputs
    )
    for row in rows:
        days, values = quantities[row.quantity_id]
        window_values = values[
            (days <= row.last_day.toordinal()) & (days > row.last_day.toordinal() - 28)
        ]
        assert row.n == len(window_values) and row.p50 <= row.p95
        brute.assert_quantile(window_values, row.p50, 0.5, 0.02)
        brute.assert_quantile(window_values, row.p95, 0.95, 0.02)


def approx_ranks(rows: list[Row], folder: str) -> None:
    rank_by_id = dict(rows)
    assert [(len(rows),)] == select(folder, "SELECT count(*) FROM observations")
    keys, x = zip(
        *select(
            folder, "SELECT obs_id, x FROM observations WHERE NOT isnan(x) ORDER BY x"
        )
    )
    actual = np.array([rank_by_id.pop(key) for key in keys])
    assert set(rank_by_id.values()) <= {None}
    assert np.abs(actual - (brute.ranks(x) - 0.5) / len(x)).max() <= 0.005
    assert (np.diff(actual) >= 0).all() and len(set(zip(x, actual))) == len(set(x))


def approx_spearman(rows: list[Row], folder: str) -> None:
    x, y = zip(*select(folder, f"SELECT x, y {COMPLETE}"))
    assert rows == [(len(x), pytest.approx(brute.classic_rho(x, y), abs=0.005))]


def approx_kendall(rows: list[Row], folder: str) -> None:
    x, y = zip(*select(folder, f"SELECT x, y {COMPLETE}"))
    assert rows == [(len(x), pytest.approx(brute.tau_a(x, y), abs=0.01))]


def median_slope(rows: list[Row], folder: str) -> None:
    assert_median_slopes(
        rows, brute.group_by_key(select(folder, f"SELECT study_id, x, y {FINITE}"))
    )


def assert_median_slopes(rows: list[Row], studies: dict) -> None:
    assert_rows(
        [row[:2] for row in rows],
        [(study, len(x)) for study, (x, _) in studies.items()],
    )
    for study, _, slope, intercept in rows:
        x, y = studies[study]
        if len(set(x)) == 1:
            assert slope is None and intercept is None
            continue
        counts = np.zeros(3)
        tolerance = 1e-9 * (1 + abs(slope))
        for x0, y0 in zip(x, y):
            slopes = (y[x > x0] - y0) / (x[x > x0] - x0)
            counts += (
                (slopes < slope - tolerance).sum(),
                (slopes > slope + tolerance).sum(),
                len(slopes),
            )
        assert max(counts[:2]) <= 0.51 * counts[2]
        assert intercept == pytest.approx(brute.median(y - slope * x))


def spatial_median(rows: list[Row], folder: str) -> None:
    assert_spatial_medians(
        rows, brute.group_by_key(select(folder, f"SELECT study_id, x, y {FINITE}"))
    )


def assert_spatial_medians(rows: list[Row], studies: dict) -> None:
    assert_rows(
        [row[:2] for row in rows],
        [(study, len(x)) for study, (x, _) in studies.items()],
    )
    for study, n, center_x, center_y, total_distance in rows:
        x, y = studies[study]
        assert total_distance == pytest.approx(
            np.hypot(x - center_x, y - center_y).sum()
        )
        assert total_distance <= 1.001 * brute.min_total_distance(x, y) + 1e-9 * n


def monotone_fit(rows: list[Row], folder: str) -> None:
    assert_rows(
        rows,
        expected_monotone_fit(
            select(folder, f"SELECT study_id, obs_id, x, y {FINITE}")
        ),
    )


def expected_monotone_fit(points: list[tuple]) -> list[tuple]:
    expected = []
    for study, (keys, x, y) in brute.group_by_key(points).items():
        sign = -1 if (brute.ranks(x) - (len(x) + 1) / 2) @ brute.ranks(y) < 0 else 1
        fitted = sign * brute.fit_isotonic(x, sign * y)
        expected += [
            (int(key), study, "rising" if sign > 0 else "falling", value)
            for key, value in zip(keys, fitted)
        ]
    return expected


def k_medians(rows: list[Row], folder: str) -> None:
    points = np.array(sorted(select(folder, f"SELECT x, y {FINITE}")))
    centers = points[[(2 * j + 1) * len(points) // 16 for j in range(8)]]
    for _ in range(10):
        cluster_ids = np.abs(points[:, None] - centers).sum(axis=2).argmin(axis=1)
        for j in set(cluster_ids):
            centers[j] = np.median(points[cluster_ids == j], axis=0)
    assert_rows(
        rows, [(j, int((cluster_ids == j).sum()), *centers[j]) for j in range(8)], 0
    )


def median_regression(rows: list[Row], folder: str) -> None:
    columns = "score_after, 1, score_before, screen_hours, age"
    from_clause = (
        "FROM subjects WHERE isfinite(screen_hours + score_after + score_before + age)"
    )
    splits = brute.group_by_key(
        select(folder, f"SELECT subject_id % 5 = 0, {columns} {from_clause}")
    )
    [result] = rows
    errors = [
        np.abs(splits[is_test][0] - np.array(result[2:6]) @ splits[is_test][1:])
        for is_test in (False, True)
    ]
    assert_rows(rows, [(*map(len, errors), *result[2:6], *map(np.mean, errors))])
    assert (
        result.train_error
        <= 1.005 * brute.min_mean_absolute_error(splits[False][1:].T, splits[False][0])
        + 1e-6
    )


def rank_feature_classifier(rows: list[Row], folder: str) -> None:
    train_filter = "passed IN (0, 1) AND subject_id % 5 != 0"
    rhos = {}
    for name in (
        "age",
        "aptitude",
        "income",
        "reaction_ms",
        "score_before",
        "screen_hours",
    ):
        pairs = select(
            folder,
            f"SELECT {name}::DOUBLE AS v, passed FROM subjects WHERE {train_filter} AND isfinite(v)",
        )
        rhos[name] = brute.rho(*zip(*pairs))
    top_features = sorted(rhos, key=lambda name: -abs(rhos[name]))[:3]
    expected = select(
        folder,
        f"SELECT subject_id, '{','.join(top_features)}' FROM subjects WHERE ({train_filter}) IS NOT TRUE",
    )
    assert_rows([row[:2] for row in rows], expected)
    scores = {row.subject_id: row.pass_score for row in rows}
    assert all(0 <= score <= 1 for score in scores.values())
    test_filter = f"passed IN (0, 1) AND subject_id % 5 = 0 AND isfinite({'::DOUBLE + '.join(top_features)})"
    test_rows = select(
        folder,
        f"SELECT subject_id, passed, {top_features[0]}::DOUBLE FROM subjects WHERE {test_filter}",
    )
    keys, labels, top_feature_values = map(np.array, zip(*test_rows))
    baseline_auc = brute.area_under_curve(
        top_feature_values * np.sign(rhos[top_features[0]]), labels
    )
    assert (
        brute.area_under_curve(np.array([scores[key] for key in keys]), labels)
        >= baseline_auc - 0.05
    )


def model_noise_robustness(rows: list[Row], folder: str) -> None:
    baseline, *_, noisiest = sorted(rows)
    [(n_test,)] = select(
        folder,
        "SELECT count(*) FROM subjects WHERE passed IN (0, 1) AND subject_id % 5 = 0",
    )
    assert {row.n_test for row in rows} == {n_test}
    assert (
        (baseline.p, baseline.m_iqr) == (0, 0)
        and baseline.auc > 0.75
        and baseline.accuracy > 0.65
    )
    assert noisiest.auc < baseline.auc - 0.1
    assert_rows(
        [row[-2:] for row in rows],
        [(baseline.accuracy - row.accuracy, baseline.auc - row.auc) for row in rows],
    )
