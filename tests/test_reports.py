"""Check every report against reference SQL or brute force on sample and edge-case tables, and test empty input."""

from __future__ import annotations

import inspect
from collections.abc import Callable

import pytest

from rankloom.queries import all_reports
from tests import report_checks
from tests.support import (
    CLUSTER_LIKE_CONF,
    Result,
    assert_matches_sql,
    data_dir,
    run_reports_concurrently,
    settings,
)

REPORTS = all_reports()

#: Expected row count of each report on empty input. Reports not listed here return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_kendall": 1,
    "approx_spearman": 1,
    "calibrate_noise": 1,
    "column_medians": 7,
    "customer_activity_correlation": 1,
    "kendall_matrix": 10,
    "kendall_overall": 1,
    "median_overall": 1,
    "median_regression": 1,
    "median_rollup": 1,
    "noise_effect_on_correlation": 4,
    "spearman_matrix": 21,
    "spearman_overall": 1,
}

pytestmark = pytest.mark.parametrize("report", REPORTS.values(), ids=REPORTS)


def get_selected_reports(request: pytest.FixtureRequest) -> list[Callable]:
    """Return the reports needed by the selected tests that use the requesting fixture."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return [item.callspec.params["report"] for item in dependent_tests]


@pytest.fixture(scope="module")
def on_sample_tables(request, spark):
    return run_reports_concurrently(
        spark, data_dir("sf0.001"), get_selected_reports(request)
    )


@pytest.fixture(scope="module")
def on_odd_tables(request, spark, odd_dir):
    with settings(spark, CLUSTER_LIKE_CONF):
        return run_reports_concurrently(spark, odd_dir, get_selected_reports(request))


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_reports_concurrently(spark, empty_dir, get_selected_reports(request))


def check_report(report: Callable, result: Result, input_dir: str) -> None:
    reference_sql = getattr(
        inspect.getmodule(report), f"{report.__name__.upper()}_SQL", None
    )
    if reference_sql:
        assert_matches_sql(result, input_dir, reference_sql)
    else:
        getattr(report_checks, report.__name__)(result.rows, input_dir)


def test_sample_tables(report, on_sample_tables):
    check_report(report, on_sample_tables[report].result(), data_dir("sf0.001"))


def test_edge_case_tables_with_split_groups(report, on_odd_tables, odd_dir):
    result = on_odd_tables[report].result()
    assert result.rows
    check_report(report, result, odd_dir)


def test_empty_tables(report, on_empty_tables):
    rows = on_empty_tables[report].result().rows
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(report.__name__, 0)
    for name, value in (cell for row in rows for cell in row.asDict().items()):
        if name in ("n", "sum_d2") or name.startswith("n_"):
            assert value == 0
        else:
            assert value is None or isinstance(value, str) or name == "m"
