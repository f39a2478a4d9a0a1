"""Tests for cross-table pair counts and the streaming Kendall job that accumulates them."""

from __future__ import annotations

import math
import random
from itertools import combinations, product
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankloom.operators.cross_pairs import QuadrantIndex, count_cross_pairs
from rankloom.streaming import correlations
from tests.support import assert_rows

POINTS_SCHEMA = "study_id bigint, x double, y double"
VALUES = [-math.inf, -1.0, -0.0, 0.0, 1.0, 2.0, 2.5, math.inf]

points = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2]), st.sampled_from(VALUES), st.sampled_from(VALUES)
    )
)


def count_concordant_discordant(pairs) -> tuple[int, int]:
    signs = [
        ((a[1] > b[1]) - (a[1] < b[1])) * ((a[2] > b[2]) - (a[2] < b[2]))
        for a, b in pairs
        if a[0] == b[0]
    ]
    return signs.count(1), signs.count(-1)


def complete(rows, study) -> list[tuple]:
    return [
        row for row in rows if row[0] == study and row[1] in VALUES and row[2] in VALUES
    ]


def make_edge_case_points(count: int, studies: list, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice(studies), *rng.choices([*VALUES, None, math.nan], k=2))
        for _ in range(count)
    ]


@settings(deadline=None, max_examples=300, database=None)
@given(points, points)
def test_quadrant_index_counts_match_brute_force(indexed_points, query_points):
    def to_arrow_arrays(rows):
        return [
            pa.array([row[i] for row in rows], dtype)
            for i, dtype in enumerate(["int64", "double", "double"])
        ]

    query_points = [
        row for row in query_points if row[0] in {point[0] for point in indexed_points}
    ]
    counts = QuadrantIndex(*to_arrow_arrays(indexed_points)).partners(
        *to_arrow_arrays(query_points)
    )
    assert list(zip(*counts)) == [
        count_concordant_discordant(product([row], indexed_points))
        for row in query_points
    ]


def test_count_cross_pairs_shuffles_only_partial_sums(spark):
    large_rows = make_edge_case_points(400, [None, 1, 2], 1)
    small_rows = make_edge_case_points(40, [None, 1, 3], 2)
    result = count_cross_pairs(
        *(
            spark.createDataFrame(rows, POINTS_SCHEMA)
            for rows in (large_rows, small_rows)
        ),
        "x",
        "y",
        "study_id",
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange" not in plan[plan.index("partial_sum") :]
    assert_rows(
        result,
        [
            (
                key,
                *count_concordant_discordant(
                    product(complete(large_rows, key), complete(small_rows, key))
                ),
            )
            for key in (None, 1)
        ],
    )


def test_count_cross_pairs_rejects_input_too_large_to_index(spark, split):
    df = spark.createDataFrame(make_edge_case_points(100, [1], 3), POINTS_SCHEMA)
    with pytest.raises(ValueError, match="can be indexed"):
        count_cross_pairs(df, df, "x", "y", "study_id")


def test_stream_reprocesses_history_only_for_large_batches(spark, split, tmp_path):
    job, history = correlations.KendallStream(spark, str(tmp_path), buckets=2), []
    batches = [(18, [None, 1]), (15, [None, 1, 2]), (0, [1]), (60, [1]), (12, [1, 2])]
    for batch_id, (size, studies) in enumerate(batches):
        rows = make_edge_case_points(size, studies, batch_id)
        with patch.object(
            correlations, "concordance_counts", wraps=correlations.concordance_counts
        ) as counts_spy:
            job.taus.add(
                f"b{batch_id}",
                spark.createDataFrame(rows, POINTS_SCHEMA).dropna(subset=["x", "y"]),
            )
        if size < 20:
            assert counts_spy.call_args.args[0].count() == sum(
                len(complete(rows, study)) for study in studies
            )
        history += rows
    studies = {study: complete(history, study) for study in (None, 1, 2)}
    counts = [
        (
            study,
            len(study_rows),
            *count_concordant_discordant(combinations(study_rows, 2)),
        )
        for study, study_rows in studies.items()
    ]
    assert_rows(
        job.read(),
        [(study, n, c, d, (c - d) / math.comb(n, 2)) for study, n, c, d in counts],
    )
