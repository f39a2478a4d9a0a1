"""Tests for distributed execution: skew handling, broadcast thresholds, query plans and shared scratch storage."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import rankloom
from rankloom.plans.joins import BROADCAST_BYTES_SETTING, join_lookup, filter_by_keys
from rankloom.plans.salting import LargeGroups
from rankloom.plans.slabs import SLAB_ROWS_SETTING, plan_slab_layouts
from rankloom.plans.workspace import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from rankloom.queries import medians
from tests.support import assert_rows, data_dir, settings

ROWS = 1_200_000


@pytest.fixture(scope="module")
def skewed(spark) -> DataFrame:
    """Return rows split into thirds: a hot key with distinct values, one with a constant value, and many small groups."""
    group_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id % 30011 END AS g"
    return spark.range(0, ROWS, 1, 16).selectExpr(
        "id", group_expr, "if(id % 3 = 1, 0, sqrt(id)) AS x", "sin(id) AS y"
    )


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_hot_keys_and_values_do_not_skew_window_partitions(skewed):
    [layout] = plan_slab_layouts(skewed, [["x"]], ["g"])
    assert len(layout.groups) == 2
    partition_sizes_df = layout.gather(skewed).select(
        F.count("*").over(layout.window()).alias("rows")
    )
    assert partition_sizes_df.agg(F.max("rows")).first()[0] < ROWS / 25


def test_range_boundary_count_does_not_grow_with_row_count(spark):
    counts = [
        plan_slab_layouts(spark.range(num_rows), [["id"]], per_task=4)[0].count
        for num_rows in (3_000_000, 30_000_000)
    ]
    assert counts == [2 * 4 * 8 + 1] * 2


def test_large_groups_are_salted_evenly(skewed):
    large_groups = LargeGroups(skewed, ["g"])
    assert large_groups.sizes == [ROWS // 3] * 2
    assert (
        large_groups.deal(skewed, ["id"])
        .groupBy("g", "_share")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < ROWS / 25
    )


@pytest.mark.parametrize(
    ("operator", "shuffles", "python"),
    [
        (lambda df: rankloom.add_noise(df, "x", 0.3, 5, key=["id"]), 0, False),
        (lambda df: rankloom.average_rank(df, "x"), 1, False),
        (
            lambda df: rankloom.sorted_index(df, "x", ["g"], ["id"], rank="rank"),
            1,
            False,
        ),
        (lambda df: rankloom.median(df, "x", ["g"]), 2, False),
        (lambda df: rankloom.rank_differences(df, "x", "y"), 2, False),
        (lambda df: rankloom.kendall(df.filter("g > 0"), "x", "y", ["g"]), 2, True),
    ],
    ids=["noise", "rank", "index", "median", "differences", "kendall"],
)
def test_plans_avoid_extra_shuffles_and_expensive_operators(
    skewed, capsys, operator, shuffles, python
):
    plan = get_query_plan(operator(skewed), capsys)
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("SinglePartition|Cartesian|Broadcast|EvalPython", plan)
    assert ("MapInArrow" in plan) == python


def test_codegen_methods_stay_below_jit_size_limit(spark, capsys):
    df = spark.range(60_000).selectExpr("id % 16 AS a", "id % 7 AS b", "sin(id) AS x")
    with settings(spark, {SLAB_ROWS_SETTING: 20, "spark.sql.adaptive.enabled": False}):
        rankloom.quantiles(
            df, "x", {f"q{index}": index / 7 for index in range(7)}, ["a", "b"]
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_results_are_unchanged_after_partial_shuffle_output_loss(spark, skewed):
    spark_context = spark.sparkContext._jsc.sc()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    ranked_df = rankloom.rank_differences(skewed.filter("id < 400000"), "x", "y", ["g"])
    checksum_df = ranked_df.selectExpr("id", "xxhash64(id, rank_x, rank_y)").filter(
        "id % 50 = 0"
    )
    first_shuffle_id = spark_context.newShuffleId() + 1
    expected = sorted(checksum_df.collect())
    # Simulate executor loss by unregistering one map task's output from each shuffle, as Spark would.
    shuffle_ids = [
        shuffle_id
        for shuffle_id in range(first_shuffle_id, spark_context.newShuffleId())
        if tracker.containsShuffle(shuffle_id)
    ]
    for shuffle_id in shuffle_ids:
        tracker.unregisterMapOutput(
            shuffle_id, 1, spark_env.blockManager().blockManagerId()
        )
    assert len(shuffle_ids) == 3 and sorted(checksum_df.collect()) == expected


def test_nondeterministic_input_is_materialized_before_reuse(spark, skewed):
    random_df = skewed.filter("id < 400000").selectExpr(
        "double(java_method('java.lang.Math', 'random')) AS draw"
    )
    position_stats_df = rankloom.sorted_index(random_df, "draw").selectExpr(
        "count(DISTINCT position)", "max(position)"
    )
    assert position_stats_df.collect() == [(400_000, 399_999)]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, capsys):
    plan = get_query_plan(
        medians.quantiles_by_series(spark, data_dir("sf0.001")), capsys
    )
    assert "GreaterThan(value,-Infinity)" in plan
    assert "ReadSchema: struct<series_id:bigint,value:double>" in plan


@pytest.mark.parametrize(("limit", "broadcast"), [(10**6, True), (100, False)])
def test_lookup_table_is_broadcast_only_below_threshold(
    spark, capsys, limit, broadcast
):
    df = spark.range(600).selectExpr("id", "if(id % 2 = 0, NULL, id % 50) AS k")
    lookup_df = spark.range(40).selectExpr("nullif(id, 0) AS k", "-id AS v")
    with settings(spark, {BROADCAST_BYTES_SETTING: limit, SLAB_ROWS_SETTING: 20}):
        joined_df = join_lookup(df, lookup_df, ["k"])
    assert ("_salt" not in get_query_plan(joined_df, capsys)) == broadcast
    assert_rows(
        joined_df.drop("k"),
        [
            (i, 0 if i % 2 == 0 else -(i % 50) if i % 50 < 40 else None)
            for i in range(600)
        ],
    )


@pytest.mark.parametrize("keys", [0, 5, 500])
def test_filter_by_keys_handles_empty_small_and_large_key_sets(spark, keys):
    filtered_df = filter_by_keys(
        *[spark.range(count).selectExpr("nullif(id, 0) AS k") for count in (900, keys)]
    )
    assert_rows(filtered_df, [(key or None,) for key in range(keys)])


def test_materialize_writes_under_scratch_root(spark):
    assert all(
        get_scratch_root(spark).removeprefix("file:") in file
        for file in materialize(spark.range(9)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    existing_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dir = Path(create_scratch_folder(spark, "test").removeprefix("file:"))
        assert scoped_dir.is_dir()
    assert (
        not scoped_dir.exists()
        and scoped_dir.parent.is_dir()
        and existing_df.count() == 3
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
