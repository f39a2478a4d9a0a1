"""Shared test helpers: a local SparkSession, access to the test tables, and row comparison with a float tolerance."""

from __future__ import annotations

import itertools
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from functools import cache
from typing import NamedTuple
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from rankloom.plans.slabs import SLAB_ROWS_SETTING
from rankloom.sources.stored import Batch, BatchFolder
from rankloom.sources.tables import SCHEMAS

#: Spark configuration that splits even a 100-row group into slabs and disables automatic broadcast joins.
CLUSTER_LIKE_CONF = {SLAB_ROWS_SETTING: 20, "spark.sql.autoBroadcastJoinThreshold": -1}

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


def create_local_session() -> SparkSession:
    """Get or create a session tuned for many small queries. It uses a non-UTC time zone to expose time zone bugs."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_STARTUP_JVM_OPTIONS)
        .config("spark.default.parallelism", "2")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(scale: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Set session configuration values for the duration of the block and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@contextmanager
def stop_at_write(count: int) -> Iterator[None]:
    """Inject a failure just before the ``count``-th batch write across all tables, and expect the block to raise it."""
    original_write_once = BatchFolder.write_once
    write_counter = itertools.count(1)

    def patched_write_once(
        folder: BatchFolder, name: str | None, write: Callable, full: bool = False
    ) -> Batch:
        def write_or_fail(batch: Batch) -> None:
            if next(write_counter) == count:
                raise InterruptedError("stopped by the test")
            write(batch)

        return original_write_once(folder, name, write_or_fail, full)

    with patch.object(BatchFolder, "write_once", patched_write_once), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


class StageMetrics(NamedTuple):
    """Metrics aggregated over the tasks of one stage."""

    tasks: int
    rows_scanned: int
    rows_fetched: int
    bytes_shuffled: int


@contextmanager
def recorded_work(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with the metrics of each stage that ran in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    stages = []
    spark.sparkContext.addJobTag(tag)
    try:
        yield stages
    finally:
        spark.sparkContext.removeJobTag(tag)
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    # Long-running sessions evict skipped stages from the status store first. They ran no tasks, so ignore them.
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    for stage in map(jvm_context.statusStore().lastStageAttempt, stage_ids):
        if num_tasks := stage.numCompleteTasks():
            stages.append(
                StageMetrics(
                    num_tasks,
                    stage.inputRecords(),
                    stage.shuffleReadRecords(),
                    stage.shuffleWriteBytes(),
                )
            )


@cache
def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = f"{folder}/{table}.parquet"
            conn.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(table)
        result = conn.sql(sql)
        return result.columns, result.fetchall()


def select(folder: str, sql: str) -> list[tuple]:
    return run_sql(folder, sql)[1]


class Result(NamedTuple):
    columns: list[str]
    rows: list[Row]


def run_reports_concurrently(
    spark: SparkSession, folder: str, reports: Iterable[Callable]
) -> dict[Callable, Future[Result]]:
    """Run reports in a thread pool. Query planning dominates on small tables, so this saves minutes."""

    def run_report(report: Callable) -> Result:
        df = report(spark, folder)
        return Result(df.columns, df.collect())

    with ThreadPoolExecutor(os.cpu_count()) as pool:
        return {report: pool.submit(run_report, report) for report in reports}


def assert_matches_sql(result: Result, folder: str, sql: str) -> None:
    columns, rows = run_sql(folder, sql)
    assert result.columns == columns
    assert_rows(result.rows, rows)


def assert_rows(
    result: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order. Floats may differ by ``tolerance``, relative or absolute."""
    actual = sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        )
        assert matches, f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> list:
    return [
        (0, 0) if value is None else (2, 0) if value != value else (1, value)
        for value in row
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    both_numeric = all(isinstance(value, (int, float, Decimal)) for value in (a, b))
    if both_numeric and (isinstance(a, float) or isinstance(b, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            a != a and b != b
        )
    return a == b
