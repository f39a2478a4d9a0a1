"""Tests for stored tables and their batch and streaming jobs: incremental updates, failure recovery and replays."""

from __future__ import annotations

import random
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from rankloom.jobs.corrections import CorrectedReadings
from rankloom.jobs.daily_medians import DailyMedians
from rankloom.jobs.release import (
    RELEASED_SCHEMA,
    WITHHELD_SCHEMA,
    publish_noisy_release,
)
from rankloom.jobs.summaries import DailySummaries
from rankloom.queries import noise, upkeep
from rankloom.sources.stored import BucketedTable, KeyedTable, StoredTable
from rankloom.sources.tables import SCHEMAS, read_table, stream_table
from rankloom.sources.text import stream_lines
from rankloom.streaming.alerts import OutlierAlertStream
from rankloom.streaming.correlations import KendallStream, PairFileStream
from rankloom.streaming.medians import DailyMedianStream, RunningQuantileStream
from rankloom.streaming.noise_audit import NoiseAuditStream
from rankloom.streaming.running import run_available_now
from tests import report_checks
from tests.support import assert_rows, select, stop_at_write


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def deliver(spark, odd_dir, tmp_path):
    """Return a function that streams a table to a job in two random micro-batches, restarting between them.

    Unless ``fail_after_writes`` is None, the second micro-batch fails after that many completed table writes.
    After recovery, its checkpoint commit is deleted to force a replay.
    """

    def run(job, table_name: str, fail_after_writes: int | None) -> None:
        arrow_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        shuffled_indices = random.Random(3).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        (tmp_path / f"{table_name}.parquet").mkdir()

        def run_stream() -> None:
            run_available_now(
                job.writer(stream_table(spark, str(tmp_path), table_name))
            )

        for batch_id in range(2):
            pq.write_table(
                arrow_table.take(shuffled_indices[batch_id::2]),
                tmp_path / f"{table_name}.parquet" / f"{batch_id}.parquet",
            )
            if batch_id and fail_after_writes is not None:
                with stop_at_write(fail_after_writes + 1):
                    run_stream()
            run_stream()
        delete_checkpoint_commit(job.output, 1)
        run_stream()

    return run


def delete_checkpoint_commit(output: str, batch_id: int) -> None:
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        Path(output, "checkpoint", "commits", filename).unlink()


def test_stored_table_ignores_uncommitted_and_duplicate_batches(spark, output):
    table = StoredTable(spark, output, "id bigint")
    assert table.read().collect() == []
    table.append("a", spark.range(2))
    table.append("a", spark.range(50))
    table.append("b", spark.range(70))
    Path(table.batches()[-1].path, "_SUCCESS").unlink()
    table = StoredTable(spark, output, "id bigint")
    table.append("b", spark.range(5, 6))
    assert_rows(table.read(), [(0,), (1,), (5,)])
    table.replace(spark.range(9, 10))
    assert_rows(table.read(), [(9,)])
    with pytest.raises(ValueError):
        table.append("../elsewhere", spark.range(1))


def test_keyed_table_updates_deletes_and_compacts(spark, output):
    table = KeyedTable(spark, output, "k int, v int", ["k"], max_changes=2)
    expected = {}
    batches = [
        {1: 1, 2: 2, None: 3},
        {1: 4, 3: 5},
        {None: 6, 3: -1},
        {2: -1, 1: 7},
        {3: 8, None: -1},
    ]
    for index, changes in enumerate(batches):
        table.upsert(
            f"b{index}",
            spark.createDataFrame(changes.items(), "k int, v int"),
            delete_where="v < 0",
        )
        expected |= changes
        assert_rows(table.read(), [row for row in expected.items() if row[1] >= 0])
    assert [batch.name for batch in table.current()] == ["b3", "b4"]


def test_bucketed_table_compacts_and_prunes_buckets(spark, output):
    for batch_id in range(24):
        table = BucketedTable(spark, output, "key bigint, batch int", ["key"])
        batch_df = (
            spark.range(1)
            .selectExpr(f"{batch_id % 5}L AS key", f"{batch_id} AS batch")
            .filter("batch != 9")
        )
        appended_df = table.append(f"b{batch_id}", batch_df)
    assert_rows(appended_df, [(3, 23)])
    assert [batch.name for batch in table.current()] == ["b7", "b15", "b23"]
    assert_rows(
        table.read(),
        [(batch_id % 5, batch_id) for batch_id in range(24) if batch_id != 9],
    )
    existing_df = table.beside("b23")
    assert_rows(
        existing_df.filter("key = 3"), [(3, batch_id) for batch_id in (3, 8, 13, 18)]
    )
    assert (
        len(existing_df.inputFiles()) == 3
        and len({Path(file).parent.name for file in existing_df.inputFiles()}) == 1
    )
    assert table.beside("b9").collect() == []


def test_partially_loaded_month_picks_up_new_readings(spark, output):
    def build_readings(*ids: int):
        month_day_by_id = {1: (1, 5), 2: (1, 20), 3: (1, 30), 4: (2, 1)}
        rows = [
            (
                i,
                7,
                float(i),
                datetime(2024, 1, 5, tzinfo=UTC),
                datetime(2024, *month_day_by_id[i], tzinfo=UTC),
            )
            for i in ids
        ]
        return spark.createDataFrame(rows, SCHEMAS["readings"])

    job = DailyMedians(spark, output)
    day = date(2024, 1, 5)
    with stop_at_write(2):
        job.catch_up(build_readings(1))
    assert_rows(
        job.catch_up(build_readings(1, 2, 2, 4)), [(7, day, 3, 2.0, date(2024, 2, 1))]
    )
    assert_rows(
        job.catch_up(build_readings(1, 2, 3, 4)), [(7, day, 4, 2.5, date(2024, 2, 1))]
    )


def test_corrections_handle_out_of_order_batches_failures_and_duplicates(
    spark, odd_dir, output
):
    corrections_df = read_table(spark, odd_dir, "corrections")
    store = CorrectedReadings(spark, output)
    store.initialize(read_table(spark, odd_dir, "readings"))
    store.apply("odd", corrections_df.filter("correction_id % 2 = 1"))
    for _ in range(3):
        with stop_at_write(2):
            store.apply("even", corrections_df.filter("correction_id % 2 = 0"))
    with pytest.raises(RuntimeError, match="stopped halfway"):
        store.apply("sent-again", corrections_df)
    store.apply("even", corrections_df.filter("correction_id % 2 = 0"))
    store.apply("sent-again", corrections_df)
    assert_rows(
        store.medians.read(), select(odd_dir, upkeep.MERGE_CORRECTIONS_INTO_MEDIANS_SQL)
    )
    unknown_kind_filter = "change_kind IN ('set', 'delete') IS NOT TRUE"
    expected_rejected = select(
        odd_dir, f"SELECT correction_id FROM corrections WHERE {unknown_kind_filter}"
    )
    assert_rows(store.rejected.read().select("correction_id"), expected_rejected)


def test_daily_medians_resume_from_first_incomplete_load(spark, odd_dir, output):
    readings_df = read_table(spark, odd_dir, "readings")
    job = DailyMedians(spark, output)
    with stop_at_write(4):
        job.catch_up(readings_df)
    assert [batch.name[:7] for batch in job.medians.batches()] == ["2024-01"]
    job.catch_up(readings_df)
    job.load(date(2024, 1, 1), readings_df)
    assert_rows(job.medians.read(), select(odd_dir, upkeep.UPSERT_DAILY_MEDIANS_SQL))


def test_noisy_release_overwrites_on_rerun_and_excludes_original_values(
    spark, odd_dir, output
):
    input_dfs = [
        read_table(spark, odd_dir, name)
        for name in ("readings", "series_info", "quantities")
    ]
    for seed in (1, 42):
        publish_noisy_release(*input_dfs, output, seed)
    expected = select(odd_dir, noise.NOISY_RELEASE_SQL)
    [release_batch] = StoredTable(
        spark, f"{output}/released", RELEASED_SCHEMA
    ).current()
    assert_rows(
        spark.read.parquet(release_batch.path),
        [(*row[:2], row[3]) for row in expected if row[2] == "released"],
    )
    withheld_table = StoredTable(spark, f"{output}/withheld", WITHHELD_SCHEMA)
    assert_rows(
        withheld_table.read(), [row[:2] for row in expected if row[2] == "withheld"]
    )


def make_readings_df(spark, start: int, stop: int):
    """Build readings for a single series across two days, with each value equal to its reading ID."""
    timestamp_expr = "timestamp_seconds(id % 2 * 86400)"
    columns = (
        "id AS reading_id",
        "1L AS series_id",
        "double(id) AS value",
        f"{timestamp_expr} AS observed_at",
    )
    return spark.range(start, stop).selectExpr(*columns)


def test_daily_summaries_stay_small_and_merge_across_batches(spark, output):
    summaries = DailySummaries(spark, output)
    for batch_name, start in (("a", 0), ("b", 200_000), ("b", 200_000)):
        summaries.add(
            batch_name,
            make_readings_df(spark, start, start + 200_000).withColumnRenamed(
                "series_id", "quantity_id"
            ),
        )
    assert summaries.table.read().agg(F.max(length("sketch"))).first()[0] < 12_000
    quantiles_df = summaries.trailing_quantiles(28, {"p95": 0.95}).selectExpr(
        "last_day", "n", "p95 / 400000"
    )
    assert_rows(
        quantiles_df,
        [(date(1970, 1, 1), 200_000, 0.95), (date(1970, 1, 2), 400_000, 0.95)],
        0.02,
    )


def test_noise_audit_stream(spark, deliver, odd_dir, output):
    job = NoiseAuditStream(spark, output, 0.3, 5, 42)
    deliver(job, "readings", fail_after_writes=None)
    assert_rows(job.read(), select(odd_dir, upkeep.STREAM_NOISE_AUDIT_SQL))


def test_daily_median_stream(spark, deliver, odd_dir, output):
    job = DailyMedianStream(spark, output, read_table(spark, odd_dir, "series_info"))
    deliver(job, "readings", fail_after_writes=2)
    on_time_medians = select(odd_dir, upkeep.STREAM_WINDOW_MEDIAN_SQL)
    assert_rows(job.read(), on_time_medians)
    valid_filter = "isfinite(value) AND observed_at IS NOT NULL"
    [(valid_count,)] = select(
        odd_dir, f"SELECT count(DISTINCT reading_id) FROM readings WHERE {valid_filter}"
    )
    assert (
        job.late.read().count()
        == valid_count - sum(row[2] for row in on_time_medians)
        > 0
    )


def test_kendall_stream(spark, deliver, odd_dir, output):
    job = KendallStream(spark, output)
    deliver(job, "observations", fail_after_writes=1)
    assert_rows(job.read(), select(odd_dir, upkeep.STREAM_KENDALL_SQL))


def test_outlier_alert_stream(spark, deliver, odd_dir, output):
    job = OutlierAlertStream(
        spark, output, read_table(spark, odd_dir, "readings"), upkeep.ALERTS_FROM
    )
    deliver(job, "readings", fail_after_writes=0)
    assert_rows(job.read(), select(odd_dir, upkeep.STREAM_OUTLIER_ALERTS_SQL))


def test_running_quantile_stream(spark, deliver, odd_dir, output):
    job = RunningQuantileStream(spark, output)
    deliver(job, "readings", fail_after_writes=0)
    report_checks.stream_running_quantiles(job.read().collect(), odd_dir)


def test_running_quantile_state_stays_small_for_long_series(spark, tmp_path, output):
    job = RunningQuantileStream(spark, output)
    for start in (0, 200_000, 400_000):
        make_readings_df(spark, start, start + 200_000).write.mode("append").parquet(
            f"{tmp_path}/readings.parquet"
        )
        run_available_now(job.writer(stream_table(spark, str(tmp_path), "readings")))
    assert_rows(
        job.read().selectExpr("n", "p50 / n", "p95 / n"), [(600_000, 0.5, 0.95)], 0.01
    )
    assert (
        sum(
            file.stat().st_size
            for file in Path(output, "checkpoint", "state").rglob("*.delta")
        )
        < 100_000
    )


def test_pair_file_stream_merges_part_files_across_batches(spark, tmp_path, output):
    # The corrupt lines are synthetic test data.
    file_batches = [
        {"a/part-0": "1\t1\n2\t2\nx\ty\n", "b": "\n"},
        {"a/part-1": "3\t4\n4\t3\nnan\t1\n5\n"},
    ]
    job = PairFileStream(spark, output)
    input_dir = tmp_path / "in"
    (input_dir / "a").mkdir(parents=True)
    for file_batch in file_batches:
        for filename, text in file_batch.items():
            (input_dir / filename).write_text(text)
        with stop_at_write(3):
            run_available_now(
                job.writer(stream_lines(spark, str(input_dir), pieces=True))
            )
        run_available_now(job.writer(stream_lines(spark, str(input_dir), pieces=True)))
    assert_rows(job.read(), [("in/a", 1, 1, 4, 0.8), ("in/b", 1, 0, 0, None)])
    assert_rows(job.quarantine.read(), [("in/a", "x\ty")])
