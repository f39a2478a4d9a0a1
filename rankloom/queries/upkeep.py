"""Queries that run table maintenance jobs and streams to completion, each in a new scratch folder.

To persist their output and resume them later, use the classes in :mod:`rankloom.jobs` and
:mod:`rankloom.streaming` with your own output folder.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rankloom.jobs.corrections import CorrectedReadings
from rankloom.jobs.daily_medians import DailyMedians
from rankloom.jobs.files import count_lines
from rankloom.plans.workspace import create_scratch_folder
from rankloom.queries import plain_sql as sql
from rankloom.queries.inputs import NOISE_M, NOISE_P, NOISE_SEED, cast_counts_to_bigint
from rankloom.sources.tables import read_table, stream_table
from rankloom.sources.text import parse_list_lines, parse_pair_lines
from rankloom.streaming.alerts import OutlierAlertStream
from rankloom.streaming.correlations import KendallStream
from rankloom.streaming.medians import DailyMedianStream, RunningQuantileStream
from rankloom.streaming.noise_audit import NoiseAuditStream
from rankloom.streaming.running import run_available_now

#: Readings received before this timestamp form the baseline for outlier alerts.
ALERTS_FROM = datetime(2024, 2, 1, tzinfo=UTC)


def validate_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable, missing, dropped and bad lines in each input file and report its first bad line."""
    lines_by_layout = {
        "list": parse_list_lines(read_table(spark, data_dir, "list_lines")),
        "pairs": parse_pair_lines(read_table(spark, data_dir, "pair_lines")),
    }
    return count_lines(
        read_table(spark, data_dir, "input_files"), lines_by_layout, "file_id"
    )


VALIDATE_INPUT_FILES_SQL = f"""
    WITH lines AS (SELECT 'list' AS layout, file_id, line_no, status FROM {sql.PARSED_LIST_LINES}
                   UNION ALL SELECT 'pairs', file_id, line_no, status FROM {sql.PARSED_PAIR_LINES})
    SELECT file_id, count(status) AS n_lines, count(*) FILTER (status = 'ok') AS n_usable,
           count(*) FILTER (status = 'missing') AS n_missing, count(*) FILTER (status = 'dropped') AS n_dropped,
           count(*) FILTER (status = 'bad') AS n_bad, min(line_no) FILTER (status = 'bad') AS first_bad_line
    FROM input_files LEFT JOIN lines USING (file_id, layout) GROUP BY file_id"""


def merge_corrections_into_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections into the stored readings and return each series' stored median."""
    store = CorrectedReadings(spark, create_scratch_folder(spark, "corrections"))
    store.initialize(read_table(spark, data_dir, "readings"))
    store.apply("all", read_table(spark, data_dir, "corrections"))
    return store.medians.read()


MERGE_CORRECTIONS_INTO_MEDIANS_SQL = f"""
    WITH latest AS (SELECT * FROM corrections WHERE change_kind IN ('set', 'delete')
                    QUALIFY rank() OVER (PARTITION BY reading_id ORDER BY issued_at DESC, correction_id DESC) = 1),
         merged AS (SELECT DISTINCT reading_id, series_id, value FROM readings ANTI JOIN latest USING (reading_id)
                    UNION ALL SELECT reading_id, series_id, value FROM latest WHERE change_kind = 'set')
    SELECT series_id, count({sql.present("value")}) AS n, {sql.median(sql.present("value"))} AS median
    FROM merged GROUP BY series_id"""


def upsert_daily_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings incrementally by month and return each series' stored daily medians."""
    return DailyMedians(spark, create_scratch_folder(spark, "daily")).catch_up(
        read_table(spark, data_dir, "readings")
    )


UPSERT_DAILY_MEDIANS_SQL = f"""
    SELECT series_id, {sql.utc_date("observed_at")} AS observed_on, count(*) AS n, {sql.median("value")} AS median,
           max({sql.utc_date("received_at", "month")}) AS last_load
    FROM {sql.DEDUPLICATED_READINGS} WHERE observed_at IS NOT NULL GROUP BY ALL"""


def stream_noise_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return the deduplicated audit table of original values, noisy values and tags."""
    job = NoiseAuditStream(
        spark, create_scratch_folder(spark, "audit"), NOISE_P, NOISE_M, NOISE_SEED
    )
    run_available_now(job.writer(stream_table(spark, data_dir, "readings")))
    return job.read()


STREAM_NOISE_AUDIT_SQL = f"""
    SELECT DISTINCT reading_id, {sql.present("value")} AS original, {sql.noisy("original", "reading_id")} AS noisy,
           if(original IS NOT DISTINCT FROM noisy, '=', '!') AS tag FROM readings"""


def stream_window_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quantity's exact daily median from streamed readings, accepting data up to one day late."""
    job = DailyMedianStream(
        spark,
        create_scratch_folder(spark, "windows"),
        read_table(spark, data_dir, "series_info"),
    )
    run_available_now(job.writer(stream_table(spark, data_dir, "readings")))
    return job.read()


STREAM_WINDOW_MEDIAN_SQL = f"""
    SELECT quantity_id, observed_on, count(*) AS n, {sql.median("value")} AS median
    FROM (SELECT DISTINCT *, {sql.utc_date("observed_at")} AS observed_on FROM {sql.QUANTITY_READINGS})
    WHERE make_timestamp(epoch_us(received_at)) < observed_on + INTERVAL 48 HOUR GROUP BY ALL"""


def stream_running_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' running median and 95th percentile to within 1% rank error, using bounded state."""
    job = RunningQuantileStream(spark, create_scratch_folder(spark, "quantiles"))
    run_available_now(job.writer(stream_table(spark, data_dir, "readings")))
    return job.read()


def stream_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all observations and return each study's exact pair counts and Kendall's tau."""
    job = KendallStream(spark, create_scratch_folder(spark, "kendall"))
    run_available_now(job.writer(stream_table(spark, data_dir, "observations")))
    return cast_counts_to_bigint(job.read(), "concordant", "discordant")


STREAM_KENDALL_SQL = f"""
    SELECT g AS study_id, n, c AS concordant, d AS discordant, {sql.TAU_A} AS tau_a
    FROM {sql.pair_counts("observations", "x", "y", "study_id")} WHERE n > 0"""


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new readings and return outlier alerts based on the quartiles of historical readings."""
    history = read_table(spark, data_dir, "readings")
    job = OutlierAlertStream(
        spark, create_scratch_folder(spark, "alerts"), history, ALERTS_FROM
    )
    run_available_now(job.writer(stream_table(spark, data_dir, "readings")))
    return job.read()


STREAM_OUTLIER_ALERTS_SQL = f"""
    WITH marked AS (SELECT *, received_at < TIMESTAMPTZ '{ALERTS_FROM}' AS history FROM {sql.DEDUPLICATED_READINGS}),
         quartiles AS (SELECT series_id, s[len(s) // 4 + 1] AS q1, s[3 * len(s) // 4 + 1] AS q3
                       FROM (SELECT series_id, list(value ORDER BY value) AS s
                             FROM marked WHERE history GROUP BY series_id)
                       WHERE len(s) >= 10)
    SELECT reading_id, series_id, value, q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
    FROM marked JOIN quartiles USING (series_id)
    WHERE NOT history AND q1 != q3 AND (value < low_fence OR value > high_fence)"""
