"""Standard input tables, each stored as a Parquet file or folder named ``<name>.parquet`` in one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.sources.paths import escape_glob, is_file

SCHEMAS = {
    "input_files": "file_id bigint, file_path string, layout string",
    "list_lines": "file_id bigint, line_no bigint, raw_line string",
    "pair_lines": "file_id bigint, line_no bigint, raw_line string",
    "run_requests": "request_id bigint, job_name string, file_id bigint, args array<string>",
    "number_lists": "list_id bigint, list_label string, numbers array<bigint>",
    "quantities": "quantity_id bigint, quantity_name string, unit string, noise_p double, noise_m double",
    "series_info": "series_id bigint, quantity_id bigint, site_id bigint, series_name string",
    "readings": "reading_id bigint, series_id bigint, value double, observed_at timestamp, received_at timestamp",
    "corrections": """correction_id bigint, reading_id bigint, change_kind string, series_id bigint, value double,
                      issued_at timestamp""",
    "observations": "obs_id bigint, study_id bigint, x double, y double, observed_at timestamp",
    "subjects": """subject_id bigint, cohort string, age int, aptitude int, screen_hours double, reaction_ms double,
                   income decimal(14,2), score_before int, score_after int, grade_a int, grade_b int, grade_c int,
                   sample_weight int, enrolled_on date, tested_at timestamp, clock_ns bigint, passed int""",
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double",
    "lineitem": "l_orderkey bigint, l_returnflag string, l_extendedprice double",
}

#: Options for all file streams. Spark's default ``maxFileAge`` would skip files moved in with a week-old timestamp.
STREAM_OPTIONS = {"maxBytesPerTrigger": 64 * 2**30, "maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        escape_glob(f"{data_dir}/{name}.parquet")
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly added files."""
    path = f"{data_dir}/{name}.parquet"
    # A file stream source requires a folder or a glob pattern, so use a glob for single-file tables.
    pattern = (
        f"{escape_glob(data_dir)}/{{{name}.parquet}}"
        if is_file(spark, path)
        else escape_glob(path)
    )
    return (
        spark.readStream.schema(SCHEMAS[name])
        .options(**STREAM_OPTIONS)
        .parquet(pattern)
    )
