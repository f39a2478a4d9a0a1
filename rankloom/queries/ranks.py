"""Queries that compute row positions, ranks and rank-based transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rankloom.functions.values import finite_or_null, nan_to_null
from rankloom.operators import ranks, spearman
from rankloom.queries import plain_sql as sql
from rankloom.queries.inputs import (
    RECENT_FROM,
    read_finite_readings,
    deduplicate_readings,
    read_timestamped_readings,
    with_quantity_id,
)
from rankloom.sources.tables import read_table

NATIVE_RANK_COLUMNS = {
    "income": "income_rank",
    "enrolled_on": "enrolled_rank",
    "tested_at": "tested_rank",
    "clock_ns": "clock_rank",
}

_VALUES_SQL = (
    f"(SELECT reading_id, series_id, {sql.present('value')} AS value FROM readings)"
)


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings").select(
        "reading_id", nan_to_null("value").alias("value")
    )


def sorted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's global sort position, ordered by value and then by reading ID."""
    return ranks.sorted_index(
        _values(spark, data_dir), "value", tiebreak=["reading_id"]
    )


SORTED_INDEX_SQL = f"""
    SELECT reading_id, value,
           if(value IS NULL, NULL, row_number() OVER (ORDER BY value NULLS LAST, reading_id) - 1) AS position
    FROM {_VALUES_SQL}"""


def average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's global rank, assigning tied values their average rank."""
    return ranks.average_rank(_values(spark, data_dir), "value")


AVERAGE_RANK_SQL = (
    f"SELECT reading_id, value, {sql.rank('value')} AS rank FROM {_VALUES_SQL}"
)


def ranks_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings and compute their sort position and average rank within each series."""
    readings = deduplicate_readings(
        read_table(spark, data_dir, "readings"), "reading_id", "series_id", "value"
    )
    ranked = ranks.sorted_index(
        readings, "value", ["series_id"], ["reading_id"], rank="rank"
    )
    return ranked.select("reading_id", "series_id", "position", "rank")


RANKS_BY_SERIES_SQL = f"""
    SELECT reading_id, series_id,
           if(value IS NULL, NULL, row_number() OVER (PARTITION BY series_id ORDER BY value NULLS LAST, reading_id) - 1)
               AS position,
           {sql.rank("value", "series_id")} AS rank
    FROM (SELECT DISTINCT * FROM {_VALUES_SQL})"""


def rank_native_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank decimal, date, timestamp and 64-bit integer columns, comparing each at full precision."""
    subjects = read_table(spark, data_dir, "subjects").select(
        "subject_id", *NATIVE_RANK_COLUMNS
    )
    return ranks.average_ranks(subjects, NATIVE_RANK_COLUMNS).drop(*NATIVE_RANK_COLUMNS)


RANK_NATIVE_TYPES_SQL = f"""
    SELECT subject_id, {", ".join(f"{sql.rank(name)} AS {out}" for name, out in NATIVE_RANK_COLUMNS.items())} FROM subjects"""


def rank_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the x and y ranks and their squared difference for each complete observation."""
    observations = read_table(spark, data_dir, "observations")
    return spearman.rank_differences(observations, "x", "y").select(
        "obs_id", "rank_x", "rank_y", "d2"
    )


RANK_DIFFERENCES_SQL = f"""
    SELECT obs_id, rx AS rank_x, ry AS rank_y, (rx - ry) ** 2 AS d2
    FROM {sql.ranked("observations", "x", "y")} WHERE rx IS NOT NULL"""


def equal_depth_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each quantity's values into 100 bins with approximately equal row counts."""
    readings = read_finite_readings(spark, data_dir).select("series_id", "value")
    readings = with_quantity_id(spark, data_dir, readings, reread=True)
    return ranks.equal_depth_bins(readings, "value", 100, ["quantity_id"])


EQUAL_DEPTH_BINS_SQL = f"""
    SELECT quantity_id, (100 * below // total + 1)::INTEGER AS bin, count(*) AS n,
           min(value) AS lowest, max(value) AS highest
    FROM (SELECT *, rank() OVER (PARTITION BY quantity_id ORDER BY value) - 1 AS below,
                 count(*) OVER (PARTITION BY quantity_id) AS total FROM {sql.QUANTITY_READINGS})
    GROUP BY quantity_id, bin"""


def percentile_against_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recent reading's percentile rank against the earlier readings of its series."""
    readings = read_timestamped_readings(spark, data_dir).withColumn(
        "early", col("observed_at") < RECENT_FROM
    )
    readings = deduplicate_readings(
        readings, "reading_id", "series_id", "value", "early"
    )
    return ranks.with_baseline_percentile(
        readings, "value", col("early"), ["series_id"]
    ).drop("value", "early")


PERCENTILE_AGAINST_BASELINE_SQL = f"""
    WITH marked AS (SELECT *, {sql.IS_RECENT} AS recent FROM {sql.TIMESTAMPED_READINGS})
    SELECT a.reading_id, a.series_id, count(b.value) AS baseline_n,
           avg((sign(a.value - b.value) + 1) / 2) AS baseline_percentile
    FROM marked a LEFT JOIN marked b ON a.series_id = b.series_id AND NOT b.recent
    WHERE a.recent GROUP BY a.reading_id, a.series_id"""


def quantile_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantile-normalize x by mapping its rank within each study onto the pooled distribution of all studies."""
    x = finite_or_null("x").alias("x")
    observations = read_table(spark, data_dir, "observations").select(
        "obs_id", "study_id", x
    )
    return ranks.quantile_normalize(
        observations, "x", ["study_id"], out="normalized_x"
    ).drop("x")


QUANTILE_NORMALIZE_SQL = f"""
    WITH finite AS (SELECT obs_id, study_id, if(isfinite(x), x, NULL) AS v FROM observations),
         pooled AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS position FROM finite WHERE v IS NOT NULL),
         targets AS (SELECT obs_id, study_id,
                            (2 * {sql.rank("v", "study_id")} - 1)::BIGINT * count(v) OVER ()
                                // nullif(2 * count(v) OVER (PARTITION BY study_id), 0) AS position
                     FROM finite)
    SELECT obs_id, study_id, v AS normalized_x FROM targets LEFT JOIN pooled USING (position)"""
