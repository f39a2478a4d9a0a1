"""Queries for rank correlations over time and between series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators import timeseries
from rankloom.queries import plain_sql as sql
from rankloom.queries.inputs import deduplicate_readings, read_timestamped_readings
from rankloom.sources.tables import read_table

_DAILY_SQL = f"""(
    SELECT series_id, {sql.utc_date("observed_at")} AS day, {sql.median("value")} AS v
    FROM {sql.TIMESTAMPED_READINGS} GROUP BY ALL)"""


def _compute_daily_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = deduplicate_readings(
        read_timestamped_readings(spark, data_dir), "series_id", "observed_at", "value"
    )
    return timeseries.compute_daily_medians(
        readings, "value", "observed_at", ["series_id"]
    ).drop("n")


def rolling_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's Spearman correlation over four-week sliding windows with a one-week step."""
    observations = read_table(spark, data_dir, "observations")
    return timeseries.rolling_spearman(
        observations, "x", "y", "observed_at", weeks=4, by=["study_id"]
    )


ROLLING_SPEARMAN_SQL = f"""
    WITH windows AS (SELECT *, {sql.utc_date("observed_at", "week")} - unnest([0, 7, 14, 21]) AS window_start
                     FROM observations WHERE observed_at IS NOT NULL)
    SELECT study_id, window_start, count(rx) AS n, {sql.RHO_TIE_CORRECTED} AS rho_tie_corrected
    FROM {sql.ranked("windows", "x", "y", "(study_id, window_start)")} GROUP BY ALL HAVING n >= 10"""


def rank_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank autocorrelation of each series' daily medians at lags of one to seven days.

    These lags capture persistence and weekly seasonality.
    """
    return timeseries.rank_autocorrelation(
        _compute_daily_medians(spark, data_dir), "median", "day", 7, ["series_id"]
    )


RANK_AUTOCORRELATION_SQL = f"""
    WITH daily AS {_DAILY_SQL},
         lagged AS (SELECT series_id, (b.day - a.day)::INTEGER AS lag_days, a.v AS x, b.v AS y
                    FROM daily a JOIN daily b USING (series_id) WHERE b.day - a.day BETWEEN 1 AND 7)
    SELECT series_id, lag_days, count(*) AS n, {sql.RHO_TIE_CORRECTED} AS rho_tie_corrected
    FROM {sql.ranked("lagged", "x", "y", "(series_id, lag_days)")} GROUP BY ALL HAVING n >= 10"""


def series_cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of daily medians for each pair of series at the same site."""
    series_info = read_table(spark, data_dir, "series_info")
    daily_medians = _compute_daily_medians(spark, data_dir)
    return timeseries.cross_correlation(
        daily_medians, "median", "day", "series_id", series_info, "site_id"
    )


SERIES_CROSS_CORRELATION_SQL = f"""
    WITH daily AS (SELECT d.*, site_id FROM {_DAILY_SQL} d JOIN series_info USING (series_id)),
         shared AS (SELECT a.series_id AS series_a, b.series_id AS series_b, site_id, a.v AS x, b.v AS y
                    FROM daily a JOIN daily b USING (site_id, day) WHERE a.series_id < b.series_id)
    SELECT series_a, series_b, site_id, count(*) AS n_days, {sql.RHO_TIE_CORRECTED} AS rho_tie_corrected
    FROM {sql.ranked("shared", "x", "y", "(series_a, series_b)")} GROUP BY ALL HAVING n_days >= 10"""
