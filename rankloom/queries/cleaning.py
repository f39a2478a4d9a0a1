"""Median-based data cleaning reports: outlier detection, imputation and smoothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.operators import robust
from rankloom.queries import plain_sql as sql
from rankloom.queries.inputs import (
    read_finite_readings,
    deduplicate_readings,
    read_timestamped_readings,
    with_quantity_id,
)
from rankloom.sources.tables import read_table


def median_deviation_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings more than three robust standard deviations from their series median."""
    readings = deduplicate_readings(
        read_finite_readings(spark, data_dir), "reading_id", "series_id", "value"
    )
    return robust.compute_robust_z_scores(readings, "value", ["series_id"]).filter(
        "abs(robust_z) > 3"
    )


MEDIAN_DEVIATION_OUTLIERS_SQL = f"""
    WITH centred AS (SELECT *, {sql.median("value", "OVER (PARTITION BY series_id)")} AS median
                     FROM {sql.DEDUPLICATED_READINGS}),
         spread AS (SELECT *, {sql.median("abs(value - median)", "OVER (PARTITION BY series_id)")} AS mad FROM centred)
    SELECT reading_id, series_id, value, median, mad, (value - median) / (1.4826 * mad) AS robust_z
    FROM spread WHERE mad > 0 AND abs(robust_z) > 3"""


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings and impute missing values with the series median, falling back to the quantity median."""
    readings = with_quantity_id(
        spark, data_dir, read_table(spark, data_dir, "readings")
    )
    readings = deduplicate_readings(
        readings, "reading_id", "series_id", "quantity_id", "value"
    )
    imputed_df = robust.impute_medians(
        readings, "value", {"series": "series_id", "quantity": "quantity_id"}
    )
    return imputed_df.select("reading_id", "filled_value", "filled_from")


IMPUTE_MEDIANS_SQL = f"""
    WITH own AS (SELECT DISTINCT reading_id, series_id, quantity_id, if(isfinite(value), value, NULL) AS v
                 FROM readings LEFT JOIN series_info USING (series_id)),
         of_series AS (SELECT series_id, {sql.median("v")} AS s FROM own GROUP BY series_id),
         of_quantity AS (SELECT quantity_id, {sql.median("v")} AS q FROM own GROUP BY quantity_id)
    SELECT reading_id, coalesce(v, s, q) AS filled_value,
           CASE WHEN v IS NOT NULL THEN 'own' WHEN s IS NOT NULL THEN 'series'
                WHEN q IS NOT NULL THEN 'quantity' ELSE 'none' END AS filled_from
    FROM own LEFT JOIN of_series USING (series_id) LEFT JOIN of_quantity USING (quantity_id)"""


def moving_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each series with a trailing 21-reading moving median to remove spikes."""
    readings = deduplicate_readings(
        read_timestamped_readings(spark, data_dir),
        "reading_id",
        "series_id",
        "observed_at",
        "value",
    )
    smoothed_df = robust.moving_median(
        readings, "value", ["observed_at", "reading_id"], 21, ["series_id"]
    )
    return smoothed_df.select("reading_id", "series_id", "n", "moving_median")


MOVING_MEDIAN_SQL = f"""
    SELECT reading_id, series_id, count(*) OVER frame AS n, {sql.median("value", "OVER frame")} AS moving_median
    FROM {sql.TIMESTAMPED_READINGS}
    WINDOW frame AS (PARTITION BY series_id ORDER BY observed_at, reading_id ROWS 20 PRECEDING)"""
