"""Queries for exact medians, quantiles and other order statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rankloom.functions.calendar import utc_week_start
from rankloom.operators import order
from rankloom.operators.shift import median_shift
from rankloom.queries import plain_sql as sql
from rankloom.queries.inputs import read_finite_readings, with_quantity_id
from rankloom.sources.tables import read_table

MEASURE_COLUMNS = (
    "age",
    "aptitude",
    "screen_hours",
    "reaction_ms",
    "income",
    "score_before",
    "score_after",
)
QUANTILES = {
    "lowest": 0,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
    "highest": 1,
}


def median_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of all readings, along with the lower and upper middle values."""
    return order.with_median(
        order.values_at(
            read_table(spark, data_dir, "readings"), "value", order.MEDIAN_POSITIONS
        )
    )


MEDIAN_OVERALL_SQL = f"""
    SELECT count(v) AS n, quantile_disc(v, 0.5) AS lower_middle, 0 - quantile_disc(-v, 0.5) AS upper_middle,
           {sql.median("v")} AS median
    FROM (SELECT {sql.present("value")} AS v FROM readings)"""


def median_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median per series. The data is skewed: many small groups and a few very large ones."""
    return order.median(read_table(spark, data_dir, "readings"), "value", ["series_id"])


MEDIAN_BY_SERIES_SQL = f"""
    SELECT series_id, count(v) AS n, {sql.median("v")} AS median
    FROM (SELECT series_id, {sql.present("value")} AS v FROM readings) GROUP BY series_id"""


def median_price_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median line item price per return flag, a low-cardinality key with very large groups."""
    return order.median(
        read_table(spark, data_dir, "lineitem"), "l_extendedprice", ["l_returnflag"]
    )


MEDIAN_PRICE_BY_FLAG_SQL = f"""
    SELECT l_returnflag, count(v) AS n, {sql.median("v")} AS median
    FROM (SELECT l_returnflag, {sql.present("l_extendedprice")} AS v FROM lineitem) GROUP BY l_returnflag"""


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and missing value count of each numeric measure in the subjects table."""
    return order.column_medians(
        read_table(spark, data_dir, "subjects"), MEASURE_COLUMNS
    )


COLUMN_MEDIANS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(v) AS n, count(*) - count(v) AS n_missing, {sql.median("v")} AS median
        FROM (SELECT {sql.present(name)} AS v FROM subjects)"""
    for name in MEASURE_COLUMNS
)


def median_of_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each labelled integer array. Each array is in one row, so no shuffle is needed."""
    lists = read_table(spark, data_dir, "number_lists")
    return order.array_median(lists, "numbers").select(
        "list_id", "list_label", "n", "median"
    )


MEDIAN_OF_LISTS_SQL = """
    SELECT list_id, list_label, coalesce(len(s), 0) AS n,
           (s[(n + 1) // 2]::HUGEINT + s[n // 2 + 1])::DOUBLE / 2 AS median
    FROM (SELECT *, list_sort([v FOR v IN numbers IF v IS NOT NULL]) AS s FROM number_lists)"""


def order_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-th smallest and largest readings for k = 1, 10, 100, ... to show the distribution's tails."""
    positions = [
        position
        for power in range(19)
        for position in (10**power - 1, f"n - {10**power}")
    ]
    return order.order_statistic(
        read_table(spark, data_dir, "readings"), "value", positions
    )


ORDER_STATISTIC_SQL = """
    SELECT position, value
    FROM (SELECT value, row_number() OVER (ORDER BY value) - 1 AS position, count(*) OVER () AS n
          FROM readings WHERE NOT isnan(value))
    WHERE regexp_full_match((position + 1)::VARCHAR, '10*') OR regexp_full_match((n - position)::VARCHAR, '10*')"""


def quantiles_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, max, quartiles, p95 and p99 of the finite values in each series."""
    return order.quantiles(
        read_finite_readings(spark, data_dir), "value", QUANTILES, ["series_id"]
    )


QUANTILES_BY_SERIES_SQL = f"""
    SELECT series_id, count(*) AS n,
           {", ".join(f"quantile_cont(value, {probability}) AS {name}" for name, probability in QUANTILES.items())}
    FROM {sql.FINITE_READINGS} GROUP BY series_id"""


def median_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact medians at three rollup levels: per quantity and UTC week, per quantity, and overall."""
    week_start = utc_week_start("observed_at").alias("week_start")
    readings = read_finite_readings(spark, data_dir).select(
        "series_id", "value", week_start
    )
    readings = with_quantity_id(spark, data_dir, readings, reread=True)
    rollup = order.median_rollup(readings, "value", ["quantity_id", "week_start"])
    level = expr("array('all', 'quantity', 'quantity_week')[depth] AS level")
    return rollup.select(level, "quantity_id", "week_start", "n", "median")


MEDIAN_ROLLUP_SQL = f"""
    SELECT CASE grouping(quantity_id, week_start) WHEN 0 THEN 'quantity_week' WHEN 1 THEN 'quantity' ELSE 'all' END
               AS level,
           quantity_id, week_start, count(*) AS n, {sql.median("value")} AS median
    FROM (SELECT *, {sql.utc_date("observed_at", "week")} AS week_start FROM {sql.QUANTITY_READINGS})
    GROUP BY ROLLUP (quantity_id, week_start)"""


def weighted_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median income per cohort, using ``sample_weight`` as a frequency weight."""
    subjects = read_table(spark, data_dir, "subjects")
    return order.weighted_median(
        subjects, "income", "sample_weight", ["cohort"], out="weighted_median"
    )


WEIGHTED_MEDIAN_SQL = f"""
    SELECT cohort, count(DISTINCT subject_id) AS n, count(*) AS total_weight,
           {sql.median("income::DOUBLE")} AS weighted_median
    FROM (SELECT cohort, subject_id, income, unnest(range(sample_weight)) FROM subjects WHERE income IS NOT NULL)
    GROUP BY cohort"""


def trimmed_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trimmed and winsorized means per series, with a 10% cutoff in each tail."""
    return order.trimmed_means(
        read_finite_readings(spark, data_dir), "value", 0.1, ["series_id"]
    )


TRIMMED_MEANS_SQL = f"""
    SELECT series_id, n, s[k + 1] AS low_cut, s[n - k] AS high_cut, list_avg(s[k + 1 : n - k]) AS trimmed_mean,
           (list_sum(s[k + 1 : n - k]) + k * (low_cut + high_cut)) / n AS winsorized_mean
    FROM (SELECT series_id, count(*) AS n, n // 10 AS k, list(value ORDER BY value) AS s
          FROM {sql.FINITE_READINGS} GROUP BY series_id)"""


def median_pairwise_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median pairwise reaction time difference between each cohort and the control (Hodges-Lehmann)."""
    return median_shift(
        read_table(spark, data_dir, "subjects"), "reaction_ms", "cohort", "control"
    )


MEDIAN_PAIRWISE_SHIFT_SQL = f"""
    WITH timed AS (SELECT * FROM subjects WHERE isfinite(reaction_ms))
    SELECT a.cohort, count(DISTINCT a.subject_id) AS n, count(DISTINCT b.subject_id) AS n_control,
           {sql.median("a.reaction_ms - b.reaction_ms")} AS median_shift
    FROM timed a LEFT JOIN timed b ON b.cohort = 'control'
    WHERE a.cohort IS DISTINCT FROM 'control' GROUP BY a.cohort"""
