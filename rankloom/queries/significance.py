"""Queries for rank-based hypothesis tests and confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rankloom.operators import bootstrap, permutation, significance
from rankloom.queries import plain_sql as sql
from rankloom.queries.inputs import (
    RECENT_FROM,
    cast_counts_to_bigint,
    read_finite_readings,
    deduplicate_readings,
    read_timestamped_readings,
)
from rankloom.sources.tables import read_table

_RESAMPLING_SEED = 1
_PERIOD_COLUMN_RENAMES = {"n_first": "n_early", "n_second": "n_recent"}


def _read_with_recent_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = read_timestamped_readings(spark, data_dir).withColumn(
        "recent", col("observed_at") >= RECENT_FROM
    )
    return deduplicate_readings(readings, "series_id", "value", "recent")


def median_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' median with a distribution-free 95% confidence interval."""
    readings = deduplicate_readings(
        read_finite_readings(spark, data_dir), "series_id", "value"
    )
    return significance.median_confidence_interval(readings, "value", ["series_id"])


MEDIAN_CONFIDENCE_INTERVAL_SQL = f"""
    SELECT series_id, n, median, if(k < 1, NULL, s[k]) AS ci_low, if(k < 1, NULL, s[-k]) AS ci_high
    FROM (SELECT series_id, count(*) AS n, {sql.median("value")} AS median, list(value ORDER BY value) AS s,
                 floor((n - 1.959964 * sqrt(n)) / 2)::BIGINT AS k FROM {sql.DEDUPLICATED_READINGS} GROUP BY series_id)"""


def rank_sum_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series for a location shift between its earlier and recent values (Mann-Whitney)."""
    results = significance.rank_sum_test(
        _read_with_recent_flag(spark, data_dir), "value", col("recent"), ["series_id"]
    )
    return results.withColumnsRenamed(_PERIOD_COLUMN_RENAMES)


RANK_SUM_TEST_SQL = f"""
    WITH marked AS (SELECT *, {sql.IS_RECENT} AS recent FROM {sql.TIMESTAMPED_READINGS}),
         wins AS (SELECT series_id, count(DISTINCT a.reading_id) AS a, count(DISTINCT b.reading_id) AS b,
                         sum((sign(b.value - a.value) + 1) / 2) AS u
                  FROM marked a JOIN marked b USING (series_id) WHERE b.recent AND NOT a.recent GROUP BY series_id),
         ties AS (SELECT series_id, sum(t ** 3 - t) AS t
                  FROM (SELECT series_id, count(*) AS t FROM marked GROUP BY series_id, value) GROUP BY series_id)
    SELECT series_id, a AS n_early, b AS n_recent, u, u / (a * b) AS auc,
           (u - a * b / 2) / nullif(sqrt(a * b * (a + b + 1 - t / ((a + b) * (a + b - 1))) / 12), 0) AS z
    FROM wins JOIN ties USING (series_id)"""


def signed_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each cohort for an increase in paired before/after scores (Wilcoxon signed-rank)."""
    subjects = read_table(spark, data_dir, "subjects")
    return significance.signed_rank_test(
        subjects, "score_before", "score_after", ["cohort"]
    )


SIGNED_RANK_TEST_SQL = f"""
    WITH changes AS (SELECT cohort, score_after::BIGINT - score_before AS d, nullif(abs(d), 0) AS size
                     FROM subjects WHERE d IS NOT NULL),
         ranked AS (SELECT *, {sql.rank("size", "cohort")} AS r, count(size) OVER (PARTITION BY cohort, size) AS t
                    FROM changes),
         sums AS (SELECT cohort, count(*) AS n, count(size) AS k, {sql.median("d")} AS median_change,
                         sum(if(d > 0, r, 0)) AS w_plus, sum(t ** 2 - 1) FILTER (d != 0) AS ties
                  FROM ranked GROUP BY cohort)
    SELECT cohort, n, k AS n_nonzero, median_change, w_plus,
           (w_plus - k * (k + 1) / 4) / sqrt(k * (k + 1) * (2 * k + 1) / 24 - ties / 48) AS z FROM sums"""


def cohort_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether reaction times differ between cohorts (Kruskal-Wallis) and report each cohort's mean rank."""
    return significance.kruskal_wallis_test(
        read_table(spark, data_dir, "subjects"), "reaction_ms", "cohort"
    )


COHORT_RANK_TEST_SQL = f"""
    WITH ranked AS (SELECT cohort, {sql.rank("reaction_ms")} AS r, (count(*) OVER () + 1) / 2 AS c
                    FROM subjects WHERE NOT isnan(reaction_ms)),
         cohorts AS (SELECT cohort, c, count(*) AS n, avg(r) AS mean_rank, sum((r - c) ** 2) AS w
                     FROM ranked GROUP BY ALL)
    SELECT cohort, n, mean_rank, (2 * c - 2) * sum(n * (mean_rank - c) ** 2) OVER () / nullif(sum(w) OVER (), 0) AS h
    FROM cohorts"""


def kendall_trend_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series for a monotonic trend over time (Mann-Kendall)."""
    readings = deduplicate_readings(
        read_timestamped_readings(spark, data_dir),
        "series_id",
        "observed_at",
        "reading_id",
        "value",
    )
    return cast_counts_to_bigint(
        significance.trend_test(
            readings, "value", ["observed_at", "reading_id"], ["series_id"]
        ),
        "s",
    )


KENDALL_TREND_TEST_SQL = f"""
    WITH ordered AS (SELECT *, row_number() OVER (ORDER BY observed_at, reading_id) AS i FROM {sql.TIMESTAMPED_READINGS}),
         signs AS (SELECT series_id, sum(sign(b.value - a.value))::BIGINT AS s
                   FROM ordered a JOIN ordered b USING (series_id) WHERE a.i <= b.i GROUP BY series_id),
         spreads AS (SELECT series_id, sum(t)::BIGINT AS n,
                            (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5))) / 18 AS var_s
                     FROM (SELECT series_id, count(*) AS t FROM ordered GROUP BY series_id, value) GROUP BY series_id)
    SELECT series_id, n, s, var_s, (s - sign(s)) / nullif(sqrt(var_s), 0) AS z,
           CASE WHEN z > 1.96 THEN 'rising' WHEN z < -1.96 THEN 'falling' ELSE 'none' END AS trend
    FROM signs JOIN spreads USING (series_id)"""


def change_point_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each series for a change point, such as a sensor swap, and find the last reading before it (Pettitt)."""
    readings = deduplicate_readings(
        read_timestamped_readings(spark, data_dir),
        "series_id",
        "observed_at",
        "reading_id",
        "value",
    )
    results = significance.change_point_test(
        readings, "value", ["observed_at", "reading_id"], ["series_id"]
    )
    return cast_counts_to_bigint(results, "k")


CHANGE_POINT_TEST_SQL = f"""
    WITH ordered AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY observed_at, reading_id) AS i
                     FROM {sql.TIMESTAMPED_READINGS}),
         cuts AS (SELECT series_id, a.i, sum(sum(sign(b.value - a.value))) OVER (PARTITION BY series_id ORDER BY a.i) u
                  FROM ordered a JOIN ordered b USING (series_id) GROUP BY series_id, a.i),
         best AS (SELECT series_id, count(*) AS n, first(i ORDER BY abs(u) DESC, i) AS place,
                         first(u ORDER BY abs(u) DESC, i)::BIGINT AS k FROM cuts GROUP BY series_id)
    SELECT series_id, n, if(k = 0, NULL, place) AS n_before,
           if(k = 0, NULL, make_timestamp(epoch_us(observed_at))) AS observed_at,
           if(k = 0, NULL, reading_id) AS reading_id, k, least(1, 2 * exp(-6 * (k ** 2) / (n ** 3 + n ** 2))) AS p_value
    FROM best JOIN ordered USING (series_id) WHERE i = place"""


def distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in location, spread or shape between each series' earlier and recent distributions."""
    readings = _read_with_recent_flag(spark, data_dir)
    distances = significance.distribution_distance(
        readings, "value", col("recent"), ["series_id"]
    )
    return distances.withColumnsRenamed(_PERIOD_COLUMN_RENAMES)


DISTRIBUTION_DRIFT_SQL = f"""
    SELECT g AS series_id, n_first AS n_early, n_second AS n_recent, distance
    FROM {sql.distribution_distance(sql.TIMESTAMPED_READINGS, sql.IS_RECENT, "series_id")}"""


def spearman_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all studies for significant Spearman correlations, adjusting p-values for the false discovery rate."""
    return significance.screen_correlations(
        read_table(spark, data_dir, "observations"), "x", "y", ["study_id"]
    )


def kendall_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all studies using Kendall's tau-b, adjusting tie-corrected p-values for the false discovery rate."""
    return significance.screen_kendall(
        read_table(spark, data_dir, "observations"), "x", "y", ["study_id"]
    )


def permutation_test_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each study's Spearman correlation with 199 permutations. Valid even for small or heavily tied samples."""
    observations = read_table(spark, data_dir, "observations")
    return permutation.permutation_test(
        observations, "x", "y", ["obs_id"], ["study_id"], seed=_RESAMPLING_SEED
    )


def bootstrap_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's Spearman correlation between aptitude and screen time.

    The result includes a 95% confidence interval from 200 bootstrap resamples.
    """
    subjects = read_table(spark, data_dir, "subjects")
    return bootstrap.bootstrap_spearman(
        subjects, "aptitude", "screen_hours", ["cohort"], seed=_RESAMPLING_SEED
    )
