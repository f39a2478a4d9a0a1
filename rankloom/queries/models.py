"""Queries that fit median- and rank-based models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, lit, when

from rankloom.functions.calendar import utc_week_start
from rankloom.functions.values import is_finite
from rankloom.models import (
    classifier,
    clustering,
    monotone,
    polish,
    regression,
    robustness,
    spatial,
    theil_sen,
)
from rankloom.operators.order import median
from rankloom.queries import plain_sql as sql
from rankloom.queries.inputs import (
    NOISE_SEED,
    deduplicate_readings,
    read_timestamped_readings,
    with_quantity_id,
)
from rankloom.sources.tables import read_table

#: Every fifth subject is in the holdout set, which all models exclude from training and use for testing.
HOLDOUT_PREDICATE = "subject_id % 5 = 0"
LABELLED_PREDICATE = "coalesce(passed IN (0, 1), false)"

CANDIDATE_FEATURES = (
    "age",
    "aptitude",
    "income",
    "reaction_ms",
    "score_before",
    "screen_hours",
)
SCORE_FEATURES = {
    "score_before": "coef_before",
    "screen_hours": "coef_screen",
    "age": "coef_age",
}

#: (probability, magnitude) pairs, with magnitude in units of each feature's interquartile range.
FEATURE_NOISE_SETTINGS = ((0.0, 0.0), (0.3, 1.0), (1.0, 0.5), (1.0, 2.0), (1.0, 8.0))

_POLISH_SWEEPS = 4


def median_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust Theil-Sen regression line per study."""
    return theil_sen.median_slope(
        read_table(spark, data_dir, "observations"), "x", "y", ["obs_id"], ["study_id"]
    )


def spatial_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each study's 2D geometric median, the point that minimizes total distance to its observations."""
    return spatial.spatial_median(
        read_table(spark, data_dir, "observations"), "x", "y", ["obs_id"], ["study_id"]
    )


def k_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-medians on all observations (k=8, 10 iterations), using coordinate-wise medians as centroids."""
    return clustering.k_medians(
        read_table(spark, data_dir, "observations"), "x", "y", k=8, iterations=10
    )


def monotone_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isotonic regression per study and return each observation's fitted value."""
    observations = read_table(spark, data_dir, "observations").select(
        "obs_id", "study_id", "x", "y"
    )
    return monotone.monotone_fit(
        observations, "x", "y", ["study_id"], out="fitted_y"
    ).drop("x", "y")


def median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series' weekly medians into a series effect, a quantity-week effect and a residual."""
    readings = with_quantity_id(
        spark, data_dir, read_timestamped_readings(spark, data_dir)
    ).filter("quantity_id IS NOT NULL")
    cell_keys = ["series_id", "quantity_id", "week_start"]
    readings = deduplicate_readings(
        readings.withColumn("week_start", utc_week_start("observed_at")),
        *cell_keys,
        "value",
    )
    medians = median(readings, "value", cell_keys, out="cell_median").drop("n")
    effects = polish.median_polish(
        medians,
        "cell_median",
        ["series_id"],
        ["quantity_id", "week_start"],
        _POLISH_SWEEPS,
    )
    aliases = {"row_effect": "series_effect", "column_effect": "week_effect"}
    return effects.drop("quantity_id").withColumnsRenamed(aliases)


_POLISH_STEPS = [
    ("series_effect", "series_id"),
    ("week_effect", "quantity_id, week_start"),
] * _POLISH_SWEEPS
_POLISH_STEPS_SQL = ", ".join(
    f"""step{index + 1} AS (SELECT * EXCLUDE (m) REPLACE ({effect} + m AS {effect}, residual - m AS residual)
        FROM (SELECT *, {sql.median("residual", f"OVER (PARTITION BY {key})")} AS m FROM step{index}))"""
    for index, (effect, key) in enumerate(_POLISH_STEPS)
)
MEDIAN_POLISH_SQL = f"""
    WITH step0 AS (SELECT series_id, quantity_id, {sql.utc_date("observed_at", "week")} AS week_start,
                          {sql.median("value")} AS cell_median, 0::DOUBLE AS series_effect, 0::DOUBLE AS week_effect,
                          cell_median AS residual
                   FROM {sql.TIMESTAMPED_READINGS} JOIN series_info USING (series_id)
                   WHERE quantity_id IS NOT NULL GROUP BY series_id, quantity_id, week_start),
         {_POLISH_STEPS_SQL}
    SELECT * EXCLUDE (quantity_id) FROM step{len(_POLISH_STEPS)}"""


def median_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear median regression for ``score_after`` and return its coefficients and train/test MAE."""
    subjects = read_table(spark, data_dir, "subjects").filter(
        is_finite("score_after", *SCORE_FEATURES)
    )
    is_holdout = expr(HOLDOUT_PREDICATE)
    model = regression.fit_median_regression(
        subjects.filter(~is_holdout), "score_after", list(SCORE_FEATURES)
    )
    coef_names = ["intercept", *SCORE_FEATURES.values()]
    coefs = (
        [model.intercept, *model.coefficients.values()]
        if model
        else [None] * len(coef_names)
    )
    abs_error = (
        F.abs(col("score_after") - model.predict()) if model else expr("double(NULL)")
    )
    return subjects.agg(
        count_if(~is_holdout).alias("n_train"),
        count_if(is_holdout).alias("n_test"),
        *[
            lit(coef).cast("double").alias(name)
            for name, coef in zip(coef_names, coefs)
        ],
        avg(when(~is_holdout, abs_error)).alias("train_error"),
        avg(when(is_holdout, abs_error)).alias("test_error"),
    )


def rank_feature_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the pass probability of each holdout or unlabelled subject using the top three features."""
    subjects = read_table(spark, data_dir, "subjects")
    is_training = expr(f"{LABELLED_PREDICATE} AND NOT {HOLDOUT_PREDICATE}")
    training = subjects.filter(is_training)
    features = list(
        classifier.feature_strengths(training, "passed", CANDIDATE_FEATURES)
    )[:3]
    model = classifier.fit_rank_classifier(training, "passed", features)
    scored = model.score(subjects.filter(~is_training), ["subject_id"], "pass_score")
    return scored.select(
        "subject_id", lit(",".join(features)).alias("features"), "pass_score"
    )


def model_noise_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the pass classifier's holdout accuracy degrades as feature noise increases."""
    subjects = read_table(spark, data_dir, "subjects").filter(LABELLED_PREDICATE)
    return robustness.accuracy_under_noise(
        subjects,
        "passed",
        CANDIDATE_FEATURES,
        expr(HOLDOUT_PREDICATE),
        FEATURE_NOISE_SETTINGS,
        NOISE_SEED,
        ["subject_id"],
    )
