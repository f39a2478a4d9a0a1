"""Queries that add noise and measure its effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.functions.values import is_finite, nan_to_null
from rankloom.jobs.release import publish_noisy_release
from rankloom.operators import linkage, noise, noise_effects
from rankloom.plans.workspace import create_scratch_folder
from rankloom.queries import plain_sql as sql
from rankloom.queries.inputs import (
    NOISE_M,
    NOISE_P,
    NOISE_SEED,
    read_finite_readings,
    with_quantity_id,
)
from rankloom.sources.tables import read_table


def _with_keyed_noise(df: DataFrame, col: str, key: str, *extra_cols: str) -> DataFrame:
    originals = df.select(key, *extra_cols, nan_to_null(col).alias("original"))
    return noise.add_noise(originals, "original", NOISE_P, NOISE_M, NOISE_SEED, [key])


def add_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's original and noisy y. The noise is non-deterministic across runs."""
    originals = read_table(spark, data_dir, "observations").select(
        "obs_id", nan_to_null("y").alias("original")
    )
    return noise.add_noise(originals, "original", NOISE_P, NOISE_M)


def add_noise_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's original and noisy value. The noise is deterministic given the seed and ``reading_id``."""
    return _with_keyed_noise(
        read_table(spark, data_dir, "readings"), "value", "reading_id"
    )


ADD_NOISE_KEYED_SQL = f"""
    SELECT reading_id, {sql.present("value")} AS original, {sql.noisy("original", "reading_id")} AS noisy
    FROM readings"""


def noise_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's original and noisy price, tagged as changed or unchanged."""
    noisy = _with_keyed_noise(
        read_table(spark, data_dir, "orders"), "o_totalprice", "o_orderkey"
    )
    return noise.noise_audit(noisy, "original", "noisy")


NOISE_AUDIT_SQL = f"""
    SELECT o_orderkey, {sql.present("o_totalprice")} AS original, {sql.noisy("original", "o_orderkey")} AS noisy,
           if(original IS NOT DISTINCT FROM noisy, '=', '!') AS tag FROM orders"""


def noise_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled array and a copy with randomly perturbed elements."""
    lists = read_table(spark, data_dir, "number_lists").select("list_id", "numbers")
    return noise.add_noise_to_arrays(lists, "numbers", NOISE_P, NOISE_M, ["list_id"])


def noise_scaled_to_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perturb age, income and reaction time by up to 10% of each column's interquartile range."""
    subjects = read_table(spark, data_dir, "subjects")
    return noise.add_scaled_noise(
        subjects, ["age", "income", "reaction_ms"], NOISE_P, 0.1, ["subject_id"]
    )


def noisy_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all readings with deterministic noise using per-quantity settings, and return the written data."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("readings", "series_info", "quantities")
    ]
    return publish_noisy_release(
        *tables, create_scratch_folder(spark, "release"), NOISE_SEED
    )


NOISY_RELEASE_SQL = f"""
    SELECT DISTINCT reading_id, series_id,
           if(noise_p BETWEEN 0 AND 1 AND isfinite(noise_m) AND noise_m >= 0, 'released', 'withheld') AS status,
           if(status = 'released', {sql.noisy(sql.present("value"), "reading_id", "noise_p", "noise_m")}, NULL) AS noisy
    FROM readings LEFT JOIN series_info USING (series_id) LEFT JOIN quantities USING (quantity_id)"""

_NOISY_READINGS_SQL = f"(SELECT *, {sql.noisy('value', 'reading_id')} AS noisy FROM {sql.FINITE_READINGS})"


def noise_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the count and magnitude of noise-induced changes per series."""
    noisy = _with_keyed_noise(
        read_finite_readings(spark, data_dir), "value", "reading_id", "series_id"
    )
    return noise_effects.summarize_changes(noisy, "original", "noisy", ["series_id"])


NOISE_AUDIT_SUMMARY_SQL = f"""
    SELECT series_id, count(*) AS n, count(*) FILTER (noisy != value) AS n_changed, avg(noisy - value) AS mean_change,
           avg((noisy - value) ** 2) AS mean_squared_change, max(abs(noisy - value)) AS max_abs_change
    FROM {_NOISY_READINGS_SQL} GROUP BY series_id"""


def noise_rank_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rank displacement between original and noisy values per series."""
    noisy = _with_keyed_noise(
        read_finite_readings(spark, data_dir), "value", "reading_id", "series_id"
    )
    return noise_effects.compute_rank_displacement(
        noisy, "original", "noisy", ["series_id"]
    )


NOISE_RANK_DISPLACEMENT_SQL = f"""
    SELECT series_id, count(*) AS n, count(*) FILTER (rx != ry) AS n_moved, avg(abs(rx - ry)) AS mean_shift,
           max(abs(rx - ry)) AS max_shift
    FROM {sql.ranked(_NOISY_READINGS_SQL, "value", "noisy", "series_id")} GROUP BY series_id"""


def noise_effect_on_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the exact original and noisy medians per quantity under six noise settings."""
    readings = with_quantity_id(spark, data_dir, read_finite_readings(spark, data_dir))
    return noise_effects.effect_on_median(
        readings,
        "value",
        [0.3, 1],
        [0.5, 5, 50],
        seed=NOISE_SEED,
        key=["reading_id"],
        by=["quantity_id"],
    )


NOISE_EFFECT_ON_MEDIAN_SQL = f"""
    SELECT quantity_id, p, m, count(*) AS n, {sql.median("value")} AS median, {sql.median("noisy")} AS noisy_median
    FROM (SELECT *, {sql.noisy("value", "reading_id", "p", "m")} AS noisy
          FROM {sql.QUANTITY_READINGS}, unnest([0.3, 1]::DOUBLE[]) a(p), unnest([0.5, 5, 50]::DOUBLE[]) b(m))
    GROUP BY quantity_id, p, m"""


def noise_effect_on_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between original and noisy values per quantity."""
    readings = with_quantity_id(spark, data_dir, read_finite_readings(spark, data_dir))
    noisy = _with_keyed_noise(readings, "value", "reading_id", "quantity_id")
    return noise_effects.measure_effect_on_distribution(
        noisy, "original", "noisy", ["quantity_id"]
    )


NOISE_EFFECT_ON_DISTRIBUTION_SQL = f"""
    WITH both_versions AS (SELECT quantity_id, unnest([value, {sql.noisy("value", "reading_id")}]) AS value,
                                  unnest([false, true]) AS is_noisy FROM {sql.QUANTITY_READINGS})
    SELECT g AS quantity_id, n_first AS n, distance
    FROM {sql.distribution_distance("both_versions", "is_noisy", "quantity_id")}"""


def noise_effect_on_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the attenuation of Spearman's rho and Kendall's tau over all observations as noise in y increases."""
    observations = read_table(spark, data_dir, "observations").filter(
        is_finite("x", "y")
    )
    return noise_effects.measure_effect_on_correlation(
        observations, "x", "y", NOISE_P, [0, 5, 25, 125], NOISE_SEED, ["obs_id"]
    )


NOISE_EFFECT_ON_CORRELATION_SQL = f"""
    WITH versions AS (SELECT m, x, {sql.noisy("y", "obs_id", m="m")} AS noisy
                      FROM observations, unnest([0, 5, 25, 125]::DOUBLE[]) a(m) WHERE isfinite(x) AND isfinite(y)),
         rhos AS (SELECT g, {sql.RHO} AS rho FROM {sql.ranked("versions", "x", "noisy", "m")} GROUP BY g)
    SELECT g AS m, n, rho, {sql.TAU_A} AS tau_a
    FROM {sql.pair_counts("versions", "x", "noisy", "m")} JOIN rhos USING (g)"""


def calibrate_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the noise magnitude, in steps of 0.25, at which y and noisy y just meet a 0.95 rank correlation target."""
    observations = read_table(spark, data_dir, "observations").filter(is_finite("y"))
    return noise_effects.calibrate_magnitude(
        observations,
        "y",
        NOISE_P,
        target=0.95,
        step=0.25,
        largest=256,
        seed=NOISE_SEED,
        key=["obs_id"],
    )


def recover_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the age distribution from noisy values only and return it with the true distribution."""
    subjects = read_table(spark, data_dir, "subjects")
    return noise_effects.recover_distribution(
        subjects,
        "age",
        support=range(121),
        m=5,
        iterations=20,
        seed=NOISE_SEED,
        key=["subject_id"],
    )


def noise_linkage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute re-identification risk: the probability that a noisy observation's nearest original is its source."""
    observations = read_table(spark, data_dir, "observations")
    for name, seed in (("x", NOISE_SEED + 1), ("y", NOISE_SEED)):
        observations = noise.add_noise(
            observations, name, NOISE_P, NOISE_M, seed, ["obs_id"], f"noisy_{name}"
        )
    return linkage.linkage_risk(
        observations, ("x", "y"), ("noisy_x", "noisy_y"), "obs_id", ["study_id"]
    )


NOISE_LINKAGE_RISK_SQL = f"""
    WITH points AS (SELECT *, {sql.noisy("x", "obs_id", seed=NOISE_SEED + 1)} AS nx, {sql.noisy("y", "obs_id")} AS ny
                    FROM observations WHERE isfinite(x) AND isfinite(y)),
         nearest AS (SELECT a.*, b.obs_id AS other, (b.x - a.nx) * (b.x - a.nx) + (b.y - a.ny) * (b.y - a.ny) AS d
                     FROM points a JOIN points b ON a.study_id IS NOT DISTINCT FROM b.study_id
                     QUALIFY d = min(d) OVER (PARTITION BY a.obs_id))
    SELECT obs_id, study_id, nx AS noisy_x, ny AS noisy_y, min(other) AS nearest_id, count(*) AS n_nearest,
           count(*) FILTER (other = obs_id) / count(*) AS link_chance FROM nearest GROUP BY obs_id, study_id, nx, ny"""
