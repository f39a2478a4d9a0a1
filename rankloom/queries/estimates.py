"""Approximate queries with bounded error that are much cheaper than their exact counterparts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankloom.jobs.summaries import DailySummaries
from rankloom.operators import approximate
from rankloom.plans.workspace import create_scratch_folder
from rankloom.queries.inputs import read_finite_readings, with_quantity_id
from rankloom.sources.tables import read_table


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, quartiles, p1 and p99 per quantity, with a relative rank error of 0.001."""
    readings = with_quantity_id(spark, data_dir, read_finite_readings(spark, data_dir))
    return approximate.approx_quantiles(
        readings, "value", [0.01, 0.25, 0.5, 0.75, 0.99], 0.001, ["quantity_id"]
    )


def quantiles_from_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trailing 28-day median and p95 per quantity using only stored daily summaries."""
    summaries = DailySummaries(spark, create_scratch_folder(spark, "summaries"))
    summaries.add(
        "all", with_quantity_id(spark, data_dir, read_finite_readings(spark, data_dir))
    )
    return summaries.trailing_quantiles(28, {"p50": 0.5, "p95": 0.95})


def approx_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentile rank of each observation's x to within 0.5 percentage points."""
    observations = read_table(spark, data_dir, "observations")
    return approximate.approx_ranks(observations, "x", 0.005).select(
        "obs_id", "rank_share"
    )


def approx_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Spearman's rho over all observations to within 0.005."""
    return approximate.approx_spearman(
        read_table(spark, data_dir, "observations"), "x", "y", 0.005
    )


def approx_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kendall's tau over all observations to within 0.01."""
    return approximate.approx_kendall(
        read_table(spark, data_dir, "observations"), "x", "y", 0.01
    )
