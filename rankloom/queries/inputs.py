"""Shared query helpers for reading and preparing the standard tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from rankloom.functions.values import is_finite
from rankloom.plans.joins import join_lookup
from rankloom.plans.salting import deduplicate_by_key
from rankloom.plans.workspace import materialize
from rankloom.sources.tables import read_table

#: Readings observed at or after this cutoff are "recent" and are compared with earlier readings.
RECENT_FROM = datetime(2024, 3, 1, tzinfo=UTC)

#: Default noise parameters for the queries: probability, magnitude and the seed for keyed noise.
NOISE_P, NOISE_M, NOISE_SEED = 0.3, 5.0, 42


def read_finite_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings with a finite value, including duplicates."""
    return read_table(spark, data_dir, "readings").filter(is_finite("value"))


def read_timestamped_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load finite readings with a non-null ``series_id`` and ``observed_at``."""
    return read_finite_readings(spark, data_dir).filter(
        isnotnull("series_id") & isnotnull("observed_at")
    )


def deduplicate_readings(readings: DataFrame, *cols: str) -> DataFrame:
    """Deduplicate readings by ``reading_id`` and materialize the selected columns for reuse by operators."""
    return materialize(deduplicate_by_key(readings, ["reading_id"]).select(*cols))


def with_quantity_id(
    spark: SparkSession, data_dir: str, readings: DataFrame, reread: bool = False
) -> DataFrame:
    """Add the ``quantity_id`` of each reading's series, or null if there is none."""
    quantity_lookup = read_table(spark, data_dir, "series_info").select(
        "series_id", "quantity_id"
    )
    return join_lookup(readings, quantity_lookup, ["series_id"], reread=reread)


def cast_counts_to_bigint(df: DataFrame, *count_cols: str) -> DataFrame:
    """Cast exact pair counts to ``bigint`` for query output. Overflow raises an error."""
    return df.withColumns({name: col(name).cast("bigint") for name in count_cols})
