"""Compact daily sketches for estimating quantiles over any period without rescanning the raw readings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    expr,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from rankloom.functions.calendar import utc_day
from rankloom.functions.values import is_finite
from rankloom.sources.stored import StoredTable

# A sketch of this size retains at most about 1,200 values, with rank error below 0.7% at 99% confidence.
SKETCH_SIZE = 400


class DailySummaries:
    """Maintains the ``<output>/summaries`` table: one quantile sketch per quantity and UTC day.

    KLL sketches (Karnin, Lang and Liberty, 2016) merge with no further loss of accuracy, so estimates for a
    period of any length are as accurate as those for a single day.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.table = StoredTable(
            spark,
            f"{output}/summaries",
            "quantity_id bigint, day date, n bigint, sketch binary",
        )

    def add(self, batch_name: str, readings: DataFrame) -> None:
        """Append daily sketches for a batch of ``quantity_id, observed_at, value``. Idempotent per batch name."""
        valid_readings = readings.filter(is_finite("value") & isnotnull("observed_at"))
        by_day = valid_readings.groupBy(
            "quantity_id", utc_day("observed_at").alias("day")
        )
        sketch = kll_sketch_agg_double("value", SKETCH_SIZE)
        self.table.append(
            batch_name, by_day.agg(expr("count(*) AS n"), sketch.alias("sketch"))
        )

    def trailing_quantiles(self, days: int, shares: Mapping[str, float]) -> DataFrame:
        """Estimate quantiles over a trailing window of ``days`` days ending on each day that has readings.

        ``shares`` maps output column names to quantile probabilities. Returns ``quantity_id, last_day, n`` and one
        column per quantile.
        """
        exploded = self.table.read().withColumn(
            "last_day", expr(f"explode(sequence(day, date_add(day, {days - 1})))")
        )
        windows = exploded.groupBy("quantity_id", "last_day").agg(
            expr("max(day) AS newest"),
            expr("sum(n) AS n"),
            kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
        estimates = [
            kll_sketch_get_quantile_double("sketch", lit(q)).alias(name)
            for name, q in shares.items()
        ]
        return windows.filter("newest = last_day").select(
            "quantity_id", "last_day", "n", *estimates
        )
