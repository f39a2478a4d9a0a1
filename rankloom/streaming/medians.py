"""Medians and quantiles of a stream of readings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, expr, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from rankloom.functions.calendar import utc_day
from rankloom.functions.values import is_finite
from rankloom.jobs.maintained import IncrementalStatistic
from rankloom.operators.approximate import quantile_estimates
from rankloom.operators.order import median
from rankloom.plans.joins import join_lookup
from rankloom.plans.workspace import materialize
from rankloom.sources.stored import BucketedTable, KeyedTable
from rankloom.sources.tables import SCHEMAS
from rankloom.streaming.running import for_each_batch

_VALUES_SCHEMA = "reading_id bigint, quantity_id bigint, observed_on date, value double"
_MEDIANS_SCHEMA = "quantity_id bigint, observed_on date, n bigint, median double"
_QUANTILES_SCHEMA = "series_id bigint, n bigint, p50 double, p95 double"


class DailyMedianStream:
    """Maintains the exact median per quantity and UTC observation date in ``<output>/medians``.

    Readings received more than ``grace_days`` calendar days after their observation date are routed to
    ``<output>/late`` instead. Lateness is based on each reading's two timestamps rather than a watermark,
    so results are independent of arrival order and the most recent days are published immediately.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        series_info: DataFrame,
        grace_days: int = 1,
    ):
        self.output = output
        self.quantities = series_info.select("series_id", "quantity_id")
        self.grace_days = grace_days
        key_cols = ["quantity_id", "observed_on"]
        self.late = KeyedTable(
            spark, f"{output}/late", SCHEMAS["readings"], ["reading_id"]
        )
        self.medians = IncrementalStatistic(
            BucketedTable(spark, f"{output}/values", _VALUES_SCHEMA, ["observed_on"]),
            KeyedTable(spark, f"{output}/medians", _MEDIANS_SCHEMA, key_cols),
            partial(median, col="value", by=key_cols),
            period="observed_on",
        )

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Readings without a finite value or an ``observed_at`` are ignored."""
        return for_each_batch(
            readings.filter(is_finite("value") & isnotnull("observed_at")),
            self.output,
            self._take,
        )

    def read(self) -> DataFrame:
        """Return the current results: ``quantity_id, observed_on, n, median``."""
        return self.medians.results.read()

    def _take(self, batch_id: str, readings: DataFrame) -> None:
        with_date = readings.withColumn("observed_on", utc_day("observed_at"))
        is_late = datediff(utc_day("received_at"), "observed_on") > self.grace_days
        self.late.upsert(
            batch_id, with_date.filter(is_late).dropDuplicates(["reading_id"])
        )
        on_time = join_lookup(
            with_date.filter(~is_late), self.quantities, ["series_id"], reread=True
        )
        self.medians.add(
            batch_id,
            self.medians.rows.unseen(on_time, ["reading_id"], period="observed_on"),
        )


class RunningQuantileStream:
    """Maintains each series' count, approximate median and approximate p95 in ``<output>/quantiles``.

    The state per series is a quantile sketch whose size depends on the rank error bound ``error`` and only
    weakly on the row count. Each task partially aggregates its rows, so a hot key does not overload one task.
    """

    def __init__(self, spark: SparkSession, output: str, error: float = 0.01):
        self.output = output
        self.error = error
        self.quantiles = KeyedTable(
            spark, f"{output}/quantiles", _QUANTILES_SCHEMA, ["series_id"]
        )

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Only finite values are counted, and rows are not deduplicated."""
        updates = (
            readings.filter(is_finite("value"))
            .groupBy("series_id")
            .agg(
                expr("count(*) AS n"),
                quantile_estimates("value", [0.5, 0.95], self.error).alias("estimates"),
            )
            .selectExpr("series_id", "n", "estimates[0] AS p50", "estimates[1] AS p95")
        )
        return for_each_batch(updates, self.output, self._take).outputMode("update")

    def read(self) -> DataFrame:
        """Return the current results: ``series_id, n, p50, p95``."""
        return self.quantiles.read()

    def _take(self, batch_id: str, updates: DataFrame) -> None:
        # Evaluating the batch updates the state store, so it must happen exactly once, even on replay.
        self.quantiles.upsert(batch_id, materialize(updates))
