"""Streaming outlier alerts based on each series' historical readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import DataStreamWriter

from rankloom.functions.values import is_finite
from rankloom.operators.robust import outlier_fences
from rankloom.plans.joins import join_lookup
from rankloom.plans.workspace import materialize
from rankloom.sources.stored import StoredTable
from rankloom.streaming.running import for_each_batch

_HISTORY = "history"
_FENCES_SCHEMA = "series_id bigint, low_fence double, high_fence double"
_ALERTS_SCHEMA = "reading_id bigint, series_id bigint, value double, low_fence double, high_fence double"


class OutlierAlertStream:
    """Appends exactly one row to ``<output>/alerts`` for each reading outside its series' outlier fences.

    The fences are computed on the first run from the readings in ``history`` received before ``since``.
    Only readings received at or after ``since`` raise alerts. The fences are persisted to
    ``<output>/fences``, so they stay fixed across micro-batches and restarts.
    """

    def __init__(
        self, spark: SparkSession, output: str, history: DataFrame, since: datetime
    ):
        self.output = output
        self.history = history.filter(col("received_at") < since)
        self.since = since
        self.fences = StoredTable(spark, f"{output}/fences", _FENCES_SCHEMA)
        self.alerts = StoredTable(spark, f"{output}/alerts", _ALERTS_SCHEMA)

    def writer(self, readings: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Readings without a finite value or a ``series_id`` are ignored."""
        if not self.fences.has(_HISTORY):
            history = materialize(
                _filter_valid_readings(self.history)
                .dropDuplicates(["reading_id"])
                .drop("reading_id")
            )
            self.fences.append(
                _HISTORY, outlier_fences(history, "value", ["series_id"])
            )
        return for_each_batch(
            _filter_valid_readings(readings.filter(col("received_at") >= self.since)),
            self.output,
            self._take,
        )

    def read(self) -> DataFrame:
        """Return the alerts raised so far: ``reading_id, series_id, value, low_fence, high_fence``."""
        return self.alerts.read()

    def _take(self, batch_id: str, readings: DataFrame) -> None:
        with_fences = join_lookup(readings, self.fences.read(), ["series_id"], "inner")
        outliers = with_fences.filter("value < low_fence OR value > high_fence")
        # The alerts table is small, so deduplicate redelivered readings against it instead of keeping separate state.
        self.alerts.append(batch_id, self.alerts.unseen(outliers, ["reading_id"]))


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(is_finite("value") & isnotnull("series_id")).select(
        "reading_id", "series_id", "value"
    )
