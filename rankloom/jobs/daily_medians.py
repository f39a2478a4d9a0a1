"""Exact daily medians per series, updated incrementally from monthly loads of readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from rankloom.functions.calendar import utc_day, utc_month_start, utc_month_bounds
from rankloom.functions.values import is_finite
from rankloom.jobs.maintained import IncrementalStatistic
from rankloom.operators.order import median
from rankloom.plans.joins import join_null_safe
from rankloom.sources.stored import KeyedTable, StoredTable

_KEY = ["series_id", "observed_on"]
_VALUES_SCHEMA = (
    "reading_id bigint, series_id bigint, observed_on date, value double, load date"
)


class DailyMedians:
    """Maintains the ``<output>/values`` and ``<output>/medians`` tables.

    A load contains the readings received in one UTC month. Days with late-arriving readings are
    recomputed, and ``last_load`` records the latest load that contributed to each day. A month can be
    reloaded when more readings arrive; previously loaded readings are not double-counted.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.values = StoredTable(spark, f"{output}/values", _VALUES_SCHEMA)
        schema = "series_id bigint, observed_on date, n bigint, median double, last_load date"
        self.medians = KeyedTable(spark, f"{output}/medians", schema, _KEY)

    def catch_up(self, readings: DataFrame) -> DataFrame:
        """Ingest each month that is new or whose reading ids changed, oldest first, and return the medians."""
        for batch in self.values.batches():
            if not self.medians.has(batch.name):
                self._take(batch.name, self.values.read().limit(0))
        digest = expr(
            "concat(count(*), '-', sum(cast(shiftrightunsigned(xxhash64(reading_id), 1) AS decimal(28))))"
        )
        month_digests = (
            readings.filter("received_at IS NOT NULL")
            .groupBy(utc_month_start("received_at"))
            .agg(digest)
        )
        for month, month_digest in sorted(month_digests.collect()):
            if not self.medians.has(batch_name := f"{month:%Y-%m}-{month_digest}"):
                self._take(batch_name, self._new_values(month, readings))
        return self.medians.read()

    def load(self, month: date, readings: DataFrame) -> None:
        """Ingest the readings received in one month. This operation is idempotent."""
        self.catch_up(_filter_by_received_month(month.replace(day=1), readings))

    def _new_values(self, month: date, readings: DataFrame) -> DataFrame:
        valid_rows = _filter_by_received_month(month, readings).filter(
            is_finite("value") & isnotnull("observed_at")
        )
        values = valid_rows.withColumns(
            {"observed_on": utc_day("observed_at"), "load": lit(month)}
        )
        # Duplicates of a reading share its first arrival time, so only loads of the same month need checking.
        if month in self._months():
            values = values.join(
                self.values.read().filter(col("load") == month),
                "reading_id",
                "left_anti",
            )
        return values.dropDuplicates(["reading_id"])

    def _take(self, batch_name: str, values: DataFrame) -> None:
        def compute_medians(df: DataFrame) -> DataFrame:
            daily_medians = median(df, "value", _KEY)
            if _parse_batch_month(batch_name) == max(self._months()):
                return daily_medians.withColumn(
                    "last_load", lit(_parse_batch_month(batch_name))
                )
            return join_null_safe(
                daily_medians,
                df.groupBy(*_KEY).agg(F.max("load").alias("last_load")),
                _KEY,
            )

        IncrementalStatistic(
            self.values, self.medians, compute_medians, period="observed_on"
        ).add(batch_name, values)

    def _months(self) -> set[date]:
        return {_parse_batch_month(batch.name) for batch in self.values.batches()}


def _parse_batch_month(batch_name: str) -> date:
    return date.fromisoformat(f"{batch_name[:7]}-01")


def _filter_by_received_month(month: date, readings: DataFrame) -> DataFrame:
    start, end = utc_month_bounds(month)
    return readings.filter((col("received_at") >= start) & (col("received_at") < end))
