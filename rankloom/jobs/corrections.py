"""Merge corrections into a stored readings table and incrementally update the per-series medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rankloom.operators.order import median
from rankloom.plans.joins import join_null_safe, filter_by_keys
from rankloom.plans.workspace import materialize, scratch_scope
from rankloom.sources.stored import KeyedTable, StoredTable
from rankloom.sources.tables import SCHEMAS

_INITIAL_BATCH = "initial"
_READINGS_SCHEMA = "reading_id bigint, series_id bigint, value double"
_MEDIANS_SCHEMA = "series_id bigint, n bigint, median double"
_APPLIED_SCHEMA = f"{SCHEMAS['corrections']}, existed boolean, old_series_id bigint"
_VERSION = "struct(issued_at, correction_id)"


class CorrectedReadings:
    """Maintains the ``readings``, ``medians``, ``applied`` and ``rejected`` tables under ``output``.

    For each reading, the most recently issued correction is used, with ties broken by highest id.
    ``applied`` logs every correction that took effect so that later batches can detect stale
    corrections. The result is therefore independent of how corrections are batched or how often they
    are redelivered.

    Each step writes one batch to one table, so an interrupted call can be resumed by retrying it.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.readings = KeyedTable(
            spark, f"{output}/readings", _READINGS_SCHEMA, ["reading_id"]
        )
        self.medians = KeyedTable(
            spark, f"{output}/medians", _MEDIANS_SCHEMA, ["series_id"]
        )
        self.applied = StoredTable(spark, f"{output}/applied", _APPLIED_SCHEMA)
        self.rejected = KeyedTable(
            spark, f"{output}/rejected", SCHEMAS["corrections"], ["correction_id"]
        )

    def initialize(self, readings: DataFrame) -> None:
        """Store the deduplicated readings and their medians, unless already initialized."""
        self.readings.upsert(_INITIAL_BATCH, readings.dropDuplicates(["reading_id"]))
        if not self.medians.has(_INITIAL_BATCH):
            self.medians.upsert(
                _INITIAL_BATCH, median(self.readings.read(), "value", ["series_id"])
            )

    def apply(self, name: str, corrections: DataFrame) -> None:
        """Merge a named batch of corrections. An interrupted batch must be completed before the next one.

        ``set`` upserts a reading and ``delete`` removes it. Any other ``change_kind`` is rejected.
        """
        batch_name = f"corrections-{name}"
        if self.medians.has(batch_name):
            return
        for last_batch in self.applied.batches()[-1:]:
            if last_batch.name != batch_name and not self.medians.has(last_batch.name):
                raise RuntimeError(
                    f"the batch {last_batch.name} was stopped halfway; apply it again first"
                )
        is_valid_kind = expr("coalesce(change_kind IN ('set', 'delete'), false)")
        with scratch_scope():
            self.rejected.upsert(
                batch_name,
                corrections.filter(~is_valid_kind).dropDuplicates(["correction_id"]),
            )
            changes = self.applied.append(
                batch_name, self._effective(corrections.filter(is_valid_kind))
            )
            self.readings.upsert(
                batch_name, changes, delete_where="change_kind = 'delete'"
            )
            self.medians.upsert(
                batch_name, self._affected_medians(changes), delete_where="n IS NULL"
            )

    def _effective(self, corrections: DataFrame) -> DataFrame:
        """Return the latest correction per reading with its previous series id, excluding stale corrections."""
        latest = corrections.groupBy("reading_id").agg(
            expr(f"max_by(struct(*), {_VERSION}) AS latest")
        )
        applied_versions = (
            self.applied.read()
            .groupBy("reading_id")
            .agg(expr(f"max({_VERSION}) AS applied"))
        )
        matched_readings = filter_by_keys(
            self.readings.read().drop("value"), corrections.select("reading_id")
        )
        previous_state = matched_readings.selectExpr(
            "reading_id", "true AS existed", "series_id AS old_series_id"
        )
        return (
            latest.select("latest.*")
            .join(applied_versions, "reading_id", "left")
            .filter(f"applied IS NULL OR {_VERSION} > applied")
            .join(previous_state, "reading_id", "left")
        )

    def _affected_medians(self, changes: DataFrame) -> DataFrame:
        """Recompute the median of each series affected by ``changes``. ``n`` is null if a series is now empty."""
        target_series = changes.filter("change_kind = 'set'").select("series_id")
        affected_series = target_series.union(
            changes.filter("existed").select("old_series_id")
        ).distinct()
        current_readings = materialize(
            filter_by_keys(self.readings.read().drop("reading_id"), affected_series)
        )
        return join_null_safe(
            affected_series,
            median(current_readings, "value", ["series_id"]),
            ["series_id"],
            "left",
        )
