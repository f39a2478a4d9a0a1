"""Incremental maintenance of exact per-group statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from rankloom.plans.joins import filter_by_keys
from rankloom.plans.workspace import scratch_scope
from rankloom.sources.stored import KeyedTable, RowTable


class IncrementalStatistic:
    """Stores ingested rows in ``rows`` and maintains a per-group ``statistic`` in ``results``.

    An exact median or rank correlation cannot be updated from bounded state, because one new row can
    change every rank. All rows are therefore persisted in a table rather than in task state, and each
    batch recomputes only the affected groups, using operators that split large groups.

    Rows are grouped by the key of ``results``. ``period`` names a key column, such as a day, with few
    distinct values per batch, so that stored rows from other periods can be pruned from the scan. If
    ``rows`` is bucketed, buckets unaffected by the batch are never opened.
    """

    def __init__(
        self,
        rows: RowTable,
        results: KeyedTable,
        statistic: Callable[[DataFrame], DataFrame],
        period: str | None = None,
    ):
        self.rows = rows
        self.results = results
        self.statistic = statistic
        self.period = period

    def add(self, batch_name: str, new_rows: DataFrame) -> None:
        """Ingest a batch. This operation is idempotent and safe to retry after a partial failure."""
        if self.results.has(batch_name):
            return
        appended_rows = self.rows.append(batch_name, new_rows)
        with scratch_scope():
            if len(self.rows.batches()) == 1:
                self.results.upsert(batch_name, self.statistic(appended_rows))
            else:
                self.results.upsert(
                    batch_name,
                    self._revise(self.rows.beside(batch_name), appended_rows),
                )

    def _revise(self, existing_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Recompute the statistic for groups that have new rows."""
        return self.statistic(
            new_rows.union(self._same_groups(existing_rows, new_rows))
        )

    def _same_groups(self, existing_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Return the existing rows whose group key appears in ``new_rows``."""
        if self.period:
            existing_rows = filter_by_keys(existing_rows, new_rows.select(self.period))
            new_rows = filter_by_keys(new_rows, existing_rows.select(self.period))
        return filter_by_keys(
            existing_rows, new_rows.select(self.results.key), reread=True
        )
