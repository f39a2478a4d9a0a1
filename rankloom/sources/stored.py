"""Output tables that let a job resume after an interruption.

A table is a folder of named, immutable batches, each in its own subfolder. A batch is committed once
Spark writes its ``_SUCCESS`` marker, so readers never see a partially written batch. Writes are
idempotent: writing a batch whose name is already committed is a no-op. Nothing is ever deleted;
folders of failed attempts and superseded batches are left to the owner's retention policy.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64
from pyspark.sql.types import DataType, StructType

from rankloom.plans.joins import join_null_safe, filter_by_keys, union_all
from rankloom.sources.paths import escape_glob, glob_paths, list_subfolders_containing

_BATCH_FOLDER_PATTERN = re.compile(
    r"(?P<number>\d+)\.(?P<kind>full|part)\.(?P<name>[\w-]+)\.[0-9a-f]+"
)


class Batch(NamedTuple):
    """A committed batch. A ``full`` batch is a snapshot that supersedes all earlier batches."""

    number: int
    name: str
    full: bool
    path: str


class BatchFolder:
    """A folder of named batches of files in any format."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._known: list[Batch] = []

    def batches(self) -> list[Batch]:
        """Return all committed batches, oldest first. Results are cached, so later calls only look for new batches."""
        while new_batches := self._find(
            f"{self._known[-1].number + 1:010d}.*" if self._known else "*"
        ):
            self._known = [*self._known, *new_batches]
        return self._known

    def current(self) -> list[Batch]:
        """Return the batches that have not been superseded."""
        batches = self.batches()
        return batches[
            max(
                (index for index, batch in enumerate(batches) if batch.full), default=0
            ) :
        ]

    def has(self, name: str) -> bool:
        """Return whether a batch with this name has ever been committed."""
        return any(batch.name == name for batch in self.batches())

    def write_once(
        self, name: str | None, write_batch: Callable[[Batch], None], full: bool = False
    ) -> Batch:
        """Write a new batch unless one with this name is already committed.

        ``write_batch`` must run a Spark writer on the new batch's path. An unnamed batch is always written.
        """
        batches = self.batches()
        for batch in batches:
            if batch.name == name:
                return batch
        batch_number = batches[-1].number + 1 if batches else 0
        name = name or f"run-{batch_number}"
        folder = f"{batch_number:010d}.{'full' if full else 'part'}.{name}.{uuid.uuid4().hex[:12]}"
        if not _BATCH_FOLDER_PATTERN.fullmatch(folder):
            raise ValueError(
                f"a batch name may hold only letters, digits, '_' and '-', unlike {name!r}"
            )
        batch = Batch(batch_number, name, full, f"{self.path}/{folder}")
        write_batch(batch)
        if not self.has(name):
            raise RuntimeError(
                f"{batch.path} has no _SUCCESS marker; the output committer must write one"
            )
        return batch

    def _find(self, pattern: str) -> list[Batch]:
        matches = filter(
            None,
            map(
                _BATCH_FOLDER_PATTERN.fullmatch,
                list_subfolders_containing(self.spark, self.path, pattern, "_SUCCESS"),
            ),
        )
        return [
            Batch(
                int(m["number"]), m["name"], m["kind"] == "full", f"{self.path}/{m[0]}"
            )
            for m in matches
        ]


class RowTable(BatchFolder, ABC):
    """Base class for tables that append rows in batches."""

    @abstractmethod
    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append a batch unless it is already committed, and return its stored rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all rows in the table."""

    @abstractmethod
    def beside(self, name: str) -> DataFrame:
        """Return rows from other batches, including at least all rows that share a key with the named batch."""

    def unseen(
        self, df: DataFrame, key_columns: Sequence[str], period: str | None = None
    ) -> DataFrame:
        """Deduplicate ``df`` on ``key_columns`` and drop rows whose key is already in the table.

        ``period`` names a column, such as a date, used to skip reading stored rows from other periods.
        Duplicates of a row must have the same value in it, and a batch should contain few distinct values.
        """
        deduplicated = df.dropDuplicates(list(key_columns))
        if not self.current():
            return deduplicated
        existing = (
            filter_by_keys(self.read(), df.select(period)) if period else self.read()
        )
        return deduplicated.join(existing, list(key_columns), "left_anti")


class StoredTable(RowTable):
    """A Parquet table that is the union of its current batches.

    ``table.replace(table.read())`` compacts many small batches into one, and is safe after a run has finished.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        super().__init__(spark, path)
        self.schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema

    def append(self, name: str | None, df: DataFrame, full: bool = False) -> DataFrame:
        batch = self.write_once(
            name,
            lambda new_batch: df.select(self.schema.names).write.parquet(
                new_batch.path
            ),
            full,
        )
        return _read(self.spark, [batch], self.schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self.append(None, df, full=True)

    def read(self) -> DataFrame:
        return _read(self.spark, self.current(), self.schema)

    def beside(self, name: str) -> DataFrame:
        return _read(
            self.spark,
            [batch for batch in self.current() if batch.name != name],
            self.schema,
        )


class BucketedTable(RowTable):
    """An append-only Parquet table, hash-bucketed by key, with automatic compaction.

    Each batch has one folder per bucket, sorted by key. Every 8th batch also compacts the previous 7, every
    64th the previous 63, and so on. Read and write amplification therefore grow only logarithmically with
    the number of batches. ``buckets`` must not change during the table's lifetime.
    """

    MERGED = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        buckets: int = 16,
    ):
        super().__init__(spark, path)
        self._stored = DataType.fromDDL(f"{schema}, _batch bigint")
        self.key = list(key)
        self._bucket = pmod(xxhash64(*key), buckets)

    def current(self) -> list[Batch]:
        """Return the batches that have not been compacted into a later batch."""
        return self._covering(0, len(self.batches()))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        def write_batch(new_batch: Batch) -> None:
            new_rows = df.withColumn("_batch", lit(new_batch.number)).select(
                self._stored.names
            )
            merged = self._read(
                self._covering(
                    new_batch.number + 1 - self._span(new_batch.number),
                    new_batch.number,
                )
            ).union(new_rows)
            bucketed = merged.withColumn("bucket", self._bucket).hint(
                "rebalance", "bucket"
            )
            bucketed.sortWithinPartitions("bucket", *self.key).write.partitionBy(
                "bucket"
            ).parquet(new_batch.path)

        batch = self.write_once(name, write_batch)
        return self._read([batch]).filter(col("_batch") == batch.number).drop("_batch")

    def read(self) -> DataFrame:
        return self._read(self.current()).drop("_batch")

    def beside(self, name: str) -> DataFrame:
        """Return rows from other batches that share a bucket with the named batch's rows. Other buckets are pruned."""
        [batch] = [batch for batch in self.batches() if batch.name == name]
        is_in_batch = col("_batch") == batch.number
        affected_buckets = (
            self._read([batch])
            .filter(is_in_batch)
            .select(self._bucket)
            .distinct()
            .collect()
        )
        bucket_glob = f"{{{','.join(str(bucket) for (bucket,) in affected_buckets)}}}"
        return (
            self._read(self.current(), bucket_glob).filter(~is_in_batch).drop("_batch")
        )

    def _span(self, batch_number: int) -> int:
        """Return how many consecutive batches, up to and including this one, are compacted into it."""
        span = 1
        while (batch_number + 1) % (span * self.MERGED) == 0:
            span *= self.MERGED
        return span

    def _covering(self, start: int, stop: int) -> list[Batch]:
        """Return the batches that together contain the rows for batch numbers in ``[start, stop)``."""
        if stop <= start:
            return []
        return [
            *self._covering(start, stop - self._span(stop - 1)),
            self.batches()[stop - 1],
        ]

    def _read(self, batches: Sequence[Batch], buckets: str = "*") -> DataFrame:
        patterns = [f"{escape_glob(batch.path)}/bucket={buckets}" for batch in batches]
        folders = [
            escape_glob(folder)
            for pattern in patterns
            for folder in glob_paths(self.spark, pattern)
        ]
        return self.spark.read.schema(self._stored).parquet(*folders)


class KeyedTable(BatchFolder):
    """A merge-on-read Parquet table with one row per key, where each delta batch stores only changed rows.

    Reads merge the deltas with the latest snapshot, which is not shuffled as long as the deltas are small
    enough to broadcast. After ``max_changes`` delta batches, the next batch is written as a full snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        max_changes: int = 32,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.max_changes = max_changes
        self._stored = DataType.fromDDL(f"{schema}, _deleted boolean, _batch bigint")

    def upsert(self, name: str, df: DataFrame, delete_where: str = "false") -> None:
        """Upsert ``df`` by key, treating rows that match ``delete_where`` as deletes."""

        def write_batch(new_batch: Batch) -> None:
            metadata_columns = {
                "_deleted": expr(delete_where),
                "_batch": lit(new_batch.number).cast("bigint"),
            }
            changes = df.withColumns(metadata_columns).select(self._stored.names)
            if new_batch.full:
                changes = self._overlay(*self._layers(), changes)
            changes.write.parquet(new_batch.path)

        self.write_once(
            name, write_batch, full=not 0 < len(self.current()) <= self.max_changes
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        layers = self._layers() or [_read(self.spark, [], self._stored)]
        return self._overlay(*layers).drop("_deleted", "_batch")

    def _layers(self) -> list[DataFrame]:
        """Return one DataFrame for the latest snapshot and one for all later deltas, omitting either if absent."""
        current_batches = self.current()
        return [
            _read(self.spark, batches, self._stored)
            for batches in (current_batches[:1], current_batches[1:])
            if batches
        ]

    def _overlay(self, base: DataFrame, *deltas: DataFrame) -> DataFrame:
        if deltas:
            changes = union_all(deltas)
            latest = (
                changes.groupBy(*self.key)
                .agg(expr("max_by(struct(*), _batch) AS latest"))
                .select("latest.*")
            )
            base = join_null_safe(
                base, changes.select(self.key), self.key, "left_anti"
            ).union(latest)
        return base.filter("NOT _deleted")


def _read(
    spark: SparkSession, batches: Sequence[Batch], schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        *[escape_glob(batch.path) for batch in batches]
    )
