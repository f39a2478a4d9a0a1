"""Exact rank correlations, updated incrementally as observations arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from rankloom.jobs.maintained import IncrementalStatistic
from rankloom.operators.cross_pairs import can_index, count_cross_pairs
from rankloom.operators.kendall import sum_partial_counts, concordance_counts
from rankloom.operators.spearman import spearman
from rankloom.plans.joins import filter_by_keys
from rankloom.sources.stored import BucketedTable, KeyedTable, RowTable, StoredTable
from rankloom.sources.text import parse_pair_lines
from rankloom.streaming.running import for_each_batch

_TAUS = "study_id bigint, n bigint, concordant decimal(38,0), discordant decimal(38,0), tau_a double"
_LINES = "file string, status string, x double, y double, raw_line string"
_CORRELATIONS = "file string, n_dropped bigint, n_bad bigint, n bigint, rho double"


class KendallStream:
    """Maintains cumulative pair counts and Kendall's tau-a per study in ``<output>/taus``.

    Each batch adds its within-batch pairs and its pairs with existing rows to the stored counts. Existing rows
    of the affected studies are scanned, but not re-sorted or paired with each other again. If a batch is too
    large to index in one task, its studies are fully recomputed.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int = 16):
        self.output = output
        self.taus = _PairCounts(
            BucketedTable(
                spark,
                f"{output}/points",
                "study_id bigint, x double, y double",
                ["study_id"],
                buckets,
            ),
            KeyedTable(spark, f"{output}/taus", _TAUS, ["study_id"]),
        )

    def writer(self, observations: DataFrame) -> DataStreamWriter:
        """Build the stream writer. Observations missing ``x`` or ``y`` are ignored."""
        points = observations.select("study_id", "x", "y").dropna(subset=["x", "y"])
        return for_each_batch(points, self.output, self.taus.add)

    def read(self) -> DataFrame:
        """Return the current results: ``study_id, n, concordant, discordant, tau_a``."""
        return self.taus.results.read()


class _PairCounts(IncrementalStatistic):
    """Incremental pair counts per study. Unlike ranks, counts among existing rows are unaffected by new rows."""

    def __init__(self, rows: RowTable, results: KeyedTable):
        super().__init__(rows, results, self._count)

    def _revise(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        if not can_index(new_df):
            return super()._revise(existing_df, new_df)
        stored_counts = filter_by_keys(self.results.read(), new_df.select("study_id"))
        return self._count(
            new_df,
            stored_counts,
            count_cross_pairs(existing_df, new_df, "x", "y", "study_id"),
        )

    @staticmethod
    def _count(points: DataFrame, *other_counts: DataFrame) -> DataFrame:
        partial_counts = [
            concordance_counts(points, "x", "y", ["study_id"]),
            *other_counts,
        ]
        tau_a = expr(
            "try_divide(double(concordant - discordant), double(n) * (n - 1) / 2)"
        )
        return sum_partial_counts(
            partial_counts, ["study_id"], ["n", "concordant", "discordant"]
        ).withColumn("tau_a", tau_a)


class PairFileStream:
    """Maintains Spearman's rho in ``<output>/correlations`` for each pair file in a watched directory.

    A file may arrive as multiple part files. Non-numeric lines are written to ``<output>/quarantine`` with
    their raw text and do not fail the file or the stream.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int = 16):
        self.output = output
        self.lines = BucketedTable(spark, f"{output}/lines", _LINES, ["file"], buckets)
        self.quarantine = StoredTable(
            spark, f"{output}/quarantine", "file string, raw_line string"
        )
        results = KeyedTable(spark, f"{output}/correlations", _CORRELATIONS, ["file"])
        self.correlations = IncrementalStatistic(self.lines, results, self._correlate)

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the output of :func:`~rankloom.sources.text.stream_lines`."""
        return for_each_batch(parse_pair_lines(lines), self.output, self._take)

    def read(self) -> DataFrame:
        """Return the current results: ``file, n_dropped, n_bad, n, rho``."""
        return self.correlations.results.read()

    def _take(self, batch_id: str, parsed_lines: DataFrame) -> None:
        stored_lines = self.lines.append(batch_id, parsed_lines)
        self.quarantine.append(batch_id, stored_lines.filter("status = 'bad'"))
        self.correlations.add(batch_id, stored_lines)

    @staticmethod
    def _correlate(lines: DataFrame) -> DataFrame:
        invalid_counts = [
            expr(f"count_if(status = '{status}') AS n_{status}")
            for status in ("dropped", "bad")
        ]
        return (
            lines.groupBy("file")
            .agg(*invalid_counts)
            .join(spearman(lines, "x", "y", ["file"]), "file")
        )
