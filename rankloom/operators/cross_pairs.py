"""Count concordant and discordant pairs between a large table of points and a small one.

The small table is size-checked and broadcast, and each task builds an index on it. Each row of the large table is
then looked up map-side to count the points in its four quadrants in logarithmic time. Only partial sums are
shuffled, so key skew in the large table is not a problem.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rankloom.functions.values import as_double
from rankloom.plans.blocks import result_schema
from rankloom.plans.slabs import get_max_slab_rows

_PAIR_CLASSES = ("concordant", "discordant")


def can_index(points: DataFrame) -> bool:
    """Return whether ``points`` is small enough for each task to hold in memory."""
    return points.count() <= get_max_slab_rows(points.sparkSession)


def count_cross_pairs(
    large_df: DataFrame, small_df: DataFrame, x: str, y: str, key: str
) -> DataFrame:
    """Count concordant and discordant pairs formed by one row from each table with the same key.

    Returns ``key, concordant, discordant`` for keys present in both tables. Values are compared as doubles, and rows
    with a missing value are skipped. Raises ``ValueError`` if the remaining ``small_df`` rows fail :func:`can_index`.
    """
    spark = large_df.sparkSession
    probe_df, build_df = (
        df.select(
            key, as_double(df, x).alias("_x"), as_double(df, y).alias("_y")
        ).dropna(subset=["_x", "_y"])
        for df in (large_df, small_df)
    )
    if not can_index(build_df):
        raise ValueError(f"at most {get_max_slab_rows(spark)} points can be indexed")
    broadcast_points = spark.sparkContext.broadcast(build_df.toArrow())
    schema = result_schema(large_df, [key], "concordant bigint, discordant bigint")

    def count_partition_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        index = None
        for batch in batches:
            index = index or QuadrantIndex(*broadcast_points.value.columns)
            matched = batch.filter(pc.is_in(batch[key], value_set=index.keys))
            pair_counts = pa.table(
                [matched[key], *index.partners(*matched.columns)], names=schema.names
            )
            sums = pair_counts.group_by(key, use_threads=False).aggregate(
                [(name, "sum") for name in _PAIR_CLASSES]
            )
            yield from sums.select(
                [key, "concordant_sum", "discordant_sum"]
            ).rename_columns(schema.names).to_batches()

    totals = [
        F.sum(col(name).cast("decimal(38,0)")).alias(name) for name in _PAIR_CLASSES
    ]
    return probe_df.mapInArrow(count_partition_pairs, schema).groupBy(key).agg(*totals)


class QuadrantIndex:
    """Index of grouped points, stored as a wavelet matrix (Claude and Navarro 2012) of their y ranks in x order.

    Both the x and y orders sort by group first, so a group occupies the same range of positions in each.
    """

    def __init__(self, keys: pa.Array, x: pa.Array, y: pa.Array):
        self.keys = pc.unique(keys)
        groups = self._groups(keys)
        self._edges = np.append(0, np.cumsum(np.bincount(groups)))
        self._along_x = _Axis(groups, x.to_numpy())
        self._along_y = _Axis(groups, y.to_numpy())
        ranks = np.argsort(self._along_y.order)[self._along_x.order]
        self._zeros_before = {}
        for bit in reversed(range(len(ranks).bit_length())):
            is_zero = ranks >> bit & 1 == 0
            self._zeros_before[bit] = np.cumsum(
                np.append(False, is_zero), dtype=np.int32
            )
            ranks = np.append(ranks[is_zero], ranks[~is_zero])

    def partners(
        self, keys: pa.Array, x: pa.Array, y: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each query point, count the concordant and discordant indexed points in its group."""
        groups = self._groups(keys)
        start = self._edges[groups]
        stop = self._edges[groups + 1]
        left, right = self._along_x.equal_range(groups, x.to_numpy())
        low, high = self._along_y.equal_range(groups, y.to_numpy())
        concordant = (self._corner(left, low) - start) + (
            stop - right - high + self._corner(right, high)
        )
        discordant = (left - self._corner(left, high)) + (
            low - self._corner(right, low)
        )
        return concordant, discordant

    def _groups(self, keys: pa.Array) -> np.ndarray:
        return pc.index_in(keys, value_set=self.keys).to_numpy().astype(np.int64)

    def _corner(self, positions: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Count the points that are among both the first ``positions`` by x and the first ``ranks`` by y."""
        start = np.zeros_like(positions)
        stop = positions
        count = np.zeros_like(positions)
        for bit, zeros in self._zeros_before.items():
            is_one = ranks >> bit & 1
            zeros_to_start = zeros[start]
            zeros_to_stop = zeros[stop]
            count += is_one * (zeros_to_stop - zeros_to_start)
            start = zeros_to_start + is_one * (zeros[-1] + start - 2 * zeros_to_start)
            stop = zeros_to_stop + is_one * (zeros[-1] + stop - 2 * zeros_to_stop)
        return count


class _Axis:
    """Sorted index of points, ordered by group and then by one coordinate."""

    def __init__(self, groups: np.ndarray, values: np.ndarray):
        self._distinct, ranks = np.unique(values, return_inverse=True)
        codes = groups * len(self._distinct) + ranks
        self.order = np.argsort(codes)
        self._codes = codes[self.order]

    def equal_range(self, groups: np.ndarray, values: np.ndarray) -> list[np.ndarray]:
        """Return the start and exclusive end positions of each (group, value) pair in the sort order."""
        ranks = (
            np.searchsorted(self._distinct, values, side) for side in ("left", "right")
        )
        return [
            np.searchsorted(self._codes, groups * len(self._distinct) + rank)
            for rank in ranks
        ]
