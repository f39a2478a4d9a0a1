"""Apply NumPy kernels to bounded-size blocks of rows, for logic that SQL cannot express.

``applyInPandas`` adds about a millisecond of overhead per group, which dominates the runtime for a group of
twenty rows. Instead, each task streams its sorted partition and passes many complete blocks per kernel call.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DataType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rankloom.plans.slabs import repartition_by_keys

_ROWS_PER_CALL = 50_000

# Pickle task functions by value, so executors need NumPy and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__.partition(".")[0]])


class Blocks:
    """A batch of consecutive, complete blocks of rows. ``blocks[name]`` returns a column as a NumPy array."""

    def __init__(self, table: pa.Table, starts: np.ndarray):
        self.table = table
        self.starts = starts
        self.sizes = np.diff(starts, append=table.num_rows)
        self.ids = np.repeat(np.arange(len(starts)), self.sizes)

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.table[name].to_numpy()

    def slices(self) -> list[slice]:
        """Return the row slice of each block."""
        return [
            slice(start, start + size)
            for start, size in zip(self.starts.tolist(), self.sizes.tolist())
        ]

    def ranks(self, name: str) -> np.ndarray:
        """Return dense ranks by block, then by column ``name``. Sorting by them preserves block boundaries."""
        ranks = dense_ranks(self.table[name])
        return (
            ranks
            if len(self) == 1
            else np.unique(self.ids * len(ranks) + ranks, return_inverse=True)[1]
        )

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-row ``values`` within each block."""
        return np.add.reduceat(values, self.starts)


#: A function that returns the source row index of each output row, and the new columns by name.
Kernel = Callable[[Blocks], tuple[np.ndarray, Mapping[str, object]]]


def map_blocks(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Kernel,
    result_ddl: str,
    keep: Sequence[str] | None = None,
    tasks: int | None = None,
    rows_per_call: int = _ROWS_PER_CALL,
) -> DataFrame:
    """Shuffle ``df`` into blocks of rows with equal ``keys`` and apply ``kernel`` to them.

    The caller must ensure that block sizes are bounded, as slab sizes are. The output has the ``keep`` columns
    (the keys by default) of the source rows the kernel returns, followed by the columns in ``result_ddl``.
    Set ``tasks`` to stop Spark from coalescing small but compute-heavy partitions. Blocks are buffered until
    they total ``rows_per_call`` rows; lower this for wide rows.
    """
    keep = keys if keep is None else keep
    if not keys:
        df = df.withColumn("_all", lit(0))
        keys = ["_all"]
    sorted_df = repartition_by_keys(df, keys, tasks).sortWithinPartitions(*keys)
    return _apply_kernel(
        sorted_df,
        partial(_align_batches_to_blocks, keys=keys, rows_per_call=rows_per_call),
        kernel,
        result_ddl,
        keep,
    )


def map_batches(
    df: DataFrame, kernel: Kernel, result_ddl: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``kernel`` like :func:`map_blocks`, but without a shuffle: each Arrow batch is one block."""
    return _apply_kernel(df, _batches_to_blocks, kernel, result_ddl, keep)


def sum_batches(
    df: DataFrame, sum_fn: Callable[[Blocks], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Return the element-wise sum of the small, fixed-shape arrays that ``sum_fn`` computes per batch."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = sum(map(sum_fn, _batches_to_blocks(batches)), np.zeros(shape)).ravel()
        yield pa.record_batch(
            {"term": np.flatnonzero(values), "value": values[values != 0]}
        )

    result = np.zeros(shape)
    for term, value in (
        df.mapInArrow(sum_partition, "term bigint, value double")
        .groupBy("term")
        .sum("value")
        .collect()
    ):
        result.flat[term] = value
    return result


def result_schema(df: DataFrame, keep: Sequence[str], result_ddl: str) -> StructType:
    """Build a nullable schema from the ``keep`` columns of ``df``, followed by the columns in ``result_ddl``."""
    return StructType(
        [*(df.schema[name] for name in keep), *DataType.fromDDL(result_ddl)]
    ).toNullable()


def create_seeded_rng(*seeds: int) -> np.random.Generator:
    """Create a random generator seeded with hashes or other integers, which may be negative."""
    return np.random.default_rng([int(seed) % 2**64 for seed in seeds])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of identical rows across equal-length arrays."""
    changed = np.ones(len(columns[0]), dtype=bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def dense_ranks(column: pa.ChunkedArray) -> np.ndarray:
    """Return zero-based dense ranks. Values may be structs, but must not be null or NaN."""
    if pa.types.is_struct(column.type):
        ranks = np.zeros(len(column), dtype=np.int64)
        for field in column.flatten():
            ranks = np.unique(
                ranks * len(column) + dense_ranks(field), return_inverse=True
            )[1]
        return ranks
    if pa.types.is_primitive(column.type):
        return np.unique(column.to_numpy(), return_inverse=True)[1]
    return pc.rank(column, tiebreaker="dense").to_numpy().astype(np.int64) - 1


def weighted_centred_ranks(
    sorted_values: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the mean-centred average ranks of ascending values for each column of ``weights``."""
    starts = find_run_starts(sorted_values)
    tie_weights = np.add.reduceat(weights, starts)
    ranks = np.cumsum(tie_weights, axis=0) - (tie_weights + tie_weights.sum(axis=0)) / 2
    return np.repeat(ranks, np.diff(starts, append=len(sorted_values)), axis=0)


def as_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return (
        list_column.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(max(len(list_column), 1), -1)
    )


def to_arrow(values: object, data_type: pa.DataType) -> pa.Array:
    """Convert a kernel output column to Arrow. A matrix becomes one array per row."""
    if not isinstance(values, np.ndarray) or values.dtype == object:
        return pa.array(values, data_type)
    if values.ndim == 2:
        return pa.FixedSizeListArray.from_arrays(
            pa.array(values.ravel()), values.shape[1]
        ).cast(data_type)
    return pa.array(values).cast(data_type)


def _apply_kernel(
    df: DataFrame,
    to_blocks: Callable,
    kernel: Kernel,
    result_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    schema = result_schema(df, keep, result_ddl)
    new_fields = list(to_arrow_schema(schema))[len(keep) :]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for blocks in to_blocks(batches):
            source_indices, columns = kernel(blocks)
            arrays = [
                blocks.table[name].take(pa.array(source_indices, pa.int64()))
                for name in keep
            ]
            arrays += [
                to_arrow(columns[field.name], field.type) for field in new_fields
            ]
            yield from pa.table(arrays, names=schema.names).to_batches()

    return df.mapInArrow(process_partition, schema)


def _batches_to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Blocks]:
    return (
        Blocks(pa.Table.from_batches([batch]), np.zeros(1, dtype=np.int64))
        for batch in batches
        if batch.num_rows
    )


def _align_batches_to_blocks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], rows_per_call: int
) -> Iterator[Blocks]:
    """Rebatch sorted input so that every batch ends on a block boundary."""
    buffer: list[pa.RecordBatch] = []
    buffered_rows, flush_threshold = 0, rows_per_call
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows < flush_threshold:
            continue
        table = pa.Table.from_batches(buffer).combine_chunks()
        starts = _find_block_starts(table, keys)
        if len(starts) > 1:
            yield Blocks(table.slice(0, starts[-1]), starts[:-1])
        partial_block = table.slice(starts[-1])
        buffer = partial_block.to_batches()
        buffered_rows = partial_block.num_rows
        flush_threshold = max(rows_per_call, buffered_rows + buffered_rows // 2)
    if buffered_rows:
        table = pa.Table.from_batches(buffer).combine_chunks()
        yield Blocks(table, _find_block_starts(table, keys))


def _find_block_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the row indices where a new key starts. As in Spark's grouping, null equals null and NaN equals NaN."""
    changed = np.zeros(table.num_rows, dtype=bool)
    changed[0] = True
    for column in table.select(list(keys)).flatten().columns:
        previous = column.slice(0, table.num_rows - 1)
        current = column.slice(1)
        is_equal = pc.equal(previous, current)
        if pa.types.is_floating(column.type):
            is_equal = pc.or_(
                is_equal, pc.and_(pc.is_nan(previous), pc.is_nan(current))
            )
        changed[1:] |= ~pc.coalesce(
            is_equal, pc.and_(pc.is_null(previous), pc.is_null(current))
        ).to_numpy()
    return np.flatnonzero(changed)
