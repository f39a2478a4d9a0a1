"""Count keys extracted from texts, such as words or byte n-grams, and sum lookup table values per text.

The lookup table grows with the corpus, and its most frequent keys appear in nearly every text. Frequent keys are
therefore broadcast, up to a fixed size limit, and summed map-side. Only occurrences of the remaining keys are
shuffled to join with the table, and none of those keys is frequent enough to skew the join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import StringType

from rankloom.llm.batches import text_slices
from rankloom.plans.blocks import result_schema
from rankloom.plans.joins import BROADCAST_BYTES_SETTING
from rankloom.plans.workspace import materialize

#: Returns the flattened keys of all texts and each text's offset into them.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

_MAX_FREQUENT_KEY_BYTES = 16 * 2**20


class KeyTable(NamedTuple):
    """A key extractor and its materialized lookup table, with a unique ``key``, its ``frequency`` and value columns."""

    keys_of: KeyExtractor
    rows: DataFrame

    @property
    def values(self) -> list[str]:
        return [name for name in self.rows.columns if name not in ("key", "frequency")]


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Materialize each ``key`` with its ``frequency`` across all texts and its ``count`` where ``train`` is true."""

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_train in (True, False):
                subset = batch["text"].filter(pc.equal(batch["train"], is_train))
                for text_slice in text_slices(subset):
                    keys, counts = _value_counts(extract_keys(subset[text_slice])[0])
                    yield pa.record_batch(
                        {"key": keys, "frequency": counts, "count": counts * is_train}
                    )

    partial = texts.select("text", "train").mapInArrow(
        count_batches, f"key {key_type}, frequency bigint, count bigint"
    )
    return materialize(
        partial.groupBy("key").agg(
            F.sum("frequency").alias("frequency"), F.sum("count").alias("count")
        )
    )


def sum_values(
    texts: DataFrame, keep: Sequence[str], tables: Sequence[KeyTable]
) -> DataFrame:
    """Return each row's ``keep`` columns, plus every value column summed over the keys in the row's ``text``."""
    spark = texts.sparkSession
    lookups = [
        (table.keys_of, spark.sparkContext.broadcast(_collect_frequent_keys(table)))
        for table in tables
    ]
    fields = []
    for index, table in enumerate(tables):
        fields += [f"{name} double" for name in table.values]
        fields.append(
            f"rare{index} array<{table.rows.schema['key'].dataType.simpleString()}>"
        )
    schema = result_schema(texts, keep, ", ".join(fields))

    def sum_frequent_values(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (
                batch[text_slice] for text_slice in text_slices(batch["text"])
            ):
                columns = [rows[name] for name in keep]
                for extract_keys, frequent_keys in lookups:
                    columns += _sums_and_rare_keys(
                        *extract_keys(rows["text"]), frequent_keys.value
                    )
                yield pa.record_batch(columns, names=schema.names)

    partial_sums = texts.select(*keep, "text").mapInArrow(sum_frequent_values, schema)
    result = with_row_id = materialize(
        partial_sums.withColumn("serial", monotonically_increasing_id())
    )
    for index, table in enumerate(tables):
        rare_values = with_row_id.select(
            "serial", explode(f"rare{index}").alias("key")
        ).join(table.rows, "key")
        rare_sums = rare_values.groupBy("serial").agg(
            *[F.sum(name).alias(f"rest_{name}") for name in table.values]
        )
        result = result.join(rare_sums, "serial", "left")
    totals = [
        f"{name} + nvl(rest_{name}, 0) AS {name}"
        for table in tables
        for name in table.values
    ]
    return result.selectExpr(*keep, *totals)


def _value_counts(keys: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct keys and their counts. Integer keys are counted by sorting, which is faster than hashing."""
    if pa.types.is_integer(keys.type):
        distinct, counts = np.unique(keys.to_numpy(), return_counts=True)
        return pa.array(distinct), counts
    distinct, counts = pc.value_counts(keys).flatten()
    return distinct, counts.to_numpy()


def _collect_frequent_keys(table: KeyTable) -> pa.Table:
    """Collect frequent keys and their values, using the lowest power-of-two frequency cutoff within the size limit."""
    rows = table.rows.withColumn("level", floor(log2("frequency")))
    is_string_key = isinstance(rows.schema["key"].dataType, StringType)
    row_bytes = (octet_length("key") if is_string_key else lit(0)) + 8 * (
        1 + len(table.values)
    )
    levels = sorted(rows.groupBy("level").agg(F.sum(row_bytes)).collect(), reverse=True)
    limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_MAX_FREQUENT_KEY_BYTES)
        )
    )
    top_levels = [
        level
        for (level, _), total in zip(levels, np.cumsum([size for _, size in levels]))
        if total <= limit
    ]
    return (
        rows.filter(col("level").isin(top_levels))
        .select("key", *table.values)
        .toArrow()
        .combine_chunks()
    )


def _sums_and_rare_keys(
    keys: pa.Array, offsets: np.ndarray, frequent_keys: pa.Table
) -> list[pa.Array]:
    """Return per-text sums of each value column over frequent keys, followed by per-text lists of the rare keys."""
    lookup_idx = (
        pc.index_in(keys, value_set=frequent_keys["key"])
        .fill_null(len(frequent_keys))
        .to_numpy()
    )
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((frequent_keys.num_columns - 1, len(non_empty)))
    for total, values in zip(sums, frequent_keys.columns[1:]):
        total[non_empty] = np.add.reduceat(
            np.append(values.to_numpy(), 0).take(lookup_idx), offsets[:-1][non_empty]
        )
    rare_idx = np.flatnonzero(lookup_idx == len(frequent_keys))
    return [
        *map(pa.array, sums),
        pa.ListArray.from_arrays(
            np.searchsorted(rare_idx, offsets), keys.take(rare_idx)
        ),
    ]
