"""Lookup joins for skewed data, where a single join key may account for most of the rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    equal_null,
    expr,
    lit,
    octet_length,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from rankloom.plans.salting import LargeGroups
from rankloom.plans.workspace import materialize, materialize_if_nondeterministic

#: Session config key for the maximum size, in bytes, of a broadcast table.
BROADCAST_BYTES_SETTING = "spark.rankloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

_ROW_OVERHEAD_BYTES = 24
_MAX_IN_FILTER_KEYS = 200


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    reread: bool = False,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or a few rows per join key. The join is null-safe.

    The lookup table is scanned to estimate its size, so it should be cheap to read. A small one is broadcast;
    otherwise a shuffle join is used, with the hot keys of ``df`` salted. Set ``reread`` if the result will
    be read several times, so that the output of a shuffle join is materialized.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti`` (which requires join keys). Without join keys,
    the lookup table's single row is joined to every row.
    """
    if not on:
        base_df = df if how == "left" else df.filter(lookup_df.exists())
        return base_df.withColumns(
            {name: lookup_df.select(name).scalar() for name in lookup_df.columns}
        )
    if _fits_broadcast(lookup_df):
        return join_null_safe(df, broadcast(lookup_df), on, how)
    joined_df = join_salted(df, lookup_df, on, how)
    return materialize(joined_df) if reread else joined_df


def filter_by_keys(df: DataFrame, keys: DataFrame, reread: bool = False) -> DataFrame:
    """Return the rows of ``df`` that match a row of ``keys`` on all its columns, using null-safe equality.

    A small set of single-column keys becomes an IN filter, which enables file skipping. Otherwise this
    is a semi join via :func:`join_lookup`.
    """
    distinct_df = keys.distinct()
    if len(keys.columns) == 1 and isinstance(
        keys.schema[0].dataType, (IntegralType, StringType, DateType)
    ):
        key_values = [key for (key,) in distinct_df.take(_MAX_IN_FILTER_KEYS + 1)]
        if len(key_values) <= _MAX_IN_FILTER_KEYS:
            column = col(keys.columns[0])
            in_filter = column.isin([key for key in key_values if key is not None])
            return df.filter(
                in_filter | column.isNull() if None in key_values else in_filter
            )
    return join_lookup(df, materialize(distinct_df), keys.columns, "left_semi", reread)


def join_salted(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a salted shuffle join, giving each hot key of ``df`` one salt value per slab's worth of rows.

    A row's salt is derived from its input partition ID, so it is stable across task retries.
    """
    df = materialize_if_nondeterministic(df)
    large_groups = LargeGroups(df, on)
    salted_df = large_groups.with_shares(df).withColumn(
        "_salt", expr("pmod(spark_partition_id(), _shares)")
    )
    replicated_df = large_groups.with_shares(lookup_df).withColumn(
        "_salt", expr("explode(sequence(0, _shares - 1))")
    )
    sides = [side.drop("_shares", "_large") for side in (salted_df, replicated_df)]
    return join_null_safe(*sides, [*on, "_salt"], how).drop("_salt")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe equi-join. Intended for inputs that are not skewed."""
    if not on:
        return join_lookup(left, right, on, how)
    right_aliases = {key: f"_right_{key}" for key in on}
    conditions = [equal_null(key, alias) for key, alias in right_aliases.items()]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` can be broadcast. Tables with nested columns are costly to size and never qualify."""
    conf = df.sparkSession.conf
    column_types = {field.name: field.dataType for field in df.schema}
    has_nested = any(
        isinstance(data_type, (ArrayType, MapType, StructType))
        for data_type in column_types.values()
    )
    if has_nested or conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return False
    row_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(column_types))
    for name, data_type in column_types.items():
        if isinstance(data_type, (StringType, BinaryType)):
            row_bytes += coalesce(octet_length(name), lit(0))
    total_bytes = df.agg(F.sum(row_bytes)).collect()[0][0] or 0
    return total_bytes <= int(
        conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
