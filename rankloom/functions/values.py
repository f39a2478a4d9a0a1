"""Helpers for column validation, missing values and numeric edge cases.

Null and NaN are both treated as missing. Infinities are valid unless a statistic requires finite
values, and -0.0 equals 0.0.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    get,
    isnotnull,
    lit,
    nanvl,
    shiftright,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_FLOAT_TYPES = (FloatType, DoubleType)
_ORDERABLE_TYPES = (
    NumericType,
    DateType,
    TimestampType,
    TimestampNTZType,
    StringType,
    BooleanType,
)


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def as_comparable(df: DataFrame, name: str) -> Column:
    """Return the column in its original type with NaN replaced by null, for comparisons and ranking.

    The type is preserved because adjacent 64-bit integers or high-precision decimals could tie as
    doubles. Structs are ordered field by field and must not contain missing values.
    """
    data_type = df.schema[name].dataType
    field_types = (
        [field.dataType for field in data_type]
        if isinstance(data_type, StructType)
        else [data_type]
    )
    if not all(isinstance(field_type, _ORDERABLE_TYPES) for field_type in field_types):
        raise TypeError(
            f"column {name!r} has type {data_type.simpleString()}, which cannot be ranked"
        )
    return nan_to_null(name) if isinstance(data_type, _FLOAT_TYPES) else col(name)


def require_numeric(df: DataFrame, *names: str) -> None:
    """Raise ``TypeError`` for non-numeric columns, which would need an implicit cast for arithmetic."""
    for name in names:
        data_type = df.schema[name].dataType
        if not isinstance(data_type, NumericType):
            raise TypeError(
                f"column {name!r} has type {data_type.simpleString()}, but a number is needed"
            )


def check_name_collisions(by: Iterable[str], *output_cols: str) -> None:
    """Raise ``ValueError`` if a grouping column has the same name as an output column, ignoring case."""
    for name in by:
        if name.lower() in map(str.lower, output_cols):
            raise ValueError(
                f"cannot group by {name!r}, because the result has a column of that name; rename it first"
            )


def as_double(df: DataFrame, name: str) -> Column:
    """Cast a numeric column to double for arithmetic, replacing NaN with null."""
    require_numeric(df, name)
    return as_comparable(df, name).cast("double")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null in a floating-point column."""
    return nanvl(value, lit(None))


def is_finite(*values: Column | str) -> Column:
    """Return whether all values are finite, using comparisons that support Parquet predicate pushdown.

    Spark orders NaN above infinity, so NaN fails the upper bound.
    """
    columns = [as_column(value) for value in values]
    return reduce(
        and_, [(column > -math.inf) & (column < math.inf) for column in columns]
    )


def finite_or_null(value: Column | str) -> Column:
    """Cast to double, replacing non-finite values with null."""
    number = as_column(value).cast("double")
    return when(is_finite(number), number)


def complete_or_null(df: DataFrame, *names: str) -> list[Column]:
    """Return the columns in comparable form, all set to null in rows where any of them is missing."""
    columns = [as_comparable(df, name) for name in names]
    is_complete = reduce(and_, [isnotnull(column) for column in columns])
    return [when(is_complete, column) for column in columns]


def midpoint(
    lower: Column | str, upper: Column | str, data_type: DataType | None = None
) -> Column:
    """Return the mean of two numbers of ``data_type`` (double by default) as a double, avoiding overflow.

    Returns null for opposite infinities, whose mean is undefined.
    """
    lower, upper = as_column(lower), as_column(upper)
    if isinstance(data_type, IntegralType):
        return (lower.cast("decimal(20,0)") + upper).cast("double") / 2
    if isinstance(data_type, DecimalType) and data_type.precision < 38:
        return (lower + upper).cast("double") / 2
    lower = lower.cast("double")
    upper = upper.cast("double")
    total = lower + upper
    return when(F.abs(total) < math.inf, total / 2).otherwise(
        nan_to_null(lower / 2 + upper / 2)
    )


def median_of_sorted(values: Column | str, data_type: DataType | None = None) -> Column:
    """Return the median of an ascending array without nulls, or null if the array is empty or null."""
    n = array_size(values)
    return midpoint(
        get(values, shiftright(n - 1, 1)), get(values, shiftright(n, 1)), data_type
    )
