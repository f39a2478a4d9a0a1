"""Helpers for identifying and filtering documents while preserving their other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from rankloom.llm.text import or_empty
from rankloom.plans.joins import join_lookup
from rankloom.plans.workspace import materialize

#: Composite key that identifies a document even when IDs are null or duplicated.
IDENTITY_COLUMNS = ("doc_id", "text_hash")


def text_hash() -> Column:
    """Return a 64-bit hash of the text, aliased as ``text_hash``."""
    return xxhash64(or_empty()).alias("text_hash")


def origin() -> Column:
    """Return the row's input partition ID, aliased as ``origin``.

    Adding it to a grouping key reduces skew by splitting a heavily duplicated row across many small groups.
    """
    return spark_partition_id().alias("origin")


def nest_with_identity(docs: DataFrame) -> DataFrame:
    """Select the identity columns and nest all original columns in a ``row`` struct to avoid name collisions."""
    return docs.select("doc_id", text_hash(), struct("*").alias("row"))


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``excluded`` on the identity columns. Texts are shuffled only if ``excluded`` is large."""
    excluded_keys = materialize(excluded.select(*IDENTITY_COLUMNS).distinct())
    return join_lookup(
        nest_with_identity(docs), excluded_keys, IDENTITY_COLUMNS, "left_anti"
    ).select("row.*")


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times and drop that column. Callers should count copies per :func:`origin`."""
    return df.withColumn(
        "copies", explode(array_repeat(lit(True), col("copies").cast("int")))
    ).drop("copies")
