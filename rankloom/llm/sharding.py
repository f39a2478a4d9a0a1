"""Partition a corpus into size-bounded shards by extendible hashing (Fagin et al. 1979), using DataFrame functions.

A bucket holds the rows whose hash starts with its prefix, and is split on the next bit only while it is oversized.
A directory with one slot per fixed-length prefix maps each row to its bucket. A slot that is itself oversized
gets an additional directory page, so one skewed prefix does not double the whole directory.

A shard id is its prefix with a leading 1 bit. As the corpus grows, a row therefore either stays in its shard
``s`` or moves to a descendant of it, such as ``2 s`` or ``2 s + 1``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from rankloom.llm.text import or_empty
from rankloom.plans.joins import join_lookup, union_all
from rankloom.plans.workspace import materialize, materialize_if_nondeterministic
from rankloom.sources.paths import escape_glob

DEFAULT_SHARD_BYTES = 16 * 2**20

#: Per-row overhead for the id, added to the UTF-8 size of the text.
ROW_BYTES = 8

_HASH_BITS = 62
_SHARD_COLUMNS = ("shard", "depth", "shard_bytes")


def assign_shards(docs: DataFrame, max_bytes: int = DEFAULT_SHARD_BYTES) -> DataFrame:
    """Add each row's ``shard``, along with the shard's prefix length ``depth`` and total size ``shard_bytes``.

    The hash covers both id and text, so duplicate texts are distributed like any other rows. A row duplicated often
    enough to overflow a shard is salted with generated ids, so only those duplicates may change shards between runs.
    A shard exceeds ``max_bytes`` only if it is a single oversized row. Null text is treated as empty, and empty input
    produces no shards.
    """
    if max_bytes < 1:
        raise ValueError(f"a shard must hold at least one byte, not {max_bytes}")
    row_size = octet_length(or_empty()).cast("long") + ROW_BYTES
    row = struct("*").alias("row")
    rows = (
        materialize_if_nondeterministic(docs)
        .drop(*_SHARD_COLUMNS)
        .select(row, row_size.alias("size"), _hash("doc_id", "text"))
    )
    pages = _build_directory(rows, max_bytes)
    oversized = union_all(pages.values()).filter(
        f"shard_bytes > {max_bytes} AND n_rows > 1"
    )
    if not oversized.isEmpty():
        rows = _salt_duplicates(rows, oversized.selectExpr("low AS hash"))
        pages = _build_directory(rows, max_bytes)
    for bits, page in pages.items():
        entries = page.select(
            "slot", *[col(name).alias(f"{name}{bits}") for name in _SHARD_COLUMNS]
        )
        rows = join_lookup(rows.withColumn("slot", _prefix(bits)), entries, ["slot"])
    return rows.select(
        "row.*",
        *[
            coalesce(*[f"{name}{bits}" for bits in pages]).alias(name)
            for name in _SHARD_COLUMNS
        ],
    )


def write_shards(
    docs: DataFrame, path: str, max_bytes: int = DEFAULT_SHARD_BYTES
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new folder, one Parquet file per shard, and read it back."""
    sharded = assign_shards(docs, max_bytes)
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(escape_glob(path))


def _hash(*columns: Column | str) -> Column:
    """Hash the columns and prepend a sentinel 1 bit, so that every prefix encodes its own length."""
    return (
        shiftrightunsigned(xxhash64(*columns), 64 - _HASH_BITS)
        .bitwiseOR(2**_HASH_BITS)
        .alias("hash")
    )


def _prefix(bits: int) -> Column:
    return shiftright("hash", _HASH_BITS - bits)


def _salt_duplicates(rows: DataFrame, skewed_hashes: DataFrame) -> DataFrame:
    """Rehash rows matching ``skewed_hashes`` with a unique salt, materialized to keep it stable across passes."""
    duplicates, unskewed = (
        join_lookup(rows, skewed_hashes, ["hash"], how)
        for how in ("left_semi", "left_anti")
    )
    return unskewed.union(
        materialize(
            duplicates.withColumn("hash", _hash("hash", monotonically_increasing_id()))
        )
    )


def _build_directory(rows: DataFrame, max_bytes: int) -> dict[int, DataFrame]:
    """Build the directory pages, keyed by slot prefix length. Each page maps the slots it resolves to their buckets."""
    pending = materialize(rows.select("hash", "size"))
    largest_size = pending.agg(F.sum("size")).first()[0] or 1
    pages, bits = {}, 0
    while largest_size:
        min_bits = bits
        bits = min(bits + (largest_size // max_bytes).bit_length() + 2, _HASH_BITS)
        pending = pending.withColumn("slot", _prefix(bits))
        page = materialize(_build_directory_page(pending, min_bits, bits, max_bytes))
        pages[bits], oversized = page.filter("settled"), page.filter("NOT settled")
        largest_size = oversized.agg(F.max("shard_bytes")).first()[0]
        if largest_size:
            pending = materialize(
                join_lookup(pending, oversized.select("slot"), ["slot"], "left_semi")
            )
    return pages


def _build_directory_page(
    rows: DataFrame, min_bits: int, bits: int, max_bytes: int
) -> DataFrame:
    """Map each non-empty slot to its shortest prefix of at least ``min_bits`` that needs no split, else to itself."""
    aggs = list(
        map(
            expr,
            [
                "sum(size) AS size",
                "sum(n) AS n",
                "min(low) AS low",
                "max(high) AS high",
            ],
        )
    )
    slots = materialize(
        rows.selectExpr("*", "1 AS n", "hash AS low", "hash AS high")
        .groupBy("slot")
        .agg(*aggs)
    )
    prefixes = slots.withColumn("depth", explode(sequence(lit(min_bits), lit(bits))))
    prefixes = prefixes.withColumn("shard", expr(f"shiftright(slot, {bits} - depth)"))
    totals = prefixes.groupBy("shard", "depth").agg(*aggs)
    resolved_expr = f"size <= {max_bytes} OR low = high AS settled"
    buckets = totals.selectExpr(
        "shard", "depth", "size AS shard_bytes", "n AS n_rows", "low", resolved_expr
    )
    candidates = join_lookup(
        prefixes.select("slot", "shard"),
        buckets.filter(f"settled OR depth = {bits}"),
        ["shard"],
        "inner",
    )
    return (
        candidates.groupBy("slot")
        .agg(F.min(struct(*buckets.columns)).alias("bucket"))
        .select("slot", "bucket.*")
    )
