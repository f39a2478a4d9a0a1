from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import lit, xxhash64

from rankloom.llm import queries
from rankloom.llm.sharding import ROW_BYTES, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    assert_native_plan,
    documents,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, data_dir

DOCS = [
    *EDGE_CASE_DOCS,
    *((doc_id, generate_text(1 + doc_id % 40, doc_id)) for doc_id in range(300)),
    (300, generate_text(2000, 0)),
]


def size(text: str | None) -> int:
    return len((text or "").encode()) + ROW_BYTES


def expected_shards(rows: list[tuple], max_bytes: int, shard: int = 1) -> list[tuple]:
    """Map ``(doc_id, text, hash)`` rows to ``(doc_id, shard, depth, shard_bytes)``, splitting on one hash bit per level."""
    depth = shard.bit_length() - 1
    shard_bytes = sum(size(text) for _, text, _ in rows)
    if shard_bytes <= max_bytes or len({row[2] for row in rows}) == 1:
        return [(row[0], shard, depth, shard_bytes) for row in rows]
    buckets = [
        [row for row in rows if row[2] >> 63 - depth & 1 == bit] for bit in (0, 1)
    ]
    return [
        *expected_shards(buckets[0], max_bytes, 2 * shard),
        *expected_shards(buckets[1], max_bytes, 2 * shard + 1),
    ]


def test_splits_only_oversized_buckets(spark, both_ways):
    docs_df = documents(spark, DOCS)
    sharded_df = assign_shards(docs_df.withColumn("shard", lit("old")), max_bytes=400)
    expected = expected_shards(
        docs_df.select("doc_id", "text", xxhash64("doc_id", "text")).collect(), 400
    )
    assert_rows(sharded_df.select("doc_id", "shard", "depth", "shard_bytes"), expected)
    assert_native_plan(sharded_df)


def test_heavily_duplicated_row_is_written_across_shards(spark, tmp_path):
    docs = [*DOCS[:-1], *[(7, generate_text(40, 7))] * 200]
    written_df = write_shards(
        documents(spark, docs), str(tmp_path / "out [1]"), max_bytes=20_000
    )
    assert_rows(written_df.select("doc_id", "text"), docs)
    assert_columns_preserved(written_df)
    shard_sizes = Counter()
    for row in written_df.collect():
        shard_sizes[row.shard] += size(row.text)
    assert max(shard_sizes.values()) <= 20_000
    partition_dirs = [file.parent.name for file in tmp_path.rglob("*.parquet")]
    assert sorted(partition_dirs) == sorted(f"shard={shard}" for shard in shard_sizes)


def test_heavily_duplicated_row_moves_other_rows_only_to_descendant_shards(
    spark, both_ways
):
    docs = [(doc_id, generate_text(20, doc_id)) for doc_id in range(200)]
    before = {
        row.doc_id: row for row in assign_shards(documents(spark, docs), 4000).collect()
    }
    after = assign_shards(
        documents(spark, [*docs, *[(None, generate_text(40, 7))] * 100]), 4000
    ).collect()
    assert len(after) == 300 and max(row.shard_bytes for row in after) <= 4000
    row_pairs = [(before[row.doc_id], row) for row in after if row.doc_id is not None]
    assert all(
        new.depth >= old.depth and new.shard >> new.depth - old.depth == old.shard
        for old, new in row_pairs
    )


def test_report_lists_every_document(spark):
    report_df = queries.document_shards(spark, data_dir("sf0.001"))
    docs = read_sample_rows("documents", "doc_id", "text")
    assert_rows(
        report_df.select("doc_id", "n_bytes"),
        [(doc_id, size(text)) for doc_id, text in docs],
    )


def test_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "out")).collect() == []
