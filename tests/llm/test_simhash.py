from __future__ import annotations

import random
from collections.abc import Sequence

import pytest
import xxhash

from rankloom.llm import queries
from rankloom.llm.components import connected_components
from rankloom.llm.hamming_trie import hamming_links
from rankloom.llm.simhash import drop_near_duplicates, near_duplicates, simhashes
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    tokenize_whitespace,
    table,
)
from tests.support import assert_rows, data_dir


def reference_simhash(text: str | None) -> int:
    words = tokenize_whitespace(text)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def find_connected_components(
    num_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    roots = list(range(num_nodes))
    for left, right in edges:
        min_root, max_root = sorted((roots[left], roots[right]))
        if min_root != max_root:
            roots = [min_root if root == max_root else root for root in roots]
    return roots


def cluster_by_hamming_distance(
    fingerprints: Sequence[int], radius: int = 3
) -> list[int]:
    indexed = list(enumerate(fingerprints))
    edges = [
        (i, j)
        for i, a in indexed
        for j, b in indexed[:i]
        if (a ^ b).bit_count() <= radius
    ]
    return find_connected_components(len(fingerprints), edges)


def expected_components(docs: Sequence[tuple]) -> list[tuple]:
    fingerprints = [reference_simhash(text) for _, text in docs]
    clusters = cluster_by_hamming_distance(fingerprints)
    assignments = [
        (doc_id, cluster)
        for (doc_id, _), cluster in zip(docs, clusters)
        if doc_id is not None
    ]
    member_ids = [
        [doc_id for doc_id, doc_cluster in assignments if doc_cluster == cluster]
        for cluster in clusters
    ]
    return [
        (doc_id, simhash, min(ids, default=None))
        for (doc_id, _), simhash, ids in zip(docs, fingerprints, member_ids)
    ]


def test_report_matches_brute_force(spark):
    expected = expected_components(read_sample_rows("documents", "doc_id", "text"))
    assert len({component for *_, component in expected}) < len(expected)
    expected_hex = [
        (doc_id, f"{simhash:016x}", component)
        for doc_id, simhash, component in expected
    ]
    assert_rows(queries.near_duplicate_groups(spark, data_dir("sf0.001")), expected_hex)


def test_handles_edge_case_and_long_documents(spark):
    long_text = generate_text(20_000, 0)
    docs = [
        *EDGE_CASE_DOCS,
        (1, long_text),
        (2, f"{long_text} with an ending"),
        (3, "TWO\twords\r\n"),
    ]
    expected = [
        (doc_id, signed(simhash), component)
        for doc_id, simhash, component in expected_components(docs)
    ]
    assert_rows(near_duplicates(documents(spark, docs)), expected)


def test_deduplication_keeps_one_row_per_cluster(spark):
    deduplicated_df = drop_near_duplicates(
        documents(
            spark,
            [
                *EDGE_CASE_DOCS,
                (2, generate_text(300, 1)),
                (1, generate_text(300, 1).title()),
            ],
        )
    )
    assert_rows(
        deduplicated_df.select("doc_id"),
        [
            (doc_id,)
            for doc_id in (1, 9001, None, 9004, 9005, 9005, 2**63 - 1, -(2**63))
        ],
    )
    assert_columns_preserved(deduplicated_df)


def test_heavily_duplicated_row_is_split_across_aggregation_groups(spark):
    text = generate_text(30, 1)
    docs_df = documents(
        spark, [*[(7, text)] * 300, *[(8, generate_text(30, 2))] * 2, (9, text)]
    )
    assert max(row.copies for row in simhashes(docs_df).collect()) < 150
    expected = [*[(7, 7)] * 300, (8, 8), (8, 8), (9, 7)]
    assert_rows(near_duplicates(docs_df).select("doc_id", "component_id"), expected)


@pytest.mark.parametrize("partitions", [1, 2])
def test_deduplicates_identical_rows_regardless_of_partitioning(spark, partitions):
    docs_df = spark.range(2, numPartitions=partitions).selectExpr(
        "7L AS doc_id", "'the same three words' AS text"
    )
    assert drop_near_duplicates(docs_df).count() == 1


def make_clustered_fingerprints(bit_positions: Sequence[int]) -> list[int]:
    """Generate fingerprints around four cluster centers by flipping up to six of ``bit_positions``."""
    rng = random.Random(5)
    centers = [0, 2**64 - 1, rng.getrandbits(64), rng.getrandbits(64)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(1, 6)))
        for _ in range(600)
    )
    return sorted({rng.choice(centers) ^ mask for mask in flip_masks})


def assert_trie_finds_clusters(spark, fingerprints: list[int], radius: int) -> None:
    fingerprints_df = table(
        spark, enumerate(map(signed, fingerprints)), "label long, fingerprint long"
    )
    edges = hamming_links(fingerprints_df, radius).collect()
    assert find_connected_components(
        len(fingerprints), edges
    ) == cluster_by_hamming_distance(fingerprints, radius)


@pytest.mark.parametrize("radius", [0, 3, 6])
def test_trie_join_matches_brute_force(spark, radius):
    assert_trie_finds_clusters(spark, make_clustered_fingerprints(range(64)), radius)


def test_large_subtries_are_split_into_node_pairs(spark, split):
    assert_trie_finds_clusters(
        spark,
        make_clustered_fingerprints([bit for bit in range(64) if bit % 16 >= 8])[::2],
        3,
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(120), 120)
    edges = [
        *zip(nodes[:59], nodes[1:60]),
        *((nodes[60], node) for node in nodes[61:110]),
        (nodes[119], nodes[119]),
    ]
    expected = [
        (node, root)
        for node, root in enumerate(find_connected_components(120, edges))
        if node != root
    ]
    assert_rows(
        connected_components(table(spark, edges, "left long, right long")), expected
    )


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).collect() == []
