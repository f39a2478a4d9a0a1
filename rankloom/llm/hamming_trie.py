"""Hamming-distance self-join of 64-bit fingerprints using binary tries.

The search traverses pairs of trie nodes, tracks the Hamming distance between their prefixes, and prunes a pair once
that distance exceeds the radius. The traversal is distributed in two ways:

- Fingerprints within the radius match exactly on one of ``radius + 1`` bit blocks. Each block therefore gets its
  own trie, with fingerprints rotated so that the block comes first and no mismatches allowed in those levels.
  Each subtrie below them is joined only with itself.
- A subtrie that is too large for one task is expanded as a DataFrame of node pairs until both nodes of a pair
  are small enough. Only those pairs are assigned to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
)

from rankloom.plans.blocks import Blocks, map_blocks
from rankloom.plans.joins import join_lookup, union_all
from rankloom.plans.slabs import get_max_slab_rows
from rankloom.plans.workspace import materialize

_MAX_LEVELS_PER_JOIN = 4
_PAIR_BATCH_SIZE = 200_000
_NODE_KEY = ["turn", "prefix"]
_NODE_PAIR_KEY = ["turn", "depth", "first", "second"]


def hamming_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return ``left, right`` label edges with the same connected components as all matches within ``radius`` bits.

    The input has one row per distinct ``fingerprint``, with a unique ``label``. Each task reduces its matches to a
    spanning forest, so the edge count of a dense cluster grows linearly with its size rather than quadratically.
    """
    if not 0 <= radius < 32:
        raise ValueError(f"the radius must be from 0 to 31 bits, not {radius}")
    width = 64 // (radius + 1)
    rotate_sql = f"shiftleft(fingerprint, turn * {width}) | shiftrightunsigned(fingerprint, 64 - turn * {width})"
    rotations = fingerprints.withColumn("turn", explode(sequence(lit(0), lit(radius))))
    pairs = _small_node_pairs(
        rotations.select("turn", expr(rotate_sql).alias("key"), "label"), width, radius
    )
    schema = f"right {fingerprints.schema['label'].dataType.simpleString()}"
    forest = map_blocks(
        pairs,
        _NODE_PAIR_KEY,
        partial(_spanning_forest, depth=width, radius=radius),
        schema,
        ["label"],
    )
    return forest.withColumnRenamed("label", "left")


def _small_node_pairs(leaves: DataFrame, depth: int, radius: int) -> DataFrame:
    """Return the leaves under every node pair that is within the radius and small enough for one task."""
    max_rows = get_max_slab_rows(leaves.sparkSession)
    prefixed = _with_prefix_at_depth(leaves, depth).withColumns(
        {"first": col("prefix"), "second": col("prefix")}
    )
    large_nodes = materialize(
        prefixed.groupBy(*_NODE_KEY)
        .count()
        .filter(col("count") > max_rows)
        .select(*_NODE_KEY)
    )
    if large_nodes.isEmpty():
        return prefixed
    results = [join_lookup(prefixed, large_nodes, _NODE_KEY, "left_anti")]
    large_node_leaves = materialize(
        join_lookup(prefixed, large_nodes, _NODE_KEY, "left_semi").select(
            *leaves.columns
        )
    )
    pairs = large_nodes.selectExpr("turn", "prefix AS first", "prefix AS second")
    # Each level multiplies the number of pairs a leaf is replicated to, so start with few levels per join.
    levels = 0
    while not pairs.isEmpty():
        levels = min(levels + 1, _MAX_LEVELS_PER_JOIN, 64 - depth)
        depth += levels
        child_leaves = _with_prefix_at_depth(large_node_leaves, depth)
        children = materialize(
            _child_pairs(
                pairs, child_leaves.groupBy(*_NODE_KEY).count(), levels, radius
            )
        )
        small_pairs = children.filter(col("rows") <= max_rows).drop("rows")
        nodes = small_pairs.withColumn(
            "prefix", explode(array_distinct(array("first", "second")))
        )
        results.append(join_lookup(child_leaves, nodes, _NODE_KEY, "inner"))
        pairs = children.filter(col("rows") > max_rows).drop("rows")
    return union_all(results)


def _with_prefix_at_depth(leaves: DataFrame, depth: int) -> DataFrame:
    return leaves.withColumns(
        {"depth": lit(depth), "prefix": shiftrightunsigned("key", 64 - depth)}
    )


def _child_pairs(
    pairs: DataFrame, nodes: DataFrame, levels: int, radius: int
) -> DataFrame:
    """Return the pairs ``levels`` levels down that are within the radius, with the larger node's size as ``rows``."""
    for side in ("first", "second"):
        children = nodes.select(
            "turn", shiftrightunsigned("prefix", levels), "prefix", "count"
        )
        pairs = pairs.join(
            children.toDF("turn", side, f"{side}_child", f"{side}_rows"), ["turn", side]
        )
    return (
        pairs.filter("first != second OR first_child <= second_child")
        .filter(f"bit_count(first_child ^ second_child) <= {radius}")
        .select(
            "turn", "first_child", "second_child", greatest("first_rows", "second_rows")
        )
        .toDF("turn", "first", "second", "rows")
    )


def _spanning_forest(
    blocks: Blocks, depth: int, radius: int
) -> tuple[np.ndarray, dict]:
    """Link every leaf to the smallest reachable label within its node pair."""
    in_second = blocks["prefix"] != blocks["first"]
    keys = blocks["key"].view(np.uint64)
    order = np.lexsort((keys, in_second, blocks.ids))
    stops = blocks.starts + blocks.sizes
    first_stops = stops - blocks.sum(in_second.astype(np.int64))
    second_starts = np.where(first_stops == stops, blocks.starts, first_stops)
    pairs = np.stack(
        [blocks.starts, first_stops, second_starts, stops, np.zeros_like(stops)]
    )

    ranks = blocks.ranks("label")
    roots = np.arange(len(ranks))
    for left, right in _iter_matches(keys[order], pairs, 63 - depth, radius):
        _union_sets(roots, ranks[order[left]], ranks[order[right]])
    non_roots = np.flatnonzero(roots[ranks] != ranks)
    return non_roots, {
        "right": blocks.table["label"]
        .take(np.argsort(ranks)[roots[ranks[non_roots]]])
        .combine_chunks()
    }


def _iter_matches(
    keys: np.ndarray, pairs: np.ndarray, top_bit: int, radius: int
) -> Iterator[np.ndarray]:
    """Yield the index pairs of matching leaves in bounded batches.

    Each node is a range of the sorted keys. The rows of ``pairs`` hold the first node's start and stop, the second
    node's start and stop, and the Hamming distance so far.
    """
    ones_prefix_sums: dict[int, np.ndarray] = {}
    stack = [(top_bit, pairs)]
    while stack:
        bit, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left, right = leaves = pairs[[0, 2]][:, is_leaf_pair]
        yield leaves[
            :, (left != right) & (np.bitwise_count(keys[left] ^ keys[right]) <= radius)
        ]
        if is_leaf_pair.all():
            continue
        if bit not in ones_prefix_sums:
            ones_prefix_sums[bit] = np.cumsum(
                np.append(False, keys & np.uint64(1 << bit) > 0), dtype=np.int32
            )
        children = _descend(pairs[:, ~is_leaf_pair], ones_prefix_sums[bit], radius)
        split_points = range(_PAIR_BATCH_SIZE, children.shape[1], _PAIR_BATCH_SIZE)
        stack += [
            (bit - 1, batch) for batch in np.split(children, split_points, axis=1)
        ]


def _descend(pairs: np.ndarray, ones_prefix_sum: np.ndarray, radius: int) -> np.ndarray:
    """Return the non-empty child pairs within the radius, omitting the mirrored duplicate for self-paired nodes."""
    start, stop, other_start, other_stop, distance = pairs
    split = stop - (ones_prefix_sum[stop] - ones_prefix_sum[start])
    other_split = other_stop - (
        ones_prefix_sum[other_stop] - ones_prefix_sum[other_start]
    )
    children = np.hstack(
        [
            np.stack([start, split, other_start, other_split, distance]),
            np.stack([split, stop, other_split, other_stop, distance]),
            np.stack([start, split, other_split, other_stop, distance + 1]),
            np.stack([split, stop, other_start, other_split, distance + 1])[
                :, start != other_start
            ],
        ]
    )
    return children[
        :,
        (children[0] < children[1])
        & (children[2] < children[3])
        & (children[4] <= radius),
    ]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, so that ``roots`` maps every element to its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
