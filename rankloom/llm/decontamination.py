"""Benchmark contamination detection using only DataFrame functions.

1. Each benchmark item is assigned a size class with a window about three quarters of the item's length, and every
   window of that size is fingerprinted with SimHash. Documents are fingerprinted for each size class, at a stride
   small enough that any passage as long as the item contains a full window.
2. Fingerprints are indexed by bit blocks, including every single-bit flip of each block. Two fingerprints within the
   radius differ by at most one bit in some block, so the index has no false negatives (Norouzi et al. 2012).
3. A single edit can alter all of those windows, but a similar passage must contain one of the item's rarest shingles
   unchanged. Every document shingle is therefore also looked up by exact match.
4. Every passage around a matching window is scored against the full item by exact weighted shingle overlap.

This finds every passage that meets the similarity threshold, wherever words were substituted, inserted or deleted.
Only the words around matching windows are shuffled, never the full document text.
"""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    broadcast,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    least,
    lit,
    log1p,
    map_from_entries,
    map_keys,
    map_values,
    sort_array,
    struct,
    transform,
    when,
)

from rankloom.llm.documents import IDENTITY_COLUMNS, drop_documents, text_hash
from rankloom.llm.text import let, normalised_words, shingles
from rankloom.plans.joins import join_salted, union_all
from rankloom.plans.workspace import materialize

#: Document stride for each window size, in words. Sizes are odd to avoid ties in the bitwise majority vote.
WINDOW_STRIDES = {
    1: 1,
    3: 1,
    5: 2,
    7: 2,
    9: 3,
    11: 4,
    15: 5,
    21: 6,
    27: 8,
    37: 10,
    49: 13,
    63: 17,
}

_WINDOW_CLASSES_SQL = "array({})".format(
    ", ".join(
        f"struct({size} AS size, {stride} AS stride)"
        for size, stride in WINDOW_STRIDES.items()
    )
)
_MAX_WINDOW_SIZE = 63
_SHORT_WORD_BYTES = 4
_ROUNDING_MARGIN = 1e-9


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    radius: int = 9,
    index_rows: int = 2_000_000,
) -> DataFrame:
    """Return ``doc_id, text_hash, item_id, similarity`` for each distinct document and benchmark item it contains.

    ``benchmark`` has ``item_id`` and ``text``. Similarity is the largest fraction of the item's shingle weight found
    in one passage, with shingles weighted by inverse item frequency. A passage is any run of words as long as the
    item plus a quarter at each end, to allow for insertions. Items with no words never match, and items shorter
    than a shingle must occur in full. A word is a maximal run of letters and digits.

    The fingerprint and shingle indexes are broadcast sequentially in chunks of about ``index_rows`` rows of 60 bytes,
    and each chunk costs one scan of the documents. An item takes about 700 rows. A smaller ``radius`` makes a large
    index much faster to search without reducing recall.
    """
    if not 0 <= radius < 64:
        raise ValueError(f"the radius must be from 0 to 63 bits, not {radius}")
    items = _prepare_benchmark_items(benchmark)
    item_weights = materialize(_weighted_shingles(items, shingle_words))
    texts = docs.select("doc_id", text_hash(), normalised_words().alias("words"))
    simhash_matches = _find_simhash_candidates(texts, items, radius, index_rows)
    shingle_matches = _find_shingle_candidates(
        texts, _select_rarest_shingles(item_weights, min_similarity), index_rows
    )
    candidates = join_salted(
        simhash_matches.unionByName(shingle_matches), item_weights, ["item"]
    )
    scores = candidates.groupBy(*IDENTITY_COLUMNS, "item_id").agg(
        F.max(_best_similarity()).alias("similarity")
    )
    return scores.filter(col("similarity") >= min_similarity)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents that contain a benchmark item. ``options`` are passed to :func:`find_contamination`."""
    return drop_documents(docs, find_contamination(docs, benchmark, **options))


def window_simhashes(windows: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column: the bitwise majority of the ``size`` elements of ``hashes`` starting at ``at``.

    A tree of full adders counts all 64 bit positions in parallel. The window is padded to 63 inputs with alternating
    all-zero and all-one values, so the majority is the most significant bit of each count.
    """
    columns = windows.columns
    inputs = [
        f"coalesce(get(voters, {slot}), {-(slot % 2)}L) AS wire{slot}"
        for slot in range(_MAX_WINDOW_SIZE)
    ]
    df = windows.withColumn("voters", expr("slice(hashes, at + 1, size)")).selectExpr(
        *columns, *inputs
    )
    # The explode starts a new method in the generated code, which would otherwise be too large to JIT-compile.
    df = df.withColumn("once", explode(array(lit(0))))
    wires = {1: [f"wire{slot}" for slot in range(_MAX_WINDOW_SIZE)]}
    while 32 not in wires:
        outputs = []
        for weight, names in wires.items():
            for a, b, c in zip(names[::3], names[1::3], names[2::3]):
                outputs += [
                    (weight, f"{a} ^ {b} ^ {c}"),
                    (2 * weight, f"({a} & {b}) | ({c} & ({a} | {b}))"),
                ]
            outputs += [(weight, name) for name in names[len(names) // 3 * 3 :]]
        df = df.selectExpr(
            *columns, *[f"{sql} AS wire{slot}" for slot, (_, sql) in enumerate(outputs)]
        )
        wires = defaultdict(list)
        for slot, (weight, _) in enumerate(outputs):
            wires[weight].append(f"wire{slot}")
    return df.selectExpr(*columns, f"{wires[32][0]} AS fingerprint")


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Deduplicate non-empty items and add a surrogate key, the largest window guaranteed to fit and a passage width."""
    items = (
        benchmark.select("item_id", normalised_words().alias("words"))
        .filter("size(words) > 0")
        .distinct()
    )
    size_sql = f"array_max(filter({_WINDOW_CLASSES_SQL}, own -> own.size + own.stride <= size(words))).size AS size"
    sized_items = items.selectExpr(
        "*", "monotonically_increasing_id() AS item", "size(words) AS length", size_sql
    )
    return materialize(
        sized_items.withColumn("width", expr("length + 2 * int(length / 4)"))
    )


def _find_simhash_candidates(
    texts: DataFrame, items: DataFrame, radius: int, index_rows: int
) -> DataFrame:
    """Materialize the regions around strided document windows whose SimHash is within ``radius`` of an item window's.

    Single-word items have no windows and are found by the shingle lookup instead.
    """
    items = items.filter("size IS NOT NULL")
    window_counts = dict(
        items.groupBy("size").agg(expr("sum(length - size)")).collect()
    )
    num_blocks = max(2, radius // 2 + 1)
    num_chunks = max(
        1, math.ceil(sum(window_counts.values()) * (64 + num_blocks) / index_rows)
    )

    item_windows = _with_word_hashes(items).withColumn(
        "at", expr("explode(sequence(0, length - size - 1))")
    )
    index = _explode_block_keys(window_simhashes(item_windows), num_blocks).selectExpr(
        "explode(array_append(transform(sequence(0, bits - 1), bit -> key ^ shiftleft(1L, bit)), key)) AS key",
        "fingerprint AS item_fingerprint",
        "at AS item_at",
        "item",
        "width",
    )
    doc_windows = (
        _with_word_hashes(texts)
        .selectExpr("*", f"inline({_WINDOW_CLASSES_SQL})")
        .filter(
            col("size").isin(list(window_counts)) & (col("size") <= F.size("hashes"))
        )
        .withColumn("at", expr("explode(sequence(0, size(hashes) - size, stride))"))
    )
    probes = _explode_block_keys(window_simhashes(doc_windows), num_blocks)

    def search_chunk(chunk: int) -> DataFrame:
        matches = probes.join(
            broadcast(
                index.filter(f"pmod(xxhash64(item, item_at), {num_chunks}) = {chunk}")
            ),
            "key",
        )
        return _extract_match_regions(
            matches.filter(f"bit_count(fingerprint ^ item_fingerprint) <= {radius}")
        )

    # A query keeps all of its broadcasts in memory at once, so run each chunk as a separate query.
    return union_all(materialize(search_chunk(chunk)) for chunk in range(num_chunks))


def _select_rarest_shingles(
    item_weights: DataFrame, min_similarity: float
) -> DataFrame:
    """Select enough of each item's highest-weight shingles that the rest cannot reach ``min_similarity`` alone."""
    exploded = item_weights.selectExpr(
        "item", "width", "shingle_words", "explode(weights) AS (shingle, weight)"
    )
    by_item = Window.partitionBy("item")
    cumulative_share = F.sum("weight").over(
        by_item.orderBy("weight", "shingle")
    ) / F.sum("weight").over(by_item)
    return exploded.withColumn("share", cumulative_share).filter(
        col("share") >= min_similarity - _ROUNDING_MARGIN
    )


def _find_shingle_candidates(
    texts: DataFrame, targets: DataFrame, index_rows: int
) -> DataFrame:
    """Materialize the regions around every occurrence of a shingle in ``targets``."""
    index = materialize(
        targets.selectExpr(
            "xxhash64(split(shingle, ' ')) AS key", "item", "width", "shingle_words"
        )
    )
    counts_by_size = dict(index.groupBy("shingle_words").count().collect())
    num_chunks = max(1, math.ceil(sum(counts_by_size.values()) / index_rows))
    probes = (
        texts.withColumn(
            "size", explode(lit(sorted(counts_by_size)).cast("array<int>"))
        )
        .filter("size <= size(words)")
        .withColumn("at", expr("explode(sequence(0, size(words) - size))"))
        .withColumn("key", expr("xxhash64(slice(words, at + 1, size))"))
    )

    def search_chunk(chunk: int) -> DataFrame:
        index_chunk = index.filter(f"pmod(xxhash64(item, key), {num_chunks}) = {chunk}")
        return _extract_match_regions(probes.join(broadcast(index_chunk), "key"))

    return union_all(materialize(search_chunk(chunk)) for chunk in range(num_chunks))


def _extract_match_regions(matches: DataFrame) -> DataFrame:
    """Extract a ``region`` of words covering every passage of ``width`` words that includes position ``at``.

    Regions are aligned to multiples of the width, so neighbouring matches deduplicate to one region.
    """
    region_sql = "slice(words, greatest(int(at / width) - 1, 0) * width + 1, 3 * width) AS region"
    return matches.selectExpr(*IDENTITY_COLUMNS, "item", region_sql).distinct()


def _best_similarity() -> Column:
    """Return the largest fraction of the item's ``weights`` found in any ``width`` consecutive words of ``region``."""
    weights = col("weights")
    span = col("width") - col("shingle_words") + 1

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def max_passage_weight(slots: Column, values: Column) -> Column:
        def weight_from(start: Column) -> Column:
            matched_slots = array_distinct(
                array_remove(F.slice(slots, start + 1, span), 0)
            )
            return array_sum(
                transform(matched_slots, lambda slot: element_at(values, slot))
            )

        # Advancing a passage to its first shared shingle never lowers its weight, so only those starts are scored.
        return array_max(
            transform(
                slots,
                lambda slot, start: when(slot > 0, weight_from(start)).otherwise(0.0),
            )
        )

    def score_overlap(region_shingles: Column, shared: Column) -> Column:
        slots = transform(
            region_shingles, lambda shingle: array_position(shared, shingle).cast("int")
        ).alias("slots")
        values = transform(shared, lambda shingle: weights[shingle]).alias("values")
        return let(
            struct(slots, values),
            lambda bound: max_passage_weight(bound["slots"], bound["values"]),
        )

    def score(region_shingles: Column) -> Column:
        return let(
            array_intersect(region_shingles, map_keys(weights)),
            lambda shared: score_overlap(region_shingles, shared),
        )

    return F.round(
        let(shingles(col("region"), col("shingle_words")), score)
        / array_sum(map_values(weights)),
        12,
    )


def _with_word_hashes(texts: DataFrame) -> DataFrame:
    """Add a hash for each word. Short words are frequent enough to make unrelated windows look similar, so they are
    hashed together with the next word. An item's last word has no successor and is excluded from its windows.
    """
    hash_sql = f"xxhash64(word, if(octet_length(word) <= {_SHORT_WORD_BYTES}, get(words, at + 1), NULL))"
    return texts.withColumn(
        "hashes", expr(f"transform(words, (word, at) -> {hash_sql})")
    )


def _explode_block_keys(windows: DataFrame, num_blocks: int) -> DataFrame:
    """Emit one row per fingerprint block, with a join ``key`` encoding the window size, block index and block bits."""
    bit_ranges = pairwise(64 * block // num_blocks for block in range(num_blocks + 1))
    blocks_sql = ", ".join(
        f"struct({block}L, {low}, {high - low})"
        for block, (low, high) in enumerate(bit_ranges)
    )
    value_sql = "shiftrightunsigned(shiftleft(fingerprint, low), 64 - bits)"
    key = expr(
        f"shiftleft(size * {num_blocks} + block, {math.ceil(64 / num_blocks)}) | {value_sql}"
    )
    return windows.selectExpr(
        "*", f"inline(array({blocks_sql})) AS (block, low, bits)"
    ).withColumn("key", key)


def _weighted_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's shingle size and a map from its shingles to their inverse item frequency."""
    sized_items = items.withColumn("shingle_words", least("length", lit(shingle_words)))
    shingle = explode(array_distinct(shingles(col("words"), col("shingle_words"))))
    item_shingles = sized_items.select(
        "item", "item_id", "width", "shingle_words", shingle.alias("shingle")
    )
    weights = item_shingles.groupBy("shingle").agg(
        log1p(items.count() / count("*")).alias("weight")
    )
    weight_map = map_from_entries(sort_array(collect_list(struct("shingle", "weight"))))
    by_item = item_shingles.join(weights, "shingle").groupBy(
        "item", "item_id", "width", "shingle_words"
    )
    return by_item.agg(weight_map.alias("weights"))
