from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from rankloom.llm import queries
from rankloom.llm.decontamination import (
    WINDOW_STRIDES,
    drop_contaminated,
    find_contamination,
    window_simhashes,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    assert_native_plan,
    documents,
    tokenize_alphanumeric,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import assert_rows, data_dir


def benchmark(spark, items):
    return table(spark, items, "item_id bigint, text string").withColumns(
        {"item": lit(0), "size": lit(0)}
    )


def test_benchmark_overlap_matches_substring_search(spark):
    def normalize_and_pad(text):
        return f" {' '.join(tokenize_alphanumeric(text))} "

    items = [
        normalize_and_pad(text)
        for (text,) in read_sample_rows("benchmark", "text", scale="sf0.01")
    ]
    texts = [
        (doc_id, normalize_and_pad(text))
        for doc_id, text in read_sample_rows(
            "documents", "doc_id", "text", scale="sf0.01"
        )
    ]
    expected = [(doc_id, sum(item in text for item in items)) for doc_id, text in texts]
    assert any(count for _, count in expected)
    assert_rows(
        queries.benchmark_overlap(spark, data_dir("sf0.01")).select(
            "doc_id", "n_items"
        ),
        expected,
    )


def test_window_simhash_matches_bitwise_majority(spark):
    hashes = [random.Random(seed).getrandbits(64) - 2**63 for seed in range(70)]
    sizes = table(spark, [(size, 3) for size in WINDOW_STRIDES], "size int, at int")
    windows = sizes.withColumn("hashes", lit(hashes))
    result = window_simhashes(windows)
    for row in result.collect():
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[3 : 3 + row.size])
            for bit in range(64)
        ]
        assert row.fingerprint % 2**64 == sum(
            1 << bit for bit, count in enumerate(bit_counts) if 2 * count > row.size
        )
    assert_native_plan(result)


def test_detects_items_across_lengths_and_offsets(spark, split):
    items = [
        (length, " ".join(f"w{length}x{i}" for i in range(length)))
        for length in [*range(2, 82), 400]
    ]
    docs = [
        (100 * length + offset, f"{generate_text(offset, offset)} {text.upper()}!")
        for length, text in items
        for offset in range(17)
    ]
    matches = find_contamination(
        documents(spark, docs), benchmark(spark, items), index_rows=50_000
    )
    expected = [(doc_id, doc_id // 100, 1.0) for doc_id, _ in docs]
    assert_rows(matches.select("doc_id", "item_id", "similarity"), expected)


def test_filters_matches_by_exact_similarity(spark):
    words = generate_text(54, 1).split()
    substituted = [*words[:50], "other", *words[51:]]
    inserted = [*words[:3], "extra", *words[3:]]
    reordered = [*words[:2][::-1], *words[2:20], *words[20:34][::-1], *words[34:]]
    docs = enumerate(
        f"{generate_text(40, 2)} {' '.join(variant)} {generate_text(9, 3)}"
        for variant in (substituted, inserted, reordered)
    )
    matches = find_contamination(
        documents(spark, docs), benchmark(spark, [(7, " ".join(words))])
    )
    assert_rows(matches.select("doc_id", "similarity"), [(0, 46 / 50), (1, 47 / 50)])


def brute_force_best_passages(docs, items, shingle_words, min_similarity):
    """Compare every passage of every document with every benchmark item."""

    def get_shingles(words):
        return list(zip(*(words[offset:] for offset in range(shingle_words))))

    shingle_counts = Counter(
        shingle for _, words in items for shingle in set(get_shingles(words))
    )
    for item_id, words in items:
        weights = {
            shingle: math.log1p(len(items) / shingle_counts[shingle])
            for shingle in get_shingles(words)
        }
        span = len(words) + 2 * (len(words) // 4) - shingle_words + 1
        for doc_id, text in docs:
            doc_shingles = get_shingles(tokenize_alphanumeric(text))
            best_score = max(
                sum(
                    map(
                        weights.get, weights.keys() & doc_shingles[start : start + span]
                    )
                )
                for start in range(len(doc_shingles))
            )
            if (
                similarity := round(best_score / sum(weights.values()), 12)
            ) >= min_similarity:
                yield doc_id, item_id, similarity


@pytest.mark.parametrize(("shingle_words", "min_similarity"), [(5, 0.8), (3, 0.5)])
def test_near_duplicate_detection_matches_brute_force(
    spark, shingle_words, min_similarity
):
    # The items and their deliberately corrupted copies are synthetic test data.
    texts = [generate_text(length, length).split() for length in (15, 24, 29, 40, 59)]
    items = list(enumerate([*texts, texts[3][:20] + texts[4][:20], texts[0] * 2]))
    variants = [
        [*words[:offset], *["edit"] * num_inserted, *words[offset + num_deleted :]]
        for _, words in items
        for offset in range(1, len(words), 4)
        for edit_length in (1, 3, len(words) // 2)
        for num_inserted, num_deleted in (
            (edit_length, edit_length),
            (edit_length, 0),
            (0, edit_length),
        )
    ]
    variants.append([*texts[4][:30], *["edit"] * 100, *texts[4][30:]])
    docs = [
        (
            i,
            f"{generate_text(i % 131, -i - 100)} {' '.join(variant)} {generate_text(i % 7, 0)}",
        )
        for i, variant in enumerate(variants)
    ]
    benchmark_df = benchmark(
        spark, [(item_id, " ".join(words)) for item_id, words in items]
    )
    matches = find_contamination(
        documents(spark, docs), benchmark_df, shingle_words, min_similarity
    )
    expected = list(
        brute_force_best_passages(docs, items, shingle_words, min_similarity)
    )
    assert matches.count() == len(expected) > 0
    assert_rows(matches.select("doc_id", "item_id", "similarity"), expected)


def test_single_word_items_require_exact_match(spark):
    # The canary token and the sentence are synthetic test data.
    items = [(1, "canary7f3a9c"), (2, "今日は良い天気です。")]
    docs = [
        (1, f"{generate_text(20, 6)} (CANARY7F3A9C) end"),
        (2, "canary7f3a9c"),
        (3, "はい。今日は良い天気です!"),
    ]
    matches = find_contamination(
        documents(spark, [*docs, (4, "canary7f3a9d canary7f3a9c0")]),
        benchmark(spark, items),
    )
    assert_rows(
        matches.select("doc_id", "item_id", "similarity"),
        [(1, 1, 1.0), (2, 1, 1.0), (3, 2, 1.0)],
    )


def test_drop_contaminated_handles_edge_cases(spark):
    item = generate_text(30, 4)
    items = [
        (1, item),
        (1, item),
        (None, "this ROW is delivered twice"),
        (2, None),
        (3, "?!"),
        (4, "words"),
    ]
    expected = [
        doc for doc in EDGE_CASE_DOCS if doc[0] != 9004 and doc[1] != "two words"
    ]
    docs = [
        *EDGE_CASE_DOCS,
        (None, item),
        (9005, f"{generate_text(100_000, 5)} {item}"),
    ]
    clean_df = drop_contaminated(documents(spark, docs), benchmark(spark, items))
    assert_rows(clean_df.select("doc_id", "text"), expected)
    assert_columns_preserved(clean_df)


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "some item")]), (EDGE_CASE_DOCS, [])]
)
def test_empty_tables(spark, docs, items):
    assert (
        find_contamination(documents(spark, docs), benchmark(spark, items)).collect()
        == []
    )
