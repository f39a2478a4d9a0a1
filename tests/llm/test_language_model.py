from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from functools import cache

import pytest
from pyspark.sql.functions import col, lit

from rankloom.llm import queries
from rankloom.llm.language_model import score_documents
from rankloom.plans.joins import BROADCAST_BYTES_SETTING
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    lower_ascii,
    generate_text,
    read_sample_rows,
    tokenize_whitespace,
)
from tests.support import assert_rows, data_dir, settings

COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def steps(text: str | None, order: int) -> list[tuple[bytes, int]]:
    padded = b"\xff" * order + lower_ascii(text).encode() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def build_reference_ppm(
    texts: Sequence[str | None], order: int
) -> Callable[[bytes, int], float]:
    trie = defaultdict(Counter)
    for (context, byte), count in Counter(
        ngram for text in texts for ngram in steps(text, order)
    ).items():
        for backoff in range(order + 1):
            trie[context[backoff:]][byte] += count

    @cache
    def probability(context: bytes, byte: int) -> float:
        escape_prob, excluded = 1.0, set()
        for backoff in range(order + 1):
            symbol_counts = {
                symbol: count
                for symbol, count in trie[context[backoff:]].items()
                if symbol not in excluded
            }
            total = sum(symbol_counts.values()) + len(symbol_counts)
            if byte in symbol_counts:
                return escape_prob * symbol_counts[byte] / total
            escape_prob *= len(symbol_counts) / total if symbol_counts else 1
            excluded |= symbol_counts.keys()
        return escape_prob / (256 - len(excluded))

    return probability


def expected_scores(
    docs: Sequence[tuple], is_training_doc: Callable[[int], bool], order: int
) -> list[tuple]:
    training_texts = [
        text for doc_id, text in docs if doc_id is not None and is_training_doc(doc_id)
    ]
    probability = build_reference_ppm(training_texts, order)
    unigram_counts = Counter(
        token for text in training_texts for token in [*tokenize_whitespace(text), None]
    )
    smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
    rows = []
    for doc_id, text in docs:
        token_counts = [
            unigram_counts[token] for token in [*tokenize_whitespace(text), None]
        ]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        score = sum(math.log10(probability(*ngram)) for ngram in steps(text, order))
        rows.append(
            (
                doc_id,
                len(token_counts),
                sum(count > 0 for count in token_counts),
                unigram_counts.total(),
                base_score,
                score,
            )
        )
    return rows


def test_reference_ppm_probabilities_sum_to_one():
    probability = build_reference_ppm(["abracadabra"], 2)
    assert probability(b"ab", ord("r")) == pytest.approx(2 / 3)
    for context in (b"ab", b"ra", b"xa", b"xy"):
        assert sum(probability(context, byte) for byte in range(256)) == pytest.approx(
            1
        )


def test_language_model_scores_match_reference(spark):
    def is_training_doc(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 != 1

    rows = (
        queries.language_model_scores(spark, data_dir("sf0.001"))
        .select(*COLUMNS, "held_out")
        .collect()
    )
    assert_rows(
        [row[:-1] for row in rows],
        expected_scores(
            read_sample_rows("documents", "doc_id", "text"), is_training_doc, 4
        ),
    )
    assert all(row.held_out != is_training_doc(row.doc_id) for row in rows)


@pytest.mark.parametrize(("order", "broadcast_bytes"), [(2, 0), (4, 4000), (6, 10**6)])
def test_scores_edge_case_documents_with_low_broadcast_threshold(
    spark, order, broadcast_bytes
):
    docs = [
        *EDGE_CASE_DOCS,
        (1, generate_text(50_000, 1)),
        (2, generate_text(500, 2)),
        (4, "A"),
        (6, "\x00\x1c\x0b\x85"),
    ]
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        scored = score_documents(documents(spark, docs), col("doc_id") % 2 != 0, order)
        assert_rows(
            scored.select(*COLUMNS),
            expected_scores(docs, lambda doc_id: doc_id % 2, order),
        )


@pytest.mark.parametrize("docs", [[], [(1, "ab")]])
def test_empty_training_set(spark, docs):
    scored = score_documents(documents(spark, docs), lit(False))
    assert_rows(
        scored.select("n_known", "base_score", "bits_per_byte"),
        [(0, 0.0, 8.0)] * len(docs),
    )
