from __future__ import annotations

import math
import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from rankloom.llm.weighted_sampling import fingerprints, estimate_jaccard
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_native_plan,
    documents,
    tokenize_alphanumeric,
    generate_text,
)


def generalised_jaccard(left_text: str, right_text: str) -> float:
    term_counts = (
        Counter(tokenize_alphanumeric(text)) for text in (left_text, right_text)
    )
    left_weights, right_weights = (
        Counter({word: 1 + math.log(n) for word, n in counts.items()})
        for counts in term_counts
    )
    return (left_weights & right_weights).total() / (
        left_weights | right_weights
    ).total()


def reweighted(seed: int) -> tuple[str, str]:
    """Return two texts that differ only in term frequencies, so only a weighted fingerprint can distinguish them."""
    rng = random.Random(seed)
    left_text, right_text = (
        "".join(f"w{seed}x{i} " * rng.choice([1, 2, 40]) for i in range(12))
        for _ in range(2)
    )
    return left_text, right_text


def overlapping(seed: int) -> tuple[str, str]:
    words = [f"{word}{seed}" for word in generate_text(300, seed).split()]
    return " ".join(words[:200]), " ".join(words[100:])


@pytest.mark.parametrize("make_pair", [reweighted, overlapping])
def test_collision_rate_estimates_generalised_jaccard_similarity(spark, make_pair):
    pairs = [make_pair(seed) for seed in range(400)]
    fingerprints_df = fingerprints(
        documents(
            spark,
            [(pair_id, text) for pair_id, pair in enumerate(pairs) for text in pair],
        )
    )
    collision_rates = dict(
        fingerprints_df.groupBy("doc_id")
        .agg(estimate_jaccard(F.min("fingerprint"), F.max("fingerprint")))
        .collect()
    )
    errors = [
        collision_rates[pair_id] - generalised_jaccard(*pair)
        for pair_id, pair in enumerate(pairs)
    ]
    assert abs(mean(errors)) < 3 * 0.5 / math.sqrt(64 * len(pairs))
    assert mean(error**2 for error in errors) < 1.2 * 0.25 / 64


def test_fingerprint_depends_only_on_tokens(spark):
    long_text = generate_text(100_000, 1)
    docs = [*EDGE_CASE_DOCS, (1, long_text), (2, long_text), (3, "Two, WORDS!")]
    fingerprints_df = fingerprints(
        documents(spark, docs).selectExpr("*", "left(text, 50) AS start"),
        keep=["doc_id", "start"],
    )
    rows = fingerprints_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (doc_id, text and text[:50]) for doc_id, text in docs
    )
    assert {len(row.fingerprint) for row in rows} == {256}
    token_sequences, fingerprint_values = zip(
        *{(tuple(tokenize_alphanumeric(row.start)), row.fingerprint) for row in rows}
    )
    assert (
        len(set(token_sequences))
        == len(set(fingerprint_values))
        == len(token_sequences)
    )
    assert_native_plan(fingerprints_df)


def test_preserves_heavily_duplicated_rows(spark):
    rows = fingerprints(
        documents(spark, [(7, generate_text(30, 1))] * 300), samples=4
    ).collect()
    assert list(Counter(rows).values()) == [300]


def test_empty_input(spark):
    assert fingerprints(documents(spark, []), samples=2).collect() == []
