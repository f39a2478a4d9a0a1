"""The insults in these tests are made-up words."""

from __future__ import annotations

import random
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankloom.llm import queries
from rankloom.llm.toxicity import (
    drop_toxic,
    maximal_segments,
    score_toxicity,
    train_model,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import assert_rows, data_dir

INSULTS = ["grolk", "snarv", "dreck", "blurg"]


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice(INSULTS)}! {generate_text(5, seed * 10 + i)}" for i in range(3)
    )


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Train on clean and toxic texts, edge-case rows and labels, and 300 near-duplicates of one toxic text."""
    texts = [
        f"{generate_text(80, seed)} {make_toxic_text(seed) if seed % 4 == 0 else ''}"
        for seed in range(200)
    ]
    texts += [f"{texts[0]} {generate_text(1, seed)}" for seed in range(300)]
    label_rows = [
        (doc_id, int(doc_id % 4 == 0 or doc_id >= 200)) for doc_id in range(500)
    ]
    label_rows += [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 0),
        (9004, 0),
        (9005, 0),
        (4, 0),
        (77777, 1),
    ]
    return train_model(
        documents(spark, [*enumerate(texts), *EDGE_CASE_DOCS]),
        labels(spark, label_rows),
    )


def find_maximal_segments(scores: list[int], start: int, stop: int) -> list[tuple]:
    """Find the shortest maximum-sum segment by brute force, then recurse on both sides of it."""
    segments = [
        (sum(scores[a:b]), a - b, a, b)
        for a, b in combinations(range(start, stop + 1), 2)
    ]
    score, _, a, b = max(segments, default=(0, 0, 0, 0))
    return (
        [
            *find_maximal_segments(scores, start, a),
            (a, b, score),
            *find_maximal_segments(scores, b, stop),
        ]
        if score > 0
        else []
    )


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.integers(-5, 5), max_size=24))
def test_scan_finds_all_maximal_segments(scores):
    prefix_sums = [0, *accumulate(scores)]
    positive_steps = [
        (i, prefix_sums[i], prefix_sums[i + 1])
        for i, score in enumerate(scores)
        if score > 0
    ]
    assert maximal_segments(positive_steps) == find_maximal_segments(
        scores, 0, len(scores)
    )


def test_report_recall_and_precision_on_held_out_documents(spark):
    labels_by_id = dict(read_sample_rows("labels", "doc_id", "toxic", scale="sf0.1"))
    rows = queries.toxicity_scores(spark, data_dir("sf0.1")).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        (labels_by_id[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.8 * (true_positives + outcomes.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + outcomes.count((0, 1)))


def test_locates_each_toxic_passage_in_long_text(spark, model):
    toxic_passage = " ".join(INSULTS * 3).upper()
    text = f"{generate_text(20_000, 1)} {toxic_passage} {generate_text(30_000, 2)} {toxic_passage}"
    [row] = score_toxicity(documents(spark, [(1, text)]), model).collect()
    assert [passage[:2] for passage in row.passages] == [
        (20_000, 20_012),
        (50_012, 50_024),
    ]
    assert row.score > 0.9


def test_edge_cases_and_training_duplicates_cause_no_false_positives(spark, model):
    clean_docs = [
        *EDGE_CASE_DOCS,
        (1, generate_text(80, 0)),
        (2, generate_text(500, 1000)),
    ]
    filtered_df = drop_toxic(
        documents(
            spark,
            [
                *clean_docs,
                (3, make_toxic_text(1001)),
                (None, make_toxic_text(1002)),
                (9005, make_toxic_text(1003)),
            ],
        ),
        model,
    )
    assert_rows(filtered_df.select("doc_id", "text"), clean_docs)
    assert_columns_preserved(filtered_df)


def test_insult_variants_share_counts_without_flagging_similar_common_word(spark):
    def make_variants(seed: int) -> str:
        return " ".join(f"snarv{seed}{suffix}" for suffix in "aei")

    texts = [
        f"{generate_text(80, seed)} {make_variants(seed) if seed % 4 == 0 else ''}"
        for seed in range(200)
    ]
    texts = [
        f"{text} snarvel" if seed % 12 == 1 else text for seed, text in enumerate(texts)
    ]
    labels_df = labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)])
    held_out_df = documents(
        spark,
        [
            (1, f"{generate_text(80, 500)} {make_variants(500)}"),
            (2, f"{generate_text(80, 500)} {'snarvel ' * 3}"),
        ],
    )
    filtered_df = drop_toxic(
        held_out_df, train_model(documents(spark, enumerate(texts)), labels_df)
    )
    assert_rows(filtered_df.select("doc_id"), [(2,)])


@pytest.mark.parametrize(
    ("toxic_words", "clean_fillers"), [(30, ["the"]), (300, ["the", "der", "le"])]
)
def test_stopwords_do_not_bias_model_when_toxic_texts_are_short_or_monolingual(
    spark, toxic_words, clean_fillers
):
    def make_text(num_words: int, seed: int, stopword: str = "the") -> str:
        return generate_text(num_words, seed).replace(" ", f" {stopword} ")

    toxic_texts = [
        f"{make_text(toxic_words, seed)} {make_toxic_text(seed)}" for seed in range(50)
    ]
    clean_texts = [
        make_text(300, seed, clean_fillers[seed % len(clean_fillers)])
        for seed in range(50, 200)
    ]
    labels_df = labels(spark, [(doc_id, int(doc_id < 50)) for doc_id in range(200)])
    held_out_df = documents(
        spark,
        [
            (1, f"{make_text(30, 500)} {make_toxic_text(500)}"),
            (2, make_text(3000, 501)),
            (3, make_text(30, 502)),
        ],
    )
    filtered_df = drop_toxic(
        held_out_df,
        train_model(documents(spark, enumerate(toxic_texts + clean_texts)), labels_df),
    )
    assert_rows(filtered_df.select("doc_id"), [(2,), (3,)])


@pytest.mark.parametrize(
    ("docs", "marks"),
    [([], [(1, 1)]), (EDGE_CASE_DOCS, []), (EDGE_CASE_DOCS, [(9004, 1)])],
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, docs, marks):
    docs_df = documents(spark, docs)
    scored_df = score_toxicity(docs_df, train_model(docs_df, labels(spark, marks)))
    assert_rows(scored_df, [(doc_id, 0.0, []) for doc_id, _ in docs])
