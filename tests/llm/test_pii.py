"""All addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from rankloom.llm import queries
from rankloom.llm.fitting import BoostedTrees
from rankloom.llm.pii import find_pii, pii_spans, redact_pii, train_model
from rankloom.llm.pii_examples import generate_synthetic_examples
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    assert_native_plan,
    documents,
    get_executed_plan,
    read_sample_rows,
)
from tests.support import assert_rows, data_dir


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark):
    return train_model(generate_synthetic_examples(spark))


def test_report_matches_reference_patterns_without_shuffle(spark):
    report_df = queries.pii_findings(spark, data_dir("sf0.01"))
    rows_by_id = {row.doc_id: row for row in report_df.collect()}
    for doc_id, text in read_sample_rows("documents", "doc_id", "text", scale="sf0.01"):
        spans = find_reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == pii_type for span in spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        assert rows_by_id[doc_id][1:6] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        mistyped_cards = {
            f"card:{match.start()}:{match.end()}"
            for match in re.finditer(r"\b\d{16}\b", text)
        }
        assert set(rows_by_id[doc_id].spans.split(",")) - {""} == {
            *serialized_spans,
            *mistyped_cards,
        }
    assert_native_plan(report_df)
    assert "Exchange" not in get_executed_plan(report_df)


def test_detects_standard_formats_in_fuzzed_text(spark, model):
    rng = random.Random(2)
    fragments = [*"@@...--  ++()😀é\n019a", "255", "256", "000001"]
    fragments += ["1.2.3.4", "a@b.c", "4111 1111 1111 1111", "+1 555 010"]
    docs = [
        *EDGE_CASE_DOCS,
        *((doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(1500)),
    ]
    rows = find_pii(documents(spark, docs), model).collect()
    actual = [
        (row.doc_id, [span[:3] for span in row.spans if span.certain]) for row in rows
    ]
    assert_rows(actual, [(doc_id, find_reference_spans(text)) for doc_id, text in docs])


def test_redaction_uses_context_and_merges_overlapping_spans(spark, model):
    redactions = {
        "Write to jane [at] example [dot] org today": "Write to <EMAIL> today",
        "Phone: 2125550123.": "Phone: <PHONE>.",
        "Ring (212) 555-0123 or +44 20 7946 0000!": "Ring <PHONE> or <PHONE>!",
        "from 2001:db8::8a2e:370:7334 at noon": "from <IP> at noon",
        "my card 4111 1111 1111 1112 was lost": "my card <CARD> was lost",
        "4111111111111111 192.0.2.7 4012888888881881 09/28": "<CARD> <IP> <CARD> 09/28",
        "😀 10.0.0.1@example.com\ufeff and 10.0.0.2": "😀 <EMAIL>\ufeff and <IP>",
    }
    non_pii_texts = ["Order 2125550123 has shipped", "tracking no. 4111111111111112"]
    non_pii_texts += [
        "at 12:30:45 on 2024-01-15",
        "3000000 km",
        "commit 4111111111111112ab39f0",
    ]
    expected = redactions | {
        text: text for text in [*non_pii_texts, *(text for _, text in EDGE_CASE_DOCS)]
    }
    redacted_df = redact_pii(documents(spark, enumerate(expected)), model)
    assert_rows(redacted_df.select("doc_id", "text"), enumerate(expected.values()))
    assert_columns_preserved(redacted_df)


def test_redaction_handles_long_character_runs_and_many_spans(spark, model):
    texts = [
        "1 " * 200_000,
        "9" * 400_000,
        "a" * 400_000 + "@",
        "+1" + "(" * 400_000,
        "x@" + "a." * 200_000 + "b",
    ]
    redacted_df = redact_pii(
        documents(spark, enumerate([*texts, "é a@b.cd " * 10_000])), model
    )
    assert_rows(
        redacted_df.select("doc_id", "text"),
        enumerate([*texts[:4], "<EMAIL>", "é <EMAIL> " * 10_000]),
    )


def test_recall_and_precision_on_held_out_examples(spark, model):
    rows = (
        generate_synthetic_examples(spark, 1500, seed=1)
        .select("spans", pii_spans(col("text"), model).alias("own"))
        .collect()
    )
    labeled, predicted = (
        {(i, *span[:3]) for i, row in enumerate(rows) for span in row[col_index]}
        for col_index in (0, 1)
    )
    assert len(labeled & predicted) >= 0.97 * len(labeled)
    assert len(labeled & predicted) >= 0.95 * len(predicted)


def test_boosted_trees_learn_feature_interaction_and_match_sql_margins(spark):
    features = np.random.default_rng(0).integers(0, 6, (300, 3))
    labels = (features[:, 0] > 2) != (features[:, 1] > 1)
    trees = BoostedTrees.fit(features, labels, trees=10, depth=2, rate=0.5)
    assert np.array_equal(trees.margins(features) > 0, labels)
    features_df = spark.createDataFrame(
        [(row,) for row in features.tolist()], "own array<int>"
    )
    assert_rows(
        features_df.select(trees.margin(col("own"))),
        zip(trees.margins(features).tolist()),
    )


def test_empty_input(spark, model):
    assert find_pii(documents(spark, []), model).collect() == []
