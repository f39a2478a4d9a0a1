from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from rankloom.llm import queries
from rankloom.llm.tokens import tokenizer_file
from rankloom.plans.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_columns_preserved,
    documents,
    read_sample_rows,
)
from tests.llm.test_simhash import expected_components
from tests.support import assert_rows, data_dir


def run_pipeline_stages(spark, df, input_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = df = materialize(stage(spark, df, input_dir))
    return results


def test_each_stage_produces_expected_output(spark):
    input_dir = data_dir("sf0.01")
    docs_df = queries.read_corpus_table(spark, input_dir)
    *filtered_dfs, pieces_df = run_pipeline_stages(spark, docs_df, input_dir).values()
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    raw, non_toxic, deduplicated, decontaminated, redacted = (
        dict(df.select("doc_id", "text").collect()) for df in (docs_df, *filtered_dfs)
    )

    labels_by_id = dict(read_sample_rows("labels", "doc_id", "toxic", scale="sf0.01"))
    dropped_labels = [
        labels_by_id[doc_id] for doc_id in labels_by_id.keys() - non_toxic.keys()
    ]
    assert sum(dropped_labels) > 0.5 * sum(labels_by_id.values()) and sum(
        dropped_labels
    ) > 0.9 * len(dropped_labels)
    assert (
        deduplicated.keys()
        == {component for *_, component in expected_components(list(non_toxic.items()))}
        < non_toxic.keys()
    )
    benchmark_items = [
        text for (text,) in read_sample_rows("benchmark", "text", scale="sf0.01")
    ]
    assert 0.95 * len(deduplicated) < len(decontaminated) < len(deduplicated)
    assert not any(
        item in text for text in decontaminated.values() for item in benchmark_items
    )
    pii_pattern = re.compile(r"@|\b\d{16}\b|\d+(\.\d+){3}|\+1 \(")
    assert all(
        (redacted[doc_id] != raw[doc_id]) == bool(pii_pattern.search(raw[doc_id]))
        for doc_id in decontaminated
    )
    assert not any(map(pii_pattern.search, redacted.values()))
    assert filtered_dfs[-1].filter("n_chars != length(text)").isEmpty()

    token_buffers = dict.fromkeys(redacted, b"")
    for row in pieces_df.orderBy("piece").collect():
        token_buffers[row.doc_id] += row.ids
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    decoded = {
        doc_id: tokenizer.decode(np.frombuffer(buffer, "<u4")[:-1].tolist())
        for doc_id, buffer in token_buffers.items()
    }
    assert decoded == redacted


def test_all_stages_handle_edge_case_documents(spark):
    results = run_pipeline_stages(
        spark, documents(spark, EDGE_CASE_DOCS), data_dir("sf0.001")
    )
    assert_columns_preserved(results["pii"])
    assert_rows(
        results["packing"].select("doc_id"),
        zip([9001, None, 9004, 9005, 9005, 2**63 - 1, -(2**63)]),
    )


def test_run_on_empty_tables(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_corpus_table(spark, data_dir("sf0.001"), name).limit(
            0
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
