from __future__ import annotations

import math
import random
import zlib
from collections import defaultdict
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from tokenizers import Tokenizer

from rankloom.llm import queries
from rankloom.llm.packing import EvolutionConfig, assemble_sequences, pack
from rankloom.llm.tokens import CachingEncoder, tokenize_into_pieces, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    read_sample_rows,
    table,
)
from tests.support import assert_rows, data_dir

FRAGMENTS = [*"  \n\n\tas'1.é×ж\u0301日😀\x85\xa0\u2003\u3000\x1c", "<|endoftext|>"]


@cache
def encoders(name: str = queries.TOKENIZER) -> tuple[Tokenizer, CachingEncoder]:
    tokenizer_json, ranks = (
        Path(tokenizer_file(file)).read_text(encoding="utf-8")
        for file in (name, queries.TOKEN_RANKS)
    )
    return Tokenizer.from_str(tokenizer_json), CachingEncoder(tokenizer_json, ranks)


def expected_pieces(docs: Sequence[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*encoders()[0].encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        end_offsets = range(len(token_ids), 0, -capacity)[::-1]
        for piece_index, (start, stop) in enumerate(
            zip([0, *end_offsets], end_offsets)
        ):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    stop - start,
                    token_ids[start:stop].tobytes(),
                )
            )
    return pieces


def count_sequences(rows: Sequence[Row], capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within ``capacity``."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if best_fit < capacity:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(best_fit - length)
    return len(remaining_capacities)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join)))
def test_caching_encoder_matches_tokenizer(name, texts):
    tokenizer, encoder = encoders(name)
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == expected


def test_report_packs_all_pieces_no_worse_than_best_fit_decreasing(spark):
    rows = queries.packed_sequences(spark, data_dir("sf0.001")).collect()
    expected = expected_pieces(read_sample_rows("documents", "doc_id", "text"), 1024)
    assert_rows(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert count_sequences(rows, 1024) <= best_fit_decreasing(
        [row.length for row in rows], 1024
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    docs = [
        *EDGE_CASE_DOCS,
        (1, generate_text(5000, 1)),
        (2, "a" + " a" * 14),
        (3, "a" + " a" * 15),
    ]
    packed_df = pack(
        tokenize_into_pieces(
            documents(spark, docs), tokenizer_file(queries.TOKENIZER), 2, 16
        ),
        16,
    )
    rows = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_sequences(rows, 16) == len(sequences)
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in rows
    ]
    assert_rows(unpacked, expected_pieces(docs, 16))


def test_evolutionary_packing_outperforms_best_fit_on_triplets(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(60)]
    lengths = [
        length
        for first, second in pairs
        for length in (first, second, 1000 - first - second)
    ]
    packed_df = pack(
        table(spark, [(length,) for length in lengths], "length int"),
        1000,
        EvolutionConfig(children=40),
    )
    assert (
        60
        <= count_sequences(packed_df.collect(), 1000)
        <= 63
        < best_fit_decreasing(lengths, 1000)
    )


def test_duplicate_rows_are_distributed_across_pools(spark):
    pieces_df = table(
        spark,
        [(25, "serial", "old")] * 1000,
        "length int, serial string, offset string",
    )
    rows = pack(pieces_df, 100, EvolutionConfig(pool_pieces=100)).collect()
    assert [row.serial for row in rows] == ["serial"] * 1000
    assert count_sequences(rows, 100) <= math.ceil(1000 / 4) + 10


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert pack(queries.training_pieces(documents(spark, [])), 1024).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack(table(spark, [(0,), (None,), (11,), (10,)], "length int"), 10)
