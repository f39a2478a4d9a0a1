"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rankloom.llm.batches import lengths_to_offsets, text_bytes, text_slices
from rankloom.llm.text import or_empty
from rankloom.plans.blocks import result_schema

#: Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Each task also holds the vocabulary in memory, so it processes smaller text slices than other operators do.
_SLICE_BYTES = 2**20
_CACHE_BYTES = 8 * 2**20
_CHUNKS_PER_CALL = 2048

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# The pre-tokenization pattern that byte-level tokenizers apply before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matches the UTF-8 bytes of a space or newline followed by a short word of printable ASCII, Latin, Greek or Cyrillic.
# Excludes "<", which starts special tokens.
_ORDINARY_WORD = r"^[ \n]([!-;=-~]|[\xC3-\xD3][\x80-\xBF]){1,64}$"

_IDS = pa.list_(pa.uint32())


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int,
    ranks_path: str | None = None,
) -> DataFrame:
    """Return ``doc_id, piece, start, length, ids`` for each piece of each row, with ids packed as ``ID_TYPE`` bytes.

    ``eos_id`` is appended to every document, so an empty document has one token. Documents longer than
    ``max_tokens`` are split into pieces of that length, of which the first may be shorter. ``start`` is the piece's
    token offset. ``ranks_path`` optionally points to the same vocabulary in ``.tiktoken`` format, which produces the
    same ids several times faster. The files are read once and broadcast to the executors.
    """
    contents = [
        Path(path).read_text(encoding="utf-8")
        for path in (tokenizer_path, ranks_path)
        if path
    ]
    broadcast_files = docs.sparkSession.sparkContext.broadcast(contents)
    schema = result_schema(
        docs, ["doc_id"], "piece int, start bigint, length bigint, ids binary"
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or CachingEncoder(*broadcast_files.value)
            for rows in (
                batch[row_slice]
                for row_slice in text_slices(batch["text"], _SLICE_BYTES)
            ):
                ids, offsets = encoder.encode(rows["text"])
                row_idx, piece_idx, start, length = _layout(
                    np.diff(offsets) + 1, max_tokens
                )
                data = np.insert(ids, offsets[1:], eos_id).astype(ID_TYPE)
                pieces = _split_buffer(
                    data, lengths_to_offsets(length) * ID_TYPE.itemsize
                ).cast(pa.binary())
                yield pa.record_batch(
                    [rows["doc_id"].take(row_idx), piece_idx, start, length, pieces],
                    names=schema.names,
                )

    return docs.select("doc_id", or_empty().alias("text")).mapInArrow(
        tokenize_batches, schema
    )


class CachingEncoder:
    """Tokenizer wrapper that produces identical ids but caches them to avoid re-encoding repeated words.

    A byte-level tokenizer never merges a visible character with the whitespace after it, so texts can be split there.
    Other tokenizers receive whole texts. If the vocabulary's ``ranks`` are given, tiktoken encodes ordinary words.
    """

    def __init__(self, tokenizer_json: str, ranks: str | None = None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(self._tokenizer)
        self._merger = _RankMerger(ranks) if ranks and self._by_word else None
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, dtype=bool)
        is_boundary[offsets] = True
        if self._by_word:
            is_boundary[_word_ends(data)] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = _split_buffer(data, boundaries).dictionary_encode()
        ids = self._look_up(chunks.dictionary).take(chunks.indices)
        return (
            ids.values.to_numpy(),
            lengths_to_offsets(ids.value_lengths().to_numpy())[
                np.searchsorted(boundaries, offsets)
            ],
        )

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        if self._chunks.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        # A hash table is several times the size of its keys, so build it over the input chunks rather than the cache.
        hits = pc.index_in(self._chunks, value_set=chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        if self._merger:
            is_ordinary = pc.match_substring_regex(
                chunks.take(misses), _ORDINARY_WORD
            ).to_numpy(False)
            ordinary_misses = misses[is_ordinary]
            misses = misses[~is_ordinary]
            cache_indices[ordinary_misses] = self._learn(
                chunks.take(ordinary_misses), self._merger.encode
            )
        cache_indices[misses] = self._learn(chunks.take(misses), self._encode_each)
        return self._ids.take(cache_indices)

    def _learn(
        self, chunks: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> np.ndarray:
        """Encode and cache the chunks, and return their cache indices."""
        start = len(self._chunks)
        self._chunks = pa.concat_arrays([self._chunks, chunks])
        self._ids = pa.concat_arrays([self._ids, encode(chunks)])
        return np.arange(start, len(self._chunks))

    def _encode_each(self, chunks: pa.Array) -> pa.ListArray:
        batches = batched(
            (chunk.decode(errors="replace") for chunk in chunks.to_numpy(False)),
            _CHUNKS_PER_CALL,
        )
        encoded_batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batches
        )
        return pa.array(
            [encoding.ids for encodings in encoded_batches for encoding in encodings],
            _IDS,
        )

    def _forget(self) -> None:
        self._chunks, self._ids = pa.array([], pa.large_binary()), pa.array([], _IDS)


class _RankMerger:
    """Encodes many ordinary words in one tiktoken call, then splits the ids by word using token byte lengths."""

    def __init__(self, ranks: str):
        vocab = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, ranks.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=vocab, special_tokens={}
        )
        self._sizes = np.zeros(max(vocab.values()) + 1, dtype=np.int64)
        self._sizes[list(vocab.values())] = list(map(len, vocab))

    def encode(self, words: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(words)
        ids = np.array(
            self._encoding.encode_ordinary(data.tobytes().decode()), dtype=np.uint32
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._sizes[ids]), offsets), ids
        )


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer
        or not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
    ):
        return False
    return pre_tokenizer.use_regex and all(
        re.fullmatch(r"<\S*", token.content) and not token.rstrip
        for token in added_tokens
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces and newlines that are guaranteed to follow a non-whitespace character."""
    separators = np.flatnonzero((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) + 1
    prev_byte = data[separators - 1]
    return separators[
        (prev_byte > ord(" "))
        & ((prev_byte < 0x80) | ~np.isin(data[separators - 2], _WIDE_SPACE_BYTES))
    ]


def _split_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a buffer at the given byte offsets into a zero-copy binary array."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _layout(token_counts: np.ndarray, max_tokens: int) -> tuple[np.ndarray, ...]:
    """Compute each piece's row index, piece index, start and length from per-document token counts."""
    piece_counts = -(-token_counts // max_tokens)
    row_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_idx = np.arange(len(row_idx)) - lengths_to_offsets(piece_counts)[row_idx]
    stop = token_counts[row_idx] - (piece_counts[row_idx] - 1 - piece_idx) * max_tokens
    start = np.maximum(stop - max_tokens, 0)
    return row_idx, piece_idx.astype(np.int32), start, stop - start
