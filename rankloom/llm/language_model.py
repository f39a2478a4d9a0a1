"""Document scoring with prediction by partial matching (PPM, Cleary and Witten 1984) and a word unigram baseline.

The model is a trie of byte contexts, most recent byte first, with next-byte counts. A byte is coded in the longest
context in which it was observed. Each longer context emits an escape, weighted by its number of distinct candidate
bytes (method C, Moffat 1990), and excludes those bytes from the shorter contexts.

The trie is stored as one row per (context, next byte), packed into an integer with the oldest byte least significant.
Probabilities are computed from the root down, using a join to the parent and a window over the node, neither of
which has more than 256 rows per key. A document's score is the sum of the log probabilities of its n-grams.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    log10,
    octet_length,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
)

from rankloom.llm.batches import split_words, text_bytes
from rankloom.llm.key_tables import KeyTable, count_keys, sum_values
from rankloom.llm.text import or_empty
from rankloom.plans.workspace import materialize

#: Sentinel byte that never occurs in UTF-8. Used to left-pad contexts and as the end-of-text symbol.
BOUNDARY = 0xFF

_ALPHABET = 256


def score_documents(
    docs: DataFrame, train: Column | None = None, order: int = 4
) -> DataFrame:
    """Train on the rows where ``train`` is true (all by default) and score every row, after ASCII lowercasing.

    ``score`` is the log10 probability of the text's bytes and end-of-text symbol given contexts of up to ``order``
    bytes, and ``bits_per_byte`` is the equivalent code length. ``base_score`` is the log10 probability of its
    ``n_tokens`` tokens (words plus end-of-text) under a unigram model with add-half smoothing, trained on
    ``train_tokens`` tokens. ``n_known`` counts the in-vocabulary tokens. The first columns are ``doc_id`` and
    ``trained_on``. Training rows are not deduplicated. With no training rows, all bytes are equally likely.
    """
    if not 0 <= order <= 6:
        raise ValueError(f"the order must be from 0 to 6, not {order}")
    is_train = lit(True) if train is None else coalesce(train, lit(False))
    size = octet_length(or_empty())
    texts = docs.select(
        "doc_id", or_empty().alias("text"), is_train.alias("train"), size.alias("size")
    )

    word_counts = count_keys(texts, _extract_words, "string")
    [[known_words, word_tokens]] = word_counts.selectExpr(
        "count_if(count > 0)", "nvl(sum(count), 0)"
    ).collect()
    n_train_docs = texts.filter("train").count()
    train_tokens = word_tokens + n_train_docs
    vocab_size = known_words + (n_train_docs > 0)
    normaliser = train_tokens + 0.5 * (vocab_size + 1)
    word_values = [
        "1 AS n_words",
        "int(count > 0) AS n_known",
        f"log10((count + 0.5D) / {normaliser}D) AS word_score",
    ]
    unigrams = KeyTable(
        _extract_words, word_counts.selectExpr("key", "frequency", *word_values)
    )

    doc_totals = sum_values(
        texts, ["doc_id", "train", "size"], [unigrams, _score_ngrams(texts, order)]
    )
    return doc_totals.select(
        "doc_id",
        col("train").alias("trained_on"),
        (col("n_words") + 1).cast("long").alias("n_tokens"),
        (col("n_known") + int(n_train_docs > 0)).cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (col("word_score") + math.log10((n_train_docs + 0.5) / normaliser)).alias(
            "base_score"
        ),
        "score",
        (-col("score") * math.log2(10) / (col("size") + 1)).alias("bits_per_byte"),
    )


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts))


def _extract_byte_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte and end-of-text symbol into an integer together with the preceding ``order`` bytes."""
    data, offsets = text_bytes(pc.ascii_lower(texts))
    symbols = np.pad(np.insert(data, offsets[1:], BOUNDARY), (order, 8))
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.ndarray(offsets[-1], "<i8", symbols, strides=1) & (
        _ALPHABET ** (order + 1) - 1
    )
    for position in range(order):
        pad_indices = offsets[:-1][np.diff(offsets) > position] + position
        ngrams[pad_indices] |= _ALPHABET ** (order - position) - 1
    return pa.array(ngrams), offsets


def _score_ngrams(texts: DataFrame, order: int) -> KeyTable:
    """Compute the log10 probability of every n-gram in the texts, including those unseen in training."""
    extract_ngrams = partial(_extract_byte_ngrams, order=order)
    paths = count_keys(texts, extract_ngrams, "bigint").withColumn(
        "depth", explode(sequence(lit(0), lit(order)))
    )
    suffix_key = expr(f"shiftright(key, 8 * ({order} - depth)) AS key")
    agg_exprs = [F.sum(name).alias(name) for name in ("frequency", "count")]
    trie = materialize(paths.groupBy("depth", suffix_key).agg(*agg_exprs))
    level = None
    for depth in range(order + 1):
        level = _with_escape_probabilities(
            trie.filter(col("depth") == depth), depth, level
        )
    probability = _probability(*map(col, ("count", "total", "distinct", "if_escaped")))
    return KeyTable(
        extract_ngrams,
        materialize(
            level.select("key", "frequency", log10(probability).alias("score"))
        ),
    )


def _with_escape_probabilities(
    level: DataFrame, depth: int, parents: DataFrame | None
) -> DataFrame:
    """Add each node's ``total`` and ``distinct`` byte counts, and ``if_escaped``, the byte's backoff probability.

    A child's observed bytes are a subset of its parent's, so an escape only needs to exclude the child's bytes.
    """
    node_window = Window.partitionBy(col("key") % _ALPHABET**depth)
    is_seen = col("count") > 0
    stats = {
        "total": F.sum("count").over(node_window),
        "distinct": F.sum(is_seen.cast("int")).over(node_window),
    }
    if parents is None:
        return level.withColumns(stats).withColumn(
            "if_escaped", try_divide(lit(1), _ALPHABET - col("distinct"))
        )
    parent = col("parent")
    parent_stats = parents.select(
        "key", struct("count", "total", "distinct", "if_escaped")
    ).toDF("suffix", "parent")
    joined = level.withColumn("suffix", shiftright("key", 8)).join(
        parent_stats, "suffix"
    )
    enriched = joined.withColumns(
        stats
        | {"excluded": F.sum(is_seen.cast("int") * parent["count"]).over(node_window)}
    )
    total = parent["total"] - col("excluded")
    n_distinct = parent["distinct"] - col("distinct")
    return enriched.withColumn(
        "if_escaped",
        _probability(parent["count"], total, n_distinct, parent["if_escaped"]),
    )


def _probability(
    count: Column, total: Column, n_distinct: Column, backoff_prob: Column
) -> Column:
    """Return a byte's PPM-C probability in a node. A node with no candidate bytes backs off at no cost."""
    weight = when(count > 0, count).otherwise(n_distinct * backoff_prob)
    return when(n_distinct > 0, try_divide(weight, total + n_distinct)).otherwise(
        backoff_prob
    )
