"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

High-recall generators produce overlapping candidate spans. Those in a standard format that pass validation are
always accepted. Boosted trees score the rest on format and context, and a calibrated threshold is applied per
kind. The trees are compiled to SQL, so detection and redaction run in a single projection, without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    decode,
    encode,
    exists,
    get,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from rankloom.llm.fitting import BoostedTrees, Calibration, sigmoid
from rankloom.llm.pii_candidates import KINDS, find_candidates
from rankloom.llm.pii_examples import generate_synthetic_examples
from rankloom.llm.text import let, or_empty, prefix_scan


class PiiModel(NamedTuple):
    """Boosted trees, their margin-to-probability calibration, and the decision threshold for each PII kind."""

    trees: BoostedTrees
    calibration: Calibration
    thresholds: list[float]


def train_model(
    examples: DataFrame, precision: float = 0.98, max_candidates: int = 100_000
) -> PiiModel:
    """Train on texts whose PII is labelled in ``spans``, an array of ``kind, start, end``.

    Up to ``max_candidates`` candidates are sampled by hash and collected to the driver. About 75% train the trees.
    The rest are held out to calibrate them and select each kind's threshold: the lowest >= 0.5 meeting ``precision``.
    """
    candidates = examples.select(
        xxhash64("text").alias("lot"), "spans", inline(find_candidates(or_empty()))
    )
    kind = lit(list(KINDS))[col("kind")]
    is_pii = exists(
        "spans",
        lambda s: (s.kind == kind) & (s.start == col("start")) & (s.end == col("end")),
    )
    labelled = candidates.select(
        "lot", "start", "kind", "features", coalesce(is_pii, lit(False)).alias("label")
    )
    sample = labelled.orderBy(*labelled.columns).limit(max_candidates).collect()
    if not sample:
        raise ValueError("the examples hold nothing that looks like personal data")
    text_hashes, _, kinds, features, labels = map(np.array, zip(*sample))
    is_holdout = text_hashes % 4 == 0
    trees = BoostedTrees.fit(
        features[~is_holdout], labels[~is_holdout], trees=40, depth=4, rate=0.4
    )
    margins, kinds, labels = (
        trees.margins(features[is_holdout]),
        kinds[is_holdout],
        labels[is_holdout],
    )
    calibration = Calibration.fit(margins, labels)
    probs = sigmoid(calibration.slope * margins + calibration.intercept)
    thresholds = [
        _select_threshold(probs[kinds == i], labels[kinds == i], precision)
        for i in range(len(KINDS))
    ]
    return PiiModel(trees, calibration, thresholds)


def find_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Return ``doc_id, spans`` per row (see :func:`pii_spans`). The default model is trained on synthetic examples."""
    model = model or train_model(generate_synthetic_examples(docs.sparkSession))
    return docs.select("doc_id", pii_spans(or_empty(), model).alias("spans"))


def redact_pii(docs: DataFrame, model: PiiModel | None = None) -> DataFrame:
    """Redact the spans that :func:`find_pii` detects, using :func:`redact_spans`. Null texts stay null."""
    model = model or train_model(generate_synthetic_examples(docs.sparkSession))
    return docs.withColumn(
        "text", redact_spans(col("text"), pii_spans(or_empty(), model))
    )


def pii_spans(text: Column, model: PiiModel) -> Column:
    """Return the distinct accepted spans as ``kind, start, end, certain``, ordered by start, kind and end.

    Offsets are zero-based code points and ``end`` is exclusive. ``certain`` marks validated standard formats. A span
    accepted only by the model is dropped if another span contains it.
    """

    def is_accepted(span: Column) -> Column:
        prob = model.calibration.probability(model.trees.margin(span.features))
        return span.certain | (prob >= lit(model.thresholds)[span.kind])

    def to_sort_key(span: Column) -> Column:
        return _struct(
            start=span.start, back=-span.end, doubtful=~span.certain, kind=span.kind
        )

    def drop_nested(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: ~span.doubtful | (-span.back > _before(max_ends, i)),
            )

        return let(
            prefix_scan(transform(spans, lambda span: -span.back), greatest),
            filter_spans,
        )

    accepted = let(
        sort_array(
            transform(F.filter(find_candidates(text), is_accepted), to_sort_key)
        ),
        drop_nested,
    )
    sortable = transform(
        accepted,
        lambda s: _struct(start=s.start, kind=s.kind, end=-s.back, certain=~s.doubtful),
    )
    kind_names = lit(list(KINDS))
    return transform(
        sort_array(sortable),
        lambda s: _struct(
            kind=kind_names[s.kind], start=s.start, end=s.end, certain=s.certain
        ),
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a tag like ``<EMAIL>``, merging overlaps. ``spans`` must be sorted by start."""

    def replace_spans(bound_spans: Column, max_ends: Column, utf32: Column) -> Column:
        # Slicing UTF-32 is O(slice length). The decoder strips a leading byte order mark, so prepend one.
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), segment), "UTF-32")

        def render_span(span: Column, i: Column) -> Column:
            tagged = concat(
                slice_text(_before(max_ends, i), span.start),
                lit("<"),
                upper(span.kind),
                lit(">"),
            )
            return when(span.start >= _before(max_ends, i), tagged)

        return concat(
            array_join(transform(bound_spans, render_span), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    def redact_if_nonempty(bound_spans: Column) -> Column:
        inputs = _struct(
            reach=prefix_scan(bound_spans.end, greatest),
            wide=encode(make_valid_utf8(text), "UTF-32"),
        )
        return when(
            size(bound_spans) > 0,
            let(inputs, lambda x: replace_spans(bound_spans, x.reach, x.wide)),
        ).otherwise(text)

    return let(spans, redact_if_nonempty)


def _struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])


def _before(max_ends: Column, index: Column) -> Column:
    """Return the maximum end offset of the spans before ``index``, or 0 for the first span."""
    return coalesce(get(max_ends, index - 1), lit(0))


def _select_threshold(probs: np.ndarray, labels: np.ndarray, precision: float) -> float:
    for threshold in np.unique(np.append(probs[probs > 0.5], 0.5)):
        accepted = labels[probs >= threshold]
        if accepted.sum() >= precision * len(accepted):
            return float(threshold)
    return 1.0
