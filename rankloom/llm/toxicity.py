"""Detect toxic passages as maximal scoring segments of a text's words.

1. Each word is scored by its log-odds in toxic versus clean documents, smoothed with a Dirichlet prior (Monroe,
   Colaresi and Quinn 2008). A rare or unseen word scores at least as high as its stem, so that inflected forms of an
   insult pool their sparse counts. Words not significantly associated with toxicity share one slightly negative score.
2. A single linear scan finds all maximal scoring segments (Ruzzo and Tompa 1999).
3. In n clean words, the number of segments scoring above s is approximately Poisson with mean K n exp(-lambda s)
   (Karlin and Altschul 1990). Fitting K and lambda to clean documents gives each segment a p-value adjusted for
   text length. The surprisal of the significant segments is summed and calibrated to a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrow_udf,
    broadcast,
    col,
    desc,
    exp,
    explode,
    expm1,
    expr,
    get,
    greatest,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    posexplode_outer,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from rankloom.llm.batches import split_words, text_slices
from rankloom.llm.fitting import Calibration
from rankloom.llm.text import let, normalise_text
from rankloom.plans.workspace import materialize

_SEGMENT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}
)
_SCAN_TYPE = pa.struct({"n_words": pa.int32(), "segments": pa.list_(_SEGMENT_TYPE)})

_MIN_Z = 2.0
_SIGNIFICANCE = 0.1
_SHINGLE_WORDS = 5
_DEDUP_HASHES = 3

# A five-letter prefix works as a stem in most alphabetic languages (McNamee, Nicholas and Mayfield 2009).
_STEM_LETTERS = 5
# Words above this document frequency use their own score, regardless of how toxic their stem is.
_RARE_TERM_COUNT = 10


class Lexicon(NamedTuple):
    """Term scores. ``scores`` has one row per variant, with columns for the words, the stems and finally a default."""

    words: pa.Array
    stems: pa.Array
    scores: np.ndarray

    def entries(self, words: pa.Array) -> np.ndarray:
        """Return each word's column index in ``scores``, falling back to its stem's and then to -1."""
        encoded = words.dictionary_encode()
        word_idx = pc.index_in(encoded.dictionary, value_set=self.words)
        stem_idx = pc.index_in(
            pc.utf8_slice_codeunits(encoded.dictionary, 0, _STEM_LETTERS),
            value_set=self.stems,
        )
        return (
            pc.coalesce(word_idx, pc.add(stem_idx, len(self.words)), -1)
            .take(encoded.indices)
            .to_numpy()
        )


class TailDistribution(NamedTuple):
    """Extreme-value distribution of segment scores in clean text, with parameters ln K and lambda."""

    log_rate: float
    decay: float


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    tail: TailDistribution
    calibration: Calibration


def train_model(
    docs: DataFrame,
    labels: DataFrame,
    prior: float = 5.0,
    max_examples: int = 50_000,
    max_words: int = 200_000,
) -> ToxicityModel:
    """Train a model on the documents joined by ``doc_id`` to ``labels``, whose ``toxic`` column is 1 or 0.

    At most ``max_examples`` ids are sampled by hash. The lexicon keeps the most significant terms, up to
    ``max_words`` words and as many stems. ``prior`` is the neutral pseudocount added to each term.
    Null ids and labels are ignored, and conflicting labels resolve to toxic. Exact and near-duplicates are
    approximately deduplicated. Unless both classes are present, the model classifies nothing as toxic.
    """
    examples = _sample_examples(docs, labels, max_examples)
    lexicon = _build_lexicon(examples, prior, max_words)
    # Use leave-one-out word scores so that each training example is scored like unseen text.
    scanned = materialize(
        examples.select(
            "toxic", _scan_segments(col("text"), lexicon, 1 + col("toxic").cast("int"))
        )
    )
    tail = _fit_tail(scanned.where("NOT toxic").select("scan.*"))
    rows = sorted(
        scanned.select(
            _evidence(_significant_passages(col("scan"), tail)), "toxic"
        ).collect()
    )
    evidence = np.array([row[0] for row in rows])
    is_toxic = np.array([row[1] for row in rows], dtype=bool)
    has_both_classes = is_toxic.any() and not is_toxic.all()
    return ToxicityModel(
        lexicon,
        tail,
        (
            Calibration.fit(evidence, is_toxic)
            if has_both_classes
            else Calibration(0.0, -math.inf)
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, passages`` for every row, where ``score`` is the probability that the text is toxic.

    ``passages`` holds ``start, end, score, p_value`` for each significant segment, using zero-based, end-exclusive
    word offsets. A text with no passages, such as an empty one, scores the toxic rate of training examples with none.
    """
    with_passages = docs.select(
        "doc_id",
        _significant_passages(
            _scan_segments(normalise_text(), model.lexicon), model.tail
        ).alias("passages"),
    )
    score = model.calibration.probability(_evidence(col("passages")))
    return with_passages.select("doc_id", score.alias("score"), "passages")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows whose :func:`score_toxicity` score is below ``threshold``. Requires no shuffle."""
    passages = _significant_passages(
        _scan_segments(normalise_text(), model.lexicon), model.tail
    )
    return docs.where(model.calibration.probability(_evidence(passages)) < threshold)


def maximal_segments(
    rises: Iterable[tuple[int, float, float]],
) -> list[tuple[int, int, float]]:
    """Return ``start, end, score`` for all maximal scoring segments, in linear time.

    ``rises`` holds the position of each positive score with the cumulative sum before and after it. Each candidate
    segment points to the nearest earlier one with a lower starting sum, so the search skips those in between.
    """
    segments: list[tuple[int, int, float, float, int]] = []
    for position, low, high in rises:
        start, prev_idx = position, len(segments) - 1
        while prev_idx >= 0:
            prev_start, _, prev_low, prev_high, lower_idx = segments[prev_idx]
            if prev_low < low:
                if prev_high >= high:
                    break
                start, low = prev_start, prev_low
                del segments[prev_idx:]
            prev_idx = lower_idx
        segments.append((start, position + 1, low, high, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in segments]


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample ``toxic, text`` training examples, with one text per id and most near-duplicates removed.

    Without deduplication, a heavily duplicated toxic text would make all its words look toxic. Texts are bucketed
    by the MinHash values of their shingles, and a text is kept only if it has the lowest id in all of its buckets.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) = 1 AS toxic"))
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    joined = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    row_id = monotonically_increasing_id().alias("serial")
    sample = materialize(
        joined.select("doc_id", row_id, "toxic", normalise_text().alias("text"))
    )
    tokenized = sample.withColumn("words", array_remove(split("text", " "), ""))
    exploded = tokenized.select("*", posexplode_outer("words").alias("at", "word"))
    shingle_hash = xxhash64(
        "toxic", *[get("words", col("at") + offset) for offset in range(_SHINGLE_WORDS)]
    )
    minhashes = [F.min(xxhash64("shingle", lit(seed))) for seed in range(_DEDUP_HASHES)]
    dedup_keys = array(xxhash64("doc_id"), *minhashes).alias("marks")
    signatures = (
        exploded.withColumn("shingle", shingle_hash)
        .groupBy("doc_id", "serial")
        .agg(dedup_keys)
    )
    bucketed = signatures.select(
        struct("doc_id", "serial").alias("owner"), explode("marks").alias("mark")
    )
    representative_counts = (
        bucketed.groupBy("mark")
        .agg(F.min("owner")["serial"].alias("serial"))
        .groupBy("serial")
        .count()
    )
    deduplicated_ids = materialize(
        representative_counts.where(col("count") > _DEDUP_HASHES).select("serial")
    )
    return sample.join(broadcast(deduplicated_ids), "serial")


def _build_lexicon(examples: DataFrame, prior: float, max_words: int) -> Lexicon:
    """Build a lexicon of the stems and words significantly associated with toxicity, plus words with such a stem."""
    counts = _count_terms(examples)
    n_toxic, n_clean = (
        n or 1
        for n in counts.where("NOT is_stem")
        .selectExpr("sum(toxic)", "sum(clean)")
        .first()
    )
    # A neutral word has the toxic rate of all word occurrences if it is rare, or of all documents if it is in each.
    [toxic_doc_rate] = examples.selectExpr("count_if(toxic) / (count(*) + 1)").first()
    terms = _with_scores(
        counts, prior, max(n_toxic / (n_toxic + n_clean), toxic_doc_rate)
    )
    stems = materialize(
        terms.where(f"is_stem AND z > {_MIN_Z}")
        .orderBy(desc("z"), "term")
        .limit(max_words)
    )
    stem_lookup = stems.selectExpr(
        "term AS stem", "z AS stem_z", "scores AS stem_scores"
    )
    backoff_expr = (
        "zip_with(scores, stem_scores, (own, shared) -> greatest(own, shared))"
    )
    word_rows = (
        terms.where("NOT is_stem")
        .join(
            broadcast(stem_lookup), expr(f"left(term, {_STEM_LETTERS}) = stem"), "left"
        )
        .withColumn("z", greatest("z", "stem_z"))
        .withColumn(
            "scores",
            expr(
                f"nvl(if(toxic + clean <= {_RARE_TERM_COUNT}, {backoff_expr}, NULL), scores)"
            ),
        )
        .where(col("z") > _MIN_Z)
        .orderBy(desc("z"), "term")
        .select("term", "toxic", "clean", "scores")
        .take(max_words)
    )
    stem_rows = sorted(stems.select("term", "scores").collect())
    # The default score for all other words puts zero halfway between the mean scores of toxic and clean text.
    class_mean_sum = sum(
        row.toxic * row.scores[2] / n_toxic + row.clean * row.scores[1] / n_clean
        for row in word_rows
    )
    scores = np.array([*(row.scores for row in word_rows + stem_rows), [0.0] * 3]).T
    term_arrays = (
        pa.array([row.term for row in rows], pa.string())
        for rows in (word_rows, stem_rows)
    )
    return Lexicon(
        *term_arrays, np.where(scores > 0, scores, -max(class_mean_sum / 2, 1e-3))
    )


def _count_terms(examples: DataFrame) -> DataFrame:
    """Return ``is_stem, term, toxic, clean, uses``: document frequencies by class, and word counts in clean texts."""
    long_words = f"filter(seen, word -> length(word) >= {_STEM_LETTERS})"
    stems = (
        f"array_distinct(transform({long_words}, word -> left(word, {_STEM_LETTERS})))"
    )
    occurrences = (
        examples.selectExpr("toxic", "array_remove(split(text, ' '), '') AS words")
        .withColumn("seen", array_distinct("words"))
        .selectExpr(
            "toxic",
            f"stack(3, 'word', seen, 'stem', {stems}, 'use', if(toxic, NULL, words)) AS (kind, terms)",
        )
        .selectExpr(
            "toxic",
            "kind = 'stem' AS is_stem",
            "kind = 'use' AS is_use",
            "explode(terms) AS term",
        )
    )
    aggs = [
        "count_if(toxic) AS toxic",
        "count_if(NOT toxic AND NOT is_use) AS clean",
        "count_if(is_use) AS uses",
    ]
    return materialize(occurrences.groupBy("is_stem", "term").agg(*map(expr, aggs)))


def _with_scores(counts: DataFrame, prior: float, base_rate: float) -> DataFrame:
    """Add ``z`` and three ``scores``: from the full counts, leaving out one clean document, and one toxic document.

    ``base_rate`` is the toxic fraction of a neutral term's documents. A word's score is divided by its mean count per
    text, since otherwise a slight bias in a word like "the" would turn every long text into one high-scoring segment.
    """
    occurrence_weight = expr("(toxic + clean) / (toxic + greatest(uses, clean))")

    def estimate_score(
        held_out_clean: int, held_out_toxic: int
    ) -> tuple[Column, Column]:
        toxic = greatest(col("toxic") - held_out_toxic, lit(0)) + prior * base_rate
        clean = greatest(col("clean") - held_out_clean, lit(0)) + prior * (
            1 - base_rate
        )
        log_odds = log(toxic / base_rate) - log(clean / (1 - base_rate))
        return log_odds * occurrence_weight, log_odds / sqrt(1 / toxic + 1 / clean)

    variants = [estimate_score(0, 0), estimate_score(1, 0), estimate_score(0, 1)]
    shrunk_scores = [
        when(z > _MIN_Z, score * (1 - (_MIN_Z / z) ** 2)).otherwise(0.0)
        for score, z in variants
    ]
    return counts.withColumns({"z": variants[1][1], "scores": array(*shrunk_scores)})


def _scan_segments(
    normalised_text: Column, lexicon: Lexicon, variant: Column | None = None
) -> Column:
    """Return a ``scan`` struct column with the normalised text's ``n_words`` and maximal scoring ``segments``."""
    default_score = lexicon.scores[0, -1]

    def scan_slice(texts: pa.Array, variants: np.ndarray) -> list[tuple]:
        words, offsets = split_words(texts)
        term_indices = lexicon.entries(words)
        positions = np.flatnonzero(term_indices >= 0)
        rows = np.searchsorted(offsets, positions, side="right") - 1
        scores = lexicon.scores[variants[rows], term_indices[positions]]
        rises = [[] for _ in variants]
        cumulative_excess = [0.0] * len(variants)
        for row, position, score in zip(
            *(
                values[scores > 0].tolist()
                for values in (rows, positions - offsets[rows], scores)
            )
        ):
            low = cumulative_excess[row] + position * default_score
            rises[row].append((position, low, low + score))
            cumulative_excess[row] += score - default_score
        return list(zip(np.diff(offsets).tolist(), map(maximal_segments, rises)))

    @arrow_udf(from_arrow_type(_SCAN_TYPE))
    def scan(texts: pa.Array, variants: pa.Array) -> pa.Array:
        results = (
            scan_slice(texts[row_slice], variants[row_slice].to_numpy())
            for row_slice in text_slices(texts)
        )
        return pa.array([row for rows in results for row in rows], _SCAN_TYPE)

    return scan(normalised_text, lit(0) if variant is None else variant).alias("scan")


def _fit_tail(clean_scans: DataFrame) -> TailDistribution:
    """Fit an exponential tail to the top segment scores of clean texts, taking one score per ten texts.

    A pseudo-observation with excess 1, as true log-odds would give, keeps the fit defined when there are no segments.
    """
    [[n_texts, n_words]] = clean_scans.selectExpr(
        "count(*)", "nvl(sum(n_words), 0)"
    ).collect()
    max_peaks = n_texts // 10 + 1
    top_rows = (
        clean_scans.selectExpr("explode(segments.score) AS score")
        .orderBy(desc("score"))
        .take(max_peaks + 1)
    )
    *peaks, threshold = [*(row.score for row in top_rows), 0.0][: max_peaks + 1]
    decay = (len(peaks) + 1) / (sum(peaks) - threshold * len(peaks) + 1)
    return TailDistribution(
        math.log((len(peaks) + 1) / (n_words + 1)) + decay * threshold, decay
    )


def _significant_passages(scan: Column, tail: TailDistribution) -> Column:
    """Return the significant segments, each with its ``p_value`` relative to clean text of the same length."""

    def filter_significant(scan_result: Column) -> Column:
        def with_p_value(segment: Column) -> Column:
            expected_count = scan_result.n_words * exp(
                tail.log_rate - tail.decay * segment.score
            )
            return segment.withField("p_value", -expm1(-expected_count))

        return F.filter(
            transform(scan_result.segments, with_p_value),
            lambda segment: segment.p_value < _SIGNIFICANCE,
        )

    return let(scan, filter_significant)


def _evidence(passages: Column) -> Column:
    """Return ``log1p`` of the passages' total surprisal in excess of the significance threshold."""

    def add_surprisal(acc: Column, passage: Column) -> Column:
        return acc + log(_SIGNIFICANCE / greatest(passage.p_value, lit(1e-300)))

    return log1p(aggregate(passages, lit(0.0), add_surprisal))
