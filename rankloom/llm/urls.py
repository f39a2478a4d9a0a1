"""Classify URLs as allowed or blocked using explicit rules, falling back to a naive Bayes classifier.

The host and path are tokenised into names (runs of letters). Viterbi search under a unigram model segments each
distinct name into words, e.g. "bestcasinobonus" becomes "best casino bonus". Multinomial naive Bayes then scores
the words of each URL. The vocabulary and classifier weights are joined as DataFrames and never collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    length,
    lit,
    log10,
    log1p,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    try_url_decode,
    udf,
    when,
)

from rankloom.llm.text import lower_ascii, or_empty, normalised_words
from rankloom.plans.joins import join_lookup
from rankloom.plans.workspace import materialize

#: Gambling, adult, pharmacy, advertising and fraud keywords, used to label URLs when no labels are provided.
UNWANTED_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "jackpot",
    "roulette",
    "adult",
    "porn",
    "xxx",
    "escort",
    "pills",
    "viagra",
    "cialis",
    "ads",
    "adserver",
    "popunder",
    "spam",
    "phishing",
    "malware",
    "warez",
    "keygen",
    "payday",
)

_NAME_PATTERN = r"\p{L}{1,63}"
_MAX_WORD_LETTERS = 24
_SMOOTHING = 1.0


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    vocabulary: DataFrame,
    rules: Sequence[Rule] = (),
    label: Column | None = None,
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict, words, log_odds`` for each ``page_id, url`` row.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a URL is blocked
    when the classifier's ``log_odds`` are positive. A URL that is null or lacks ``://`` has an empty host and path.

    ``vocabulary`` has ``word`` and ``count`` columns, as returned by :func:`count_words`. The classifier is trained
    on all rows whose ``label`` is true (block) or false (allow). By default, URLs containing any of
    ``unwanted_words`` are labelled true and the rest false, so the classifier learns which words co-occur with them.
    """
    url_parts = [
        regexp_extract(or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    ]
    label_col = lit(None) if label is None else label
    row_id = monotonically_increasing_id()
    parsed = pages.select(
        "page_id",
        lower_ascii(url_parts[0]),
        url_parts[1],
        label_col.cast("boolean"),
        row_id,
    )
    materialized = materialize(
        parsed.toDF("page_id", "host", "path", "label", "serial")
    )
    urls = _with_words(materialized, vocabulary, unwanted_words)
    if label is None:
        urls = urls.withColumn(
            "label",
            arrays_overlap("words", lit(list(unwanted_words)).cast("array<string>")),
        )
    scored = _with_log_odds(urls).withColumn("fitting", _match_longest_rule(rules))
    verdict = coalesce(
        "fitting.verdict", when(col("log_odds") > 0, "block").otherwise("allow")
    )
    return scored.select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        verdict.alias("verdict"),
        "words",
        "log_odds",
    )


def count_words(texts: DataFrame, text: Column | str = "text") -> DataFrame:
    """Return ``word, count`` across all texts, after lowercasing and removing punctuation."""
    return (
        texts.select(explode(normalised_words(text)).alias("word"))
        .groupBy("word")
        .count()
    )


def visible_text(html: Column | str) -> Column:
    """Replace HTML tags with spaces. This approximates the visible text well enough for word counts."""
    return regexp_replace(html, "<[^<>]*+>", " ")


def segment_names(
    names: DataFrame, vocabulary: DataFrame, known_words: Sequence[str] = ()
) -> DataFrame:
    """Segment distinct names into their most probable space-separated words, returning ``name, segmented``.

    Each of ``known_words`` has a probability of at least 1 in 10,000. An out-of-vocabulary word has the probability
    of a word seen once, divided by ten for each letter.
    """
    word_counts = materialize(
        vocabulary.filter(col("count") > 0).select("word", "count")
    )
    total = max(word_counts.agg(F.sum("count")).first()[0] or 0, 10_000)
    starts = names.select(
        "name", explode(sequence(lit(0), length("name") - 1)).alias("start")
    )
    ends = sequence(
        col("start") + 1, least(col("start") + _MAX_WORD_LETTERS, length("name"))
    )
    substrings = starts.withColumn("end", explode(ends)).selectExpr(
        "*", "substr(name, start + 1, end - start) AS word"
    )
    count = greatest("count", when(col("word").isin(*known_words), total / 10_000))
    arc = when(
        count.isNotNull(), struct("start", "end", log10(count / total).alias("score"))
    )
    lattices = (
        join_lookup(substrings, word_counts, ["word"])
        .groupBy("name")
        .agg(collect_list(arc).alias("arcs"))
    )

    @udf("string", useArrow=True)
    def segment_name(name: str, arcs: list) -> str:
        return " ".join(
            viterbi(
                name,
                {(start, end): score for start, end, score in arcs},
                -math.log10(total),
            )
        )

    return lattices.select("name", segment_name("name", "arcs").alias("segmented"))


def viterbi(
    name: str, scores: dict[tuple[int, int], float], oov_score: float
) -> list[str]:
    """Return the highest-scoring segmentation. A span not in ``scores`` gets ``oov_score`` minus its length."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            max(
                (best[pos][0] + scores.get((pos, end), oov_score - (end - pos)), pos)
                for pos in range(end)
            )
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def _with_words(
    urls: DataFrame, vocabulary: DataFrame, known_words: Sequence[str]
) -> DataFrame:
    """Add the ``words`` of each URL's host and path, in order, and materialize the result."""
    url_text = lower(concat_ws("/", "host", coalesce(try_url_decode("path"), "path")))
    names = urls.select(
        "serial",
        posexplode(regexp_extract_all(url_text, lit(_NAME_PATTERN), 0)).alias(
            "at", "name"
        ),
    )
    segmented = materialize(
        segment_names(
            materialize(names.select("name").distinct()), vocabulary, known_words
        )
    )
    ordered = sort_array(
        collect_list(struct("at", split("segmented", " ").alias("words")))
    )
    words = (
        join_lookup(names, segmented, ["name"])
        .groupBy("serial")
        .agg(flatten(ordered["words"]).alias("words"))
    )
    return materialize(
        urls.join(words, "serial", "left").withColumn(
            "words", coalesce("words", array())
        )
    )


def _with_log_odds(urls: DataFrame) -> DataFrame:
    """Add the log-odds of blocking, using multinomial naive Bayes fitted to the labelled URLs.

    Smoothing is proportional to each class's word count, so a word unseen in both classes has zero weight.
    """
    templates = ["count_if({0})", "nvl(sum(size(words)) FILTER (WHERE {0}), 0)"]
    [counts] = urls.selectExpr(
        *[sql.format(cond) for sql in templates for cond in ("label", "NOT label")]
    ).collect()
    blocked_urls, allowed_urls, blocked_words, allowed_words = (
        count + 1 for count in counts
    )
    blocked_fraction = blocked_words / (blocked_words + allowed_words)
    block_score = log1p(count_if(col("label")) / (_SMOOTHING * blocked_fraction))
    allow_score = log1p(count_if(~col("label")) / (_SMOOTHING * (1 - blocked_fraction)))
    tokens = urls.select("serial", "label", explode("words").alias("word"))
    weights = materialize(
        tokens.groupBy("word").agg((block_score - allow_score).alias("weight"))
    )
    url_scores = (
        join_lookup(tokens, weights, ["word"])
        .groupBy("serial")
        .agg(F.sum("weight").alias("evidence"))
    )
    log_odds = coalesce("evidence", lit(0.0)) + math.log(blocked_urls / allowed_urls)
    return urls.join(url_scores, "serial", "left").withColumn(
        "log_odds", F.round(log_odds, 9)
    )


def _match_longest_rule(rules: Sequence[Rule]) -> Column:
    """Return a ``rule, verdict`` struct for the longest matching rule, or null if none matches."""
    matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
