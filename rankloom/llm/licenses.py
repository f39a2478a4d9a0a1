"""Licence detection by sentence matching (German, Manabe and Inoue 2010), using only DataFrame functions.

Each text is split into sentences. Licensing sentences are normalised and mapped to known sentence identifiers,
and ordered rules map sequences of identifiers to licences. Everything runs in a single projection.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from rankloom.llm.license_rules import CATEGORIES, KEYWORDS, RULES, SENTENCES
from rankloom.llm.text import let, or_empty

# A sentence ends at a full stop, at a colon that ends a line or opens a list of conditions, and at a blank line.
# Licence texts are hard-wrapped, so other line breaks count only before an SPDX tag or a copyright line.
_SENTENCE_END = r"(?<!\bv)\.[^\w\s]{0,4}\s|:\r?\n|(?<=are met):|\n[^\w\n]{0,8}(?=\n|spdx-|copyright [(©\d])"

_UNKNOWN = "?"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Detect licences and return ``doc_id, licenses, category, sentences, n_unknown`` for every row.

    ``licenses`` lists the distinct licences in order of appearance, and ``sentences`` the matched sentence identifiers.
    ``category`` is that of the most restrictive licence, or null if none is found; "all rights reserved" makes a text
    proprietary only if it grants no licence. ``n_unknown`` counts unrecognised sentences that mention a licence and
    may need manual review. They are ignored when matching rules.
    """
    classified = docs.select(
        "doc_id", let(lower(or_empty()), _classify_sentences).alias("identifiers")
    )
    recognised = classified.withColumn(
        "sentences", array_remove("identifiers", _UNKNOWN)
    )
    with_licenses = recognised.withColumn("licenses", _apply_rules(col("sentences")))
    categories = [
        when(
            arrays_overlap(
                "licenses",
                lit([rule.license for rule in RULES if rule.category == name]),
            ),
            name,
        )
        for name in CATEGORIES
    ]
    n_unknown = (size("identifiers") - size("sentences")).alias("n_unknown")
    return with_licenses.select(
        "doc_id",
        "licenses",
        coalesce(*categories).alias("category"),
        "sentences",
        n_unknown,
    )


def _classify_sentences(lowered: Column) -> Column:
    """Return the identifiers of a text's licensing sentences, in order."""
    candidates = F.filter(split(lowered, _SENTENCE_END), _has_keyword)
    sentence_ids = array_compact(
        transform(transform(candidates, _normalise_sentence), _classify_sentence)
    )
    return when(_has_keyword(lowered), sentence_ids).otherwise(array())


def _has_keyword(text: Column) -> Column:
    return reduce(operator.or_, map(text.contains, KEYWORDS))


def _normalise_sentence(sentence: Column) -> Column:
    standardised = regexp_replace(
        regexp_replace(sentence, "licence", "license"), r"(?<=\d)\+", " or later"
    )
    return regexp_replace(standardised, r"[^\p{L}\p{N}]+", " ")


def _classify_sentence(sentence: Column) -> Column:
    matches = [
        when(sentence.rlike(pattern), name) for name, pattern in SENTENCES.items()
    ]
    return coalesce(
        *matches, when(sentence.rlike(r"\blicens(e|ed|es|ing)\b"), _UNKNOWN)
    )


def _apply_rules(sentence_ids: Column) -> Column:
    """Serialise the identifiers as ``<a><b>``, replace each rule's sequence with ``[licence]`` and extract those."""
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    patterns = lit(
        ["".join(f"<{name}>" for name in rule.sentences) for rule in RULES]
    ).alias("wanted")
    rules = arrays_zip(
        patterns, lit([f"[{rule.license}]" for rule in RULES]).alias("found")
    )
    replaced = aggregate(
        rules, sequence, lambda acc, rule: replace(acc, rule.wanted, rule.found)
    )
    licenses = array_distinct(regexp_extract_all(replaced, lit(r"\[(.+?)\]"), 1))
    return when(size(sentence_ids) > 0, licenses).otherwise(array())
