"""Column expressions for normalising and tokenizing text, plus two helpers for per-row array operations."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    call_function,
    coalesce,
    get,
    greatest,
    lit,
    log2,
    lower,
    octet_length,
    regexp_replace,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
)


def or_empty(text: Column | str = "text") -> Column:
    """Replace null text with the empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column | str = "text") -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    text = or_empty(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(translated)


def whitespace_words(text: Column | str = "text") -> Column:
    """Split text on ASCII whitespace, keeping punctuation and lowercasing ASCII letters."""
    return _split_at_spaces(regexp_replace(lower_ascii(text), r"[\x09-\x0D]", " "))


def normalise_text(text: Column | str = "text") -> Column:
    """Lowercase text and replace everything except letters, combining marks and digits with spaces."""
    return regexp_replace(lower(or_empty(text)), r"[^a-z \p{L}\p{M}\p{N}]", " ")


def normalised_words(text: Column | str = "text") -> Column:
    """Split the output of :func:`normalise_text` into words, so case, spacing and punctuation are ignored."""
    return _split_at_spaces(normalise_text(text))


def shingles(words: Column, length: Column | int) -> Column:
    """Return all space-joined n-grams of ``length`` words. Shorter input produces a single shingle."""

    def build_shingles(tokens: Column) -> Column:
        starts = sequence(lit(1), greatest(size(tokens) - length + 1, lit(1)))
        return transform(
            starts, lambda start: array_join(F.slice(tokens, start, length), " ")
        )

    return let(words, build_shingles)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` or its lambdas reference it."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of non-negative integers in O(n log n) by recursive doubling."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values) + 1).cast("int")), values, scan_step
        )

    return let(numbers, scan)


def _split_at_spaces(text: Column) -> Column:
    return array_remove(split(text, " "), "")
