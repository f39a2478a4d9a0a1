"""Generation of candidate PII spans, and extraction of their format and context features.

Every pattern is possessive or bounded and is only attempted at the start of a run of its characters, so matching
takes linear time and constant stack space on any input.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    rlike,
    size,
    split,
    struct,
    transform,
    when,
)

from rankloom.llm.text import let, prefix_scan

KINDS = ("email", "ip", "card", "phone")

#: Context words: cues preceding each PII kind, cues preceding non-PII values, and units following a quantity.
CUES = {
    "email": ("email", "e-mail", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server", "client", "gateway", "login from"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "payment",
        "kreditkarte",
        "tarjeta",
        "carte",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "dial",
        "telefon",
        "teléfono",
        "téléphone",
    ),
}
NEGATIVE_CUES = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "version",
    "section",
    "total",
    "timestamp",
    "ticket",
)
UNITS = ("usd", "eur", "dollars", "bytes", "km", "kg", "people", "units")

_CONTEXT_CHARS = 32


def _count(value: Column, pattern: str) -> Column:
    return regexp_count(value, lit(pattern))


def _is_ipv4(value: Column) -> Column:
    octets = split(value, r"\.")
    return (size(octets) == 4) & forall(
        octets, lambda x: coalesce(x.try_cast("int") <= 255, lit(False))
    )


def _is_card(value: Column) -> Column:
    """Return whether the value has 14 to 19 digits and passes the Luhn check."""
    digits = split(reverse(regexp_replace(value, "[^0-9]", "")), "").cast("array<int>")
    terms = transform(
        digits, lambda d, i: when(i % 2 == 0, d).when(d < 5, 2 * d).otherwise(2 * d - 9)
    )
    passes_luhn = aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0
    return when(_count(value, "[0-9]").between(14, 19), passes_luhn).otherwise(False)


class CandidateGenerator(NamedTuple):
    """A regex for candidate spans of one PII kind. Matches satisfying ``certain`` are accepted without the model."""

    kind: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: lit(False)


GENERATORS = (
    # Standard formats.
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9]){12,}+", _is_card),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _count(value, "[0-9]").between(10, 15),
    ),
    # Obfuscated email addresses, IPv6, card numbers adjacent to other numbers, and national phone numbers.
    CandidateGenerator(
        "email",
        r"(?i)(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?[\[(]at[\])] ?| @ | at (?=[\w-]{1,63}+ dot ))"
        r"[\w-]{1,63}+(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}+){1,8}",
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}\p{XDigit}{1,4}+(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"\d(?<!\d\d)(?:\d{12,18}|\d{3}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\d)",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[\d+(])(?<![\w.+-])(?:0\d(?:[ .]\d\d){4}|"
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{1,5}\)[ .-]?|\d{2,5}[ ./-]?)?\d{3,4}[ .-]?\d{3,4})(?!\w)",
    ),
)

# Every candidate contains a match for this pattern, so one cheap search filters out most texts.
_PREFILTER_PATTERN = r"[0-9@:\[(]|(?i: dot )"


def find_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators, as an array of ``start, kind, end, certain, features``.

    Spans from different generators may overlap. Offsets are zero-based code points, ``end`` is exclusive, and
    ``kind`` is an index into ``KINDS``.
    """
    candidates = concat(*[_match_spans(text, generator) for generator in GENERATORS])

    def add_features(span: Column) -> Column:
        return struct(
            span.start, span.kind, span.end, span.certain, _extract_features(span)
        ).cast(
            "struct<start: int, kind: int, end: int, certain: boolean, features: array<int>>"
        )

    return when(
        text.rlike(_PREFILTER_PATTERN), transform(candidates, add_features)
    ).otherwise(array())


def _match_spans(text: Column, generator: CandidateGenerator) -> Column:
    """Return a generator's matches with their context. Offsets are prefix sums of the gap and match lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def to_span(end: Column, i: Column) -> Column:
            return struct(
                (end - length(matches[i])).alias("start"),
                lit(KINDS.index(generator.kind)).alias("kind"),
                end.alias("end"),
                generator.certain(matches[i]).alias("certain"),
                matches[i].alias("value"),
                right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            )

        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(prefix_scan(offset_deltas, operator.add), to_span)

    def build_if_nonempty(matches: Column) -> Column:
        spans = let(
            split(text, generator.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(generator.pattern), 0), build_if_nonempty)


def _extract_features(span: Column) -> Column:
    """Build a span's feature vector of counts, capped at 64, and binary flags."""
    value = span.value
    before = span.before
    after = span.after
    counts = [
        _count(value, pattern)
        for pattern in (".", "[0-9]", "[0-9]+", "[A-Za-z]", " ", "-", r"\.", ":", "/")
    ]
    format_patterns = (
        r"^\+",
        r"^\(?0",
        r"[\[(]",
        "::",
        r"(?i)\W(com|org|net|edu|gov|[a-z]{2})$",
        r"^(19|20)\d\d[ ./-]",
        r"\d{3}\)?[ .-]\d{3}[ .-]\d{4}$",
        r"\p{XDigit}{4}",
    )
    cue_pattern = array(*[lit(_build_cue_pattern(CUES[kind])) for kind in KINDS])[
        span.kind
    ]
    flags = [
        *(span.kind == kind for kind in range(len(KINDS))),
        *(value.rlike(pattern) for pattern in format_patterns),
        _is_card(value),
        _is_ipv4(value),
        rlike(before, cue_pattern),
        before.rlike(_build_cue_pattern(NEGATIVE_CUES)),
        *(before.rlike(pattern) for pattern in (r"([\w$€£#/-]|\w[.,])\z", r"\d \z")),
        *(after.rlike(pattern) for pattern in (r"^(\w|[.,/-]\d)", r"^ \d")),
        after.rlike(rf"(?i)^ ?({'|'.join(UNITS)})\b"),
    ]
    return array(
        *[least(count, lit(64)) for count in counts],
        *[flag.cast("int") for flag in flags],
    )


def _build_cue_pattern(cues: tuple[str, ...]) -> str:
    """Build a regex that matches any of the cues within the last three words of a context."""
    return rf"(?iu)\b({'|'.join(cues)})\b(\W+\w+){{0,2}}\W*\z"
