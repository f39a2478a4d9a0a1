"""Synthetic training examples for the PII model, for users without labelled data.

Each value is randomly generated from a mask, where ``#`` is a digit, ``%`` a digit from 2 to 9, ``^`` a hexadecimal
digit and ``~`` a word. The value is embedded in a sentence of filler words, optionally preceded by a cue.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rankloom.llm.pii_candidates import NEGATIVE_CUES, CUES, KINDS, UNITS

#: Formats that are PII unless the context indicates otherwise. Card numbers may fail Luhn, to allow for typos.
_UNAMBIGUOUS_MASKS = {
    "email": (
        "~.~@~.com",
        "~ [at] ~ [dot] org",
        "~(at)~.de",
        "~.~ at ~ dot com",
        "~## @ ~.net",
        "~[at]~.~.edu",
    ),
    "ip": (
        "1##.##.#.1##",
        "2001:^^^:^^^^::^^^",
        "fe80::^^^^:^^^^:^^^^:^^^^",
        "2^^^:^^^^:^^:^^^^:^:^^^^:^^^:^^^^",
    ),
    "card": (
        "#" * 16,
        "%### #### #### ####",
        "%###-####-####-####",
        "%###.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0# ## ## ## ##",
    ),
}

#: Formats that are PII only when preceded by a cue.
_AMBIGUOUS_MASKS = {
    "card": ("4############", "3##############"),
    "phone": (
        "%#########",
        "%##-####",
        "0## #######",
        "0###/######",
        "%## ### ###",
        "0## #### ####",
    ),
}

#: Formats that are never PII: dates, times, amounts, versions, ISBNs, hashes and other identifiers.
_NON_PII_MASKS = (
    "20##-0#-1#",
    "1#.0#.20##",
    "19##-20##",
    "1#:3#:0#",
    "##",
    "####",
    "######",
    "########",
    "## ### ###",
    "%##.####",
    "#.#.%###.##",
    "1#.0.1####.%###",
    "978-#-###-#####-#",
    "17###########",
    "## ## ### # ####",
    "#" * 24,
    "^" * 32,
    "^" * 40,
    "^^a#######b^^^",
    "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
    "~_##########",
    "~/#######",
    "$%######",
    "a^f################e^",
    "################c^^^^",
    "^^^^b################",
    "~::add",
    "19## 19## 20## 20##",
)

_ENDINGS = ("", "", ".", ",", "!", ")", "\n")
_CARD_SUFFIXES = (" 0#/2#", " 1#/2#", " ###")
_FILLER_WORDS = "the a of and to in is was for with on we you it this that here now then see please our und die le el".split()
_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate short sentences as ``text, spans`` rows, about half of which contain one PII span."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(count)]), _SCHEMA
    )


def _generate_example(rng: random.Random) -> dict:
    kind, mask, cue, unit = _sample_template(rng)
    prefix = " ".join([*rng.choices(_FILLER_WORDS, k=rng.randrange(5)), ""])
    prefix += cue and rng.choice([cue, cue.title(), cue.upper()]) + rng.choice(
        [" ", ": ", " is ", " no. ", "="]
    )
    if kind and not cue and rng.random() < 0.2:
        prefix += _fill_mask(rng, "1#:3# ")
    value = _fill_mask(rng, mask)
    ending = unit or _fill_mask(
        rng, rng.choice(_ENDINGS + (_CARD_SUFFIXES if kind == "card" else ()))
    )
    suffix = " ".join([ending, *rng.choices(_FILLER_WORDS, k=rng.randrange(5))])
    spans = (
        [{"kind": kind, "start": len(prefix), "end": len(prefix) + len(value)}]
        if kind
        else []
    )
    return {"text": prefix + value + suffix, "spans": spans}


def _sample_template(rng: random.Random) -> tuple[str | None, str, str, str]:
    """Sample a PII kind (None for a negative example), a value mask, a preceding cue and a trailing unit."""
    kind = rng.choice(KINDS)
    numeric_kind = rng.choice(list(_AMBIGUOUS_MASKS))
    rand = rng.random()
    if rand < 0.4:
        return (
            kind,
            rng.choice(_UNAMBIGUOUS_MASKS[kind]),
            rng.choice(["", rng.choice(CUES[kind])]),
            "",
        )
    if rand < 0.5:
        return (
            numeric_kind,
            rng.choice(_AMBIGUOUS_MASKS[numeric_kind]),
            rng.choice(CUES[numeric_kind]),
            "",
        )
    cue, unit = rng.choice(
        [(rng.choice(NEGATIVE_CUES), ""), ("", f" {rng.choice(UNITS)}")]
    )
    if rand < 0.6:
        return (
            None,
            rng.choice(
                [
                    mask
                    for mask in _UNAMBIGUOUS_MASKS[numeric_kind]
                    if mask[0] not in "+("
                ]
            ),
            cue,
            unit,
        )
    mask = rng.choice(_AMBIGUOUS_MASKS[numeric_kind] if rand < 0.7 else _NON_PII_MASKS)
    return None, mask, *rng.choice([(cue, unit), ("", ""), ("", "")])


def _fill_mask(rng: random.Random, mask: str) -> str:
    return "".join(_fill(rng, char) for char in mask)


def _fill(rng: random.Random, char: str) -> str:
    if char == "~":
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
    return rng.choice(
        {"#": string.digits, "%": "23456789", "^": "0123456789abcdef"}.get(char, char)
    )
