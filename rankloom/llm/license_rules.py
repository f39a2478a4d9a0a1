"""Patterns for known licence sentences, and the rules that map sequences of them to licences.

Sentence patterns expect normalised text: lower case, punctuation replaced by single spaces, and the spelling
"license". Licences use their SPDX identifiers.
"""

from __future__ import annotations

from typing import NamedTuple

#: Licence categories in priority order: most to least restrictive, with "proprietary" as the fallback.
CATEGORIES = (
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "permissive",
    "public-domain",
    "proprietary",
)


class Rule(NamedTuple):
    """Maps a sequence of consecutive sentence identifiers to a licence."""

    license: str
    category: str
    sentences: tuple[str, ...]


def _version(version: str) -> str:
    """Build a regex for a version such as 2.0 or 2.1, matching forms like "version 2", "v2.0" or "-2.1"."""
    major, minor = version.split(".")
    return rf" ?(version |v ?)?{major}" + (
        r"( 0)?\b(?! [1-9]\b)" if minor == "0" else rf" {minor}\b"
    )


def _gnu_notices() -> list[tuple[str, str, str]]:
    families = {
        "AGPL": ("affero general public license", ("3.0",)),
        "LGPL": ("(lesser|library) general public license", ("2.0", "2.1", "3.0")),
        "GPL": ("general public license", ("1.0", "2.0", "3.0")),
        "GFDL": ("free documentation license", ("1.2", "1.3")),
    }
    notices = []
    for family, (title, versions) in families.items():
        name = rf"({title}|\b{family.lower()})( license)?( as published by the free software foundation)?( either)?"
        for version in versions:
            or_later = r"( of the license)? or (at your option )?(any )?later"
            notices.append(
                (
                    f"{family}-{version}-or-later",
                    "copyleft",
                    name + _version(version) + or_later,
                )
            )
            notices.append(
                (f"{family}-{version}-only", "copyleft", name + _version(version))
            )
        notices.append(
            (
                family,
                "copyleft",
                rf"under (the )?(terms of the )?(gnu )?({title}|{family.lower()}\b)",
            )
        )
    return notices


def _creative_commons_notices() -> list[tuple[str, str, str]]:
    terms = {
        "NC": "(nc|non ?commercial)",
        "ND": r"(nd|no ?deriv\w*( works)?)",
        "SA": "(sa|share ?alike)",
    }
    variants = {
        "BY-NC-ND": "non-commercial",
        "BY-NC-SA": "non-commercial",
        "BY-NC": "non-commercial",
        "BY-ND": "no-derivatives",
        "BY-SA": "copyleft",
        "BY": "permissive",
    }
    attribution = (
        r"\b(cc by|creative commons attribution|creativecommons org licenses by)"
    )
    notices = []
    for variant, category in variants.items():
        name = " ".join(
            [attribution, *(terms[term] for term in variant.split("-")[1:])]
        )
        notices += [
            (f"CC-{variant}-{version}", category, name + _version(version))
            for version in ("2.0", "3.0", "4.0")
        ]
        notices.append((f"CC-{variant}", category, rf"under (an? |the )?{name}\b"))
    return notices


#: Notices that identify a licence in a single sentence, as (licence, category, pattern).
_NOTICES = [
    *_gnu_notices(),
    *_creative_commons_notices(),
    ("Apache-2.0", "permissive", r"\bapache( software)?( license)?" + _version("2.0")),
    ("MPL-2.0", "copyleft", r"(mozilla public license|\bmpl)" + _version("2.0")),
    (
        "EPL-1.0",
        "copyleft",
        r"(eclipse public license|identifier epl)" + _version("1.0"),
    ),
    (
        "EPL-2.0",
        "copyleft",
        r"(eclipse public license|identifier epl)" + _version("2.0"),
    ),
    (
        "BSL-1.0",
        "permissive",
        r"(boost software license|identifier bsl)" + _version("1.0"),
    ),
    (
        "BSD-3-Clause",
        "permissive",
        r"\bbsd 3 clause|\b(3 clause|new|modified|revised) bsd license",
    ),
    (
        "BSD-2-Clause",
        "permissive",
        r"\bbsd 2 clause|\b(2 clause|simplified) bsd license",
    ),
    ("MIT", "permissive", r"\bmit licensed?\b|license (identifier )?mit\b"),
    ("ISC", "permissive", r"\bisc license\b|license (identifier )?isc\b"),
    ("CC0-1.0", "public-domain", r"\bcc0\b"),
    (
        "Unlicense",
        "public-domain",
        r"\bunlicense\b|free and unencumbered software released into the public domain",
    ),
    (
        "Public-Domain",
        "public-domain",
        r"\b(is|placed|released|dedicated) (in|into|to) the public domain",
    ),
]

#: Key phrases of the clauses that make up the common permissive licence texts.
_CLAUSES = {
    "denial": r"\b(not|never|no longer) (be )?(licensed|released|distributed|available|covered) (under|by)\b",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice .{0,40}shall be included in all copies",
    "isc-grant": "permission to use copy modify and (or )?distribute this software for any purpose with or without fee",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the (above )?copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "no-warranty": r"\bsoftware is provided .{0,80}\bas is\b",
    "rights-reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
}

#: Patterns by sentence identifier. The first matching pattern takes precedence.
SENTENCES = {
    **{
        name: pattern for name, pattern in _CLAUSES.items() if name != "rights-reserved"
    },
    **{name: pattern for name, _, pattern in _NOTICES},
    "rights-reserved": _CLAUSES["rights-reserved"],
}

#: Each rule consumes the sentences it matches, so longer sequences must precede those they contain.
RULES = (
    Rule(
        "BSD-4-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"),
    ),
    Rule(
        "BSD-3-Clause",
        "permissive",
        ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"),
    ),
    Rule("BSD-2-Clause", "permissive", ("bsd-grant", "bsd-source", "bsd-binary")),
    Rule("MIT", "permissive", ("mit-grant", "mit-notice")),
    Rule("MIT-0", "permissive", ("mit-grant", "no-warranty")),
    Rule("ISC", "permissive", ("isc-grant", "no-warranty")),
    Rule("Zlib", "permissive", ("no-warranty", "zlib-grant")),
    *(Rule(name, category, (name,)) for name, category, _ in _NOTICES),
    Rule("All-Rights-Reserved", "proprietary", ("rights-reserved",)),
)

#: Case-insensitive prefilter: only sentences containing a keyword are classified. It runs before normalisation,
#: when words may have arbitrary separators, so keywords must not contain spaces or punctuation.
KEYWORDS = (
    "licen",
    "permission",
    "redistribution",
    "software",
    "reserv",
    "réserv",
    "vorbehalten",
    "domain",
    "commons",
    "gpl",
    "gfdl",
    "mpl",
    "bsd",
    "apache",
    "cc",
    "identifier",
)
