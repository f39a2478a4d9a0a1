from __future__ import annotations

from rankloom.llm import queries
from rankloom.llm.license_rules import RULES, SENTENCES
from rankloom.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    assert_native_plan,
    documents,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, data_dir

BSD_GRANT_CLAUSE = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice and this list.\n"
BSD_BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NO_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products\n *    derived from this software.\n"
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software, subject to:

The above copyright notice and this permission notice shall be included in all copies."""


def test_report_detects_license_notices(spark):
    license_by_notice = {
        "GNU General Public License, version 3": "GPL-3.0-only",
        "All rights reserved": "All-Rights-Reserved",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    report_df = queries.license_findings(spark, data_dir("sf0.01"))
    actual = {
        row.doc_id: set(row.licenses.split(",")) - {""} for row in report_df.collect()
    }
    docs = read_sample_rows("documents", "doc_id", "text", scale="sf0.01")
    assert actual == {
        doc_id: {name for notice, name in license_by_notice.items() if notice in text}
        for doc_id, text in docs
    }
    assert_native_plan(report_df)
    assert "Exchange" not in get_executed_plan(report_df)


def test_matching_respects_sentence_order_and_rule_precedence(spark):
    cases = [
        (
            f"All rights reserved.\n{BSD_GRANT_CLAUSE}{BSD_SOURCE_CLAUSE}{BSD_BINARY_CLAUSE}{BSD_NO_ENDORSEMENT_CLAUSE}",
            ["All-Rights-Reserved", "BSD-3-Clause"],
            "permissive",
        ),
        (
            BSD_GRANT_CLAUSE + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
            ["BSD-2-Clause"],
            "permissive",
        ),
        (BSD_GRANT_CLAUSE + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE, [], None),
        (MIT, ["MIT"], "permissive"),
        (f"{generate_text(100_000, 0)}. {MIT} {MIT}", ["MIT"], "permissive"),
        (
            "// SPDX-License-Identifier: MIT\n// SPDX-License-Identifier: GPL-2.0+\n",
            ["MIT", "GPL-2.0-or-later"],
            "copyleft",
        ),
        (
            "under the terms of the GNU Lesser General Public Licence as published by the Free Software\n"
            "Foundation; either version 2.1 of the License, or (at your option) any later version.",
            ["LGPL-2.1-or-later"],
            "copyleft",
        ),
        (
            "Subject to the terms of the Mozilla Public License, v. 2.0. Enjoy.",
            ["MPL-2.0"],
            "copyleft",
        ),
        (
            "LICENSED!! UNDER!! CC!! BY-NC-SA!! 4.0.!!",
            ["CC-BY-NC-SA-4.0"],
            "non-commercial",
        ),
        ("TOUS DROITS RÉSERVÉS", ["All-Rights-Reserved"], "proprietary"),
        ("This file is not licensed under the MIT License.", [], None),
        ("Er kam mit Apache 2000 Hubschraubern.", [], None),
    ]
    result_df = scan_licenses(
        documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    )
    assert_rows(
        result_df.select("doc_id", "licenses", "category"),
        [(doc_id, *case[1:]) for doc_id, case in enumerate(cases)],
    )


def test_keyword_prefilter_keeps_all_known_sentences(spark, monkeypatch):
    # The notices are synthetic and deliberately use unusual separators.
    sentences = [
        *(f"Under {name}" for name in SENTENCES),
        *(f"Identifier {name}" for name in ("EPL-1.0", "EPL-2.0", "BSL-1.0")),
        *(
            f"Released under {name}."
            for name in ("MPL 2.0", "the MPL v2.0", "MPL2", "MPLv2", "MPL version 2.0")
        ),
        *(
            BSD_GRANT_CLAUSE,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_NO_ENDORSEMENT_CLAUSE,
            *MIT.split("\n\n"),
        ),
        "CC BY 4.0",
        "MIT License",
        "ISC License",
        "This is in the public domain",
        "Not released under MPL 2.0",
        "Permission to use, copy, modify and distribute this software for any purpose with or without fee",
        "Permission is granted to anyone to use this software for any purpose, including commercial",
        "All advertising materials mentioning features or use of this software must display",
        "The software is provided as is",
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ]
    texts = [
        text.replace(" ", sep)
        for text in sentences
        for sep in (" ", "-", "_", "\n", ", ", "/", "\u00a0")
    ]
    docs_df = documents(spark, enumerate(texts))
    filtered = sorted(scan_licenses(docs_df).collect())
    monkeypatch.setattr("rankloom.llm.licenses.KEYWORDS", ("",))
    unfiltered = sorted(scan_licenses(docs_df).collect())
    assert {name for row in unfiltered for name in row.sentences} == SENTENCES.keys()
    assert [
        text
        for text, actual, expected in zip(texts, filtered, unfiltered, strict=True)
        if actual != expected
    ] == []
    assert filtered[texts.index("Released under MPL 2.0.")].licenses == ["MPL-2.0"]


def test_handles_edge_cases_unknown_sentences_and_empty_input(spark):
    result_df = scan_licenses(
        documents(
            spark,
            [
                *EDGE_CASE_DOCS,
                (1, "Use needs a license from us. Ask. Licensing is slow."),
            ],
        )
    )
    assert_rows(
        result_df,
        [
            *((doc_id, [], None, [], 0) for doc_id, _ in EDGE_CASE_DOCS),
            (1, [], None, [], 2),
        ],
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rules_use_only_known_sentences():
    assert {name for rule in RULES for name in rule.sentences} <= SENTENCES.keys()
