import pytest

from chatterlake.llm.license_catalog import RULES, SENTENCE_PATTERNS, LicenseRule
from chatterlake.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows

# The notices use standard license text; the copyright holders are fictional.
BSD_HEADER = """/*
 * Copyright (c) 2001 Example Holder. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = """ * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_BINARY_CLAUSE = """ * 2. Redistributions in binary form must reproduce the above copyright
 *    notice in the documentation and/or other materials provided with the distribution.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 3. Neither the name of the holder nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = ' *\n * THIS SOFTWARE IS PROVIDED BY THE HOLDER "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.\n */'
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in
# all copies or substantial portions of the Software."""
GPL_NOTICE = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation; either version 2 of the
License, or (at your option) any later version. See the GNU General Public License for more details."""

CASES = [
    (
        BSD_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER,
        ["BSD-2-Clause"],
        "permissive",
    ),
    (
        BSD_HEADER + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE + BSD_DISCLAIMER,
        ["All-Rights-Reserved"],
        "restricted",
    ),
    (BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_DISCLAIMER, [], "unknown"),
    (MIT, ["MIT"], "permissive"),
    (GPL_NOTICE, ["GPL-2.0-or-later"], "copyleft"),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "Distributed under the GNU Lesser General Public Licence v2.1",
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    ("Released under GPLv3+", ["GPL-3.0-or-later"], "copyleft"),
    (
        "This form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint main;",
        ["MIT", "Apache-2.0"],
        "permissive",
    ),
    ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"], "permissive"),
    (
        "no full stop\nLicensed under CC BY-NC 4.0.\nmore",
        ["CC-BY-NC-4.0"],
        "restricted",
    ),
    (
        "Available under a Creative Commons Attribution-ShareAlike licence.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "Released under the MIT License. Photos: all rights reserved.",
        ["MIT", "All-Rights-Reserved"],
        "restricted",
    ),
    ("This file is not licensed under the MIT License.", [], "unknown"),
    ("She lost her driving licence at MIT.", [], "unknown"),
    ("Wir fahren mit dem Rad under mit", [], "none"),
    (
        f"{generate_prose(1, 200_000)}\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
]


@pytest.fixture(scope="module")
def scanned(spark):
    docs_df = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(CASES)])
    return {row.doc_id: row for row in scan_licenses(docs_df).drop("text").collect()}


@pytest.mark.parametrize("number", range(len(CASES)))
def test_detects_licenses_and_terms_from_notice(scanned, number):
    assert (scanned[number].licenses, scanned[number].terms) == CASES[number][1:]


def test_sentences_are_reported_in_order(scanned):
    expected = [
        "unknown",
        "rights-reserved",
        "bsd-permission",
        "bsd-source",
        "bsd-binary",
        "as-is",
    ]
    assert scanned[1].sentence_ids == expected


def test_custom_catalog_rules_are_applied_in_order(spark):
    rules = [
        LicenseRule("Both", "copyleft", ("use", "share")),
        LicenseRule("Use", "permissive", ("use",)),
    ]
    docs_df = documents(
        spark,
        [
            (1, "You may USE it. You must share it."),
            (2, "You must share it. You may use it."),
        ],
    )
    result_df = scan_licenses(
        docs_df, {"use": "may use", "share": "must share"}, rules, cues="you"
    )
    assert_same_rows(
        result_df.select("doc_id", "licenses"), [(1, ["Both"]), (2, ["Use"])]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_detects_no_license_in_edge_case_rows(spark, rows):
    result_df = scan_licenses(documents(spark, rows, "terms", "x")).drop("text")
    assert_same_rows(
        result_df, [(doc_id, "mine", [], [], "none") for doc_id, _ in rows]
    )


def test_rules_reference_only_defined_sentence_patterns():
    assert {name for rule in RULES for name in rule.sentences} <= set(SENTENCE_PATTERNS)
