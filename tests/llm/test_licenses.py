"""Test that license detection tolerates cosmetic but not substantive edits. Names are fictional."""

import re
import textwrap

from roamrank.llm import known_licenses
from roamrank.llm.known_licenses import MIT, ALL_RIGHTS_RESERVED
from roamrank.llm.licenses import find_licenses, scan_licenses
from tests.comparison import assert_same_rows, physical_plan
from tests.llm import made_up

APACHE_HEADER = """/*
 * Copyright 2031 Example Widgets
 *
 * Licenced under the Apache Licence, Version 2.0 (the “Licence”);
 * you may not use this file except in compliance with the Licence.
 * You may obtain a copy of the Licence at
 *
 *     (an address)
 */
int main() {}
"""

CASES = {
    f"MIT License\n\nCopyright (c) 2031 A. N. Example\n{MIT}": ["MIT"],
    textwrap.fill(MIT, 30).upper().replace("SUBLICENSE", "sub-licence"): ["MIT"],
    "© Example\r\n" + MIT.replace("\n", "\r\n").replace(" and ", " & "): ["MIT"],
    MIT.replace("without restriction", "with restriction"): [],
    MIT + "The Software shall be used for good only.": [],
    APACHE_HEADER: ["Apache-2.0"],
    "Intro.\nReleased under the MIT License.\nMore.": ["MIT"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0"
    ],
    "  1. The source code is distributed under the terms of the GNU GPLv2": ["GPL-2.0"],
    "Available under LGPL v2.1\n\nLicensed under CC BY-NC 4.0.": [
        "CC-BY-NC-4.0",
        "LGPL-2.1",
    ],
    "Licensed under a Creative Commons Attribution-Share Alike 3.0 Unported licence": [
        "CC-BY-SA-3.0"
    ],
    "# SPDX-License-Identifier: GPL-2.0-or-later\nimport this": ["GPL-2.0"],
    "Text.\nCopyright © 2031 Example, Inc. All Rights Reserved.": [ALL_RIGHTS_RESERVED],
    "/*! (c) 2031 Example | Released under the ISC licence */": ["ISC"],
    "This is not released under the MIT License.": [],
    "They talked about the Apache License, Version 2.0.": [],
    "Licensed under CC BY-NC 4.1.": [],
}


def test_scan_handles_license_variants_and_edge_cases(spark, odd_rows):
    rows = [*enumerate(CASES), (None, APACHE_HEADER), (-7, APACHE_HEADER), *odd_rows]

    result = scan_licenses(
        made_up.add_conflicting_columns(made_up.create_df(spark, rows))
    )

    assert_same_rows(result, [(doc_id, CASES.get(text, [])) for doc_id, text in rows])
    assert not re.search("Python|Arrow|Pandas|RDD", physical_plan(result))


def test_detects_every_known_license_variant(spark):
    names, texts = zip(*known_licenses.iter_license_variants())
    result = scan_licenses(made_up.create_df(spark, enumerate(texts)))
    extra_licenses = [
        {ALL_RIGHTS_RESERVED} if "All rights reserved." in text else set()
        for text in texts
    ]
    assert_same_rows(
        result,
        enumerate(sorted({name} | extra) for name, extra in zip(names, extra_licenses)),
    )


def test_custom_catalog_matches_at_every_scope(spark):
    entries = [("Own", "Share it, kindly."), ("Own", "share it kindly"), ("Blank", "?")]
    entries += [("Textless", None), (None, "a")]
    catalog = made_up.create_df(spark, entries, "license string, text string")
    texts = [
        "Share it\n\nkindly",
        "a\n\nShare\nit kindly\n\n?",
        "a\nSHARE IT KINDLY\n?",
    ]
    matches = find_licenses(made_up.create_df(spark, enumerate(texts)), catalog)
    expected = [(0, "Own", "text"), (1, "Own", "paragraph"), (2, "Own", "line")]
    assert_same_rows(matches.select("document.doc_id", "license", "scope"), expected)


def test_handles_empty_input(no_docs):
    assert scan_licenses(no_docs).isEmpty()
