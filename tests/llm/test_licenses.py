"""Tests for licence detection. The copyright holders and the in-house licence are fictional."""

from __future__ import annotations

import textwrap
from pathlib import Path

import pytest

from streetloom.llm.license_catalog import APACHE_HEADER, MIT, default_catalog
from streetloom.llm.licenses import build_catalog, read_catalog, scan_licenses
from tests.helpers import create_df, write_files, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TEXTS_SCHEMA,
    generate_prose,
    create_texts_df,
    with_conflicting_columns,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_matches_license_variants_but_not_modified_terms(spark):
    respelled = MIT.replace("sublicense", "sub-licence").replace(" and ", " & ")
    commented = textwrap.indent(textwrap.fill(respelled, 31), " * ")
    rights_reserved_id = "LicenseRef-All-Rights-Reserved"
    reformatted = (
        MIT.swapcase()
        .replace('"', "”")
        .replace("holders", "owners")
        .replace("\n", "\r\n")
    )
    cases = [
        (f"MIT License\n\nCopyright (c) 2021 Ada Example\n\n{MIT}\n", ["MIT"], "MIT"),
        (
            f"/* © 1999-2004 Example GmbH\n * All rights reserved.\n{commented}\n */",
            ["MIT"],
            "MIT",
        ),
        (reformatted, ["MIT"], "MIT"),
        (MIT.replace("free of charge", "for a fee"), [], None),
        (
            textwrap.indent(APACHE_HEADER.replace("http", "https"), "# "),
            ["Apache-2.0"],
            "Apache-2.0",
        ),
        (
            f"# Copyright 2020 Example\n#\n{APACHE_HEADER}\n\nimport os\n",
            ["Apache-2.0"],
            None,
        ),
        (
            f"{generate_prose(0, 60_000)}\nRELEASED under the MIT licence!",
            ["MIT"],
            None,
        ),
        (
            "Licensed under CC BY-NC 4.0.\nx\nAll rights reserved.",
            ["CC-BY-NC-4.0", rights_reserved_id],
            None,
        ),
        (
            "x\nThis work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
            None,
        ),
        ("// SPDX-License-Identifier: LGPL-2.1\nint x;", ["LGPL-2.1"], None),
        ("It is not released under the MIT License.", [], None),
        ("Copyright (c) 2020 Example", [], None),
        *((text, [], None) for text in EDGE_CASE_TEXTS),
    ]
    documents_df = with_conflicting_columns(
        create_texts_df(spark, [case[0] for case in cases]),
        "license",
        "digest",
        "unit",
        "number",
    )
    assert collect_sorted(scan_licenses(documents_df, default_catalog(spark))) == [
        (i, *case[1:]) for i, case in enumerate(cases)
    ]


def test_line_wrapping_does_not_affect_spelling_normalization(spark):
    terms = "The Program means this work, with its known errors and recent repairs."
    catalog = build_catalog(
        create_df(spark, [("House-1.0", terms)], "license string, text string")
    )
    documents_df = create_texts_df(
        spark, [terms.replace(" ", "\n"), terms.replace("Program", "programme")]
    )
    assert (
        collect_sorted(scan_licenses(documents_df, catalog), "whole_license")
        == [("House-1.0",)] * 2
    )


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no licence texts"
)
def test_detects_long_licenses_regardless_of_formatting(spark):
    files = {
        "Apache-2.0": "Apache-2.0",
        "GPL-2.0": "GPL-2",
        "GPL-3.0": "GPL-3",
        "MPL-2.0": "MPL-2.0",
    }
    cases = []
    for license_id, filename in files.items():
        text = (SYSTEM_LICENSES / filename).read_text()
        terms = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        rewrapped = "\n".join(
            line if "Copyright" in line else line.replace(" ", "\n")
            for line in text.splitlines()
        )
        commented = textwrap.indent(text.replace("icense", "icence").upper(), "# ")
        cases += [
            (license_id, variant) for variant in (text, terms, rewrapped, commented)
        ]
        cases.append((None, text.replace(" not ", " ", 1)))
    result_df = scan_licenses(
        create_texts_df(spark, [text for _, text in cases]), default_catalog(spark)
    )
    assert collect_sorted(result_df, "doc_id", "whole_license") == [
        (i, license_id) for i, (license_id, _) in enumerate(cases)
    ]


def test_file_catalog_with_ties_and_duplicate_or_null_ids(spark, tmp_path):
    files = {
        "House-1.0.txt": "Copyright <year> <owner>\nDo as you like.",
        "Same.txt": "do as you like",
    }
    files["Blank.txt"] = "-\n"
    rows = [
        (1, "Do as\nyou like"),
        (1, "Do as\nyou like"),
        (2, "-"),
        (None, "x\nDO AS YOU LIKE"),
        (None, None),
    ]
    assert collect_sorted(
        scan_licenses(
            create_df(spark, rows, TEXTS_SCHEMA),
            read_catalog(spark, write_files(tmp_path, files)),
        )
    ) == [
        (1, ["House-1.0"], "House-1.0"),
        (2, [], None),
        (None, ["House-1.0"], None),
    ]


def test_handles_empty_catalog_and_empty_input(spark):
    catalog = build_catalog(create_df(spark, [], "license string, text string"))
    assert collect_sorted(scan_licenses(create_texts_df(spark, [MIT]), catalog)) == [
        (0, [], None)
    ]
    assert collect_sorted(scan_licenses(create_texts_df(spark, []), catalog)) == []
