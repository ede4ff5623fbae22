import re
import textwrap
from hashlib import sha256

from tallyloom.llm import plans
from tallyloom.llm.license_texts import FULL_TEXTS, NO_LICENSE
from tallyloom.llm.licenses import scan_licenses
from tallyloom.runtime.small import create_local_df
from tests.llm.corpora import (
    assert_same_rows,
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, get_physical_plan, read_table_rows


def format_as_block_comment(text, width):
    return textwrap.fill(text, width, initial_indent=" * ", subsequent_indent=" * ")


def test_full_text_match_accepts_variants_and_rejects_modified_terms(spark):
    mit, bsd, isc = (FULL_TEXTS[name] for name in ("MIT", "BSD-3-Clause", "ISC"))
    # The copyright holders are fictitious.
    cases = [
        ("MIT License\r\n\r\nCopyright (c) 2031 Example Org\r\n\r\n" + mit, "MIT"),
        ("© Some Body\n" + format_as_block_comment(mit.upper(), 41), "MIT"),
        (
            mit.replace("sublicense", "sub-licence")
            .replace('"', "”")
            .replace(" and ", " & "),
            "MIT",
        ),
        (
            "Copyright 1999 A. Nobody\nAll rights reserved.\n"
            + re.sub(r"\d\.", "(a)", bsd),
            "BSD-3-Clause",
        ),
        (
            bsd.replace("COPYRIGHT HOLDER", "COPYRIGHT\nOWNER").replace("1.", "*"),
            "BSD-3-Clause",
        ),
        (isc.replace(" copyright notice", "\ncopyright notice"), "ISC"),
        (FULL_TEXTS["Apache-2.0"].replace("http:", "https:"), "Apache-2.0"),
        (mit.replace("without restriction", "with restriction"), None),
        (mit + "Not for commercial use.", None),
        (mit[:-30], None),
    ]
    result = collect_by_key(
        scan_licenses(create_documents_df(spark, enumerate(text for text, _ in cases)))
    )
    assert [result[doc_id]["license"] for doc_id in range(len(cases))] == [
        name for _, name in cases
    ]


def test_notices_match_only_whole_lines_or_paragraphs(spark):
    texts = [
        "Intro.\nRELEASED under the MIT licence!\nMore.\n// SPDX-License-Identifier: Apache-2.0\nLicensed under MIT",
        "Some code.\n\n"
        + format_as_block_comment(FULL_TEXTS["MPL-2.0"], 60)
        + "\n *\nMore code.",
        "This was never released under the MIT License.",
    ]
    result = collect_by_key(scan_licenses(create_documents_df(spark, enumerate(texts))))
    assert [result[doc_id]["notices"] for doc_id in range(3)] == [
        ["Apache-2.0", "MIT"],
        ["MPL-2.0"],
        [],
    ]
    assert {row["license"] for row in result.values()} == {None}


def test_edge_case_rows_with_custom_catalog(spark, at_any_scale):
    catalog_rows = [
        ("Second", "O.N.E."),
        ("First", "one"),
        ("Blank", "..."),
        ("Missing", None),
        (None, "same line"),
    ]
    rows = make_edge_case_rows(*["One!"] * 30)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "license", "digest"
    )
    result = scan_licenses(
        docs_df, create_local_df(spark, catalog_rows, "license string, text string")
    ).collect()
    expected = [
        (doc_id, "First" if text in ("one", "One!") else None) for doc_id, text in rows
    ]
    assert_same_rows(((row.doc_id, row.license) for row in result), expected)
    assert {row.digest for row in result if row.doc_id in (1, 2, 3, 4)} == {
        sha256(b"").hexdigest()
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_license_scan_plan(spark, data_root):
    data_dir = data_root / "sf0.01"
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
        "All rights reserved.": NO_LICENSE[0],
        "Released under the MIT License.": "MIT",
    }
    scan_df = plans.license_scan(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(scan_df))
    expected = {
        doc["doc_id"]: [
            name
            for notice, name in license_by_notice.items()
            if notice in doc["text"].split("\n")
        ]
        for doc in read_table_rows(data_dir, "documents")
    }
    assert (
        any(expected.values())
        and {key: row["notices"] for key, row in collect_by_key(scan_df).items()}
        == expected
    )
