"""Tests for license detection. All copyright holders are fictional."""

import re
import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from acctlens.llm import queries
from acctlens.llm.license_digests import FULL_TEXT_DIGESTS
from acctlens.llm.license_wordings import MIT, TEXTS, iter_wordings
from acctlens.llm.licenses import digest_licenses, scan_licenses
from acctlens.plans.scratch import create_small_df
from tests.helpers import assert_rows_equal, collect_by_key
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, create_docs_df, read_stored_rows

# Location of the published license texts on Debian-based systems.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def _scan_licenses(spark, texts, catalog_df=None):
    rows_by_id = collect_by_key(
        scan_licenses(create_docs_df(spark, enumerate(texts)), catalog_df), "doc_id"
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_each_known_wording_matches_its_license(spark):
    names, texts = zip(*iter_wordings())
    assert [(row.license, row.scope) for row in _scan_licenses(spark, texts)] == [
        (n, "text") for n in names
    ]


def test_ignores_formatting_copyright_lines_and_spelling_variants(spark):
    commented = textwrap.fill(
        MIT.strip(), 40, initial_indent=" * ", subsequent_indent=" * "
    )
    spelling_variant = MIT.replace("sublicense", "sub-licence").replace(
        "NONINF", "non-inf"
    )
    variants = [
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Ann Author\r\n{MIT.upper()}",
        f"/* © 2031 Some Company\n * All rights reserved.\n{commented}\n */",
        "Copyright <YEAR> <HOLDER>"
        + spelling_variant.replace(" and ", " & ").replace('"', "“"),
    ]
    assert {(row.license, row.scope) for row in _scan_licenses(spark, variants)} == {
        ("MIT", "text")
    }

    bsd = TEXTS["BSD-3-Clause"][0]
    marker_variant = bsd.replace("1.", "(a)").replace("2.", "*").replace("3.", "iii)")
    original_row, variant_row = _scan_licenses(
        spark,
        [bsd, marker_variant.replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")],
    )
    assert (
        original_row[1:] == variant_row[1:] and original_row.license == "BSD-3-Clause"
    )


COPYRIGHT_NOTICES = [
    "Copyright 2024 Acme.",
    "Copyright (c) 2024 Ann Author",
    "© 2019-2024. Acme Co., Ltd. All rights reserved.",
    "Copyright (C) 2024 Dr. J.R. Author Jr. <ann@example.org>",
    "# Copyright 2024 Example.com, Inc. and contributors;",
    "Copyright 2023 Acme Inc. Copyright 2024 Ann Q. Author.",
]


def test_detects_terms_on_same_line_as_copyright_notice(spark):
    license_texts = [
        "Licensed under the MIT License.",
        " ".join(MIT.split()),
        f"\n{MIT}",
    ]
    results = _scan_licenses(
        spark,
        [
            f"{notice} {text}"
            for notice in ["", *COPYRIGHT_NOTICES]
            for text in license_texts
        ],
    )
    expected = [
        (row.digest, "MIT", "text", ["MIT"])
        for row in results[:3] * (len(COPYRIGHT_NOTICES) + 1)
    ]
    # In this case, stripping the copyright notice leaves "All rights reserved" alone on its line.
    expected[11][3].insert(0, "LicenseRef-All-Rights-Reserved")
    assert [row[1:] for row in results] == expected


def test_license_takes_precedence_over_all_rights_reserved(spark):
    notice = "Copyright 2024 Acme. All rights reserved."
    results = _scan_licenses(
        spark, [notice, f"{notice}\n\nLicensed under the MIT License.\nprint()"]
    )
    assert [row.license for row in results] == ["LicenseRef-All-Rights-Reserved", "MIT"]


def test_digest_excludes_only_the_copyright_notice(spark):
    texts = ["No resale.", "Copyright 2024 Acme Inc. No resale.", "© 2024 Ann. " * 9000]
    without_notice, with_notice, notices_only, restricted = _scan_licenses(
        spark, [*texts, f"{texts[1]}\n{MIT.strip()}"]
    )
    assert (
        without_notice.digest == with_notice.digest
        and notices_only.digest == sha256().hexdigest()
    )
    assert restricted.scope != "text"


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="the system has no licence texts"
)
def test_known_digests_match_published_texts(spark):
    texts, expected = [], []
    for name, digests in FULL_TEXT_DIGESTS.items():
        text = (
            SYSTEM_LICENSES / re.sub(r"(\.0)?-only|-1\.0-Perl", "", name)
        ).read_text()
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        texts += dict.fromkeys([text.replace("[yyyy]", "2031"), terms + end, terms])
        expected += [(digest, name, "text") for digest in digests]
    assert [row[1:4] for row in _scan_licenses(spark, texts)] == expected


def test_wrapping_does_not_turn_references_into_list_markers(spark):
    terms = "Under section 7. You may (a) copy it, (ii) sell it, or (3) use version 2. That is all."
    results = _scan_licenses(
        spark, [textwrap.fill(terms, width) for width in range(8, 90)]
    )
    assert len({row.digest for row in results}) == 1


def test_allows_custom_copyright_holder_in_disclaimer(spark):
    bsd = TEXTS["BSD-3-Clause"][0]
    with_holder_name = re.sub(r"(?i)the copyright holders?", "Some Company, Inc.", bsd)
    reversed_terms = with_holder_name.replace("without specific", "with specific")
    assert [
        row.license for row in _scan_licenses(spark, [with_holder_name, reversed_terms])
    ] == ["BSD-3-Clause", None]


def test_modified_terms_do_not_match(spark):
    modified_texts = [
        MIT.replace("free of charge", "for a fee"),
        MIT + "The Software shall be used for Good, not Evil.",
        MIT[: len(MIT) // 2],
        "Not released under the MIT License.",
    ]
    assert [row[2:] for row in _scan_licenses(spark, modified_texts)] == [
        (None, None, [])
    ] * 4


def test_detects_embedded_notices(spark):
    header = textwrap.indent(TEXTS["MPL-2.0"][0].strip(), "# ")
    code_row, long_text_row = _scan_licenses(
        spark,
        [
            f"import this\n\n{header}\n#\n# SPDX-License-Identifier: Apache-2.0\nprint()",
            f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.",
        ],
    )
    assert code_row[2:] == ("MPL-2.0", "paragraph", ["Apache-2.0", "MPL-2.0"])
    assert long_text_row[2:] == ("CC-BY-NC-4.0", "line", ["CC-BY-NC-4.0"])


def test_matches_custom_catalog_without_broadcast(spark, as_if_huge):
    entries = [("B", "Do as you like."), ("A", "do as you LIKE")]
    entries += [("C", "..."), (None, "x"), ("D", None)]
    catalog_df = digest_licenses(
        create_small_df(spark, entries, "license string, text string")
    )
    results = _scan_licenses(spark, ["Do as\nyou like!", "", "x"], catalog_df)
    assert [row[2:] for row in results] == [
        ("A", "text", ["A", "B"]),
        *[(None, None, [])] * 2,
    ]


def test_edge_case_rows_are_deduplicated_by_id_and_digest(odd_docs):
    def compute_digest(text):
        return sha256(
            " ".join(re.findall(r"\w+", (text or "").lower())).encode()
        ).hexdigest()

    distinct_rows = {(doc_id, compute_digest(text)) for doc_id, text in EDGE_CASE_ROWS}
    assert_rows_equal(
        scan_licenses(odd_docs), ((*row, None, None, []) for row in distinct_rows)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert scan_licenses(no_docs).collect() == []


def test_detects_all_sample_notices_without_python_udfs(spark, sample_dir, plans):
    result_df = queries.license_scan(spark, sample_dir)
    docs = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    notice_pattern = re.compile(
        r"(?im)^(all rights reserved|.*(licens|releas)ed under .*)\.$"
    )
    assert_rows_equal(
        result_df.selectExpr("doc_id", "license IS NOT NULL"),
        ((doc_id, bool(notice_pattern.search(text))) for doc_id, text in docs),
    )
    assert not re.search("Python|Arrow|Pandas", plans(result_df))
