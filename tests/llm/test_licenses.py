import hashlib
import textwrap
from pathlib import Path

import pytest

from mirqam.llm import queries
from mirqam.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    LONG_TEXT_DIGESTS,
    iter_license_texts,
)
from mirqam.llm.licenses import scan_licenses
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_rows_equal, get_physical_plan, collect_tuples

DOCS_SCHEMA = "doc_id long, text string"
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": ALL_RIGHTS_RESERVED,
}


def get_license_text(license_id):
    return next(
        text for known_id, text in iter_license_texts() if known_id == license_id
    )


def test_license_matching_depends_only_on_normalized_wording(table):
    # The copyright holders are fictitious.
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    commented = "\n".join(f" * {line}" for line in textwrap.wrap(mit.upper(), 23))
    respelled = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    bsd_owner_variant = bsd.replace("HOLDER", "OWNER")
    bsd_named_holder = bsd.replace("the copyright holder", "Acme,\nInc.").replace(
        "COPYRIGHT HOLDER", "REGENT"
    )
    cases = [
        (bsd_named_holder, True, ["BSD-3-Clause"]),
        (
            bsd_named_holder.replace(
                "Acme", "Acme, who forbids any sale of this software, "
            ),
            False,
            [],
        ),
        (
            f"MIT License\n\nCopyright (c) 2031 Jane Q. Doe, Acme Inc. Labs\n{mit}",
            True,
            ["MIT"],
        ),
        (f"/*\r\n * © Acme\r\n{commented}\n */", True, ["MIT"]),
        (respelled, True, ["MIT"]),
        (f"Copyright 2020 Acme. {' '.join(mit.split())}", True, ["MIT"]),
        (
            f"Copyright 1999 Acme\nAll rights reserved.\n{bsd_owner_variant}",
            True,
            ["BSD-3-Clause"],
        ),
        (f"import os\n\n{commented}\n\nprint(1)", False, ["MIT"]),
        (mit.replace("free of charge", "for a fee"), False, []),
        (f"{mit} The Software shall be used for Good.", False, []),
        (f"Copyright 2020 Acme. Commercial use is forbidden.{mit}", False, []),
        (
            "Text.\nCopyright 2020 Acme, all rights reserved",
            False,
            [ALL_RIGHTS_RESERVED],
        ),
        ("x " * 300_000 + "\n# SPDX-License-Identifier: MPL-2.0", False, ["MPL-2.0"]),
        ("It was never released under the MIT License.", False, []),
    ]
    docs_df = table(
        [(doc_id, case[0]) for doc_id, case in enumerate(cases)], DOCS_SCHEMA
    )
    result_df = (
        scan_licenses(docs_df).orderBy("doc_id").select("is_license_text", "licenses")
    )
    assert collect_tuples(result_df) == [case[1:] for case in cases]


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs Debian's folder of licence texts"
)
def test_matches_long_licenses_by_digest(table):
    license_ids = sorted({license_id for license_id, _ in LONG_TEXT_DIGESTS})
    cases = []
    for license_id in license_ids:
        filename = (
            license_id.removesuffix("-1.0-Perl")
            .removesuffix(".0-only")
            .removesuffix("-only")
        )
        text = (SYSTEM_LICENSES / filename).read_text()
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        commented = "".join(f"# {line}\r\n" for line in text.splitlines())
        # The copyright holder is fictitious.
        with_copyright = "Copyright 2031 Acme\n\n" + text.replace("license", "licence")
        cases += [
            (variant, [license_id])
            for variant in (text, terms + end_marker, terms, commented, with_copyright)
        ]
        cases.append((text.replace(" not ", " ", 1), None))
    docs_df = table(
        [(doc_id, text) for doc_id, (text, _) in enumerate(cases)], DOCS_SCHEMA
    )
    result_df = (
        scan_licenses(docs_df).filter("is_license_text").select("doc_id", "licenses")
    )
    assert_rows_equal(
        result_df,
        [(doc_id, expected) for doc_id, (_, expected) in enumerate(cases) if expected],
    )


def test_catalog_accepts_digest_in_place_of_text(table):
    docs_df = table(
        [(1, "Do as you like."), (2, "DO AS YOU LIKE"), (3, "Ask first."), (4, "")],
        DOCS_SCHEMA,
    )
    digest = hashlib.sha256(b"do as you like").hexdigest()
    catalog_rows = [
        ("A", None, digest),
        ("B", "Ask first!", digest),
        ("C", None, "?"),
        ("D", None, ""),
    ]
    result_df = scan_licenses(
        docs_df, table(catalog_rows, "license string, text string, digest string")
    )
    assert_rows_equal(
        result_df.select("doc_id", "licenses"),
        [(1, ["A"]), (2, ["A"]), (3, ["B"]), (4, [])],
    )


def test_detects_license_notices_in_sample_documents(spark, sample_dir, documents):
    expected = [
        (
            doc["doc_id"],
            sorted(
                {NOTICES[line] for line in doc["text"].split("\n") if line in NOTICES}
            ),
        )
        for doc in documents
    ]
    assert {
        license_id for _, license_ids in expected for license_id in license_ids
    } == set(NOTICES.values())
    assert_rows_equal(
        queries.document_licenses(spark, sample_dir).select("doc_id", "licenses"),
        expected,
    )


def test_handles_edge_cases_when_catalog_is_too_large_to_broadcast(table, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    catalog_rows = [
        ("A", "Do as you like."),
        ("B", "DO AS YOU LIKE"),
        ("B", "do as you like"),
    ]
    catalog_rows += [("C", None), ("D", "..."), (None, "other words")]
    rows = [(1, "do, as you like!")] * 3 + [
        (1, "other words"),
        (None, None),
        (None, ""),
        (2, "?"),
    ]
    result_df = scan_licenses(
        with_clashing_columns(table(rows, DOCS_SCHEMA)),
        table(catalog_rows, "license string, text string"),
        max_broadcast_digests=0,
    )
    matched_digest, unmatched_digest, empty_digest = (
        hashlib.sha256(words).hexdigest()
        for words in (b"do as you like", b"other words", b"")
    )
    expected = [
        (1, matched_digest, True, ["A", "B"], 3),
        (1, unmatched_digest, False, [], 1),
        (None, empty_digest, False, [], 2),
        (2, empty_digest, False, [], 1),
    ]
    assert "hashpartitioning(digest" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, expected)
