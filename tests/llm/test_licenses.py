"""Test which text changes affect a licence's digest. The copyright holders are fictional."""

import hashlib
import textwrap

from tellerflow.llm.known_licenses import (
    RIGHTS_RESERVED,
    LICENSE_TEXTS,
    known_licenses,
    read_licenses,
)
from tellerflow.llm.licenses import find_licenses
from tellerflow.llm.queries import document_licenses, read_table
from tests.compare import explain_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.rows import make_df, values


def test_matches_licenses_on_normalized_text(spark):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    header = textwrap.indent(
        "Copyright 2020 Example Ltd.\n\n" + LICENSE_TEXTS["Apache-2.0"],
        "# ",
        lambda line: True,
    )
    spelling_variant = (
        mit.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace("HOLDERS", "OWNERS")
    )
    cases = {
        **{text: ([name], True) for name, text in LICENSE_TEXTS.items()},
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2021 A. Person\r\n© Another\r\n\r\n{mit}": (
            ["MIT"],
            True,
        ),
        textwrap.fill(spelling_variant.upper().replace('"', "“"), 40): (["MIT"], True),
        "Copyright <year> <owner>\nAll rights reserved.\n\n"
        + bsd.replace("1. ", " * "): (["BSD-3-Clause"], True),
        header.replace("http:", "https:") + "\n\nimport os\n": (["Apache-2.0"], False),
        "// SPDX-License-Identifier: ISC\nint x;\nAll rights reserved.": (
            ["ISC", RIGHTS_RESERVED],
            False,
        ),
        "word " * 400_000 + "\nRELEASED!! under the MIT licence": (["MIT"], False),
        mit.replace("free of charge", "for a fee"): ([], False),
        mit + "\nThe Software shall be used for good.": ([], False),
        "Not released under the MIT License.": ([], False),
        "\r" * 500_000: ([], False),
        **dict.fromkeys(EDGE_CASE_TEXTS, ([], False)),
    }
    actual = collect_by_id(
        find_licenses(with_conflicting_columns(documents(spark, list(cases)))),
        "licenses",
        "is_license",
    )
    assert actual == dict(enumerate(cases.values()))


def test_custom_catalog_with_duplicate_and_null_entries(spark):
    catalog_rows = [
        ("B", "Use it."),
        ("A", "use IT"),
        ("A", "use it"),
        (None, "no name"),
        ("C", None),
        ("D", "..."),
    ]
    docs = documents(
        spark, [(1, "Use it!"), (1, "Use it!"), (1, "no name"), (None, None)]
    )
    actual = find_licenses(
        docs, make_df(spark, "license string, text string", catalog_rows)
    )
    empty_digest, unnamed_digest, known_digest = (
        hashlib.sha256(text).hexdigest() for text in (b"", b"noname", b"useit")
    )
    expected = [
        (None, [], empty_digest),
        (1, [], unnamed_digest),
        (1, ["A", "B"], known_digest),
    ]
    assert values(actual, "doc_id", "licenses", "digest") == expected


def test_license_directory_extends_catalog(spark, tmp_path):
    # A fictional licence written for this test.
    terms = "Sample Licence\n\nCopyright (c) 2001 Someone\n\n1. Share it freely.\n\n2. Keep this text with it.\n"
    (tmp_path / "Sample-1.0.txt").write_text(terms)
    (tmp_path / "Empty.txt").write_text("")
    reformatted = "SAMPLE LICENSE\nCopyright 2024 Another\n * Share it\nfreely. * Keep this text with it."
    catalog = known_licenses(spark).union(read_licenses(spark, str(tmp_path)))
    actual = find_licenses(
        documents(spark, [reformatted, LICENSE_TEXTS["MIT"], "Share it freely.", ""]),
        catalog,
    )
    assert collect_by_id(actual, "licenses") == {
        0: ["Sample-1.0"],
        1: ["MIT"],
        2: [],
        3: [],
    }


def test_finds_all_sample_corpus_notices_without_python_udfs(spark, data_dir):
    actual = document_licenses(spark, data_dir)
    docs_with_notices = read_table(spark, data_dir, "documents").filter(
        "text RLIKE '(?i)licen[sc]e|rights reserved'"
    )
    assert values(actual.filter("size(licenses) > 0"), "doc_id") == values(
        docs_with_notices, "doc_id"
    )
    assert (
        "Python" not in explain_plan(actual)
        and explain_plan(actual).count("lower(") == 1
    )
