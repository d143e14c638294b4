import hashlib
import textwrap

from crewledger.llm.jobs import document_licenses
from crewledger.llm.known_licenses import (
    LICENSE_TEXTS,
    RIGHTS_RESERVED,
    read_full_license_texts,
    list_license_variants,
)
from crewledger.llm.licenses import read_catalog, scan_licenses
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    table,
    add_conflicting_columns,
)

MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]


def test_identifies_every_known_license_variant(spark):
    names, texts = zip(*list_license_variants())
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    assert tuple(rows[doc_id].text_license for doc_id in range(len(texts))) == names


def test_matching_ignores_formatting_but_not_wording(spark):
    # The copyright holders are fictional.
    expected_by_text = {
        f"MIT Licence\n\nCopyright (c) 2031 Ann Example\n{MIT}": "MIT",
        textwrap.indent(textwrap.fill(MIT.upper(), 37), " * ").replace(
            "\n", "\r\n"
        ): "MIT",
        MIT.replace("sublicense", "sublicence").replace(
            "software and", "software &"
        ): "MIT",
        f"© Example Ltd.\nAll rights reserved.\n{BSD}".replace(
            "HOLDER", "OWNER"
        ): "BSD-3-Clause",
        BSD.replace("1.", "*").replace("2.", "(b)").replace('"', "”"): "BSD-3-Clause",
        MIT.replace("free of charge", "for a fee"): None,
        f"{MIT}\nThe Software shall not be used for evil.": None,
        MIT[:-200]: None,
    }
    rows = collect_by_id(scan_licenses(documents(spark, expected_by_text)))
    assert [
        rows[doc_id].text_license for doc_id in range(len(expected_by_text))
    ] == list(expected_by_text.values())


def test_digest_is_sha256_of_normalized_text(spark):
    row = scan_licenses(
        documents(spark, ["Copyright 2031 X\n1. The LICENCE,\n\nof Ça!"])
    ).first()
    assert row.digest == hashlib.sha256("the license of ça".encode()).hexdigest()


def test_matches_notices_as_whole_lines_and_paragraphs(spark):
    expected_by_notice = {
        "Released under the MIT License.": ["MIT"],
        "This work is licensed under the GNU General Public Licence, version 3.": [
            "GPL-3.0"
        ],
        "Licensed under CC BY-NC 4.0.\n// SPDX-License-Identifier: ISC": [
            "CC-BY-NC-4.0",
            "ISC",
        ],
        "Copyright 2031 Example. All rights reserved.": [RIGHTS_RESERVED],
        f"\n{LICENSE_TEXTS['MPL-2.0']}\n": ["MPL-2.0"],
        "It was never released under the MIT License.": [],
    }
    texts = [
        f"{generate_text(0, 30_000)}\n{notice}\n{generate_text(1)}"
        for notice in expected_by_notice
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [rows[doc_id].licenses for doc_id in range(len(texts))] == list(
        expected_by_notice.values()
    )
    assert all(row.text_license is None for row in rows.values())


def test_identifies_full_license_texts(spark):
    names = [
        "Apache-2.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-2.1",
        "MPL-2.0",
        "CC0-1.0",
        "CC-BY-SA-4.0",
    ]
    texts = [
        textwrap.indent(read_full_license_texts()[name].upper(), "# ") for name in names
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [rows[doc_id].text_license for doc_id in range(len(texts))] == names


def test_detects_multi_paragraph_licenses_in_longer_documents(spark):
    # The modified and truncated license texts are synthetic.
    expected_by_variant = {
        MIT: ["MIT"],
        BSD: ["BSD-3-Clause"],
        LICENSE_TEXTS["BSD-2-Clause"] + MIT: ["BSD-2-Clause", "MIT"],
        textwrap.indent(LICENSE_TEXTS["Apache-2.0"], "// "): ["Apache-2.0"],
        read_full_license_texts()["LGPL-3.0"]: ["LGPL-3.0"],
        MIT.replace("free of charge", "for a fee"): [],
        MIT[:-200]: [],
    }
    texts = [
        f"{generate_text(0)}\n\n{variant}\n\n{generate_text(1)}"
        for variant in expected_by_variant
    ]
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    assert [rows[doc_id].licenses for doc_id in range(len(texts))] == list(
        expected_by_variant.values()
    )
    assert all(row.text_license is None for row in rows.values())


def test_joins_custom_catalog_without_broadcast(spark, tmp_path, small_groups):
    for name, text in {
        "B": "Do as you please.",
        "A": "do as you please",
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs = documents(spark, ["DO AS YOU PLEASE!"] * 30 + ["", MIT])
    rows = collect_by_id(scan_licenses(docs, read_catalog(spark, str(tmp_path))))
    assert [rows[doc_id].text_license for doc_id in range(32)] == ["A"] * 30 + [
        None,
        None,
    ]


def test_handles_edge_case_rows(spark):
    docs = table(
        spark, [(1, None), (2, ""), (None, MIT), (3, MIT), (3, MIT), (3, "other")]
    )
    result = scan_licenses(add_conflicting_columns(docs, "digest", "lines")).select(
        "doc_id", "text_license"
    )
    expected = [(1, None), (2, None), (None, "MIT"), (3, "MIT"), (3, None)]
    assert sorted(map(tuple, result.collect()), key=str) == sorted(expected, key=str)
    assert scan_licenses(documents(spark, [])).collect() == []


def test_job_covers_every_document_without_python_udfs(spark, sample_firm):
    result = document_licenses(spark, sample_firm)
    assert (
        result.count() == spark.read.parquet(f"{sample_firm}/documents.parquet").count()
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
