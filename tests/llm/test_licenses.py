"""Licence lookup on restyled and on reworded texts. The copyright holders are made up."""

import random
import textwrap
from importlib import resources

from casecast.llm import queries
from casecast.llm.known_licenses import ALL_RIGHTS_RESERVED, FULL_TEXTS
from casecast.llm.licenses import read_catalog, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def test_matching_ignores_formatting_but_not_wording(spark):
    mit = FULL_TEXTS["MIT"]
    bsd = FULL_TEXTS["BSD-3-Clause"]
    commented = textwrap.indent(textwrap.fill(mit, 24), " * ").replace(
        "sublicense", "sub-licence"
    )
    bulleted = bsd.replace("1.", "*").replace("2.", "(b)").replace("3.", "iii)")
    cases = [
        (
            f"MIT Licence\r\n\r\nCopyright (c) 2031 Ann Example\n\n{mit.upper()}",
            ["MIT"],
            True,
        ),
        (f"/* © Example Ltd\n{commented}\n */", ["MIT"], True),
        (
            f"Copyright 1999 X\nAll rights reserved.\n{bulleted.replace('HOLDER', 'OWNER')}",
            ["BSD-3-Clause"],
            True,
        ),
        (
            f"import x\n\n{FULL_TEXTS['MPL-2.0'].replace('https', 'http')}\n\nx.run()",
            ["MPL-2.0"],
            False,
        ),
        (
            f"{generate_text(0, 40_000)}\nreleased under the MIT licence\nLicensed under CC BY-SA 4.0.",
            ["CC-BY-SA-4.0", "MIT"],
            False,
        ),
        (
            "Some text.\n© 2030 Example. All rights reserved.",
            [ALL_RIGHTS_RESERVED],
            False,
        ),
        (mit.replace("free of charge", "for a fee"), [], False),
        ("This is not released under the MIT License.", [], False),
        *((text, [], False) for text in EDGE_CASE_TEXTS),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [text for text, _, _ in cases])
    )
    rows = scan_licenses(docs).orderBy("doc_id").collect()
    assert [(row.licenses, row.is_license) for row in rows] == [
        case[1:] for case in cases
    ]
    assert [(match.line, match.n_lines) for match in rows[3].matches] == [(3, 3)]
    assert [row.digest is None for row in rows[-5:]] == [True, True, True, False, False]


def test_detects_embedded_multi_paragraph_licenses(spark):
    header = textwrap.indent(FULL_TEXTS["Apache-2.0"], "# ", lambda _: True)
    bsd = FULL_TEXTS["BSD-3-Clause"].replace("copyright holder", "copyright\nowner")
    texts = [
        f"#!/bin/sh\n# Copyright 2030 Example\n{header}\nexit 0",
        f"{generate_text(1, 50)}\n{FULL_TEXTS['MIT']}\n{bsd}\n{generate_text(2, 50)}",
        f"#!/bin/sh\n{header.replace('not use', 'now use')}\nexit 0",
    ]
    script, bundle, reworded = (
        scan_licenses(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert script.matches == [(3, len(header.splitlines()), ["Apache-2.0"])]
    assert (bundle.licenses, bundle.is_license) == (["BSD-3-Clause", "MIT"], False)
    assert reworded.licenses == []


def test_gnu_headers_distinguish_only_from_or_later(spark):
    header = """# Copyright (C) 2030 Ann Example
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
#
# You should have received a copy of the GNU General Public License
# along with this program.  If not, see <http://www.gnu.org/licenses/>.
exit 0"""
    or_later_clause = ", or\n# (at your option) any later version"
    cases = [
        (header, ["GPL-3.0-or-later"]),
        (header.replace("GNU", "GNU Affero"), ["AGPL-3.0-or-later"]),
        (
            header.replace("GNU", "GNU Lesser").replace(" 3 ", " 2.1 "),
            ["LGPL-2.1-or-later"],
        ),
        (
            header.replace("either version 3", "version 2").replace(
                or_later_clause, ""
            ),
            ["GPL-2.0-only"],
        ),
        (header.replace("you can", "you cannot"), []),
    ]
    rows = (
        scan_licenses(make_documents(spark, [text for text, _ in cases]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.licenses for row in rows] == [licenses for _, licenses in cases]


def test_detects_standalone_and_embedded_long_licenses(spark):
    license_ids = """GPL-2.0-only GPL-3.0-only LGPL-2.1-only LGPL-3.0-only GFDL-1.2-only GFDL-1.3-only
    Apache-2.0 MPL-2.0 CC0-1.0 CC-BY-3.0 CC-BY-SA-3.0 CC-BY-SA-4.0 Unlicense""".split()
    license_dir = resources.files("casecast.llm") / "license_texts"
    texts = []
    for license_id in license_ids:
        text = (license_dir / f"{license_id}.txt").read_text(encoding="utf-8")
        texts += [
            text.upper(),
            f"{generate_text(1, 50)}\n{textwrap.indent(text, '// ')}\n{generate_text(2, 50)}",
        ]
    rows = scan_licenses(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row.licenses, row.is_license) for row in rows] == [
        ([license_id], standalone)
        for license_id in license_ids
        for standalone in (True, False)
    ]


def test_finds_every_line_span_in_catalog(spark):
    rng = random.Random(0)
    lines = [rng.choice(["ba", "kilo", "nape" * 5, "sötü" * 9]) for _ in range(120)]
    span_texts = {
        (start + 1, end - start): "".join(lines[start:end])
        for start in range(len(lines))
        for end in range(start + 1, len(lines) + 1)
    }
    catalog_texts = set(
        rng.sample(
            [text for (_, n_lines), text in span_texts.items() if n_lines < 9], 60
        )
    )
    catalog = spark.createDataFrame(
        [("Own", text) for text in catalog_texts], ["license_id", "text"]
    )
    (row,) = scan_licenses(make_documents(spark, ["\n".join(lines)]), catalog).collect()
    assert [match[:2] for match in row.matches] == [
        span for span in span_texts if span_texts[span] in catalog_texts
    ]


def test_empty_catalog_matches_nothing(spark):
    catalog = spark.createDataFrame([], "license_id string, text string")
    assert (
        scan_licenses(make_documents(spark, [FULL_TEXTS["MIT"]]), catalog)
        .first()
        .licenses
        == []
    )


def test_custom_catalog_with_duplicate_blank_and_null_rows(
    spark, tmp_path, either_limits
):
    (tmp_path / "Own-1.0.txt").write_text("Do as you like,\nwhilst it rains.")
    edge_case_rows = [
        ("Twin", "do as you like while it rains"),
        ("Blank", "..."),
        ("Null", None),
        (None, "x"),
    ]
    catalog = read_catalog(spark, str(tmp_path)).union(
        spark.createDataFrame(edge_case_rows * 2)
    )
    texts = ["DO as you like - while it rains!"] * 60 + ["x", "!", None]
    docs = make_documents(spark, texts, [1] * 59 + [None, 2, 3, 4])
    actual = dict(scan_licenses(docs, catalog).select("doc_id", "licenses").collect())
    assert actual == {
        1: ["Own-1.0", "Twin"],
        None: ["Own-1.0", "Twin"],
        2: [],
        3: [],
        4: [],
    }


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()


def test_query_finds_every_document_with_license_notice(spark, sample_dir):
    mentions_df = queries.read(spark, sample_dir).filter(
        "text RLIKE '(?i)licens|rights reserved'"
    )
    detected_df = queries.document_licenses(spark, sample_dir).filter(
        "size(licenses) > 0"
    )
    expected = {row.doc_id for row in mentions_df.collect()}
    assert {row.doc_id for row in detected_df.collect()} == expected != set()
