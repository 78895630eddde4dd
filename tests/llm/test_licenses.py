"""Tests for license notices, SPDX tags and license expressions, using synthetic notices."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash.llm.license_expressions import (
    PERMISSIVENESS,
    MalformedExpression,
    evaluate,
    family,
    to_postfix,
    tokenize_from,
)
from tablewash.llm.licenses import (
    NOTICES,
    DEFAULT_PERMISSIVENESS,
    LicenseScanner,
    scan_licenses,
)
from tests.llm.prose import EDGE_CASE_TEXTS, make_documents

SCANNER = LicenseScanner(NOTICES)


def alternatives(operands):
    """Return a strategy for (expression, expected value) pairs, where each expression is an OR of ANDs."""
    groups = st.lists(
        st.lists(operands, min_size=1, max_size=3), min_size=1, max_size=3
    )
    return groups.map(
        lambda clauses: (
            "("
            + " or ".join(" and ".join(text for text, _ in terms) for terms in clauses)
            + ")",
            max(min(value for _, value in terms) for terms in clauses),
        )
    )


@given(
    st.recursive(
        st.sampled_from(list(PERMISSIVENESS.items())), alternatives, max_leaves=20
    )
)
def test_expressions_respect_precedence_and_parentheses(case):
    text, expected = case
    assert evaluate(to_postfix(tokenize_from(text))).openness == expected


def test_with_operator_has_highest_precedence():
    postfix = to_postfix(
        tokenize_from(
            "mit and gpl-2.0+ with classpath-exception-2.0 or agpl-3.0 */ and more"
        )
    )
    assert postfix == [
        "mit",
        "gpl-2.0+",
        "classpath-exception-2.0",
        "with",
        "and",
        "agpl-3.0",
        "or",
    ]
    assert evaluate(postfix) == (PERMISSIVENESS["lgpl"], {"mit", "gpl", "agpl"})
    assert (
        evaluate(to_postfix(tokenize_from("gpl-3.0 with unheard-of"))).openness
        == PERMISSIVENESS["gpl"]
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "mit or",
        "or mit",
        "(mit",
        "()",
        "(mit bsd)",
        "(mit or bsd) with x",
        "mit with (x)",
        "mit with x with y",
    ],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(MalformedExpression):
        to_postfix(tokenize_from(text))


def test_deeply_nested_parentheses_do_not_hit_recursion_limit():
    assert to_postfix(tokenize_from("(" * 50_000 + "mit" + ")" * 50_000)) == ["mit"]


def test_maps_license_ids_to_families():
    license_ids = [
        "cc-by-4.0",
        "cc-by-nc-sa-4.0",
        "cc0-1.0",
        "lgpl-2.1-only",
        "gplv3",
        "mitten",
        "licenseref-own",
    ]
    assert list(map(family, license_ids)) == [
        "cc-by",
        "cc-by-nc",
        "public-domain",
        "lgpl",
        "gpl",
        "other",
        "other",
    ]


@given(
    st.lists(
        st.sampled_from(
            ["cc", "CC", "by", "nc", "all", "rights", "reserved", "bye", "écc"]
        )
    ),
    st.data(),
)
def test_finds_all_occurrences_of_notice_phrases(words, data):
    text = "".join(
        word + data.draw(st.sampled_from([" ", "-", ".\n", "_"])) for word in words
    )
    lowercased = [word.lower() for word in words]
    expected = {
        (position, phrase, label)
        for phrase, label in NOTICES.items()
        for position in range(len(words))
        if lowercased[position : position + len(phrase.split())] == phrase.split()
    }
    scan = SCANNER.scan(text.encode())
    assert (scan.n_words, sorted(scan.notices)) == (len(words), sorted(expected))


@pytest.mark.parametrize(
    ("text", "labels", "decider"),
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by", "cc-by-nc"], "cc-by-nc"),
        ("the GNU Lesser General Public License", ["gpl", "lgpl"], "lgpl"),
        (
            "the MIT License or, at your option, the General Public License",
            ["gpl", "mit"],
            "mit",
        ),
        (
            "MIT License or Apache License. All rights reserved.",
            ["apache", "mit", "reserved"],
            "reserved",
        ),
        (
            "é /* SPDX-License-Identifier: (GPL-2.0 OR BSD-3-Clause) AND MPL-2.0 */",
            ["bsd", "gpl", "mpl"],
            "mpl",
        ),
        (
            "SPDX-License-Identifier: MIT\nor so\nSPDX-License-Identifier: AGPL-3.0",
            ["agpl", "mit"],
            "agpl",
        ),
        (
            "SPDX-License-Identifier: (MIT OR\nApache License",
            ["apache", "malformed-tag"],
            "apache",
        ),
    ],
)
def test_combines_findings_into_single_score(text, labels, decider):
    scan = SCANNER.scan(text.encode())
    assert (scan.labels, scan.score) == (labels, PERMISSIVENESS[decider])


def test_handles_edge_case_rows(spark):
    docs = make_documents(
        spark, [*EDGE_CASE_TEXTS, "word " * 100_000 + "all rights reserved"]
    ).withColumn("Labels", F.lit(1))
    *edge_case_rows, long_row, duplicate_row = (
        scan_licenses(docs.union(docs)).orderBy("doc_id").collect()
    )
    assert [row[3:] for row in edge_case_rows] == [
        ([], [], [], DEFAULT_PERMISSIVENESS)
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert long_row == duplicate_row
    assert long_row[2:] == (
        100_003,
        [(100_000, "all rights reserved", "reserved")],
        ["reserved"],
        ["reserved"],
        0.0,
    )
