from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from staylake.llm.license_expressions import MalformedExpression, evaluate, to_postfix
from staylake.llm.license_scan import find_licenses
from staylake.llm.queries import license_labels
from staylake.sql_specs import sql_spec
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import with_conflicting_columns, make_documents
from tests.rows import row_multiset


def combined(parts: tuple) -> tuple[str, float]:
    (left, left_score), operator, (right, right_score) = parts
    return f"({left} {operator} {right})", (min if operator == "OR" else max)(
        left_score, right_score
    )


EXPRESSIONS = st.recursive(
    st.sampled_from(
        [
            ("CC0-1.0", 0.0),
            ("MIT", 0.2),
            ("GPL-2.0+ WITH Any-exception", 0.4),
            ("LicenseRef-x", 1.0),
        ]
    ),
    lambda parts: st.tuples(parts, st.sampled_from(["AND", "OR"]), parts).map(combined),
)


@search_settings(deadline=None, derandomize=True, database=None)
@given(EXPRESSIONS)
def test_nested_expressions_evaluate_to_expected_restriction_score(example):
    text, expected_score = example
    postfix, end = to_postfix(text)
    assert (evaluate(postfix)[1], end) == (expected_score, len(text))


@pytest.mark.parametrize(
    ("text", "postfix"),
    [
        ("a OR b AND c WITH d", "a b c d WITH AND OR"),
        ("a and b or c", "a b AND c OR"),
        ("(a OR b)AND c */", "a b OR c AND"),
        ("GPL-2.0+. See the file", "GPL-2.0+"),
        ("a\nOR b", "a"),
        ("(" * 5000 + "a" + ")" * 5001, "a"),
    ],
    ids=range(6),
)
def test_operator_precedence_and_expression_boundaries(text, postfix):
    assert to_postfix(text)[0] == postfix.split()


@pytest.mark.parametrize(
    "text", ["", "OR a", "a AND", "(a", "()", "(a OR b) WITH c", "a WITH b WITH c"]
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(MalformedExpression):
        evaluate(to_postfix(text)[0])


def test_handles_notices_spdx_tags_and_edge_case_rows(spark):
    cases = [
        (None, 0, "", 0.0),
        ("", 0, "", 0.0),
        ("We admit licenses are dull.", 5, "", 0.0),
        ("GNU Lesser General\n * Public License", 5, "gpl,lgpl", 0.4),
        ("CC BY-NC 4.0", 5, "cc-by,cc-by-nc", 0.8),
        (
            "é // SPDX-License-Identifier: GPL-3.0-only OR (MIT AND Apache-2.0)",
            14,
            "apache,gpl,mit",
            0.2,
        ),
        ("SPDX-License-Identifier: MIT AND\nmore", 6, "unknown", 1.0),
        ("word " * 500_000 + "All rights reserved", 500_003, "reserved", 1.0),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text) for text, *_ in cases * 2])
    )
    result_df = find_licenses(docs).selectExpr(
        "n_words", "array_join(licenses, ',')", "restriction"
    )
    assert row_multiset(result_df.collect()) == row_multiset(
        case[1:] for case in cases * 2
    )
    assert find_licenses(docs.limit(0)).isEmpty()


def test_base_notices_match_sql_spec(spark, corpus_dir):
    expected = run_sql(sql_spec("base_license_notices"), corpus_dir)
    assert "cc-by,gpl,reserved" in expected["base_labels"].to_pylist()
    assert_same_rows(
        license_labels(spark, corpus_dir).select(expected.column_names), expected
    )
