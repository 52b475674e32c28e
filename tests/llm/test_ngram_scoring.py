from __future__ import annotations

from math import log10
from random import Random

import pytest

from staylake.llm import queries
from staylake.llm.ngram_scoring import score_documents
from staylake.sql_specs import sql_spec
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import with_conflicting_columns, make_documents, random_text
from tests.rows import row_multiset


def test_scores_match_sql_spec_regardless_of_block_size_and_fan_out(spark, corpus_dir):
    expected = run_sql(sql_spec("backoff_scores"), corpus_dir)
    assert_same_rows(queries.backoff_scores(spark, corpus_dir), expected)
    docs = queries.read_documents(spark, corpus_dir).repartition(3)
    assert_same_rows(score_documents(docs, block_bytes=9000, fan_out_bits=1), expected)


def test_backoff_levels_match_hand_computed_scores(spark):
    docs = make_documents(
        spark, [(1, "A b, c d a new"), (2, "a b c"), (3, "a b x c d")]
    )
    scored_row = score_documents(docs).filter("doc_id = 1").first()
    word_scores = [2 / 8, 2 / 2, 1 / 2, 0.4 * 1 / 2, 0.4**2 * 2 / 8, 0.4**3 / 8]
    assert scored_row[1:] == pytest.approx(
        (6, 1, sum(map(log10, word_scores)), 10 ** -(sum(map(log10, word_scores)) / 6))
    )


def test_shuffled_text_has_higher_perplexity_than_fluent_text(spark):
    rng = Random(1)
    phrases = [random_text(rng, 5) for _ in range(20)]
    texts = [" ".join(rng.choices(phrases, k=10)) for _ in range(40)]
    texts[0] = " ".join(rng.sample(texts[0].split(), 50))
    worst, second_worst = (
        score_documents(make_documents(spark, enumerate(texts)), order=5)
        .orderBy("perplexity")
        .tail(2)[::-1]
    )
    assert worst.doc_id == 0 and worst.perplexity > 10 * second_worst.perplexity


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, " ?! "),
        (None, "x y z"),
        (None, "x y z"),
        (3, "spam " * 400_000),
    ]
    scored_df = score_documents(with_conflicting_columns(make_documents(spark, rows)))
    assert row_multiset(
        scored_df.selectExpr(
            "doc_id", "n_words", "n_matched", "isnull(perplexity)"
        ).collect()
    ) == row_multiset(
        [
            (1, 0, 0, True),
            (2, 0, 0, True),
            (None, 3, 1, False),
            (None, 3, 1, False),
            (3, 400_000, 0, False),
        ]
    )
    assert row_multiset(
        score_documents(make_documents(spark, [(1, "")]))
    ) == row_multiset([(1, 0, 0, 0.0, None)])
    assert score_documents(make_documents(spark, [])).isEmpty()
