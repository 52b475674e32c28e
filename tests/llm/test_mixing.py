from __future__ import annotations

from random import Random

import numpy as np
import pytest

from staylake.llm.mixing import mix, rake, sample_mixture, with_topics
from staylake.llm.queries import raked_mixture
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    apply_random_edits,
    random_text,
)
from tests.rows import row_multiset


@pytest.fixture
def lopsided(spark):
    """Return a skewed corpus with one dominant source and language correlated with source."""
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'site ' || id END AS source",
        "if(pmod(hash(id), if(id % 10 < 7, 5, 2)) = 0, 'de', 'en') AS lang",
        "pmod(hash(id, 1), 3) AS topic",
        "1 + pmod(hash(id, 2), 50) AS n_tokens",
    )


def token_shares(pdf, margin: str, weight_col: str) -> dict:
    tokens = (pdf.n_tokens * pdf[weight_col]).groupby(pdf[margin]).sum()
    return (tokens / tokens.sum()).to_dict()


def test_raking_matches_target_margins_and_preserves_odds_ratio():
    tokens = np.array([400.0, 300, 200, 100])
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    a, b, c, d = tokens * rake(
        tokens, levels, [np.array([50.0, 50]), np.array([30.0, 70])]
    )
    assert (a + b, c + d, a + c, a * d / (b * c)) == pytest.approx(
        (50, 50, 30, 2 / 3), rel=1e-5
    )


def test_raking_warns_and_returns_probabilities_for_infeasible_targets(caplog):
    levels = np.array([0, 1])
    probabilities = rake(
        np.array([100.0, 100]),
        [levels, levels],
        [np.array([90.0, 10]), np.array([10.0, 90])],
    )
    assert probabilities == pytest.approx([0.9, 0.1]) and "cannot meet" in caplog.text


def test_sample_matches_source_language_and_topic_targets(lopsided):
    targets = {
        "source": {"web": 0.5, "books": 0.35},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {0: 0.5, 1: 0.3},
    }
    mixed_pdf = mix(lopsided, targets, keep_share=0.25).toPandas()
    assert (mixed_pdf.n_tokens * mixed_pdf.probability).sum() == pytest.approx(
        0.25 * mixed_pdf.n_tokens.sum(), rel=1e-4
    )
    for margin, expected in targets.items():
        for weight_col, tolerance in (("probability", 1e-4), ("sampled", 0.02)):
            actual = token_shares(mixed_pdf, margin, weight_col)
            assert {level: actual[level] for level in expected} == pytest.approx(
                expected, abs=tolerance
            )
    repartitioned_sample_df = mix(
        lopsided.repartition(3), targets, keep_share=0.25
    ).where("sampled")
    assert row_multiset(repartitioned_sample_df, "doc_id") == row_multiset(
        zip(mixed_pdf.doc_id[mixed_pdf.sampled])
    )


def test_undersized_source_is_fully_retained_and_zero_share_sources_are_dropped(
    lopsided,
):
    mixed_pdf = mix(
        lopsided, {"source": {"web": 0.1, "books": 0.9}}, keep_share=0.4
    ).toPandas()
    assert mixed_pdf.probability[mixed_pdf.source == "books"].min() > 0.999
    assert not mixed_pdf.sampled[mixed_pdf.source.str.startswith("site")].any()
    assert (mixed_pdf.n_tokens * mixed_pdf.probability).sum() == pytest.approx(
        0.4 * mixed_pdf.n_tokens.sum(), rel=1e-3
    )
    with pytest.raises(ValueError, match="colour"):
        mix(lopsided, {"colour": {}})


def test_defaults_to_temperature_sampling_without_targets(spark, samples):
    mixed_pdf = raked_mixture(spark, str(samples / "sf0.01")).toPandas().assign(whole=1)
    for margin in ("source", "lang", "topic"):
        weights = {
            level: share**0.5
            for level, share in token_shares(mixed_pdf, margin, "whole").items()
        }
        expected = {
            level: weight / sum(weights.values()) for level, weight in weights.items()
        }
        assert token_shares(mixed_pdf, margin, "probability") == pytest.approx(
            expected, abs=1e-4
        )


def test_temperature_sampling_weights_thousands_of_small_sources_individually(lopsided):
    mixed_pdf = mix(lopsided, keep_share=0.05).toPandas().assign(whole=1)
    token_counts = mixed_pdf.groupby("source").n_tokens.sum()
    assert len(token_counts) == 4002
    # Sources with at most six tokens cannot meet their targets, so the shortfall is redistributed to the others.
    budget = 0.05 * token_counts.sum()
    is_undersized = token_counts <= 6
    scale = (budget - token_counts[is_undersized].sum()) / (
        token_counts[~is_undersized] ** 0.5
    ).sum()
    assert 6 < scale**2 < 7
    expected = token_counts.where(is_undersized, scale * token_counts**0.5) / budget
    assert token_shares(mixed_pdf, "source", "probability") == pytest.approx(
        expected.to_dict(), rel=1e-6
    )


@pytest.mark.parametrize("margin", ["source", "lang"])
def test_rare_and_null_levels_are_weighted_individually(spark, margin):
    token_counts = (
        {"hot": 3333, None: 20}
        | {f"small {n}": 40 for n in range(100)}
        | {f"rare {n}": 1 for n in range(2647)}
    )
    docs = spark.createDataFrame(
        list(token_counts.items()), "level string, n_tokens long"
    ).selectExpr(
        "*",
        "0L AS doc_id",
        "'' AS text",
        "'web' AS source",
        "'en' AS lang",
        "0 AS topic",
    )
    probabilities = dict(
        mix(docs.withColumn(margin, docs.level))
        .select("level", "probability")
        .collect()
    )
    # Rare levels are fully retained. The others split the rest of the 5,000-token budget in proportion to sqrt(size).
    scale = (5000 - 2647) / (3333**0.5 + 20**0.5 + 100 * 40**0.5)
    assert probabilities == pytest.approx(
        {level: min(1, scale / size**0.5) for level, size in token_counts.items()},
        rel=1e-5,
    )


def test_join_based_raking_matches_in_memory_raking(lopsided):
    docs = lopsided.replace("books", None, "source")
    in_memory, join_based = (
        dict(mix(docs, **options).select("doc_id", "probability").collect())
        for options in ({}, {"cells_in_memory": 0})
    )
    assert len(join_based) == 40_000 and join_based == pytest.approx(
        in_memory, rel=1e-9
    )


def test_similar_texts_usually_get_same_topic(spark):
    rng = Random(1)
    texts = [random_text(rng, 200) for _ in range(100)]
    docs = make_documents(
        spark,
        enumerate(texts + [apply_random_edits(rng, text, 3).upper() for text in texts]),
    )
    topics = [row.topic for row in sorted(with_topics(docs).collect())]
    assert (
        set(topics) == set(range(8))
        and np.equal(topics[:100], topics[100:]).mean() > 0.6
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "long " * 700_000, "en", "web"),
        *[(None, f"text {n}") for n in range(40)] * 2,
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    mixed_rows = mix(with_topics(docs), temperature=1).collect()
    probability_counts = row_multiset(
        (row.n_tokens, round(row.probability, 3)) for row in mixed_rows
    )
    assert probability_counts == {(0, 0.5): 2, (700_000, 0.5): 1, (2, 0.5): 80}
    sample_df = sample_mixture(docs, temperature=1)
    assert sample_df.columns == docs.columns
    assert set(
        row_multiset(
            sample_df.where("doc_id IS NULL AND topic = 'theirs'"), "text"
        ).values()
    ) == {2}
    assert sample_mixture(docs.limit(0)).isEmpty()
