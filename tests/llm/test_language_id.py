from __future__ import annotations

import re
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from staylake.llm import language_id
from staylake.llm.language_id import (
    Landmarks,
    fit_languages,
    identify_languages,
    filter_known_languages,
)
from staylake.llm.queries import predicted_languages
from tests.llm.corpus import with_conflicting_columns, make_documents, random_text
from tests.rows import row_multiset

ALPHABETS = {"one": "aeklmnst", "two": "aeobdgrs", "greek": "αβγδεζηθ"}


def spectrum(text: str) -> set[bytes]:
    normalized = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    return {
        normalized[start : start + size]
        for size in range(1, 5)
        for start in range(len(normalized) - size + 1)
    }


@pytest.mark.parametrize("small_blocks", [False, True])
def test_kernel_matches_ngram_cosine_similarity(monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(language_id, "_CHUNK_BYTES", 7)
        monkeypatch.setattr(language_id, "_MATRIX_CELLS", 256 * 5)
    rng = Random(1)
    passages = [random_text(rng, 12, "abcdé") for _ in range(9)]
    texts = ["", "?!", "zz", "ÉA,  b!! c", *passages[:2], random_text(rng, 90, "abcxé")]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(spectrum, passages)]
        for a in map(spectrum, texts)
    ]
    np.testing.assert_allclose(
        Landmarks(pa.array(passages)).kernel(pa.array(texts)), expected
    )


def test_classifies_held_out_documents_without_label_leakage(spark, samples, tmp_path):
    docs_pdf = pq.read_table(samples / "sf0.01" / "documents.parquet").to_pandas()
    true_labels = dict(zip(docs_pdf.doc_id, docs_pdf.lang, strict=True))
    is_held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in docs_pdf.doc_id]
    )
    docs_pdf.assign(lang=docs_pdf.lang.mask(is_held_out, "leak")).to_parquet(
        tmp_path / "documents.parquet"
    )

    predictions = predicted_languages(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in predictions if row.held_out} == set(
        docs_pdf.doc_id[is_held_out]
    )
    assert {row.lang_pred for row in predictions} == set(true_labels.values())
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_edge_case_rows_and_rare_language_among_duplicates(spark):
    rng = Random(2)
    doc_counts = {"one": 400, "two": 400, "greek": 3}
    train_rows = [
        (None, random_text(rng, 30, ALPHABETS[lang]), lang)
        for lang, count in doc_counts.items()
        for _ in range(count)
    ]
    train_rows += train_rows[:1] * 400 + [
        (1, None, "blank"),
        (2, "42", "blank"),
        (3, "unlabelled"),
    ]
    model = fit_languages(
        with_conflicting_columns(make_documents(spark, train_rows)),
        examples_per_language=40,
        landmarks=60,
    )
    assert model.languages == ("greek", "one", "two")

    greek_text = random_text(rng, 20, ALPHABETS["greek"])
    digit_prefixed_text = "1234567 " * 200_000 + random_text(rng, 30, ALPHABETS["two"])
    test_rows = [
        (1, None, "one"),
        (2, ""),
        (3, "12 + 😀"),
        (None, greek_text),
        (None, greek_text),
    ]
    test_rows += [(4, digit_prefixed_text, "given"), (5, "你好世界" * 9)]
    docs = with_conflicting_columns(make_documents(spark, test_rows))
    predictions_df = identify_languages(docs, model).where("doc_id IS DISTINCT FROM 5")
    assert row_multiset(
        predictions_df.selectExpr("doc_id", "lang_pred", "round(score)").collect()
    ) == row_multiset(
        [
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (None, "greek", 1),
            (None, "greek", 1),
            (4, "two", 1),
        ]
    )
    filtered_df = filter_known_languages(docs, model)
    assert filtered_df.columns == docs.columns
    assert row_multiset(filtered_df, "doc_id", "lang", "Score") == row_multiset(
        [(None, "greek", "theirs")] * 2 + [(4, "given", "theirs")]
    )
    assert filter_known_languages(docs.limit(0), model).isEmpty()


def test_fit_accepts_unlabeled_data_and_rejects_too_many_languages(spark):
    docs = make_documents(spark, [(1, "words"), (2, "123")])
    model = fit_languages(docs)
    assert row_multiset(identify_languages(docs, model), "lang_pred", "score") == {
        ("und", 0): 2
    }
    assert row_multiset(filter_known_languages(docs, model), "doc_id") == row_multiset(
        [(1,)]
    )
    with pytest.raises(ValueError, match="more languages"):
        fit_languages(
            make_documents(spark, [(1, "a", "x"), (2, "b", "y")]), landmarks=1
        )


def test_tie_resolves_to_first_language_and_passes_filter(spark):
    docs = make_documents(spark, [(1, "same text", "y"), (2, "same text", "x")])
    model = fit_languages(docs)
    assert row_multiset(identify_languages(docs, model), "lang_pred") == {("x",): 2}
    assert row_multiset(filter_known_languages(docs, model)) == row_multiset(docs)
