from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from staylake.sources.scratch import materialize
from staylake.sources.warehouse import Warehouse
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    apply_random_edits,
    random_text,
)
from tests.rows import row_multiset


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = Random(1)
    languages = [("en", "aeklmnst"), ("de", "aeobdgrs")]
    clean_rows = [
        (
            doc_id,
            random_text(rng, 80, languages[doc_id % 2][1]),
            languages[doc_id % 2][0],
            "hot" if doc_id % 5 else None,
        )
        for doc_id in range(200)
    ]
    exact_duplicate = (300, *clean_rows[0][1:])
    near_duplicate = (301, apply_random_edits(rng, clean_rows[1][1], 1), None, "hot")
    rows = [
        *clean_rows,
        clean_rows[2],
        exact_duplicate,
        near_duplicate,
        (400, None, "en"),
        (401, ""),
        (402, "1 2 3", "en"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns, docs = docs.columns, materialize(
            stage(spark, docs, str(tmp_path))
        )
        assert docs.columns == input_columns or name == "packing"
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert ids_by_stage["language_id"] == sorted([*range(200), 2, 300, 301])
    assert ids_by_stage["exact_dedup"] == [*range(1, 200), 300, 301]
    assert ids_by_stage["near_dedup"] == [*range(1, 200), 300]
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["near_dedup"])
        and 75 < len(ids_by_stage["mixing"]) < 125
    )
    assert sum(doc_id % 5 == 0 for doc_id in ids_by_stage["mixing"]) > 0.25 * len(
        ids_by_stage["mixing"]
    )
    assert set(ids_by_stage["packing"]) == set(ids_by_stage["mixing"])
    assert row_multiset(corpus_pipeline.run(spark, str(tmp_path))) == row_multiset(docs)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_resumes_from_failed_stage_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch, capsys
):
    stage_calls = []
    data_dir = str(tmp_path)
    results_dir = str(tmp_path / "results")

    def make_drop_stage(doc_id):
        def stage(spark, docs, data_dir):
            stage_calls.append(doc_id)
            if stage_calls == [1, 2]:
                raise OSError("planted crash")
            return docs.filter(docs.doc_id != doc_id)

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(1)), ("second", make_drop_stage(2))],
    )
    docs = with_conflicting_columns(
        make_documents(spark, [(1, "a"), (2, "b"), (3, None)])
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    with pytest.raises(OSError, match="planted crash"):
        corpus_pipeline.main([data_dir, results_dir])
    corpus_pipeline.main([data_dir, results_dir])
    assert capsys.readouterr().out.splitlines() == ["first: 2 rows", "second: 1 rows"]
    assert row_multiset(
        corpus_pipeline.resume(Warehouse(spark, results_dir), data_dir).collect()
    ) == row_multiset(docs.tail(1))
    assert stage_calls == [1, 2, 2]

    with_conflicting_columns(make_documents(spark, [(4, "d")])).write.mode(
        "append"
    ).parquet(f"{data_dir}/documents.parquet")
    assert row_multiset(
        corpus_pipeline.resume(Warehouse(spark, results_dir), data_dir), "doc_id"
    ) == row_multiset([(3,), (4,)])
    assert stage_calls == [1, 2, 2, 1, 2]
