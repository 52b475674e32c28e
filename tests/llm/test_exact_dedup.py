from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylake.llm.bloom import MAX_FILTER_BYTES, might_contain, might_be_duplicate
from staylake.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from staylake.llm.queries import exact_copies
from staylake.sql_specs import sql_spec
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import with_conflicting_columns, make_documents
from tests.rows import row_multiset

LONG_TEXT = "x" * 3_000_000
ROWS = [
    (1, "a"),
    (2, "a"),
    (2, "a"),
    (None, "a"),
    (3, "A"),
    (4, None),
    (5, ""),
    (None, "b"),
]
ROWS += [(6, LONG_TEXT), (7, LONG_TEXT + " ")]


def test_exact_duplicates_match_sql_spec(spark, corpus_dir):
    assert_same_rows(
        exact_copies(spark, corpus_dir), run_sql(sql_spec("exact_copies"), corpus_dir)
    )


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "1000"})
    # Keys 0, 1 and 2 are duplicated in the same batch, a later batch and another partition, respectively.
    key_expr = (
        "CASE id WHEN 5 THEN 0 WHEN 3000 THEN 1 WHEN 39000 THEN 2 ELSE id END AS key"
    )
    keys_df = spark.range(40_000, numPartitions=4).selectExpr(key_expr)
    key_hash = F.xxhash64("key")
    candidates = row_multiset(keys_df.filter(might_be_duplicate(keys_df, key_hash)))
    assert (
        candidates >= row_multiset([(0,), (1,), (2,)] * 2) and candidates.total() < 400
    )

    members_df = spark.range(1000).toDF("key")
    matches = row_multiset(
        spark.range(40_000).toDF("key").filter(might_contain(members_df, key_hash))
    )
    assert matches >= row_multiset(members_df) and matches.total() < 1400


def test_small_broadcast_filter_stays_selective_when_rows_far_exceed_bits(spark):
    # A third of the rows share key -1. Keys below 1,500 not divisible by 3 are duplicated in the last partition.
    key_expr = "if(id % 3 = 0, -1, id % 2998500) AS key"
    keys_df = spark.range(3_000_000, numPartitions=2).selectExpr(key_expr)
    candidates_df = keys_df.filter(
        might_be_duplicate(keys_df, F.xxhash64("key"), max_bytes=16 << 10)
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(key < 1500)", "count_if(key >= 1500)"
    ).first()
    assert true_positives == 1_002_000 and false_positives < 4000


@pytest.mark.parametrize(
    "filter_bytes", [8, MAX_FILTER_BYTES], ids=["full filter", "sparse filter"]
)
def test_handles_edge_case_rows_regardless_of_filter_size(spark, filter_bytes):
    unique_doc_ids = range(100, 300)
    docs = with_conflicting_columns(
        make_documents(
            spark, ROWS + [(doc_id, str(doc_id)) for doc_id in unique_doc_ids]
        )
    )
    expected_dropped = [
        (1, 2, 4, False),
        (2, 2, 4, False),
        (None, 2, 4, False),
        (4, 5, 2, False),
    ]
    expected_kept = [
        (2, 2, 4, True),
        (5, 5, 2, True),
        *((doc_id, doc_id, 1, True) for doc_id in (3, None, 6, 7, *unique_doc_ids)),
    ]
    assert row_multiset(
        find_exact_duplicates(docs, filter_bytes).drop("text_sha256")
    ) == row_multiset(expected_dropped + expected_kept)

    deduplicated_df = drop_exact_duplicates(docs, filter_bytes)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id", "digest") == row_multiset(
        (row[0], "theirs") for row in expected_kept
    )


def test_empty_input_returns_empty_result(spark):
    assert (
        find_exact_duplicates(make_documents(spark, [])).isEmpty()
        and drop_exact_duplicates(make_documents(spark, [])).isEmpty()
    )
