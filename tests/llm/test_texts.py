from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from staylake.llm.arrays import union_edges
from staylake.llm.texts import EncodedWords, add_columns_with_arrow, chunk_bounds
from tests.rows import row_multiset

deterministic_settings = search_settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(
    st.lists(
        st.text("ab É\t\n\x0b\x0c\r\x1c \x00", max_size=12), min_size=2, max_size=6
    )
)
def test_tokenizes_sliced_array_on_ascii_whitespace(texts):
    words = EncodedWords.of(pa.array(texts)[1:])
    actual = [
        words.vocabulary.take(words.codes[start:end]).to_pylist()
        for start, end in pairwise(words.offsets)
    ]
    assert actual == [re.findall("[^ \t-\r]+", text) for text in texts[1:]]


@deterministic_settings
@given(st.lists(st.integers(0, 60), max_size=30))
def test_chunks_cover_all_texts_and_split_at_size_limit(sizes):
    bounds = list(
        chunk_bounds(pa.array(["x" * size for size in sizes], pa.string()), 40)
    )
    assert [row for start, end in bounds for row in range(start, end)] == list(
        range(len(sizes))
    )
    assert all(sum(sizes[start : end - 1]) <= 40 for start, end in bounds)


@deterministic_settings
@given(
    st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1, max_size=25)
)
def test_union_edges_labels_each_component_with_its_min_node(edges):
    components = [{node} for node in range(20)]
    for left, right in edges:
        for node in (merged := components[left] | components[right]):
            components[node] = merged
    assert union_edges(np.arange(20), *np.array(edges).T).tolist() == list(
        map(min, components)
    )


def test_add_columns_replaces_existing_columns_runs_udf_once_and_repairs_invalid_utf8(
    spark,
):
    df = spark.range(1).selectExpr(
        "string(unhex('61ff' || 3 || id)) AS text",
        "'old' AS Size",
        "map(id, 2) AS `a.b`",
    )
    result_df = add_columns_with_arrow(
        df, "size int", lambda chunks: ([pc.utf8_length(texts)] for texts in chunks)
    ).filter("size > 0")
    assert result_df.columns == ["text", "a.b", "size"]
    assert row_multiset(result_df, "size") == row_multiset([(3,)])
    assert (
        result_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
