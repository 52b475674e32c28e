from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staylake.llm import minhash, near_dedup
from staylake.llm.minhash import ShingleSets
from staylake.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from staylake.llm.queries import near_duplicate_components
from staylake.sql_specs import sql_spec
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    with_conflicting_columns,
    make_documents,
    apply_random_edits,
    random_text,
)
from tests.rows import row_multiset


def shingles(text: str, width: int = 5) -> set[tuple]:
    words = text.encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_components(texts: list[str]) -> list[tuple]:
    shingle_sets = [shingles(text) for text in texts]
    components = [{doc_id} for doc_id in range(len(texts))]
    for a, b in combinations(range(len(texts)), 2):
        if (
            b not in components[a]
            and shingle_sets[a]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= 80 * len(shingle_sets[a] | shingle_sets[b])
        ):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    return [
        (doc_id, len(shingle_sets[doc_id]), min(component), doc_id == min(component))
        for doc_id, component in enumerate(components)
    ]


def test_intersections_and_signatures_do_not_depend_on_block_sizes(monkeypatch):
    rng = Random(1)
    texts = [" ".join(rng.choices("aAbé", k=rng.randint(0, 60))) for _ in range(40)]
    shingle_sets = ShingleSets.of(pa.array(texts), 5)
    signatures = shingle_sets.signatures(8)
    monkeypatch.setattr(minhash, "_MATRIX_CELLS", 400)
    monkeypatch.setattr(minhash, "_CACHED_SHINGLES", 7)
    assert shingle_sets.intersections().tolist() == [
        [len(shingles(a) & shingles(b)) for b in texts] for a in texts
    ]
    assert np.array_equal(shingle_sets.signatures(8), signatures)


def test_min_max_hash_is_unbiased_with_lower_variance_than_equal_length_minhash():
    def make_text(pair_id: int, word_ids: range) -> str:
        return " ".join(f"w{pair_id}-{word_id}" for word_id in word_ids)

    texts = [
        make_text(pair_id, word_ids)
        for pair_id in range(4000)
        for word_ids in (range(3), range(1, 4))
    ]
    signatures = ShingleSets.of(pa.array(texts), 1).signatures(32)
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert signatures.shape[1] == 64 and estimates.mean() == pytest.approx(
        0.5, abs=0.005
    )
    assert estimates.var() < 0.8 * 0.5 * 0.5 / 64


def test_pairs_at_similarity_threshold_share_lsh_bucket():
    texts = [
        " ".join(f"w{pair_id}-{n}" for n in range(size))
        for pair_id in range(3000)
        for size in (8, 10)
    ]
    band_keys = ShingleSets.of(pa.array(texts), 1).band_keys(
        SimilarityConfig().bands, 6
    )
    assert (band_keys[::2] == band_keys[1::2]).any(axis=1).all()


def test_components_match_sql_spec(spark, corpus_dir):
    expected = run_sql(sql_spec("near_duplicate_components"), corpus_dir)
    assert_same_rows(near_duplicate_components(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "slice_shingles", [6000, 500_000], ids=["tiny cells", "usual cells"]
)
def test_large_clusters_chains_and_shared_passages_match_brute_force(
    spark, slice_shingles
):
    rng = Random(2)
    original = random_text(rng, 120)
    passage = random_text(rng, 80)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = (
        [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(120)]
        + chain
        + chain[:1] * 30
    )
    texts += [f"{passage} {random_text(rng, rng.randint(8, 30))}" for _ in range(60)]
    texts += [
        "a b c d e f g h",
        "A B C D E F G H i",
        "p q r s t u v",
        "p q r s t u v w",
        "É x",
        "é x",
        "é\nX",
        "",
        "",
    ]
    rng.shuffle(texts)
    result_df = find_near_duplicates(
        make_documents(spark, enumerate(texts)), slice_shingles=slice_shingles
    )
    assert row_multiset(result_df) == row_multiset(brute_force_components(texts))


def test_comparison_work_stays_linear_for_many_similar_documents(spark, monkeypatch):
    rng = Random(3)
    cell_sizes = []
    original_links = near_dedup._links

    def record_cell_sizes(cells_df, *args):
        cell_sizes.extend(
            row["count"] for row in cells_df.groupBy("cell").count().collect()
        )
        return original_links(cells_df, *args)

    monkeypatch.setattr(near_dedup, "_links", record_cell_sizes)
    original = random_text(rng, 150)
    passage = random_text(rng, 80)
    texts = [apply_random_edits(rng, original, 1) for _ in range(1000)] + [
        f"{passage} {random_text(rng, 15)}" for _ in range(1000)
    ]
    result_df = find_near_duplicates(
        make_documents(spark, enumerate(texts)), slice_shingles=20_000
    )
    assert result_df.filter("kept").count() == 1001
    assert max(cell_sizes) < 80 and sum(cell_sizes) < 2 * len(texts)


def test_cell_bytes_are_bounded_for_long_repetitive_texts_and_duplicate_rows(
    spark, monkeypatch
):
    rng = Random(5)
    cell_bytes = []
    original_links = near_dedup._links

    def record_cell_bytes(cells_df, texts_df, similarity):
        cell_bytes_df = (
            cells_df.join(texts_df, "doc_id")
            .groupBy("cell")
            .agg(F.sum(F.octet_length("text")))
        )
        cell_bytes.extend(size for _, size in cell_bytes_df.collect())
        return original_links(cells_df, texts_df, similarity)

    monkeypatch.setattr(near_dedup, "_links", record_cell_bytes)
    repetitive_text = f"{random_text(rng, 40)} " * 400
    short_text = random_text(rng, 150)
    rows = [(doc_id, f"{repetitive_text} end{doc_id}") for doc_id in range(30)]
    rows += [(100, short_text)] * 2000 + [(101, apply_random_edits(rng, short_text, 1))]
    result_df = find_near_duplicates(make_documents(spark, rows), slice_shingles=20_000)
    assert row_multiset(result_df, "component_id") == {(0,): 30, (100,): 2001}
    assert max(cell_bytes) < 8 * len(repetitive_text)


def test_handles_edge_case_rows(spark):
    rng = Random(4)
    long_text = random_text(rng, 200_000)
    short_text = random_text(rng, 30)
    rows = [
        (1, None),
        (2, None),
        (3, " "),
        (None, short_text),
        (None, short_text),
        (4, short_text),
        (4, short_text),
        (5, short_text),
    ]
    rows += [
        (6, long_text),
        (7, f"{long_text} end"),
        (8, f"{long_text} {random_text(rng, 100_000)}"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id", "kept") == row_multiset(
        (doc_id, "theirs") for doc_id in (1, 2, 3, None, None, 4, 6, 8)
    )
    assert drop_near_duplicates(docs.limit(0)).isEmpty()
