from __future__ import annotations

import numpy as np
import pytest

from staylake.llm.embedding_dedup import SearchConfig, find_similar_vectors
from staylake.llm.hnsw import HnswIndex
from staylake.llm.queries import embedding_components
from staylake.operators.frames import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.rows import row_multiset

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def perturb_vectors(
    rng: np.random.Generator, vectors: np.ndarray, distance: float
) -> np.ndarray:
    return l2_normalize(
        vectors + distance * l2_normalize(rng.standard_normal(vectors.shape))
    )


def brute_force_components(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    ids = components = np.arange(len(vectors))
    while not np.array_equal(
        next_components := np.where(adjacency, components, len(ids)).min(axis=1),
        components,
    ):
        components = next_components
    return list(
        zip(ids, adjacency.sum(axis=1) - 1, components, ids == components, strict=True)
    )


def test_hnsw_finds_near_duplicates_with_narrow_beam():
    rng = np.random.default_rng(1)
    vectors = l2_normalize(rng.standard_normal((3000, 32)))
    index = HnswIndex.build(vectors, degree=16, beam=32)
    assert [len(layer) for layer in index.layers] == [1, 11, 187, 3000]
    query_ids, neighbor_ids = np.hstack(
        list(index.within(perturb_vectors(rng, vectors, 0.15), 0.98, beam=32))
    )
    assert np.array_equal(query_ids, neighbor_ids) and len(query_ids) >= 0.98 * len(
        vectors
    )


@pytest.mark.parametrize("shard_size", [150, 25_000], ids=["many shards", "one shard"])
def test_clusters_chains_and_borderline_pairs_match_brute_force(spark, shard_size):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.standard_normal((500, 24)))
    chain = [base_vectors[:1]]
    for _ in range(40):
        chain.append(perturb_vectors(rng, chain[-1], 0.15))
    dense_cluster = perturb_vectors(rng, base_vectors[[1] * 400], 0.13)
    borderline = perturb_vectors(rng, base_vectors[:200], 0.2)
    vectors = np.vstack(
        [
            base_vectors,
            borderline,
            *chain,
            dense_cluster,
            base_vectors[[2] * 80],
            3 * base_vectors[:9],
        ]
    )
    vectors, labels = rng.permutation(vectors), (rng.random(len(vectors)) < 0.1).astype(
        int
    )
    embeddings_df = create_local_df(
        spark,
        EMBEDDINGS_SCHEMA,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist(), strict=True),
    )
    result_df = find_similar_vectors(
        embeddings_df, search=SearchConfig(shard_size=shard_size)
    )
    assert row_multiset(
        result_df, "vec_id", "n_links", "component_id", "kept"
    ) == row_multiset(brute_force_components(vectors, labels))


def test_beam_widens_when_recall_audit_fails(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.standard_normal((1000, 48)))
    vectors = np.vstack([base_vectors, perturb_vectors(rng, base_vectors, 0.18)])
    embeddings_df = create_local_df(
        spark,
        EMBEDDINGS_SCHEMA,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
    )
    result_pdf = find_similar_vectors(
        embeddings_df,
        search=SearchConfig(shard_size=1000, degree=6, beam=1, min_recall=0.95),
    ).toPandas()
    assert (
        1 < result_pdf.beam.min()
        and result_pdf.beam.max() < 900
        and result_pdf.audit_recall.min() >= 0.95
    )
    assert result_pdf.n_links.max() == 1 and result_pdf.n_links.mean() >= 0.95


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 2),
        (33, [1.0], 1),
        (None, [1.0, 1.0], 1),
    ]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (2, [1.0, 1.0], 1),
        (2, [1.0, 1.0], 1),
        (1, [1e300, 1e300], 1),
        (3, [1e-310, 1e-310], 1),
    ]
    embeddings_df = with_conflicting_columns(
        create_local_df(spark, EMBEDDINGS_SCHEMA, rows)
    )
    expected_cluster = [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (3, 3, 1, False),
    ]
    assert row_multiset(
        find_similar_vectors(embeddings_df), "vec_id", "n_links", "component_id", "kept"
    ) == row_multiset(expected_singletons + expected_cluster)
    assert find_similar_vectors(embeddings_df.limit(0)).isEmpty()


def test_sample_embeddings_match_brute_force(spark, corpus_dir):
    embeddings_pdf = (
        spark.read.parquet(f"{corpus_dir}/embeddings.parquet")
        .orderBy("vec_id")
        .toPandas()
    )
    expected = brute_force_components(
        np.stack(embeddings_pdf.embedding).astype(float),
        embeddings_pdf.label.to_numpy(),
    )
    assert row_multiset(
        embedding_components(spark, corpus_dir),
        "vec_id",
        "n_links",
        "component_id",
        "kept",
    ) == row_multiset(expected)
