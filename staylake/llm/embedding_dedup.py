"""Group near-duplicate embeddings using one HNSW index per shard.

Identical vectors are deduplicated, each label is hash-partitioned into shards of bounded size, and each
shard is indexed. Every vector then queries every shard of its label, with a beam width that grows until
a recall audit against brute force passes. A task holds two shards and searches in both directions.

Search hits and high-similarity graph edges connect vectors into candidate clusters, within which cosine
similarities are verified in double precision. A group of near-duplicates is therefore counted in full even
if it is far larger than the beam width, and tasks return a count and one link per vector instead of all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import run_start_mask, union_edges
from staylake.llm.hnsw import HnswIndex
from staylake.operators.components import connected_components
from staylake.operators.joins import null_safe_join
from staylake.sources.scratch import materialize, release

# The indexes use single precision, so search slightly below the threshold.
_COSINE_TOLERANCE = 1e-4
_MATRIX_CELLS = 1 << 21

_SHARD_SCHEMA = "family bigint, shard bigint, shards bigint, ids binary, copies binary, units binary, layers array<binary>"


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for building and searching the HNSW indexes.

    A shard holds about `shard_size` vectors with up to `2 * degree` neighbours each. The beam width starts at
    `beam` and doubles until recall reaches `min_recall` on `audit_size` real queries and as many hard probes.
    """

    shard_size: int = 25_000
    degree: int = 16
    beam: int = 32
    min_recall: float = 0.999
    audit_size: int = 512


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact, and avoids overflow or underflow when squaring extreme components.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-300)


def _build_shard_index(search: SearchConfig, table: pa.Table) -> pa.Table:
    table = table.sort_by("draw")
    unit_vectors = _l2_normalize(
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    index = HnswIndex.build(unit_vectors, search.degree, 2 * search.degree)
    record = {
        **table.select(["family", "shard", "shards"]).slice(0, 1).to_pylist()[0],
        "ids": table["head"].to_numpy().tobytes(),
        "copies": table["copies"].to_numpy().tobytes(),
        "units": unit_vectors.tobytes(),
        "layers": [layer.tobytes() for layer in index.layers],
    }
    return pa.Table.from_pylist([record])


class _Shard:
    """A deserialized shard. `clumps` maps each vector to the smallest node reachable by high-similarity edges."""

    def __init__(self, record: dict, search: SearchConfig, threshold: float):
        self._search, self._threshold = search, threshold
        self.ids, self.copies = (
            np.frombuffer(record[name], np.int64) for name in ("ids", "copies")
        )
        self.units = np.frombuffer(record["units"]).reshape(len(self.ids), -1)
        layers = [
            np.frombuffer(layer, np.int32).reshape(-1, 2 * search.degree)
            for layer in record["layers"]
        ]
        self.graph = HnswIndex(self.units.astype(np.float32), layers)
        self.clumps = union_edges(
            np.arange(len(self.ids)),
            *self.graph.close_edges(threshold - _COSINE_TOLERANCE),
        )

    def _audit_queries(self, queries: np.ndarray) -> np.ndarray:
        """Sample real queries, which may have no matches, and add probes just above the threshold for some clusters."""
        rng = np.random.default_rng(0)
        targets = self.units[
            rng.permutation(np.unique(self.clumps))[: self._search.audit_size]
        ]
        noise = rng.standard_normal(targets.shape)
        orthogonal = _l2_normalize(
            noise - (noise * targets).sum(axis=1, keepdims=True) * targets
        )
        cosine = min(1.0, self._threshold + _COSINE_TOLERANCE)
        probes = _l2_normalize(cosine * targets + np.sqrt(1 - cosine**2) * orthogonal)
        return np.vstack(
            [probes, queries[rng.permutation(len(queries))[: self._search.audit_size]]]
        )

    def audited_beam(self, queries: np.ndarray) -> tuple[int, float]:
        """Return the first beam width with sufficient cluster recall against brute force, and that recall."""
        sample = self._audit_queries(queries)
        num_vectors = len(self.ids)

        def find_cluster_hits(min_cosine: float, beam_width: int) -> np.ndarray:
            hits = np.zeros((len(sample), num_vectors), bool)
            for rows, nodes in self.graph.within(sample, min_cosine, beam_width):
                hits[rows, self.clumps[nodes]] = True
            return hits

        exact, beam_width = (
            find_cluster_hits(self._threshold, num_vectors),
            self._search.beam,
        )
        while True:
            recall = (
                find_cluster_hits(self._threshold - _COSINE_TOLERANCE, beam_width)[
                    exact
                ].mean()
                if exact.any()
                else 1.0
            )
            if recall >= self._search.min_recall or beam_width >= num_vectors:
                return beam_width, recall
            beam_width *= 2


def _link_shard_pair(
    search: SearchConfig, threshold: float, shard_pair: pa.Table
) -> pa.Table:
    """Count the links within one shard or between two, and link each vector to its component's smallest node."""
    shards = [
        _Shard(record, search, threshold)
        for record in shard_pair.sort_by("shard").to_pylist()
    ]
    ids, copy_counts, unit_vectors = (
        np.concatenate([getattr(shard, name) for shard in shards])
        for name in ("ids", "copies", "units")
    )
    first_end = len(shards[0].ids)
    last_start = len(ids) - len(shards[-1].ids)
    shard_offsets = list(zip(shards, (0, last_start), strict=False))

    clusters = np.concatenate(
        [shard.clumps + offset for shard, offset in shard_offsets]
    )
    audits = []
    for (source, source_offset), (target, target_offset) in zip(
        shard_offsets, reversed(shard_offsets), strict=True
    ):
        audits.append(target.audited_beam(source.units))
        for rows, nodes in target.graph.within(
            source.units, threshold - _COSINE_TOLERANCE, audits[-1][0]
        ):
            clusters = union_edges(
                clusters, rows + source_offset, nodes + target_offset
            )

    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    order = np.argsort(clusters, kind="stable")
    order = order[np.bincount(clusters)[clusters[order]] > 1]
    for members in np.split(order, np.flatnonzero(run_start_mask(clusters[order]))[1:]):
        left = np.flatnonzero(members < first_end)
        right = np.flatnonzero(members >= last_start)
        right_vectors = unit_vectors[members[right]]
        local_roots = np.arange(len(members))
        for block in np.array_split(left, len(left) * len(right) // _MATRIX_CELLS + 1):
            is_linked = (
                unit_vectors[members[block]] @ right_vectors.T >= threshold
            ) & (block[:, None] < right)
            link_counts[members[block]] += is_linked @ copy_counts[members[right]]
            link_counts[members[right]] += np.einsum(
                "i,ij->j", copy_counts[members[block]], is_linked
            )
            rows, columns = np.nonzero(
                is_linked & (local_roots[block, None] != local_roots[right])
            )
            local_roots = union_edges(local_roots, block[rows], right[columns])
        roots[members] = members[local_roots]

    beam_widths, recalls = zip(*audits, strict=True)
    output_mask = (link_counts > 0) | (len(shards) == 1)
    return pa.table(
        {
            "head": ids[output_mask],
            "links": link_counts[output_mask],
            "linked": ids[roots][output_mask],
            "beam": np.full(output_mask.sum(), max(beam_widths)),
            "recall": np.full(output_mask.sum(), min(recalls)),
        }
    )


def _search_shards(
    distinct_vectors: DataFrame, threshold: float, search: SearchConfig
) -> DataFrame:
    def build_index(table: pa.Table) -> pa.Table:
        return _build_shard_index(search, table)

    def link_pair(shard_pair: pa.Table) -> pa.Table:
        return _link_shard_pair(search, threshold, shard_pair)

    shard_groups = distinct_vectors.groupBy("label", "dimensions").agg(
        F.min("row").alias("family"),
        F.ceil(F.count("*") / search.shard_size).alias("shards"),
    )
    shards = materialize(
        null_safe_join(distinct_vectors, shard_groups, ["label", "dimensions"])
        .selectExpr(
            "family",
            "shards",
            "pmod(draw, shards) AS shard",
            "draw",
            "head",
            "copies",
            "vector",
        )
        .groupBy("family", "shard")
        .applyInArrow(build_index, _SHARD_SCHEMA)
    )
    search_results = materialize(
        shards.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .withColumns(
            {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
        )
        .groupBy("family", "low", "high")
        .applyInArrow(
            link_pair,
            "head bigint, links bigint, linked bigint, beam bigint, recall double",
        )
    )
    release(shards)
    return search_results


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return one row per vector: `vec_id`, `n_links`, `component_id`, `kept`, `beam` and `audit_recall`.

    Two rows are linked if they have the same `label` and the cosine similarity of their `embedding` is at
    least `threshold`. The component id is the smallest id reachable by links, and that vector is kept. The last
    two columns give the maximum beam width and the minimum recall among the audits behind a vector's result.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero, or has a null
    or non-finite component; its audit columns are null. Vectors of different dimensions are never linked.
    A duplicate row counts as a separate vector. The cost is quadratic in the number of shards per label.
    """
    is_valid = (
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('inf'))"
    )
    # The two hashes form a composite key for the (label, vector) pair.
    hashed = embeddings.selectExpr(
        "bigint(vec_id)", "label", "cast(embedding AS array<double>) AS vector"
    ).selectExpr(
        "*",
        f"if({is_valid}, xxhash64(label, vector), NULL) AS draw",
        "xxhash64(vector, label) AS check",
    )
    distinct_vectors = materialize(
        hashed.filter("draw IS NOT NULL")
        .groupBy("draw", "check", "label", "vector")
        .agg(F.min("vec_id").alias("head"), F.count("*").alias("copies"))
        .withColumns(
            {"dimensions": F.size("vector"), "row": F.monotonically_increasing_id()}
        )
    )
    search_results = _search_shards(distinct_vectors, threshold, search)
    totals = search_results.groupBy("head").agg(
        F.sum("links").alias("links"),
        F.max("beam").alias("beam"),
        F.min("recall").alias("audit_recall"),
    )
    components = connected_components(
        search_results, "head", "linked"
    ).withColumnRenamed("node", "head")
    results = (
        distinct_vectors.select("draw", "check", "head", "copies")
        .join(totals, "head")
        .join(components, "head", "left")
    )
    return null_safe_join(hashed, results, ["draw", "check"], "left").selectExpr(
        "vec_id",
        "coalesce(links + copies - 1, 0) AS n_links",
        "coalesce(component, head, vec_id) AS component_id",
        "vec_id <=> component_id AS kept",
        "beam",
        "audit_recall",
    )
