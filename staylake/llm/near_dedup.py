"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) of min-max hash signatures.

Documents that match in a band share a bucket. The result is equivalent to comparing the full shingle sets
of every pair of documents in every bucket, but those pairs are never enumerated:

1. Identical sets are linked by their digest, and only one representative is processed further.
2. Each document is compared with its pivot, the bucket leader it shares the most buckets with. This
   links a large cluster of near duplicates at a cost linear in its size.
3. Where a bucket still spans several components, documents outside the largest one (the anchor) are
   compared with all its members. If there are many, an exact bound first prunes those that cannot reach
   the threshold, such as documents that only share a passage.

Comparisons run in cells of bounded size, which return at most one link per document. Only the texts of
documents that share a bucket are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import union_edges
from staylake.llm.bloom import might_contain
from staylake.llm.minhash import ShingleSets
from staylake.llm.texts import Chunks, add_columns_with_arrow, sanitize_text
from staylake.operators.components import connected_components
from staylake.operators.joins import null_safe_join
from staylake.sources.scratch import materialize, release

_BAND_ROWS = 6

# Per-document overhead, in shingles, when sizing cells. This also bounds the number of documents per cell.
_DOCUMENT_WEIGHT = 1000

# A long, repetitive text has few distinct shingles, so count at least one shingle per this many bytes.
_SHINGLE_BYTES = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent`.

    `miss_rate` is the probability that a pair exactly at the threshold shares no bucket; it falls steeply above.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    @property
    def bands(self) -> int:
        band_match_prob = (min(self.percent, 99) / 100) ** _BAND_ROWS
        return 2 * math.ceil(
            math.log(self.miss_rate) / math.log1p(-band_match_prob) / 2
        )


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_chunks(chunks: Chunks) -> Iterator[tuple]:
        for texts in chunks:
            sets = ShingleSets.of(texts, similarity.shingle_words)
            keys = sets.band_keys(similarity.bands, _BAND_ROWS).ravel()
            offsets = np.arange(len(texts) + 1) * similarity.bands
            yield sets.sizes, sets.digests(), pa.ListArray.from_arrays(offsets, keys)

    weight = F.expr(
        f"greatest(n_shingles, octet_length(text) div {_SHINGLE_BYTES}) + {_DOCUMENT_WEIGHT}"
    )
    signatures = add_columns_with_arrow(
        docs, "n_shingles bigint, digest binary, buckets array<bigint>", hash_chunks
    )
    return signatures.withColumn("weight", weight).drop("text")


def _find_shared_buckets(representatives: DataFrame) -> DataFrame:
    """Return the members of multi-document buckets, with each bucket's minimum id as `leader`."""
    members = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    sizes = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("size")
    )
    return null_safe_join(members, sizes.filter("size > 1").drop("size"), ["bucket"])


def _build_candidates(linkable: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per member: its `n_shingles`, the `weight` of its texts, and whether its id is `repeated`."""
    sizes = linkable.groupBy("doc_id", "digest", "n_shingles", "weight").count()
    return (
        null_safe_join(
            sizes, members.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
        .groupBy("doc_id")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.sum("weight").alias("weight"),
            (F.sum("count") > 1).alias("repeated"),
        )
    )


def _get_candidate_rows(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    prefiltered = docs.filter(might_contain(candidates, F.xxhash64("doc_id")))
    return null_safe_join(
        prefiltered, candidates.select("doc_id", "repeated"), ["doc_id"]
    )


def _deduplicate_texts(rows: DataFrame) -> DataFrame:
    """Deduplicate rows so that each reaches a cell only once. Only rows with a repeated id are shuffled."""
    return (
        rows.filter("NOT repeated")
        .union(rows.filter("repeated").distinct())
        .drop("repeated")
    )


def _count_slices(slice_shingles: int, condition: Column) -> Column:
    weight = F.when(condition, F.col("weight")).otherwise(0)
    return F.least(F.ceil(F.sum(weight) / slice_shingles), F.count_if(condition))


def _build_pivot_cells(
    members: DataFrame, candidates: DataFrame, slice_shingles: int
) -> DataFrame:
    """Build cells that each contain a pivot and one slice of the documents assigned to it."""
    assignments = (
        members.filter("doc_id != leader")
        .groupBy("doc_id", "leader")
        .count()
        .groupBy("doc_id")
        .agg(F.min_by("leader", F.struct(-F.col("count"), "leader")).alias("pivot"))
    )
    weighted = null_safe_join(assignments, candidates, ["doc_id"])
    pivots = weighted.groupBy("pivot").agg(
        _count_slices(slice_shingles, F.lit(True)).alias("slices")
    )
    member_slices = null_safe_join(assignments, pivots, ["pivot"]).selectExpr(
        "doc_id", "pivot", "pmod(xxhash64(doc_id), slices) AS slice"
    )
    pivot_slices = pivots.selectExpr(
        "pivot AS doc_id", "pivot", "explode(sequence(0L, slices - 1))"
    )
    return member_slices.union(pivot_slices).select(
        "doc_id", F.xxhash64("pivot", "slice").alias("cell")
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = null_safe_join(
        rows, components.withColumnRenamed("node", "doc_id"), ["doc_id"], "left"
    )
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


def _find_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, merging buckets with the same largest component (`anchor`)."""
    labeled = _with_components(members, components)
    anchor = F.min_by("component", F.struct(-F.col("count"), "component"))
    unresolved_buckets = (
        labeled.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(anchor.alias("anchor"), F.count("*").alias("components"))
        .filter("components > 1")
    )
    return (
        null_safe_join(labeled, unresolved_buckets, ["bucket"])
        .selectExpr("anchor", "doc_id", "component != anchor AS outside")
        .distinct()
    )


def _count_anchor_slices(unresolved: DataFrame, slice_shingles: int) -> DataFrame:
    return unresolved.groupBy("anchor").agg(
        _count_slices(slice_shingles, F.col("outside")).alias("outer"),
        _count_slices(slice_shingles, ~F.col("outside")).alias("inner"),
    )


def _find_unlinkable_docs(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find documents with too many unique shingles to match any other document with the same anchor.

    A pair's intersection excludes a document's unique shingles, and its union includes the other's too,
    which gives an upper bound on their Jaccard similarity.
    """

    def extract_shingles(chunks: Chunks) -> Iterator[tuple]:
        for chunk in chunks:
            sets = ShingleSets.of(chunk, similarity.shingle_words)
            yield (pa.ListArray.from_arrays(sets.offsets, sets.hashes.view(np.int64)),)

    unique_counts = (
        add_columns_with_arrow(
            null_safe_join(members, texts, ["doc_id"]),
            "shingles array<bigint>",
            extract_shingles,
        )
        .select("anchor", "doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("anchor", "shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("anchor", "doc_id")
        .agg(F.count("*").alias("own"))
    )
    # The bound does not apply to an id with multiple texts, which has no single shingle set.
    single_text_ids = texts.groupBy("doc_id").count().filter("count = 1")
    unique_counts = null_safe_join(
        unique_counts, single_text_ids, ["doc_id"], "left_semi"
    )
    with_counts = null_safe_join(
        members, unique_counts, ["anchor", "doc_id"], "left"
    ).fillna({"own": 0})
    min_counts = with_counts.groupBy("anchor").agg(F.min("own").alias("fewest"))
    below_threshold = (
        f"100 * (n_shingles - own) < {similarity.percent} * (n_shingles + fewest)"
    )
    return (
        null_safe_join(with_counts, min_counts, ["anchor"])
        .filter(below_threshold)
        .select("anchor", "doc_id")
    )


def _build_non_anchor_cells(unresolved: DataFrame, slice_shingles: int) -> DataFrame:
    """Build cells that pair each slice of non-anchor documents with itself and every other slice for that anchor."""
    own_slice = "if(outside, pmod(xxhash64(doc_id), outer), outer + pmod(xxhash64(doc_id), inner))"
    other_slices = "explode(sequence(0L, outer - 1 + if(outside, inner, 0)))"
    return (
        null_safe_join(
            unresolved, _count_anchor_slices(unresolved, slice_shingles), ["anchor"]
        )
        .selectExpr(
            "doc_id", "anchor", f"{own_slice} AS own", f"{other_slices} AS other"
        )
        .selectExpr(
            "doc_id",
            "xxhash64(anchor, least(own, other), greatest(own, other)) AS cell",
        )
    )


def _links(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the full shingle sets within each cell, and return a spanning forest of the links."""

    def compare_cell(cell: pa.Table) -> pa.Table:
        sets = ShingleSets.of(cell["text"].combine_chunks(), similarity.shingle_words)
        intersections = sets.intersections()
        is_similar = 100 * intersections >= similarity.percent * (
            np.add.outer(sets.sizes, sets.sizes) - intersections
        )
        ids, nodes = np.unique(cell["doc_id"].to_numpy(), return_inverse=True)
        left, right = np.nonzero(np.triu(is_similar & (intersections > 0), 1))
        roots = ids[union_edges(np.arange(len(ids)), nodes[left], nodes[right])]
        return pa.table({"node": ids[roots != ids], "component": roots[roots != ids]})

    return (
        null_safe_join(cells, texts, ["doc_id"])
        .groupBy("cell")
        .applyInArrow(compare_cell, "node long, component long")
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_shingles: int = 500_000,
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_shingles`, `component_id` and `kept`.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle is one
    shingle. The component id is the minimum id in the connected component, and that document is kept. A
    cell holds two slices of about `slice_shingles` shingles, and at most eight times as many bytes of text;
    this affects task memory but not the result.

    A text that is null or has no words is never linked. Neither is a row with a null id; it has a null
    component and is kept. Rows with the same id are treated as one document, and each is reported.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    signatures = materialize(_compute_signatures(docs, similarity))
    linkable = signatures.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representatives = linkable.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("buckets").alias("buckets")
    )
    exact_matches = null_safe_join(
        linkable, representatives.selectExpr("digest", "doc_id AS head"), ["digest"]
    )
    members = materialize(_find_shared_buckets(representatives))
    candidates = materialize(_build_candidates(linkable, members))
    rows = materialize(_get_candidate_rows(docs, candidates))
    texts = _deduplicate_texts(rows)

    pivot_links = _links(
        _build_pivot_cells(members, candidates, slice_shingles), texts, similarity
    )
    pivot_components = connected_components(pivot_links, "node", "component")
    unresolved = materialize(
        null_safe_join(
            _find_unresolved_members(members, pivot_components), candidates, ["doc_id"]
        )
    )
    large_groups = _count_anchor_slices(unresolved, slice_shingles).filter("outer > 1")
    unlinkable = _find_unlinkable_docs(
        null_safe_join(unresolved, large_groups, ["anchor"], "left_semi"),
        texts,
        similarity,
    )
    remaining = materialize(
        null_safe_join(unresolved, unlinkable, ["anchor", "doc_id"], "left_anti")
    )
    non_anchor_links = _links(
        _build_non_anchor_cells(remaining, slice_shingles), texts, similarity
    )

    links = pivot_components.union(non_anchor_links).union(
        exact_matches.select("doc_id", "head")
    )
    components = connected_components(links, "node", "component")
    release(members, candidates, rows, unresolved, remaining)
    return _with_components(signatures, components).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id <=> component AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that `find_near_duplicates` keeps, with all their columns and one row per id.

    Only rows that might be dropped are shuffled; the others pass straight through.
    """
    results = find_near_duplicates(docs, similarity).filter("doc_id IS NOT NULL")
    duplicate_ids = materialize(
        results.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    rows = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    maybe_duplicate = F.col("doc_id").isNotNull() & might_contain(
        duplicate_ids, F.xxhash64("doc_id")
    )
    deduplicated = (
        null_safe_join(
            rows.filter(maybe_duplicate),
            duplicate_ids.filter("NOT kept"),
            ["doc_id"],
            "left_anti",
        )
        .groupBy("doc_id")
        .agg(F.max_by("row", F.struct("row.text")).alias("row"))
    )
    return rows.filter(~maybe_duplicate).union(deduplicated).select("row.*")
