"""Exact deduplication by two-pass Bloom filtering.

The first pass builds a filter of the hashes that may occur more than once. In the second, only the
rows that match the filter are shuffled and grouped by SHA-256; the rest are known to be unique and
skip the shuffle. False positives cost time but do not affect the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.bloom import MAX_FILTER_BYTES, might_be_duplicate
from staylake.operators.joins import null_safe_join
from staylake.sources.scratch import materialize


def _text_to_binary(text: Column) -> Column:
    return F.coalesce(text.cast("binary"), F.lit(b""))


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return one row per document: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are compared byte for byte, with null treated as empty. Exactly one row per duplicate group is
    kept, even if ids repeat: the one with the largest id. Null ids sort lowest.
    """
    digest = F.unhex(F.sha2(_text_to_binary(F.col("text")), 256))
    hashed_docs = materialize(
        docs.select(
            "doc_id",
            digest.alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    is_candidate = might_be_duplicate(
        hashed_docs, F.xxhash64("digest"), max_filter_bytes
    )
    candidates = hashed_docs.filter(is_candidate)
    groups = candidates.groupBy("digest").agg(
        F.max(F.struct("doc_id", "row")).alias("stays"),
        F.count("*").alias("group_size"),
    )
    grouped_docs = null_safe_join(candidates, groups, ["digest"]).selectExpr(
        "doc_id",
        "stays.doc_id AS keep_id",
        "group_size",
        "row = stays.row AS kept",
        "digest",
    )
    unique_docs = hashed_docs.filter(~is_candidate).selectExpr(
        "doc_id", "doc_id", "1L", "true", "digest"
    )
    return (
        grouped_docs.union(unique_docs)
        .withColumn("text_sha256", F.lower(F.hex("digest")))
        .drop("digest")
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns.

    Partial aggregation emits one row per text per task, so the shuffle stays small even for very large groups.
    """
    text_bytes = _text_to_binary(F.col("text"))
    is_candidate = might_be_duplicate(docs, F.xxhash64(text_bytes), max_filter_bytes)
    deduplicated = (
        docs.filter(is_candidate)
        .select(F.sha2(text_bytes, 256).alias("digest"), F.struct("*").alias("row"))
        .groupBy("digest")
        .agg(F.max_by("row", F.struct("row.doc_id")).alias("row"))
    )
    return docs.filter(~is_candidate).union(deduplicated.select("row.*"))
