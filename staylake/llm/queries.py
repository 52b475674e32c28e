"""Queries that run the LLM data operators on the `documents`, `pages` and `embeddings` Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.embedding_dedup import find_similar_vectors
from staylake.llm.exact_dedup import find_exact_duplicates
from staylake.llm.html_extraction import extract_main_text
from staylake.llm.language_id import fit_languages, identify_languages
from staylake.llm.license_scan import BASE_NOTICES, find_licenses
from staylake.llm.mixing import mix, with_topics
from staylake.llm.near_dedup import SimilarityConfig, find_near_duplicates
from staylake.llm.ngram_scoring import score_documents
from staylake.llm.packing import pack_documents
from staylake.llm.secret_scan import RULES, find_secrets


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _filter_secrets_by_kind(*kinds: str) -> Column:
    return F.filter("secrets", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per regex rule, a hash of those matches, and all secret spans."""
    kinds = [kind for kind, *_ in RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_secrets_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(_format_spans(_filter_secrets_by_kind(*kinds)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 20% out of training to measure accuracy."""
    is_held_out = F.expr("coalesce(crc32(cast(doc_id AS string)) % 5 = 0, true)")
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = fit_languages(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and token id checksum."""
    return pack_documents(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's inclusion probability in a rebalanced 50% sample, and whether it was sampled."""
    mixed = mix(with_topics(read_documents(spark, data_dir)))
    return mixed.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "sampled"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return score_documents(read_documents(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the positions of the three base notices, all licenses and a restriction score."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    return (
        find_licenses(read_documents(spark, data_dir))
        .withColumn("base", base_notices)
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.word) AS first_word",
            "array_max(base.word) AS last_word",
            "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
            "array_join(licenses, ',') AS labels",
            "restriction AS score",
        )
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label edges at cosine similarity >= 0.98, and its connected component."""
    return find_similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and an 80% similarity threshold."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text and identify the one to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir))
