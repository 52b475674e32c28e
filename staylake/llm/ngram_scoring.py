"""Score documents with a stupid-backoff n-gram model built from their own corpus.

The model follows Brants et al., "Large Language Models in Machine Translation" (2007), and is fully
distributed. Documents are exploded into n-grams, which are aggregated into hash-partitioned count
tables. The tables are joined back to the n-grams, and scores are summed per document.

One row per n-gram would shuffle many times the size of the corpus. Documents are therefore batched into
blocks, and each row holds, as packed columns, the distinct n-grams of one block that fall into one shard.
This also limits skew from frequent n-grams, which appear once per block. Keys are 56-bit hashes.

With millions of shards such rows would be nearly empty. A block therefore splits into a bounded number
of key ranges, and intermediate aggregation groups (relays) merge many blocks' rows for one range before
splitting it further.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import (
    run_start_mask,
    distinct,
    lookup_sorted,
    sizes_to_offsets,
    splitmix64,
)
from staylake.llm.texts import EncodedWords, chunk_bounds, sanitize_text
from staylake.sources.scratch import materialize

_KEY_BITS = 56
_SHARD_WORDS = 1 << 20
_SCORING_BATCH_WORDS = 1 << 17

_BLOCK_SCHEMA = "doc_ids array<bigint>, n_words bigint, lengths binary, vocabulary binary, codes binary"
_ENTRY_SCHEMA = "high binary, low binary, counts binary"
_NGRAM_SCHEMA = f"block bigint, length bigint, shard bigint, {_ENTRY_SCHEMA}"
_LOOKUP_RESULT_SCHEMA = "block bigint, length bigint, shard bigint, totals binary"

Batches = Iterator[pa.RecordBatch]


def _pack(values: np.ndarray) -> bytes:
    """Compress small unsigned integers with zstd, after grouping their bytes by significance (byte shuffle)."""
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return bytes([values.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.frombuffer(byte_planes.T.tobytes(), f"u{packed[0]}").astype(np.int64)


def _pack_entries(keys: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """Pack sorted keys and their counts. Adjacent keys are close, so their high bits are delta-encoded."""
    deltas = np.diff(keys >> 32, prepend=0)
    return {
        "high": _pack(deltas),
        "low": keys.astype(np.uint32).tobytes(),
        "counts": _pack(counts),
    }


def _unpack_keys(entries: dict) -> np.ndarray:
    return np.cumsum(_unpack(entries["high"])) << 32 | np.frombuffer(
        entries["low"], np.uint32
    )


def _to_blocks(block_bytes: int, batches: Batches) -> Batches:
    """Yield one row per block of documents. Words are numbered by descending frequency, which compresses best."""
    for docs in batches:
        for start, end in chunk_bounds(docs["text"], block_bytes):
            words = EncodedWords.plain(docs["text"][start:end].cast(pa.string()))
            ranking = np.argsort(
                -np.bincount(words.codes, minlength=len(words.vocabulary)),
                kind="stable",
            )
            yield pa.record_batch(
                {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, end - start], docs["doc_id"][start:end]
                    ),
                    "n_words": [len(words.codes)],
                    "lengths": [_pack(words.counts)],
                    "vocabulary": [words.vocabulary_hashes()[ranking].tobytes()],
                    "codes": [_pack(np.argsort(ranking)[words.codes])],
                }
            )


def _unpack_words(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's word hashes and the word count of each document."""
    return np.frombuffer(block["vocabulary"], np.uint64)[
        _unpack(block["codes"])
    ], _unpack(block["lengths"])


def _iter_ngrams(
    words: np.ndarray, lengths: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram length, a mask of the words that end such an n-gram within a document, and their keys."""
    hashes = splitmix64(words)
    is_end = np.ones(len(words), bool)
    starts = sizes_to_offsets(lengths)[:-1][lengths > 0]
    for length in range(1, order + 1):
        if length > 1:
            hashes = splitmix64(np.roll(hashes, 1) + words)
            is_end = np.roll(is_end, 1)
            is_end[starts] = False
        yield length, is_end, (hashes[is_end] >> 64 - _KEY_BITS).view(np.int64)


def _shard_entries(
    block: int, length: int, keys: np.ndarray, counts: np.ndarray, bits: int
) -> pa.RecordBatch:
    """Pack sorted keys and counts into one row per shard. A key's shard is its leading `bits` bits."""
    shards = keys >> _KEY_BITS - bits
    rows = [
        {"block": block, "length": length, "shard": shards[start]}
        | _pack_entries(keys[start:end], counts[start:end])
        for start, end in pairwise([*np.flatnonzero(run_start_mask(shards)), len(keys)])
    ]
    return pa.RecordBatch.from_pylist(rows)


def _explode_ngrams(order: int, bits: int, batches: Batches) -> Batches:
    for blocks in batches:
        for row in range(len(blocks)):
            (block,) = blocks.slice(row, 1).to_pylist()
            for length, _, occurrences in _iter_ngrams(*_unpack_words(block), order):
                if len(occurrences):
                    yield _shard_entries(
                        block["block"],
                        length,
                        *np.unique(occurrences, return_counts=True),
                        bits,
                    )


def _sum_counts_by_key(ngrams: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = ngrams.to_pylist()
    keys = np.concatenate([_unpack_keys(row) for row in rows])
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[starts]], np.add.reduceat(
        np.concatenate([_unpack(row["counts"]) for row in rows])[order], starts
    )


def _lookup_counts(
    ngrams: pa.Table, sorted_keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Merge-join n-grams to counts sorted by key. Keys are omitted from the result, as the block can derive them."""
    packed_totals = []
    for row in ngrams.to_pylist():
        found, indices = lookup_sorted(sorted_keys, _unpack_keys(row))
        totals = np.ones(len(found), np.int64)
        totals[found] = counts[indices]
        packed_totals.append(_pack(totals))
    return ngrams.select(["block", "length", "shard"]).append_column(
        "totals", pa.array(packed_totals, pa.binary())
    )


def _totals(answers: pa.Table, length: int) -> np.ndarray:
    """Unpack the looked-up counts for a block's n-grams of one length, in key order."""
    packed = (
        answers.filter(pc.field("length") == length)
        .sort_by("shard")["totals"]
        .to_pylist()
    )
    return np.concatenate([np.empty(0, np.int64), *map(_unpack, packed)])


def _build_count_table(ngrams: pa.Table) -> pa.Table:
    """Build one shard's count table, omitting singleton n-grams because they occur in no other document."""
    keys, counts = _sum_counts_by_key(ngrams)
    entries = _pack_entries(keys[counts > 1], counts[counts > 1])
    return pa.Table.from_pylist([{"shard": ngrams["shard"][0].as_py()} | entries])


def _join_count_table(ngrams: pa.Table, table: pa.Table) -> pa.Table:
    (entries,) = table.to_pylist()
    return _lookup_counts(ngrams, _unpack_keys(entries), _unpack(entries["counts"]))


def _propagate_counts(ngrams: pa.Table, answers: pa.Table) -> pa.Table:
    return _lookup_counts(
        ngrams,
        distinct(np.concatenate([_unpack_keys(row) for row in ngrams.to_pylist()])),
        _totals(answers, 0),
    )


def _join_corpus_counts(ngrams: DataFrame, levels: list[int]) -> DataFrame:
    """Look up corpus counts for n-grams sharded by the first of `levels`, in count tables sharded by the last."""
    bits, *next_levels = levels
    if not next_levels:
        tables = ngrams.groupBy("shard").applyInArrow(
            _build_count_table, f"shard bigint, {_ENTRY_SCHEMA}"
        )
        return (
            ngrams.groupBy("shard")
            .cogroup(tables.groupBy("shard"))
            .applyInArrow(_join_count_table, _LOOKUP_RESULT_SCHEMA)
        )

    def merge_and_reshard(rows: pa.Table) -> pa.Table:
        """Sum and reshard a relay's counts. The next level treats it as one block with n-grams of all lengths."""
        return pa.table(
            _shard_entries(
                rows["relay"][0].as_py(), 0, *_sum_counts_by_key(rows), next_levels[0]
            )
        )

    relays_per_shard = 1 << next_levels[-1] - bits
    relays = ngrams.withColumn(
        "relay",
        F.col("shard") * relays_per_shard
        + F.pmod(F.xxhash64("block"), relays_per_shard),
    )
    relay_counts = _join_corpus_counts(
        relays.groupBy("relay").applyInArrow(merge_and_reshard, _NGRAM_SCHEMA),
        next_levels,
    )
    return (
        relays.groupBy("relay")
        .cogroup(relay_counts.groupBy("block"))
        .applyInArrow(_propagate_counts, _LOOKUP_RESULT_SCHEMA)
    )


def _leave_one_out_counts(
    keys: np.ndarray,
    doc_indices: np.ndarray,
    sorted_keys: np.ndarray,
    totals: np.ndarray,
) -> np.ndarray:
    """Return each occurrence's n-gram count outside its own document, given the corpus `totals` of `sorted_keys`."""
    order = np.argsort(keys)
    order = np.sort(np.cumsum(run_start_mask(keys[order])) << 32 | order) & 0xFFFFFFFF
    starts = np.flatnonzero(
        run_start_mask(keys[order]) | run_start_mask(doc_indices[order])
    )
    in_doc_counts = np.diff(starts, append=len(keys))
    counts = np.empty(len(keys), np.int64)
    counts[order] = np.repeat(
        totals[np.searchsorted(sorted_keys, keys[order[starts]])] - in_doc_counts,
        in_doc_counts,
    )
    return counts


def _sum_document_scores(
    words: np.ndarray,
    lengths: np.ndarray,
    tables: list[tuple],
    backoff: float,
    corpus_words: int,
) -> pa.Table:
    """Score the words in a batch of documents from the lowest n-gram order up, and sum the log scores per document."""
    doc_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    context_counts = np.maximum(corpus_words - lengths, 1)[doc_indices]
    scores = 1 / context_counts
    for (_, is_end, keys), table in zip(
        _iter_ngrams(words, lengths, len(tables)), tables, strict=True
    ):
        counts = np.zeros(len(doc_indices), np.int64)
        counts[is_end] = _leave_one_out_counts(keys, doc_indices[is_end], *table)
        scores[is_end] *= backoff
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        context_counts = np.roll(counts, 1)
    return pa.table(
        {
            "n_words": lengths,
            "n_matched": np.bincount(doc_indices[counts > 0], minlength=len(lengths)),
            "log10_score": np.bincount(
                doc_indices, np.log10(scores), len(lengths)
            ).astype(float),
        }
    )


def _score_block(
    order: int, backoff: float, corpus_words: int, blocks: pa.Table, counts: pa.Table
) -> pa.Table:
    (block,) = blocks.to_pylist()
    words, lengths = _unpack_words(block)
    tables = [
        (distinct(keys), _totals(counts, length))
        for length, _, keys in _iter_ngrams(words, lengths, order)
    ]
    offsets = sizes_to_offsets(lengths)
    batch_starts = np.flatnonzero(run_start_mask(offsets[:-1] // _SCORING_BATCH_WORDS))
    scores = (
        _sum_document_scores(
            words[offsets[start] : offsets[end]],
            lengths[start:end],
            tables,
            backoff,
            corpus_words,
        )
        for start, end in pairwise([*batch_starts, len(lengths)])
    )
    return (
        pa.concat_tables(scores)
        .add_column(0, "doc_id", pa.array(block["doc_ids"], pa.int64()))
        .combine_chunks()
    )


def score_documents(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = 20 << 20,
    fan_out_bits: int = 13,
) -> DataFrame:
    """Return one row per document: `doc_id`, `n_words`, `n_matched`, `log10_score` and `perplexity`.

    Words are lowercased runs of letters, digits and non-ASCII characters. Scoring is leave-one-out: it uses
    the counts of all other rows, so a document cannot inflate its own score. A word's score is the count of
    the longest seen n-gram ending in it, divided by the count of that n-gram's context, times `backoff` for
    each longer unseen n-gram up to `order`. A unigram's context is all words, and an unseen word backs off
    to a count of 1. `n_matched` counts the words whose full-order n-gram was seen.

    A null or empty text has score 0 and a null perplexity. Every row is scored, even if its id is null or
    duplicated, and duplicate texts raise each other's scores. Each block holds `block_bytes` of text and
    splits at most `2 ** fan_out_bits` ways; these affect task memory and work but not the result.
    """
    blocks = materialize(
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .mapInArrow(partial(_to_blocks, block_bytes), _BLOCK_SCHEMA)
        .withColumn("block", F.monotonically_increasing_id())
    )
    corpus_words = blocks.agg(F.sum("n_words")).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_bits = max(n_partitions, corpus_words // (2 * _SHARD_WORDS)).bit_length()
    levels = [*range(fan_out_bits, shard_bits, fan_out_bits), shard_bits]
    ngrams = blocks.drop("doc_ids").mapInArrow(
        partial(_explode_ngrams, order, levels[0]), _NGRAM_SCHEMA
    )
    corpus_counts = _join_corpus_counts(ngrams, levels)

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        return _score_block(order, backoff, corpus_words, block, answers)

    return (
        blocks.groupBy("block")
        .cogroup(corpus_counts.groupBy("block"))
        .applyInArrow(
            score, "doc_id bigint, n_words bigint, n_matched bigint, log10_score double"
        )
        .withColumn("perplexity", F.expr("pow(10, -try_divide(log10_score, n_words))"))
    )
