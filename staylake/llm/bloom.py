"""Bloom filters over a 64-bit hash column, built on the executors.

Each task builds two filters: one for all hashes it has seen, and one for duplicate hashes. A hash
sets one bit in each lane of a single 64-bit word, and only non-zero words are shuffled. The filters are
merged segment by segment, and an overlap between two of them in every lane of a word also counts as a duplicate.

The merged filters grow with the row count and stay on the executors. Only a folded copy of at most
`max_bytes`, in which adjacent words are ORed together, is collected and broadcast. Its saturation
therefore depends on the hashes it represents, regardless of how many other rows there are. Higher
saturation raises the false positive rate, but never causes false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import run_start_mask, splitmix64
from staylake.llm.texts import from_buffers

MAX_FILTER_BYTES = 64 << 20

_ROWS_PER_WORD = 2
_LANE_BITS = 12
_LANES = range(0, 5 * _LANE_BITS, _LANE_BITS)
_MIN_SEGMENTS = 512

# Bound task memory by limiting the hashes buffered before a flush and the words merged at once.
_HASH_BUFFER_SIZE = 1 << 20
_SEGMENT_WORDS = 1 << 22

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _FilterLayout:
    """A filter of `size` words, in segments of `segment_size`. Folding merges every `fold` words into one."""

    size: int
    segment_size: int
    fold: int

    @classmethod
    def of(cls, row_count: int, max_bytes: int) -> _FilterLayout:
        size = row_count // _ROWS_PER_WORD + 1
        return cls(
            size,
            min(size // _MIN_SEGMENTS + 1, _SEGMENT_WORDS),
            math.ceil(size / max(max_bytes // 8, 1)),
        )

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's word index and its bitmask within that word."""
        hashes = hashes.view(np.uint64)
        mixed_hashes = splitmix64(hashes)
        bits = np.zeros_like(hashes)
        for lane in _LANES:
            mixed_hashes, bit = np.divmod(mixed_hashes, _LANE_BITS)
            bits |= np.uint64(1 << lane) << bit
        return (hashes % self.size).astype(np.int64), bits


def _all_lanes_set(bits: np.ndarray) -> np.ndarray:
    masks = np.array([(1 << _LANE_BITS) - 1 << lane for lane in _LANES], np.uint64)
    return (bits[:, None] & masks).all(axis=1)


def _buffer_hashes(batches: Batches) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch["hash"].to_numpy())
        count += len(batch)
        if count >= _HASH_BUFFER_SIZE:
            yield np.concatenate(buffer)
            buffer, count = [], 0
    if count:
        yield np.concatenate(buffer)


def _by_word(words: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct word indices and the bitwise OR of the bitmasks for each."""
    order = np.argsort(words)
    run_starts = np.flatnonzero(run_start_mask(words[order]))
    return words[order[run_starts]], np.bitwise_or.reduceat(
        bits[..., order], run_starts, axis=-1
    )


def _build_partial_filters(layout: _FilterLayout, batches: Batches) -> Batches:
    for buffered_hashes in _buffer_hashes(batches):
        hashes, counts = np.unique(buffered_hashes, return_counts=True)
        words, bits = layout.places(hashes)
        words, (seen_bits, duplicate_bits) = _by_word(
            words, np.stack([bits, bits * (counts > 1)])
        )
        segments, words = np.divmod(words, layout.segment_size)
        offsets = np.append(np.flatnonzero(run_start_mask(segments)), len(words))
        columns = {
            "words": words.astype(np.uint32),
            "seen": seen_bits,
            "again": duplicate_bits,
        }
        yield pa.record_batch(
            {"segment": segments[offsets[:-1]]}
            | {
                name: from_buffers(pa.binary(), arr.tobytes(), offsets * arr.itemsize)
                for name, arr in columns.items()
            }
        )


def _merge_partial_filters(
    layout: _FilterLayout, repeats_only: bool, batches: Batches
) -> Batches:
    """Merge partial filters and yield the words of the folded filter. The input must be sorted by segment."""
    parts = (part for batch in batches for part in batch.to_pylist())
    for segment, segment_parts in groupby(parts, itemgetter("segment")):
        seen_bits, duplicate_bits = np.zeros((2, layout.segment_size), np.uint64)
        for part in segment_parts:
            words = np.frombuffer(part["words"], np.uint32)
            bits = np.frombuffer(part["seen"], np.uint64)
            overlap = seen_bits[words] & bits
            duplicate_bits[words] |= np.frombuffer(
                part["again"], np.uint64
            ) | overlap * _all_lanes_set(overlap)
            seen_bits[words] |= bits
        filter_bits = duplicate_bits if repeats_only else seen_bits
        if len(nonzero := np.flatnonzero(filter_bits)):
            words, bits = _by_word(
                (segment * layout.segment_size + nonzero) // layout.fold,
                filter_bits[nonzero],
            )
            yield pa.record_batch(
                {"words": [words.astype(np.uint32).tobytes()], "bits": [bits.tobytes()]}
            )


def _build_bloom_predicate(
    df: DataFrame, hash_col: Column, max_bytes: int, repeats_only: bool
) -> Column:
    layout = _FilterLayout.of(df.count(), max_bytes)
    folded_segments = (
        df.select(hash_col.alias("hash"))
        .mapInArrow(
            partial(_build_partial_filters, layout),
            "segment bigint, words binary, seen binary, again binary",
        )
        .repartition("segment")
        .sortWithinPartitions("segment")
        .mapInArrow(
            partial(_merge_partial_filters, layout, repeats_only),
            "words binary, bits binary",
        )
    )
    folded_filter = np.zeros(math.ceil(layout.size / layout.fold), np.uint64)
    for words, bits in folded_segments.collect():
        folded_filter[np.frombuffer(words, np.uint32)] |= np.frombuffer(bits, np.uint64)
    broadcast_filter = df.sparkSession.sparkContext.broadcast(folded_filter)

    @F.arrow_udf("boolean")
    def in_bloom_filter(hashes: pa.Array) -> pa.Array:
        words, bits = layout.places(hashes.to_numpy())
        return pa.array(broadcast_filter.value[words // layout.fold] & bits == bits)

    return in_bloom_filter(hash_col)


def might_be_duplicate(
    df: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Return a predicate matching every `hash_col` value that is duplicated in `df`, with rare false positives."""
    return _build_bloom_predicate(df, hash_col, max_bytes, repeats_only=True)


def might_contain(
    df: DataFrame, hash_col: Column, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Return a predicate matching every `hash_col` value that occurs in `df`, with rare false positives."""
    return _build_bloom_predicate(df, hash_col, max_bytes, repeats_only=False)
