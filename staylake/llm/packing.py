"""Pack documents into training sequences with a consistent source mixture.

Each large source has its own token queue, and deficit round robin (Shreedhar and Varghese, 1995) fills
each context window from all queues. Deficits are computed directly from the window index, so tasks need
no coordination across partitions and the result is independent of partitioning.

Small sources would get only a token or two per window, so they share a single queue instead. Within it,
whole documents are interleaved in proportion to each source's token count.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylake.llm.arrays import sizes_to_offsets, expand_segment_indices
from staylake.llm.texts import (
    Chunks,
    add_columns_with_arrow,
    to_buffers,
    from_buffers,
    ordinal_encode,
    read_vocabulary,
    deterministic_uniform,
)
from staylake.llm.tokenization import TextEncoder
from staylake.sources.scratch import materialize

_PIECE_SCHEMA = (
    "doc_id bigint, source string, doc_tokens bigint, start bigint, length bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)

# Each distinct word is encoded once per chunk, so larger chunks avoid more repeated work.
_CHUNK_BYTES = 20 << 20

# Target tokens per bucket when computing queue positions. At least 256 buckets are used.
_BUCKET_TOKENS = 1 << 24


@dataclass(frozen=True)
class DeficitRoundRobin:
    """Deficit round robin scheduler, given each queue's token count and weight in service order.

    In each window, a queue is credited its weighted share of the slots left by earlier queues. It
    consumes the integer part and carries the fraction forward as its deficit, so its cumulative
    allocation is the floor of its cumulative credit. Queues must be ordered by exhaustion time, earliest
    first; an exhausted queue's slots are redistributed proportionally. Zero-weight queues are served
    only after all others are exhausted, in proportion to their token counts.
    """

    supplies: np.ndarray
    weights: np.ndarray
    window: int

    def _earned(self, queue: int, slots: np.ndarray) -> np.ndarray:
        """Return the floor of a queue's share of `slots`, using the smaller weight to avoid precision loss."""
        weights = (
            self.weights[queue:]
            if self.weights[queue:].any()
            else self.supplies[queue:].clip(min=1.0)
        )
        queue_weight = weights[0]
        other_weight = weights[1:].sum()
        if queue_weight <= other_weight:
            return (slots * queue_weight / weights.sum()).astype(np.int64)
        return slots - np.ceil(slots * other_weight / weights.sum()).astype(np.int64)

    def served(
        self, queues: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token counts served before each window, as (all preceding queues, the given queue)."""
        later_supply = self.supplies.sum()
        slots = remaining = np.minimum(windows * self.window, later_supply)
        preceding_served = np.zeros_like(slots)
        queue_served = np.zeros_like(slots)
        for queue, supply in enumerate(self.supplies):
            later_supply -= supply
            allocated = self._earned(queue, remaining).clip(
                remaining - later_supply, supply
            )
            np.subtract(slots, remaining, out=preceding_served, where=queues == queue)
            np.copyto(queue_served, allocated, where=queues == queue)
            remaining = remaining - allocated
        return preceding_served, queue_served

    def window_of(self, queues: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Binary search for the index of the window containing each (queue, position) token."""
        windows = np.zeros_like(positions)
        for bit in reversed(
            range(int(self.supplies.sum() // self.window).bit_length())
        ):
            candidates = windows + (1 << bit)
            windows = np.where(
                self.served(queues, candidates)[1] <= positions, candidates, windows
            )
        return windows


def _tokenize_documents(
    docs: DataFrame, tokenizer_json: str, eos_id: int, dtype: str
) -> DataFrame:
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    eos_bytes = np.array(eos_id, dtype).tobytes()

    def tokenize(chunks: Chunks) -> Iterator[tuple]:
        encoder = None
        for texts in chunks:
            encoder = encoder or TextEncoder(tokenizer_broadcast.value, dtype)
            ids = pc.binary_join_element_wise(encoder.encode(texts), eos_bytes, b"")
            yield pc.binary_length(ids).to_numpy() // len(eos_bytes), ids

    input_df = docs.select(
        F.col("doc_id").cast("bigint"), F.col("source").cast("string"), "text"
    )
    return add_columns_with_arrow(
        input_df, "doc_tokens bigint, ids binary", tokenize, chunk_bytes=_CHUNK_BYTES
    ).drop("text")


def _with_token_positions(
    docs: DataFrame, group_key: Column, sort_key: Column, total_tokens: int
) -> DataFrame:
    """Add `position`, the number of tokens preceding each document in its group, ordered by `sort_key`.

    `sort_key` should be spread over the 64-bit range. Groups are range-bucketed on it, so even the
    largest source's prefix sum is distributed across many tasks.
    """
    bucket_bits = max(8, (total_tokens // _BUCKET_TOKENS).bit_length())
    bucketed = docs.withColumns(
        {
            "line": group_key,
            "turn": sort_key,
            "bucket": F.shiftright(sort_key, 64 - bucket_bits),
        }
    )
    bucket_totals = bucketed.groupBy("line", "bucket").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    group_window = (
        Window.partitionBy("line")
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bucket_offsets = bucket_totals.withColumn(
        "base", F.sum("tokens").over(group_window) - F.col("tokens")
    )
    bucket_window = Window.partitionBy("line", "bucket").orderBy(
        "turn", "doc_id", "source", "digest"
    )
    running_total = F.sum("doc_tokens").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    position = F.col("base") + running_total - F.col("doc_tokens")
    return bucketed.join(bucket_offsets, ["line", "bucket"]).select(
        *docs.columns, position.alias("position")
    )


def _interleave_sources(
    docs: DataFrame, random_key: Column, total_tokens: int
) -> DataFrame:
    """Add `position` within a shared queue, interleaving sources in proportion to their token counts.

    Documents are ordered by their source's fractional progress at a point inside the document, so all
    sources advance at the same rate, to within one document. The point is pseudorandom; otherwise all
    single-document sources would be scheduled together. Token ids only pass through the final join.
    """
    metadata = docs.select(
        "row",
        "doc_id",
        "source",
        "doc_tokens",
        "digest",
        F.struct("source").alias("origin"),
    )
    source_totals = metadata.groupBy("origin").agg(F.sum("doc_tokens").alias("supply"))
    progress = (
        F.col("position")
        + F.col("doc_tokens") * deterministic_uniform(random_key, "source")
    ) / F.col("supply")
    sort_key = (
        ((progress - 0.5) * np.nextafter(2.0**64, 0).item()).cast("bigint").alias("due")
    )
    scheduled = (
        _with_token_positions(metadata, F.col("origin"), random_key, total_tokens)
        .join(source_totals, "origin")
        .select(*metadata.columns, sort_key)
    )
    return docs.join(
        _with_token_positions(scheduled, F.lit(0), F.col("due"), total_tokens).select(
            "row", "position"
        ),
        "row",
    )


def _assign_queue_positions(
    docs: DataFrame, shared_queue: int, total_tokens: int, seed: int
) -> DataFrame:
    """Randomize the order within each source and add `position`, a document's token offset in its queue."""
    random_key = F.xxhash64("doc_id", "doc_tokens", F.lit(seed))
    is_shared = F.col("queue") == shared_queue
    dedicated_docs = _with_token_positions(
        docs.filter(~is_shared), F.col("queue"), random_key, total_tokens
    )
    return dedicated_docs.unionByName(
        _interleave_sources(docs.filter(is_shared), random_key, total_tokens)
    )


def _split_into_pieces(
    rounds: DeficitRoundRobin, dtype: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        queues = batch["queue"].to_numpy()
        doc_starts = batch["position"].to_numpy()
        doc_ends = doc_starts + batch["doc_tokens"].to_numpy()
        first_windows = rounds.window_of(queues, doc_starts)
        doc_idx, piece_idx = expand_segment_indices(
            rounds.window_of(queues, doc_ends - 1) - first_windows + 1
        )
        windows = first_windows[doc_idx] + piece_idx
        preceding_starts, queue_starts = rounds.served(queues[doc_idx], windows)
        preceding_ends, queue_ends = rounds.served(queues[doc_idx], windows + 1)
        starts = np.maximum(queue_starts, doc_starts[doc_idx])
        lengths = np.minimum(queue_ends, doc_ends[doc_idx]) - starts
        ids = to_buffers(batch["ids"].cast(pa.binary()))[0].view(dtype).astype("<u4")
        non_empty = lengths > 0
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(doc_idx[non_empty])
                    for name in ("doc_id", "source", "doc_tokens")
                },
                "start": (starts - doc_starts[doc_idx])[non_empty],
                "length": lengths[non_empty],
                "sequence_id": windows[non_empty],
                "offset": (preceding_ends - preceding_starts + starts - queue_starts)[
                    non_empty
                ],
                "ids": from_buffers(
                    pa.binary(), ids, 4 * sizes_to_offsets(lengths[non_empty])
                ),
            }
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    window: int = 4096,
    eos_id: int = 2,
    shares: Mapping[str, float] | None = None,
    min_quantum: int = 16,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces that fill sequences of `window` tokens. Only the last may be partial.

    Each document is encoded with the `tokenizers` file at `tokenizer_path` and terminated with `eos_id`.
    Each output row is one piece: the document's `doc_id`, `source` and `doc_tokens`, the piece's `start`
    in the document and `length`, its `sequence_id` and `offset` in that sequence, and its `ids` as
    little-endian uint32 values.

    `shares` sets each source's fraction of every window until its tokens are exhausted. It defaults to
    the source's fraction of the corpus, so all sources finish together. A shared queue takes the remaining
    slots. It holds null sources and those missing from `shares` or, by default, those too small to fill
    `min_quantum` tokens per window. These are interleaved by whole documents, in proportion to their
    token counts. A source with a share of 0 is packed after all others.

    Null or empty text encodes to just `eos_id`, and long text spans multiple sequences. Every row is
    packed, even if its id is null or duplicated. `seed` controls the order within each source.
    """
    if shares and min(shares.values()) < 0:
        raise ValueError("Shares cannot be negative.")
    tokenizer_json = read_vocabulary(tokenizer_path, "word_bpe_49k.json")
    max_token_id = max(eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
    identity_columns = {
        "row": F.monotonically_increasing_id(),
        "digest": F.xxhash64("ids"),
    }
    tokenized = materialize(
        _tokenize_documents(docs, tokenizer_json, eos_id, dtype).withColumns(
            identity_columns
        )
    )

    source_totals = tokenized.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    total_tokens = tokenized.agg(F.sum("doc_tokens")).first()[0] or 0
    min_share = min_quantum / window
    has_queue = (
        F.col("source").isin(list(shares))
        if shares
        else F.col("tokens") >= min_share * total_tokens
    )
    dedicated_sources = dict(
        sorted(source_totals.filter(F.col("source").isNotNull() & has_queue).collect())
    )
    queue_sizes = np.array(
        [total_tokens - sum(dedicated_sources.values()), *dedicated_sources.values()]
    )
    if shares:
        remaining_share = max(round(1 - sum(shares.values()), 15), 0)
        weights = np.array(
            [remaining_share, *(shares[source] for source in dedicated_sources)], float
        )
    else:
        weights = queue_sizes / max(total_tokens, 1)
    exhaustion_times = np.divide(
        queue_sizes, weights, out=np.full(len(weights), np.inf), where=weights > 0
    )
    service_order = np.argsort(exhaustion_times, kind="stable")
    scheduler = DeficitRoundRobin(
        queue_sizes[service_order], weights[service_order], window
    )

    queue_ids = np.argsort(service_order).tolist()
    queue = F.lit(queue_ids)[ordinal_encode(list(dedicated_sources), "source")]
    return (
        _assign_queue_positions(
            tokenized.withColumn("queue", queue), queue_ids[0], total_tokens, seed
        )
        .select("doc_id", "source", "doc_tokens", "ids", "queue", "position")
        .mapInArrow(partial(_split_into_pieces, scheduler, dtype), _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `tokens`, piece `offsets` and concatenated `ids`.

    The ids are padded to `window` unless the token count is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("tokens") == 1, F.col("tokens"))
        .otherwise(window)
        .cast("int")
    )
    return grouped.select(
        "sequence_id",
        "tokens",
        F.col("parts.offset").alias("offsets"),
        F.rpad(ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))).alias(
            "ids"
        ),
    )
