from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from staylake.llm.packing import DeficitRoundRobin, assemble_sequences, pack_documents
from staylake.llm.queries import packed_pieces
from staylake.llm.texts import read_vocabulary
from staylake.llm.tokenization import TextEncoder
from tests.llm.corpus import with_conflicting_columns, make_documents, random_text
from tests.rows import row_multiset


def make_reference_encoder(name: str = "word_bpe_49k.json"):
    tokenizer = Tokenizer.from_str(read_vocabulary(None, name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunked_encoding_matches_reference_tokenizer(name):
    rng = Random(1)
    fragments = [
        *"aEß.,!?'s \n\t\x1c\x85 ́İΣ9你😀",
        " ",
        " ",
        "the",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(1500)]
    texts += [f"a{chr(code_point)}b {chr(code_point)}." for code_point in range(0x600)]
    encoded = TextEncoder(read_vocabulary(None, name), "<u2").encode(pa.array(texts))
    assert [
        np.frombuffer(token_ids, "<u2").tolist() for token_ids in encoded.to_pylist()
    ] == list(map(make_reference_encoder(name), texts))


def test_closed_form_matches_iterative_deficit_round_robin():
    queue_sizes = [300, 2000, 9000, 30_000]
    weights = [3, 5, 7, 1]
    window = 37
    scheduler = DeficitRoundRobin(
        np.array(queue_sizes), np.array(weights, float), window
    )
    deficits, consumed = [Fraction(0)] * 4, [0] * 4
    for round_number in range(1, sum(queue_sizes) // window + 2):
        slots = min(window, sum(queue_sizes) - sum(consumed))
        for queue, weight in enumerate(weights):
            deficits[queue] += Fraction(slots * weight, sum(weights[queue:]))
            served = min(int(deficits[queue]), queue_sizes[queue] - consumed[queue])
            deficits[queue], consumed[queue], slots = (
                deficits[queue] - served,
                consumed[queue] + served,
                slots - served,
            )
        assert (
            scheduler.served(np.arange(4), np.full(4, round_number))[1].tolist()
            == consumed
        )
    assert consumed == queue_sizes


def test_packs_each_token_exactly_once_without_gaps(spark, corpus_dir):
    encode = make_reference_encoder()
    pieces = packed_pieces(spark, corpus_dir).collect()
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    token_ids_by_doc = {
        row["doc_id"]: np.array([*encode(row["text"]), 2], "<u4") for row in rows
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        token_ids = token_ids_by_doc[piece.doc_id]
        assert (piece.start, piece.offset) == (
            doc_offsets[piece.doc_id],
            sequence_lengths[piece.sequence_id],
        )
        assert piece.doc_tokens == len(token_ids)
        assert piece.length > 0 and piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        doc_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert list(sequence_lengths) == list(range(len(sequence_lengths))) and set(
        list(sequence_lengths.values())[:-1]
    ) == {4096}


def test_windows_match_target_mixture_regardless_of_partitioning(spark):
    rng = Random(2)
    docs = make_documents(
        spark,
        [
            (n, random_text(rng, 20), None, ["hot", "hot", "rare", None][n % 4])
            for n in range(200)
        ],
    )
    shares = {"hot": 0.3, "rare": 0.6}
    pieces = pack_documents(docs, window=64, shares=shares, min_quantum=1).collect()
    assert row_multiset(
        pack_documents(docs.repartition(5), window=64, shares=shares, min_quantum=1)
    ) == row_multiset(pieces)

    counts_by_window = defaultdict(Counter)
    for piece in pieces:
        counts_by_window[piece.sequence_id][piece.source] += piece.length
    last_rare_window = max(
        window_id for window_id, counts in counts_by_window.items() if counts["rare"]
    )
    packed_tokens = Counter()
    for window_id in range(last_rare_window):
        packed_tokens += counts_by_window[window_id]
        assert packed_tokens == pytest.approx(
            {
                source: share * 64 * (window_id + 1)
                for source, share in (shares | {None: 0.1}).items()
            },
            abs=2,
        )
    assert last_rare_window > 20 and counts_by_window[
        last_rare_window + 1
    ] == pytest.approx({"hot": 48, None: 16}, abs=1)


def test_hundreds_of_small_sources_each_track_their_target_share(spark):
    small_sources = [None, *(f"site {n}" for n in range(299))]
    docs = make_documents(
        spark,
        [
            (n, "a b c", None, source)
            for n, source in enumerate(small_sources * 20 + ["hot"] * 3000)
        ],
    )
    pieces = pack_documents(docs).collect()
    assert row_multiset(pack_documents(docs.repartition(5))) == row_multiset(pieces)
    packed_tokens = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert 4096 * piece.sequence_id + piece.offset == packed_tokens.total()
        packed_tokens[piece.source] += piece.length
        if packed_tokens.total() % 4096 == 0:
            assert [packed_tokens[source] for source in small_sources] == pytest.approx(
                [packed_tokens.total() / 450] * 300, abs=4
            )
    assert packed_tokens == dict.fromkeys(small_sources, 80) | {"hot": 12_000}


def test_tiny_share_is_not_inflated_and_zero_share_sources_are_packed_last(spark):
    token_counts = {"hot": 40_920, "rare": 41, "unwanted": 300, None: 100}
    docs = make_documents(
        spark,
        [
            (n, "a " * (size - 1), None, source)
            for n, (source, size) in enumerate(token_counts.items())
        ],
    )
    pieces = pack_documents(
        docs, shares={"hot": 0.999, "rare": 0.001, "unwanted": 0}
    ).collect()
    packed_tokens = Counter()
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert 4096 * piece.sequence_id + piece.offset == packed_tokens.total()
        packed_tokens[piece.source] += piece.length
        if packed_tokens.total() % 4096 == 0:
            assert packed_tokens == pytest.approx(
                {
                    "hot": 0.999 * packed_tokens.total(),
                    "rare": 0.001 * packed_tokens.total(),
                },
                abs=1,
            )
    assert packed_tokens == token_counts


def test_edge_case_rows_round_trip_through_sequences(spark):
    rows = [
        (None, "a b c"),
        (None, "a b c"),
        (1, None),
        (1, ""),
        (2, "long text " * 20_000, None, "web"),
    ]
    pieces_df = pack_documents(
        with_conflicting_columns(make_documents(spark, rows)), window=1000
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, 1000, pad_id=7).collect()
    }
    restored = defaultdict(list)
    for piece in sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    ):
        token_ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored[piece.doc_id] += token_ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    encode = make_reference_encoder()
    assert restored == {
        None: [*encode("a b c"), 2] * 2,
        1: [2, 2],
        2: [*encode(rows[-1][1]), 2],
    }
    assert np.frombuffer(sequences[40].ids, "<u4")[11:].tolist() == [7] * 989


def test_power_of_two_length_is_not_padded_and_empty_input_returns_empty_result(spark):
    assert row_multiset(
        assemble_sequences(pack_documents(make_documents(spark, [(1, "a b c")])))
        .selectExpr("length(ids)")
        .collect()
    ) == row_multiset([(16,)])
    assert pack_documents(make_documents(spark, [])).isEmpty()
