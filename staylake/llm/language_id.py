"""Language identification using a string kernel and kernel ridge regression.

The kernel counts the n-grams shared by two texts, over all lengths up to a limit (a blended spectrum
presence bits kernel), normalized to 1 for identical texts. See Ionescu, Popescu and Cahill,
"Can characters reveal your native language?" (2014). N-grams are taken over the UTF-8 bytes of the
lowercased words, so every script is supported and each n-gram is its own collision-free key.

The regression is one-vs-rest, with one output per language. The solution is restricted to linear
combinations of a few landmark passages (the Nyström method), which bounds the model size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.arrays import run_start_mask, distinct, lookup_sorted
from staylake.llm.texts import (
    add_columns_with_arrow,
    to_buffers,
    chunk_bounds,
    ordinal_encode,
    deterministic_uniform,
    sanitize_text,
)
from staylake.sources.scratch import materialize, release

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_LETTER = r"\p{L}"
_LETTER_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)
_PASSAGE_CHARS = (20, 1000)
_CHUNK_BYTES = 1 << 18
_MATRIX_CELLS = 1 << 21
_FITTING_TASKS = 8

# Regression outputs are close to 0 or 1, so scale them by this factor before computing softmax scores.
_CONFIDENCE_SCALE = 10


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of the lowercased texts, with a single space before and after each word."""
    data, offsets = to_buffers(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    data = _LETTER_BYTES[data]
    is_extra_space = (data == ord(" ")) & ~run_start_mask(data)
    is_extra_space[offsets[:-1]] = False
    return data[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (n-gram, row index) pairs as parallel arrays, sorted by n-gram."""
    data, offsets = _normalize_texts(texts)
    pairs = np.empty(0, np.uint64)
    for start in range(0, len(data), 2 * _CHUNK_BYTES):
        end = start + 2 * _CHUNK_BYTES + _MAX_NGRAM_LENGTH - 1
        unigrams = data[start:end].astype(np.uint64) << 32
        rows = np.repeat(
            np.arange(len(texts), dtype=np.uint64), np.diff(offsets.clip(start, end))
        )
        ngrams = unigrams
        pair_arrays = [pairs, unigrams | rows]
        for shift in range(1, _MAX_NGRAM_LENGTH):
            ngrams = ngrams[:-1] << 8 | unigrams[shift:]
            pair_arrays.append((ngrams | rows[shift:])[rows[shift:] == rows[:-shift]])
        pairs = distinct(np.concatenate(pair_arrays))
    return pairs >> 32, (pairs & 0xFFFFFFFF).astype(np.int64)


def _project_texts(
    texts: pa.Array, vocab: np.ndarray, get_vectors: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Multiply the texts' normalized presence matrix by the vectors of the n-grams in `vocab`."""
    ngrams, rows = _extract_ngrams(texts)
    norms = np.sqrt(np.bincount(rows, minlength=len(texts)))
    is_first = run_start_mask(ngrams)
    in_vocab, vocab_indices = lookup_sorted(vocab, ngrams[is_first])
    pair_in_vocab = in_vocab[np.cumsum(is_first) - 1]
    rows = rows[pair_in_vocab]
    columns = np.cumsum(is_first[pair_in_vocab]) - 1

    total = 0.0
    block_size = _MATRIX_CELLS // max(len(texts), 256)
    for start in range(0, len(vocab_indices) + 1, block_size):
        block = vocab_indices[start : start + block_size]
        pair_slice = slice(*np.searchsorted(columns, [start, start + block_size]))
        presence = np.zeros((len(block), len(texts)), np.float32)
        presence[columns[pair_slice] - start, rows[pair_slice]] = 1
        total = total + presence.T @ get_vectors(block)
    return total / norms[:, None]


class Landmarks:
    """Landmark passages that form the basis of the kernel approximation."""

    def __init__(self, passages: pa.Array):
        ngrams, rows = _extract_ngrams(passages)
        self.grams = distinct(ngrams)
        self._norms = np.sqrt(np.bincount(rows))
        self._rows = rows
        self._columns = np.cumsum(run_start_mask(ngrams)) - 1
        self._bits = np.zeros((len(self.grams), (len(passages) + 7) // 8), np.uint8)
        np.bitwise_or.at(
            self._bits, (self._columns, rows // 8), (128 >> rows % 8).astype(np.uint8)
        )

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Compute the kernel matrix, with one row per text and one column per landmark."""

        def unpack_presence(indices: np.ndarray) -> np.ndarray:
            return np.unpackbits(
                self._bits[indices], axis=1, count=len(self._norms)
            ).astype(np.float32)

        return _project_texts(texts, self.grams, unpack_presence) / self._norms

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Convert landmark coefficients to n-gram weights, so prediction needs one matrix product instead of two."""
        weighted = coefficients / self._norms[:, None]
        return np.column_stack(
            [np.bincount(self._columns, output[self._rows]) for output in weighted.T]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Linear language classifier. `weights` has one row per landmark n-gram in `grams` and one column per language."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        logits = _CONFIDENCE_SCALE * _project_texts(
            texts, self.grams, self.weights.__getitem__
        ).round(9)
        max_logits = logits.max(axis=1)
        # The softmax includes an implicit "unknown" class with logit 0, which is what an unseen script gets.
        scores = 1 / (
            np.exp(-max_logits) + np.exp(logits - max_logits[:, None]).sum(axis=1)
        )
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        labels = np.array([*self.languages, UNDETERMINED], object)
        return (
            labels[np.where(has_letter, logits.argmax(axis=1), -1)].tolist(),
            scores * has_letter,
        )


def _normal_equations(
    landmarks: Landmarks, languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sums of K'K and K'Y, stacked horizontally."""
    sums = 0
    for batch in batches:
        for start, end in chunk_bounds(batch["text"], _CHUNK_BYTES):
            kernel = landmarks.kernel(batch["text"][start:end].cast(pa.string()))
            targets = np.eye(languages)[batch["language"][start:end].to_numpy()]
            sums = sums + kernel.T @ np.hstack([kernel, targets])
    if np.ndim(sums):
        yield pa.record_batch({"sums": [sums.tobytes()]})


def _sample_examples(
    labelled_docs: DataFrame, text_counts: dict[str, int], examples_per_language: int
) -> DataFrame:
    """Sample distinct texts evenly across languages, adding a `passage` excerpt and a per-language `rank`."""
    language = ordinal_encode(list(text_counts), "lang") - 1
    min_chars, max_chars = _PASSAGE_CHARS
    length = (
        min_chars
        * F.pow(max_chars / min_chars, deterministic_uniform("text", F.lit("length")))
    ).cast("int")
    start = (
        F.greatest(F.length("text") - length, F.lit(0))
        * deterministic_uniform("text", F.lit("start"))
    ).cast("int")
    rank = deterministic_uniform("text") * F.lit(list(text_counts.values()))[language]
    return (
        labelled_docs.select(language.alias("language"), rank.alias("rank"), "text")
        .filter(F.col("rank") < examples_per_language)
        .distinct()
        .withColumn("passage", F.substr("text", start + 1, length))
    )


def fit_languages(
    docs: DataFrame,
    examples_per_language: int = 1000,
    landmarks: int = 512,
    reg_param: float = 0.1,
) -> LanguageModel:
    """Train a language classifier on documents with a non-null `lang` and at least one letter in `text`.

    Training uses a hash-based sample of about `examples_per_language` distinct texts per language.
    Each is used both in full and as a passage, so that the model also handles short texts.
    At most `landmarks` passages are collected to the driver, and the number of languages must not
    exceed `landmarks`. Returns an empty model if there is no training data.
    """
    labelled_docs = docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    counts = labelled_docs.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(counts.orderBy("lang").limit(landmarks + 1).collect())
    if len(text_counts) > landmarks:
        raise ValueError(f"There are more languages than the {landmarks} landmarks.")
    if not text_counts:
        return LanguageModel((), np.empty(0, np.uint64), np.empty((0, 0)))

    examples = materialize(
        _sample_examples(labelled_docs, text_counts, examples_per_language)
    )
    landmark_rows = (
        examples.orderBy("rank", "language").limit(landmarks).select("passage")
    )
    passages = pa.array([row.passage for row in landmark_rows.collect()], pa.string())
    basis = Landmarks(passages)
    partial_sums = (
        examples.select("language", F.explode(F.array("text", "passage")).alias("text"))
        .repartition(_FITTING_TASKS)
        .mapInArrow(partial(_normal_equations, basis, len(text_counts)), "sums binary")
        .collect()
    )
    release(examples)

    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        len(passages), -1
    )
    ktk, kty = np.hsplit(sums, [len(passages)])
    penalty = reg_param * basis.kernel(passages) + 1e-6 * np.eye(len(passages))
    coefficients = np.linalg.solve(ktk + penalty, kty)
    return LanguageModel(
        tuple(text_counts), basis.grams, basis.gram_weights(coefficients)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and `score`, a confidence from 0 to 1.

    Null texts and texts without letters get 'und' with score 0, as do all texts if the model is empty.
    Ties are broken alphabetically by language. Only `text` is read and there is no shuffle, so
    duplicates are preserved and other columns may be null.
    """
    predict = partial(map, model.predict)
    return add_columns_with_arrow(
        docs, "lang_pred string, score double", predict, chunk_bytes=_CHUNK_BYTES
    )


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep documents scoring above `min_score`, preserving their columns and filling null `lang` with the prediction.

    The default threshold accepts a text that is evenly split between two known languages.
    An empty model cannot score texts, so in that case every text containing a letter is kept.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(_LETTER))
    scored_docs = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return (
        scored_docs.filter(F.col("score") > min_score)
        .select(row.alias("row"))
        .select("row.*")
    )
