"""Utilities for passing text to Python workers in size-bounded Arrow chunks and splitting it into words."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from staylake.llm.arrays import run_start_mask, sizes_to_offsets

Chunks = Iterator[pa.Array]

# Translation table that keeps alphanumeric and non-ASCII bytes and maps all others to a space.
WORD_BYTE_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def ordinal_encode(categories: Sequence[str], column: str) -> Column:
    """Return the 1-based index of the column's value in `categories`, or 0 for null and unknown values."""
    category_array = F.lit(list(categories)).cast("array<string>")
    return F.coalesce(
        F.array_position(category_array, F.col(column).cast("string")), F.lit(0)
    ).cast("int")


def read_vocabulary(path: str | None, default_name: str) -> str:
    """Read the tokenizer file at `path`, defaulting to `default_name` in the `TOKENIZER_DIR` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a tokenizer file, or set TOKENIZER_DIR to the folder of {default_name}."
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_text(
        encoding="utf-8"
    )


def chunk_bounds(texts: pa.Array, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    """Return row ranges of similar byte size, each at most `chunk_bytes` plus one text. No text is split."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    num_chunks = offsets[-1] // chunk_bytes + 1
    starts = np.flatnonzero(
        run_start_mask(offsets[:-1] * num_chunks // max(offsets[-1], 1))
    )
    return pairwise([*starts.tolist(), len(texts)])


def add_columns_with_arrow(
    df: DataFrame,
    schema: str,
    compute: Callable[[Chunks], Iterator[Sequence]],
    column: str = "text",
    chunk_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns in `schema` using an Arrow UDF, replacing existing columns of the same name.

    `compute` is called once per task and yields the new columns for each chunk of texts. Only
    `column` is sent to Python, so the other columns may have any name and type.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    @F.arrow_udf(output_schema)
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunks = (
            texts[start:end].cast(pa.string())
            for texts in batches
            for start, end in chunk_bounds(texts, chunk_bytes)
        )
        for columns in compute(chunks):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        # Python workers are reused and would otherwise hold on to peak memory in later jobs.
        pa.default_memory_pool().release_unused()

    # Wrap the UDF in a generator (`inline`) so filter pushdown cannot duplicate the call and run it twice.
    return df.drop(*output_schema.names).select(
        "*", F.inline(F.array(compute_columns(sanitize_text(column))))
    )


def to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and each value's offset into them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffers(
    data_type: pa.DataType, data: np.ndarray | bytes, offsets: np.ndarray
) -> pa.Array:
    """Build a string or binary array from bytes and offsets. Inverse of `to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words, where text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        num_empty_before = np.searchsorted(np.flatnonzero(~non_empty), offsets)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[non_empty],
            offsets - num_empty_before,
        )

    @classmethod
    def plain(cls, texts: pa.Array) -> EncodedWords:
        """Lowercase texts and split them on non-alphanumeric ASCII characters."""
        data, offsets = to_buffers(pc.utf8_lower(texts))
        return cls.of(
            from_buffers(
                pa.string(), data.tobytes().translate(WORD_BYTE_TABLE), offsets
            )
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def vocabulary_hashes(self) -> np.ndarray:
        words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
