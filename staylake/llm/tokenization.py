"""Turning chunks of texts into token ids inside a task."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from staylake.llm.texts import EncodedWords, from_buffers

# The Latin, Greek and Cyrillic blocks end here. Their letters normalize one by one.
_END_OF_SIMPLE_SCRIPTS = 0x530

_PROBE_TEXT = (
    " It's  a Test,\tÉté straße?!\r\nΟΔΟΣ Привет. 12.5% (x) é İz 你好 end... "
)


class TextEncoder:
    """Gives a text the ids that its tokenizer gives it, as bytes of the little-endian type `dtype`.

    The strings of special tokens count as ordinary text, so a document cannot forge them.

    A vocabulary that marks word ends and drops white space encodes each word by itself. Each distinct
    word of a chunk is then encoded only once, which is several times faster and gives the same ids.
    """

    def __init__(self, definition: str, dtype: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._dtype = np.dtype(dtype)
        self.encode: Callable[[pa.Array], pa.Array] = self._whole
        marks_word_ends = getattr(tokenizer.model, "end_of_word_suffix", None)
        if (
            marks_word_ends
            and tokenizer.normalizer is not None
            and tokenizer.pre_tokenizer is not None
        ):
            self._spellings = self._letter_spellings()
            if self._by_word(pa.array([_PROBE_TEXT])) == self._whole(
                pa.array([_PROBE_TEXT])
            ):
                self.encode = self._by_word

    def _letter_spellings(self) -> dict[int, str]:
        """What the model is shown for each letter that stays one letter when it is normalized."""
        letters = filter(str.isalpha, map(chr, range(_END_OF_SIMPLE_SCRIPTS)))
        normalized = {
            ord(letter): self._tokenizer.normalizer.normalize_str(letter)
            for letter in letters
        }
        return {
            code: self._tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for code, letter in normalized.items()
            if len(letter) == 1 and letter.isalpha()
        }

    def _packed(self, sequences: Iterable[list[int]]) -> pa.Array:
        ids, offsets = array("I"), array("q", [0])
        for sequence in sequences:
            ids.fromlist(sequence)
            offsets.append(len(ids))
        return from_buffers(
            pa.binary(),
            np.array(ids, self._dtype),
            np.array(offsets) * self._dtype.itemsize,
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode
        return self._packed(
            encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
        )

    def _spelled(self, words: pa.Array) -> pa.Array:
        merge = self._tokenizer.model.tokenize
        return self._packed(
            [token.id for token in merge(word)] for word in words.to_numpy(False)
        )

    def _by_word(self, texts: pa.Array) -> pa.Array:
        words = EncodedWords.of(texts)
        letters = "".join(map(chr, self._spellings))
        parts = pc.extract_regex(
            words.vocabulary, f"^(?P<letters>[{letters}]+)(?P<marks>[.,;:!?]*)$"
        )
        stems = " ".join(
            pc.struct_field(parts, "letters").fill_null("").to_numpy(False)
        )
        spelled = pc.split_pattern(
            pa.array([stems.translate(self._spellings)]), " "
        ).flatten()
        rests = pc.coalesce(pc.struct_field(parts, "marks"), words.vocabulary)
        ids = pc.binary_join_element_wise(
            _encode_deduplicated(self._spelled, spelled),
            _encode_deduplicated(self._whole, rests),
            b"",
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids.take(words.codes)), b""
        )


def _encode_deduplicated(
    encode: Callable[[pa.Array], pa.Array], values: pa.Array
) -> pa.Array:
    coded = values.dictionary_encode()
    return encode(coded.dictionary).take(coded.indices)
