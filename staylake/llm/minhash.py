"""Shingle sets, their min-max signatures, and exact overlaps, computed inside a task.

Min-max hashing (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013) keeps both the least and the
greatest value of a set under each permutation. Two sets agree in either with the probability of
their Jaccard similarity, so a signature needs half as many permutations. The two events are
negatively correlated, which leaves the estimate unbiased and lowers its variance.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from staylake.llm.arrays import run_start_mask, distinct, sizes_to_offsets, splitmix64
from staylake.llm.texts import EncodedWords

_CACHED_SHINGLES = 1 << 16
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class ShingleSets:
    """The set of text `i` is `hashes[offsets[i]:offsets[i + 1]]`, as sorted 64-bit hashes."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Runs of `width` words, with A-Z lowered. A shorter text is one shingle, if it has a word."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        singles = words.vocabulary_hashes()[words.codes]
        runs = [singles[:0], singles]
        for more in range(1, width):
            runs.append(splitmix64(runs[-1][:-1]) + singles[more:])
        sets = []
        for start, end in pairwise(words.offsets.tolist()):
            length = min(width, end - start)
            sets.append(distinct(runs[length][start : end - length + 1]))
        return cls(
            np.concatenate(sets), sizes_to_offsets([len(shingles) for shingles in sets])
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """128 bits that are equal for equal sets."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.offsets)
        ]

    def signatures(self, permutations: int) -> np.ndarray:
        """A row per set: its minimum under each permutation, then its maximum under each."""
        seeds = splitmix64(np.arange(1, permutations + 1, dtype=np.uint64))
        factors = seeds.astype(np.uint32) | 1
        shifts = (seeds >> 32).astype(np.uint32)
        least = np.full(
            (permutations, len(self.sizes)), np.iinfo(np.uint32).max, np.uint32
        )
        greatest = np.zeros_like(least)
        owners = np.repeat(np.arange(len(self.sizes)), self.sizes)
        for start in range(0, len(owners), _CACHED_SHINGLES):
            block = slice(start, start + _CACHED_SHINGLES)
            values = splitmix64(self.hashes[block]).astype(np.uint32)
            firsts = np.flatnonzero(run_start_mask(owners[block]))
            minima, maxima = np.empty((2, permutations, len(firsts)), np.uint32)
            for factor, shift, minimum, maximum in zip(
                factors, shifts, minima, maxima, strict=True
            ):
                permuted = values * factor
                permuted += shift
                np.minimum.reduceat(permuted, firsts, out=minimum)
                np.maximum.reduceat(permuted, firsts, out=maximum)
            rows = owners[block][firsts]
            least[:, rows] = np.minimum(least[:, rows], minima)
            greatest[:, rows] = np.maximum(greatest[:, rows], maxima)
        return np.vstack([least, greatest]).T

    def band_keys(self, bands: int, rows: int) -> np.ndarray:
        """A key per set and band. The two ends of one permutation fall into different bands."""
        values = self.signatures((bands * rows + 1) // 2)[:, : bands * rows].reshape(
            -1, bands, rows
        )
        keys = splitmix64(np.arange(1, bands + 1, dtype=np.uint64))
        for row in range(rows):
            keys = splitmix64(keys + values[:, :, row])
        return keys.view(np.int64)

    def intersections(self) -> np.ndarray:
        """The exact size of the intersection of every two sets, by products of their incidence matrix."""
        count = len(self.sizes)
        order = np.argsort(self.hashes)
        firsts = run_start_mask(self.hashes[order])
        shared = ~(firsts & np.roll(firsts, -1))
        owners = np.repeat(np.arange(count), self.sizes)[order][shared]
        columns = np.cumsum(firsts[shared]) - 1
        common = np.zeros((count, count))
        width = _MATRIX_CELLS // count
        for start in range(0, firsts[shared].sum(), width):
            block = slice(*np.searchsorted(columns, [start, start + width]))
            incidence = np.zeros((columns[block][-1] - start + 1, count), np.float32)
            incidence[columns[block] - start, owners[block]] = 1
            common += incidence.T @ incidence
        np.fill_diagonal(common, self.sizes)
        return common.astype(np.int64)
