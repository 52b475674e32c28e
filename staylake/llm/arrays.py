"""NumPy steps that several operators use inside their tasks."""

from __future__ import annotations

import numpy as np


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finalizer: a one-to-one map of 64-bit values that spreads each bit over all."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value starts a run of equal values."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values. For large integer arrays this is much faster than `np.unique`."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive parts of the given sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive parts of the given sizes: its part, and its place in it."""
    part = np.repeat(np.arange(len(sizes)), sizes)
    return part, np.arange(len(part)) - sizes_to_offsets(sizes)[part]


def lookup_sorted(
    table: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Which of `wanted` are in the sorted `table`, and where those are."""
    places = np.searchsorted(table, wanted)
    found = places < len(table)
    found[found] = table[places[found]] == wanted[found]
    return found, places[found]


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union-find for many edges at once. `roots` and the result map a node to the least of its set."""
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(higher := roots[roots], roots):
            roots = higher
    return roots
