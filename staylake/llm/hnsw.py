"""Hierarchical navigable small world (HNSW) index over the unit vectors of one shard.

Implements Malkov and Yashunin (2016). Inserts and queries are batched so that NumPy can vectorize
them. Vectors must be in random order, because each layer holds the first `1 / degree` of the nodes
in the layer below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from staylake.llm.arrays import distinct, expand_segment_indices

_NO_NODE = -1
_UPPER_LAYER_BEAM_WIDTH = 4

# Per-batch memory limits: cells in the visited-node table, and vector elements gathered at once.
_MAX_VISITED_CELLS = 1 << 24
_GATHER_BATCH_SIZE = 1 << 20


def _select_top_k(
    nodes: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-cosines, axis=1)[:, :k]
    return np.take_along_axis(nodes, order, 1), np.take_along_axis(cosines, order, 1)


def _to_padded_rows(rows: np.ndarray, nodes: np.ndarray, num_rows: int) -> np.ndarray:
    """Arrange nodes into a 2D array padded with `_NO_NODE`. The input must be sorted by row."""
    sizes = np.bincount(rows, minlength=num_rows)
    padded = np.full((num_rows, sizes.max(initial=0)), _NO_NODE, np.int32)
    padded[expand_segment_indices(sizes)] = nodes
    return padded


@dataclass(frozen=True)
class HnswIndex:
    """HNSW graph. `layers` is ordered top to bottom, and each layer has one row of neighbours per node."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswIndex:
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > degree:
            layer_sizes.insert(0, layer_sizes[0] // degree)
        index = cls(
            vectors.astype(np.float32), [np.full((1, 2 * degree), _NO_NODE, np.int32)]
        )
        for size in layer_sizes:
            inserted = len(index.layers[-1])
            index.layers.append(
                np.pad(
                    index.layers[-1],
                    ((0, size - inserted), (0, 0)),
                    constant_values=_NO_NODE,
                )
            )
            while inserted < size:
                batch = np.arange(
                    inserted,
                    min(
                        size, inserted + min(inserted // 3 + 1, index._batch_size(beam))
                    ),
                )
                index._insert(batch, degree, beam)
                inserted += len(batch)
        return index

    def within(
        self, queries: np.ndarray, min_cosine: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, nodes) found by beam search with similarity >= `min_cosine`."""
        batch_size = self._batch_size(beam)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float32)
            if beam >= len(self.vectors):
                rows, nodes = np.nonzero(batch @ self.vectors.T >= min_cosine)
            else:
                candidates, cosines = self._search(batch, beam)
                rows = np.nonzero(cosines >= min_cosine)[0]
                nodes = candidates[cosines >= min_cosine]
            yield start + rows, nodes

    def close_edges(self, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the bottom-layer edges whose endpoints have similarity >= `min_cosine`."""
        is_similar = self._cosines(self.vectors, self.layers[-1]) >= min_cosine
        return np.nonzero(is_similar)[0], self.layers[-1][is_similar]

    def _batch_size(self, beam: int) -> int:
        return max(
            1, min(1024, _MAX_VISITED_CELLS // max(len(self.vectors), 64 * beam))
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity between each query and every node in its row."""
        cosines = np.empty(nodes.shape, np.float32)
        step = max(1, _GATHER_BATCH_SIZE // max(1, nodes.shape[1] * queries.shape[1]))
        for start in range(0, len(nodes), step):
            rows = slice(start, start + step)
            cosines[rows] = (
                self.vectors.take(nodes[rows], axis=0) @ queries[rows, :, None]
            )[:, :, 0]
        return np.where(nodes == _NO_NODE, -np.inf, cosines)

    def _search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[1:-1]:
            entry_points, _ = self._search_layer(
                layer, queries, entry_points, _UPPER_LAYER_BEAM_WIDTH
            )
        return self._search_layer(self.layers[-1], queries, entry_points, beam)

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, nodes: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first beam search on one layer until every node in each beam has been expanded."""
        unvisited, visited, expanded = range(3)
        # The extra last column is a sentinel, indexed by `_NO_NODE` (-1).
        states = np.full((len(queries), len(layer) + 1), unvisited, np.int8)
        np.put_along_axis(states, nodes, visited, 1)
        states[:, _NO_NODE] = expanded
        nodes = np.pad(nodes, ((0, 0), (0, beam)), constant_values=_NO_NODE)
        nodes, cosines = _select_top_k(nodes, self._cosines(queries, nodes), beam)
        active = np.arange(len(queries))
        while (frontier := states[active[:, None], nodes[active]] == visited).any():
            active = active[frontier.any(axis=1)]
            frontier = frontier[frontier.any(axis=1)]
            rows, slots = np.nonzero(
                frontier & (frontier.cumsum(axis=1) <= max(2, beam // 8))
            )
            nodes_to_expand = nodes[active[rows], slots]
            states[active[rows], nodes_to_expand] = expanded
            neighbours = layer[nodes_to_expand]
            is_new = states[active[rows, None], neighbours] == unvisited
            rows, new_nodes = np.divmod(
                distinct((rows[:, None] * len(layer) + neighbours)[is_new]), len(layer)
            )
            states[active[rows], new_nodes] = visited
            new_nodes = _to_padded_rows(rows, new_nodes, len(active))
            nodes[active], cosines[active] = _select_top_k(
                np.hstack([nodes[active], new_nodes]),
                np.hstack([cosines[active], self._cosines(queries[active], new_nodes)]),
                beam,
            )
        return nodes, cosines

    def _diverse(self, base_nodes: np.ndarray, nodes: np.ndarray, k: int) -> np.ndarray:
        """Select up to `k` neighbours per base node, nearest first, using the HNSW diversity heuristic.

        A candidate is skipped if it is closer to an already selected neighbour than to the base node.
        """
        nodes, cosines = _select_top_k(
            nodes, self._cosines(self.vectors[base_nodes], nodes), nodes.shape[1]
        )
        selected = np.full((len(nodes), k), _NO_NODE, np.int32)
        step = max(1, _GATHER_BATCH_SIZE // (nodes.shape[1] * self.vectors.shape[1]))
        for start in range(0, len(nodes), step):
            rows = slice(start, start + step)
            vectors = self.vectors[nodes[rows]]
            is_diverse = vectors @ vectors.transpose(0, 2, 1) <= cosines[rows, None, :]
            eligible = nodes[rows] != _NO_NODE
            row_ids = np.arange(len(vectors))
            for slot in range(k):
                nearest = eligible.argmax(axis=1)
                selected[rows, slot] = np.where(
                    eligible[row_ids, nearest], nodes[rows][row_ids, nearest], _NO_NODE
                )
                eligible &= is_diverse[row_ids, nearest]
                eligible[row_ids, nearest] = False
        return selected

    def _insert(self, batch: np.ndarray, degree: int, beam: int) -> None:
        layer = self.layers[-1]
        vectors = self.vectors[batch]
        # Nodes in the same batch are not yet reachable through the graph, so compare them pairwise.
        batch_nodes = np.tile(batch.astype(np.int32), (len(batch), 1))
        batch_cosines = vectors @ vectors.T
        np.fill_diagonal(batch_nodes, _NO_NODE)
        np.fill_diagonal(batch_cosines, -np.inf)
        nodes, cosines = self._search(vectors, beam)
        candidates, _ = _select_top_k(
            np.hstack([nodes, batch_nodes]), np.hstack([cosines, batch_cosines]), beam
        )
        layer[batch, :degree] = selected = self._diverse(batch, candidates, degree)

        sources = batch[np.nonzero(selected != _NO_NODE)[0]]
        targets = selected[selected != _NO_NODE]
        base_nodes, rows = np.unique(targets, return_inverse=True)
        old_rows, old_slots = np.nonzero(layer[base_nodes] != _NO_NODE)
        edges = [
            rows * len(layer) + sources,
            old_rows * len(layer) + layer[base_nodes][old_rows, old_slots],
        ]
        merged = _to_padded_rows(
            *np.divmod(distinct(np.concatenate(edges)), len(layer)), len(base_nodes)
        )
        needs_pruning = (merged[:, 2 * degree :] != _NO_NODE).any(axis=1)
        layer[base_nodes, : merged.shape[1]] = merged[:, : 2 * degree]
        if needs_pruning.any():
            layer[base_nodes[needs_pruning]] = self._diverse(
                base_nodes[needs_pruning], merged[needs_pruning], 2 * degree
            )
