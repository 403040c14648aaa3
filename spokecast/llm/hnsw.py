"""Hierarchical navigable small-world (HNSW) index for a single shard (Malkov and Yashunin, 2016).

Vectors have unit length and are compared by dot product. Searches and insertions are batched so that
the work runs as vectorised array operations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from spokecast.llm.runtime import run_start_mask

_BATCH_SIZE = 512
_EXPANDED_PER_STEP = 4
_PRODUCTS_PER_STEP = 2**17


@dataclass(frozen=True)
class Graph:
    """An HNSW graph: vectors in random order, and per-layer adjacency lists padded with -1.

    Layer 0 holds all vectors and each higher layer holds a prefix of the layer below, so vector 0 is
    the entry point.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build a graph from randomly ordered vectors, with up to ``degree`` neighbours each (double in layer 0)."""
        layers = [np.full((len(vectors), 2 * degree), -1, np.int32)]
        size = len(vectors)
        while size := size // degree:
            layers.append(np.full((size, degree), -1, np.int32))
        graph = cls(vectors.astype(np.float32), layers)
        for start in range(0, len(vectors), _BATCH_SIZE):
            graph._insert(start, min(start + _BATCH_SIZE, len(vectors)), degree, beam)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam`` nearest nodes and their similarities; exact if ``beam`` covers all nodes."""
        queries = queries.astype(np.float32)
        if beam >= len(self.vectors):
            return (
                np.tile(np.arange(len(self.vectors)), (len(queries), 1)),
                queries @ self.vectors.T,
            )
        nearest = self._entry_point(queries)
        for level in reversed(range(len(self.layers))):
            nearest = self._search_layer(level, queries, *nearest, 1 if level else beam)
        return nearest

    def spread(
        self,
        queries: np.ndarray,
        query_idx: np.ndarray,
        nodes: np.ndarray,
        min_scores: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all (query, node) pairs reachable from the seed pairs via nodes that meet their ``min_scores``."""
        queries = queries.astype(np.float32)
        visited = np.zeros(len(queries) * len(self.vectors), bool)
        stack = [(query_idx, nodes[:, None])]
        while stack:
            query_idx, nodes = _mark_visited(visited, len(self.vectors), *stack.pop())
            in_range = (
                paired_dot_products(queries, query_idx, self.vectors, nodes)
                >= min_scores[nodes]
            )
            query_idx = query_idx[in_range]
            nodes = nodes[in_range]
            yield query_idx, nodes
            for start in range(0, len(nodes), 2**14):
                stack.append(
                    (
                        query_idx[start : start + 2**14],
                        self.layers[0][nodes[start : start + 2**14]],
                    )
                )

    def _entry_point(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros((len(queries), 1), np.int64), queries @ self.vectors[:1].T

    def _search_layer(
        self,
        level: int,
        queries: np.ndarray,
        nodes: np.ndarray,
        scores: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search from the given nodes until every node in each query's beam is expanded."""
        layer = self.layers[level]
        visited = np.zeros(len(queries) * len(layer), bool)
        active = np.arange(len(queries))
        _mark_visited(visited, len(layer), active, nodes)
        padding = ((0, 0), (0, beam - nodes.shape[1]))
        nodes = np.pad(nodes, padding, constant_values=-1)
        scores = np.pad(scores, padding, constant_values=-np.inf)
        unexpanded = nodes >= 0
        while len(active := active[unexpanded[active].any(axis=1)]):
            frontier = unexpanded[active]
            rows, cols = np.nonzero(
                frontier & (frontier.cumsum(axis=1) <= _EXPANDED_PER_STEP)
            )
            unexpanded[active[rows], cols] = False
            query_idx, neighbours = _mark_visited(
                visited, len(layer), active[rows], layer[nodes[active[rows], cols]]
            )
            similarities = paired_dot_products(
                queries, query_idx, self.vectors, neighbours
            )
            better = similarities > scores[query_idx, -1]
            changed, new_nodes, new_scores = _to_padded_rows(
                query_idx[better], neighbours[better], similarities[better]
            )
            merged_scores = np.hstack([scores[changed], new_scores])
            order = np.argsort(-merged_scores, axis=1)[:, :beam]
            scores[changed] = np.take_along_axis(merged_scores, order, 1)
            nodes[changed] = np.take_along_axis(
                np.hstack([nodes[changed], new_nodes]), order, 1
            )
            unexpanded[changed] = np.take_along_axis(
                np.hstack([unexpanded[changed], new_nodes >= 0]), order, 1
            )
        return nodes, scores

    def _insert(self, start: int, end: int, degree: int, beam: int) -> None:
        """Insert a batch of vectors, selecting neighbours from both the existing graph and the batch itself."""
        batch = self.vectors[start:end]
        nodes, scores = self._entry_point(batch)
        for level, layer in reversed(list(enumerate(self.layers))):
            new_nodes = np.arange(start, min(end, len(layer)))
            if start:
                nodes, scores = self._search_layer(
                    level, batch, nodes, scores, beam if len(new_nodes) else 1
                )
            if not len(new_nodes):
                continue
            candidates = np.tile(new_nodes, (len(new_nodes), 1))
            similarities = batch[: len(new_nodes)] @ batch[: len(new_nodes)].T
            np.fill_diagonal(similarities, -np.inf)
            if start:
                candidates = np.hstack([candidates, nodes[: len(new_nodes)]])
                similarities = np.hstack([similarities, scores[: len(new_nodes)]])
            neighbours = self._diverse(candidates, similarities, degree, beam)
            layer[new_nodes, : neighbours.shape[1]] = neighbours
            rows, cols = np.nonzero(neighbours >= 0)
            self._link_back(layer, neighbours[rows, cols], new_nodes[rows], beam)

    def _link_back(
        self, layer: np.ndarray, targets: np.ndarray, sources: np.ndarray, beam: int
    ) -> None:
        new_edges = np.flatnonzero((layer[targets] != sources[:, None]).all(axis=1))
        new_edges = new_edges[np.argsort(targets[new_edges], kind="stable")]
        similarities = paired_dot_products(
            self.vectors, targets[new_edges], self.vectors, sources[new_edges]
        )
        nodes, added, added_scores = _to_padded_rows(
            targets[new_edges], sources[new_edges], similarities
        )
        for start in range(0, len(nodes), _BATCH_SIZE):
            chunk = slice(start, start + _BATCH_SIZE)
            existing = layer[nodes[chunk]]
            existing_scores = (
                self.vectors[existing] @ self.vectors[nodes[chunk], :, None]
            )[:, :, 0]
            scores = np.hstack(
                [np.where(existing >= 0, existing_scores, -np.inf), added_scores[chunk]]
            )
            limit = max(beam, layer.shape[1])
            layer[nodes[chunk]] = self._diverse(
                np.hstack([existing, added[chunk]]), scores, layer.shape[1], limit
            )

    def _diverse(
        self,
        candidates: np.ndarray,
        scores: np.ndarray,
        max_degree: int,
        max_candidates: int,
    ) -> np.ndarray:
        """Select neighbours from the top candidates, preferring those closer to the node than to any already selected.

        This preserves edges leaving a cluster of near duplicates, whose members would otherwise link only to each other.
        """
        order = np.argsort(-scores, axis=1)[:, :max_candidates]
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        candidate_vectors = self.vectors[candidates]
        dominates = (
            candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
            > scores[:, None, :]
        )
        pruned = np.isneginf(scores)
        for rank in range(scores.shape[1] - 1):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        selected = np.argsort(pruned, axis=1, kind="stable")[:, :max_degree]
        return np.take_along_axis(
            np.where(np.isneginf(scores), -1, candidates), selected, 1
        )


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the dot product of ``left[left_rows[i]]`` and ``right[right_rows[i]]`` for each i."""
    products = np.empty(len(left_rows), left.dtype)
    chunk_size = max(_PRODUCTS_PER_STEP // left.shape[1], 1)
    for start in range(0, len(products), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.einsum(
            "ij,ij->i",
            left.take(left_rows[chunk], 0),
            right.take(right_rows[chunk], 0),
            out=products[chunk],
        )
    return products


def _mark_visited(
    visited: np.ndarray, num_nodes: int, query_idx: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Mark each query's row of nodes as visited and return the newly visited (query, node) pairs, sorted by query."""
    pairs = (query_idx[:, None] * num_nodes + nodes)[nodes >= 0]
    pairs = np.sort(pairs[~visited[pairs]])
    pairs = pairs[run_start_mask(pairs)]
    visited[pairs] = True
    return np.divmod(pairs, num_nodes)


def _to_padded_rows(
    keys: np.ndarray, nodes: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group entries sorted by key, returning the distinct keys and a padded row of nodes and scores for each."""
    is_start = run_start_mask(keys)
    rows = np.cumsum(is_start) - 1
    cols = np.arange(len(keys)) - np.flatnonzero(is_start)[rows]
    shape = is_start.sum(), cols.max(initial=0) + 1
    row_nodes = np.full(shape, -1)
    row_scores = np.full(shape, -np.inf, np.float32)
    row_nodes[rows, cols], row_scores[rows, cols] = nodes, scores
    return keys[is_start], row_nodes, row_scores
