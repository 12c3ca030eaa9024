"""Build and search a flat, robust-pruned proximity graph (Subramanya et al., 2019) over one shard of unit vectors.

A graph is stored as a matrix with one row of out-neighbours per node, padded with -1.
"""

from __future__ import annotations

import numpy as np

from railtally.llm.words import lengths_to_offsets, concat_ranges

# A candidate is pruned when a selected neighbour is this many times closer to it than the node is.
ALPHA = 1.2

_NODE_BATCH_SIZE = 256
_MAX_BATCH_ELEMENTS = 1 << 21


def build_graph(vectors: np.ndarray, degree: int, seed: int = 0) -> np.ndarray:
    """Build a graph by pruning each node's nearest and random candidates, then adding reverse edges and re-pruning."""
    n_nodes = len(vectors)
    rng = np.random.default_rng(seed)
    k = min(2 * degree, n_nodes - 1)
    knn = [
        np.argpartition(-vectors[batch] @ vectors.T, k)[:, : k + 1].copy()
        for batch in _batch_indices(n_nodes)
    ]
    random_candidates = rng.integers(n_nodes, size=(n_nodes, degree // 2))
    graph = robust_prune(
        vectors, np.hstack([np.vstack(knn), random_candidates]), degree
    )
    sources, slots = np.nonzero(graph >= 0)
    rank_order = np.argsort(slots, kind="stable")
    in_neighbours = edges_to_graph(
        graph[sources, slots][rank_order], sources[rank_order], n_nodes
    )[:, :degree]
    return robust_prune(vectors, np.hstack([graph, in_neighbours]), 2 * degree)


def robust_prune(
    vectors: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """For each node, repeatedly select the nearest remaining candidate and prune the others by the ``ALPHA`` rule."""
    graph = np.full((len(candidates), degree), -1)
    for nodes in _batch_indices(len(candidates)):
        pool = candidates[nodes]
        rows = np.arange(len(nodes))
        points = vectors[pool]
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        node_dist = (1 - np.einsum("ncd,nd->nc", points, vectors[nodes])).clip(min=0)
        pair_dist = 1 - points @ points.transpose(0, 2, 1)
        node_dist[(pool < 0) | (pool == nodes[:, None])] = np.inf
        for slot in range(degree):
            best = node_dist.argmin(axis=1)
            graph[nodes, slot] = np.where(
                np.isfinite(node_dist[rows, best]), pool[rows, best], -1
            )
            node_dist[
                (ALPHA**2 * pair_dist[rows, best] <= node_dist)
                | (pool == pool[rows, best, None])
            ] = np.inf
    return graph


def edges_to_graph(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    degrees = np.bincount(sources, minlength=n_nodes)
    order = np.argsort(sources, kind="stable")
    graph = np.full((n_nodes, max(degrees.max(), 1)), -1, np.int32)
    graph[sources[order], concat_ranges(0, degrees)] = targets[order]
    return graph


def medoid(vectors: np.ndarray) -> int:
    return int((vectors @ vectors.mean(axis=0)).argmax())


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    dots = np.empty(len(left_rows), left.dtype)
    for batch in _batch_indices(
        len(dots), max(1, _MAX_BATCH_ELEMENTS // left.shape[1])
    ):
        dots[batch] = np.einsum(
            "pd,pd->p", left[left_rows[batch]], right[right_rows[batch]]
        )
    return dots


class RangeSearch:
    """Cosine similarity range search: a greedy beam search followed by breadth-first expansion from the matches."""

    def __init__(self, vectors: np.ndarray, graph: np.ndarray) -> None:
        self._vectors, self._graph = vectors, graph
        sources, slots = np.nonzero(graph >= 0)
        targets = graph[sources, slots].astype(np.int64)
        undirected_edges = np.unique(
            np.append(sources * len(graph) + targets, targets * len(graph) + sources)
        )
        self._degrees = np.bincount(
            undirected_edges // len(graph), minlength=len(graph)
        )
        self._firsts = lengths_to_offsets(self._degrees)
        self._neighbours = undirected_edges % len(graph)

    def within(
        self,
        queries: np.ndarray,
        entry_points: np.ndarray,
        min_cosine: float,
        beam_width: int,
    ) -> np.ndarray:
        """Return a query-by-node mask of the matches found, starting each query from its row of ``entry_points``."""
        visited, matches = np.zeros((2, len(queries), len(self._vectors)), bool)

        def visit(query_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
            dots = paired_dot_products(queries, self._vectors, query_ids, nodes)
            visited[query_ids, nodes], matches[query_ids, nodes] = (
                True,
                dots >= min_cosine,
            )
            return dots

        active = np.arange(len(queries))
        frontier = entry_points
        beam, beam_scores, is_open = (
            np.empty((len(queries), 0), dtype) for dtype in (np.int64, np.float32, bool)
        )
        while len(active):
            is_new = (frontier >= 0) & ~visited[active[:, None], frontier]
            scores = np.full(frontier.shape, -2, np.float32)
            scores[is_new] = visit(
                np.repeat(active, is_new.sum(axis=1)), frontier[is_new]
            )
            merged = (
                np.hstack([beam, frontier]),
                np.hstack([beam_scores, scores]),
                np.hstack([is_open, is_new]),
            )
            top_k = np.argsort(-merged[1], axis=1)[:, :beam_width]
            has_open = np.take_along_axis(merged[2], top_k, axis=1).any(axis=1)
            beam, beam_scores, is_open = (
                np.take_along_axis(values, top_k, axis=1)[has_open] for values in merged
            )
            active = active[has_open]
            expanded = (np.arange(len(beam)), is_open.argmax(axis=1))
            frontier, is_open[expanded] = self._graph[beam[expanded]], False

        query_ids, nodes = np.nonzero(matches)
        while len(nodes):
            reached = np.zeros_like(visited)
            for batch in _batch_indices(
                len(nodes), max(1, _MAX_BATCH_ELEMENTS // (self._degrees.max() + 1))
            ):
                degrees = self._degrees[nodes[batch]]
                neighbours = self._neighbours[
                    concat_ranges(self._firsts[nodes[batch]], degrees)
                ]
                reached[np.repeat(query_ids[batch], degrees), neighbours] = True
            query_ids, nodes = np.nonzero(reached & ~visited)
            is_match = visit(query_ids, nodes) >= min_cosine
            query_ids, nodes = query_ids[is_match], nodes[is_match]
        return matches


def _batch_indices(count: int, batch_size: int = _NODE_BATCH_SIZE) -> list[np.ndarray]:
    return [
        np.arange(start, min(start + batch_size, count))
        for start in range(0, count, batch_size)
    ]
