"""A flat, robustly pruned proximity graph over one shard's unit vectors (Subramanya et al., 2019), with range search.

Nodes are row indices. Each row of the adjacency array lists a node's neighbours, best first, padded with -1.
"""

from collections.abc import Iterator

import numpy as np

# Prune an edge if an already selected neighbour is closer to its target by more than this factor.
PRUNE_ALPHA = 1.2
# Searches run in single precision, so the threshold is lowered by this margin to allow for rounding error.
SEARCH_MARGIN = 1e-4

_NODE_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 1024


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero vectors in double precision."""
    scaled = rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast each vector to float64 and scale it by a power of two so its squared norm cannot overflow or underflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise cosine similarities between two sets of vectors scaled by :func:`rescale_vectors`."""
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _distances(similarities: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * similarities, 0))


def _robust_prune(
    units: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, degree: int
) -> np.ndarray:
    """Repeatedly select each node's nearest candidate and prune those ``PRUNE_ALPHA`` times closer to the selection."""
    rows = np.arange(len(nodes))
    vectors = units[candidates]
    distances = _distances((vectors @ units[nodes][:, :, None])[:, :, 0])
    distances[candidates == nodes[:, None]] = np.inf
    neighbours = np.full((len(nodes), degree), -1)
    for slot in range(degree):
        nearest = distances.argmin(axis=1)
        neighbours[:, slot] = np.where(
            np.isfinite(distances[rows, nearest]), candidates[rows, nearest], -1
        )
        neighbour_distances = _distances(
            (vectors @ vectors[rows, nearest][:, :, None])[:, :, 0]
        )
        distances[
            (PRUNE_ALPHA * neighbour_distances < distances)
            | (candidates == neighbours[:, slot, None])
        ] = np.inf
    return neighbours


def build_graph(units: np.ndarray, degree: int) -> np.ndarray:
    """Build up to ``degree`` edges per node, pruned from its nearest neighbours and a few random long-range links."""
    num_nodes = len(units)
    rng = np.random.default_rng(0)
    blocks = []
    num_nearest = min(2 * degree, num_nodes)
    for nodes in np.array_split(
        np.arange(num_nodes), -(-num_nodes // _NODE_BATCH_SIZE)
    ):
        # Break ties with jitter on the scale of rounding error, so equidistant nodes don't all pick the same neighbours.
        similarities = units[nodes] @ units.T + np.float32(2e-6) * rng.random(
            (len(nodes), num_nodes), np.float32
        )
        nearest = np.argpartition(similarities, num_nodes - num_nearest, axis=1)[
            :, num_nodes - num_nearest :
        ]
        candidates = np.hstack(
            [nearest, rng.integers(num_nodes, size=(len(nodes), degree // 2))]
        )
        blocks.append(_robust_prune(units, nodes, candidates, degree))
    return np.vstack(blocks)


def build_bidirectional_graph(
    num_nodes: int,
    sources: np.ndarray,
    targets: np.ndarray,
    ranks: np.ndarray,
    degree: int,
) -> np.ndarray:
    """Merge ranked edges with their reverse edges, keeping the ``degree`` best-ranked edges per node.

    A hub cannot link back to all its in-neighbours within the degree limit, so one extra edge per node connects the
    nodes that share the same best neighbour in a ring.
    """
    edges = np.concatenate(
        [sources * num_nodes + targets, targets * num_nodes + sources]
    )
    rank_order = np.argsort(np.tile(ranks, 2), kind="stable")
    edges, rank_positions = np.unique(edges[rank_order], return_index=True)
    sources, targets = np.divmod(
        edges[np.lexsort((rank_positions, edges // num_nodes))], num_nodes
    )
    slots = np.arange(len(sources)) - np.searchsorted(sources, sources)
    graph = np.full((num_nodes, degree), -1)
    within_degree = slots < degree
    graph[sources[within_degree], slots[within_degree]] = targets[within_degree]
    nodes_by_hub = np.argsort(graph[:, 0], kind="stable")
    hubs = graph[nodes_by_hub, 0]
    next_in_ring = np.empty(num_nodes, graph.dtype)
    is_last = np.append(hubs[1:] != hubs[:-1], True)
    next_in_ring[nodes_by_hub] = np.where(
        is_last, nodes_by_hub[np.searchsorted(hubs, hubs)], np.roll(nodes_by_hub, -1)
    )
    return np.column_stack([graph, next_in_ring])


class _GraphSearch:
    """A batched graph search whose queries are nodes of the graph. ``in_range`` marks each query's matches."""

    def __init__(
        self,
        units: np.ndarray,
        graph: np.ndarray,
        queries: np.ndarray,
        threshold: float,
    ):
        self._units = units
        self._graph = graph
        self._queries = queries
        self._threshold = threshold
        self.in_range = np.zeros((len(queries), len(units)), bool)
        # A non-zero entry marks a visited node. The extra first column represents the -1 padding value.
        self._stamps = np.zeros((len(queries), len(units) + 1), np.int32)
        self._stamps[:, 0] = 1

    def _visit(self, query_idx: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Visit one row of candidates per query and return their similarities to it, or -inf if already visited."""
        visited = self._stamps.ravel()
        flat_idx = (query_idx[:, None] * self._stamps.shape[1] + 1 + candidates).ravel()
        unvisited = np.flatnonzero(visited[flat_idx] == 0)
        visited[flat_idx[unvisited]] = unvisited + 1
        unvisited = unvisited[visited[flat_idx[unvisited]] == unvisited + 1]
        query_idx, nodes = (
            query_idx[unvisited // candidates.shape[1]],
            candidates.ravel()[unvisited],
        )
        dot_products = np.einsum(
            "ij,ij->i",
            *(
                self._units.take(rows, axis=0)
                for rows in (self._queries[query_idx], nodes)
            )
        )
        self.in_range[query_idx, nodes] = dot_products >= self._threshold
        similarities = np.full(candidates.size, -np.inf, np.float32)
        similarities[unvisited] = dot_products
        return similarities.reshape(candidates.shape)

    def approach(self, medoid: int, beam: int) -> None:
        """Run a beam search from the medoid and the query node until the best ``beam`` nodes are all expanded."""
        query_idx = np.arange(len(self._queries))
        top_scores = np.full((len(query_idx), beam), -np.inf, np.float32)
        unexpanded = np.full((len(query_idx), beam), -1)
        candidates = np.column_stack([np.full(len(query_idx), medoid), self._queries])
        while len(query_idx):
            rows = np.arange(len(query_idx))[:, None]
            scores = np.hstack([top_scores, self._visit(query_idx, candidates)])
            order = np.argsort(-scores, axis=1)[:, :beam]
            top_scores = scores[rows, order]
            unexpanded = np.where(
                top_scores > -np.inf,
                np.hstack([unexpanded, candidates])[rows, order],
                -1,
            )
            is_active = (unexpanded >= 0).any(axis=1)
            query_idx = query_idx[is_active]
            top_scores = top_scores[is_active]
            unexpanded = unexpanded[is_active]
            nearest = np.arange(len(query_idx)), (unexpanded >= 0).argmax(axis=1)
            candidates, unexpanded[nearest] = self._graph[unexpanded[nearest]], -1

    def expand_range(self) -> None:
        """Expand in-range nodes until no new ones are found, with no limit on the number of results."""
        pending = [np.argwhere(self.in_range)]
        while pending:
            frontier = pending.pop()
            for start in range(0, len(frontier), _EXPANSION_BATCH_SIZE):
                query_idx, nodes = frontier[start : start + _EXPANSION_BATCH_SIZE].T
                candidates = self._graph[nodes]
                rows, slots = np.nonzero(
                    self._visit(query_idx, candidates) >= self._threshold
                )
                pending.append(
                    np.column_stack([query_idx[rows], candidates[rows, slots]])
                )


def range_search(
    units: np.ndarray, graph: np.ndarray, threshold: float, beam: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each matched node with its higher-indexed matches, those found to have similarity of at least ``threshold``.

    A pair counts if the search from either node finds it. A greedy search with a narrow ``beam`` locates the first
    in-range nodes, which are then expanded with no limit on the number of results.
    """
    num_nodes = len(units)
    medoid = int((units @ units.sum(axis=0)).argmax())
    matches = np.zeros((num_nodes, num_nodes), bool)
    for queries in np.array_split(
        np.arange(num_nodes), -(-num_nodes // _NODE_BATCH_SIZE)
    ):
        search = _GraphSearch(units, graph, queries, threshold)
        search.approach(medoid, beam)
        search.expand_range()
        matches[queries] = search.in_range
    np.fill_diagonal(matches, False)
    for node in np.flatnonzero(matches.any(axis=0) | matches.any(axis=1)).tolist():
        yield node, node + 1 + np.flatnonzero(
            matches[node, node + 1 :] | matches[node + 1 :, node]
        )
