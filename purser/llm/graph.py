"""Construction and beam search of a robust-pruned directed graph over one shard's vectors.

The graph follows Subramanya et al., "DiskANN", 2019. Pruning measures distances between the
inverted vectors x / |x|² to support inner product search (Zhou et al., "Möbius transformation for
fast inner product search on graph", 2019). Nodes are inserted in batches so that searches can be
vectorized in NumPy. This is the part of `neighbours` that runs on executors.

A graph is stored as a matrix with one adjacency list per row, padded with the node count.
"""

import numpy as np

from purser.llm.arrays import concat_ranges

# Number of leading nodes used as search entry points, and number of searches per batch.
_ENTRY_NODES = 8
_BATCH_SIZE = 256

# Number of top-scoring unexpanded nodes to expand in each search step.
_EXPANSIONS = 4

_MIN_SQUARED_NORM = 1e-30


def scale_by_max_abs(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Return float32 vectors scaled to a maximum absolute value of 1, globally or along `axis`."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def build_graph(
    points: np.ndarray, degree: int, beam: int, relaxation: float
) -> np.ndarray:
    """Link each scaled vector to at most `degree` diverse neighbours and to the next node.

    Vectors should be sorted by descending norm. The next-node edges form a ring that keeps every
    node reachable regardless of pruning.
    """
    n_nodes = len(points)
    # Over-allocate rows so that a node is pruned only after gaining several edges.
    graph = np.full((n_nodes, degree + degree // 2), n_nodes, np.int32)
    n_inserted = 1
    while n_inserted < n_nodes:
        nodes = np.arange(
            n_inserted, min(n_inserted + min(n_inserted, _BATCH_SIZE), n_nodes)
        )
        candidates = beam_search(
            points, graph, points[nodes], beam, min(n_inserted, _ENTRY_NODES)
        )
        graph[nodes, :degree] = _prune(points, nodes, candidates, degree, relaxation)
        _add_reverse_edges(points, graph, nodes, degree, relaxation)
        n_inserted += len(nodes)
    overflow_nodes = np.flatnonzero((graph[:, degree:] < n_nodes).any(axis=1))
    graph[overflow_nodes, :degree] = _prune(
        points, overflow_nodes, graph[overflow_nodes], degree, relaxation
    )
    return np.column_stack(
        [graph[:, :degree], np.roll(np.arange(n_nodes, dtype=np.int32), -1)]
    )


def beam_search(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    beam: int,
    n_entry_nodes: int = _ENTRY_NODES,
) -> np.ndarray:
    """Return the top `beam` nodes by inner product that a greedy search finds for each query."""
    starts = range(0, len(queries), _BATCH_SIZE)
    results = [
        _search_batch(points, graph, queries[i : i + _BATCH_SIZE], beam, n_entry_nodes)
        for i in starts
    ]
    return np.concatenate(results)


def _search_batch(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    beam: int,
    n_entry_nodes: int,
) -> np.ndarray:
    n_nodes = len(points)
    nodes = np.full((len(queries), beam), n_nodes, np.int32)
    scores = np.full(nodes.shape, -np.inf, np.float32)
    is_open = np.zeros(nodes.shape, bool)
    # The 1-based candidate column where each query visited each node. If a node appears more than
    # once in a step, only one column is retained, which deduplicates the candidates.
    visited = np.zeros((len(queries), n_nodes + 1), np.int16)
    visited[:, n_nodes] = -1

    active = np.arange(len(queries))
    candidates = np.tile(
        np.arange(min(n_entry_nodes, n_nodes), dtype=np.int32), (len(queries), 1)
    )
    while len(active):
        rows, columns = np.nonzero(visited[active[:, None], candidates] == 0)
        query_ids = active[rows]
        targets = candidates[rows, columns]
        visited[query_ids, targets] = columns + 1
        new_scores = np.full(candidates.shape, -np.inf, np.float32)
        products = np.einsum(
            "ij,ij->i", points.take(targets, 0), queries.take(query_ids, 0)
        )
        new_scores[rows, columns] = np.where(
            visited[query_ids, targets] == columns + 1, products, -np.inf
        )

        all_scores = np.hstack([scores[active], new_scores])
        top_k = np.argpartition(all_scores, -beam, axis=1)[:, -beam:]
        scores[active] = np.take_along_axis(all_scores, top_k, 1)
        nodes[active] = np.take_along_axis(
            np.hstack([nodes[active], candidates]), top_k, 1
        )
        is_open[active] = np.take_along_axis(
            np.hstack([is_open[active], new_scores > -np.inf]), top_k, 1
        )

        active = active[is_open[active].any(axis=1)]
        open_scores = np.where(is_open[active], scores[active], -np.inf)
        to_expand = (active[:, None], np.argsort(open_scores, axis=1)[:, -_EXPANSIONS:])
        edges = graph.take(nodes[to_expand], 0, mode="clip")
        candidates = np.hstack(
            np.where(is_open[to_expand][..., None], edges, n_nodes).swapaxes(0, 1)
        )
        is_open[to_expand] = False
    return np.where(scores > -np.inf, nodes, n_nodes)


def _prune(
    points: np.ndarray,
    nodes: np.ndarray,
    all_candidates: np.ndarray,
    degree: int,
    relaxation: float,
) -> np.ndarray:
    """Select up to `degree` neighbours per node by robust pruning.

    Repeatedly keep the nearest candidate and drop any candidate that is at least `relaxation`
    times closer to it than to the node.
    """
    n_nodes = len(points)
    neighbours = np.full((len(nodes), degree), n_nodes, np.int32)
    for start in range(0, len(nodes), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        candidates = all_candidates[batch]
        rows = np.arange(len(candidates))
        point_ids = np.column_stack([nodes[batch], candidates])
        pairwise_distances = _squared_distances(points.take(point_ids, 0, mode="clip"))
        distances = np.where(candidates < n_nodes, pairwise_distances[:, 0, 1:], np.inf)
        for slot in range(degree):
            nearest = distances.argmin(axis=1)
            has_candidate = distances[rows, nearest] < np.inf
            neighbours[batch, slot] = np.where(
                has_candidate, candidates[rows, nearest], n_nodes
            )
            distances[
                relaxation**2 * pairwise_distances[rows, nearest + 1, 1:] <= distances
            ] = np.inf
            distances[rows, nearest] = np.inf
    return neighbours


def _squared_distances(vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between the inverted vectors of each set."""
    squared_norms = np.maximum(
        np.einsum("...i,...i", vectors, vectors), _MIN_SQUARED_NORM
    )
    inverted = vectors / squared_norms[..., None]
    distances = inverted @ np.ascontiguousarray(-2 * inverted.swapaxes(1, 2))
    distances += 1 / squared_norms[:, None]
    distances += 1 / squared_norms[..., None]
    return np.maximum(distances, 0, out=distances)


def _add_reverse_edges(
    points: np.ndarray,
    graph: np.ndarray,
    nodes: np.ndarray,
    degree: int,
    relaxation: float,
) -> None:
    """Add reverse edges from the new nodes' neighbours, and prune any rows that overflow."""
    n_nodes, capacity = graph.shape
    rows, columns = np.nonzero(graph[nodes] < n_nodes)
    neighbours = graph[nodes[rows], columns]
    targets, n_added = np.unique(neighbours, return_counts=True)
    target_rows = np.repeat(np.arange(len(targets)), n_added)

    out_degrees = (graph[targets] < n_nodes).sum(axis=1)
    extended = np.full(
        (len(targets), max(capacity, (out_degrees + n_added).max())), n_nodes, np.int32
    )
    extended[:, :capacity] = graph[targets]
    extended[target_rows, concat_ranges(out_degrees, n_added)] = nodes[rows][
        np.argsort(neighbours, kind="stable")
    ]
    overflows = out_degrees + n_added > capacity
    extended[overflows, :degree] = _prune(
        points, targets[overflows], extended[overflows], degree, relaxation
    )
    extended[overflows, degree:] = n_nodes
    graph[targets] = extended[:, :capacity]
