"""Build and search one shard's robust-pruned directed graph (Vamana: Subramanya et al., NeurIPS 2019).

Searches are vectorized across queries, so each step takes only a few array operations. Missing edges are -1.
"""

from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 256
_RANDOM_ENTRY_POINTS = 64
_EXPANDED_PER_STEP = 6
# Gather vectors for this many queries at a time so they are still in the CPU cache when multiplied.
_GATHER_BATCH_SIZE = 8


@dataclass(frozen=True)
class GraphParams:
    """Build parameters. Each node keeps up to ``degree`` edges, chosen by a search of width ``build_beam``.

    An edge is pruned if an already selected neighbour is ``relaxation`` times closer to its target.
    """

    degree: int = 32
    build_beam: int = 48
    relaxation: float = 1.2

    def __post_init__(self):
        if min(self.degree, self.build_beam, self.relaxation) < 1:
            raise ValueError("degree, build_beam and relaxation must be at least 1")


def get_insertion_order(vectors: np.ndarray) -> np.ndarray:
    """Return vector indices by descending norm, with a random sample interleaved at the front.

    The first nodes are the search entry points. High-norm vectors score best for most queries, and the
    sample provides entry points in every cluster.
    """
    shuffled = np.random.default_rng(0).permutation(len(vectors))
    rank = np.argsort(
        np.argsort(-np.square(vectors[shuffled]).sum(axis=1), kind="stable")
    )
    rank[:_RANDOM_ENTRY_POINTS] = np.arange(min(len(vectors), _RANDOM_ENTRY_POINTS))
    return shuffled[np.argsort(rank, kind="stable")]


def build_graph(vectors: np.ndarray, params: GraphParams) -> np.ndarray:
    """Build adjacency lists for distinct, non-zero ``vectors`` already sorted by ``get_insertion_order``.

    Nodes are inserted in growing batches, with candidate neighbours found by greedy inner product search.
    The inner product is not a metric, so pruning uses distances between the unit-normalised vectors.
    """
    points = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    # Allocate 50% extra edge capacity so that nodes rarely need to be pruned again.
    edges = np.full((len(points), params.degree + params.degree // 2), -1, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        new_nodes = np.arange(
            n_inserted,
            min(n_inserted + min(n_inserted // 4 + 1, _BATCH_SIZE), len(points)),
        )
        candidates = beam_search(
            vectors[:n_inserted], edges, vectors[new_nodes], params.build_beam
        )
        entry_nodes = np.tile(
            np.arange(min(n_inserted, params.degree // 2)), (len(new_nodes), 1)
        )
        edges[new_nodes, : params.degree] = robust_prune(
            points, new_nodes, np.hstack([candidates, entry_nodes]), params
        )
        _add_reverse_edges(points, edges, new_nodes, params)
        n_inserted += len(new_nodes)
    overfull = np.flatnonzero((edges >= 0).sum(axis=1) > params.degree)
    edges[overfull, : params.degree] = robust_prune(
        points, overfull, edges[overfull], params
    )
    return edges[:, : params.degree]


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices of each query's top ``width`` points by inner product, using greedy beam search.

    The beam is initialised with the first points, and its best unexpanded points are expanded until none remain.
    The search is therefore exact for a graph no larger than the beam.
    """
    if len(queries) > _BATCH_SIZE:
        batches = np.array_split(queries, -(-len(queries) // _BATCH_SIZE))
        return np.vstack(
            [beam_search(points, edges, batch, width) for batch in batches]
        )
    width = min(width, len(points))
    n_expand = min(width, _EXPANDED_PER_STEP)
    beam = np.tile(np.arange(width), (len(queries), 1))
    scores = queries @ points[:width].T
    unexpanded = np.ones(beam.shape, bool)
    # The first column is a sentinel for missing edges (-1).
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, : width + 1] = True
    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        priority = np.where(unexpanded[active], -scores[active], np.inf)
        new_neighbours = []
        for best in np.argpartition(priority, n_expand - 1, axis=1)[:, :n_expand].T:
            unexpanded[active, best] = False
            neighbours = edges[beam[active, best]]
            flat_indices = active[:, None] * (len(points) + 1) + 1 + neighbours
            new_neighbours.append(np.where(visited.take(flat_indices), -1, neighbours))
            visited.put(flat_indices, True)
        candidates = np.sort(np.hstack(new_neighbours), axis=1)
        candidates = candidates[:, (candidates >= 0).any(axis=0)]
        is_valid = candidates >= 0
        candidate_scores = np.where(
            is_valid, _inner_products(points, candidates, queries[active]), -np.inf
        )
        top_indices = np.argpartition(
            -np.hstack([scores[active], candidate_scores]), width - 1, axis=1
        )[:, :width]
        for state, new_values in (
            (beam, candidates),
            (scores, candidate_scores),
            (unexpanded, is_valid),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], new_values]), top_indices, axis=1
            )
    return beam


def _inner_products(
    points: np.ndarray, indices: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with the points in its row of ``indices``."""
    batches = (
        slice(start, start + _GATHER_BATCH_SIZE)
        for start in range(0, len(queries), _GATHER_BATCH_SIZE)
    )
    return np.vstack(
        [
            points.take(indices[batch], axis=0) @ queries[batch, :, None]
            for batch in batches
        ]
    )[:, :, 0]


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, params: GraphParams
) -> np.ndarray:
    """Select up to ``params.degree`` diverse ``candidates`` for each of ``nodes`` on the unit sphere.

    Candidates are selected nearest first, skipping any occluded by a selected neighbour. A strict pass runs
    before the relaxed one, so intra-cluster edges don't displace the few edges leaving a dense cluster.
    """
    if len(nodes) > _BATCH_SIZE:
        batches = np.array_split(np.arange(len(nodes)), -(-len(nodes) // _BATCH_SIZE))
        return np.vstack(
            [
                robust_prune(points, nodes[batch], candidates[batch], params)
                for batch in batches
            ]
        )
    deltas = points[candidates] - points[nodes, None]
    distance = np.where(
        candidates >= 0, np.einsum("ijk,ijk->ij", deltas, deltas), np.inf
    )
    # All distances are squared. ``min_distance`` is each candidate's distance to its nearest selected neighbour.
    min_distance = np.full(distance.shape, np.inf)
    rows = np.arange(len(nodes))
    products = deltas @ deltas.transpose(0, 2, 1)
    neighbours = np.full((len(nodes), params.degree), -1, np.int32)
    degrees = np.zeros(len(nodes), np.int64)
    for factor in (1.0, params.relaxation**2):
        while True:
            eligible = np.where(factor * min_distance > distance, distance, np.inf)
            nearest = eligible.argmin(axis=1)
            active = np.flatnonzero(
                np.isfinite(eligible[rows, nearest]) & (degrees < params.degree)
            )
            if not len(active):
                break
            selected = nearest[active]
            neighbours[active, degrees[active]] = candidates[active, selected]
            degrees[active] += 1
            pair_distance = (
                distance[active]
                + distance[active, selected, None]
                - 2 * products[active, selected]
            )
            pair_distance[candidates[active] == candidates[active, selected, None]] = -1
            min_distance[active] = np.minimum(min_distance[active], pair_distance)
    return neighbours


def _add_reverse_edges(
    points: np.ndarray, edges: np.ndarray, new_nodes: np.ndarray, params: GraphParams
) -> None:
    """Add the reverse of each edge from ``new_nodes`` in place, pruning nodes that exceed their capacity."""
    capacity = edges.shape[1]
    source_rows, slots = np.nonzero(edges[new_nodes] >= 0)
    order = np.argsort(edges[new_nodes[source_rows], slots], kind="stable")
    sources = new_nodes[source_rows][order]
    targets = edges[new_nodes[source_rows], slots][order]
    edge_rank = np.arange(len(targets)) - np.searchsorted(targets, targets)
    # Add a hub node's reverse edges in small batches to bound the number of candidates per pruning call.
    batch_size = max(params.degree // 4, 1)
    for batch_index in range(edge_rank.max(initial=-1) // batch_size + 1):
        in_batch = edge_rank // batch_size == batch_index
        nodes, row = np.unique(targets[in_batch], return_inverse=True)
        adjacency = np.hstack(
            [edges[nodes], np.full((len(nodes), batch_size), -1, np.int32)]
        )
        adjacency[
            row, (adjacency >= 0).sum(axis=1)[row] + edge_rank[in_batch] % batch_size
        ] = sources[in_batch]
        overfull = np.flatnonzero(adjacency[:, capacity] >= 0)
        pruned = robust_prune(points, nodes[overfull], adjacency[overfull], params)
        adjacency[overfull] = -1
        adjacency[overfull, : params.degree] = pruned
        edges[nodes] = adjacency[:, :capacity]
