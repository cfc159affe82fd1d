"""Directed neighbour graph for one shard, built with robust pruning (Subramanya et al., 2019).

Search maximizes the inner product. Since that is not a distance metric, pruning measures edge
diversity by the distance between L2-normalized points. The two agree for points of equal norm.
Search and pruning are vectorized with one array row per point, and -1 marks an empty slot.
"""

from dataclasses import dataclass

import numpy as np

_BATCH_SIZE = 256
_ENTRY_POINTS = 16
_NEW, _SEEN, _EXPANDED = 0, 1, 2


@dataclass(frozen=True)
class Graph:
    """Node vectors (`points`), adjacency lists (`edges`) and search entry points (`entries`)."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, max_degree: int, beam_width: int, alpha: float
    ) -> "Graph":
        """Insert points in random order, in batches that are small relative to the current graph.

        The nodes expanded while searching for a new point are pruned to select its neighbours,
        which then get reverse edges. During construction, a node may accumulate twice `max_degree`
        edges before it is pruned again. Unreachable nodes become entry points.
        """
        order = np.random.default_rng(0).permutation(len(points))
        edges = np.full((len(points), 2 * max_degree), -1, np.int32)
        num_inserted = 1
        while num_inserted < len(points):
            new_nodes = order[
                num_inserted : num_inserted + min(num_inserted // 4 + 1, _BATCH_SIZE)
            ]
            partial_graph = cls(
                points, edges, order[: min(num_inserted, _ENTRY_POINTS)]
            )
            _, candidates = partial_graph._walk(points[new_nodes], beam_width)
            edges[new_nodes, :max_degree] = robust_prune(
                points, new_nodes, candidates, max_degree, alpha
            )
            _add_reverse_edges(points, edges, new_nodes, max_degree, alpha)
            num_inserted += len(new_nodes)
        overfull_nodes = np.flatnonzero(edges[:, max_degree] >= 0)
        edges[overfull_nodes, :max_degree] = robust_prune(
            points, overfull_nodes, edges[overfull_nodes], max_degree, alpha
        )
        edges = edges[:, :max_degree]
        return cls(points, edges, _ensure_reachability(edges, order[:_ENTRY_POINTS]))

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Run a beam search and return up to `beam_width` nearest nodes per query, unordered."""
        return self._walk(queries, beam_width)[0]

    def _walk(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand beam nodes best-first until none remain. Return the beam and expanded nodes."""
        row_indices = np.arange(len(queries))
        state = np.full((len(queries), len(self.points) + 1), _NEW, np.int8)
        state[:, -1] = _EXPANDED
        state[:, self.entries] = _SEEN
        beam_nodes = np.full((len(queries), beam_width), -1, np.int32)
        beam_scores = np.full(beam_nodes.shape, -np.inf, np.float32)
        candidates = np.tile(self.entries, (len(queries), 1))
        scores = queries @ self.points[self.entries].T
        active_rows, history = row_indices, []
        while len(active_rows):
            candidates = np.hstack([beam_nodes[active_rows], candidates])
            scores = np.hstack([beam_scores[active_rows], scores])
            top_indices = (
                row_indices[: len(active_rows), None],
                np.argpartition(-scores, beam_width - 1, axis=1)[:, :beam_width],
            )
            beam_nodes[active_rows], beam_scores[active_rows] = candidates, scores = (
                candidates[top_indices],
                scores[top_indices],
            )

            scores[state[active_rows[:, None], candidates] == _EXPANDED] = -np.inf
            nearest = row_indices[: len(active_rows)], scores.argmax(axis=1)
            has_unexpanded = np.isfinite(scores[nearest])
            active_rows = active_rows[has_unexpanded]
            expanded = candidates[nearest][has_unexpanded]
            state[active_rows, expanded] = _EXPANDED
            history.append(np.full(len(queries), -1, np.int32))
            history[-1][active_rows] = expanded

            candidates = self.edges[expanded]
            is_new = state[active_rows[:, None], candidates] == _NEW
            query_indices = active_rows[is_new.nonzero()[0]]
            new_nodes = candidates[is_new]
            state[query_indices, new_nodes] = _SEEN
            candidates[~is_new], scores = -1, np.full(
                candidates.shape, -np.inf, np.float32
            )
            scores[is_new] = np.einsum(
                "nd,nd->n", queries[query_indices], self.points[new_nodes]
            )
        return beam_nodes, np.stack(history, axis=1)


def robust_prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to `max_degree` diverse neighbours per source from its row of distinct candidates.

    Candidates are visited nearest first and skipped if they are closer to a selected neighbour than
    to the source. A second pass fills the remaining slots, skipping only candidates that are
    `alpha` times closer.
    """
    targets = np.full((len(sources), max_degree), -1, np.int32)
    for start in range(0, len(sources), _BATCH_SIZE):
        batch = slice(start, start + _BATCH_SIZE)
        selected = _prune(points, sources[batch], candidates[batch], max_degree, alpha)
        targets[batch, : selected.shape[1]] = selected
    return targets


def _prune(
    points: np.ndarray,
    sources: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    source_vectors = _l2_normalize(points[sources])
    scores = np.einsum("scd,sd->sc", points[candidates], source_vectors)
    order = np.argsort(np.where(candidates < 0, np.inf, -scores), axis=1)
    candidates = np.take_along_axis(
        candidates, order[:, : (candidates >= 0).sum(axis=1).max()], 1
    )
    # For unit vectors, one minus the dot product equals half the squared Euclidean distance.
    candidate_vectors = _l2_normalize(points[candidates])
    dist_to_source = 1 - np.einsum("scd,sd->sc", candidate_vectors, source_vectors)
    pairwise_dist = 1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)

    is_selected = np.zeros(candidates.shape, bool)
    free_slots = np.full(len(sources), max_degree)
    dist_to_selected = np.where(candidates < 0, -np.inf, np.inf).astype(np.float32)
    for factor in (1, alpha**2):
        for rank in range(candidates.shape[1]):
            is_diverse = factor * dist_to_selected[:, rank] > dist_to_source[:, rank]
            rows = np.flatnonzero(is_diverse & ~is_selected[:, rank] & (free_slots > 0))
            is_selected[rows, rank] = True
            free_slots[rows] -= 1
            remaining = rows, slice(rank + 1, None)
            dist_to_selected[remaining] = np.minimum(
                dist_to_selected[remaining], pairwise_dist[rows, rank, rank + 1 :]
            )
    return _packed(np.where(is_selected, candidates, -1))[:, :max_degree]


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    max_degree: int,
    alpha: float,
) -> None:
    """Add edges from the new nodes' neighbours back to them, pruning overfull adjacency lists."""
    rows, cols = np.nonzero(edges[new_nodes] >= 0)
    order = np.argsort(edges[new_nodes[rows], cols], kind="stable")
    sources = new_nodes[rows[order]]
    targets = edges[new_nodes[rows], cols][order]
    unique_targets, group_starts, group_ids = np.unique(
        targets, return_index=True, return_inverse=True
    )
    positions = np.arange(len(targets)) - group_starts[group_ids]
    reverse_edges = np.full((len(unique_targets), positions.max() + 1), -1, np.int32)
    reverse_edges[group_ids, positions] = sources

    merged = _packed(np.hstack([edges[unique_targets], reverse_edges]))
    is_overfull = merged[:, 2 * max_degree] >= 0
    merged[is_overfull, :max_degree] = robust_prune(
        points, unique_targets[is_overfull], merged[is_overfull], max_degree, alpha
    )
    merged[is_overfull, max_degree:] = -1
    edges[unique_targets] = merged[:, : 2 * max_degree]


def _ensure_reachability(edges: np.ndarray, entry_points: np.ndarray) -> np.ndarray:
    visited = np.append(np.zeros(len(edges), bool), True)
    frontier = entry_points
    while len(frontier):
        visited[frontier] = True
        targets = np.unique(edges[frontier])
        frontier = targets[~visited[targets]]
        if not len(frontier):
            frontier = np.flatnonzero(~visited)[:1]
            entry_points = np.append(entry_points, frontier)
    return entry_points


def _packed(nodes: np.ndarray) -> np.ndarray:
    """Sort each row in descending order so that the -1 padding comes last."""
    return np.sort(nodes, axis=1)[:, ::-1]


def _l2_normalize(points: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("...d,...d->...", points, points))
    return points / np.where(norms > 0, norms, 1)[..., None]
