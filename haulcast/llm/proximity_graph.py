"""A directed proximity graph over one shard's points, built with robust pruning (Subramanya et al., NeurIPS 2019)."""

from __future__ import annotations

import numpy as np

from haulcast.llm.texts import segment_positions

# Searches run in batches so that each step takes only a few vectorized array operations.
BATCH_SIZE = 256

_WORK_ARRAY_CELLS = 1 << 20


class ProximityGraph:
    """Points and their out-edges. Index ``len(points)`` is a sentinel for "no point", at infinite distance."""

    def __init__(self, points: np.ndarray, edges: np.ndarray):
        self.none = len(points)
        self.points = np.vstack([points, np.zeros(points.shape[1])])
        self.squares = np.append(np.einsum("ij,ij->i", points, points), np.inf)
        self.edges = edges

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam: int, alpha: float
    ) -> ProximityGraph:
        """Build the graph by inserting points in order, in batches no larger than the current graph.

        For each new point, a greedy search finds candidate neighbours, pruning keeps up to ``degree`` diverse ones,
        and reverse edges are added. A point can exceed ``degree`` by 50% before it is pruned again.
        """
        graph = cls(
            points, np.full((len(points), degree + degree // 2), len(points), np.int32)
        )
        size = 1
        while size < len(points):
            new_nodes = np.arange(size, min(size + min(size, BATCH_SIZE), len(points)))
            _, candidates = graph.search(points[new_nodes], beam, size)
            graph._prune(new_nodes, candidates, degree, alpha)
            graph._link_back(new_nodes, degree, alpha)
            size += len(new_nodes)
        return graph

    def search(
        self, queries: np.ndarray, beam: int, size: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search, returning the ``beam`` nearest points found and all expanded points for each query.

        The beam is seeded with the graph's first points; ``size`` is the number of points inserted so far. Each
        step expands the nearest unexpanded point in the beam, until none remain.
        """
        entry_points = np.where(
            np.arange(beam) < (size or self.none), np.arange(beam), self.none
        )
        beam_nodes = np.tile(entry_points, (len(queries), 1))
        distances = self._distances(queries, beam_nodes)
        unexpanded = beam_nodes != self.none
        seen = np.zeros((len(queries), self.none + 1), bool)
        seen[:, entry_points] = seen[:, self.none] = True
        expanded = []
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            nearest = np.where(unexpanded[active], distances[active], np.inf).argmin(
                axis=1
            )
            unexpanded[active, nearest] = False
            expanded.append(np.full(len(queries), self.none))
            expanded[-1][active] = beam_nodes[active, nearest]
            neighbours = self.edges[beam_nodes[active, nearest]]
            neighbours = np.where(
                seen[active[:, None], neighbours], self.none, neighbours
            )
            seen[active[:, None], neighbours] = True
            candidate_distances = np.hstack(
                [distances[active], self._distances(queries[active], neighbours)]
            )
            top_k = (
                np.arange(len(active))[:, None],
                np.argpartition(candidate_distances, beam - 1, axis=1)[:, :beam],
            )
            distances[active] = candidate_distances[top_k]
            beam_nodes[active] = np.hstack([beam_nodes[active], neighbours])[top_k]
            unexpanded[active] = np.hstack(
                [unexpanded[active], neighbours != self.none]
            )[top_k]
        return beam_nodes, np.stack(expanded, axis=1)

    def _distances(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return the squared Euclidean distance from each query to each point in its row of ``nodes``."""
        dot_products = (self.points[nodes] @ queries[:, :, None])[:, :, 0]
        return (
            self.squares[nodes]
            - 2 * dot_products
            + np.einsum("ij,ij->i", queries, queries)[:, None]
        )

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, degree: int, alpha: float
    ) -> None:
        """Link each node to its nearest candidate, drop candidates ``alpha`` times closer to that one, and repeat."""
        num_candidates = candidates.shape[1]
        batch_size = max(
            1,
            _WORK_ARRAY_CELLS
            // (num_candidates * max(num_candidates, self.points.shape[1])),
        )
        for start in range(0, len(nodes), batch_size):
            batch_nodes = nodes[start : start + batch_size]
            batch_candidates = candidates[start : start + batch_size]
            rows = np.arange(len(batch_nodes))
            vectors = self.points[batch_candidates]
            squared_norms = self.squares[batch_candidates]
            distances = self._distances(self.points[batch_nodes], batch_candidates)
            pairwise_distances = (
                squared_norms[:, :, None]
                + squared_norms[:, None, :]
                - 2 * vectors @ vectors.transpose(0, 2, 1)
            )
            occludes = alpha**2 * pairwise_distances <= distances[:, None, :]
            self.edges[batch_nodes] = self.none
            for slot in range(min(degree, num_candidates)):
                nearest = distances.argmin(axis=1)
                self.edges[batch_nodes, slot] = np.where(
                    distances[rows, nearest] < np.inf,
                    batch_candidates[rows, nearest],
                    self.none,
                )
                distances[occludes[rows, nearest]] = distances[rows, nearest] = np.inf

    def _link_back(self, new_nodes: np.ndarray, degree: int, alpha: float) -> None:
        rows, slots = np.nonzero(self.edges[new_nodes] != self.none)
        order = np.argsort(self.edges[new_nodes[rows], slots], kind="stable")
        sources = new_nodes[rows[order]]
        targets, target_indices, counts = np.unique(
            self.edges[sources, slots[order]], return_inverse=True, return_counts=True
        )
        capacity = self.edges.shape[1]
        incoming = np.full((len(targets), counts.max(initial=1)), self.none, np.int32)
        incoming[target_indices, segment_positions(counts)] = sources
        merged = np.sort(np.hstack([self.edges[targets], incoming]), axis=1)
        self.edges[targets] = merged[:, :capacity]
        # Prune the few high-degree nodes separately so that the rest can use narrow arrays.
        degrees = (merged != self.none).sum(axis=1)
        for mask in (
            (capacity < degrees) & (degrees <= capacity + 8),
            capacity + 8 < degrees,
        ):
            if mask.any():
                self._prune(
                    targets[mask], merged[mask, : degrees[mask].max()], degree, alpha
                )
