"""Voronoi cells around pivot points, and the distance bounds used to prune them in a nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from haulcast.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Conservative bound on the error of squared distances computed by matrix product, relative to the squared norms.
ROUNDING_TOLERANCE = 1e-10

_WORK_ARRAY_CELLS = 1 << 21
_PREFILTER_DIMS = 47
# The equivalent of ``ROUNDING_TOLERANCE`` for ``_PREFILTER_DIMS`` dimensions in float32.
_PREFILTER_TOLERANCE = 1e-4
# Magnitudes between this value and its reciprocal can be squared in float32 without overflow or underflow.
_PREFILTER_MAX_MAGNITUDE = 1e15
# Approximate cost of computing one pairwise distance directly, relative to one entry of a matrix product.
_PAIR_COST = 32


class CenteredPoints:
    """Reference vectors for distance queries, mean-centred to minimise floating-point error."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self._mean = vectors.mean(axis=0)
        self._centred = vectors - self._mean
        self._squares = np.square(self._centred).sum(axis=1)

    def rough_squares(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate squared distances from each query to every point, and an error bound per query."""
        centred_queries = queries - self._mean
        query_sq_norms = np.square(centred_queries).sum(axis=1, keepdims=True)
        sq_distances = -2 * centred_queries @ self._centred.T
        sq_distances += self._squares
        sq_distances += query_sq_norms
        return sq_distances, ROUNDING_TOLERANCE * (query_sq_norms + self._squares.max())

    def closest(
        self, queries: np.ndarray, k: int, max_distances: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query indices, point indices and distances of candidate nearest-neighbour pairs.

        The result includes at least each query's ``k`` nearest points and any ties, except those beyond its entry
        in ``max_distances``. The matrix product is only used to select candidates. Distances are computed from the
        vector differences, so identical vectors have distance exactly 0 and a given pair always has the same distance.
        """
        query_idx, point_idx = self._screened(queries, max_distances) or self._ranked(
            queries, k, max_distances
        )
        distances = np.empty(len(point_idx))
        for chunk in iter_row_slices(len(point_idx), queries.shape[1]):
            distances[chunk] = np.linalg.norm(
                queries[query_idx[chunk]] - self.vectors[point_idx[chunk]], axis=1
            )
        in_range = distances <= max_distances[query_idx]
        return query_idx[in_range], point_idx[in_range], distances[in_range]

    def _ranked(
        self, queries: np.ndarray, k: int, max_distances: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        sq_distances, error = self.rough_squares(queries)
        kth = min(k, len(self.vectors)) - 1
        threshold = (
            np.minimum(
                np.partition(sq_distances, kth, axis=1)[:, [kth]],
                np.square(max_distances)[:, None],
            )
            + 2 * error
        )
        return np.divmod(np.flatnonzero(sq_distances <= threshold), len(self.vectors))

    def _screened(
        self, queries: np.ndarray, max_distances: np.ndarray
    ) -> tuple[np.ndarray, ...] | None:
        """Prefilter pairs on the highest-variance dimensions. Return None if too few are pruned or float32 could overflow."""
        if (
            not max_distances.max() < _PREFILTER_MAX_MAGNITUDE
            or not self._squares.max() < _PREFILTER_MAX_MAGNITUDE**2
        ):
            return None
        dims, coefficients = self._screen
        centred_queries = queries[:, dims] - self._mean[dims]
        query_sq_norms = np.square(centred_queries).sum(axis=1)
        if not query_sq_norms.max() < _PREFILTER_MAX_MAGNITUDE**2:
            return None
        threshold = (
            (1 + _PREFILTER_TOLERANCE) * np.square(max_distances)
            - (1 - _PREFILTER_TOLERANCE) * query_sq_norms
            + _PREFILTER_MAX_MAGNITUDE**-2
        )
        partial_sq_distances = (
            np.column_stack([centred_queries, np.ones(len(queries))]).astype(np.float32)
            @ coefficients
        )
        pairs = np.flatnonzero(
            partial_sq_distances <= threshold.astype(np.float32)[:, None]
        )
        return (
            np.divmod(pairs, len(self.vectors))
            if len(pairs) * _PAIR_COST <= partial_sq_distances.size
            else None
        )

    @cached_property
    def _screen(self) -> tuple[np.ndarray, np.ndarray]:
        """The highest-variance dimensions, and coefficients giving squared distance over them minus the query's squared norm."""
        dims = np.argsort(-np.square(self._centred).sum(axis=0))[:_PREFILTER_DIMS]
        projected = self._centred[:, dims].T
        return dims, np.vstack(
            [
                -2 * projected,
                (1 - _PREFILTER_TOLERANCE) * np.square(projected).sum(axis=0),
            ]
        ).astype(np.float32)


@dataclass(frozen=True)
class VoronoiCells:
    """A partition of points by nearest pivot. Each cell's radius bounds the distance from its pivot to its points."""

    pivots: CenteredPoints
    radii: np.ndarray

    def in_reach(
        self, vectors: np.ndarray, home_cells: np.ndarray, max_distances: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Find the cells, other than each vector's own, that may contain a point within ``max_distances`` of it.

        Returns vector indices, cell IDs, and each cell's zero-based rank by pivot distance among that vector's
        candidates. Cells are pruned with two lower bounds: the distance to the pivot minus the cell radius (triangle
        inequality), and the distance to the hyperplane bisecting that pivot and the vector's own pivot.
        """
        rows = np.arange(len(vectors))
        max_distances = max_distances[:, None]
        sq_distances, error = self.pivots.rough_squares(vectors)
        pivot_sq_distances, pivot_error = self.pivots.rough_squares(
            self.pivots.vectors[home_cells]
        )
        error = error + pivot_error + ROUNDING_TOLERANCE * np.square(self.radii)
        outside_ball = sq_distances - error > np.square(self.radii + max_distances)
        beyond_hyperplane = (
            sq_distances - sq_distances[rows, home_cells, None] - error
            > 2 * np.sqrt(np.abs(pivot_sq_distances) + error) * max_distances
        )
        sq_distances[outside_ball | beyond_hyperplane] = sq_distances[
            rows, home_cells
        ] = np.inf
        order = np.argsort(sq_distances, axis=1, kind="stable")
        row_idx, ranks = np.nonzero(
            np.take_along_axis(sq_distances, order, axis=1) < np.inf
        )
        return row_idx, order[row_idx, ranks], ranks


def iter_row_slices(num_rows: int, width: int) -> Iterator[slice]:
    """Yield row slices sized to limit the memory of temporary arrays with ``width`` elements per row."""
    chunk_size = max(1, _WORK_ARRAY_CELLS // max(width, 1))
    return (
        slice(start, start + chunk_size) for start in range(0, num_rows, chunk_size)
    )
