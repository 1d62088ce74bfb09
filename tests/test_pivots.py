import numpy as np
import pytest

from haulcast.ml.pivots import CenteredPoints


@pytest.mark.parametrize(
    "dimensions, scale, origin", [(3, 1, 0), (60, 1, 0), (30, 1e-6, 0), (30, 1e6, 1e12)]
)
def test_radius_bounded_knn_is_exact_without_ranking_all_pairs(
    monkeypatch, dimensions, scale, origin
):
    offsets = np.random.default_rng(3).normal(
        size=(2100, dimensions)
    ) * 0.95 ** np.arange(dimensions)
    queries, members = np.split(origin + scale * offsets, [100])
    dist_matrix = np.stack(
        [np.linalg.norm(point - members, axis=1) for point in queries]
    )
    radii = np.sort(dist_matrix, axis=1)[:, 4]
    monkeypatch.delattr(CenteredPoints, "rough_squares")
    query_idx, member_idx, distances = CenteredPoints(members).closest(
        queries, 5, radii
    )
    assert np.array_equal(
        [query_idx, member_idx], np.nonzero(dist_matrix <= radii[:, None])
    )
    assert np.array_equal(distances, dist_matrix[query_idx, member_idx])
