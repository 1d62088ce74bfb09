import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import count, count_distinct

from haulcast.ml import neighbours as neighbour_join
from haulcast.ml import oversampling
from haulcast.ml.classifiers import TrainingSet
from haulcast.ml.neighbours import BLOCK_ROWS, nearest_neighbours
from haulcast.ml.oversampling import oversample, generate_smote_samples
from haulcast.plans.model_inputs import (
    balanced_training_set,
    minority_neighbours,
    oversample_minority,
)
from tests import brute_force
from tests.support import rows


def distances(points: np.ndarray) -> np.ndarray:
    squared_norms = np.square(points).sum(axis=1)
    dist_matrix = np.sqrt(
        np.maximum(squared_norms[:, None] + squared_norms - 2 * points @ points.T, 0)
    )
    np.fill_diagonal(dist_matrix, np.inf)
    return dist_matrix


def search(table, points: np.ndarray, **options) -> np.ndarray:
    df = table(enumerate(points.tolist()), "point bigint, vector array<double>")
    return np.array(
        [
            neighbours
            for _, neighbours, _ in rows(
                nearest_neighbours(df, len(points), 5, **options)
            )
        ]
    )


def make_training_set(table, labels: list[int]) -> TrainingSet:
    data = [(i * 10, y, [float(i), float(i * i)]) for i, y in enumerate(labels)]
    df = table(data, "id long, label int, v array<double>")
    return TrainingSet(
        df.withColumn("features", array_to_vector("v")),
        {y: labels.count(y) for y in set(labels)},
    )


def test_single_block_knn_is_exact(table):
    points = np.random.default_rng(5).normal(size=(300, 6))
    assert (search(table, points) == np.argsort(distances(points), axis=1)[:, :5]).all()


@pytest.mark.parametrize("dimensions", [3, 30])
def test_approximate_knn_is_within_tolerance_with_duplicate_points(table, dimensions):
    points = np.random.default_rng(6).normal(size=(3000, dimensions))
    points[::3] = points[0]
    actual = search(table, points, block_rows=200, slack=1.02)
    dist_matrix = distances(points)
    assert all(
        len(set(neighbours) - {point}) == 5 for point, neighbours in enumerate(actual)
    )
    assert (
        np.take_along_axis(dist_matrix, actual, axis=1).mean()
        <= 1.05 * np.sort(dist_matrix, axis=1)[:, 4].mean()
    )


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [0, 0, 0, 1], [0, 1, 0, 1]])
def test_smote_adds_nothing_when_balanced_or_under_two_minority_rows(table, labels):
    assert generate_smote_samples(make_training_set(table, labels)).count() == 0


def test_smote_handles_minority_label_zero_and_is_deterministic_per_seed(table):
    train = make_training_set(table, [0, 1, 1, 1, 1, 1, 1, 0])
    samples = rows(generate_smote_samples(train, seed=1))
    assert [sample[:4] for sample in samples] == [
        (0, 0, 0, 70),
        (1, 0, 0, 70),
        (2, 0, 70, 0),
        (3, 0, 70, 0),
    ]
    assert (
        rows(
            generate_smote_samples(
                TrainingSet(train.rows.repartition(3), train.class_sizes), seed=1
            )
        )
        == samples
    )
    assert rows(generate_smote_samples(train, seed=2)) != samples
    balanced = oversample(train)
    assert (
        dict(balanced.rows.groupBy("label").count().collect())
        == balanced.class_sizes
        == {0: 6, 1: 6}
    )


def test_synthetic_samples_interpolate_between_minority_neighbours(spark, rough_data):
    matrix = brute_force.prepare(rough_data)
    train = matrix.trips.query("split == 'train'")
    late = matrix.features.loc[train.query("delay == 1").index]
    samples = oversample_minority(spark, rough_data).toArrow().to_pandas()

    assert sorted(samples["synthetic_id"]) == list(range(len(train) - 2 * len(late)))
    assert (samples["delay"] == 1).all() and samples["fraction"].between(
        0, 1, inclusive="left"
    ).all()
    assert samples["fraction"].mean() == pytest.approx(0.5, abs=0.05)
    assert samples["base_id"].value_counts().max() <= len(samples) / len(late) + 2
    base = late.loc[samples["base_id"]].to_numpy()
    neighbour = late.loc[samples["neighbour_id"]].to_numpy()
    assert np.allclose(
        np.stack(samples["features"]),
        base + samples[["fraction"]].to_numpy() * (neighbour - base),
    )
    kth_distance = np.sort(distances(late.to_numpy()), axis=1)[
        late.index.get_indexer(samples["base_id"]), 4
    ]
    assert (samples["base_id"] != samples["neighbour_id"]).all()
    assert (np.linalg.norm(neighbour - base, axis=1) <= kth_distance + 1e-4).all()


def test_balanced_training_set_keeps_all_original_trips(spark, rough_data):
    train = brute_force.prepare(rough_data).trips.query("split == 'train'")
    n_on_time = (train["delay"] == 0).sum()
    n_late = (train["delay"] == 1).sum()
    counts = (
        balanced_training_set(spark, rough_data)
        .groupBy("delay")
        .agg(count("*"), count_distinct("unique_id"))
    )
    assert rows(counts) == [(0, n_on_time, n_on_time), (1, n_on_time, n_late)]


def test_distance_bound_holds_above_default_block_size(table):
    points = np.random.default_rng(7).normal(size=(BLOCK_ROWS + 800, 30))
    actual = search(table, points, slack=1.02)[::10]
    dist_matrix = np.stack(
        [np.linalg.norm(points - point, axis=1) for point in points[::10]]
    )
    assert (
        np.take_along_axis(dist_matrix, actual, axis=1).mean()
        <= 1.05 * np.partition(dist_matrix, 5)[:, 5].mean()
    )


def brute_force_knn(points: np.ndarray, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    dist_matrix = np.stack([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(dist_matrix, np.inf)
    nearest = np.argsort(dist_matrix, axis=1, kind="stable")[:, :k]
    return nearest, np.take_along_axis(dist_matrix, nearest, axis=1)


@pytest.fixture
def blocks_visited(monkeypatch) -> list[int]:
    """Record the number of query rows routed to blocks in each `_search` call."""
    query_counts = []
    original_search = neighbour_join._search

    def counting_search(members, queries, *args):
        query_counts.append(queries.count())
        return original_search(members, queries, *args)

    monkeypatch.setattr(neighbour_join, "_search", counting_search)
    return query_counts


@pytest.mark.parametrize(
    "shape", ["many dimensions", "grid of ties", "far from the origin"]
)
def test_multi_block_knn_is_exact_with_duplicate_points(table, shape):
    rng = np.random.default_rng(9)
    points = {
        "many dimensions": rng.normal(size=(1500, 30)),
        "grid of ties": rng.integers(-4, 4, size=(1500, 3)) * -1.0,
        "far from the origin": 1e9
        + rng.normal(size=(1500, 2)) * rng.choice([1e-3, 1, 1e6], size=(1500, 1)),
    }[shape]
    points[::3] = points[1]
    df = table(enumerate(points.tolist()), "point bigint, vector array<double>")
    _, actual_ids, actual_dists = zip(
        *rows(nearest_neighbours(df, len(points), 5, block_rows=24))
    )
    expected_ids, expected_dists = brute_force_knn(points)
    assert np.array_equal(actual_ids, expected_ids) and np.array_equal(
        actual_dists, expected_dists
    )


def test_low_dimensional_knn_prunes_most_blocks(table, blocks_visited):
    points = np.random.default_rng(10).random((4000, 2))
    assert np.array_equal(
        search(table, points, block_rows=80), brute_force_knn(points)[0]
    )
    # Each point should visit fewer than 3 of the 100+ blocks on average.
    assert blocks_visited[-1] < 3 * len(points)


def test_slack_skips_most_block_visits_in_high_dimensions(table, blocks_visited):
    search(
        table,
        np.random.default_rng(11).normal(size=(2000, 30)),
        block_rows=100,
        slack=1.02,
    )
    _, probe_visits, total_visits = blocks_visited
    assert total_visits / 2000 < probe_visits / 256 / 2


def test_unattainable_distance_bound_falls_back_to_exact_knn(table):
    points = np.random.default_rng(8).normal(size=(300, 10))
    assert np.array_equal(
        search(table, points, block_rows=30, slack=0.1), brute_force_knn(points)[0]
    )


@pytest.mark.parametrize(
    "labels, pairs", [([0, 0, 1], []), ([0, 1, 0, 1], [(10, 1, 30), (30, 1, 10)])]
)
def test_minority_neighbours_for_singleton_and_balanced_classes(table, labels, pairs):
    assert [
        row[:3]
        for row in rows(
            oversampling.find_minority_neighbours(make_training_set(table, labels))
        )
    ] == pairs


def test_minority_neighbours_match_brute_force(spark, rough_data):
    matrix = brute_force.prepare(rough_data)
    late = matrix.features.loc[
        matrix.trips.query("split == 'train' and delay == 1").index
    ]
    nearest, expected_dists = brute_force_knn(late.to_numpy())
    result = minority_neighbours(spark, rough_data)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    trip_ids, ranks, neighbour_ids, dists = map(np.array, zip(*rows(result)))
    assert np.array_equal(trip_ids, np.repeat(late.index, 5)) and np.array_equal(
        ranks, np.tile(range(1, 6), len(late))
    )
    assert np.array_equal(neighbour_ids, late.index[nearest.ravel()]) and np.allclose(
        dists, expected_dists.ravel(), atol=0
    )


def test_binary_features_are_bit_packed_losslessly():
    rng = np.random.default_rng(4)
    vectors = np.hstack([rng.normal(size=(50, 27)), rng.random((50, 140)) < 0.05])
    vectors[0], vectors[1] = 0, 1
    packed = neighbour_join._pack_vectors(vectors)
    assert packed.nbytes < vectors.nbytes / 5 and np.array_equal(
        neighbour_join._unpack_vectors(packed, 167), vectors
    )
