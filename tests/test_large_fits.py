"""Test block-wise model fitting on small synthetic datasets by lowering the row threshold that enables it."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector

from haulcast.ml import classifiers
from haulcast.ml.classifiers import (
    GradientBoostingConfig,
    RandomForestConfig,
    LogisticConfig,
    TrainingSet,
)
from haulcast.ml.scoring import positive_class_probability
from haulcast.ml.tuning import CrossValidation
from haulcast.plans.training import LOGISTIC_GRID
from tests.support import rows

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def points() -> tuple[np.ndarray, np.ndarray]:
    """Return labels and features, including a correlated pair, a constant, and one-hot frequent and rare categories."""
    rng = np.random.default_rng(5)
    numeric = rng.normal(size=(NUM_ROWS, 4))
    numeric[:, 3] = numeric[:, 0] + numeric[:, 3] / 20
    one_hot = np.eye(12)[np.minimum(rng.geometric(0.5, NUM_ROWS) - 1, 11)]
    logits = 1.5 * numeric[:, 0] - numeric[:, 1] + one_hot[:, 1] - 1
    return (rng.logistic(size=NUM_ROWS) < logits).astype(int), np.column_stack(
        [numeric, np.zeros(NUM_ROWS), one_hot]
    )


@pytest.fixture(scope="module")
def train(table, points) -> TrainingSet:
    return make_training_set(table, *points)


@pytest.fixture
def in_blocks(monkeypatch):
    monkeypatch.setattr(classifiers, "BLOCK_FIT_ROWS", 1)


def make_training_set(table, labels: np.ndarray, features: np.ndarray) -> TrainingSet:
    df = table(
        zip(range(len(labels)), labels, features),
        "id bigint, label int, features array<double>",
    )
    class_counts = {
        label: int(count) for label, count in enumerate(np.bincount(labels)) if count
    }
    return TrainingSet(
        df.withColumn("features", array_to_vector("features")), class_counts
    ).laid_out(1500)


def predict_probabilities(model, train: TrainingSet) -> np.ndarray:
    return np.array(
        sorted(
            rows(model.transform(train.rows).select("id", positive_class_probability()))
        )
    )[:, 1]


def spy_on_calls(monkeypatch, target: object, method_name: str) -> list:
    calls, original = [], getattr(target, method_name)
    monkeypatch.setattr(
        target, method_name, lambda *args: calls.append(method_name) or original(*args)
    )
    return calls


def test_blockwise_logistic_models_satisfy_optimality_conditions(
    train, points, in_blocks
):
    labels, features = points
    grid = LogisticConfig(class_weight={1: 2.0}, tolerance=1e-9).grid(
        c=(0.01, 1, 100), penalty=("l1", "l2")
    )
    for config, model in zip(grid, grid[0].fit_with(grid[1:], train), strict=True):
        coefficients = model.coefficients.toArray()
        weighted_residuals = (1 + labels) * (
            1 / (1 + np.exp(-features @ coefficients - model.intercept)) - labels
        )
        gradient = config.c * weighted_residuals @ features
        l1_subgradient = np.where(
            coefficients == 0, np.clip(-gradient, -1, 1), np.sign(coefficients)
        )
        assert np.allclose(
            -gradient,
            coefficients if config.penalty == "l2" else l1_subgradient,
            atol=1e-3,
        )
        assert abs(weighted_residuals.sum()) < 1e-4


def test_logistic_grid_shares_passes_per_fold_and_preserves_accuracy(
    train, monkeypatch
):
    expected = CrossValidation(train, 2).search(LOGISTIC_GRID[:2]).accuracies
    monkeypatch.setattr(classifiers, "BLOCK_FIT_ROWS", 1)
    passes = spy_on_calls(monkeypatch, RDD, "treeReduce")
    spark_ml_fits = spy_on_calls(monkeypatch, LogisticRegression, "fit")
    assert CrossValidation(train, 2).search(LOGISTIC_GRID).accuracies[
        :2
    ] == pytest.approx(expected, abs=0.001)
    assert not spark_ml_fits and len(passes) <= 2 * 20


def test_blockwise_logistic_model_matches_spark_ml_after_save_and_load(
    train, monkeypatch, tmp_path
):
    config = LogisticConfig(c=0.1, class_weight="balanced", tolerance=1e-9)
    expected = predict_probabilities(config.fit(train), train)
    monkeypatch.setattr(classifiers, "BLOCK_FIT_ROWS", 1)
    config.fit(train).save(f"{tmp_path}/model")
    assert np.allclose(
        predict_probabilities(LogisticRegressionModel.load(f"{tmp_path}/model"), train),
        expected,
        atol=1e-4,
    )


def test_blockwise_logistic_fit_warns_when_not_converged(train, in_blocks):
    with pytest.warns(UserWarning, match="not converged"):
        LogisticConfig(max_iterations=2).fit(train)


def test_jointly_fit_forests_match_separate_fits_on_repartitioned_data(
    train, in_blocks
):
    first, *others = grid = RandomForestConfig(trees=3, depth=5, row_share=0.8).grid(
        min_leaf_rows=(1, 2, 40)
    )
    actual = [rows(model.trees) for model in first.fit_with(others, train)]
    repartitioned = replace(train, rows=train.rows.repartition(3))
    assert actual[0] != actual[1] != actual[2] and actual == [
        rows(config.fit(repartitioned).trees) for config in grid
    ]


def test_forest_grid_uses_one_pass_per_tree_level_and_approximates_spark_ml(
    train, monkeypatch
):
    grid = RandomForestConfig(trees=50, depth=5, class_weight="balanced").grid(
        min_leaf_rows=(1, 2)
    )
    expected = predict_probabilities(grid[0].fit(train), train)
    monkeypatch.setattr(classifiers, "BLOCK_FIT_ROWS", 1)
    assert (
        np.abs(predict_probabilities(grid[0].fit(train), train) - expected).mean()
        < 0.04
    )
    passes = spy_on_calls(monkeypatch, RDD, "partitionBy")
    spark_ml_fits = spy_on_calls(monkeypatch, RandomForestClassifier, "fit")
    assert min(CrossValidation(train, 2).search(grid).accuracies) > 0.7
    assert not spark_ml_fits and len(passes) == 2 * 5


def test_blockwise_boosting_matches_spark_ml_without_subsampling(
    table, points, monkeypatch, tmp_path
):
    discretized = make_training_set(table, points[0], np.round(2 * points[1]))
    config = GradientBoostingConfig(
        trees=12, depth=2, rate=0.3, min_leaf_rows=5, class_weight="balanced"
    )
    truncated_config = replace(config, trees=4)
    expected = config.fit(discretized)
    monkeypatch.setattr(classifiers, "BLOCK_FIT_ROWS", 1)
    PipelineModel(replace(config, rate=0.1).fit_with([config], discretized)[1:]).save(
        f"{tmp_path}/model"
    )
    [actual] = PipelineModel.load(f"{tmp_path}/model").stages
    for candidate in (config, truncated_config):
        scores = [
            predict_probabilities(candidate.cut_from(model), discretized)
            for model in (actual, expected)
        ]
        assert np.allclose(*scores, rtol=0, atol=1e-9)


def test_boosting_learning_rate_grid_shares_one_pass_per_tree_level(
    train, in_blocks, monkeypatch
):
    grid = GradientBoostingConfig(
        trees=3, depth=2, row_share=0.8, feature_share=0.8
    ).grid(rate=(0.05, 0.1))
    passes = spy_on_calls(monkeypatch, RDD, "treeReduce")
    spark_ml_fits = spy_on_calls(monkeypatch, GBTClassifier, "fit")
    assert min(CrossValidation(train, 2).search(grid).accuracies) > 0.7
    assert not spark_ml_fits and len(passes) == 2 * 3 * 2
