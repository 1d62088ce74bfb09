import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from haulcast.ml.classifiers import (
    GradientBoostingConfig,
    RandomForestConfig,
    LogisticConfig,
    ModelConfig,
    TrainingSet,
)
from haulcast.ml.ledger import FitCache, compute_fingerprint
from haulcast.ml.scoring import load_model, save_model, score
from haulcast.ml.tuning import CrossValidation
from haulcast.plans import training
from haulcast.plans.model_inputs import (
    ModelInputs,
    prepare_model_inputs,
    stratified_folds,
)
from haulcast.runtime import map_concurrently
from haulcast.sources.tables import scan_table
from haulcast.sources.versions import read_published
from tests import brute_force
from tests.support import data_dir, rows

SUBSAMPLED_BOOSTING = GradientBoostingConfig(
    depth=2, rate=0.3, row_share=0.7, feature_share=0.5, seed=3
)
SMALL_BATCH_FOREST = RandomForestConfig(depth=3, grove_trees=3, seed=3)
STUMP_GRID = RandomForestConfig(depth=1).grid(trees=(1, 2, 3))


@pytest.fixture(scope="module")
def inputs(spark):
    return prepare_model_inputs(spark, data_dir("sf0.001"))


@pytest.fixture
def fits(monkeypatch) -> list[ModelConfig]:
    """Record the config of every completed fit."""
    fitted_configs, original_fit = [], ModelConfig.fit

    def recording_fit(config, train):
        model = original_fit(config, train)
        fitted_configs.append(config)
        return model

    monkeypatch.setattr(ModelConfig, "fit", recording_fit)
    return fitted_configs


@pytest.mark.parametrize("family", [SUBSAMPLED_BOOSTING, SMALL_BATCH_FOREST])
def test_tree_counts_share_one_fit_per_fold_and_match_separate_fits(
    inputs, fits, tmp_path, family
):
    small, large = family.grid(trees=(3, 7))
    shared_cv, separate_cv = (
        inputs.cross_validation(3, f"{tmp_path}/{name}", keep_predictions=True)
        for name in "ab"
    )
    accuracies = shared_cv.search([small, large]).accuracies
    assert fits == [large] * 3
    assert accuracies == [
        *separate_cv.search([small]).accuracies,
        *separate_cv.search([large]).accuracies,
    ]
    assert fits[3:] == [small] * 3 + [large] * 3
    preds = [rows(shared_cv.held_out_predictions(config)) for config in (small, large)]
    assert preds[0] != preds[1] and preds == [
        rows(separate_cv.held_out_predictions(config)) for config in (small, large)
    ]


def test_boosting_configs_share_fit_only_if_tree_count_is_sole_difference():
    large = GradientBoostingConfig(trees=20)
    assert large.contains(
        GradientBoostingConfig(trees=10)
    ) and not GradientBoostingConfig(trees=10).contains(large)
    assert not any(
        map(
            large.contains,
            [
                GradientBoostingConfig(trees=10, rate=0.2),
                GradientBoostingConfig(trees=10, seed=1),
                RandomForestConfig(trees=10),
            ],
        )
    )


def test_forest_is_truncated_only_at_batch_boundaries():
    large = RandomForestConfig(trees=120)
    assert [
        trees
        for trees in range(1, 200)
        if large.contains(RandomForestConfig(trees=trees))
    ] == [50, 100, 120]
    assert not any(
        map(
            large.contains,
            [
                RandomForestConfig(trees=50, depth=3),
                RandomForestConfig(trees=50, grove_trees=25),
                LogisticConfig(),
            ],
        )
    )
    assert not RandomForestConfig(trees=20).contains(RandomForestConfig(trees=10))


def test_batched_forest_averages_distinct_trees_and_survives_save_and_load(
    spark, inputs, tmp_path
):
    train = inputs.train.laid_out()
    forest = replace(SMALL_BATCH_FOREST, trees=7).fit(train)
    points = [row["features"] for row in train.rows.take(12)]
    tree_probs = np.array(
        [
            [tree.predictProbability(point)[1] for point in points]
            for tree in forest.trees
        ]
    )
    assert len(np.unique(tree_probs, axis=0)) == 7
    assert np.allclose(
        [forest.predictProbability(point)[1] for point in points],
        tree_probs.mean(axis=0),
    )

    save_model(spark, model := inputs.with_encoder(forest), str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert (loaded.stages[-1].getNumTrees, loaded.stages[-1].getMaxDepth()) == (7, 3)
    before, after = (
        rows(score(pipeline, inputs.trips)["unique_id", "probability"])
        for pipeline in (model, loaded)
    )
    assert before == after


def test_resumed_search_skips_completed_fits_and_returns_same_result(
    inputs, fits, tmp_path, monkeypatch
):
    expected = inputs.cross_validation(2, f"{tmp_path}/whole").search(STUMP_GRID)
    del fits[:]
    with monkeypatch.context() as patch:
        fit = ModelConfig.fit
        patch.setattr(TrainingSet, "fits_at_once", lambda train: 1)
        patch.setattr(
            ModelConfig,
            "fit",
            lambda config, train: fit(config, train) if len(fits) < 4 else 1 / 0,
        )
        with pytest.raises(ZeroDivisionError):
            inputs.cross_validation(2, f"{tmp_path}/stopped").search(STUMP_GRID)
    assert len(fits) == 4
    assert (
        inputs.cross_validation(2, f"{tmp_path}/stopped").search(STUMP_GRID) == expected
    )
    assert len(fits) == 6


def test_resampling_runs_once_across_searches_and_skips_completed_folds(
    spark, inputs, tmp_path
):
    cache = FitCache(spark, str(tmp_path))
    resampled_sizes = []

    def recording_resampler(train: TrainingSet) -> TrainingSet:
        resampled_sizes.append(len(train))
        return train

    cv = CrossValidation(inputs.train, 2, recording_resampler, cache)
    cv.search(STUMP_GRID[:1])
    result = cv.search(STUMP_GRID[:2])
    assert len(resampled_sizes) == 3

    del resampled_sizes[:]
    resumed_cv = CrossValidation(inputs.train, 2, recording_resampler, cache)
    assert resumed_cv.search(STUMP_GRID[:2]) == result and not resampled_sizes
    with resumed_cv.ledger.record(STUMP_GRID[2], 0) as entry:
        entry.figures.update(right=1, rows=2)
    resumed_cv.search(STUMP_GRID)
    assert sorted(resampled_sizes) == [
        resumed_cv.folds[0].held_out.count(),
        len(inputs.train),
    ]


def test_fit_cache_misses_when_data_seed_or_folds_change(spark, inputs, fits, tmp_path):
    trips = scan_table(spark, data_dir("sf0.001"), "training_trips")
    min_id = inputs.train.rows.agg(F.min("id")).first()[0]
    modified = trips.withColumn(
        "distance", col("distance") + (col("unique_id") == min_id).cast("int")
    )

    def count_new_fits(cv, config=STUMP_GRID[0]) -> int:
        before = len(fits)
        cv.search([config])
        return len(fits) - before

    assert count_new_fits(baseline_cv := inputs.cross_validation(2, str(tmp_path))) == 2
    assert (
        count_new_fits(
            ModelInputs.of(trips.repartition(3)).cross_validation(2, str(tmp_path))
        )
        == 0
    )
    assert count_new_fits(baseline_cv, replace(STUMP_GRID[0], seed=1)) == 2
    assert (
        count_new_fits(ModelInputs.of(modified).cross_validation(2, str(tmp_path))) == 2
    )
    assert (
        count_new_fits(inputs.cross_validation(2, str(tmp_path), oversampling_seed=0))
        == 2
    )
    assert count_new_fits(inputs.cross_validation(3, str(tmp_path))) == 3


def test_fingerprint_is_sensitive_to_null_position_and_duplicate_rows(table):
    variants = [[], [(1, None)], [(None, 1)], [(1, None)] * 2, [(1, None)] * 3]
    assert len(
        {compute_fingerprint(table(data, "a int, b int")) for data in variants}
    ) == len(variants)


def test_fit_cache_ignores_uncommitted_entries(spark, tmp_path):
    cache = FitCache(spark, str(tmp_path))
    config = LogisticConfig(class_weight={0: 1.0, 1: 2.0})
    with pytest.raises(RuntimeError), cache.record(config, 0) as entry:
        spark.range(1).write.parquet(entry.folder)
        raise RuntimeError("stopped before the end")
    assert cache.find(config, 0) is None
    with cache.record(config, 0) as entry:
        entry.figures["rows"] = 5
    assert (
        cache.find(config, 0).figures == {"rows": 5} and cache.find(config, 1) is None
    )


def test_tree_count_search_scores_all_training_trips_saves_best_models_and_resumes(
    spark, fits, tmp_path
):
    input_dir = data_dir("sf0.01")
    output_dir = str(tmp_path)
    grids = RandomForestConfig(depth=5).grid(trees=(20, 10)), GradientBoostingConfig(
        rate=0.3
    ).grid(trees=(8, 4), depth=(3, 2))
    result = training.tree_count_search(spark, input_dir, output_dir, *grids)
    assert len(fits) == 2 * 3 + 2 * 5 + 2
    preds = result.toArrow().to_pandas().set_index("unique_id").sort_index()
    folds = (
        stratified_folds(spark, input_dir)
        .toArrow()
        .to_pandas()
        .set_index("unique_id")
        .sort_index()
    )
    assert (preds["prediction"] == (preds["probability"] > 0.5)).all()

    for (name, _, _), group in preds.groupby(["model_name", "n_trees", "max_depth"]):
        assert group["fold"].equals(
            folds["fold_of_3" if name == "forest" else "fold_of_5"]
        )
        assert np.allclose(
            group["cv_accuracy"],
            (group["prediction"] == folds["delay"])
            .groupby(group["fold"])
            .mean()
            .mean(),
        )
        assert brute_force.roc_auc(group["delay"], group["probability"]) >= 0.7
    trips = scan_table(spark, input_dir, "training_trips")
    for name, group in preds.groupby("model_name"):
        leaderboard = sorted(
            set(
                zip(
                    -group["cv_accuracy"],
                    group["max_depth"],
                    group["n_trees"],
                    group["is_best"],
                )
            )
        )
        assert [is_best for *_, is_best in leaderboard] == [True] + [False] * (
            len(leaderboard) - 1
        )
        model = load_model(spark, f"{output_dir}/{name}/model")
        assert (
            model.stages[-1].getMaxDepth(),
            model.stages[-1].getNumTrees,
        ) == leaderboard[0][1:3]
        assert score(model, trips).where("scored").count() > len(folds)
        assert read_published(spark, f"{output_dir}/{name}/report").count() == 12

    del fits[:]
    assert (
        rows(training.tree_count_search(spark, input_dir, output_dir, *grids))
        == rows(result)
        and not fits
    )


def test_fold_fits_use_few_partitions_and_run_concurrently_on_all_cores(
    spark, inputs, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 12)
    fold_train = (
        CrossValidation(replace(inputs.train, class_sizes={0: 140_000, 1: 50_000}), 5)
        .folds[0]
        .train
    )
    assert (fold_train.rows.rdd.getNumPartitions(), fold_train.fits_at_once()) == (
        2,
        12,
    )


def test_concurrent_searches_share_fit_concurrency_limit(spark, inputs, monkeypatch):
    cv = CrossValidation(inputs.train, 2)
    running = []
    observed_concurrency = []
    model = STUMP_GRID[0].fit(cv.train)

    def slow_fit(config, train):
        running.append(config)
        time.sleep(0.5)
        observed_concurrency.append(len(running))
        running.remove(config)
        return model

    monkeypatch.setattr(TrainingSet, "fits_at_once", lambda train: 1)
    monkeypatch.setattr(ModelConfig, "fit", slow_fit)
    map_concurrently(
        spark, lambda config: cv.search([config]), STUMP_GRID[0].grid(seed=(1, 2, 3))
    )
    assert observed_concurrency == [1] * 6
