"""Test the grid search and scoring jobs with their default settings. Other tests use smaller models for speed."""

import numpy as np
import pytest

from haulcast.ml.scoring import load_model
from haulcast.plans import training
from haulcast.sources.versions import read_published
from tests import brute_force
from tests.support import data_dir


def holdout_roc_auc(predictions) -> float:
    holdout = predictions.query("split in ['validation', 'test']")
    return brute_force.roc_auc(holdout["delay"], holdout["probability"])


@pytest.mark.parametrize(
    "search, settings",
    [(training.logistic_grid_search, 10), (training.forest_grid_search, 2)],
)
def test_grid_search_refits_best_config_and_beats_majority_baseline(
    spark, search, settings
):
    results = search(spark, data_dir("sf0.01")).collect()
    [best] = [row for row in results if row.is_best]
    assert len(results) == settings and best.cv_accuracy == max(
        row.cv_accuracy for row in results
    )
    assert (
        best.test_accuracy
        > 1 - brute_force.prepare(data_dir("sf0.01")).part("test")[1].mean()
    )


def test_boosted_grid_search_meets_holdout_auc_threshold(spark):
    predictions = (
        training.boosted_grid_search(spark, data_dir("sf0.01")).toArrow().to_pandas()
    )
    [(depth_3_accuracy, depth_5_accuracy, best_depth)] = set(
        zip(
            predictions["cv_accuracy_depth_3"],
            predictions["cv_accuracy_depth_5"],
            predictions["best_depth"],
        )
    )
    assert best_depth == (3 if depth_3_accuracy >= depth_5_accuracy else 5)
    assert holdout_roc_auc(predictions) >= 0.75


def test_all_candidate_models_meet_holdout_auc_threshold(spark, tmp_path):
    predictions = (
        training.train_and_select(spark, data_dir("sf0.01"), str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    auc_by_model = {
        name: holdout_roc_auc(group)
        for name, group in predictions.groupby("model_name")
    }
    assert (
        auc_by_model.keys() == {"forest", "logistic", "boosting"}
        and min(auc_by_model.values()) >= 0.75
    )
    assert (
        load_model(spark, f"{tmp_path}/forest/model")
        .stages[-1]
        .getMinInstancesPerNode()
        == 1
    )


def test_batch_score_without_model_fits_and_saves_full_size_forest(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    predictions = (
        training.batch_score(spark, input_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
        .set_index("unique_id")
    )
    forest = load_model(spark, f"{tmp_path}/scoring_model").stages[-1]
    assert (
        forest.getNumTrees,
        forest.getMaxDepth(),
        forest.getMinInstancesPerNode(),
    ) == (100, 15, 1)
    assert (
        holdout_roc_auc(brute_force.prepare(input_dir).trips.join(predictions)) >= 0.75
    )
    assert read_published(spark, f"{tmp_path}/predictions").count() == len(predictions)
    assert np.array_equal(predictions["scored"], predictions["probability"].notna())
