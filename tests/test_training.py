from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from haulcast.ml.classifiers import (
    GradientBoostingConfig,
    RandomForestConfig,
    LogisticConfig,
    TrainingSet,
)
from haulcast.ml.features import FeatureEncoder
from haulcast.ml.scoring import save_model, score
from haulcast.ml.tuning import CrossValidation
from haulcast.operators.tally import CountObserver
from haulcast.plans import training
from haulcast.plans.model_inputs import ModelInputs, prepare_model_inputs
from haulcast.sources.tables import scan_table
from haulcast.sources.versions import read_published
from haulcast.streaming.scoring import score_trips, read_predictions
from tests import brute_force
from tests.support import data_dir, rows

# Small enough to train quickly, yet well above the ROC AUC required of the full-size models.
QUICK_FOREST = RandomForestConfig(trees=20, depth=5, class_weight="balanced")
QUICK_BOOSTING = GradientBoostingConfig(
    trees=8, depth=2, rate=0.3, row_share=0.8, feature_share=0.8
)
MIN_ROC_AUC = 0.75


@pytest.fixture(scope="module")
def matrix(rough_data):
    return brute_force.prepare(rough_data)


@pytest.fixture(scope="module")
def inputs(spark, rough_data):
    return prepare_model_inputs(spark, rough_data)


@pytest.fixture(scope="module")
def saved_forest(spark, inputs, tmp_path_factory):
    model = inputs.with_encoder(QUICK_FOREST.fit(inputs.train.laid_out()))
    model_dir = str(tmp_path_factory.mktemp("model"))
    save_model(spark, model, model_dir)
    return model, model_dir


def to_pandas_by_trip_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("unique_id").sort_index()


def assert_prediction_quality(predictions: pd.DataFrame, matrix) -> None:
    assert (
        predictions["split"].to_dict()
        == matrix.trips.query("split != ''")["split"].to_dict()
    )
    assert predictions["probability"].between(0, 1).all()
    assert (predictions["prediction"] == (predictions["probability"] > 0.5)).all()
    holdout = predictions.query("split != 'train'")
    assert brute_force.roc_auc(holdout["delay"], holdout["probability"]) >= MIN_ROC_AUC


def test_balanced_logistic_regression_matches_reference(spark, rough_data, matrix):
    x, y = matrix.part("train")
    beta = brute_force.fit_logistic(
        x, y, 1.0, weights=len(y) / (2 * np.where(y == 1, y.sum(), (1 - y).sum()))
    )
    predictions = to_pandas_by_trip_id(training.logistic_regression(spark, rough_data))
    assert_prediction_quality(predictions, matrix)
    expected = brute_force.probability(matrix.features.loc[predictions.index], beta)
    assert np.allclose(predictions["probability"], expected, rtol=0.002)


def test_l1_coefficients_are_optimal_and_sparse(spark, rough_data, matrix):
    x, y = matrix.part("train")
    coefficients = dict(training.logistic_l1_coefficients(spark, rough_data).collect())
    assert list(coefficients) == [*matrix.features.columns, "intercept"]
    beta = np.array(list(coefficients.values()))
    optimal_loss = brute_force.logistic_objective(
        x, y, brute_force.fit_logistic(x, y, 0.1, "l1"), 0.1, "l1"
    )
    assert (
        brute_force.logistic_objective(x, y, beta, 0.1, "l1") <= 1.0001 * optimal_loss
    )
    assert (beta == 0).sum() > len(beta) / 2


def test_cv_accuracies_match_reference(spark, rough_data, matrix, tmp_path):
    x, y = matrix.part("train")
    by_label = pd.Series(y).groupby(y)
    fold = (5 * by_label.cumcount() // by_label.transform("size")).to_numpy()
    grid = LogisticConfig().grid(c=(10.0, 0.01), penalty=("l2", "l1"))
    results = training.logistic_grid_search(
        spark, rough_data, str(tmp_path), grid
    ).collect()
    for row in results:
        fits = [
            brute_force.fit_logistic(x[fold != k], y[fold != k], row.c, row.penalty)
            for k in range(5)
        ]
        scores = [
            ((brute_force.probability(x[fold == k], b) > 0.5) == y[fold == k]).mean()
            for k, b in enumerate(fits)
        ]
        assert row.cv_accuracy == pytest.approx(np.mean(scores), abs=0.005)
        assert (row.test_accuracy is not None) == row.is_best
    assert [row for row in results if row.is_best] == [
        min(results, key=lambda row: (-row.cv_accuracy, row.c, row.penalty))
    ]
    assert read_published(spark, f"{tmp_path}/logistic/report").count() == 12


def test_random_forest_meets_min_holdout_auc(spark, rough_data, matrix):
    assert_prediction_quality(
        to_pandas_by_trip_id(training.random_forest(spark, rough_data)), matrix
    )


def test_boosted_trees_meet_min_holdout_auc(spark, rough_data, matrix):
    assert_prediction_quality(
        to_pandas_by_trip_id(training.boosted_trees(spark, rough_data)), matrix
    )


def test_boosted_grid_search_records_every_config(spark, rough_data, matrix, tmp_path):
    predictions = to_pandas_by_trip_id(
        training.boosted_grid_search(
            spark, rough_data, str(tmp_path), QUICK_BOOSTING.grid(depth=(3, 2))
        )
    )
    assert_prediction_quality(predictions, matrix)
    [(shallow_accuracy, deep_accuracy, best_depth)] = set(
        zip(
            predictions["cv_accuracy_depth_2"],
            predictions["cv_accuracy_depth_3"],
            predictions["best_depth"],
        )
    )
    assert best_depth == (2 if shallow_accuracy >= deep_accuracy else 3)
    search_results = read_published(spark, f"{tmp_path}/boosting/search")
    assert sorted(row.cv_accuracy for row in search_results.collect()) == sorted(
        [shallow_accuracy, deep_accuracy]
    )


def test_grid_search_selects_first_config_on_tie(spark, tmp_path):
    identical_configs = [QUICK_FOREST, replace(QUICK_FOREST)]
    first, second = training.forest_grid_search(
        spark, data_dir("sf0.001"), str(tmp_path), identical_configs
    ).collect()
    assert (
        first.cv_accuracy == second.cv_accuracy and first.is_best and not second.is_best
    )


def test_holdout_trips_do_not_leak_into_training(
    spark, rough_data, inputs, saved_forest
):
    is_holdout = expr("estimated_arrival > TIMESTAMP_NTZ '2019-01-30'")
    changes = {
        "delay": 1 - col("delay"),
        "distance": col("distance") * 9,
        "gender": lit("unrecorded"),
    }
    trips = scan_table(spark, rough_data, "training_trips").repartition(5)
    perturbed_inputs = ModelInputs.of(
        trips.withColumns(
            {c: when(is_holdout, v).otherwise(col(c)) for c, v in changes.items()}
        )
    )
    refitted = perturbed_inputs.with_encoder(
        QUICK_FOREST.fit(perturbed_inputs.train.laid_out())
    )
    original_scores, refitted_scores = (
        to_pandas_by_trip_id(score(model, inputs.trips))["probability"]
        for model in (saved_forest[0], refitted)
    )
    assert original_scores.equals(refitted_scores)


def test_cv_resampling_excludes_held_out_rows(inputs):
    resampled_ids = []

    def record_ids(train):
        resampled_ids.append(
            {trip_id for (trip_id,) in train.rows.select("id").collect()}
        )
        assert dict(train.rows.groupBy("label").count().collect()) == train.class_sizes
        return train

    cv = CrossValidation(inputs.train, 3, record_ids)
    cv.search([RandomForestConfig(trees=1, depth=1)])
    all_ids = max(resampled_ids, key=len)
    held_out_ids = [
        {trip_id for (trip_id,) in fold.held_out.select("id").collect()}
        for fold in cv.folds
    ]
    assert len(all_ids) == len(inputs.train) == sum(map(len, held_out_ids))
    assert sorted(map(sorted, resampled_ids)) == sorted(
        sorted(all_ids - excluded_ids) for excluded_ids in [set(), *held_out_ids]
    )


def test_saved_model_matches_original_on_complete_trips(
    spark, rough_data, matrix, saved_forest, tmp_path
):
    model, model_dir = saved_forest
    predictions_df = training.batch_score(spark, rough_data, str(tmp_path), model_dir)
    unlabelled = scan_table(spark, rough_data, "training_trips").drop(
        "delay", "estimated_arrival"
    )
    assert rows(predictions_df) == rows(
        score(model, unlabelled).select(*predictions_df.columns)
    )
    assert rows(read_published(spark, f"{tmp_path}/predictions")) == rows(
        predictions_df
    )
    predictions = to_pandas_by_trip_id(predictions_df)
    assert list(predictions.query("scored").index) == list(matrix.trips.index)
    assert (
        predictions.query("not scored")[["probability", "prediction"]]
        .isna()
        .all(axis=None)
    )
    with pytest.raises(ValueError, match="absent columns: distance"):
        training.score_table(
            unlabelled.drop("distance"), model_dir, f"{tmp_path}/refused"
        )


def test_streaming_scores_match_reference(spark, rough_data, matrix):
    predictions = to_pandas_by_trip_id(training.stream_score_trips(spark, rough_data))
    assert len(predictions) == len(
        pd.read_parquet(f"{rough_data}/training_trips.parquet")
    )
    expected = brute_force.probability(
        matrix.features, brute_force.fit_logistic(*matrix.part("train"), 0.1)
    )
    assert np.allclose(
        predictions["probability"],
        expected.reindex(predictions.index),
        rtol=0.002,
        equal_nan=True,
    )


def test_scoring_stream_resumes_from_checkpoint(spark, saved_forest, tmp_path):
    model, model_dir = saved_forest
    trips = scan_table(spark, data_dir("sf0.001"), "training_trips")
    for batch_name, predicate in {
        "first": "unique_id < 100",
        "second": "unique_id >= 100",
        "third": "false",
    }.items():
        trips.where(predicate).write.parquet(f"{tmp_path}/landing/{batch_name}")
        score_trips(
            spark, f"{tmp_path}/landing", model_dir, f"{tmp_path}/output"
        ).awaitTermination()
    predictions_df = read_predictions(spark, f"{tmp_path}/output")
    assert rows(predictions_df) == rows(
        score(model, trips).select(*predictions_df.columns)
    )


def test_every_trip_with_features_gets_a_forecast(spark):
    forecast = to_pandas_by_trip_id(
        training.forecast_schedule(spark, data_dir("sf0.01"))
    )
    assert list(forecast.index) == list(range(len(forecast))) and len(forecast) > 1000
    assert forecast["probability"].between(0, 1).all()
    assert brute_force.roc_auc(forecast["delay"], forecast["probability"]) > 0.6


def test_model_trained_from_raw_tables_beats_chance_on_holdout(spark, tmp_path):
    holdout = to_pandas_by_trip_id(
        training.train_on_schedule(spark, data_dir("sf0.01"), str(tmp_path))
    ).query("split != 'train'")
    assert set(holdout["model_name"]) == set(training.CANDIDATE_GRIDS)
    holdout = holdout[holdout["selected"]]
    assert brute_force.roc_auc(holdout["delay"], holdout["probability"]) > 0.6
    other_fleet_predictions = training.batch_score(
        spark, data_dir("sf0.001"), model_dir=f"{tmp_path}/selected_model"
    )
    assert to_pandas_by_trip_id(other_fleet_predictions)["scored"].mean() > 0.9


@pytest.mark.parametrize(
    "setting",
    [LogisticConfig(), LogisticConfig(penalty="l1"), QUICK_FOREST, QUICK_BOOSTING],
)
def test_model_trained_without_delayed_trips_predicts_no_delays(spark, setting):
    inputs = ModelInputs.of(
        scan_table(spark, data_dir("sf0.001"), "training_trips").where("delay = 0")
    )
    predictions = score(
        inputs.with_encoder(setting.fit(inputs.train.laid_out())), inputs.trips
    )
    assert rows(predictions.select("prediction").distinct()) == [(0,)]


def test_cv_handles_fold_without_delayed_trips(spark):
    trips = (
        scan_table(spark, data_dir("sf0.001"), "training_trips")
        .dropna()
        .where("estimated_arrival < '2019-01-20'")
    )
    delayed_trip_id = trips.agg(F.min("unique_id")).first()[0]
    inputs = ModelInputs.of(
        trips.withColumn("delay", expr(f"int(unique_id = {delayed_trip_id})"))
    )
    [accuracy] = (
        CrossValidation(inputs.train, 3).search([LogisticConfig(c=0.1)]).accuracies
    )
    assert accuracy == pytest.approx(1 - 1 / len(inputs.train), abs=0.001)


def test_rejects_unsupported_hyperparameters():
    assert (
        len(
            GradientBoostingConfig().grid(
                trees=(1, 2),
                depth=(3,),
                rate=(0.1, 1),
                row_share=(0.8,),
                feature_share=(0.8, 1),
            )
        )
        == 8
    )
    with pytest.raises(ValueError, match="does not support leaf_penalty"):
        GradientBoostingConfig().grid(leaf_penalty=(1,))
    with pytest.raises(ValueError, match="depth"):
        GradientBoostingConfig().grid(depth=(100,))
    with pytest.raises(ValueError, match="penalty"):
        LogisticConfig(penalty="elastic")


def test_random_forest_applies_row_and_feature_subsampling(inputs):
    default_config = RandomForestConfig(trees=2, depth=1)
    subsampled_config = RandomForestConfig(
        trees=2, depth=1, row_share=0.5, feature_share=0.25
    )
    models = [
        config.fit(inputs.train) for config in (default_config, subsampled_config)
    ]
    assert [(m.getSubsamplingRate(), m.getFeatureSubsetStrategy()) for m in models] == [
        (1, "sqrt"),
        (0.5, "0.25"),
    ]


def test_multi_file_table_is_streamed_exactly_once(spark, saved_forest, tmp_path):
    trips = scan_table(spark, data_dir("sf0.001"), "training_trips")
    trips.repartition(3).write.parquet(f"{tmp_path}/tables/training_trips.parquet")
    for _ in range(2):
        predictions_df = training.stream_score_trips(
            spark, f"{tmp_path}/tables", f"{tmp_path}/output", saved_forest[1]
        )
        assert rows(predictions_df.select("unique_id")) == rows(
            trips.select("unique_id")
        )


def test_restarted_stream_reuses_fitted_model(spark, tmp_path):
    trips = scan_table(spark, data_dir("sf0.001"), "training_trips")
    table_dir = f"{tmp_path}/tables/training_trips.parquet"
    trips.write.parquet(table_dir)
    before_restart = to_pandas_by_trip_id(
        training.stream_score_trips(spark, f"{tmp_path}/tables", f"{tmp_path}/output")
    )
    label_flipped_trips = trips.withColumns(
        {"unique_id": -1 - col("unique_id"), "delay": 1 - col("delay")}
    )
    label_flipped_trips.write.mode("append").parquet(table_dir)
    after_restart = to_pandas_by_trip_id(
        training.stream_score_trips(spark, f"{tmp_path}/tables", f"{tmp_path}/output")
    )
    assert np.array_equal(
        after_restart.loc[-1 - before_restart.index, "probability"],
        before_restart["probability"],
        equal_nan=True,
    )


def test_training_partition_count_is_independent_of_default_parallelism(
    spark, inputs, monkeypatch
):
    def count_partitions(parallelism: int) -> int:
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        return (
            replace(inputs.train, class_sizes={0: 30_000})
            .laid_out()
            .rows.rdd.getNumPartitions()
        )

    assert count_partitions(2) == count_partitions(500) > 1


def test_logistic_regression_supports_over_ten_thousand_categories(spark):
    trips = spark.range(24_000).selectExpr(
        "id", "int(id % 2) AS label", "string(id % 12000) AS word"
    )
    encoder = FeatureEncoder(text=["word"]).fit(trips)
    train = TrainingSet(encoder.transform(trips), {0: 12_000, 1: 12_000}).laid_out()
    weights = np.abs(LogisticConfig().fit(train).coefficients.toArray())
    # Each category occurs in two rows with the same label, so its weight w solves w = 2 / (1 + exp(w)).
    assert len(weights) == 12_000 and np.allclose(
        weights, 2 / (1 + np.exp(weights)), rtol=1e-3
    )


def test_logistic_regression_warns_when_not_converged(inputs):
    with pytest.warns(UserWarning, match="not converged"):
        LogisticConfig(max_iterations=2).fit(inputs.train)


@pytest.mark.parametrize(
    "setting", [LogisticConfig(c=0.01), RandomForestConfig(trees=2, depth=1)]
)
def test_scoring_succeeds_in_session_with_observed_metrics(spark, inputs, setting):
    assert CountObserver(spark.range(3)).watched.count() == 3
    train = inputs.train.laid_out()
    assert len(
        setting.fit(train).transform(train.rows).select("prediction").collect()
    ) == len(train)


def test_large_training_sets_use_few_partitions_of_bounded_size(inputs):
    def count_partitions(num_rows: int) -> int:
        return (
            replace(inputs.train, class_sizes={0: num_rows})
            .laid_out()
            .rows.rdd.getNumPartitions()
        )

    assert (count_partitions(2_000_000), count_partitions(5_000_000)) == (12, 20)
