"""Jobs that train, tune, compare and apply the delay models.

Every search checkpoints its completed fits in ``ledger`` under the output directory. A rerun with the same directory
trains only the missing fits, whether the search was interrupted or its grid was extended. The three single-model grid
searches do not save a model, so they refit the best config on every run.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from haulcast.ml import evaluation
from haulcast.ml.classifiers import (
    GradientBoostingConfig,
    RandomForestConfig,
    LogisticConfig,
    ModelConfig,
)
from haulcast.ml.scoring import has_model, load_model, save_model, score
from haulcast.ml.splits import SPLIT_COL, SPLITS, VALIDATION
from haulcast.ml.tracking import Run, RunLog, now_millis
from haulcast.ml.tuning import CrossValidation, SearchResult
from haulcast.plans.model_inputs import (
    ModelInputs,
    get_labelled_trips,
    prepare_model_inputs,
)
from haulcast.plans.trip_features import single_trip_features
from haulcast.runtime import (
    map_concurrently,
    materialize,
    resolve_output_dir,
    small_table,
    run_concurrently,
    union_all,
    ensure_parallelism,
)
from haulcast.schemas import LABEL, TRIP_ID, to_ddl
from haulcast.sources.tables import scan_table, table_path
from haulcast.sources.versions import VersionedFolder, publish_table
from haulcast.streaming.scoring import score_trips, read_predictions

# Predicted probabilities for trips with rare categorical values converge more slowly than the loss.
STRICT_TOLERANCE = 1e-8
BALANCED_LOGISTIC = LogisticConfig(
    c=1.0, class_weight="balanced", tolerance=STRICT_TOLERANCE
)
SPARSE_LOGISTIC = LogisticConfig(c=0.1, penalty="l1")
STREAMING_LOGISTIC = LogisticConfig(c=0.1, tolerance=STRICT_TOLERANCE)
SMALL_FOREST = RandomForestConfig(trees=50, depth=10, class_weight="balanced")
SCORING_FOREST = RandomForestConfig(trees=100, depth=15, class_weight="balanced")
BOOSTING = GradientBoostingConfig(
    trees=100, depth=3, rate=0.1, row_share=0.8, feature_share=0.8
)

LOGISTIC_GRID = LogisticConfig().grid(
    c=(0.01, 0.1, 1.0, 10.0, 100.0), penalty=("l1", "l2")
)
FOREST_GRID = SMALL_FOREST.grid(min_leaf_rows=(1, 2))
BOOSTING_GRID = GradientBoostingConfig(trees=100, rate=0.1).grid(depth=(3, 5))
CANDIDATE_GRIDS = {
    "forest": RandomForestConfig(trees=50).grid(depth=(10, 15)),
    "logistic": LogisticConfig().grid(c=(0.1, 1.0)),
    "boosting": GradientBoostingConfig(trees=50, row_share=0.8, feature_share=0.8).grid(
        rate=(0.05, 0.1)
    ),
}
FOREST_SIZE_GRID = RandomForestConfig().grid(depth=(10, 15), trees=(50, 100, 200))
BOOSTING_SIZE_GRID = GradientBoostingConfig(rate=0.1).grid(
    depth=(3, 5, 7), trees=(100, 200)
)


def logistic_regression(
    spark: SparkSession, data_dir: str, config: LogisticConfig = BALANCED_LOGISTIC
) -> DataFrame:
    """Fit a class-balanced logistic regression on the train split and predict each trip's delay probability."""
    return _fit_and_predict(prepare_model_inputs(spark, data_dir), config)


def random_forest(
    spark: SparkSession, data_dir: str, config: RandomForestConfig = SMALL_FOREST
) -> DataFrame:
    """Fit a class-balanced random forest on the train split and predict each trip's delay probability."""
    return _fit_and_predict(prepare_model_inputs(spark, data_dir), config)


def boosted_trees(
    spark: SparkSession, data_dir: str, config: GradientBoostingConfig = BOOSTING
) -> DataFrame:
    """Fit gradient-boosted trees on the train split and predict each trip's delay probability."""
    return _fit_and_predict(prepare_model_inputs(spark, data_dir), config)


def logistic_l1_coefficients(
    spark: SparkSession, data_dir: str, config: LogisticConfig = SPARSE_LOGISTIC
) -> DataFrame:
    """Return the coefficients of an L1-regularised logistic regression. Eliminated features have coefficient 0."""
    inputs = prepare_model_inputs(spark, data_dir)
    model = config.fit(inputs.train.laid_out())
    rows = [
        *zip(inputs.encoder.feature_names, model.coefficients.toArray()),
        ("intercept", model.intercept),
    ]
    return small_table(spark, rows, "feature string, coefficient double")


def classification_report(
    spark: SparkSession, data_dir: str, long_route_hours: float = 24
) -> DataFrame:
    """Return per-split metrics for a baseline that predicts a delay on long routes. Any model should beat it."""
    trips = get_labelled_trips(scan_table(spark, data_dir, "training_trips"))
    predictions = trips.withColumn(
        "prediction", (col("average_hours") > long_route_hours).cast("int")
    )
    return evaluation.classification_report(
        predictions, LABEL, "prediction", by=[SPLIT_COL]
    )


def logistic_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[LogisticConfig] = LOGISTIC_GRID,
) -> DataFrame:
    """Return each logistic config's 5-fold CV accuracy, plus per-split accuracy for the refitted best config."""
    configs = sorted(grid, key=lambda config: (config.c, config.penalty))
    base_dir = f"{resolve_output_dir(spark, output_dir)}/logistic"
    return _build_leaderboard(
        prepare_model_inputs(spark, data_dir),
        configs,
        5,
        base_dir,
        {"c": "double", "penalty": "string"},
    )


def forest_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[RandomForestConfig] = FOREST_GRID,
) -> DataFrame:
    """Return each forest config's 3-fold CV accuracy, plus per-split accuracy for the refitted best config."""
    param_types = dict.fromkeys(("trees", "depth", "min_leaf_rows"), "int")
    return _build_leaderboard(
        prepare_model_inputs(spark, data_dir),
        grid,
        3,
        f"{resolve_output_dir(spark, output_dir)}/forest",
        param_types,
    )


def boosted_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grid: Sequence[GradientBoostingConfig] = BOOSTING_GRID,
) -> DataFrame:
    """Score every trip with the best boosting config from 5-fold CV, breaking ties in favour of shallower trees.

    Each row also includes the best depth and the highest CV accuracy for each depth in the grid.
    """
    configs = sorted(grid, key=lambda config: config.depth)
    base_dir = f"{resolve_output_dir(spark, output_dir)}/boosting"
    search, predictions, _ = _run_search_and_refit(
        prepare_model_inputs(spark, data_dir), configs, 5, base_dir
    )
    best_by_depth: dict[int, float] = {}
    for config, accuracy in zip(search.settings, search.accuracies):
        best_by_depth[config.depth] = max(
            accuracy, best_by_depth.get(config.depth, 0.0)
        )
    accuracy_cols = {
        f"cv_accuracy_depth_{depth}": lit(accuracy)
        for depth, accuracy in best_by_depth.items()
    }
    return predictions.withColumns(
        {**accuracy_cols, "best_depth": lit(search.best.depth)}
    )


def tree_count_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest_grid: Sequence[RandomForestConfig] = FOREST_SIZE_GRID,
    boosting_grid: Sequence[GradientBoostingConfig] = BOOSTING_SIZE_GRID,
    seed: int = 0,
) -> DataFrame:
    """Tune the tree count and maximum depth of the random forest and gradient boosting models.

    Forests use 3-fold CV with oversampling, and boosted models use 5-fold CV without it. The result holds the
    out-of-fold prediction for each config and training trip. Accuracy ties are broken by lower depth, then by
    fewer trees. The best config of each model family is refitted on the full train split, and its ``model``,
    ``search``, ``predictions`` and ``report`` are written to the output directory.
    """
    inputs = prepare_model_inputs(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)

    def tune(
        name: str,
        grid: Sequence[RandomForestConfig | GradientBoostingConfig],
        num_folds: int,
        oversampling_seed: int | None,
    ) -> DataFrame:
        cv = inputs.cross_validation(
            num_folds, f"{base_dir}/ledger", oversampling_seed, keep_predictions=True
        )
        configs = sorted(grid, key=lambda config: (config.depth, config.trees))
        search = cv.search([replace(config, seed=seed) for config in configs])
        _refit_and_save(inputs, cv, search, f"{base_dir}/{name}")
        return union_all(
            cv.held_out_predictions(config).selectExpr(
                f"'{name}' AS model_name",
                f"{config.trees} AS n_trees",
                f"{config.depth} AS max_depth",
                f"id AS {TRIP_ID}",
                "fold",
                f"label AS {LABEL}",
                "probability",
                "prediction",
                f"{accuracy!r}D AS cv_accuracy",
                f"{config is search.best} AS is_best",
            )
            for config, accuracy in zip(search.settings, search.accuracies)
        )

    families = ("forest", forest_grid, 3, seed), ("boosting", boosting_grid, 5, None)
    return union_all(
        map_concurrently(
            spark,
            lambda family: tune(*family),
            [family for family in families if family[1]],
        )
    )


def select_model(
    inputs: ModelInputs,
    grids: Mapping[str, Sequence[ModelConfig]],
    base_dir: str,
    seed: int = 0,
) -> DataFrame:
    """Tune each named model using 3-fold CV with oversampling, and return the predictions of all models.

    Each model's ``model``, ``search``, ``predictions`` and ``report`` are written under ``base_dir``, and its run is
    logged to ``run_log``. The model with the highest validation accuracy is flagged as ``selected`` and also saved
    as ``selected_model``. Ties go to the first model in ``grids``, and a model with accuracy 0 is never selected.
    """
    spark = inputs.trips.sparkSession
    session_id = now_millis()
    cv = inputs.cross_validation(3, f"{base_dir}/ledger", oversampling_seed=seed)

    def tune(name: str) -> tuple[Run, PipelineModel, DataFrame]:
        start_ms = now_millis()
        search = cv.search([replace(config, seed=seed) for config in grids[name]])
        model, predictions, report = _refit_and_save(
            inputs, cv, search, f"{base_dir}/{name}"
        )
        return (
            Run(session_id, name, asdict(search.best), report.collect(), start_ms),
            model,
            predictions,
        )

    runs, models, predictions = zip(*map_concurrently(spark, tune, grids))
    RunLog(spark, f"{base_dir}/run_log").log(runs)
    accuracies = [run.accuracy(VALIDATION) for run in runs]
    best_index = accuracies.index(max(accuracies)) if max(accuracies) > 0 else None
    if best_index is not None:
        save_model(spark, models[best_index], f"{base_dir}/selected_model")
    return union_all(
        df.select(
            lit(name).alias("model_name"),
            "*",
            lit(index == best_index).alias("selected"),
        )
        for index, (name, df) in enumerate(zip(grids, predictions))
    )


def train_and_select(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    grids: Mapping[str, Sequence[ModelConfig]] = CANDIDATE_GRIDS,
    seed: int = 0,
) -> DataFrame:
    """Tune random forest, logistic regression and boosting models on the training table, and select the best."""
    return select_model(
        prepare_model_inputs(spark, data_dir),
        grids,
        resolve_output_dir(spark, output_dir),
        seed,
    )


def train_on_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    families: Sequence[str] = tuple(CANDIDATE_GRIDS),
    seed: int = 0,
) -> DataFrame:
    """Train end to end from the raw tables: clean, build per-trip features, tune, and save the best model."""
    inputs = ModelInputs.of(materialize(single_trip_features(spark, data_dir)))
    grids = {family: CANDIDATE_GRIDS[family] for family in families}
    return select_model(inputs, grids, resolve_output_dir(spark, output_dir), seed)


def score_table(trips: DataFrame, model_dir: str, predictions_dir: str) -> DataFrame:
    """Score trips with a saved model, without refitting, and write the predictions."""
    scored = score(
        load_model(trips.sparkSession, model_dir), ensure_parallelism(trips, TRIP_ID)
    )
    return publish_table(
        scored.select(TRIP_ID, "scored", "probability", "prediction"), predictions_dir
    )


def batch_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all trips with the model in ``model_dir``. If it is omitted, train and save a random forest first."""
    base_dir = resolve_output_dir(spark, output_dir)
    model_dir = model_dir or _fit_and_save(
        prepare_model_inputs(spark, data_dir),
        SCORING_FOREST,
        f"{base_dir}/scoring_model",
    )
    # Use the Parquet files' own schema so that a missing feature column is rejected instead of being read as null.
    return score_table(
        spark.read.parquet(table_path(data_dir, "training_trips")),
        model_dir,
        f"{base_dir}/predictions",
    )


def stream_score_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Incrementally score new trip files into ``output_dir``, and return all predictions stored there.

    Uses the model saved in ``model_dir``. If it is omitted, the first run trains and saves a logistic
    regression model, which later runs reuse.
    """
    base_dir = f"{resolve_output_dir(spark, output_dir)}/stream_scoring"
    if model_dir is None and not has_model(spark, model_dir := f"{base_dir}/model"):
        _fit_and_save(
            prepare_model_inputs(spark, data_dir), STREAMING_LOGISTIC, model_dir
        )
    # A streaming file source needs a directory or a glob. The braces form a glob that also matches a single file.
    score_trips(
        spark, table_path(data_dir, "{training_trips}"), model_dir, base_dir
    ).awaitTermination()
    return read_predictions(spark, base_dir)


def forecast_schedule(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ModelConfig = BALANCED_LOGISTIC,
) -> DataFrame:
    """Predict delays for the carrier's schedule with a model fitted on the training table.

    The model is saved, reloaded and applied to features built from the raw tables. The output includes
    each trip's actual ``delay`` alongside the prediction.
    """
    save_dir = f"{resolve_output_dir(spark, output_dir)}/forecast_model"
    model_dir, trips = run_concurrently(
        spark,
        lambda: _fit_and_save(prepare_model_inputs(spark, data_dir), config, save_dir),
        lambda: single_trip_features(spark, data_dir),
    )
    output_cols = (
        TRIP_ID,
        "truck_id",
        "route_id",
        "driver_id",
        "departure_date",
        LABEL,
        "probability",
        "prediction",
    )
    return score(load_model(spark, model_dir), trips).select(*output_cols)


def _predict(inputs: ModelInputs, model: PipelineModel) -> DataFrame:
    return score(model, ensure_parallelism(inputs.trips, TRIP_ID)).select(
        TRIP_ID, SPLIT_COL, LABEL, "probability", "prediction"
    )


def _fit(inputs: ModelInputs, config: ModelConfig) -> PipelineModel:
    return inputs.with_encoder(config.fit(inputs.train.laid_out()))


def _fit_and_predict(inputs: ModelInputs, config: ModelConfig) -> DataFrame:
    return _predict(inputs, _fit(inputs, config))


def _fit_and_save(inputs: ModelInputs, config: ModelConfig, model_dir: str) -> str:
    save_model(inputs.trips.sparkSession, _fit(inputs, config), model_dir)
    return model_dir


def _run_search_and_refit(
    inputs: ModelInputs, configs: Sequence[ModelConfig], num_folds: int, base_dir: str
) -> tuple[SearchResult, DataFrame, DataFrame]:
    """Run a grid search without oversampling. Return its result and the best refit's saved predictions and report."""
    cv = inputs.cross_validation(num_folds, f"{base_dir}/ledger")
    search = cv.search(configs)
    return search, *_save_search_results(
        inputs, search, inputs.with_encoder(search.best.fit(cv.train)), base_dir
    )


def _refit_and_save(
    inputs: ModelInputs, cv: CrossValidation, search: SearchResult, base_dir: str
) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Refit the best config on the full train split and save it as the latest ``model``, with predictions and report.

    The saved model's path is checkpointed in the ledger, so a resumed search loads it instead of refitting.
    """
    spark = cv.spark
    model_store = VersionedFolder(cv.spark, f"{base_dir}/model")
    entry = cv.ledger.find(search.best, None)
    version_paths = list(model_store.versions().values())
    saved_path = entry and entry.figures["model"]
    model = (
        PipelineModel.load(saved_path)
        if saved_path in version_paths
        else inputs.with_encoder(search.best.fit(cv.train))
    )

    def save_if_not_latest() -> None:
        if [saved_path] != version_paths[-1:]:
            save_model(spark, model, model_store.root)
            with cv.ledger.record(search.best, None) as record:
                record.figures["model"] = model_store.latest()

    results, _ = run_concurrently(
        spark,
        lambda: _save_search_results(inputs, search, model, base_dir),
        save_if_not_latest,
    )
    return model, *results


def _save_search_results(
    inputs: ModelInputs, search: SearchResult, best_model: PipelineModel, base_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write each config's CV accuracy, then write and return the best model's predictions and report."""
    scores = [
        (json.dumps(asdict(config)), accuracy)
        for config, accuracy in zip(search.settings, search.accuracies)
    ]
    cv_results = small_table(
        inputs.trips.sparkSession, scores, "setting string, cv_accuracy double"
    )
    publish_table(cv_results.coalesce(1), f"{base_dir}/search")
    predictions = publish_table(_predict(inputs, best_model), f"{base_dir}/predictions")
    report = evaluation.classification_report(
        predictions, LABEL, "prediction", by=[SPLIT_COL]
    )
    return predictions, publish_table(report, f"{base_dir}/report")


def _build_leaderboard(
    inputs: ModelInputs,
    configs: Sequence[ModelConfig],
    num_folds: int,
    base_dir: str,
    param_types: Mapping[str, str],
) -> DataFrame:
    """Run a grid search and return one row per config, with a column for each hyperparameter in ``param_types``."""
    search, _, report = _run_search_and_refit(inputs, configs, num_folds, base_dir)
    accuracy_by_split = dict(report.select(SPLIT_COL, "accuracy").collect())
    rows = []
    for config, accuracy in zip(search.settings, search.accuracies):
        is_best = config is search.best
        split_accuracies = (
            accuracy_by_split.get(split) if is_best else None for split in SPLITS
        )
        rows.append(
            (
                *(getattr(config, name) for name in param_types),
                accuracy,
                is_best,
                *split_accuracies,
            )
        )
    column_types = {
        **param_types,
        "cv_accuracy": "double",
        "is_best": "boolean",
        **{f"{s}_accuracy": "double" for s in SPLITS},
    }
    return small_table(inputs.trips.sparkSession, rows, to_ddl(column_types))
