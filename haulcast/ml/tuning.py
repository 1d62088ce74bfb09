"""Resumable grid search with stratified k-fold cross-validation.

Spark's ``CrossValidator`` processes folds sequentially, uses the same parameters for every fold, and keeps its
metrics in memory. Here, the logistic regression penalty depends on fold size, each oversampled fold is built once
for all configs and model families, and all fits can run concurrently. Configs that differ only in tree count share
one fit, others may share data passes over a large fold, and each result is persisted as soon as its fit completes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from statistics import mean
from threading import Lock, Semaphore

from pyspark.ml import Model
from pyspark.sql import DataFrame

from haulcast.ml.classifiers import ModelConfig, TrainingSet
from haulcast.ml.ledger import FitCacheEntry, FitCache
from haulcast.ml.scoring import DECISION_THRESHOLD, positive_class_probability
from haulcast.ml.splits import rank_in_class, stratified_fold
from haulcast.runtime import (
    map_concurrently,
    memoize,
    resolve_output_dir,
    run_concurrently,
)
from haulcast.sources.versions import read_parts

# Folds are fitted concurrently, so each fit can use fewer, larger partitions than a standalone fit.
_FOLD_ROWS_PER_TASK = 100_000
_PREDICTIONS_SCHEMA = (
    "id bigint, fold int, label int, probability double, prediction int"
)


@dataclass(frozen=True)
class Fold:
    """A cross-validation fold: its held-out rows and a ``prepare`` callable that builds its training set."""

    number: int
    prepare: Callable[[], TrainingSet]
    held_out: DataFrame

    @property
    def train(self) -> TrainingSet:
        """The training set for this fold."""
        return self.prepare()


@dataclass(frozen=True)
class SearchResult:
    """The evaluated configs, their mean held-out accuracies, and the best config."""

    settings: Sequence[ModelConfig]
    accuracies: Sequence[float]
    best: ModelConfig


class CrossValidation:
    """Stratified k-fold cross-validation without shuffling, reusable across grid searches.

    ``resample`` is applied to each fit's training rows separately, so synthetic samples are never derived
    from held-out rows and never scored. Without it, all folds read one materialised copy of the data.

    Fits already in ``fit_cache`` are skipped, so its context must identify both the training data and
    ``resample``. With ``keep_predictions``, the cache also stores each fit's out-of-fold predictions.
    Resampling is lazy, so a resumed search does not repeat it for completed folds.
    """

    def __init__(
        self,
        train: TrainingSet,
        folds: int,
        resample: Callable[[TrainingSet], TrainingSet] | None = None,
        fit_cache: FitCache | None = None,
        keep_predictions: bool = False,
    ):
        self.spark = train.rows.sparkSession
        self.keep_predictions = keep_predictions
        fit_cache = fit_cache or FitCache(self.spark, resolve_output_dir(self.spark))
        self.ledger = fit_cache.within(folds=folds, keep_predictions=keep_predictions)
        ranked_df = rank_in_class(train.rows, "label", "id")
        with_fold_df = ranked_df.select(
            "id", "label", "features", stratified_fold(folds).alias("fold")
        )
        partitioned_df = (
            TrainingSet(with_fold_df, train.class_sizes)
            .laid_out(_FOLD_ROWS_PER_TASK)
            .rows
        )
        counts = partitioned_df.groupBy("fold", "label").count().collect()
        non_empty_folds = sorted({fold for fold, _, _ in counts})
        if len(non_empty_folds) < 2:
            raise ValueError("there are too few rows to cross-validate")

        def build_training_set(held_out_fold: int | None) -> TrainingSet:
            if held_out_fold is None:
                full_train = TrainingSet(partitioned_df, train.class_sizes)
                return (resample(full_train) if resample else full_train).laid_out()
            class_counts = Counter(train.class_sizes) - Counter(
                {label: n for fold, label, n in counts if fold == held_out_fold}
            )
            fold_train = TrainingSet(
                partitioned_df.filter(f"fold != {held_out_fold}"), class_counts
            )
            return (
                resample(fold_train).laid_out(_FOLD_ROWS_PER_TASK)
                if resample
                else fold_train
            )

        self._whole, *builders = (
            memoize(partial(build_training_set, fold))
            for fold in [None, *non_empty_folds]
        )
        self.folds = [
            Fold(fold, builder, partitioned_df.filter(f"fold = {fold}"))
            for fold, builder in zip(non_empty_folds, builders)
        ]
        self._lock, self._room = Lock(), None

    @property
    def train(self) -> TrainingSet:
        """The full training set, prepared in the same way as the folds, for refitting the best config."""
        return self._whole()

    def search(self, configs: Sequence[ModelConfig]) -> SearchResult:
        """Evaluate each config by mean fold accuracy, running only uncached fits. Ties go to the earliest config."""
        if not configs:
            raise ValueError("the grid is empty")
        trials = [
            (fold, group)
            for fold in self.folds
            for group in _group_by_shared_fit(
                [
                    config
                    for config in configs
                    if not self.ledger.find(config, fold.number)
                ]
            )
        ]
        # Grids tend to list their slowest configs last. Start those first to avoid stragglers.
        trials.sort(key=lambda trial: -configs.index(trial[1][0]))
        if trials:
            # Prepare the full training set concurrently too, as the refit will need it.
            first_train, *_ = run_concurrently(
                self.spark,
                *dict.fromkeys(fold.prepare for fold, _ in trials),
                self._whole,
            )
            batches = _batch_by_shared_pass(trials)
            map_concurrently(
                self.spark,
                lambda batch: self._fit_and_record(*batch),
                batches,
                first_train.fits_at_once(),
            )
        # Use exact fractions so that equal accuracies tie regardless of summation order.
        means = [
            mean(
                Fraction(e.figures["right"], e.figures["rows"])
                for e in self._entries(config)
            )
            for config in configs
        ]
        return SearchResult(
            configs,
            [float(accuracy) for accuracy in means],
            configs[means.index(max(means))],
        )

    def held_out_predictions(self, config: ModelConfig) -> DataFrame:
        """Return out-of-fold predictions with columns ``id``, ``fold``, ``label``, ``probability`` and ``prediction``."""
        if not self.keep_predictions:
            raise ValueError("predictions are kept only with keep_predictions")
        return read_parts(
            self.spark,
            [entry.folder for entry in self._entries(config)],
            _PREDICTIONS_SCHEMA,
        )

    def _entries(self, config: ModelConfig) -> list[FitCacheEntry]:
        entries = [self.ledger.find(config, fold.number) for fold in self.folds]
        if None in entries:
            raise ValueError(f"{config} has not been searched")
        return entries

    def _fit_and_record(
        self, fold: Fold, groups: Sequence[Sequence[ModelConfig]]
    ) -> None:
        first_config, *other_configs = (group[0] for group in groups)
        with self._lock:
            # Each fit caches its own copy of the data, so concurrent searches share one concurrency limit.
            self._room = self._room or Semaphore(fold.train.fits_at_once())
        with self._room:
            models = first_config.fit_with(other_configs, fold.train)
        for group, model in zip(groups, models):
            self._record(fold, group, model)

    def _record(self, fold: Fold, configs: Sequence[ModelConfig], model: Model) -> None:
        for config in configs:
            with self.ledger.record(config, fold.number) as entry:
                predictions_df = _predict(config.cut_from(model), fold.held_out)
                if self.keep_predictions:
                    predictions_df.write.parquet(entry.folder)
                    predictions_df = read_parts(
                        self.spark, [entry.folder], _PREDICTIONS_SCHEMA
                    )
                counts_df = predictions_df.selectExpr(
                    "count_if(prediction = label) AS `right`", "count(*) AS rows"
                )
                entry.figures.update(counts_df.collect()[0].asDict())


def _group_by_shared_fit(configs: Sequence[ModelConfig]) -> list[list[ModelConfig]]:
    """Deduplicate and group configs so that every model in a group can be derived from the first config's fit."""
    groups: list[list[ModelConfig]] = []
    for config in sorted(
        configs, key=lambda candidate: -sum(map(candidate.contains, configs))
    ):
        group = next((group for group in groups if group[0].contains(config)), None)
        if group is None:
            groups.append([config])
        elif config not in group:
            group.append(config)
    return groups


def _batch_by_shared_pass(
    trials: Sequence[tuple[Fold, list[ModelConfig]]],
) -> list[tuple[Fold, list[list[ModelConfig]]]]:
    """Batch trials on the same fold whose first configs can be fitted in shared passes over the data."""
    batches: list[tuple[Fold, list[list[ModelConfig]]]] = []
    for fold, group in trials:
        fold_batches = (groups for batch_fold, groups in batches if batch_fold is fold)
        groups = next(
            (
                groups
                for groups in fold_batches
                if groups[0][0].shares_passes(group[0], fold.train)
            ),
            None,
        )
        if groups is None:
            batches.append((fold, [group]))
        else:
            groups.append(group)
    return batches


def _predict(model: Model, held_out_df: DataFrame) -> DataFrame:
    scored_df = model.transform(held_out_df).withColumn(
        "probability", positive_class_probability()
    )
    prediction_sql = f"int(probability > {DECISION_THRESHOLD}) AS prediction"
    return scored_df.selectExpr(
        "bigint(id) AS id", "fold", "int(label) AS label", "probability", prediction_sql
    )
