"""Configs for the three model families, trained with Spark ML or, on large datasets, with block-wise solvers."""

from __future__ import annotations

import gc
import itertools
import math
import warnings
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from functools import cached_property
from typing import Literal, Self

import numpy as np
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulcast.ml.assembly import (
    first_boosted_trees,
    forest_of,
    logistic_model,
    without_summary,
)
from haulcast.ml.bins import BINS, Bins
from haulcast.ml.block_boosting import DEEPEST, Booster
from haulcast.ml.block_forest import MOST_LEVEL_BINS, Grower
from haulcast.ml.newton import Descent, descend
from haulcast.ml.splits import balanced_class_weights, class_weight
from haulcast.ml.stored_forest import StoredBoosting, StoredForest
from haulcast.runtime import CONCURRENT_ACTIONS, checkpoint, map_concurrently, union_all

# Spark uses 32-bit integers for tree node ids.
MAX_DEPTH = 30
# A forest becomes a StoredForest when both its training row count and maximum node count reach these thresholds.
LARGE_FOREST_ROWS = 100_000
LARGE_FOREST_NODES = 500_000
# Block-wise training pays off from this row count. Each block is a dense matrix, which limits the feature count.
BLOCK_FIT_ROWS = 50_000
BLOCK_FIT_WIDTH = 512

_MOST_ROWS_PER_TASK = 250_000
# A fit runs hundreds of short jobs, so with many small tasks the scheduling overhead would exceed the actual work.
_TASKS_BEFORE_THEY_GROW = 12
# A linear model does so little work per row in each pass that smaller tasks cost more than they save.
_LINEAR_ROWS_PER_TASK = 100_000
# Every task gets a copy of the trees being extended. A smaller histogram memory budget means fewer trees per pass.
_LARGE_FOREST_PASS_MB = 32
_TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class TrainingSet:
    """Training rows (unique ``id``, 0/1 ``label``, ``features`` vector) and the row count of each class."""

    rows: DataFrame
    class_sizes: Mapping[int, int]

    def __len__(self) -> int:
        return sum(self.class_sizes.values())

    @cached_property
    def width(self) -> int:
        """The number of features."""
        return self.rows.select("features").first()[0].size

    def suits_blocks(self) -> bool:
        """Return whether there are enough rows and few enough features for block-wise training."""
        return len(self) >= BLOCK_FIT_ROWS and self.width <= BLOCK_FIT_WIDTH

    def laid_out(self, min_rows_per_task: int = 5000) -> TrainingSet:
        """Repartition, sort and checkpoint the rows, with a partition count that depends only on the row count.

        A fit makes hundreds of passes, and each would otherwise ship the full preprocessing lineage with its
        tasks. The deterministic layout makes seeded sampling reproducible across clusters and task retries.
        """
        target_tasks = min(
            _TASKS_BEFORE_THEY_GROW, math.ceil(len(self) / min_rows_per_task)
        )
        num_partitions = max(
            1, target_tasks, math.ceil(len(self) / _MOST_ROWS_PER_TASK)
        )
        sorted_df = self.rows.repartition(num_partitions, "id").sortWithinPartitions(
            "id"
        )
        return replace(self, rows=checkpoint(sorted_df))

    def fits_at_once(self) -> int:
        """Return just enough concurrent fits to keep the cores busy, since each caches its own copy of the rows."""
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        tasks_per_fit = self.rows.rdd.getNumPartitions()
        return min(CONCURRENT_ACTIONS, math.ceil(3 * cores / max(1, tasks_per_fit)))


@dataclass(frozen=True, kw_only=True)
class ModelConfig(ABC):
    """Base class for model hyperparameters. ``class_weight`` is None, "balanced" or a weight per label."""

    class_weight: Literal["balanced"] | Mapping[int, float] | None = None
    seed: int = 0

    def grid(self, **param_grid: Sequence) -> list[Self]:
        """Return a config per combination of values, the last parameter varying fastest. Unknown parameters raise."""
        known = [field.name for field in fields(self)]
        unknown = [name for name in param_grid if name not in known]
        if unknown:
            raise ValueError(
                f"{type(self).__name__} does not support {', '.join(unknown)}; it has {', '.join(known)}"
            )
        return [
            replace(self, **dict(zip(param_grid, values)))
            for values in itertools.product(*param_grid.values())
        ]

    def fit(self, train: TrainingSet) -> Model:
        """Fit a Spark ML classifier. For best results, prepare ``train`` with ``laid_out`` first."""
        if not len(train):
            raise ValueError("there are no rows to train on")
        rows = train.rows.select(
            "features",
            col("label").cast("double").alias("label", metadata=_TWO_CLASSES),
            class_weight("label", self._weights(train)).alias("weight"),
        )
        return self._fit(rows, train)

    def shares_passes(self, other: ModelConfig, train: TrainingSet) -> bool:
        """Return whether ``other`` and this config can be fitted in the same passes over ``train``."""
        return False

    def fit_with(self, others: Sequence[Self], train: TrainingSet) -> list[Model]:
        """Fit this config together with ``others``, which share its passes, and return the models in that order."""
        return [config.fit(train) for config in (self, *others)]

    def contains(self, other: ModelConfig) -> bool:
        """Return whether the model for ``other`` can be extracted from this config's model without refitting."""
        return other == self

    def cut_from(self, model: Model) -> Model:
        """Extract this config's model from the model of a config that ``contains`` it."""
        return model

    def _weights(self, train: TrainingSet) -> Mapping[int, float]:
        return (
            balanced_class_weights(train.class_sizes)
            if self.class_weight == "balanced"
            else self.class_weight or {}
        )

    def _weight_by_label(self, train: TrainingSet) -> np.ndarray:
        return np.array(
            [self._weights(train).get(label, 1.0) for label in (0, 1)], float
        )

    def _weight_of_classes(self, train: TrainingSet) -> np.ndarray:
        return self._weight_by_label(train) * [
            train.class_sizes.get(label, 0) for label in (0, 1)
        ]

    def _suits_blocks(self, train: TrainingSet) -> bool:
        return train.suits_blocks() and self._weight_of_classes(train).min() > 0

    @abstractmethod
    def _fit(self, rows: DataFrame, train: TrainingSet) -> Model:
        """Fit on the ``features``, ``label`` and ``weight`` columns of the training rows."""


@dataclass(frozen=True, kw_only=True)
class LogisticConfig(ModelConfig):
    """Minimises ``c`` times the summed log loss plus an L1 or L2 penalty. The intercept is not penalised.

    Warns if the fit has not converged after ``max_iterations``. In block-wise training, the iterations are
    Newton steps, and all configs with the same class weights share the same passes over the data.
    """

    c: float = 1.0
    penalty: Literal["l1", "l2"] = "l2"
    max_iterations: int = 2000
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        _require(self.c > 0, "c must be positive")
        _require(self.penalty in ("l1", "l2"), "penalty must be 'l1' or 'l2'")

    def shares_passes(self, other: ModelConfig, train: TrainingSet) -> bool:
        return (
            isinstance(other, LogisticConfig)
            and other.class_weight == self.class_weight
            and self._suits_blocks(train)
        )

    def fit_with(self, others: Sequence[Self], train: TrainingSet) -> list[Model]:
        if not self._suits_blocks(train):
            return super().fit_with(others, train)
        configs, models = (self, *others), []
        solvers = [config._descent(train.width) for config in configs]
        descend(train.rows, self._weight_by_label(train), solvers)
        for config, solver in zip(configs, solvers):
            if not solver.converged:
                warnings.warn(f"{config} has not converged", stacklevel=2)
            models.append(
                logistic_model(
                    solver.point[:-1], solver.point[-1], **config._parameters(train)
                )
            )
        return models

    def _descent(self, width: int) -> Descent:
        l1, l2 = (1 / self.c, 0) if self.penalty == "l1" else (0, 1 / self.c)
        return Descent(width, l1, l2, self.tolerance, self.max_iterations)

    def _parameters(self, train: TrainingSet) -> dict:
        # Spark averages the loss, so its regularisation strength is 1 / c divided by the total weight.
        return {
            "weightCol": "weight",
            "regParam": 1 / (self.c * float(self._weight_of_classes(train).sum())),
            "elasticNetParam": float(self.penalty == "l1"),
            "standardization": False,
            "maxIter": self.max_iterations,
            "tol": self.tolerance,
        }

    def _fit(self, rows: DataFrame, train: TrainingSet) -> Model:
        if self._suits_blocks(train):
            return self.fit_with([], train)[0]
        rows = rows.coalesce(math.ceil(len(train) / _LINEAR_ROWS_PER_TASK))
        estimator = LogisticRegression(**self._parameters(train))
        # Clear the two-class metadata, or Spark would treat a label that is always 0 as always 1.
        model = estimator.fit(rows.withMetadata("label", {}))
        if model.summary.totalIterations >= self.max_iterations:
            warnings.warn(f"{self} has not converged", stacklevel=3)
        return without_summary(model)


@dataclass(frozen=True, kw_only=True)
class _TreeEnsembleConfig(ModelConfig):
    """Base config for tree ensembles, which sample rows per tree and features per split.

    If ``feature_share`` is None, each split samples the square root of the feature count.
    """

    trees: int
    depth: int
    min_leaf_rows: int = 1
    row_share: float = 1.0
    feature_share: float | None = None

    def __post_init__(self) -> None:
        _require(self.trees > 0, "trees must be positive")
        _require(
            0 < self.depth <= MAX_DEPTH, f"depth must lie from 1 through {MAX_DEPTH}"
        )
        _require(self.min_leaf_rows > 0, "min_leaf_rows must be positive")
        _require(0 < self.row_share <= 1, "row_share must lie in (0, 1]")
        _require(
            self.feature_share is None or 0 < self.feature_share <= 1,
            "feature_share must lie in (0, 1]",
        )

    def _only_has_more_trees(self, other: ModelConfig) -> bool:
        return (
            isinstance(other, _TreeEnsembleConfig)
            and other.trees < self.trees
            and other == replace(self, trees=other.trees)
        )

    def _features_per_node(self, train: TrainingSet) -> int:
        return math.ceil(
            math.sqrt(train.width)
            if self.feature_share is None
            else self.feature_share * train.width
        )

    def _tree_parameters(self) -> dict:
        # Spark interprets "1" as a single feature, not as all features.
        subset_strategy = {None: "sqrt", 1: "all"}.get(
            self.feature_share, str(self.feature_share)
        )
        return {
            "weightCol": "weight",
            "maxDepth": self.depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "subsamplingRate": self.row_share,
            "featureSubsetStrategy": subset_strategy,
            "seed": self.seed,
        }


@dataclass(frozen=True, kw_only=True)
class RandomForestConfig(_TreeEnsembleConfig):
    """A random forest whose trees sample rows with replacement.

    Trees are trained in batches of ``grove_trees``, each with its own seed. A fit caches two numbers per row and tree,
    so batching bounds the cache regardless of forest size. Deep forests on large datasets become a ``StoredForest``,
    with only the current batch held in memory. Block-wise training always produces a ``StoredForest``, and fits configs
    that differ only in ``depth`` and ``min_leaf_rows`` in the same passes.
    """

    trees: int = 100
    depth: int = 15
    grove_trees: int = 50

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(self.grove_trees > 0, "grove_trees must be positive")

    def contains(self, other: ModelConfig) -> bool:
        """Allow truncation at batch boundaries, since a batch's sampling depends on its size but not on other batches."""
        return other == self or (
            self._only_has_more_trees(other) and other.trees % self.grove_trees == 0
        )

    def cut_from(self, model: Model) -> Model:
        truncate = (
            StoredForest.first_trees if isinstance(model, StoredForest) else forest_of
        )
        return truncate([model], self.trees)

    def shares_passes(self, other: ModelConfig, train: TrainingSet) -> bool:
        compatible = isinstance(other, RandomForestConfig) and self == replace(
            other, depth=self.depth, min_leaf_rows=self.min_leaf_rows
        )
        return compatible and self._suits_blocks(train) and other._suits_blocks(train)

    def fit_with(self, others: Sequence[Self], train: TrainingSet) -> list[Model]:
        if not self._suits_blocks(train):
            return super().fit_with(others, train)
        spark = train.rows.sparkSession
        configs = (self, *others)
        bins = Bins.of(train.rows, len(train), self.seed)
        leaf_sizes = sorted({config.min_leaf_rows for config in configs})
        weights = self._weight_by_label(train)
        features_per_node = self._features_per_node(train)
        trainer = Grower(
            bins, weights, features_per_node, leaf_sizes, self.row_share, self.seed
        )
        batches = []
        for tree_ids in itertools.batched(range(self.trees), self.grove_trees):
            trees = trainer.grow(
                train.rows, tree_ids, max(config.depth for config in configs)
            )
            batches.append(
                [
                    trainer.store(spark, trees, config.depth, config.min_leaf_rows)
                    for config in configs
                ]
            )
        forests = (StoredForest(union_all(tables)) for tables in zip(*batches))
        return [
            forest._set(numTrees=config.trees, maxDepth=config.depth)
            for forest, config in zip(forests, configs)
        ]

    def _suits_blocks(self, train: TrainingSet) -> bool:
        max_level_nodes = 2 ** (self.depth - 1)
        return (
            super()._suits_blocks(train)
            and max_level_nodes * self._features_per_node(train) * BINS
            <= MOST_LEVEL_BINS
        )

    def _fit(self, rows: DataFrame, train: TrainingSet) -> Model:
        if self._suits_blocks(train):
            return self.fit_with([], train)[0]

        def fit_batch(first_tree: int, **overrides: int) -> Model:
            batch_params = {
                "numTrees": min(self.grove_trees, self.trees - first_tree),
                "seed": self.seed ^ (first_tree << 32),
            }
            estimator = RandomForestClassifier(
                cacheNodeIds=True,
                **(self._tree_parameters() | batch_params | overrides),
            )
            return without_summary(estimator.fit(rows))

        def fit_and_store_batch(first_tree: int) -> StoredForest:
            stored = StoredForest.of(
                spark,
                fit_batch(first_tree, maxMemoryInMB=_LARGE_FOREST_PASS_MB),
                first_tree,
            )
            # The JVM retains the trees until Python garbage-collects its references to them.
            gc.collect()
            return stored

        spark = rows.sparkSession
        batch_starts = range(0, self.trees, self.grove_trees)
        if (
            len(train) >= LARGE_FOREST_ROWS
            and self.trees * 2 ** (self.depth + 1) >= LARGE_FOREST_NODES
        ):
            return StoredForest.first_trees(
                list(map(fit_and_store_batch, batch_starts)), self.trees
            )
        return forest_of(
            map_concurrently(spark, fit_batch, batch_starts, train.fits_at_once()),
            self.trees,
        )


@dataclass(frozen=True, kw_only=True)
class GradientBoostingConfig(_TreeEnsembleConfig):
    """Gradient-boosted trees with log loss.

    Shallow trees use block-wise training when the dataset qualifies, producing a ``StoredBoosting``. In that case,
    configs that differ only in ``rate`` are fitted in the same passes.
    """

    trees: int = 100
    depth: int = 3
    rate: float = 0.1
    feature_share: float | None = 1.0

    def __post_init__(self) -> None:
        super().__post_init__()
        _require(0 < self.rate <= 1, "rate must lie in (0, 1]")

    def contains(self, other: ModelConfig) -> bool:
        """Allow truncation after any tree, since a tree and its sampling depend only on the preceding trees."""
        return other == self or self._only_has_more_trees(other)

    def cut_from(self, model: Model) -> Model:
        if isinstance(model, StoredBoosting):
            return StoredBoosting.first_trees([model], self.trees)
        return first_boosted_trees(model, self.trees)

    def shares_passes(self, other: ModelConfig, train: TrainingSet) -> bool:
        return (
            isinstance(other, GradientBoostingConfig)
            and self == replace(other, rate=self.rate)
            and self._suits_blocks(train)
        )

    def fit_with(self, others: Sequence[Self], train: TrainingSet) -> list[Model]:
        if not self._suits_blocks(train):
            return super().fit_with(others, train)
        bins = Bins.of(train.rows, len(train), self.seed)
        learning_rates = [config.rate for config in (self, *others)]
        weights = self._weight_by_label(train)
        features_per_node = self._features_per_node(train)
        booster = Booster(
            bins,
            weights,
            features_per_node,
            self.min_leaf_rows,
            self.row_share,
            self.seed,
            learning_rates,
        )
        tables = booster.grow(train.rows, self.trees, self.depth)
        return [
            StoredBoosting(trees)._set(numTrees=self.trees, maxDepth=self.depth)
            for trees in tables
        ]

    def _suits_blocks(self, train: TrainingSet) -> bool:
        return self.depth <= DEEPEST and super()._suits_blocks(train)

    def _fit(self, rows: DataFrame, train: TrainingSet) -> Model:
        if self._suits_blocks(train):
            return self.fit_with([], train)[0]
        return GBTClassifier(
            maxIter=self.trees, stepSize=self.rate, **self._tree_parameters()
        ).fit(rows)


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)
