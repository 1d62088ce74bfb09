"""Jobs that prepare the training table for the delay models. Model preprocessing is fitted on the train split only."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, inline, size

from haulcast.ml import encoding, oversampling, signature, splits
from haulcast.ml.classifiers import TrainingSet
from haulcast.ml.features import FEATURES_COL, FeatureEncoder, FeatureEncoderModel
from haulcast.ml.ledger import FitCache, compute_fingerprint
from haulcast.ml.oversampling import (
    DEFAULT_NEIGHBOURS,
    oversample,
    generate_smote_samples,
)
from haulcast.ml.scaling import fit_scales, standardize
from haulcast.ml.scoring import get_encoder, load_model, save_model
from haulcast.ml.splits import SPLIT_COL, TRAIN
from haulcast.ml.tuning import CrossValidation
from haulcast.operators.columns import drop_incomplete
from haulcast.operators.numbering import add_row_number
from haulcast.plans.recipes import load_cleaned_tables
from haulcast.plans.trip_features import build_trip_features
from haulcast.runtime import resolve_output_dir, run_concurrently
from haulcast.schemas import (
    CONTINUOUS_FEATURES,
    FEATURE_TYPES,
    LABEL,
    PASSTHROUGH_FEATURES,
    CATEGORICAL_FEATURES,
    TRIP_ID,
)
from haulcast.sources.tables import scan_table, table_path
from haulcast.sources.versions import publish_table

# Inclusive upper bounds on arrival time for the train and validation splits.
SplitCutoffs = tuple[datetime, datetime]
SPLIT_CUTOFFS = (datetime(2019, 1, 30), datetime(2019, 2, 7))
DEFAULT_CLASS_WEIGHTS = {0: 1.0, 1: 2.0}
# Features that the strict encoder treats as categorical, in the order they appear in the one-hot vector.
CATEGORY_INPUTS = (
    "route_description",
    "origin_description",
    "dest_description",
    "accident",
    "fuel_type",
    "gender",
    "driving_style",
    "ratings",
    "is_midnight",
)


def get_labelled_trips(
    trips: DataFrame, cutoffs: SplitCutoffs = SPLIT_CUTOFFS
) -> DataFrame:
    """Return the trips with no missing values and a label of 0 or 1, adding a ``split`` column."""
    return splits.split_by_time(
        drop_incomplete(trips).filter(f"{LABEL} IN (0, 1)"),
        "estimated_arrival",
        *cutoffs,
    )


def get_train_split(trips: DataFrame) -> DataFrame:
    """Return the train split, which is used to fit models and encoders."""
    return trips.filter(f"{SPLIT_COL} = '{TRAIN}'")


def fit_encoder(train: DataFrame, exclude: Collection[str] = ()) -> FeatureEncoderModel:
    """Fit the scaling parameters and category vocabularies for the 36 features, omitting any in ``exclude``."""
    feature_groups = (CONTINUOUS_FEATURES, PASSTHROUGH_FEATURES, CATEGORICAL_FEATURES)
    return FeatureEncoder(
        *([name for name in group if name not in exclude] for group in feature_groups)
    ).fit(train)


@dataclass(frozen=True)
class ModelInputs:
    """Labelled trips from all splits, the encoder fitted on the train split, and the encoded training set."""

    trips: DataFrame
    encoder: FeatureEncoderModel
    train: TrainingSet

    @classmethod
    def of(
        cls,
        trips: DataFrame,
        cutoffs: SplitCutoffs = SPLIT_CUTOFFS,
        exclude: Collection[str] = (),
    ) -> ModelInputs:
        """Build model inputs from any table with a unique id, arrival time, label and all features not in ``exclude``."""
        feature_types = {
            name: data_type
            for name, data_type in FEATURE_TYPES.items()
            if name not in exclude
        }
        labelled = get_labelled_trips(
            signature.conform_to_signature(trips, feature_types), cutoffs
        )
        train = get_train_split(labelled)
        encoder, class_sizes = run_concurrently(
            trips.sparkSession,
            lambda: fit_encoder(train, exclude),
            lambda: splits.class_sizes(train, LABEL),
        )
        encoded = encoder.transform(train).selectExpr(
            f"{TRIP_ID} AS id", f"{LABEL} AS label", FEATURES_COL
        )
        return cls(labelled, encoder, TrainingSet(encoded, class_sizes))

    def cross_validation(
        self,
        num_folds: int,
        cache_dir: str,
        oversampling_seed: int | None = None,
        keep_predictions: bool = False,
    ) -> CrossValidation:
        """Set up cross-validation on the train split, oversampling if a seed is given and caching fits in ``cache_dir``."""
        # Fingerprint the raw features, since the low-order bits of scaled values depend on summation order.
        raw_train = get_train_split(self.trips).selectExpr(
            TRIP_ID, LABEL, *self.encoder.input_types
        )
        context = {
            "data": compute_fingerprint(raw_train),
            "oversampling_seed": oversampling_seed,
        }
        resample = (
            None
            if oversampling_seed is None
            else partial(oversample, seed=oversampling_seed)
        )
        fit_cache = FitCache(raw_train.sparkSession, cache_dir, context)
        return CrossValidation(
            self.train, num_folds, resample, fit_cache, keep_predictions
        )

    def with_encoder(self, classifier: Model) -> PipelineModel:
        """Chain the encoder and a classifier fitted on its output into a pipeline that scores raw trips."""
        return PipelineModel([self.encoder, classifier])


def prepare_model_inputs(spark: SparkSession, data_dir: str) -> ModelInputs:
    """Build model inputs from the stored training table."""
    return ModelInputs.of(_read_training_trips(spark, data_dir))


def time_split(
    spark: SparkSession, data_dir: str, cutoffs: SplitCutoffs = SPLIT_CUTOFFS
) -> DataFrame:
    """Split trips into train, validation and test by arrival time, and add a zero-based row index within each split."""
    trips = _read_training_trips(spark, data_dir).select(
        TRIP_ID, "estimated_arrival", LABEL
    )
    return add_row_number(
        splits.split_by_time(trips, "estimated_arrival", *cutoffs),
        [TRIP_ID],
        "split_index",
        [SPLIT_COL],
    )


def category_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each split and categorical feature, count the distinct values and those unseen in the train split."""
    trips = splits.split_by_time(
        _read_training_trips(spark, data_dir), "estimated_arrival", *SPLIT_CUTOFFS
    )
    return encoding.count_unseen_values(trips, CATEGORICAL_FEATURES, SPLIT_COL, TRAIN)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each categorical value with its index in the column's sorted distinct values."""
    trips = _read_training_trips(spark, data_dir).select(TRIP_ID, *CATEGORICAL_FEATURES)
    return (
        encoding.Vocabulary.fit(trips, CATEGORICAL_FEATURES)
        .label_encode(trips)
        .drop(*CATEGORICAL_FEATURES)
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active one-hot indicator per trip and categorical feature, or nulls for values unseen in training."""
    trips = get_labelled_trips(_read_training_trips(spark, data_dir))
    return encoding.Vocabulary.fit(
        get_train_split(trips), CATEGORICAL_FEATURES
    ).one_hot_rows(trips, [TRIP_ID, SPLIT_COL])


def text_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the six categorical features of labelled trips, with a 0/1 column per value in the train split."""
    trips = get_labelled_trips(_read_training_trips(spark, data_dir)).select(
        TRIP_ID, SPLIT_COL, *CATEGORICAL_FEATURES
    )
    return encoding.one_hot_columns(
        trips, encoding.fit_categories(get_train_split(trips), CATEGORICAL_FEATURES)
    )


def category_contrasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode every trip's six categorical features, rating and flags, dropping the first category of each.

    Dropping one category avoids collinearity with the intercept, as unregularised models require. This table
    is for analysis, so the categories are fitted on all trips. A missing value is encoded as all zeros.
    """
    categorical_cols = (*CATEGORICAL_FEATURES, *PASSTHROUGH_FEATURES)
    trips = _read_training_trips(spark, data_dir).select(TRIP_ID, *categorical_cols)
    return encoding.one_hot_columns(
        trips, encoding.fit_categories(trips, categorical_cols), drop_first=True
    )


def strict_encode_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Encode the nine categorical features with a saved drop-first encoder, quarantining trips with unseen values.

    The encoder is loaded from ``model_dir``. If that is not given, one is first fitted on the train split and saved.
    """
    trips = _read_training_trips(spark, data_dir)
    base_dir = resolve_output_dir(spark, output_dir)
    if model_dir is None:
        encoder = FeatureEncoder(text=CATEGORY_INPUTS, drop_first=True).fit(
            get_train_split(get_labelled_trips(trips))
        )
        save_model(
            spark, PipelineModel([encoder]), model_dir := f"{base_dir}/strict_encoder"
        )
    return encode_or_quarantine(trips, model_dir, f"{base_dir}/refused_trips")


def encode_or_quarantine(
    trips: DataFrame, model_dir: str, quarantine_dir: str
) -> DataFrame:
    """Apply a saved categorical encoder, returning each trip's 0/1 ``indicators``, or its ``unseen_columns`` if rejected.

    A trip is ``accepted`` only if all its values are in the encoder's vocabulary; nulls are always unseen. Nothing is
    fitted. The trip id, ``column_name`` and ``value`` of every rejected value are written to ``quarantine_dir``.
    """
    encoder = get_encoder(load_model(trips.sparkSession, model_dir))
    checked = encoder.flag_unseen(trips).withColumn("accepted", size("unseen") == 0)
    rejected = checked.filter("NOT accepted")
    publish_table(rejected.select(TRIP_ID, inline("unseen")), quarantine_dir)
    status_cols = (
        TRIP_ID,
        "accepted",
        array_join("unseen.column_name", ",").alias("unseen_columns"),
    )
    indicators = (
        vector_to_array(col(FEATURES_COL)).cast("array<int>").alias("indicators")
    )
    encoded = encoder.transform(checked.filter("accepted")).select(
        *status_cols, indicators
    )
    return encoded.unionByName(rejected.select(*status_cols), allowMissingColumns=True)


def standardized_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the continuous features of all splits using the train split's mean and standard deviation."""
    trips = get_labelled_trips(_read_training_trips(spark, data_dir)).selectExpr(
        TRIP_ID, SPLIT_COL, *CONTINUOUS_FEATURES
    )
    return standardize(trips, fit_scales(get_train_split(trips), CONTINUOUS_FEATURES))


def assemble_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the encoder, then reload it to build each labelled trip's feature array."""
    trips = get_labelled_trips(_read_training_trips(spark, data_dir))
    encoder_dir = f"{resolve_output_dir(spark, output_dir)}/encoder"
    save_model(spark, PipelineModel([fit_encoder(get_train_split(trips))]), encoder_dir)
    encoded = (
        load_model(spark, encoder_dir)
        .transform(trips)
        .withColumn(FEATURES_COL, vector_to_array(col(FEATURES_COL)))
    )
    return encoded.selectExpr(
        TRIP_ID, SPLIT_COL, LABEL, f"size({FEATURES_COL}) AS n_features", FEATURES_COL
    )


def class_weights(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[int, float] = DEFAULT_CLASS_WEIGHTS,
) -> DataFrame:
    """Assign each trip in the train split a balanced class weight and a custom class weight from ``weights``."""
    train = get_train_split(
        get_labelled_trips(_read_training_trips(spark, data_dir))
    ).select(TRIP_ID, LABEL)
    balanced = splits.balanced_class_weights(splits.class_sizes(train, LABEL))
    return train.withColumns(
        {
            "balanced_weight": splits.class_weight(LABEL, balanced),
            "mapped_weight": splits.class_weight(LABEL, weights),
        }
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the trips in the train split to 3-fold and 5-fold partitions, stratified by label."""
    train = get_train_split(
        get_labelled_trips(_read_training_trips(spark, data_dir))
    ).select(TRIP_ID, LABEL)
    fold_cols = {
        f"fold_of_{num_folds}": splits.stratified_fold(num_folds)
        for num_folds in (3, 5)
    }
    return (
        splits.rank_in_class(train, LABEL, TRIP_ID)
        .withColumns(fold_cols)
        .drop("class_size")
    )


def minority_neighbours(
    spark: SparkSession, data_dir: str, neighbours: int = DEFAULT_NEIGHBOURS
) -> DataFrame:
    """Find the exact nearest same-class neighbours of each minority-class trip in the train split."""
    neighbours_df = oversampling.find_minority_neighbours(
        prepare_model_inputs(spark, data_dir).train, neighbours
    )
    return neighbours_df.withColumnRenamed("id", TRIP_ID)


def oversample_minority(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Generate the synthetic minority-class samples (SMOTE) needed to balance the train split."""
    return generate_smote_samples(
        prepare_model_inputs(spark, data_dir).train, seed=seed
    ).withColumnRenamed("label", LABEL)


def balanced_training_set(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return the training set balanced by SMOTE with exact neighbours. Synthetic rows have a null ``unique_id``."""
    train = prepare_model_inputs(spark, data_dir).train
    original = train.rows.select("id", "label", vector_to_array(col(FEATURES_COL)))
    synthetic = generate_smote_samples(train, seed=seed, slack=None).selectExpr(
        "NULL", "label", FEATURES_COL
    )
    return original.union(synthetic).toDF(TRIP_ID, LABEL, FEATURES_COL)


def encoded_trip_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode the trip features built from the carrier's cleaned tables for analysis, and save the encoder.

    Unlike the models' encoder, this one is fitted on all trips. It also one-hot encodes ratings and
    flags, and drops the first category of each feature. The saved encoder therefore fails on unseen
    values.
    """
    trips = build_trip_features(load_cleaned_tables(spark, data_dir))
    encoder = FeatureEncoder(
        CONTINUOUS_FEATURES,
        text=(*CATEGORICAL_FEATURES, *PASSTHROUGH_FEATURES),
        drop_first=True,
    ).fit(trips)
    save_model(
        spark,
        PipelineModel([encoder]),
        f"{resolve_output_dir(spark, output_dir)}/analysis_encoder",
    )
    return encoder.transform(trips).select(
        TRIP_ID, LABEL, vector_to_array(col(FEATURES_COL)).alias(FEATURES_COL)
    )


def scorable_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorable trips, selecting only the trip id and the model's input columns in their expected types."""
    checked = signature.check_inputs(
        _read_trips_with_file_schema(spark, data_dir), FEATURE_TYPES
    )
    return checked.filter("can_score").selectExpr(TRIP_ID, *FEATURE_TYPES)


def scoring_input_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the model's input signature, validate the stored table against it, and flag which trips can be scored."""
    signature_dir = f"{resolve_output_dir(spark, output_dir)}/signature"
    signature.save_signature(spark, FEATURE_TYPES, signature_dir)
    checked = signature.check_inputs(
        _read_trips_with_file_schema(spark, data_dir),
        signature.load_signature(spark, signature_dir),
    )
    return checked.select(TRIP_ID, "n_missing", "missing_inputs", "can_score")


def _read_training_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_table(spark, data_dir, "training_trips")


def _read_trips_with_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training trips with the Parquet files' own schema. The declared schema would mask missing columns as nulls."""
    return spark.read.parquet(table_path(data_dir, "training_trips"))
