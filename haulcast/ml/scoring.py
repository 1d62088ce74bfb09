"""Persistence and inference for pipelines made up of a feature encoder and a classifier."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from haulcast.functions.values import quoted
from haulcast.ml.features import FeatureEncoderModel
from haulcast.ml.signature import missing_inputs
from haulcast.sources.versions import VersionedFolder

DECISION_THRESHOLD = 0.5


def save_model(spark: SparkSession, model: PipelineModel, folder: str) -> None:
    """Save ``model`` as the latest version in ``folder``. Its first stage stores the input names and types."""
    with VersionedFolder(spark, folder).new_version() as path:
        model.write().save(path)


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model version from ``folder``."""
    return PipelineModel.load(VersionedFolder(spark, folder).latest())


def has_model(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a saved model."""
    return bool(VersionedFolder(spark, folder).versions())


def get_encoder(model: PipelineModel) -> FeatureEncoderModel:
    """Return the pipeline's feature encoder stage."""
    return model.stages[0]


def positive_class_probability() -> Column:
    """Extract the probability of label 1 from a classifier's ``probability`` vector."""
    return vector_to_array(col("probability"))[1]


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``scored``, ``probability`` (of label 1) and ``prediction`` to a batch or streaming DataFrame.

    Rows with a null or NaN input are kept, with ``scored`` set to false and the other two columns null.
    """
    missing_names = missing_inputs(get_encoder(model).input_types, finite_only=False)
    scored_df = model.transform(df).withColumn("scored", size(missing_names) == 0)
    scored_df = scored_df.withColumn(
        "probability", when(col("scored"), positive_class_probability())
    )
    return scored_df.selectExpr(
        *map(quoted, df.columns),
        "scored",
        "probability",
        f"int(probability > {DECISION_THRESHOLD}) AS prediction",
    )
