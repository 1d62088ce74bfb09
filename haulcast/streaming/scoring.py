"""Streaming inference on incoming trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulcast.ml.scoring import get_encoder, load_model, score
from haulcast.schemas import TRIP_ID, to_ddl
from haulcast.streaming.runner import FILES_PER_BATCH, read_folder, start

_PREDICTION_COLUMNS = {TRIP_ID: "bigint", "probability": "double", "prediction": "int"}


def score_trips(
    spark: SparkSession,
    source: str,
    model_dir: str,
    output_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Append a prediction for each trip in the Parquet files that land in ``source``, a directory or glob.

    The model, its encoders and the stream's schema all come from ``model_dir``. The query is stateless
    and needs no shuffle, and the file sink's commit log gives exactly-once output across restarts.
    """
    model = load_model(spark, model_dir)
    schema = to_ddl({TRIP_ID: "bigint", **get_encoder(model).input_types})
    predictions = score(
        model, read_folder(spark, source, "parquet", schema, files_per_batch)
    ).select(*_PREDICTION_COLUMNS)
    writer = predictions.writeStream.format("parquet").option(
        "path", f"{output_dir}/predictions"
    )
    return start(writer, f"{output_dir}/checkpoint", poll_every)


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions that ``score_trips`` has committed so far."""
    return spark.read.schema(to_ddl(_PREDICTION_COLUMNS)).parquet(
        f"{output_dir}/predictions"
    )
