"""Streaming ingestion into an append-only table with incrementally updated statistics."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from haulcast.schemas import TABLE_COLUMNS, NUMERIC_WEATHER_MEASURES, to_ddl
from haulcast.sources.growing_table import IncrementalTable
from haulcast.streaming.runner import FILES_PER_BATCH, read_folder, start


def get_city_weather_table(spark: SparkSession, store: str) -> IncrementalTable:
    """Return the raw city weather table, duplicates and outliers included, with statistics for its six measures."""
    schema = StructType.fromDDL(to_ddl(TABLE_COLUMNS["city_weather"]))
    return IncrementalTable(
        spark, store, "city_weather", schema, NUMERIC_WEATHER_MEASURES
    )


def start_append_stream(
    source_dir: str,
    table: IncrementalTable,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Append the Parquet files that land in ``source_dir`` to ``table``, which must have no other writer.

    Each micro-batch is stored under its batch ID, so replaying one after a restart is idempotent. There is
    no watermark: late rows are always included, and the only state is a fixed-size summary.
    """
    stream_df = read_folder(
        table.spark, source_dir, "parquet", table.schema.toDDL(), files_per_batch
    )
    return start(
        stream_df.writeStream.foreachBatch(table.append),
        f"{table.root}/checkpoint",
        poll_every,
    )
