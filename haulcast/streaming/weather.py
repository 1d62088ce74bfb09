"""Streaming deduplication of route weather readings by route and time, including late arrivals."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from haulcast.operators.columns import nan_to_null
from haulcast.schemas import (
    NATURAL_KEYS,
    ROW_ID,
    TABLE_COLUMNS,
    WEATHER_MEASURES,
    to_ddl,
)
from haulcast.sources.keyed_table import KeyedTable
from haulcast.streaming.runner import FILES_PER_BATCH, read_folder, start

_KEY = NATURAL_KEYS["routes_weather"]
_SCHEMA = to_ddl(
    {
        name: TABLE_COLUMNS["routes_weather"][name]
        for name in (*_KEY, ROW_ID, *WEATHER_MEASURES)
    }
)


def get_weather_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the deduplicated readings table, which keeps the lowest ``row_id`` for each route and time."""
    return KeyedTable(
        spark, f"{output_dir}/readings", StructType.fromDDL(_SCHEMA), _KEY, [ROW_ID]
    )


def dedupe_weather(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> StreamingQuery:
    """Upsert the Parquet files that land in ``source_dir`` into the table returned by ``get_weather_table``.

    A streaming ``dropDuplicates`` keeps the first row to arrive rather than the first in load order,
    and needs a watermark that drops late rows to bound its state. Here the target table is the
    only state. The upsert is idempotent, so a restart is safe at any point.
    """
    table = get_weather_table(spark, output_dir)
    readings = nan_to_null(
        read_folder(spark, source_dir, "parquet", _SCHEMA, files_per_batch)
    )
    writer = readings.writeStream.foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return start(writer, f"{output_dir}/checkpoint", poll_every)
