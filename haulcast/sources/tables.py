"""Readers for the carrier's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haulcast.operators.columns import nan_to_null
from haulcast.schemas import TABLE_COLUMNS, to_ddl


def table_path(data_dir: str, table: str) -> str:
    """Return the path to ``<table>.parquet``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def scan_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema and unmodified values, for jobs that handle NaN themselves.

    Only filters on unmodified columns are pushed down to the Parquet scan.
    """
    return spark.read.schema(to_ddl(TABLE_COLUMNS[table])).parquet(
        table_path(data_dir, table)
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, converting NaN to null."""
    return nan_to_null(scan_table(spark, data_dir, table))
