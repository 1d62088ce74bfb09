"""Removing and flagging duplicates. Nulls compare equal, and an explicit ordering determines the first row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from haulcast.functions.values import as_column, quoted
from haulcast.operators.joins import equi_join
from haulcast.runtime import estimate_partition_count, repartition_by_size


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the first row for each key. ``dropDuplicates`` would keep an arbitrary one.

    Spark plans this filter as a window group limit on both sides of the shuffle, so each task shuffles
    one row per key regardless of how many duplicates it reads.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, keys)).orderBy(*map(as_column, order_by))
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def distinct_rows(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate on all columns except ``id_column``, keeping the row with the lowest id.

    Most rows are distinct, so partial aggregation barely reduces them. Large inputs are therefore repartitioned first.
    """
    input_df = df
    group_columns = [quoted(name) for name in df.columns if name != id_column]
    if group_columns and estimate_partition_count(df) > 1:
        # Spark normalises floats in grouping keys, so it would not reuse a shuffle on the raw columns.
        input_df = repartition_by_size(
            df.withColumn("_hash", F.hash(*group_columns)), "_hash"
        )
        group_columns = ["_hash", *group_columns]
    return (
        input_df.groupBy(*group_columns)
        .agg(F.min(quoted(id_column)).alias(id_column))
        .select(*map(quoted, df.columns))
    )


def flag_duplicates(df: DataFrame, id_column: str) -> DataFrame:
    """Add ``first_<id_column>``, the lowest id among rows equal in all other columns, and an ``is_repeat`` flag.

    A window would send all duplicates of a row to one task. Instead, they are partially aggregated before
    the shuffle, and only the rows that have duplicates are joined back.
    """
    value_columns = [name for name in df.columns if name != id_column]
    row_id = as_column(id_column)
    first_id_column = f"first_{id_column}"
    duplicates_df = (
        df.groupBy(*map(quoted, value_columns))
        .agg(F.min(row_id).alias(first_id_column), count("*").alias("_copies"))
        .filter("_copies > 1")
        .drop("_copies")
    )
    joined_df = equi_join(df, duplicates_df, value_columns, "left", nulls_match=True)
    first_id = coalesce(as_column(first_id_column), row_id)
    return joined_df.withColumns(
        {first_id_column: first_id, "is_repeat": first_id != row_id}
    )
