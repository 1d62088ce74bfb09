"""Detect and salt skewed join keys that have too many rows for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from haulcast.functions.values import quoted
from haulcast.runtime import estimate_input_bytes, get_shuffle_partitions

SALT_COL = "_salt"
ROWS_PER_TASK = 100_000
# Limits the broadcast size. Any key outside the top 10,000 accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000

_SAMPLE_ROWS_PER_TASK = 200
_MIN_BYTES_PER_ROW = 8


def needs_skew_check(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> bool:
    """Return whether ``df`` is large enough to check for hot keys. Streaming DataFrames cannot be checked."""
    return (
        not df.isStreaming
        and estimate_input_bytes(df) >= rows_per_task * _MIN_BYTES_PER_ROW
    )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame | None:
    """Return the keys with more than ``rows_per_task`` rows and their salt counts, or None if there are none.

    Row counts are estimated from a sample. They only affect partitioning, never the join result.
    """
    spark = df.sparkSession
    sample_fraction = min(1.0, _SAMPLE_ROWS_PER_TASK / rows_per_task)
    estimated_tasks = col("_rows") / (sample_fraction * rows_per_task)
    key_aliases = [f"_hot_{index}" for index in range(len(keys))]
    hot_keys_df = (
        df.select(*map(quoted, keys))
        .toDF(*key_aliases)
        .sample(fraction=sample_fraction, seed=0)
        .groupBy(*key_aliases)
        .agg(count("*").alias("_rows"))
        .filter(estimated_tasks > 1)
        .orderBy(desc("_rows"))
        .limit(MAX_HOT_KEYS)
        .select(
            *key_aliases,
            least(
                ceil(2 * estimated_tasks), lit(4 * get_shuffle_partitions(spark))
            ).alias("_parts"),
        )
    )
    hot_keys_table = hot_keys_df.toArrow()
    return (
        spark.createDataFrame(hot_keys_table, hot_keys_df.schema)
        if hot_keys_table.num_rows
        else None
    )


def add_salt(df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame) -> DataFrame:
    """Add a salt column that distributes each hot key's rows across its salts. All other rows get salt 0.

    The salt is a hash of the row, so it is deterministic across task retries.
    """
    hashable_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return (
        _with_salt_count(df, keys, hot_keys_df)
        .withColumn(SALT_COL, pmod(xxhash64(*hashable_cols), "_parts"))
        .drop("_parts")
    )


def replicate_across_salts(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Replicate each hot key's rows once per salt, so they can be joined to the output of ``add_salt``."""
    return (
        _with_salt_count(df, keys, hot_keys_df)
        .selectExpr("*", f"explode(sequence(0L, _parts - 1)) AS {SALT_COL}")
        .drop("_parts")
    )


def _with_salt_count(
    df: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    join_condition = " AND ".join(
        f"{quoted(key)} <=> _hot_{index}" for index, key in enumerate(keys)
    )
    joined_df = df.join(broadcast(hot_keys_df), expr(join_condition), "left")
    return joined_df.selectExpr(
        *map(quoted, df.columns), "coalesce(_parts, 1L) AS _parts"
    )
