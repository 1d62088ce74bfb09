"""Consecutive row numbering and gap detection in integer sequences.

Both need sorted rows, but a window over a whole table or class runs in a single task. The sort
column is therefore split into ranges of roughly equal size. Each range is sorted independently, and one
value per range (a row offset or the previous maximum) accounts for the preceding ranges.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    get,
    lag,
    percentile_approx,
)
from pyspark.sql.types import StructType

from haulcast.functions.values import as_column, constant, quoted
from haulcast.runtime import collect_bounded, get_shuffle_partitions, small_table

MAX_RANGES = 20_000
MAX_OFFSETS = 1_000_000

_RANGE_ID_COL = "_range"
_EXPLODE_CHUNK_SIZE = 4096


def add_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    within: Sequence[str] = (),
    size_name: str | None = None,
) -> DataFrame:
    """Add a consecutive 0-based row number ordered by ``order_by``, regardless of storage layout or partitioning.

    The first sort column must be numeric and nearly unique; any others break ties. Numbering
    restarts in each ``within`` group, which is intended for a few large groups such as classes.
    ``size_name`` adds a column with the group size. The input is scanned three times, so checkpoint
    it if it is expensive to compute.
    """
    bucketed_df, _ = _assign_range_ids(df, order_by[0])
    partition_columns = [*within, _RANGE_ID_COL]
    counts_df = bucketed_df.groupBy(*map(quoted, partition_columns)).agg(
        count("*").alias("_rows")
    )
    counts = collect_bounded(
        counts_df, MAX_OFFSETS, "ranges to number; use a window for many small groups"
    )

    group_sizes: Counter[tuple] = Counter()
    offsets = []
    for row in counts.sort_by(_RANGE_ID_COL).to_pylist():
        group = tuple(row[column] for column in within)
        offsets.append((group, row[_RANGE_ID_COL], group_sizes[group]))
        group_sizes[group] += row["_rows"]

    join_keys = [f"_cell_{i}" for i in range(len(partition_columns))]
    schema = StructType(counts_df.toDF(*join_keys, "_before").schema.fields).add(
        "_size", "long"
    )
    offsets_df = small_table(
        df.sparkSession,
        [
            (*group, range_id, offset, group_sizes[group])
            for group, range_id, offset in offsets
        ],
        schema,
    )
    join_condition = expr(
        " AND ".join(
            f"{quoted(column)} <=> {key}"
            for column, key in zip(partition_columns, join_keys)
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, partition_columns)).orderBy(
            *map(quoted, order_by)
        )
    )
    numbered_df = bucketed_df.withColumn("_place", row_number).join(
        broadcast(offsets_df), join_condition
    )
    size_exprs = [f"_size AS {quoted(size_name)}"] if size_name else []
    return numbered_df.selectExpr(
        *map(quoted, df.columns),
        f"_before + _place - 1 AS {quoted(output_column)}",
        *size_exprs,
    )


def find_missing_ranges(
    df: DataFrame, column: str, first: int = 0, last: int | None = None
) -> DataFrame:
    """Return the maximal ranges of integers from ``first`` through ``last`` that are missing from ``column``.

    ``last`` defaults to the largest value. The cost depends on the number of rows, not on the
    length of the gaps.
    """
    ids_df = df.select(as_column(column).cast("bigint").alias("id")).filter(
        col("id") >= first
    )
    if last is not None:
        sentinel_df = df.sparkSession.range(last + 1, last + 2, numPartitions=1)
        ids_df = ids_df.filter(col("id") <= last).union(sentinel_df)
    bucketed_df, num_ranges = _assign_range_ids(ids_df, "id")

    max_id_by_range = dict(
        bucketed_df.groupBy(_RANGE_ID_COL).agg(F.max("id")).collect()
    )
    preceding_max_ids = [first - 1]
    for range_id in range(num_ranges - 1):
        preceding_max_ids.append(max_id_by_range.get(range_id, preceding_max_ids[-1]))

    previous_id = coalesce(
        lag("id").over(Window.partitionBy(_RANGE_ID_COL).orderBy("id")),
        get(constant(preceding_max_ids, "array<bigint>"), _RANGE_ID_COL),
    )
    return (
        bucketed_df.distinct()
        .select("id", previous_id.alias("previous"))
        .filter("id - 1 > previous")
        .selectExpr(
            "previous + 1 AS first_missing",
            "id - 1 AS last_missing",
            "id - 1 - previous AS n_missing",
        )
    )


def find_missing_ids(df: DataFrame, column: str, first: int, last: int) -> DataFrame:
    """Return every integer from ``first`` through ``last`` that is missing from ``column``, as ``missing_id``."""
    existing_ids_df = df.select(as_column(column).alias("missing_id")).distinct()
    return (
        df.sparkSession.range(first, last + 1)
        .toDF("missing_id")
        .join(existing_ids_df, "missing_id", "left_anti")
    )


def explode_range(
    df: DataFrame,
    first: Column,
    last: Column,
    output_column: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Repeat each row for every integer from ``first`` through ``last``.

    The range is exploded in chunks, so a very long one never has to fit in a single array. With
    ``keep_empty``, a row with an empty range is kept with a null in ``output_column``.
    """
    explode_fn = "explode_outer" if keep_empty else "explode"
    return (
        df.withColumns({"_first": first.cast("bigint"), "_last": last.cast("bigint")})
        .selectExpr(
            "*",
            f"{explode_fn}(if(_first <= _last, sequence(_first, _last, {_EXPLODE_CHUNK_SIZE}L), NULL)) AS _chunk",
        )
        .selectExpr(
            *map(quoted, df.columns),
            f"{explode_fn}(sequence(_chunk, least(_chunk + {_EXPLODE_CHUNK_SIZE - 1}, _last))) AS {quoted(output_column)}",
        )
    )


def _assign_range_ids(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Add a range id based on ``column``, and return the DataFrame and the number of ranges.

    The split points are computed once, so they stay consistent across later passes and task retries.
    """
    target_num_ranges = min(4 * get_shuffle_partitions(df.sparkSession), MAX_RANGES)
    keyed_df = df.withColumn("_order", expr(f"double({quoted(column)})"))
    probabilities = constant(
        [step / target_num_ranges for step in range(1, target_num_ranges)],
        "array<double>",
    )
    approx_quantiles = keyed_df.agg(
        percentile_approx("_order", probabilities, 8 * target_num_ranges)
    ).collect()[0][0]
    splits = sorted(
        {split for split in approx_quantiles or () if math.isfinite(split)}
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf],
        inputCol="_order",
        outputCol="_cut",
        handleInvalid="keep",
    )
    # Nulls sort first, and NaN sorts last in its own range.
    bucketed_df = bucketizer.transform(keyed_df).selectExpr(
        *map(quoted, df.columns), f"coalesce(int(_cut), 0) AS {_RANGE_ID_COL}"
    )
    return bucketed_df, len(splits) + 2
